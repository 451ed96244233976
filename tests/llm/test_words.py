from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roamtrace.llm.words import (
    PostingsIndex,
    WordBatch,
    slice_by_byte_size,
    hash_ranges,
    replace_spans,
)

TEXTS = st.lists(st.none() | st.text("ab é한😀\0\n\t.", max_size=40), max_size=8)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_and_spans_match_regex_reference(texts):
    words = WordBatch.split(pa.array(["cut off", *texts], pa.string())[1:])
    matches_by_text = [list(re.finditer(r"[^ \t-\r]+", text or "")) for text in texts]
    all_matches = [match for matches in matches_by_text for match in matches]
    assert words.counts.tolist() == [len(matches) for matches in matches_by_text]
    assert words.strings().to_pylist() == [match[0] for match in all_matches]
    assert list(zip(*words.code_point_spans())) == [
        match.span() for match in all_matches
    ]

    hashes = hash_ranges(words.data, words.starts, words.ends).tolist()
    pairs = {(match[0], word_hash) for match, word_hash in zip(all_matches, hashes)}
    assert len(pairs) == len(set(hashes)) == len({match[0] for match in all_matches})


def test_shingles_respect_text_boundaries_and_ignore_case_and_punctuation():
    hashes, offsets = WordBatch.folded(
        pa.array(["a b É", "c", "«A» b,\né b a"])
    ).shingles(2)
    assert offsets.tolist() == [0, 2, 2, 6]
    assert hashes[:2].tolist() == hashes[2:4].tolist()
    assert len(set(hashes)) == 4


def test_slices_are_balanced_by_bytes():
    texts = pa.array(["a" * 4, None, "한", "b" * 50, "c", "d"])
    assert list(slice_by_byte_size(texts, 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_postings_index_returns_all_entries_for_key():
    postings = PostingsIndex(np.array([7, 3, 7, 2**63], np.uint64))
    matched_indices, slots = postings.find(np.array([2**63, 4, 7], np.uint64))
    assert matched_indices.tolist() == [0, 2]
    assert [part.tolist() for part in postings.entries(slots)] == [[3, 0, 2], [1, 2]]


def test_replace_spans_merges_overlaps():
    spans = [
        dict(start=start, end=end, replacement=replacement)
        for start, end, replacement in [(1, 4, "X"), (2, 3, "Y"), (4, 5, "Z")]
    ]
    result = replace_spans(
        pa.array(["é한cdef", None, "same"]), pa.array([spans, spans, None])
    )
    assert result.to_pylist() == ["éXZf", None, "same"]
