from __future__ import annotations

import random
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roamtrace.llm import duplicates
from roamtrace.operators.graphs import connected_components
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_conflicting_columns,
)
from tests.made_up import make_dataframe


def simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints: list[int], radius: int = 4) -> list[int]:
    labels = list(range(len(fingerprints)))
    for i, left in enumerate(fingerprints):
        for j, right in enumerate(fingerprints[:i]):
            if (left ^ right).bit_count() <= radius and labels[i] != labels[j]:
                min_label, max_label = sorted([labels[i], labels[j]])
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


def test_sample_document_groups_match_brute_force(spark, data_dir):
    doc_rows = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    fingerprints = [simhash(text) for _, text in doc_rows]
    roots = brute_force_components(fingerprints)
    assert len(set(roots)) < len(set(fingerprints))
    assert collect_sorted_rows(duplicates.near_duplicate_groups(spark, data_dir)) == [
        (doc_id, f"{fingerprint:016x}", doc_rows[root][0])
        for (doc_id, _), fingerprint, root in zip(doc_rows, fingerprints, roots)
    ]


def test_simhash_components_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS), "fingerprint", "component_id", "node"
    )
    null_id_df = docs_df.where(F.col("doc_id") == 4).withColumn("doc_id", F.lit(None))
    actual = collect_sorted_rows(
        duplicates.simhash_components(docs_df.union(docs_df).union(null_id_df))
    )
    fingerprints = [simhash(text) for text in EDGE_CASE_TEXTS]
    expected = list(
        zip(
            range(len(EDGE_CASE_TEXTS)),
            fingerprints,
            brute_force_components(fingerprints),
        )
    )
    actual_unsigned = [
        (doc_id, fingerprint % 2**64, root) for doc_id, fingerprint, root in actual
    ]
    assert actual_unsigned == [(None, fingerprints[4], None), *sorted(expected * 2)]


def test_small_tiles_preserve_connectivity_of_chains_and_dense_clusters(spark):
    rng = random.Random(2)

    def flip_random_bits(fingerprint: int, n_bits: int) -> int:
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    fingerprints += [
        flip_random_bits(fingerprints[2], rng.randrange(6)) for _ in range(300)
    ]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(rng.choice(fingerprints), rng.choice([3, 4, 4, 5]))
        )
    fingerprints = list(dict.fromkeys(fingerprints))
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    tile_pairs_df = duplicates._build_candidate_tile_pairs(
        make_dataframe(
            spark, enumerate(signed_fingerprints), "node bigint, fingerprint bigint"
        ),
        4,
        16,
    )
    assert tile_pairs_df.agg(F.max(F.size("left"))).first()[0] < 48
    edges_df = tile_pairs_df.mapInArrow(
        partial(duplicates._compare_tiles, radius=4), "a long, b long"
    )
    roots = brute_force_components(fingerprints)
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]


@pytest.mark.parametrize("cells", [1, 10**4, 10**7])
def test_fingerprints_at_hamming_distance_four_share_a_blocking_key(cells):
    rng = random.Random(3)
    masks = duplicates._build_blocking_masks(cells, 4)
    assert all(2 ** (mask % 2**64).bit_count() >= cells for mask in masks)
    for _ in range(2_000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(4)
    long_doc = generate_words(rng, 3_000)
    unrelated_doc = generate_words(rng, 80)
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [long_doc, unrelated_doc, long_doc, [*long_doc, "more"], None, ""]
        ),
        "n",
        "leads",
    )
    deduplicated_df = duplicates.drop_near_duplicates(
        docs_df.union(docs_df.where(F.col("doc_id").isin(1, 2)))
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(0,), (1,), (4,)]


def test_simhash_components_handles_empty_input(spark):
    assert duplicates.simhash_components(make_documents(spark, [])).isEmpty()
