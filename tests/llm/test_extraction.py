"""Tests for main text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import re
import time
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from roamtrace.llm import extraction
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.made_up import make_dataframe

PAGES_SCHEMA = "page_id bigint, url string, html string"
STOP_WORDS = "a and in is it of the to was we".split()

MEDIUM_TEXT = "The mill stood at the edge of the town, and it was the pride of all who lived in it."
LONG_TEXT = " ".join([MEDIUM_TEXT] * 3)
OTHER_LONG_TEXT = LONG_TEXT.replace("mill", "shop")
WORD_LIST = " ".join(["mills towns rivers barley bridges"] * 8)
MENU_HTML = "<div><a href=/>Home</a> | <a href='/b'>About us</a></div>"

# Maps each case name to (page HTML, expected main text blocks).
CASES = {
    "short blocks between prose": (
        f"{MENU_HTML}<div>Today</div><h2>Mills</h2><p>{LONG_TEXT}<p>Why?<p>{OTHER_LONG_TEXT}<p>Top{MENU_HTML}",
        ["Mills", LONG_TEXT, "Why?", OTHER_LONG_TEXT],
    ),
    "the good side reaches the last nearly good block": (
        f"<p>{LONG_TEXT}<p>Yes.<p>{MEDIUM_TEXT}<p>Print{MENU_HTML}<p>{MEDIUM_TEXT}{MENU_HTML}",
        [LONG_TEXT, "Yes.", MEDIUM_TEXT],
    ),
    "few stop words": (f"<p>{LONG_TEXT}<p>{WORD_LIST}", [LONG_TEXT]),
    "many links": (f"<p>{LONG_TEXT}<p><a href=x>{OTHER_LONG_TEXT}</a>", [LONG_TEXT]),
    "an anchor is no link": (f"<a name=top><p>{LONG_TEXT}", [LONG_TEXT]),
    "the first of equally long blocks stands in": (
        f"<p>{MEDIUM_TEXT}{MENU_HTML}<p>{MEDIUM_TEXT.replace('mill', 'shop')}",
        [MEDIUM_TEXT],
    ),
    "furniture": (
        f"<header><h1>Site</h1></header><div id=cookieBar>{OTHER_LONG_TEXT}</div><p>{LONG_TEXT}</p><aside>{OTHER_LONG_TEXT}"
        f"</aside><form>{OTHER_LONG_TEXT}</form><div class='user-comments'><article>{OTHER_LONG_TEXT}</article></div>"
        f"<div role=contentinfo>{OTHER_LONG_TEXT}</div><p class=ad>{OTHER_LONG_TEXT}<p>{LONG_TEXT}",
        [LONG_TEXT, LONG_TEXT],
    ),
    "a marked article keeps what is not prose": (
        f"<div>{OTHER_LONG_TEXT}</div><article><header><h1><a href=/>Mills</a></h1></header><pre>{WORD_LIST}"
        f"</pre><div class=share>Share it</div><p>Ok.</p>{MENU_HTML}<p>End.</article><p>Elsewhere",
        ["Mills", WORD_LIST, "Ok.", "End."],
    ),
    "a headline before the article": (
        f"<h1>Mills</h1><div class=entry-content>{LONG_TEXT}</div><div>{MEDIUM_TEXT}</div>",
        ["Mills", LONG_TEXT],
    ),
    "a frame is not furniture": (
        f"<form><div class=with-sidebar><h1>Mills</h1><p>{LONG_TEXT}<nav>{MEDIUM_TEXT}</nav></div></form>",
        ["Mills", LONG_TEXT],
    ),
    "a teaser is not the article": (
        f"<p>{LONG_TEXT}</p>{MENU_HTML}<article>Read on</article>",
        [LONG_TEXT],
    ),
    "unread content": (
        "<title>T</title><style>p{}</style><SCRIPT>a='</p><p>b'</SCRIPT><article>one<!-- <p>x -->"
        "<span hidden>x</span><svg><text>x</text></svg><svg/><b style='display: none'>x</b> two",
        ["one two"],
    ),
    "references and white space": (
        "<article title='a>b'> fi<b>sh</b>&nbsp;&amp;\n\tchips &lt;b&gt; &#x1F600; 1 < 2<br>same"
        f"<br> <br>next &#{'0' * 5_000}65;&#{'9' * 5_000};</i></div><a href='cut",
        ["fish & chips <b> 😀 1 < 2 same", "next A�"],
    ),
    "furniture alone": (f"<nav>{LONG_TEXT}</nav>{MENU_HTML}", []),
}


def make_pages(spark, htmls):
    return make_dataframe(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(htmls)],
        PAGES_SCHEMA,
    )


def article_blocks(page: str) -> list[str]:
    """Return the text blocks of a sample page's only article element."""
    fragments = re.split(
        r"<[^>]*>", page[page.index("<article>") : page.index("</article>")]
    )
    return list(
        filter(
            None, (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        )
    )


def test_extracts_articles_from_sample_pages(spark, data_dir):
    pages = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/pages.parquet"), "page_id", "url", "html"
    )
    texts = ["\n".join(article_blocks(page)) for *_, page in pages]
    expected = [(*row[:2], text, len(text)) for row, text in zip(pages, texts)]
    assert collect_sorted_rows(extraction.page_texts(spark, data_dir)) == expected


def test_heuristics_extract_articles_without_semantic_markup(spark, data_dir):
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet").withColumnRenamed(
        "html", "original"
    )
    generic_html = F.regexp_replace(
        "original", r"<(/?)(nav|article|footer|div)[^>]*>", "<$1div>"
    )
    actual, expected = Counter(), Counter()
    extracted_df = extraction.extract_main_text(
        pages_df.withColumn("html", generic_html)
    )
    for page_id, original, text in collect_sorted_rows(
        extracted_df, "page_id", "original", "text"
    ):
        actual.update((page_id, word) for word in text.split())
        expected.update(
            (page_id, word) for word in " ".join(article_blocks(original)).split()
        )
    true_positives = (actual & expected).total()
    assert (
        true_positives / actual.total() > 0.97
        and true_positives / expected.total() > 0.95
    )


def test_extracts_expected_blocks_from_handwritten_pages(spark):
    pages_df = make_pages(spark, [page for page, _ in CASES.values()])
    actual = collect_sorted_rows(
        extraction.extract_main_text(pages_df, STOP_WORDS), "page_id", "text"
    )
    assert {name: text for name, (_, text) in zip(CASES, actual)} == {
        name: "\n".join(blocks) for name, (_, blocks) in CASES.items()
    }


def reference_inherit_labels(labels: str) -> str:
    def resolve_label(index: int) -> str:
        ahead, good_ahead = re.match("([^GB]*)(G?)", labels[index:]).groups()
        behind, good_behind = re.match("([^GB]*)(G?)", labels[index::-1]).groups()
        inherits_from_previous = good_behind and (good_ahead or "N" in ahead)
        return (
            "G" if inherits_from_previous or good_ahead and behind.strip("S") else "B"
        )

    return "".join(map(resolve_label, range(len(labels))))


def test_context_classification_matches_reference(spark):
    sequences = [
        "".join(labels)
        for length in range(7)
        for labels in product("GBNSH", repeat=length)
    ]
    labels_df = make_dataframe(spark, zip(sequences), "labels string")
    runs_df = labels_df.withColumn(
        "runs", extraction._split_label_runs(F.col("labels"))
    )
    actual = collect_sorted_rows(
        runs_df.select("labels", extraction._classify_by_context(F.col("runs")))
    )
    assert actual == sorted(
        (labels, reference_inherit_labels(labels)) for labels in sequences
    )


def test_stop_words_are_learned_per_language_and_script(spark):
    rare_words = " ".join(f"w{n}" for n in range(3_000))
    chinese_text = "的".join(chr(0x4E00 + n) for n in range(600))
    htmls = [
        f"<html lang='en-GB'><p>{rare_words}{' the' * 90_000}<nav>{'home ' * 9_000}",
        None,
    ]
    htmls += [
        f"<html dir=ltr lang=DE><p>{rare_words}{' Und' * 20}",
        f"<p>{chinese_text}",
    ]
    assert extraction.learn_stop_words(make_pages(spark, htmls)) == ["the", "und", "的"]


def test_extraction_handles_edge_cases_and_preserves_columns(spark):
    long_page = f"<p>{LONG_TEXT}" + "<p>word" * 100_000 + f"<p>{LONG_TEXT}"
    htmls = [
        long_page,
        *(text and f"<article>{html.escape(text)}" for text in EDGE_CASE_TEXTS),
    ]
    pages_df = with_conflicting_columns(
        make_pages(spark, htmls), "text", "page", "blocks", "labels"
    )
    extracted_df = extraction.extract_main_text(pages_df.union(pages_df), STOP_WORDS)
    expected_texts = ["\n".join([LONG_TEXT, *["word"] * 100_000, LONG_TEXT])]
    expected_texts += [" ".join((text or "").split()) for text in EDGE_CASE_TEXTS]
    assert extracted_df.columns == pages_df.columns
    assert collect_sorted_rows(extracted_df, "page_id", "text") == sorted(
        list(enumerate(expected_texts)) * 2
    )
    assert extraction.extract_main_text(make_pages(spark, [])).isEmpty()
    assert collect_sorted_rows(
        extraction.extract_main_text(make_pages(spark, [None])), "text"
    ) == [("",)]


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<!--", "<div class=ad>x", "</b>", "<a b='", "<script ", "&", "<br>", "<"],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    extraction.parse_blocks("<i>" * 20_000 + piece * 50_000)
    assert time.process_time() - start_time < 10
