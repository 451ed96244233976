"""Main text extraction from web pages using jusText's two-pass block rules (Pomikálek, 2011).

1. Each page is parsed into text *blocks*. This is the only step that runs in Python.
2. A context-free pass classifies each block by length, link density and stop-word density. Long
   prose is good, link lists and word lists are bad, and everything else is ambiguous.
3. A context-sensitive pass labels ambiguous blocks from their nearest good or bad neighbours.

Stop words are learned from corpus word frequencies, so no per-language lists are needed. The first
pass also uses any markup that identifies article content or boilerplate. Each page's blocks are
stored as an array in a single row, so pages are never shuffled.
"""

from __future__ import annotations

import html
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace.llm.words import (
    WordBatch,
    slice_by_byte_size,
    lengths_to_offsets,
    segment_unspaced_scripts,
)
from roamtrace.operators.reshape import with_columns_no_pushdown, make_temp_column_names
from roamtrace.storage.scratch import materialize

# HTML block parsing

# Matches a comment, raw text element, tag or declaration. As in a browser, unterminated markup
# extends to the end of the page, which keeps parsing time linear.
_MARKUP_PATTERN = regex.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?
    | <[!?/][^>]*+>?""",
    regex.ASCII | regex.DOTALL | regex.IGNORECASE | regex.VERBOSE,
)
_ATTRIBUTE_PATTERN = regex.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?|"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_PLAIN_LINK_PATTERN = regex.compile(r' href="[^"]*+"')
_NAME_PART_PATTERN = regex.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = regex.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", regex.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = regex.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")

# HTML elements grouped by their effect on text. All other elements continue the current block.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Tags, roles and class/ID keywords that identify page regions.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus foot footer gdpr masthead menu menubar modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_MAIN_CONTENT_KEYWORDS = frozenset("content main".split())

# Page regions inferred from the markup. FURNITURE denotes boilerplate.
ARTICLE = "article"
FURNITURE = "furniture"
UNMARKED = "unmarked"
_HEADER = "header"
_HEADING = "heading"
_HIDDEN = "hidden"
_LANDMARK = "landmark"
_LINK = "link"
_MAIN = "main"

_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "link_chars": pa.int32(),
        "is_heading": pa.bool_(),
        "place": pa.string(),
    }
)
_MEASURED_BLOCKS_SCHEMA = (
    "array<struct<text: string, link_chars: int, is_heading: boolean, place: string, "
    "stop_density: double>>"
)


def _marks(tag: str, attribute_text: str) -> tuple[str, ...]:
    """Return the semantic marks (link, hidden, etc.) implied by an element's tag and attributes."""
    attributes = {
        name.lower(): value
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    keywords = set()
    if tag in _BLOCK_TAGS and tag not in _HEADINGS and tag != "body":
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        keywords = {tag, *(word.lower() for word in _NAME_PART_PATTERN.findall(names))}
    marks = {
        _LINK: tag == "a" and "href" in attributes,
        _HIDDEN: tag in _SKIPPED_TAGS or (is_hidden and tag not in ("html", "body")),
        _LANDMARK: tag in ("h1", "main"),
        _HEADING: tag in _HEADINGS,
        FURNITURE: tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_KEYWORDS,
        ARTICLE: keywords & _ARTICLE_KEYWORDS,
        _MAIN: keywords & _MAIN_CONTENT_KEYWORDS and _HEADER not in keywords,
        _HEADER: _HEADER in keywords,
    }
    return tuple(mark for mark, applies in marks.items() if applies)


class _HtmlBlockParser:
    """Parser that collects a page's text blocks and the block ranges covered by each mark.

    `marks_cache` memoizes `_marks` by start tag, since most start tags recur across pages.
    """

    def __init__(self, page: str, marks_cache: dict[tuple[str, str], tuple[str, ...]]):
        self.blocks: list[tuple[str, int]] = []
        self.ranges: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self._known_marks = marks_cache
        self._open: list[tuple[str, tuple[str, ...], int]] = []
        self._tags = defaultdict(int)
        self._marks = defaultdict(int)
        self._pieces: list[str] = []
        self._link_chars = 0

        parts = _MARKUP_PATTERN.split(page.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            *(parts[start::5] for start in (2, 3, 4, 5))
        ):
            if tag:
                self._follow_tag(tag.lower(), attributes, is_end=bool(slash))
            if text and not self._marks[_HIDDEN]:
                self._add_text(text)
        self._end_block()
        while self._open:
            self._close(self._open[-1][0])

    def _add_text(self, raw: str) -> None:
        text = html.unescape(
            _OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", raw) if "&#" in raw else raw
        )
        self._pieces.append(text.replace("\n", " "))
        if self._marks[_LINK]:
            self._link_chars += len(" ".join(text.split()))

    def _follow_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag in _BLOCK_TAGS:
            if self._pieces:
                self._end_block()
            if self._tags["p"]:
                self._close("p")
        elif tag == "br":
            # A single line break is whitespace; two consecutive line breaks end the block.
            if "".join(self._pieces[-2:]).rstrip(" \t\r").endswith("\n"):
                self._end_block()
            self._pieces.append("\n")
        if self._tags[tag] and (
            is_end or (tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1][0] == tag)
        ):
            self._close(tag)
        if (
            is_end
            or tag in _VOID_TAGS
            or (tag in _SKIPPED_TAGS and attributes.endswith("/"))
        ):
            return
        if tag == "a" and _PLAIN_LINK_PATTERN.fullmatch(attributes):
            attributes = " href"
        if (marks := self._known_marks.get((tag, attributes))) is None:
            marks = self._known_marks[tag, attributes] = _marks(tag, attributes)
        self._open.append((tag, marks, len(self.blocks)))
        self._tags[tag] += 1
        for mark in marks:
            self._marks[mark] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and any open elements nested inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, marks, start = self._open.pop()
            self._tags[closed_tag] -= 1
            for mark in marks:
                self._marks[mark] -= 1
                self.ranges[mark].append((start, len(self.blocks)))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((text, self._link_chars))
        self._pieces, self._link_chars = [], 0


def _get_covered_indices(ranges: Iterable[tuple[int, int]]) -> set[int]:
    """Return the indices covered by the half-open `ranges`, visiting overlaps only once."""
    indices, max_stop = set(), 0
    for start, stop in sorted(ranges):
        indices.update(range(max(start, max_stop), stop))
        max_stop = max(max_stop, stop)
    return indices


def parse_blocks(
    page: str, marks_cache: dict | None = None
) -> list[tuple[str, int, bool, str]]:
    """Parse a page into `(text, link_chars, is_heading, place)` blocks in document order.

    Markup can be misleading. A boilerplate element that contains most of the text along with the
    headline or main element is treated as a page wrapper. An article with neither the headline nor
    over a third of the non-boilerplate text is treated as a teaser. If a main article is found, all
    blocks outside it except the headline are boilerplate.
    """
    parser = _HtmlBlockParser(page, {} if marks_cache is None else marks_cache)
    sizes = [len(text) - link_chars for text, link_chars in parser.blocks]
    heading, landmark, article, main = (
        _get_covered_indices(parser.ranges[mark])
        for mark in (_HEADING, _LANDMARK, ARTICLE, _MAIN)
    )
    cum_sizes = list(accumulate(sizes, initial=0))
    cum_landmarks = list(
        accumulate((index in landmark for index in range(len(sizes))), initial=0)
    )

    def get_non_wrapper_indices(mark: str) -> set[int]:
        return _get_covered_indices(
            (start, stop)
            for start, stop in parser.ranges[mark]
            if cum_landmarks[stop] == cum_landmarks[start]
            or 2 * (cum_sizes[stop] - cum_sizes[start]) <= cum_sizes[-1]
        )

    boilerplate = (
        get_non_wrapper_indices(FURNITURE)
        | get_non_wrapper_indices(_HEADER) - article - main
    )
    headline = (heading & landmark) - boilerplate
    content_size = cum_sizes[-1] - sum(sizes[i] for i in boilerplate)
    regions, default_region = dict.fromkeys(boilerplate, FURNITURE), UNMARKED
    for candidate in (article - boilerplate, main - boilerplate):
        if (
            headline & candidate
            or 3 * sum(sizes[i] for i in candidate - heading) > content_size
        ):
            regions = dict.fromkeys(headline, UNMARKED) | dict.fromkeys(
                candidate, ARTICLE
            )
            default_region = FURNITURE
            break
    return [
        (*block, index in heading, regions.get(index, default_region))
        for index, block in enumerate(parser.blocks)
    ]


def _parse_page_batch(pages: pa.Array) -> pa.ListArray:
    marks_cache = {}
    blocks = [parse_blocks(page or "", marks_cache) for page in pages.to_pylist()]
    return pa.array(blocks, pa.list_(_BLOCK_TYPE))


# Block classification


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for context-free block classification.

    Attributes:
        short_chars: Blocks below this length are too short to classify without context.
        long_chars: Minimum length for prose to be labelled good without context. If a page has no
            good block, its longest prose block is promoted.
        low_stop_density: Minimum stop-word density for a block to count as prose.
        high_stop_density: Minimum stop-word density for prose to be labelled good.
        max_link_density: Blocks with a higher fraction of characters in links are labelled bad.
        max_article_link_density: The link density limit for blocks inside a marked article.
        stop_word_share: Minimum relative frequency of a stop word within a language.
    """

    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.33
    max_article_link_density: float = 0.66
    stop_word_share: float = 0.002


# First-pass labels. The last three are ambiguous.
GOOD = "G"
BAD = "B"
NEARLY_GOOD = "N"
SHORT = "S"
HEADING = "H"

_HTML_LANG_PATTERN = r"""(?i)<html\s(?:[^<>]*?\s)?lang\s*=\s*["']?([a-z]{2})"""


def learn_stop_words(pages: DataFrame, rules: BlockRules = BlockRules()) -> list[str]:
    """Return the words in `html` that are frequent in at least one language, ignoring boilerplate.

    Pages are grouped by their two-letter `lang` code, with one group for pages that declare none.
    Each group has at most `1 / stop_word_share` stop words, regardless of corpus size.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_pages = batch["html"].filter(pc.equal(batch["lang"], lang))
                for rows in slice_by_byte_size(lang_pages, 4 * 2**20):
                    blocks = _parse_page_batch(lang_pages[rows]).flatten()
                    content = blocks.filter(
                        pc.not_equal(blocks.field("place"), FURNITURE)
                    )
                    words = (
                        WordBatch.folded(
                            segment_unspaced_scripts(content.field("text"))
                        )
                        .strings()
                        .cast(pa.string())
                    )
                    unique_words, counts = words.value_counts().flatten()
                    langs = pa.repeat(lang, len(unique_words))
                    yield pa.record_batch(
                        [langs, unique_words, counts], ["lang", "word", "n"]
                    )

    declared_lang = F.coalesce(
        F.lower(F.regexp_extract("html", _HTML_LANG_PATTERN, 1)), F.lit("")
    )
    counts = materialize(
        pages.select(declared_lang.alias("lang"), "html")
        .mapInArrow(count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n")),
        "page-words",
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    is_frequent = F.col("n") >= rules.stop_word_share * F.col("total")
    stop_words = (
        counts.join(F.broadcast(totals), "lang")
        .where(is_frequent)
        .select("word")
        .distinct()
    )
    return sorted(word for (word,) in stop_words.collect())


def _classify_context_free(blocks: Column, rules: BlockRules) -> Column:
    """Assign each block a first-pass label based on its length, link density and stop-word density.

    Non-prose blocks in a marked article may be code or tables, so they are deferred to the second
    pass. For the article's first and last blocks, the article boundary acts as a good neighbour.
    """

    def classify_block(block: Column, index: Column) -> Column:
        length = F.length(block["text"])
        density = block["stop_density"]
        in_article = block["place"] == ARTICLE
        prev_region, next_region = (
            F.get(blocks, index + offset)["place"] for offset in (-1, 1)
        )
        at_boundary = ~(
            prev_region.eqNullSafe(ARTICLE) & next_region.eqNullSafe(ARTICLE)
        )
        max_link_density = F.when(in_article, rules.max_article_link_density).otherwise(
            rules.max_link_density
        )
        is_headline = (
            in_article & block["is_heading"] & ~prev_region.eqNullSafe(ARTICLE)
        )
        return (
            F.when(block["place"] == FURNITURE, BAD)
            .when((block["link_chars"] > max_link_density * length) & ~is_headline, BAD)
            .when(
                (length >= rules.long_chars) & (density >= rules.high_stop_density),
                GOOD,
            )
            .when(in_article, F.when(at_boundary, GOOD).otherwise(NEARLY_GOOD))
            .when(block["is_heading"], HEADING)
            .when(length < rules.short_chars, SHORT)
            .when(density >= rules.low_stop_density, NEARLY_GOOD)
            .otherwise(BAD)
        )

    return F.transform(blocks, classify_block)


def _ensure_good_block(blocks: Column, labels: Column) -> Column:
    """Join the labels into a string, promoting the longest nearly good block if none is good."""
    lengths = F.zip_with(
        blocks,
        labels,
        lambda block, label: F.when(label == NEARLY_GOOD, F.length(block["text"])),
    )
    longest_pos = F.array_position(lengths, F.array_max(lengths)).cast("int")
    label_str = F.array_join(labels, "")
    promoted = F.when(
        ~F.array_contains(labels, GOOD), F.overlay(label_str, F.lit(GOOD), longest_pos)
    )
    return F.coalesce(promoted, label_str)


def _split_label_runs(label_str: Column) -> Column:
    """Split a label string into runs of consecutive good, bad or ambiguous labels."""
    return F.regexp_extract_all(label_str, F.lit(f"{GOOD}+|{BAD}+|[^{GOOD}{BAD}]+"), 0)


def _classify_by_context(runs: Column) -> Column:
    """Resolve each ambiguous run from its two neighbours and return the final label string.

    If the neighbours agree, the run takes their label; page boundaries count as bad. Otherwise, the
    good label extends from the good neighbour to the farthest nearly good block. If the good
    neighbour follows the run, headings also count as nearly good.
    """

    def resolve_run(run: Column, index: Column) -> Column:
        prev_is_good, next_is_good = (
            F.get(runs, index + offset).startswith(GOOD) for offset in (-1, 1)
        )
        length = F.length(run)
        good_prefix = F.repeat(
            F.lit(GOOD), F.length(F.rtrim(run, F.lit(SHORT + HEADING)))
        )
        good_suffix = F.repeat(F.lit(GOOD), F.length(F.ltrim(run, F.lit(SHORT))))
        return (
            F.when(run.startswith(GOOD) | run.startswith(BAD), run)
            .when(prev_is_good & next_is_good, F.repeat(F.lit(GOOD), length))
            .when(prev_is_good, F.rpad(good_prefix, length, BAD))
            .when(next_is_good, F.lpad(good_suffix, length, BAD))
            .otherwise(F.repeat(F.lit(BAD), length))
        )

    return F.array_join(F.transform(runs, resolve_run), "")


def label_blocks(
    pages: DataFrame,
    stop_words: Collection[str] | None = None,
    rules: BlockRules = BlockRules(),
    output_col: str = "blocks",
) -> DataFrame:
    """Add or replace `output_col` with an array of labelled blocks parsed from `html`.

    Each block has `text`, `link_chars`, `is_heading`, `place`, `stop_density`, the first-pass
    `label` and the second-pass `kept` flag. If `stop_words` is omitted, it is learned from `pages`.
    Null or empty `html` produces an empty array.
    """
    if stop_words is None:
        stop_words = learn_stop_words(pages, rules)
    stop_word_array = pa.array(list(stop_words), pa.large_string())

    @F.arrow_udf(_MEASURED_BLOCKS_SCHEMA)
    def extract_block_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html_batch in batches:
            for rows in slice_by_byte_size(html_batch):
                page_blocks = _parse_page_batch(html_batch[rows])
                blocks = page_blocks.flatten()
                words = WordBatch.folded(segment_unspaced_scripts(blocks.field("text")))
                is_stop = pc.is_in(words.strings(), stop_word_array).to_numpy(False)
                density = np.diff(
                    lengths_to_offsets(is_stop)[words.offsets]
                ) / np.maximum(words.counts, 1)
                field_names = [*(field.name for field in _BLOCK_TYPE), "stop_density"]
                features = pa.StructArray.from_arrays(
                    [*blocks.flatten(), density], field_names
                )
                yield pa.ListArray.from_arrays(page_blocks.offsets, features)

    labels_col, runs_col, final_labels_col = make_temp_column_names(
        pages, "labels", "runs", "verdicts"
    )

    def add_label_fields(block: Column, index: Column) -> Column:
        is_kept = F.get(final_labels_col, index) == GOOD
        return block.withField("label", F.get(labels_col, index)).withField(
            "kept", is_kept
        )

    blocks = F.col(output_col)
    df = pages.withColumn(output_col, extract_block_features("html"))
    df = with_columns_no_pushdown(
        df, **{labels_col: _classify_context_free(blocks, rules)}
    )
    df = with_columns_no_pushdown(
        df,
        **{runs_col: _split_label_runs(_ensure_good_block(blocks, F.col(labels_col)))},
    )
    df = with_columns_no_pushdown(
        df, **{final_labels_col: F.split(_classify_by_context(F.col(runs_col)), "")}
    )
    return df.withColumn(output_col, F.transform(blocks, add_label_fields)).drop(
        labels_col, runs_col, final_labels_col
    )


def extract_main_text(
    pages: DataFrame,
    stop_words: Collection[str] | None = None,
    rules: BlockRules = BlockRules(),
) -> DataFrame:
    """Add `text`, containing the main content blocks of `html` in document order, one per line.

    Character references are decoded and whitespace within each block is collapsed. Null, empty and
    boilerplate-only pages produce an empty string. Malformed HTML is parsed on a best-effort basis.
    If a page has no good block, ties for the longest fallback block go to the first. All rows
    (including duplicates) and other columns are preserved; an existing `text` is replaced.
    """
    (blocks_col,) = make_temp_column_names(pages, "blocks")
    text = F.array_join(F.filter(blocks_col, lambda block: block["kept"])["text"], "\n")
    return (
        label_blocks(pages, stop_words, rules, blocks_col)
        .withColumn("text", text)
        .drop(blocks_col)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", "html"
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)
