"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.made_up import make_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS ",
    "123 456 !?",
    "it's I'LL we've 'd",
    "ΟΔΟΣ İstanbul Straße ǅ ﬁ",
    "café ́x Å 한국어 한",
    "no break   a  b 　c \u0085 d\x1ce ​ ▁ f",
    "日本語のテキスト、句読点。 😀👍🏽 \U0010ffff",
    "nul\0byte \0 x",
    "a <|endoftext|> b<|startoftext|><|ENDOFTEXT|>   <|endoftext|>",
    "new\U00010940letters ꟎ a\U000323b0b",
    "aaaaaaa !!!!!!!! hahahahaha",
    "x" * 30_000,
    "the same line\n" * 20_000,
]


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)]


def make_documents(
    spark: SparkSession, texts: Iterable[str | list[str] | None]
) -> DataFrame:
    """Build a documents DataFrame from strings or word lists, with IDs starting at 0."""
    doc_texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    rows = [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(doc_texts)
    ]
    return make_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add placeholder columns with the given names, plus one whose name requires quoting."""
    return df.withColumns({name: F.lit("theirs") for name in (*column_names, "a.b c")})


def write_corpus(data_dir: Path, **tables: DataFrame) -> str:
    """Write the tables as Parquet under `data_dir` and return its path for use as job input."""
    for table_name, df in tables.items():
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run `sql` in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()
