"""Run a corpus job on a directory of tables: `python -m roamtrace.llm JOB DATA_DIR OUTPUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roamtrace.llm import (
    classifiers,
    decontamination,
    duplicates,
    extraction,
    filter_audit,
    filters,
    languages,
    passages,
    privacy,
    resampling,
    tokens,
)
from roamtrace.session import SETTINGS

JOBS = {
    "page-texts": extraction.page_texts,
    "quality-rules": filters.quality_verdicts,
    "url-lists": filters.capture_verdicts,
    "filter-audit": filter_audit.filter_interactions,
    "near-duplicates": duplicates.near_duplicate_groups,
    "passages": passages.repeated_passages,
    "remove-passages": passages.documents_without_repeats,
    "contamination": decontamination.contaminated_documents,
    "personal-data": privacy.personal_data_report,
    "languages": languages.document_languages,
    "quality-scores": classifiers.quality_scores,
    "resampling-ranks": resampling.resampling_ranks,
    "resample": resampling.resampled_documents,
    "encoding-digests": tokens.encoding_digests,
    "token-counts": tokens.token_counts,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m roamtrace.llm")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir", help="folder with the input tables, each as <name>.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the result, which is written as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(args.job).config(map=SETTINGS).getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
