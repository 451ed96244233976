from __future__ import annotations

import random
import threading

import pytest

from roamtrace.config import INSIDE, MEMBER, VISITOR
from roamtrace.queries.reconciling import reconcile_flows, reconcile_live_flows
from tests.comparing import collect_sorted_rows
from tests.made_up import make_dataframe, local_time_at

VISITS_SCHEMA = (
    "user_id string, start_time timestamp_ntz, end_time timestamp_ntz, user_type string, "
    "zone_flow string, inout_flow string"
)


def make_visit(
    user_id: str, start: float, end: float, path: str | None = "A", kind: str = MEMBER
) -> tuple:
    return user_id, local_time_at(start), local_time_at(end), kind, path, INSIDE


def test_reconcile_flows_classifies_every_mismatch_type(spark, tmp_path):
    matching_rows = [make_visit("kim", 0, 10), make_visit("kim", 20, 30, None)]
    live_rows = [
        make_visit("kim", 40, 50),
        make_visit("kim", 60, 70),
        make_visit("kim", 100, 200),
        make_visit("Kim", 0, 10),
    ]
    batch_rows = [make_visit("kim", 40, 50, kind=VISITOR), make_visit("kim", 60, 100)]
    batch_rows += [
        make_visit("kim", 100.000001, 120),
        make_visit("kim", 150, 160),
        make_visit("kim", 200, 210),
    ]
    input_dfs = [
        make_dataframe(spark, matching_rows + rows, VISITS_SCHEMA)
        for rows in (live_rows, batch_rows)
    ]
    assert collect_sorted_rows(reconcile_flows(*input_dfs, str(tmp_path))) == [
        ("Kim", local_time_at(0), "live_only", local_time_at(10), None, 0),
        ("kim", local_time_at(0), "same", local_time_at(10), local_time_at(10), None),
        ("kim", local_time_at(20), "same", local_time_at(30), local_time_at(30), None),
        (
            "kim",
            local_time_at(40),
            "changed",
            local_time_at(50),
            local_time_at(50),
            None,
        ),
        (
            "kim",
            local_time_at(60),
            "changed",
            local_time_at(70),
            local_time_at(100),
            None,
        ),
        ("kim", local_time_at(100), "live_only", local_time_at(200), None, 2),
        ("kim", local_time_at(100.000001), "batch_only", None, local_time_at(120), 1),
        ("kim", local_time_at(150), "batch_only", None, local_time_at(160), 1),
        ("kim", local_time_at(200), "batch_only", None, local_time_at(210), 0),
    ]
    mismatches_df = spark.read.parquet(f"{tmp_path}/disagreeing_flows")
    assert mismatches_df.count() == 7
    assert (MEMBER, VISITOR) in collect_sorted_rows(
        mismatches_df, "live_user_type", "batch_user_type"
    )

    empty_df = make_dataframe(spark, [], VISITS_SCHEMA)
    assert reconcile_flows(empty_df, empty_df, str(tmp_path)).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/disagreeing_flows").isEmpty()


def test_overlap_counts_match_brute_force_with_hot_key_splitting(
    spark, tmp_path, split_hot_keys
):
    rng = random.Random(1)
    live_rows, batch_rows = (
        [
            make_visit(user_id, start, start + rng.choice([1, 2, 5, 40]))
            for user_id, num_visits in (("anonymous", 150), ("kim", 5))
            for start in rng.sample(range(400), num_visits)
        ]
        for _ in range(2)
    )
    expected = [
        (
            user_id,
            start,
            sum(
                other[0] == user_id and other[1] < end and other[2] > start
                for other in right
            ),
        )
        for left, right in ((live_rows, batch_rows), (batch_rows, live_rows))
        for user_id, start, end, *_ in left
        if not any(other[:2] == (user_id, start) for other in right)
    ]
    result_df = reconcile_flows(
        make_dataframe(spark, live_rows, VISITS_SCHEMA),
        make_dataframe(spark, batch_rows, VISITS_SCHEMA),
        str(tmp_path),
    )
    unmatched_df = result_df.dropna(subset="overlapping_flows")
    assert collect_sorted_rows(
        unmatched_df, "user_id", "start_time", "overlapping_flows"
    ) == sorted(expected)


def test_rejects_table_missing_required_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="batch flow table lacks the columns: user_id"):
        reconcile_flows(
            make_dataframe(spark, [], VISITS_SCHEMA), spark.range(1), str(tmp_path)
        )


def test_streaming_and_batch_jobs_run_concurrently(spark, monkeypatch, tmp_path):
    barrier = threading.Barrier(2, timeout=30)

    def make_stub_job(end: float):
        def job(spark, data_dir):
            barrier.wait()
            return make_dataframe(
                spark,
                [("ann", local_time_at(0), local_time_at(end), MEMBER, "A", INSIDE)],
                VISITS_SCHEMA,
            )

        return job

    monkeypatch.setattr("roamtrace.queries.live.stream_flows", make_stub_job(60))
    monkeypatch.setattr("roamtrace.queries.visits.flow_summary", make_stub_job(90))
    result_df = reconcile_live_flows(spark, "unused", str(tmp_path))
    assert collect_sorted_rows(result_df, "status", "live_end", "batch_end") == [
        ("changed", local_time_at(60), local_time_at(90))
    ]
