"""Verify the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from roamtrace.config import INSIDE, MEMBER, REPORT_TIME
from roamtrace.operators.debounce import debounce
from roamtrace.operators.timeline import (
    HOT_KEY_ROWS_SETTING,
    ROWS_PER_TASK_SETTING,
    HotKeys,
    Timeline,
    asof_join,
    row_number,
)
from roamtrace.plans.events import ZoneLookup, resolve_users, extract_valid_events
from roamtrace.plans.flows import summarize_flows, summarize_located
from roamtrace.queries import (
    archive,
    loading,
    movement,
    occupancy,
    reports,
    usage,
    visits,
)
from roamtrace.queries.movement import build_route_table
from roamtrace.queries.reports import TOP_LISTS, report_rows
from roamtrace.session import get_checkpoint_dir
from roamtrace.sources.log_store import IngestTimeRange
from roamtrace.storage.files import Location
from roamtrace.storage.scratch import materialize
from tests.comparing import read_table, collect_sorted_rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return get_executed_plan(df)


@pytest.fixture
def one_busy_device(spark, configure) -> DataFrame:
    """Return events, half from one device, with auto-broadcast off and low skew thresholds."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    device = (
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 1_000).cast("string")
    )
    return spark.range(0, 40_000, numPartitions=8).select(
        F.xxhash64("id").alias("seq"),
        device.alias("client_mac"),
        F.lit(None).cast("string").alias("account"),
    )


def test_time_range_and_job_filters_are_pushed_down(spark, data_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    week = IngestTimeRange.before(REPORT_TIME)
    plan = get_executed_plan(
        extract_valid_events(loading.log_range_scan(spark, data_dir))
    )
    assert "EqualTo(job,syslog_raw)" in plan
    assert f"GreaterThanOrEqual(ingest_ns,{week.start_ns})" in plan
    assert f"LessThan(ingest_ns,{week.end_ns})" in plan


def test_forecast_pushes_down_start_time_filter(spark, data_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1_000)
    assert "GreaterThanOrEqual(start_time" in get_executed_plan(
        usage.zone_load_forecast(spark, data_dir)
    )


def test_routes_are_counted_without_sorting(spark, data_dir):
    assert "Sort" not in get_executed_plan(
        build_route_table(read_table(spark, data_dir, "flow_archive"))
    )


def test_report_scans_flow_archive_three_times(spark, data_dir, monkeypatch):
    plans = []

    def materialize_spy(df: DataFrame, name: str) -> DataFrame:
        plans.append(get_executed_plan(df))
        return materialize(df, name)

    monkeypatch.setattr(reports, "materialize", materialize_spy)
    monkeypatch.setattr(reports, "TOP_LISTS", {"hub_zones": TOP_LISTS["hub_zones"]})
    archive_df = read_table(spark, data_dir, "flow_archive")
    report_df = report_rows(archive_df, read_table(spark, data_dir, "zones"))
    assert "".join([*plans, get_executed_plan(report_df)]).count("flow_archive") == 3


def test_flow_summary_scans_raw_logs_once(spark, data_dir, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    plans.append(get_executed_plan(visits.flow_summary(spark, data_dir)))
    assert "".join(plans).count("line:string") == 1


def test_label_lookup_avoids_join_and_shuffle(spark, data_dir):
    plan = get_executed_plan(archive.flow_features(spark, data_dir))
    assert "Join" not in plan and "hashpartitioning" not in plan


def test_job_cleans_up_scratch_files(spark, data_dir, tmp_path):
    scratch_dir = Location(spark, get_checkpoint_dir(spark))
    initial_entries = scratch_dir.child_names()
    assert not visits.flow_summary(spark, data_dir, str(tmp_path)).isEmpty()
    assert scratch_dir.child_names() == initial_entries


def test_each_required_regex_runs_once_per_line(spark, data_dir):
    log_df = read_table(spark, data_dir, "syslog_lines")
    assert get_executed_plan(extract_valid_events(log_df)).count("regexp_extract") == 8
    assert (
        get_executed_plan(visits.classify_inout(spark, data_dir)).count(
            "regexp_extract"
        )
        == 3
    )


def test_summarize_flows_uses_two_shuffles_and_no_python_udfs(spark, data_dir):
    log_df = read_table(spark, data_dir, "syslog_lines")
    model = ZoneLookup(read_table(spark, data_dir, "access_points"))
    plan = get_executed_plan(summarize_flows(log_df, model))
    assert re.findall(r"\bExchange (\w+)", plan) == ["hashpartitioning"] * 2
    assert not re.search("Python|Arrow|Pandas", plan)


def test_statistics_prune_unused_columns(spark, data_dir):
    assert "struct<zone_flow:string>" in get_executed_plan(
        movement.zone_first_visits(spark, data_dir)
    )


def test_resolve_users_uses_skew_join_when_owners_are_not_broadcast(one_busy_device):
    owners_df = one_busy_device.groupBy("client_mac").agg(
        F.max("client_mac").alias("user_id")
    )
    resolved_df = resolve_users(one_busy_device, materialize(owners_df, "owners"))
    assert "skew=true" in get_final_plan(resolved_df)


def test_join_with_materialized_aggregate_uses_skew_join(one_busy_device):
    counts_df = materialize(one_busy_device.groupBy("client_mac").count(), "sizes")
    assert "skew=true" in get_final_plan(
        one_busy_device.join(counts_df, "client_mac", "left")
    )


@pytest.mark.parametrize("size", [4_000, 16_000])
@pytest.mark.parametrize("shared_every", [3, 1_000_000])
def test_sort_partition_size_stays_bounded_as_input_grows(
    spark, configure, split_hot_keys, size, shared_every
):
    configure(ROWS_PER_TASK_SETTING, 500)
    seq = F.col("id")
    user = F.when(seq % shared_every == 0, -1).otherwise(F.floor(seq / 10))
    time = F.timestamp_add(
        "SECOND", seq * 10, F.lit("2024-03-11").cast("timestamp_ntz")
    )
    df = spark.range(size).select(
        seq.alias("seq"), user.alias("user"), time.alias("time")
    )

    def get_max_partition_rows(result_df: DataFrame) -> int:
        return max(
            collect_sorted_rows(
                result_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )[0]

    numbered_df = (
        Timeline.of(df, ["user"], ["time"]).annotate(position=row_number()).rows
    )
    assert get_max_partition_rows(numbered_df.where("position > 0")) <= 1_000
    expected_position = F.row_number().over(Window.partitionBy("user").orderBy("time"))
    assert collect_sorted_rows(numbered_df, "seq", "position") == collect_sorted_rows(
        df.select("seq", expected_position)
    )
    debounced_df = debounce(df, "user", "time", "seq", 7.5)
    assert get_max_partition_rows(debounced_df.where("user >= 0")) <= 1_000
    assert collect_sorted_rows(debounced_df, "seq") == collect_sorted_rows(df, "seq")


def test_debounce_avoids_one_group_per_short_burst(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    seq = F.col("id")
    # Two users each associate once per minute and retry within the same second.
    minute = F.floor(seq / 4)
    time = F.timestamp_add("MINUTE", minute, F.lit("2024-03-11").cast("timestamp_ntz"))
    df = spark.range(2_000).select(
        seq.alias("seq"), (seq % 2).alias("user"), time.alias("time")
    )
    debounced_df = debounce(df, "user", "time", "seq", 7.5)
    assert sorted(debounced_df.toArrow()["seq"].to_pylist()) == [
        n for n in range(2_000) if n % 4 < 2
    ]
    plan_node = debounced_df._jdf.queryExecution().executedPlan()
    while "Aggregate" not in plan_node.nodeName():
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() == 2


def _make_skewed_df(spark, num_rows: int, hot_key_rows: int) -> DataFrame:
    seq = F.col("id")
    user = F.when(seq < hot_key_rows, -1).otherwise(seq)
    return spark.range(num_rows).select(
        user.alias("user"), (num_rows - seq).alias("time")
    )


def test_key_over_twice_the_task_size_is_split_despite_few_shuffle_partitions(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    configure(HOT_KEY_ROWS_SETTING, 400)
    configure(ROWS_PER_TASK_SETTING, 500)
    timeline = Timeline.of(_make_skewed_df(spark, 4_000, 1_900), ["user"], ["time"])
    numbered_df = timeline.annotate(position=row_number()).rows.where("user = -1")
    assert (
        max(
            collect_sorted_rows(
                numbered_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )[0]
        <= 1_000
    )
    assert collect_sorted_rows(numbered_df, "time", "position") == [
        (2_100 + n, n) for n in range(1, 1_901)
    ]


def test_hot_key_sort_parallelism_scales_with_row_count(spark, configure):
    configure("spark.sql.shuffle.partitions", 2)
    configure(HOT_KEY_ROWS_SETTING, 400)
    configure(ROWS_PER_TASK_SETTING, 500)
    timeline = Timeline.of(_make_skewed_df(spark, 6_000, 5_000), ["user"], ["time"])
    # Each sort task writes its blocks to a separate file.
    materialized_df = spark.read.parquet(*timeline.rows.inputFiles())
    assert (
        max(
            collect_sorted_rows(
                materialized_df.groupBy(F.input_file_name()).count(), "count"
            )
        )[0]
        <= 1_000
    )
    numbered_df = timeline.annotate(position=row_number()).rows.where("user = -1")
    assert collect_sorted_rows(numbered_df, "time", "position") == [
        (1_000 + n, n) for n in range(1, 5_001)
    ]


def _max_partition_size(df: DataFrame) -> int:
    return max(
        Counter(df.select(F.spark_partition_id()).toArrow()[0].to_pylist()).values()
    )


@pytest.mark.parametrize("large", [0, 900])
def test_asof_join_sizes_partitions_for_both_inputs(spark, configure, large):
    configure(HOT_KEY_ROWS_SETTING, 400)
    configure(ROWS_PER_TASK_SETTING, 500)
    num_rows = 500 * max(spark.sparkContext.defaultParallelism, 8)
    left_df = _make_skewed_df(spark, num_rows, large).withColumn("seq", F.col("time"))
    right_df = left_df.withColumnRenamed("seq", "mark")
    joined = asof_join(
        left_df, right_df, ["user"], "time", "seq", HotKeys.find(left_df, ["user"])
    )
    assert joined.split == bool(large)
    # Double the count: each left row has one matching right row, sorted by the same task.
    assert 2 * _max_partition_size(joined.rows) <= (1_000 if large else 750)
    assert collect_sorted_rows(joined.rows, "seq", "mark") == [
        (n, n) for n in range(1, num_rows + 1)
    ]


@pytest.fixture
def many_visits(spark, configure, split_hot_keys) -> Timeline:
    """Return 3,000 two-event visits for one user, with a single shuffle partition configured."""
    configure("spark.sql.shuffle.partitions", 1)
    configure(ROWS_PER_TASK_SETTING, 500)
    seq = F.col("id")
    midnight = F.lit("2024-03-11").cast("timestamp_ntz")
    events_df = spark.range(6_000).select(
        F.lit("shared").alias("user_id"),
        (F.floor(seq / 2) + 1).alias("flow_no"),
        F.timestamp_add("MINUTE", seq, midnight).alias("local_time"),
        F.when(seq % 2 == 0, "A").otherwise("C").alias("zone"),
        F.lit(INSIDE).alias("inout"),
        F.lit(MEMBER).alias("user_type"),
    )
    return Timeline.of(events_df, ["user_id"], ["local_time"]).within("flow_no")


def test_visit_merge_parallelism_scales_with_visit_count(many_visits):
    flows_df = summarize_located(many_visits)
    assert _max_partition_size(flows_df) <= 500
    assert (
        collect_sorted_rows(flows_df, "zone_flow", "duration")
        == [("A → C", "00:01:00")] * 3_000
    )


def test_stay_path_merge_parallelism_scales_with_visit_count(many_visits):
    paths_df = occupancy.paths_without_short_stays(many_visits)
    assert _max_partition_size(paths_df) <= 500
    assert (
        collect_sorted_rows(paths_df, "clean_flow", "removed_stays")
        == [("A → C", 0)] * 3_000
    )


def test_occupancy_parallelism_scales_with_user_count(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", 1)
    configure(ROWS_PER_TASK_SETTING, 500)
    stays_df = spark.range(3_000).select(
        F.lit("A").alias("zone"),
        F.col("id").alias("user_id"),
        F.lit("2024-03-11 09:10:00").cast("timestamp_ntz").alias("enter_time"),
        F.lit("2024-03-11 09:25:00").cast("timestamp_ntz").alias("leave_time"),
    )
    occupancy_df = occupancy.occupancy_by_slot(stays_df)
    assert collect_sorted_rows(occupancy_df, "users", "person_seconds") == [
        (3_000, 900_000),
        (3_000, 1_800_000),
    ]
    partition_counts = re.findall(
        r"hashpartitioning\(.*user_id#\w+, (\d+)\)", get_executed_plan(occupancy_df)
    )
    assert len(partition_counts) == 1 and int(partition_counts[0]) >= 6_000 / 500
