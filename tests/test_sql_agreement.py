"""Verify that queries expressible in plain SQL match their DuckDB reference results."""

from __future__ import annotations

import inspect
from importlib.resources import files

import pytest

from roamtrace.queries import (
    archive,
    diagnostics,
    habits,
    loading,
    movement,
    occupancy,
    usage,
    visits,
)
from roamtrace.queries.catalog import QUERIES
from tests.comparing import assert_same_rows, query_duckdb
from tests.made_up import write_data_folder


def get_queries_with_sql(*modules) -> list:
    """Return queries that have a reference SQL file, optionally filtered to the given modules."""
    return [
        query
        for name, query in QUERIES.items()
        if (not modules or inspect.getmodule(query) in modules)
        and (files("roamtrace.queries.sql") / f"{name}.sql").is_file()
    ]


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def assert_matches_sql(spark, query, data_dir: str) -> None:
    result_df = query(spark, data_dir)
    assert_same_rows(result_df, query_duckdb(query.__name__, data_dir))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


@parametrize_queries(
    *get_queries_with_sql(usage, movement, diagnostics),
    archive.flow_archive_audit,
    archive.flow_features,
    habits.next_zone_model,
    occupancy.daily_peak_occupancy,
    loading.device_registry_upsert,
    visits.user_events,
    visits.flag_spikes,
    visits.flow_summary,
    visits.guarded_flow_summary,
    occupancy.zone_stays,
    occupancy.short_stay_free_paths,
)
def test_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, awkward_dir, split_hot_keys, query
):
    assert_matches_sql(spark, query, awkward_dir)
