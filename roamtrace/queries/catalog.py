"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roamtrace.queries import (
    archive,
    diagnostics,
    habits,
    learning,
    live,
    loading,
    movement,
    occupancy,
    reconciling,
    reports,
    tracks,
    usage,
    visits,
)

_LOG_MODULES = (visits, loading, reports, occupancy, diagnostics, learning, tracks)
_STREAMING_MODULES = (live, reconciling)
_ARCHIVE_MODULES = (archive, usage, movement, habits)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (*_LOG_MODULES, *_STREAMING_MODULES, *_ARCHIVE_MODULES)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if name[0] != "_" and "data_dir" in inspect.signature(query).parameters
}
