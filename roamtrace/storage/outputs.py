"""Job outputs: tables overwritten on rerun, and state updated incrementally across runs."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roamtrace.storage.files import Location
from roamtrace.storage.scratch import materialize

# A job's output directory: plain Parquet tables that are overwritten on rerun.
#
# Spark's `overwrite` mode deletes the old data before writing the new data. Here the new data is
# fully staged first and the previous version is archived; see `Location.replace_with`.


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory. Only the job's own fixed-name tables are modified."""

    spark: SparkSession
    root: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, self.root) / name

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read a table, first completing any overwrite left pending by an interrupted run."""
        location = self / table
        location.parent.recover()
        location.recover()
        return self.spark.read.schema(schema).parquet(location.path)

    def create_if_missing(self, table: str, rows: DataFrame, partition_by: str) -> None:
        """Atomically create the table from `rows` if it does not exist."""
        (self / table).parent.recover()
        if not (self / table).exists():
            with (self / table).drafted() as staging:
                rows.write.parquet(staging.path, partitionBy=partition_by)

    def append(self, table: str, rows: DataFrame, partition_by: str) -> None:
        rows.write.parquet((self / table).path, mode="append", partitionBy=partition_by)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with `rows` and return the stored rows."""
        with (self / table).drafted() as staging:
            rows.write.parquet(staging.path)
        return self.spark.read.schema(rows.schema).parquet((self / table).path)

    def replace_partition(
        self, table: str, rows: DataFrame, partition_col: str, value: dt.date | int
    ) -> DataFrame:
        """Overwrite one partition, even if `rows` is empty, and return its stored rows."""
        return self.replace(
            f"{table}/{partition_col}={value}", rows.drop(partition_col)
        )

    def replace_partitions(
        self, tables: Sequence[str], rows: DataFrame, partition_col: str
    ) -> list[str]:
        """Overwrite partitions of `tables` in one pass, routing each row by its `table` column.

        Every `partition_col` value present is overwritten in all of the tables, including those
        with no rows for it. Other partitions are unchanged. Returns the partition values written.
        """
        staging = Location(self.spark, self.root).unique_child("_draft")
        try:
            rows.write.parquet(staging.path, partitionBy=["table", partition_col])
            staged_tables = {table: staging / f"table={table}" for table in tables}
            partitions = {
                name
                for source in staged_tables.values()
                for name in source.child_names()
            }
            for table, source in staged_tables.items():
                target = (self / table).make_folder()
                for name in partitions:
                    (target / name).replace_with((source / name).make_folder())
        finally:
            staging.discard()
        return [name.removeprefix(f"{partition_col}=") for name in partitions]


# State that is derived from its previous version and must stay readable if a run is interrupted.
#
# Each snapshot is written to its own versioned directory and becomes visible once its commit marker
# is written. Readers use the latest committed snapshot. Only one job may write at a time.

_PREFIX = "snapshot-"
_COMMIT_FILE = "_COMMITTED.json"


@dataclass(frozen=True)
class Snapshot(OutputFolder):
    """One state version: a directory of tables and the metadata (`notes`) committed with them."""

    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshots:
    """The versioned snapshots under one root directory."""

    spark: SparkSession
    root: str

    def _names(self) -> list[str]:
        names = Location(self.spark, self.root).child_names()
        return [name for name in names if name.startswith(_PREFIX)]

    def current(self) -> Snapshot | None:
        """Return the latest committed snapshot, or None if there is none."""
        for name in reversed(self._names()):
            snapshot_dir = Location(self.spark, self.root) / name
            if (snapshot_dir / _COMMIT_FILE).exists():
                metadata = json.loads((snapshot_dir / _COMMIT_FILE).read_text())
                return Snapshot(self.spark, snapshot_dir.path, metadata)
        return None

    @contextmanager
    def publish(self, **metadata: Any) -> Iterator[Snapshot]:
        """Yield an empty snapshot to write to, and commit it if the block succeeds.

        The previous snapshot is retained for in-flight readers. Older snapshots are deleted if
        this run wrote them; those from earlier runs are left to the site's retention policy.
        """
        root = Location(self.spark, self.root)
        existing_names = self._names()
        version = int(existing_names[-1].split("-")[1]) + 1 if existing_names else 1
        snapshot_dir = root.unique_child(f"{_PREFIX}{version:010d}")
        snapshot = Snapshot(self.spark, snapshot_dir.path, metadata)
        try:
            yield snapshot
        except BaseException:
            snapshot_dir.discard()
            raise
        (snapshot_dir / _COMMIT_FILE).write_text(
            json.dumps(snapshot.notes, ensure_ascii=False)
        )
        for name in existing_names[:-1]:
            (root / name).discard()


@dataclass(frozen=True)
class LayeredTable:
    """A merge-on-read table that replaces rows by key without rewriting unchanged keys.

    Each update writes a *layer*: a directory with the changed keys and their new rows. A table
    version is a list of layer names, stored in a snapshot's `notes`. Once `max_layers` is reached,
    the next update compacts them into one. Key comparisons are null-safe.

    If a `position` column orders each key's rows, an update gives a start position per key. Rows
    at or after that position are replaced, and earlier rows are retained.
    """

    root: Location
    key: str
    schema: StructType | str
    max_layers: int = 16
    position: str | None = None

    @property
    def _change_columns(self) -> list[str]:
        return [self.key, self.position] if self.position else [self.key]

    def read(self, layers: Sequence[str]) -> DataFrame:
        """Read and merge `layers`, excluding rows superseded by a later layer."""
        spark = self.root.spark
        if not layers:
            return spark.createDataFrame([], self.schema).limit(0)
        layer_paths = [(self.root / name).path for name in layers]
        layer_dfs = [
            spark.read.schema(self.schema).parquet(f"{path}/rows")
            for path in layer_paths
        ]
        if len(layers) == 1:
            return layer_dfs[0]
        key_reader = spark.read.schema(
            layer_dfs[0].select(*self._change_columns).schema
        )
        changed_key_dfs = [
            key_reader.parquet(f"{path}/keys").withColumn("_changed", F.lit(i))
            for i, path in enumerate(layer_paths[1:], start=1)
        ]
        position = F.col(self.position) if self.position else F.lit(0)
        # For each layer and key, find the lowest position superseded by a later layer.
        cutoffs = [
            F.min(F.when(F.col("_changed") > i, position))
            for i in range(len(layer_dfs))
        ]
        cutoffs_by_key = (
            reduce(DataFrame.union, changed_key_dfs)
            .groupBy(F.col(self.key).alias("_key"))
            .agg(F.array(*cutoffs).alias("_ends"))
        )
        cutoff = F.col("_ends")[F.col("_layer")]
        join_condition = F.col(self.key).eqNullSafe(F.col("_key"))
        indexed_dfs = [
            df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layer_dfs)
        ]
        return (
            reduce(DataFrame.union, indexed_dfs)
            .join(materialize(cutoffs_by_key, "changes"), join_condition, "left")
            .where(F.isnull(cutoff) | (position < cutoff))
            .select(*layer_dfs[0].columns)
        )

    def replace_keys(
        self, layers: Sequence[str], keys: DataFrame, rows: DataFrame
    ) -> list[str]:
        """Write a new version that replaces the rows for `keys` with `rows`; return its layers."""
        new_layer = self.root.unique_child("layer")
        if not layers:
            rows.write.parquet(f"{new_layer.path}/rows")
        elif len(layers) < self.max_layers:
            rows.write.parquet(f"{new_layer.path}/rows")
            keys.select(*self._change_columns).write.parquet(f"{new_layer.path}/keys")
        else:
            rows.unionByName(self._unchanged(layers, keys)).write.parquet(
                f"{new_layer.path}/rows"
            )
            # Keep the just-compacted layers for in-flight readers; delete this run's older ones.
            for name in set(self.root.child_names()) - {*layers, new_layer.name}:
                (self.root / name).discard()
            layers = []
        return [*layers, new_layer.name]

    def _unchanged(self, layers: Sequence[str], keys: DataFrame) -> DataFrame:
        change = F.col("_change")
        is_replaced = F.col(self.key).eqNullSafe(change[self.key])
        if self.position:
            is_replaced &= F.col(self.position) >= change[self.position]
        changed_keys = keys.select(F.struct(*self._change_columns).alias("_change"))
        return self.read(layers).join(changed_keys, is_replaced, "left_anti")
