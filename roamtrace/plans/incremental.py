"""Incrementally update the flow table as lines arrive, without reprocessing the whole log.

No dependency crosses the association that starts a flow: it always survives debouncing, later
events attach to it or to its successors, and spikes are detected within a flow. A user's flows are
therefore recomputed only from their *rebuild point*, the last flow start before the earliest event
added to or removed from that user.

For in-order lines, that is the start of the user's latest flow, whose events are kept in state.
Earlier loads are scanned only for late-arriving lines, device ownership changes and users without
a flow, and then only from the day of the rebuild point onwards.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roamtrace import schemas
from roamtrace.config import DEFAULT_RULES, SiteRules
from roamtrace.operators.timeline import HotKeys
from roamtrace.plans.events import (
    BY_ADDRESS,
    ZoneModel,
    get_latest_logins,
    assign_zones,
    extract_logins,
    resolve_users,
    extract_valid_events,
)
from roamtrace.plans.flows import (
    FLOW_KEY,
    attach_to_flows,
    is_located,
    get_kept_associations,
    mark_spikes,
    sessionize,
    summarize_located,
)
from roamtrace.session import run_concurrently
from roamtrace.storage.outputs import LayeredTable, OutputFolder, Snapshot, Snapshots
from roamtrace.storage.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)

# Number of hash buckets used to cluster each day's stored events by account or device.
_NUM_BUCKETS = 4_096

# Number of buckets that share one lower bound on `day`, which keeps the pushdown filter small.
_BUCKETS_PER_CONDITION = 256

_NUMBERED_FLOWS_SCHEMA = f"{schemas.FLOWS_SCHEMA}, flow_no bigint"
_FLOW_STARTS_SCHEMA = "user_id string, flow_no bigint, opened_at timestamp_ntz"


@dataclass(frozen=True)
class _StateTable:
    """A layered table at the version recorded in a snapshot's metadata under the key `note`."""

    table: LayeredTable
    state: Snapshot
    note: str

    def read(self) -> DataFrame:
        return self.table.read(self.state.notes.get(self.note, []))

    def replace(self, keys: DataFrame, rows: DataFrame) -> None:
        layers = self.state.notes.get(self.note, [])
        self.state.notes[self.note] = self.table.replace_keys(layers, keys, rows)


@dataclass(frozen=True)
class IncrementalFlows:
    """An incremental flow table: after every load, `flows()` matches a full recomputation.

    Under `root`, `loads` holds each load's parsed events. Their users are left unresolved because
    a later login can change a device's owner. Four tables are stored in layers, to which a load
    appends only its changes: `flows`, `openings` (flow starts), `open_events` (the events of each
    user's latest flow) and `devices`. `state` holds snapshots listing the layers and completed
    loads, so that all of these are committed atomically.
    """

    spark: SparkSession
    root: str
    model: ZoneModel
    rules: SiteRules = DEFAULT_RULES

    @property
    def _folder(self) -> OutputFolder:
        return OutputFolder(self.spark, self.root)

    @property
    def _states(self) -> Snapshots:
        return Snapshots(self.spark, (self._folder / "state").path)

    @property
    def _flows(self) -> LayeredTable:
        return LayeredTable(
            self._folder / "flows",
            "user_id",
            _NUMBERED_FLOWS_SCHEMA,
            position="flow_no",
        )

    def _table(
        self,
        state: Snapshot,
        name: str,
        key: str,
        schema: StructType | str,
        position_col: str | None = None,
    ) -> _StateTable:
        table = LayeredTable(self._folder / name, key, schema, position=position_col)
        return _StateTable(table, state, name)

    def flows(self) -> DataFrame:
        state = self._states.current()
        return self._flows.read(state.notes["layers"] if state else []).drop("flow_no")

    def finished_loads(self) -> list[str]:
        state = self._states.current()
        return state.notes["loads"] if state else []

    def load(self, name: str, lines: DataFrame) -> None:
        """Ingest new `lines`, unless a load with this name has already completed."""
        previous_state = self._states.current()
        metadata = previous_state.notes if previous_state else {"loads": []}
        if name in metadata["loads"]:
            logger.info("The load %s is already finished", name)
            return
        lines = lines.select("seq", "line")
        load_no = len(metadata["loads"])
        # Overwrite the partition, since a failed load may have left events under the same number.
        stored_events = _cluster_by_day_and_bucket(
            extract_valid_events(lines, self.rules)
        )
        stored_events = self._folder.replace_partition(
            "loads", stored_events, "load_no", load_no
        )
        history = self._folder.read("loads", stored_events.schema).where(
            F.col("load_no") < load_no
        )

        metadata = {**metadata, "loads": [*metadata["loads"], name]}
        with scratch_scope(), self._states.publish(**metadata) as state:
            observations = materialize(
                _build_device_observations(
                    extract_logins(lines, self.rules), stored_events
                ),
                "sightings",
            )
            devices = self._table(state, "devices", "client_mac", observations.schema)
            owners, ownership_changes = _update_devices(devices, observations)
            new_events = resolve_users(stored_events, owners).drop(
                "handle", "day", "bucket", "named_by"
            )

            flow_starts = self._table(
                state, "openings", "user_id", _FLOW_STARTS_SCHEMA, "flow_no"
            )
            open_events = self._table(
                state, "open_events", "user_id", new_events.schema
            )
            rebuild_points = _find_rebuild_points(
                new_events, ownership_changes, flow_starts.read()
            )
            rebuild_points = state.replace("reworked_users", rebuild_points)

            events = new_events
            if previous_state:
                buffered_events = open_events.read().join(
                    rebuild_points.where("is_open"), "user_id", "left_semi"
                )
                historical_events = _find_events_to_rebuild(
                    history, rebuild_points.where(~F.col("is_open")), devices.read()
                )
                events = new_events.unionByName(buffered_events).unionByName(
                    historical_events.select(*new_events.columns)
                )
            events = materialize(events, "events")

            flows, new_flow_starts = self._rebuild(events, rebuild_points)
            run_concurrently(
                self.spark,
                partial(
                    _StateTable(self._flows, state, "layers").replace,
                    rebuild_points,
                    flows,
                ),
                partial(flow_starts.replace, rebuild_points, new_flow_starts),
                partial(
                    open_events.replace,
                    rebuild_points,
                    _filter_latest_flow_events(events, new_flow_starts),
                ),
            )

    def _rebuild(
        self, events: DataFrame, rebuild_points: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the flows and flow starts of `events`, resuming numbering at `rebuild_points`.

        Zero-duration flows appear only in the flow starts, since they still consume a flow number.
        """
        hot_keys = HotKeys.find(events, ["user_id"])
        flow_offsets = rebuild_points.select(
            "user_id", (F.col("flow_no") - 1).alias("skipped")
        )
        sessions = materialize(
            sessionize(get_kept_associations(events, self.rules, hot_keys), self.rules)
            .rows.join(flow_offsets, "user_id")
            .withColumn("flow_no", F.col("flow_no") + F.col("skipped"))
            .drop("skipped"),
            "sessions",
        )
        zoned_events = assign_zones(events, self.model, self.rules)
        flagged_events = mark_spikes(
            attach_to_flows(zoned_events, sessions, self.rules, hot_keys)
        )
        flow_no = F.substring_index("flow", "_flow", -1).cast("bigint")
        return (
            summarize_located(flagged_events.where(is_located())).withColumn(
                "flow_no", flow_no
            ),
            sessions.groupBy(*FLOW_KEY).agg(F.min("local_time").alias("opened_at")),
        )


# Device state: the latest login and `first_event`, the time of the device's first event without an
# account. Only events without an account are reassigned when the owner changes.


def _same_device() -> Column:
    return F.col("client_mac").eqNullSafe(F.col("device"))


def _build_device_observations(new_logins: DataFrame, events: DataFrame) -> DataFrame:
    """Return each device's latest login and `first_event` in one load, as separate rows."""
    anonymous_by_device = events.where(F.isnull("account")).groupBy("client_mac")
    first_events = anonymous_by_device.agg(F.min("local_time").alias("first_event"))
    return get_latest_logins(new_logins).unionByName(
        first_events, allowMissingColumns=True
    )


def _update_devices(
    devices: _StateTable, observations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert changed devices; return the observed devices' current state and ownership changes."""
    observed_devices = observations.select(F.col("client_mac").alias("device"))
    previous = materialize(
        devices.read().join(observed_devices, _same_device(), "left_semi"), "former"
    )
    unioned = previous.unionByName(observations)
    current = materialize(
        unioned.groupBy(F.col("client_mac").alias("device"))
        .agg(F.min("first_event").alias("first_event"))
        .join(
            get_latest_logins(unioned.where(F.isnotnull("user_id"))),
            _same_device(),
            "left",
        )
        .withColumn("client_mac", F.col("device"))
        .select(*previous.columns),
        "devices",
    )
    changed = current.subtract(previous)
    devices.replace(changed, changed)
    return current, _find_ownership_changes(previous, current)


def _find_ownership_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the old and new owner of each reassigned device, with its first affected event time.

    If a device had no owner, its MAC address was the user ID.
    """
    previous_owners = previous.where(F.isnotnull("first_event")).select(
        "client_mac", "user_id", "first_event"
    )
    affected_users = F.array_compact(
        F.array("user_id", F.coalesce("former", "client_mac"))
    )
    return (
        current.join(
            previous_owners.toDF("device", "former", "local_time"), _same_device()
        )
        .where(~F.col("user_id").eqNullSafe(F.col("former")))
        .select(F.explode(affected_users).alias("user_id"), "local_time")
    )


# Find each user's rebuild point and the events to reprocess.


def _find_rebuild_points(
    new_events: DataFrame, ownership_changes: DataFrame, flow_starts: DataFrame
) -> DataFrame:
    """Return the timestamp (`since`) and `flow_no` to rebuild from for each affected user.

    `is_open` means the events of the user's latest flow are the only history needed. If no flow
    starts before the first change, there is no earlier association for an event to attach to.
    """
    changes = (
        new_events.select("user_id", "local_time", F.lit(False).alias("handed_over"))
        .union(ownership_changes.withColumn("handed_over", F.lit(True)))
        .groupBy("user_id")
        .agg(
            F.min("local_time").alias("changed_at"),
            F.max("handed_over").alias("handed_over"),
        )
    )
    starts_before_change = F.col("opened_at") < F.col("changed_at")
    rebuild_flow_no = F.max(F.when(starts_before_change, F.col("flow_no")))
    all_start_before_change = F.bool_and(starts_before_change.eqNullSafe(True))
    return (
        changes.join(flow_starts, "user_id", "left")
        .groupBy("user_id", "changed_at", "handed_over")
        .agg(
            F.coalesce(
                F.max(F.when(starts_before_change, F.col("opened_at"))), "changed_at"
            ).alias("since"),
            F.coalesce(rebuild_flow_no, F.lit(1)).alias("flow_no"),
            (all_start_before_change & ~F.col("handed_over")).alias("is_open"),
        )
    )


def _filter_latest_flow_events(events: DataFrame, flow_starts: DataFrame) -> DataFrame:
    latest_starts = flow_starts.groupBy("user_id").agg(
        F.max("opened_at").alias("opened_at")
    )
    return (
        events.join(materialize(latest_starts, "latest"), "user_id")
        .where(F.col("local_time") >= F.col("opened_at"))
        .select(*events.columns)
    )


def _day(time_col: str) -> Column:
    return F.unix_date(F.col(time_col).cast("date"))


def _bucket() -> Column:
    return F.pmod("handle", F.lit(_NUM_BUCKETS))


def _cluster_by_day_and_bucket(events: DataFrame) -> DataFrame:
    """Sort events by `day` and `bucket` within partitions, so scans can skip most row groups."""
    return (
        events.withColumn("handle", F.xxhash64(F.coalesce("account", "client_mac")))
        .withColumns({"day": _day("local_time"), "bucket": _bucket()})
        .sortWithinPartitions("day", "bucket")
    )


def _find_events_to_rebuild(
    history: DataFrame, rebuild_points: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return the historical events that now resolve to these users, from each user's `since` on."""
    users = rebuild_points.select("user_id", "since")
    owners = devices.select(
        "client_mac", F.coalesce("user_id", "client_mac").alias("user_id")
    )
    user_devices = materialize(owners.join(users, "user_id"), "held")
    lookup_keys = (
        users.select(F.xxhash64("user_id"), "since")
        .union(user_devices.select(F.xxhash64("client_mac"), "since"))
        .toDF("handle", "since")
    )
    join_condition = (F.col("handle") == F.col("wanted")) & (
        F.col("local_time") >= F.col("since")
    )
    candidates = history.where(_build_pushdown_filter(lookup_keys)).join(
        lookup_keys.withColumnRenamed("handle", "wanted"), join_condition, "left_semi"
    )
    return (
        resolve_users(candidates, user_devices)
        # `user_devices` has all of these users' devices, so unmatched ones belong to other users.
        .where(F.col("named_by") != BY_ADDRESS)
        .join(users, "user_id")
        .where(F.col("local_time") >= F.col("since"))
    )


def _build_pushdown_filter(lookup_keys: DataFrame) -> Column:
    """Build a Parquet pushdown filter on `bucket` and `day` that retains all required events."""
    per_bucket = lookup_keys.groupBy(_bucket()).agg(F.min(_day("since"))).collect()
    min_days = sorted((day, bucket) for bucket, day in per_bucket)
    condition = F.lit(False)
    for start in range(0, len(min_days), _BUCKETS_PER_CONDITION):
        days, buckets = zip(
            *min_days[start : start + _BUCKETS_PER_CONDITION], strict=True
        )
        condition |= F.col("bucket").isin(*buckets) & (F.col("day") >= days[0])
    return condition
