"""Parse raw log lines into events and resolve each event to a user.

`lines` always means a DataFrame with a `line` column and a non-null `seq` column of any sortable
type, which breaks ties between lines with the same timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamtrace.config import ASSOCIATION, DEFAULT_RULES, INSIDE, OUTSIDE, SiteRules
from roamtrace.functions import fields
from roamtrace.functions.times import to_micros
from roamtrace.operators.reshape import with_columns_no_pushdown
from roamtrace.operators.timeline import BLOCK_COLUMN, Timeline, row_number
from roamtrace.storage.scratch import materialize

EVENT_ORDER = ("local_time", "seq")

# Values of `named_by`: the rule that resolved the event's user.
BY_IDENTITY = "identity"
BY_DEVICE = "device"
BY_ADDRESS = "address"


def with_order_key(entries: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Materialize a source without `seq` as `lines`, breaking timestamp ties by `order_cols`.

    `order_cols` should distinguish different lines. The trailing row ID then only orders identical
    lines, so results do not depend on how the source was partitioned.
    """
    materialized = materialize(
        entries.withColumn("row_id", F.monotonically_increasing_id()), "lines"
    )
    return materialized.select(F.struct(*order_cols, "row_id").alias("seq"), "line")


def parse_lines(
    lines: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
    only: Sequence[str] | None = None,
) -> DataFrame:
    """Add the typed fields of `line`, or `only` the named ones. Never fails on malformed lines."""
    parsed_cols = fields.parse_line_fields(F.col("line"), rules)
    return with_columns_no_pushdown(
        lines, **{name: parsed_cols[name] for name in only or parsed_cols}
    )


def extract_logins(lines: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return `client_mac`, `user_id`, `seen_at` and `seq` for every line with an account.

    Logins have no signal strength, so they are extracted before incomplete lines are dropped.
    """
    identity_lines = lines.where(F.col("line").contains(fields.IDENTITY_TOKEN))
    parsed = parse_lines(
        identity_lines, rules, only=("local_time", "client_mac", "identity")
    )
    return _extract_parsed_logins(parsed, rules)


def _extract_parsed_logins(parsed: DataFrame, rules: SiteRules) -> DataFrame:
    return parsed.select(
        "client_mac",
        fields.extract_login_account(rules).alias("user_id"),
        F.col("local_time").alias("seen_at"),
        "seq",
    ).where(F.isnotnull("user_id"))


def get_latest_logins(logins: DataFrame) -> DataFrame:
    """Return the latest login per device. Null timestamps rank last; ties go to the lowest `seq`.

    All logins with a null MAC address are grouped as one device.
    """
    sort_key = F.struct(F.isnull("seen_at"), -to_micros("seen_at"), "seq")
    latest_login = F.min_by(F.struct("user_id", "seen_at", "seq"), sort_key)
    per_device = logins.groupBy("client_mac").agg(latest_login.alias("login"))
    return per_device.select("client_mac", "login.*")


def get_device_owners(lines: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return the last user to log in on each device, as `client_mac`, `user_id` and `seen_at`."""
    return get_latest_logins(extract_logins(lines, rules)).drop("seq")


def extract_valid_events(
    lines: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return complete events with sufficient signal strength, before user resolution."""
    return _filter_valid_events(parse_lines(lines, rules), rules)


def _filter_valid_events(parsed: DataFrame, rules: SiteRules) -> DataFrame:
    return (
        parsed.where(fields.is_usable(rules))
        .withColumns(
            {
                "account": fields.extract_named_account(rules),
                "user_type": fields.user_type(),
            }
        )
        .drop("line", "identity", "vap")
    )


def resolve_users(
    events: DataFrame, owners: DataFrame, num_salts: int = 1
) -> DataFrame:
    """Add `user_id` and `named_by` to `extract_valid_events` output, dropping unresolved events.

    The user is the event's account, falling back to the device owner and then the MAC address.
    `owners` should be materialized: Spark then broadcasts it if it is small, and otherwise splits
    skewed join partitions. Where adaptive execution is unavailable, use `num_salts` to salt the
    join key and spread each device's events over that many tasks.
    """
    owners = owners.select(
        F.col("client_mac").alias("device"), F.col("user_id").alias("owner")
    )
    join_condition = F.col("client_mac").eqNullSafe(F.col("device"))
    if num_salts > 1:
        owners = owners.withColumn("salt", F.explode(F.lit(list(range(num_salts)))))
        join_condition &= F.pmod(F.hash("seq"), F.lit(num_salts)) == F.col("salt")
    resolution_rule = (
        F.when(F.isnotnull("account"), BY_IDENTITY)
        .when(F.isnotnull("owner"), BY_DEVICE)
        .otherwise(BY_ADDRESS)
    )
    return (
        events.join(owners, join_condition, "left")
        .withColumns(
            {
                "user_id": F.coalesce("account", "owner", "client_mac"),
                "named_by": resolution_rule,
            }
        )
        .where(F.isnotnull("user_id"))
        .drop("account", *owners.columns)
    )


def build_user_events(lines: DataFrame, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Return valid events with users resolved from all logins in `lines`, including later ones.

    The raw text is scanned once: logins and events both derive from the materialized parsed fields.
    """
    parsed = parse_lines(lines.select("seq", "line"), rules).drop("line")
    parsed = materialize(
        parsed.where(fields.is_usable(rules) | F.isnotnull("identity")), "parsed"
    )
    owners = get_latest_logins(_extract_parsed_logins(parsed, rules)).select(
        "client_mac", "user_id"
    )
    return resolve_users(
        _filter_valid_events(parsed, rules), materialize(owners, "owners")
    )


def number_events(events: DataFrame) -> DataFrame:
    """Add `position`, the 1-based row number of each user's events in time order."""
    timeline = Timeline.of(materialize(events, "events"), ["user_id"], EVENT_ORDER)
    return timeline.annotate(position=row_number()).rows.drop(BLOCK_COLUMN)


def is_association() -> Column:
    return F.col("event_type").eqNullSafe(ASSOCIATION)


# Zone assignment.


class ZoneModel(Protocol):
    """A model that maps signal readings to zones: a `ZoneLookup` or a trained `ZoneBundle`."""

    def add_zones(self, readings: DataFrame) -> DataFrame:
        """Add `zone` to rows with `ap_name`, `band`, `rssi` and `inout`; null where unknown."""


@dataclass(frozen=True)
class ZoneLookup:
    """A lookup-based zone model with one inside and one outside zone per access point."""

    access_points: DataFrame

    def add_zones(self, readings: DataFrame) -> DataFrame:
        zones = self.access_points.select("ap_name", "inside_zone", "outside_zone")
        zone = F.when(F.col("inout") == OUTSIDE, F.col("outside_zone")).when(
            F.col("inout") == INSIDE, F.col("inside_zone")
        )
        return readings.join(zones, "ap_name", "left").select(
            *readings.columns, zone.alias("zone")
        )


def assign_zones(
    readings: DataFrame, model: ZoneModel, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Add `inout` using the site's signal thresholds, then `zone` using the model."""
    return model.add_zones(readings.withColumn("inout", fields.inout(rules)))
