"""Movement analytics: route statistics, top-k rankings, pattern mining and floor plan validation."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace.functions.paths import (
    PATH_SEPARATOR,
    join_path,
    ngram_start_positions,
    split_path,
)
from roamtrace.functions.times import (
    micros_to_seconds,
    micros_between,
    round_hundredths,
    sum_micros,
)
from roamtrace.operators.graphs import pagerank, find_shortest_paths
from roamtrace.operators.reshape import translate
from roamtrace.schemas import FLOW_ARCHIVE_SCHEMA, ZONE_LINKS_SCHEMA, ZONES_SCHEMA
from roamtrace.storage.scratch import materialize

# Route statistics: entrance usage and transitions between zones.
#
# Many visits share a route, so most statistics start from `build_route_table`, which splits each
# distinct path only once.

# Report label for the group of all non-entrance zones.
OTHER_ENTRANCE = "기타"


def build_route_table(flows: DataFrame, *by: Column | str) -> DataFrame:
    """Aggregate visits by path string and the `by` columns, excluding null paths.

    Each row contains the path's zone `codes`, the visit count as `flows`, and the total visit
    duration as `total_micros`.
    """
    return (
        flows.where(F.isnotnull("zone_flow"))
        .groupBy("zone_flow", *by)
        .agg(
            F.count("*").alias("flows"),
            sum_micros(micros_between("start_time", "end_time")).alias("total_micros"),
        )
        .withColumn("codes", split_path("zone_flow"))
    )


def explode_zone_passes(flows: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each path into one row per `zone`, including revisits, keeping `columns`."""
    return flows.select(*columns, F.explode(split_path("zone_flow")).alias("zone"))


def with_labels(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the `label` for each row's `zone`, falling back to the code for unknown zones."""
    labelled = rows.join(zones.select("zone", "label"), "zone", "left")
    return labelled.withColumn("label", F.coalesce("label", "zone"))


def _with_entrance(
    routes: DataFrame, zones: DataFrame, position: int, name: str
) -> DataFrame:
    entrance_groups = zones.select("zone", F.col("entrance_group").alias(name))
    with_zone = routes.withColumn("zone", F.element_at("codes", position))
    return (
        with_zone.join(entrance_groups, "zone", "left")
        .fillna({name: OTHER_ENTRANCE})
        .drop("zone")
    )


def _mean_seconds() -> Column:
    return micros_to_seconds(F.sum("total_micros")) / F.sum("flows")


def mean_duration_by_last_zone(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mean total visit duration by last zone, not the dwell time in that zone."""
    by_last_zone = routes.groupBy(F.element_at("codes", -1).alias("zone")).agg(
        round_hundredths(_mean_seconds()).alias("avg_seconds")
    )
    return with_labels(by_last_zone, zones).select("zone", "label", "avg_seconds")


def count_visits_by_entrance(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the visits that start at each entrance group."""
    grouped = _with_entrance(routes, zones, 1, "entrance").groupBy(
        F.col("entrance").alias("zone")
    )
    return grouped.agg(F.sum("flows").alias("first_visit_count"))


def count_visits_by_exit(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the visits that end at each entrance group."""
    grouped = _with_entrance(routes, zones, -1, "entrance").groupBy(
        F.col("entrance").alias("zone")
    )
    return grouped.agg(F.sum("flows").alias("last_visit_count"))


def pair_entries_with_exits(routes: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate visits by entry and exit group to distinguish through traffic from round trips."""
    endpoints = _with_entrance(
        _with_entrance(routes, zones, 1, "entry_group"), zones, -1, "exit_group"
    )
    pair_stats = endpoints.groupBy("entry_group", "exit_group").agg(
        F.sum("flows").alias("flows"), _mean_seconds().alias("avg_seconds")
    )
    share = F.col("flows") / F.sum("flows").over(Window.partitionBy("entry_group"))
    return pair_stats.select(
        "entry_group", "exit_group", "flows", share.alias("share"), "avg_seconds"
    )


def runs(routes: DataFrame, length: int) -> DataFrame:
    """Explode each route's `codes` into n-grams of size `length`, with their `start` positions."""
    with_starts = routes.withColumn(
        "start", F.explode(ngram_start_positions("codes", length))
    )
    return with_starts.withColumn("codes", F.slice("codes", "start", length))


def moves(paths: DataFrame) -> DataFrame:
    """Explode `codes` into adjacent (`from_zone`, `to_zone`) pairs with their `start` positions."""
    return paths.withColumn(
        "start", F.explode(ngram_start_positions("codes", 2))
    ).withColumns(
        {
            "from_zone": F.element_at("codes", F.col("start")),
            "to_zone": F.element_at("codes", F.col("start") + 1),
        }
    )


def count_transitions(flows: DataFrame) -> DataFrame:
    """Compute the count, distinct users and probability of each zone-to-zone transition."""
    transition_counts = (
        moves(flows.select("user_id", split_path("zone_flow").alias("codes")))
        .groupBy("from_zone", "to_zone")
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
    )
    total_outgoing = F.sum("moves").over(Window.partitionBy("from_zone"))
    return transition_counts.withColumn("probability", F.col("moves") / total_outgoing)


def rank_zones(flows: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank centrality in the transition graph."""
    edges = count_transitions(flows).withColumnsRenamed(
        {"from_zone": "source", "to_zone": "target"}
    )
    return pagerank(edges, damping).withColumnRenamed("node", "zone")


# Top-k zones, subpaths and full routes in a materialized visit table.

# Unit suffix appended to visit counts in the report.
COUNT_SUFFIX = "회"


@dataclass(frozen=True)
class TopKSpec:
    """Specification for the top `k` n-grams of size `length`, or full routes if `length` is None.

    N-grams within a path may overlap. The first and last `margin` codes of each path are excluded.
    """

    k: int
    length: int | None = None
    margin: int = 0


def compute_top_k_lists(
    flows: DataFrame, routes: DataFrame, zones: DataFrame, specs: Mapping[str, TopKSpec]
) -> DataFrame:
    """Return each top-k entry with its list `name`, `rank`, `codes`, labelled `path` and count `n`.

    All lists are counted in one pass over `routes`, the output of `build_route_table(flows)`. Ties
    are broken by first occurrence, ordered by flow name and then path position; `flows` is only
    read when there are ties. A full route must have at least two codes.
    """
    spec_array = F.array(
        *(
            F.struct(*map(F.lit, (name, spec.k, spec.length, spec.margin)))
            for name, spec in specs.items()
        )
    ).cast("array<struct<name: string, k: int, length: int, margin: int>>")
    length = F.coalesce("length", F.greatest(F.size("codes"), F.lit(2)))
    min_start = F.col("margin") + 1
    max_start = F.size("codes") - length + 1 - F.col("margin")
    # Hash the path to avoid copying the full string into every n-gram row.
    route_hash = F.sha2("zone_flow", 256).alias("route")
    occurrences = (
        routes.select(route_hash, "codes", "flows")
        .select("*", F.inline(spec_array))
        .withColumn(
            "start",
            F.explode(F.when(min_start <= max_start, F.sequence(min_start, max_start))),
        )
        .withColumn("codes", F.slice("codes", "start", length))
    )
    entry_key = ["name", "k", "codes"]
    entry_counts = occurrences.groupBy(*entry_key).agg(F.sum("flows").alias("n"))

    # A constant rank limit lets each task keep only its local top rows before the shuffle.
    max_k = max(spec.k for spec in specs.values())
    rank_window = Window.partitionBy("name").orderBy(F.desc("n"))
    top_entries = materialize(
        entry_counts.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= max_k + 1)
        .withColumn("tied", F.count("*").over(Window.partitionBy("name", "n")) > 1)
        .where(F.col("rank") <= F.col("k")),
        "leaders",
    )
    ties = top_entries.where(F.col("tied"))
    if not ties.isEmpty():
        tied_occurrences = materialize(
            occurrences.join(
                entry_counts.join(ties, ["name", "n"], "left_semi"), entry_key
            )
            .groupBy(*entry_key, "n", "route")
            .agg(F.min("start").alias("start")),
            "contested",
        )
        first_flows = (
            flows.select(route_hash, "flow")
            .join(tied_occurrences, "route", "left_semi")
            .groupBy("route")
            .agg(F.min("flow").alias("flow"))
        )
        tiebreak_window = Window.partitionBy("name").orderBy(
            F.desc("n"), "first_seen", "codes"
        )
        top_entries = (
            tied_occurrences.join(first_flows, "route")
            .groupBy(*entry_key, "n")
            .agg(F.min(F.struct("flow", "start")).alias("first_seen"))
            .unionByName(top_entries.where(~F.col("tied")), allowMissingColumns=True)
            .withColumn("rank", F.row_number().over(tiebreak_window))
            .where(F.col("rank") <= max_k)
            .where(F.col("rank") <= F.col("k"))
        )

    steps = top_entries.select(
        "name", "rank", "n", F.posexplode("codes").alias("step", "zone")
    )
    sorted_steps = F.sort_array(F.collect_list(F.struct("step", "zone", "label")))
    return (
        with_labels(steps, zones)
        .groupBy("name", "rank", "n")
        .agg(
            sorted_steps["zone"].alias("codes"),
            join_path(sorted_steps["label"]).alias("path"),
        )
    )


def format_count_label(count: Column) -> Column:
    return F.concat(count.cast("string"), F.lit(COUNT_SUFFIX))


def top_routes(flows: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` most frequent full routes."""
    top_k = compute_top_k_lists(
        flows, build_route_table(flows), zones, {"routes": TopKSpec(k)}
    )
    return top_k.select(
        "rank", "path", "n", format_count_label(F.col("n")).alias("n_label")
    )


def top_subpaths(
    flows: DataFrame, zones: DataFrame, length: int, k: int = 5
) -> DataFrame:
    """Return the `k` most frequent subpaths of `length` consecutive zones."""
    top_k = compute_top_k_lists(
        flows, build_route_table(flows), zones, {"runs": TopKSpec(k, length)}
    )
    return top_k.select("rank", "path", "n")


def top_zones(
    flows: DataFrame, zones: DataFrame, k: int = 5, margin: int = 0
) -> DataFrame:
    """Return the `k` most frequent zones across all paths, counting revisits."""
    top_k = compute_top_k_lists(
        flows, build_route_table(flows), zones, {"zones": TopKSpec(k, 1, margin)}
    )
    return top_k.select(
        "rank", F.get("codes", 0).alias("zone"), F.col("path").alias("label"), "n"
    )


def top_hubs(flows: DataFrame, zones: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` most frequent intermediate zones, excluding each path's endpoints."""
    return top_zones(flows, zones, k, margin=1)


# Sequential pattern mining: frequent ordered zone sequences, with gaps allowed.


def mine_route_patterns(
    routes: DataFrame, min_support: float = 0.05, max_length: int = 5
) -> DataFrame:
    """Mine patterns of two to `max_length` codes whose share of visits is at least `min_support`.

    Runs PrefixSpan (Pei et al., 2001) on a route table, one pattern length at a time. Each frequent
    pattern is extended with the codes in the route suffixes after its earliest match. Unlike Spark
    ML's implementation, this supports weights, so identical suffixes are processed only once.
    """
    suffixes = materialize(
        routes.select(F.lit(None).cast("string").alias("pattern"), "codes", "flows"),
        "remainders",
    )
    total_flows = suffixes.agg(F.sum("flows")).first()[0] or 0
    min_count = math.ceil(Fraction(str(min_support)) * total_flows)

    patterns_by_length = []
    for length in range(1, max_length + 1):
        candidates = suffixes.withColumn(
            "code", F.explode(F.array_distinct("codes"))
        ).withColumn("pattern", F.concat_ws(PATH_SEPARATOR, "pattern", "code"))
        support_counts = candidates.groupBy("pattern").agg(
            F.sum("flows").alias("support")
        )
        frequent_patterns = materialize(
            support_counts.where(F.col("support") >= min_count), "frequent"
        )
        patterns_by_length.append(
            frequent_patterns.select(
                "pattern", F.lit(length).alias("length"), "support"
            )
        )
        if length < max_length:
            suffixes = materialize(
                _project_suffixes(candidates, frequent_patterns), "remainders"
            )

    patterns = reduce(DataFrame.unionByName, patterns_by_length).where(
        F.col("length") >= 2
    )
    return patterns.withColumn("share", F.try_divide("support", F.lit(total_flows)))


def _project_suffixes(candidates: DataFrame, frequent_patterns: DataFrame) -> DataFrame:
    suffix_start = F.array_position("codes", F.col("code")).cast("int") + 1
    return (
        candidates.join(frequent_patterns, "pattern", "left_semi")
        .where(suffix_start <= F.size("codes"))
        .groupBy(
            "pattern", F.slice("codes", suffix_start, F.size("codes")).alias("codes")
        )
        .agg(F.sum("flows").alias("flows"))
    )


# Validation of predicted paths against the floor plan, an edge list of (`from_zone`, `to_zone`).


def find_impossible_moves(routes: DataFrame, links: DataFrame) -> DataFrame:
    """Count the jumps in a route table: transitions that have no link in the floor plan.

    A bounce is a jump followed by an immediate return, which indicates a spurious connection.
    """
    is_bounce = F.try_element_at("codes", F.col("start") + 2) == F.col("from_zone")
    # Hash the path to avoid copying the full string into every transition row.
    jumps_per_route = (
        moves(routes.withColumn("route", F.sha2("zone_flow", 256)))
        .where(F.col("from_zone") != F.col("to_zone"))
        .join(links, ["from_zone", "to_zone"], "left_anti")
        .groupBy("route", "flows", "from_zone", "to_zone")
        .agg(F.count("*").alias("jumps"), F.count_if(is_bounce).alias("bounces"))
    )
    return jumps_per_route.groupBy("from_zone", "to_zone").agg(
        F.sum(F.col("jumps") * F.col("flows")).alias("jumps"),
        F.sum("flows").alias("flows"),
        F.sum(F.col("bounces") * F.col("flows")).alias("bounces"),
    )


def repair_paths(flows: DataFrame, links: DataFrame) -> DataFrame:
    """Fill each jump between unlinked zones with the shortest path through the floor plan.

    Adds `repaired_flow`, `inserted` (the number of zones added) and `unreachable` (the number of
    jumps left unrepaired because no path exists). Visits with a null path are excluded. `flows` is
    read three times and should be materialized.
    """

    def transition_key(source: Column, target: Column) -> Column:
        return F.when(source != target, F.concat(source, F.lit("→"), target))

    transition_keys = F.transform(
        "codes", lambda code, index: transition_key(F.get("codes", index - 1), code)
    )
    paths = (
        flows.where(F.isnotnull("zone_flow"))
        .withColumn("codes", split_path("zone_flow"))
        .withColumn("arrivals", transition_keys)
    )
    edge_columns = [
        F.col("from_zone").alias("source"),
        F.col("to_zone").alias("target"),
    ]
    observed_transitions = moves(paths.select("codes").distinct()).select(*edge_columns)
    shortest_paths = find_shortest_paths(
        links.select(*edge_columns), observed_transitions
    ).select(
        transition_key(F.col("source"), F.col("target")).alias("key"),
        F.col("via").alias("value"),
    )
    segments = F.zip_with(
        "ways",
        "codes",
        lambda via, code: F.concat(F.coalesce(via, F.array()), F.array(code)),
    )
    unreachable_count = F.size(F.array_compact("arrivals")) - F.size(
        F.array_compact("ways")
    )
    return (
        translate(paths, "arrivals", shortest_paths, "ways")
        .withColumn("repaired", F.flatten(segments))
        .select(
            *flows.columns,
            join_path("repaired").alias("repaired_flow"),
            (F.size("repaired") - F.size("codes")).cast("bigint").alias("inserted"),
            unreachable_count.cast("bigint").alias("unreachable"),
        )
    )


# Job entry points. Each reads its input tables from `data_dir`.


def zone_first_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by the entrance where they start."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return count_visits_by_entrance(build_route_table(archive), zones)


def zone_last_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits by the entrance where they end."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return count_visits_by_exit(build_route_table(archive), zones)


def entry_exit_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits by entry and exit group."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return pair_entries_with_exits(build_route_table(archive), zones)


def top_multi_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent full routes."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return top_routes(archive, zones)


def zone_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent zones across all paths."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return top_zones(archive, zones)


def hub_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent intermediate zones."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return top_hubs(archive, zones)


def commonest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent zone-to-zone transitions."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return top_subpaths(archive, zones, length=2)


def commonest_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent subpaths of three consecutive zones."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return top_subpaths(archive, zones, length=3)


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every zone-to-zone transition with its count, distinct users and probability."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return count_transitions(archive)


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank centrality."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return rank_zones(archive)


def frequent_route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zone sequences that occur in at least 5% of visits, allowing gaps."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return mine_route_patterns(build_route_table(archive))


def impossible_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transitions that have no link in the floor plan."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    links = spark.read.schema(ZONE_LINKS_SCHEMA).parquet(
        f"{data_dir}/zone_links.parquet"
    )
    return find_impossible_moves(build_route_table(archive), links)


def repair_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair visit paths by filling each jump with the shortest path through the floor plan."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    links = spark.read.schema(ZONE_LINKS_SCHEMA).parquet(
        f"{data_dir}/zone_links.parquet"
    )
    repaired = repair_paths(archive, links)
    return repaired.select(
        "flow", "week_start", "repaired_flow", "inserted", "unreachable"
    )
