"""Infer each visit's most likely path from signal readings, event timing and the floor plan.

Classifying events independently lets a spurious connection add a distant zone to the path. This
module instead treats a visit as a hidden Markov model with zones as states. Labelled samples give
the emission probabilities, the floor plan and time gaps give the transition probabilities, and the
Viterbi algorithm finds the most likely zone sequence across all of the visit's events.

Long visits are split into blocks that are decoded in parallel. Each block then receives the
previous block's end scores and the zone from which the next block is entered, and is decoded again
if either has changed. At convergence, the result equals that of decoding the whole visit at once.
Few iterations are needed, since scores quickly become independent of a block's start (Maleki,
Musuvathi and Mytkowicz, "Parallelizing Dynamic Programming Through Rank Convergence", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace.config import DEFAULT_RULES
from roamtrace.functions.paths import (
    build_path_segment,
    segment_to_string,
    drop_consecutive_duplicates,
)
from roamtrace.functions.times import seconds_between
from roamtrace.ml.samples import filter_valid_samples
from roamtrace.operators.reshape import collect_sorted_distinct
from roamtrace.operators.timeline import (
    BLOCK_COLUMN,
    Timeline,
    merge_block_paths,
    previous_row,
    row_number,
    total,
)
from roamtrace.plans.events import EVENT_ORDER, build_user_events
from roamtrace.plans.flows import FLOW_KEY, build_flow_events, flow_name
from roamtrace.queries.movement import repair_paths
from roamtrace.schemas import (
    LOG_LINES_SCHEMA,
    ZONE_LINKS_SCHEMA,
    ZONE_SAMPLES_SCHEMA,
    ZONES_SCHEMA,
)
from roamtrace.storage.scratch import materialize

_BLOCK_KEY = [*FLOW_KEY, BLOCK_COLUMN]


@dataclass(frozen=True)
class WalkModel:
    """Movement and signal parameters of the hidden Markov model.

    Attributes:
        move_share: Probability that the next event is in another zone, given enough time. It
            depends on how often a site's devices reconnect, so by default it is fitted.
        crossing_seconds: Typical time to walk through a zone.
        unseen_crossing: Probability that a move crosses zones without an event, given enough time.
        stray_share: Fraction of readings that are noise and carry no location information.
        signal_bin: Width of the RSSI bins used to group samples.
        prior_samples: Number of samples a bin needs to outweigh its access point's prior.
    """

    move_share: float | None = None
    crossing_seconds: float = 12
    unseen_crossing: float = 0.1
    stray_share: float = 0.05
    signal_bin: float = 8
    prior_samples: float = 3

    def had_time(self, gaps: np.ndarray) -> np.ndarray:
        """Return the probability that each time gap, in seconds, was long enough to cross a zone.

        Gaps are clamped to at least one second to allow for clock skew.
        """
        return -np.expm1(-np.maximum(gaps, 1) / self.crossing_seconds)

    def log_chances(self, gaps: np.ndarray, zone_count: int) -> np.ndarray:
        """Return transition log probabilities per gap: stay, adjacent move and jump to any zone."""
        crossing_probs = self.had_time(gaps)
        move_probs = self.move_share * crossing_probs
        return _quantized_log(
            [
                1 - move_probs,
                move_probs,
                move_probs * crossing_probs * self.unseen_crossing / zone_count,
            ]
        )


def _quantized_log(probs: Sequence) -> np.ndarray:
    """Return logarithms rounded to multiples of 2**-20, so sums are independent of their order."""
    return np.round(np.log(probs) * 2**20) / 2**20


@dataclass(frozen=True)
class FloorPlan:
    """Zone adjacency graph, stored as directed edges between zone indices and sorted by target."""

    zone_count: int
    sources: np.ndarray
    targets: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        """Probability of each edge, uniform over the outgoing edges of its source zone."""
        return 1 / np.bincount(self.sources, minlength=self.zone_count)[self.sources]


def smooth_tracks(
    flow_events: DataFrame,
    samples: DataFrame,
    zones: DataFrame,
    links: DataFrame,
    model: WalkModel = WalkModel(),
    cells_per_block: int = 2**15,
) -> DataFrame:
    """Return one row per visit with its `raw_flow`, classified per event, and its `smoothed_flow`.

    `steps` counts events and `overruled_steps` those reassigned to another zone. `inserted` counts
    intermediate zones added to connect the path, and `unreachable` counts moves with no route.
    Events at access points without samples are equally likely in every zone and are excluded from
    `raw_flow`. `cells_per_block` sets the block size (events x zones) without affecting the result.
    """
    codes = collect_sorted_distinct(zones, "zone")
    if not codes:
        raise ValueError("There are no zones to place the visits in")
    code_array = F.lit(list(codes))
    zone_indices = [
        F.array_position(code_array, F.col(name)) - 1
        for name in ("to_zone", "from_zone")
    ]
    edges = (
        links.select(*zone_indices)
        .toDF("target", "source")
        .where(
            (F.least("source", "target") >= 0) & (F.col("source") != F.col("target"))
        )
        .distinct()
    )
    targets, sources = np.array(sorted(edges.collect()), int).reshape(-1, 2).T
    plan = FloorPlan(len(codes), sources, targets)

    blocks = _build_track_blocks(
        flow_events, samples, codes, model, max(cells_per_block // len(codes), 1)
    )
    if model.move_share is None:
        model = replace(model, move_share=_fit_move_share(blocks, plan, model))

    def to_path_segment(states: Column) -> Column:
        path_codes = F.transform(
            drop_consecutive_duplicates(states), lambda state: F.get(code_array, state)
        )
        return F.when(F.size(states) > 0, build_path_segment(path_codes))

    steps = F.arrays_zip("raw", "likeliest")
    reassigned_steps = F.filter(steps, lambda step: step["raw"] != step["likeliest"])
    decoded_blocks = _decode_blocks(blocks, plan, model).withColumns(
        {
            "steps": F.size("raw"),
            "overruled_steps": F.size(reassigned_steps),
            "raw": F.array_compact("raw"),
        }
    )
    visits = merge_block_paths(
        decoded_blocks.withColumns(
            {name: to_path_segment(F.col(name)) for name in ("raw", "likeliest")}
        ),
        FLOW_KEY,
        ("raw", "likeliest"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.sum("steps").alias("steps"),
        F.sum("overruled_steps").alias("overruled_steps"),
    ).select(
        flow_name(),
        "user_id",
        "start_time",
        "end_time",
        "steps",
        "overruled_steps",
        segment_to_string(F.col("raw")).alias("raw_flow"),
        segment_to_string(F.col("likeliest")).alias("zone_flow"),
    )
    repaired_visits = repair_paths(materialize(visits, "visits"), links)
    return repaired_visits.withColumnRenamed("repaired_flow", "smoothed_flow").drop(
        "zone_flow"
    )


def _build_track_blocks(
    events: DataFrame,
    samples: DataFrame,
    codes: Sequence[str],
    model: WalkModel,
    block_size: int,
) -> DataFrame:
    """Build a `track` per visit and block, with each event's time gap and zone probabilities."""
    signal_range = F.floor(F.least("rssi", F.lit(1e9)) / model.signal_bin).alias(
        "signal_range"
    )
    zone_counts = F.array(*(F.count_if(F.col("zone") == code) for code in codes)).alias(
        "counts"
    )
    sample_count = F.count("*").alias("n")

    def smooth_with_prior(count: Column, prior: Column) -> Column:
        return (count + model.prior_samples * prior) / (
            F.col("n") + model.prior_samples
        )

    access_point_probs = materialize(
        samples.groupBy("ap_name")
        .agg(zone_counts, sample_count)
        .select(
            "ap_name",
            F.transform("counts", lambda count: count / F.col("n")).alias("coarse"),
        ),
        "coarse-chances",
    )
    join_keys = ["ap_name", "band", "signal_range"]
    signal_bin_probs = materialize(
        samples.groupBy("ap_name", "band", signal_range)
        .agg(zone_counts, sample_count)
        .join(access_point_probs, "ap_name")
        .select(
            *join_keys, F.zip_with("counts", "coarse", smooth_with_prior).alias("fine")
        ),
        "fine-chances",
    )

    readings = materialize(
        events.select(*FLOW_KEY, *EVENT_ORDER, "ap_name", "band", signal_range),
        "readings",
    )
    timeline = Timeline.of(readings, FLOW_KEY, EVENT_ORDER).annotate(
        position=row_number(), size=total(F.lit(1)), before=previous_row("local_time")
    )
    step = F.struct(
        "position",
        F.coalesce(
            seconds_between("before.local_time", "local_time"), F.lit(0.0)
        ).alias("pause"),
        F.coalesce("fine", "coarse").cast("array<float>").alias("chances"),
    )
    return materialize(
        timeline.rows.join(access_point_probs, "ap_name", "left")
        .join(signal_bin_probs, join_keys, "left")
        .withColumn(BLOCK_COLUMN, F.floor((F.col("position") - 1) / block_size))
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.bool_or(F.col("size") > block_size).alias("is_part"),
            F.min("local_time").alias("start_time"),
            F.max("local_time").alias("end_time"),
            F.sort_array(F.collect_list(step)).alias("track"),
        ),
        "tracks",
    )


def _flatten_tracks(
    tracks: pa.ListArray, zone_count: int, model: WalkModel
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten tracks into per-event time gaps, sample coverage flags and emission probabilities."""
    steps = tracks.flatten()
    has_samples = steps.field("chances").is_valid().to_numpy(zero_copy_only=False)
    zone_probs = np.full((len(steps), zone_count), 1 / zone_count)
    zone_probs[has_samples] = (
        steps.field("chances").flatten().to_numpy().reshape(-1, zone_count)
    )
    emission_probs = (
        1 - model.stray_share
    ) * zone_probs + model.stray_share / zone_count
    return steps.field("pause").to_numpy(), has_samples, emission_probs


def _fit_move_share(blocks: DataFrame, plan: FloorPlan, model: WalkModel) -> float:
    """Grid search for the `move_share` that maximizes the likelihood of consecutive event pairs."""
    candidates = np.linspace(0.05, 0.95, 19)

    def compute_log_likelihoods(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gaps, _, emission_probs = _flatten_tracks(
                batch["track"], plan.zone_count, model
            )
            pair_starts = np.flatnonzero(
                np.diff(batch["track"].value_parent_indices()) == 0
            )
            current_probs = emission_probs[pair_starts]
            next_probs = emission_probs[pair_starts + 1]
            stay_likelihood = (current_probs * next_probs).sum(axis=1)
            move_likelihood = (
                current_probs[:, plan.sources] * next_probs[:, plan.targets]
            ) @ plan.shares
            gain = model.had_time(gaps[pair_starts + 1]) * (
                move_likelihood - stay_likelihood
            )
            log_likelihoods = [
                np.log(stay_likelihood + share * gain).sum() for share in candidates
            ]
            yield pa.record_batch({"share": candidates, "fit": log_likelihoods})

    split_blocks = blocks.where(F.col("is_part"))
    previous_ends = split_blocks.select(
        *FLOW_KEY,
        (F.col(BLOCK_COLUMN) + 1).alias(BLOCK_COLUMN),
        F.slice("track", -1, 1).alias("end"),
    )
    boundary_pairs = split_blocks.join(previous_ends, _BLOCK_KEY).select(
        F.concat("end", F.slice("track", 1, 1))
    )
    best = (
        blocks.select("track")
        .union(boundary_pairs)
        .mapInArrow(compute_log_likelihoods, "share double, fit double")
        .groupBy("share")
        .agg(F.sum("fit").alias("fit"))
        .orderBy(F.desc("fit"), "share")
        .first()
    )
    return best.share if best else float(candidates[0])


def _decode_blocks(blocks: DataFrame, plan: FloorPlan, model: WalkModel) -> DataFrame:
    """Decode each block's track into `raw` and `likeliest` zone indices, iterating to convergence."""

    @F.arrow_udf(
        "raw array<int>, likeliest array<int>, end_scores array<double>, came_from int"
    )
    def viterbi_udf(
        tracks: pa.Array, start_scores: pa.Array, last_zones: pa.Array
    ) -> pa.Array:
        return _viterbi(tracks, start_scores, last_zones, plan, model)

    def decode_tracks(df: DataFrame) -> DataFrame:
        result = df.withColumn(
            "track", viterbi_udf("track", "start_scores", "last_zone")
        )
        return result.select("*", "track.*").drop("track")

    null_boundaries = {
        "start_scores": F.lit(None).cast("array<double>"),
        "last_zone": F.lit(None).cast("int"),
    }
    first_pass = materialize(
        decode_tracks(blocks.withColumns(null_boundaries)), "decoded"
    )
    split_blocks = first_pass.where(F.col("is_part"))
    block_index = F.col(BLOCK_COLUMN)
    while True:
        previous_blocks = split_blocks.select(
            *FLOW_KEY, block_index + 1, "end_scores"
        ).toDF(*_BLOCK_KEY, "scores")
        next_blocks = split_blocks.select(*FLOW_KEY, block_index - 1, "came_from").toDF(
            *_BLOCK_KEY, "zone"
        )
        start_unchanged = F.col("start_scores").eqNullSafe(F.col("scores"))
        stale_blocks = materialize(
            split_blocks.join(previous_blocks, _BLOCK_KEY, "left")
            .join(next_blocks, _BLOCK_KEY, "left")
            .where(~start_unchanged | ~F.col("last_zone").eqNullSafe(F.col("zone")))
            .select(*_BLOCK_KEY, "scores", "zone")
            .toDF(*_BLOCK_KEY, "start_scores", "last_zone"),
            "outdated",
        )
        if stale_blocks.isEmpty():
            return first_pass.where(~F.col("is_part")).unionByName(split_blocks)
        updated_blocks = decode_tracks(
            blocks.where(F.col("is_part")).join(stale_blocks, _BLOCK_KEY)
        )
        split_blocks = materialize(
            split_blocks.join(stale_blocks, _BLOCK_KEY, "left_anti").unionByName(
                updated_blocks
            ),
            "decoded",
        )


def _viterbi(
    tracks: pa.ListArray,
    start_scores: pa.ListArray,
    last_zones: pa.Array,
    plan: FloorPlan,
    model: WalkModel,
) -> pa.StructArray:
    """Decode the most likely zone sequence of each track, vectorized across the batch.

    Each step considers staying, following each edge, and jumping from the highest-scoring zone, so
    it costs O(zones + edges). Non-null `start_scores` initialize a track's scores, and a non-null
    entry in `last_zones` fixes its final zone.
    """
    gaps, has_samples, emission_probs = _flatten_tracks(tracks, plan.zone_count, model)
    log_emissions = _quantized_log(emission_probs)
    log_edge_probs = _quantized_log(plan.shares)
    log_stay, log_move, log_jump = model.log_chances(gaps, plan.zone_count)[:, :, None]
    lengths = tracks.value_lengths().to_numpy()
    offsets = np.append(0, np.cumsum(lengths))
    target_zones, edge_offsets, in_degrees = np.unique(
        plan.targets, return_index=True, return_counts=True
    )

    has_start_scores = start_scores.is_valid().to_numpy(zero_copy_only=False)
    scores = np.zeros((len(tracks), plan.zone_count))
    scores[has_start_scores] = (
        start_scores.flatten().to_numpy().reshape(-1, plan.zone_count)
    )
    backpointers = np.zeros(log_emissions.shape, np.int32)
    for step in range(lengths.max(initial=0)):
        active_tracks = np.flatnonzero(lengths > step)
        event_indices = offsets[active_tracks] + step
        previous_scores = scores[active_tracks]
        stay_scores = previous_scores + log_stay[event_indices]
        jump_scores = (
            previous_scores.max(axis=1, keepdims=True) + log_jump[event_indices]
        )
        best_scores = np.maximum(stay_scores, jump_scores)
        predecessors = np.where(
            best_scores == stay_scores,
            np.arange(plan.zone_count),
            previous_scores.argmax(axis=1)[:, None],
        )
        if len(target_zones):
            edge_scores = (
                previous_scores[:, plan.sources]
                + log_edge_probs
                + log_move[event_indices]
            )
            move_scores = np.maximum.reduceat(edge_scores, edge_offsets, axis=1)
            best_sources = np.where(
                edge_scores == move_scores.repeat(in_degrees, axis=1), plan.sources, -1
            )
            move_sources = np.maximum.reduceat(best_sources, edge_offsets, axis=1)
            is_better = move_scores > best_scores[:, target_zones]
            predecessors[:, target_zones] = np.where(
                is_better, move_sources, predecessors[:, target_zones]
            )
            best_scores[:, target_zones] = np.maximum(
                best_scores[:, target_zones], move_scores
            )
        if step == 0:
            best_scores[~has_start_scores[active_tracks]] = 0
        backpointers[event_indices], scores[active_tracks] = (
            predecessors,
            best_scores + log_emissions[event_indices],
        )

    fixed_last_zones = last_zones.fill_null(-1).to_numpy()
    current_zones = np.where(
        fixed_last_zones >= 0, fixed_last_zones, scores.argmax(axis=1)
    ).astype(np.int32)
    decoded_zones = np.zeros(len(log_emissions), np.int32)
    for step in reversed(range(lengths.max(initial=0))):
        active_tracks = np.flatnonzero(lengths > step)
        event_indices = offsets[active_tracks] + step
        decoded_zones[event_indices] = current_zones[active_tracks]
        current_zones[active_tracks] = backpointers[
            event_indices, current_zones[active_tracks]
        ]

    raw_zones = pa.array(emission_probs.argmax(axis=1), pa.int32(), mask=~has_samples)
    end_scores = list(scores - scores.max(axis=1, keepdims=True))
    columns = {
        "raw": pa.ListArray.from_arrays(offsets, raw_zones),
        "likeliest": pa.ListArray.from_arrays(offsets, decoded_zones),
        "end_scores": pa.array(end_scores, pa.list_(pa.float64())),
        "came_from": pa.array(current_zones),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


# Job entry points. Each reads its input tables from `data_dir`.


def smooth_zone_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each visit's most likely path through the building."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    samples = spark.read.schema(ZONE_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/zone_samples.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    links = spark.read.schema(ZONE_LINKS_SCHEMA).parquet(
        f"{data_dir}/zone_links.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    events = build_flow_events(materialize(build_user_events(lines), "events")).rows
    return smooth_tracks(events, filter_valid_samples(samples, zones), zones, links)
