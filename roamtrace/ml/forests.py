"""Random forest zone classifiers and the model bundle used to deploy them."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace.config import INSIDE, OUTSIDE
from roamtrace.functions.fields import READING_COLUMNS
from roamtrace.ml.samples import (
    DEFAULT_SEED,
    INSIDE_AREA,
    OUTSIDE_AREA,
    POINT_COLUMNS,
    ReadingEncoder,
    oversample,
    generate_smote_points,
)
from roamtrace.session import checkpoint_dataframe, run_concurrently
from roamtrace.storage.outputs import Snapshot, Snapshots
from roamtrace.storage.scratch import materialize

# Per-area random forest zone classifiers.

# Spark stops splitting a node when all of its sampled features are constant. With one indicator
# per access point most features are constant, so each node must sample a large fraction.
_FEATURE_SUBSET_FRACTION = "0.8"

# Enough bins to distinguish every integer signal strength from 0 to 100.
_MAX_BINS = 128

_TRAINING_ROWS_PER_TASK = 100_000

# Above this row count, duplicate points are collapsed into a few weighted rows. Keeping several
# rows per point lets each tree sample its own weight for the point, with little chance of zero.
_MAX_UNWEIGHTED_ROWS = 300_000
_WEIGHTED_ROWS_PER_POINT = 8

# Memory budget for node statistics, which limits how many nodes are split per pass over the data.
_MAX_STATS_MEMORY_MB = 128

# Each row's node id is cached and checkpointed at this interval, so losing an executor only
# recomputes the passes since the last checkpoint.
_CHECKPOINT_INTERVAL = 10


@dataclass(frozen=True)
class ForestConfig:
    """Training hyperparameters for one area's forest.

    Attributes:
        interpolate: Whether to balance classes with SMOTE instead of duplicating samples.
        groves: Number of sub-forests to train concurrently. Every task sends statistics for every
            node, so for deep trees this is much cheaper than using more partitions.
    """

    trees: int
    max_depth: int
    min_leaf_rows: int = 1
    interpolate: bool = False
    groves: int = 1


FOREST_CONFIGS = {
    INSIDE_AREA: ForestConfig(
        300, max_depth=15, min_leaf_rows=2, interpolate=True, groves=8
    ),
    # 30 is the maximum depth that Spark supports.
    OUTSIDE_AREA: ForestConfig(100, max_depth=30),
}


@dataclass(frozen=True)
class ZoneForest:
    """A trained forest with its zone labels and balanced training row count."""

    groves: tuple[RandomForestClassificationModel, ...]
    zones: tuple[str, ...]
    balanced_rows: int

    def predict(self, readings: DataFrame, encoder: ReadingEncoder) -> DataFrame:
        """Add a `zone` column with the class that gets the most votes across all sub-forests."""
        scored_df = readings.withColumns(
            {
                "features": encoder.vector(encoder.entries()),
                "votes": F.array_repeat(F.lit(0.0), len(self.zones)),
            }
        )
        subforest_votes = vector_to_array(F.col("grove_votes"))
        votes = F.zip_with("votes", subforest_votes, lambda acc, x: acc + x)
        for subforest in self.groves:
            scored_df = (
                subforest.transform(scored_df)
                .withColumn("votes", votes)
                .drop("grove_votes")
            )
        argmax_position = F.array_position("votes", F.array_max("votes")).cast("int")
        zone = F.element_at(F.lit(list(self.zones)), argmax_position)
        return scored_df.select(*readings.columns, zone.alias("zone"))


@dataclass(frozen=True)
class TrainingSet:
    """Class-balanced `rows` with sparse `features` and a `label` that indexes into `zones`.

    The rows are checkpointed to shared storage, so all sub-forests read the same copy and losing
    an executor does not repeat the balancing or shuffle.

    Large sets also have a `weight` column: the number of duplicate points a row represents, which
    are bootstrapped together. The weights sum to `size`, so every sample counts in full, while the
    cost of a training pass scales only with the number of distinct points.
    """

    rows: DataFrame
    zones: tuple[str, ...]
    size: int
    tasks: int

    @classmethod
    def of(
        cls, samples: DataFrame, encoder: ReadingEncoder, interpolate: bool, seed: int
    ) -> TrainingSet | None:
        """Build a training set balanced by SMOTE or duplication, or return None if it is empty."""
        points_df = _count_distinct_points(samples, encoder, interpolate, seed)
        points_df = materialize(points_df, "training-points")
        capped_count = F.least("count", F.lit(_WEIGHTED_ROWS_PER_POINT))
        zone_stats = sorted(
            points_df.groupBy("zone").agg(F.sum("count"), F.sum(capped_count)).collect()
        )
        if not zone_stats:
            return None
        zones, row_counts, weighted_row_counts = zip(*zone_stats, strict=True)
        size = sum(row_counts)
        is_weighted = size > _MAX_UNWEIGHTED_ROWS
        # Use integer-valued weights so that their sum is order-independent.
        weight = (
            F.expr("(count + copies - copy_no) div copies")
            .cast("double")
            .alias("weight")
        )

        # Bootstrap sampling depends on row position, so partition and sort deterministically, then
        # checkpoint to preserve that layout. Spread duplicates across partitions to avoid skew.
        n_partitions = math.ceil(
            (sum(weighted_row_counts) if is_weighted else size)
            / _TRAINING_ROWS_PER_TASK
        )
        label = (F.array_position(F.lit(list(zones)), F.col("zone")) - 1).cast("double")
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(zones)}}
        salts = F.sequence(F.lit(1), F.least("copies", F.lit(n_partitions)))
        train_df = (
            points_df.withColumn(
                "copies", capped_count if is_weighted else F.col("count")
            )
            .withColumn("share", F.explode(salts))
            .repartition(n_partitions, "entries", "share")
            .sortWithinPartitions("zone", "entries", "share")
            .withColumn("features", encoder.vector(F.col("entries")))
            .withColumn(
                "copy_no", F.explode(F.sequence("share", "copies", F.lit(n_partitions)))
            )
            .select("features", label.alias("label", metadata=label_metadata), weight)
        )
        return cls(
            checkpoint_dataframe(train_df if is_weighted else train_df.drop("weight")),
            zones,
            size,
            n_partitions,
        )


def _count_distinct_points(
    samples: DataFrame, encoder: ReadingEncoder, interpolate: bool, seed: int
) -> DataFrame:
    """Balance the samples and return the `count` of each distinct (`zone`, `entries`) point.

    Encoding is more expensive than counting, so duplicate rows are aggregated first.
    """
    if interpolate:
        neighbour = F.col("neighbour").dropFields("sample_id")
        # Interpolating between identical readings gives the same point for any fraction.
        fraction = F.when(
            neighbour.eqNullSafe(F.struct(*READING_COLUMNS)), 0.0
        ).otherwise(F.col("fraction"))
        balanced_df = generate_smote_points(samples, seed).select(
            *POINT_COLUMNS, neighbour.alias("towards"), fraction.alias("fraction")
        )
        entries = encoder.entries(F.col("towards"), F.col("fraction"))
    else:
        balanced_df = oversample(samples, seed).select(*POINT_COLUMNS)
        entries = encoder.entries()
    encoded_df = (
        balanced_df.groupBy(*balanced_df.columns).count().withColumn("entries", entries)
    )
    return encoded_df.groupBy("zone", "entries").agg(F.sum("count").alias("count"))


def train_forest(
    samples: DataFrame,
    encoder: ReadingEncoder,
    recipe: ForestConfig,
    seed: int = DEFAULT_SEED,
) -> ZoneForest | None:
    """Balance one area's training samples and fit a forest. Return None if there are no samples.

    The result is deterministic for the same samples and seed, regardless of input partitioning.
    """
    training_set = TrainingSet.of(samples, encoder, recipe.interpolate, seed)
    if training_set is None:
        return None

    def fit_subforest(index: int) -> RandomForestClassificationModel:
        classifier = RandomForestClassifier(
            numTrees=len(range(index, recipe.trees, recipe.groves)),
            maxDepth=recipe.max_depth,
            minInstancesPerNode=recipe.min_leaf_rows,
            featureSubsetStrategy=_FEATURE_SUBSET_FRACTION,
            maxBins=_MAX_BINS,
            seed=seed + index * (training_set.tasks + 1),
            weightCol="weight" if "weight" in training_set.rows.columns else "",
            predictionCol="",
            probabilityCol="",
            rawPredictionCol="grove_votes",
            maxMemoryInMB=_MAX_STATS_MEMORY_MB,
            cacheNodeIds=True,
            checkpointInterval=_CHECKPOINT_INTERVAL,
        )
        return classifier.fit(training_set.rows)

    jobs = [
        partial(fit_subforest, index)
        for index in range(min(recipe.groves, recipe.trees))
    ]
    subforests = run_concurrently(samples.sparkSession, *jobs, at_once=len(jobs))
    return ZoneForest(tuple(subforests), training_set.zones, training_set.size)


# The deployed zone model: an encoder and one forest per area, saved and loaded together.

AREA_TO_INOUT = {INSIDE_AREA: INSIDE, OUTSIDE_AREA: OUTSIDE}


@dataclass(frozen=True)
class ZoneBundle:
    """A `ZoneModel` that routes inside and outside readings to separate forests.

    If an area had no training rows, its forest is None and its readings get a null zone.
    """

    encoder: ReadingEncoder
    forests: Mapping[str, ZoneForest | None]

    @classmethod
    def train(
        cls,
        samples: DataFrame,
        seed: int = DEFAULT_SEED,
        configs: Mapping[str, ForestConfig] = FOREST_CONFIGS,
    ) -> ZoneBundle:
        """Train on the valid samples that are not `held_out`. `samples` should be materialized."""
        encoder = ReadingEncoder.fit(samples)
        train_df = samples.where(~F.col("held_out"))
        jobs = [
            partial(
                train_forest,
                train_df.where(F.col("area") == area),
                encoder,
                config,
                seed,
            )
            for area, config in configs.items()
        ]
        forests = run_concurrently(samples.sparkSession, *jobs)
        return cls(encoder, dict(zip(configs, forests, strict=True)))

    def add_zones(self, readings: DataFrame) -> DataFrame:
        """Score each distinct reading once and join the zones back.

        A site has only a few thousand distinct readings, regardless of log size.
        """
        join_keys = [*READING_COLUMNS, "inout"]
        distinct_df = materialize(readings.select(*join_keys).distinct(), "readings")
        scored_dfs = [
            forest.predict(distinct_df.where(F.col("inout") == inout), self.encoder)
            for area, inout in AREA_TO_INOUT.items()
            if (forest := self.forests.get(area))
        ]
        if not scored_dfs:
            return readings.withColumn("zone", F.lit(None).cast("string"))
        zones_df = materialize(reduce(DataFrame.unionByName, scored_dfs), "zones")
        return readings.join(zones_df, join_keys, "left").select(
            *readings.columns, "zone"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the bundle at `path`. The previous one stays active until the write completes."""
        forest_metadata = {
            area: forest
            and {"zones": forest.zones, "balanced_rows": forest.balanced_rows}
            for area, forest in self.forests.items()
        }
        metadata = {"vocabulary": self.encoder.vocabulary, "forests": forest_metadata}
        with Snapshots(spark, path).publish(**metadata) as snapshot:
            jobs = [
                partial(subforest.save, (snapshot / area / f"grove-{index:04d}").path)
                for area, forest in self.forests.items()
                for index, subforest in enumerate(forest.groves if forest else ())
            ]
            run_concurrently(spark, *jobs, at_once=8)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ZoneBundle:
        snapshot = Snapshots(spark, path).current()
        if snapshot is None:
            raise FileNotFoundError(
                f"There is no zone bundle at {path}; train one first"
            )
        if "vocabulary" not in snapshot.notes:
            raise FileNotFoundError(f"The zone bundle at {path} lacks its encoder")
        encoder = ReadingEncoder(tuple(snapshot.notes["vocabulary"]))
        jobs = [partial(_load_forest, snapshot, area) for area in AREA_TO_INOUT]
        return cls(
            encoder,
            dict(zip(AREA_TO_INOUT, run_concurrently(spark, *jobs), strict=True)),
        )


def _load_forest(snapshot: Snapshot, area: str) -> ZoneForest | None:
    metadata = snapshot.notes["forests"]
    if area in metadata and metadata[area] is None:
        return None
    if not (snapshot / area).exists():
        raise FileNotFoundError(
            f"The zone bundle at {snapshot.root} lacks its {area} forest"
        )
    paths = [(snapshot / area / name).path for name in (snapshot / area).child_names()]
    jobs = [partial(RandomForestClassificationModel.load, path) for path in paths]
    subforests = tuple(run_concurrently(snapshot.spark, *jobs, at_once=8))
    return ZoneForest(
        subforests, tuple(metadata[area]["zones"]), metadata[area]["balanced_rows"]
    )


def feature_importances(spark: SparkSession, path: str) -> DataFrame:
    """Return per-feature split counts and importances for each forest in the bundle at `path`.

    `splits` counts the nodes that split on the feature, and `importance` is its fraction of the
    forest's total impurity decrease. Both are aggregated from the node table that Spark saves.
    """
    bundle = ZoneBundle.load(spark, path)
    snapshot = Snapshots(spark, path).current()
    feature_names = [
        *(f"ap_name={name}" for name in bundle.encoder.vocabulary),
        "band",
        "rssi",
    ]
    areas = [area for area, forest in bundle.forests.items() if forest]
    features_df = spark.createDataFrame(
        [
            (area, feature_no, name)
            for area in areas
            for feature_no, name in enumerate(feature_names, 1)
        ],
        "area string, feature_no int, feature string",
    )
    node = F.col("nodeData")
    weight = F.aggregate(
        node["impurityStats"], F.lit(0.0), lambda total, count: total + count
    )
    split_dfs = [
        spark.read.parquet((snapshot / area / "grove-*" / "data").path)
        .where(node["leftChild"] >= 0)
        .select(
            F.lit(area).alias("area"),
            (node["split"]["featureIndex"] + 1).alias("feature_no"),
            (node["gain"] * weight).alias("decrease"),
        )
        for area in areas
    ]
    placeholder_df = features_df.drop("feature").withColumn(
        "decrease", F.lit(None).cast("double")
    )
    importance = F.try_divide(
        "decrease", F.sum("decrease").over(Window.partitionBy("area"))
    )
    return (
        reduce(DataFrame.unionByName, split_dfs, placeholder_df)
        .groupBy("area", "feature_no")
        # Sum as decimals so that the result is order-independent.
        .agg(
            F.count("decrease").alias("splits"),
            F.sum(F.col("decrease").cast("decimal(28,9)"))
            .cast("double")
            .alias("decrease"),
        )
        .withColumn("importance", F.coalesce(F.round(importance, 12), F.lit(0.0)))
        .join(features_df, ["area", "feature_no"])
        .select(*features_df.columns, "splits", "importance")
    )
