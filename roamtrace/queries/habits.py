"""User behaviour models: segmentation by zone usage and next-zone prediction."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace.ml.samples import DEFAULT_SEED
from roamtrace.operators.reshape import collect_sorted_distinct
from roamtrace.queries.movement import build_route_table, runs, explode_zone_passes
from roamtrace.schemas import FLOW_ARCHIVE_SCHEMA, ZONES_SCHEMA
from roamtrace.storage.outputs import OutputFolder
from roamtrace.storage.scratch import materialize, create_scratch_dir

# User clustering by zone usage.

_USERS_PER_TASK = 50_000
_MAX_TASKS = 10_000


def compute_zone_shares(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each user's fraction of passes per listed zone as `shares`, ordered by zone code."""
    codes = F.lit(list(collect_sorted_distinct(zones, "zone"))).cast("array<string>")
    passes_by_zone = F.map_from_entries(F.collect_list(F.struct("zone", "n")))
    shares = F.transform(
        codes,
        lambda code: F.coalesce(F.try_element_at("passes", code), F.lit(0))
        / F.col("n"),
    )
    return (
        explode_zone_passes(flows, "user_id")
        .join(zones, "zone", "left_semi")
        .groupBy("user_id", "zone")
        .agg(F.count("*").alias("n"))
        .groupBy("user_id")
        .agg(passes_by_zone.alias("passes"), F.sum("n").alias("n"))
        .select("user_id", shares.alias("shares"))
    )


def segment_visitors(
    flows: DataFrame,
    zones: DataFrame,
    output: str,
    k: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return user zone shares with a k-means `segment`; write centroids to `<output>/centres`."""
    spark = flows.sparkSession
    users = materialize(compute_zone_shares(flows, zones), "shares")
    user_count, min_shares, max_shares = users.agg(
        F.count("*"), F.min("shares"), F.max("shares")
    ).first()
    if min_shares == max_shares:
        # Spark's k-means requires at least two distinct points.
        centroids = [min_shares] if min_shares else []
        segmented = users.withColumn("segment", F.lit(0))
    else:
        features = users.withColumn("features", array_to_vector("shares"))
        # Initial centroids are sampled by row position, so use deterministic partitions and order.
        num_partitions = min(math.ceil(user_count / _USERS_PER_TASK), _MAX_TASKS)
        model = KMeans(
            k=k, seed=seed, maxIter=50, tol=1e-3, predictionCol="segment"
        ).fit(
            features.repartition(num_partitions, "user_id").sortWithinPartitions(
                "user_id"
            )
        )
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        segmented = model.transform(features).drop("features")
    indexed_centroids = F.posexplode(
        F.lit(centroids).cast("array<array<double>>")
    ).alias("segment", "shares")
    OutputFolder(spark, output).replace(
        "centres", spark.range(1).select(indexed_centroids)
    )
    return segmented


# Next-zone prediction from the last two zones of a path.


def fit_next_zone(flows: DataFrame, test_from: dt.date) -> DataFrame:
    """Fit a second-order Markov model on visits before `test_from` and evaluate it on the rest.

    Returns one row per `previous_zone`, `current_zone` pair seen in training, with its most
    frequent next zone.
    """
    is_train = (F.to_date("start_time") < test_from).alias("trains")
    zone_cols = ("previous_zone", "current_zone", "next")
    trigram_counts = (
        runs(build_route_table(flows, is_train), 3)
        .groupBy(
            *(F.get("codes", index).alias(name) for index, name in enumerate(zone_cols))
        )
        .agg(
            F.sum(F.when(F.col("trains"), F.col("flows")).otherwise(0)).alias("train"),
            F.sum(F.when(F.col("trains"), 0).otherwise(F.col("flows"))).alias("test"),
        )
    )
    return (
        trigram_counts.groupBy("previous_zone", "current_zone")
        .agg(
            F.min(F.struct(-F.col("train"), "next", "train", "test")).alias("best"),
            F.sum("train").alias("train_n"),
            F.sum("test").alias("test_n"),
        )
        .where(F.col("train_n") > 0)
        .select(
            "previous_zone",
            "current_zone",
            F.col("best.next").alias("predicted_zone"),
            (F.col("best.train") / F.col("train_n")).alias("probability"),
            "train_n",
            "test_n",
            F.col("best.test").alias("test_hits"),
        )
    )


# Job entry points. Each reads its input tables from `data_dir`.


def visitor_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster users into four segments by zone usage."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    output = output or create_scratch_dir(spark, "output")
    return segment_visitors(archive, zones, output, seed=seed)


def next_zone_model(
    spark: SparkSession, data_dir: str, test_from: dt.date = dt.date(2024, 2, 26)
) -> DataFrame:
    """Predict the most likely next zone for each zone pair and evaluate on later visits."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return fit_next_zone(archive, test_from)
