"""Training, evaluation and inference for the zone models."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roamtrace.config import DEFAULT_RULES, INSIDE, OUTSIDE, REPORT_TIME, SiteRules
from roamtrace.functions import fields
from roamtrace.functions.fields import READING_COLUMNS
from roamtrace.functions.times import start_of_week
from roamtrace.ml.forests import (
    FOREST_CONFIGS,
    ForestConfig,
    ZoneBundle,
    feature_importances,
)
from roamtrace.ml.samples import (
    DEFAULT_SEED,
    INSIDE_AREA,
    OUTSIDE_AREA,
    VALID,
    ReadingEncoder,
    oversample,
    smote,
    filter_valid_samples,
    validate_samples,
    add_holdout_flag,
)
from roamtrace.operators.timeline import Timeline, running_sum, total
from roamtrace.plans.events import ZoneLookup, ZoneModel, build_user_events
from roamtrace.queries.reports import report_last_week
from roamtrace.queries.visits import classify_inout, write_flows
from roamtrace.schemas import (
    ACCESS_POINTS_SCHEMA,
    LOG_LINES_SCHEMA,
    ZONE_SAMPLES_SCHEMA,
    ZONES_SCHEMA,
)
from roamtrace.storage.outputs import OutputFolder
from roamtrace.storage.scratch import materialize, create_scratch_dir

# Evaluation of the RSSI thresholds and zone models against labelled samples.


def _true_side() -> Column:
    return F.when(F.col("area") == OUTSIDE_AREA, OUTSIDE).otherwise(INSIDE)


def _with_prediction(samples: DataFrame, model: ZoneModel, name: str) -> DataFrame:
    predictions = model.add_zones(samples.withColumnRenamed("zone", "true_zone"))
    return predictions.withColumnRenamed("zone", name).withColumnRenamed(
        "true_zone", "zone"
    )


def predict_samples(samples: DataFrame, model: ZoneModel) -> DataFrame:
    """Add `zone_pred` to valid samples, using the submodel for each sample's labelled area."""
    return _with_prediction(
        samples.withColumn("inout", _true_side()), model, "zone_pred"
    )


def accuracy_by_area(predictions: DataFrame) -> DataFrame:
    """Compute sample counts and holdout accuracy per area from `predict_samples` output."""
    is_correct = (F.col("zone") == F.col("zone_pred")).cast("double")
    return predictions.groupBy("area").agg(
        F.count("*").alias("samples"),
        F.count_distinct("zone").alias("zone_count"),
        F.count_if("held_out").alias("validation_rows"),
        F.avg(F.when(F.col("held_out"), F.coalesce(is_correct, F.lit(0.0)))).alias(
            "accuracy"
        ),
    )


def evaluate_routed_accuracy(
    samples: DataFrame,
    model: ZoneModel,
    baseline: ZoneModel,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Evaluate the model per zone, routing samples inside or outside by RSSI threshold.

    Log events are routed the same way. `baseline` is evaluated on all samples, and `model` on the
    holdout set.
    """
    routed = samples.withColumn("inout", fields.inout(rules))
    predictions = _with_prediction(
        _with_prediction(routed, model, "zone_pred"), baseline, "looked_up"
    )
    confusion_counts = predictions.groupBy("zone", "zone_pred").agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("inout") != _true_side()).alias("misrouted"),
        F.count_if(F.col("looked_up") == F.col("zone")).alias("lookup_correct"),
        F.count_if("held_out").alias("validation_rows"),
    )
    holdout_count = F.col("validation_rows")
    is_correct = F.col("zone_pred") == F.col("zone")
    misclassification = F.when(
        ~is_correct & (holdout_count > 0), F.struct(-holdout_count, "zone_pred")
    )
    return confusion_counts.groupBy("zone").agg(
        *(F.sum(name).alias(name) for name in confusion_counts.columns[2:]),
        F.sum(F.when(is_correct, holdout_count).otherwise(0)).alias("model_correct"),
        F.min(misclassification)["zone_pred"].alias("confused_with"),
    )


def calibrate_thresholds(
    samples: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Find the outside threshold that minimises errors on valid samples, per access point and band.

    `best_threshold` is null if no threshold beats classifying every sample as inside; other ties
    resolve to the lowest value. `rule_errors` counts errors under the site's current thresholds.
    """
    radio_keys = ["ap_name", "band"]
    rssi_counts = samples.groupBy(*radio_keys, "rssi").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("area") == OUTSIDE_AREA).alias("outside"),
        F.count_if(fields.inout(rules) != _true_side()).alias("rule_errors"),
    )
    # Raising the threshold to an RSSI fixes its outside samples but misclassifies its inside ones.
    cumulative = Timeline.of(rssi_counts, radio_keys, ["rssi"]).annotate(
        added_errors=running_sum(F.col("n") - 2 * F.col("outside"))
    )
    best = F.min(F.when(F.col("added_errors") < 0, F.struct("added_errors", "rssi")))
    return cumulative.rows.groupBy(*radio_keys).agg(
        F.sum("n").alias("samples"),
        F.sum("outside").alias("outside_samples"),
        best["rssi"].alias("best_threshold"),
        (F.sum("outside") + F.coalesce(best["added_errors"], F.lit(0))).alias(
            "best_errors"
        ),
        F.sum("rule_errors").alias("rule_errors"),
    )


def compare_signals(
    events: DataFrame, samples: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Measure RSSI drift between log events and valid samples per week, access point and band.

    `uncovered_events` counts events outside the samples' RSSI range, `median_shift` is the event
    median minus the sample median, and `distance` is the Kolmogorov-Smirnov statistic. Large values
    mean the zone models need new samples. Samples below the log's `min_rssi` are excluded.
    """
    radio_keys = ["ap_name", "band"]
    group_keys = ["week_start", *radio_keys]
    event_counts = materialize(
        events.groupBy(
            start_of_week(F.to_date("local_time")).alias("week_start"),
            *radio_keys,
            "rssi",
        ).agg(F.count("*").alias("logged"), F.lit(0).alias("labelled")),
        "signals",
    )
    sample_counts = (
        samples.where(F.col("rssi") >= rules.min_rssi)
        .groupBy(*radio_keys, "rssi")
        .agg(F.lit(0).alias("logged"), F.count("*").alias("labelled"))
        .join(event_counts.select(*group_keys).distinct(), radio_keys)
    )
    rssi_counts = materialize(
        event_counts.unionByName(sample_counts)
        .groupBy(*group_keys, "rssi")
        .agg(F.sum("logged").alias("logged"), F.sum("labelled").alias("labelled")),
        "signals",
    )
    cumulative = Timeline.of(rssi_counts, group_keys, ["rssi"]).annotate(
        logged_up_to=running_sum("logged"),
        all_logged=total("logged"),
        labelled_up_to=running_sum("labelled"),
        all_labelled=total("labelled"),
    )

    def ecdf(source: str) -> Column:
        return F.try_divide(f"{source}_up_to", f"all_{source}")

    def median(source: str) -> Column:
        n = F.col(source)
        cum_count = F.col(f"{source}_up_to")
        half = F.col(f"all_{source}") / 2
        return F.avg(
            F.when(
                (n > 0) & (cum_count >= half) & (cum_count - n <= half), F.col("rssi")
            )
        )

    weaker_count = F.col("labelled_up_to") - F.col("labelled")
    is_out_of_range = (F.col("labelled_up_to") == 0) | (
        weaker_count == F.col("all_labelled")
    )
    return cumulative.rows.groupBy(*group_keys).agg(
        F.sum("logged").alias("event_count"),
        F.sum("labelled").alias("samples"),
        F.sum(F.when(is_out_of_range, F.col("logged")).otherwise(0)).alias(
            "uncovered_events"
        ),
        (median("logged") - median("labelled")).alias("median_shift"),
        F.max(F.abs(ecdf("logged") - ecdf("labelled"))).alias("distance"),
    )


# Training pipeline: fit and save a zone model bundle from labelled samples.


def validate_and_quarantine_samples(
    samples: DataFrame, zones: DataFrame, output: str
) -> DataFrame:
    """Return `validate_samples` output and write the invalid rows to `<output>/invalid_samples`."""
    validated = validate_samples(samples, zones)
    folder = OutputFolder(samples.sparkSession, output)
    folder.replace(
        "invalid_samples", validated.where(F.col("status") != VALID).drop("area")
    )
    return validated


def train_bundle(
    samples: DataFrame,
    zones: DataFrame,
    bundle_path: str,
    seed: int = DEFAULT_SEED,
    forest_configs: Mapping[str, ForestConfig] = FOREST_CONFIGS,
) -> tuple[ZoneBundle, DataFrame]:
    """Train and save a bundle. Return it and the valid samples with their `held_out` flag."""
    valid_samples = validate_and_quarantine_samples(samples, zones, bundle_path).where(
        F.col("status") == VALID
    )
    split_samples = materialize(
        add_holdout_flag(valid_samples.drop("status"), seed), "samples"
    )
    bundle = ZoneBundle.train(split_samples, seed, forest_configs)
    bundle.save(samples.sparkSession, bundle_path)
    return bundle, split_samples


def training_report(bundle: ZoneBundle, samples: DataFrame) -> DataFrame:
    """Report dataset sizes and holdout accuracy for each area's random forest."""
    balanced_row_counts = [
        F.when(F.col("area") == area, forest.balanced_rows)
        for area, forest in bundle.forests.items()
        if forest
    ]
    return (
        accuracy_by_area(predict_samples(samples, bundle))
        .withColumn(
            "balanced_rows", F.coalesce(*balanced_row_counts, F.lit(0)).cast("bigint")
        )
        .select(
            "area",
            "samples",
            "zone_count",
            "validation_rows",
            "balanced_rows",
            "accuracy",
        )
    )


# Job entry points. Each reads its input tables from `data_dir`.


def validate_zone_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each labelled sample's validation status and, if valid, its inside/outside area."""
    samples = spark.read.schema(ZONE_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/zone_samples.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    output = output or create_scratch_dir(spark, "output")
    validated = validate_and_quarantine_samples(samples, zones, output)
    return validated.select("sample_id", "zone", "status", "area")


def encode_zone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the valid samples as features for the zone models."""
    samples = spark.read.schema(ZONE_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/zone_samples.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    valid_samples = filter_valid_samples(samples, zones)
    return valid_samples.select(
        "sample_id", ReadingEncoder.fit(valid_samples).features().alias("features")
    )


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the valid samples 80/20 into training and validation sets."""
    samples = spark.read.schema(ZONE_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/zone_samples.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return add_holdout_flag(filter_valid_samples(samples, zones), seed).drop(
        *READING_COLUMNS
    )


def smote_inside(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the inside samples with SMOTE, interpolating between nearest neighbours."""
    samples = spark.read.schema(ZONE_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/zone_samples.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    valid_samples = materialize(filter_valid_samples(samples, zones), "samples")
    inside_samples = valid_samples.where(F.col("area") == INSIDE_AREA)
    return smote(inside_samples, ReadingEncoder.fit(valid_samples), seed)


def oversample_outside(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the outside (entrance) samples by oversampling the minority zone."""
    samples = spark.read.schema(ZONE_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/zone_samples.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    outside_samples = filter_valid_samples(samples, zones).where(
        F.col("area") == OUTSIDE_AREA
    )
    return oversample(outside_samples, seed).select(
        "zone", "added", "sample_id", *READING_COLUMNS
    )


def _forest_predictions(
    spark: SparkSession, data_dir: str, area: str, output: str | None, seed: int
) -> DataFrame:
    samples = spark.read.schema(ZONE_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/zone_samples.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    output = output or create_scratch_dir(spark, "output")
    split_samples = materialize(
        add_holdout_flag(filter_valid_samples(samples, zones), seed), "samples"
    )
    bundle = ZoneBundle.train(split_samples, seed, {area: FOREST_CONFIGS[area]})
    predictions = predict_samples(split_samples.where(F.col("area") == area), bundle)
    folder = OutputFolder(spark, output)
    folder.replace(f"{area}_validation", accuracy_by_area(predictions))
    return predictions.select("sample_id", "zone", "held_out", "zone_pred")


def inside_zone_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the inside forest, score its samples, and write `inside_validation`."""
    return _forest_predictions(spark, data_dir, INSIDE_AREA, output, seed)


def outside_zone_forest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the outside (entrance) forest, score its samples, and write `outside_validation`."""
    return _forest_predictions(spark, data_dir, OUTSIDE_AREA, output, seed)


def train_zone_bundle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train both forests, save the bundle to `output`, and report validation accuracy."""
    samples = spark.read.schema(ZONE_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/zone_samples.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    output = output or create_scratch_dir(spark, "output")
    bundle, split_samples = train_bundle(samples, zones, output, seed)
    return training_report(bundle, split_samples)


def routed_zone_accuracy(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate the threshold-routed forests against the lookup baseline, per zone."""
    samples = spark.read.schema(ZONE_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/zone_samples.parquet"
    )
    access_points = spark.read.schema(ACCESS_POINTS_SCHEMA).parquet(
        f"{data_dir}/access_points.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    split_samples = materialize(
        add_holdout_flag(filter_valid_samples(samples, zones), seed), "samples"
    )
    bundle = ZoneBundle.train(split_samples, seed)
    return evaluate_routed_accuracy(split_samples, bundle, ZoneLookup(access_points))


def calibrate_outside_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best outside threshold per access point and band, and compare it to the default."""
    samples = spark.read.schema(ZONE_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/zone_samples.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return calibrate_thresholds(filter_valid_samples(samples, zones))


def zone_forest_importance(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Return each saved forest's feature importances for the access points, band and RSSI."""
    if bundle is None:
        bundle = create_scratch_dir(spark, "bundle")
        train_zone_bundle(spark, data_dir, bundle)
    return feature_importances(spark, bundle)


def signal_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the log's weekly RSSI drift from the labelled samples, per access point and band."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    samples = spark.read.schema(ZONE_SAMPLES_SCHEMA).parquet(
        f"{data_dir}/zone_samples.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    events = build_user_events(lines)
    return compare_signals(events, filter_valid_samples(samples, zones))


def predict_event_zones(
    spark: SparkSession, data_dir: str, bundle: str | None = None
) -> DataFrame:
    """Predict the zone of each log line using the saved bundle."""
    if bundle is None:
        bundle = create_scratch_dir(spark, "bundle")
        train_zone_bundle(spark, data_dir, bundle)
    readings = materialize(classify_inout(spark, data_dir), "readings")
    return (
        ZoneBundle.load(spark, bundle)
        .add_zones(readings)
        .withColumnRenamed("zone", "zone_pred")
    )


def flow_summary_learned(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
) -> DataFrame:
    """Return one row per visit, with the zone path predicted by the saved bundle."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    lines = log.where(F.col("job") == DEFAULT_RULES.job)
    output = output or create_scratch_dir(spark, "output")
    if bundle is None:
        bundle = create_scratch_dir(spark, "bundle")
        train_zone_bundle(spark, data_dir, bundle)
    return write_flows(lines, ZoneBundle.load(spark, bundle), output)


def weekly_report_learned(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    as_of: dt.datetime = REPORT_TIME,
) -> DataFrame:
    """Build the report for last week's log lines, with zones predicted by the saved bundle."""
    log = spark.read.schema(LOG_LINES_SCHEMA).parquet(
        f"{data_dir}/syslog_lines.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    output = output or create_scratch_dir(spark, "output")
    if bundle is None:
        bundle = create_scratch_dir(spark, "bundle")
        train_zone_bundle(spark, data_dir, bundle)
    return report_last_week(log, ZoneBundle.load(spark, bundle), zones, as_of, output)
