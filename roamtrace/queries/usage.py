"""Building usage queries: visit duration, zone congestion and user metrics."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamtrace.config import INSIDE, OUTSIDE
from roamtrace.functions.paths import split_path
from roamtrace.functions.times import (
    micros_to_seconds,
    seconds_to_micros,
    micros_between,
    start_of_week,
    round_hundredths,
    start_of_hour,
    sum_micros,
)
from roamtrace.operators.timeline import exact_median
from roamtrace.queries.movement import (
    mean_duration_by_last_zone,
    build_route_table,
    with_labels,
    explode_zone_passes,
)
from roamtrace.schemas import FLOW_ARCHIVE_SCHEMA, ZONES_SCHEMA
from roamtrace.storage.outputs import OutputFolder
from roamtrace.storage.scratch import materialize, create_scratch_dir

# Visit duration.

# Duration buckets used in the report, as (label, inclusive lower bound in seconds).
DURATION_BUCKETS = (
    ("0~5분", 0),
    ("5~15분", 300),
    ("15~30분", 900),
    ("30분 이상", 1800),
)


def flow_duration_micros() -> Column:
    """Return the exact visit duration in microseconds.

    The stored `duration` string is not used because it drops whole days.
    """
    return micros_between("start_time", "end_time")


def bucket_aggregate() -> Column:
    """Aggregate visits into `buckets`, an array of (`bucket_no`, `bucket`, count `n`) structs.

    Empty buckets are included.
    """
    counts_ge_lower = [
        F.count_if(flow_duration_micros() >= seconds_to_micros(lower))
        for _, lower in DURATION_BUCKETS
    ]
    counts_ge_upper = [*counts_ge_lower[1:], F.lit(0)]
    buckets = [
        F.struct(
            F.lit(index + 1).alias("bucket_no"),
            F.lit(label).alias("bucket"),
            (counts_ge_lower[index] - counts_ge_upper[index]).alias("n"),
        )
        for index, (label, _) in enumerate(DURATION_BUCKETS)
    ]
    return F.array(*buckets).alias("buckets")


def total_aggregates() -> list[Column]:
    """Return the `avg_duration`, `max_duration` and `flow_count` aggregate expressions."""
    avg_seconds = F.try_divide(
        micros_to_seconds(sum_micros(flow_duration_micros())),
        F.count(flow_duration_micros()),
    )
    return [
        round_hundredths(avg_seconds).alias("avg_duration"),
        round_hundredths(micros_to_seconds(F.max(flow_duration_micros()))).alias(
            "max_duration"
        ),
        F.count("*").alias("flow_count"),
    ]


def duration_quantiles(
    flows: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Compute approximate visit duration percentiles by last zone.

    The relative rank error is at most 1/`accuracy`. Percentiles are far less sensitive than the
    mean to outliers, such as a visit extended by a disconnect that arrives a day late.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        flows.where(F.isnotnull("zone_flow"))
        .groupBy(F.element_at(split_path("zone_flow"), -1).alias("zone"))
        .agg(
            F.count("*").alias("flows"),
            F.percentile_approx(
                micros_to_seconds(flow_duration_micros()), fractions, accuracy
            ).alias("seconds"),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .select("zone", "flows", F.inline(F.arrays_zip("percentile", "seconds")))
        .select("zone", "percentile", "flows", "seconds")
    )


# Zone congestion over time.
#
# Congestion is measured in *passes*: each zone code in a path counts as one pass, attributed to the
# visit's start time. For the number of users actually present, see `queries.occupancy`.

_HOURS_PER_WEEK = 168


def passes_by_hour_of_day(flows: DataFrame) -> DataFrame:
    """Count passes (`n`) by `zone` and `start_hour` across all dates."""
    passes = explode_zone_passes(flows, F.hour("start_time").alias("start_hour"))
    return passes.groupBy("zone", "start_hour").agg(F.count("*").alias("n"))


def zone_hour_matrix(hourly_counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Zero-fill `passes_by_hour_of_day` output to cover all combinations of its zones and hours."""
    hours = hourly_counts.agg(F.collect_set("start_hour")).scalar()
    counts_by_zone = hourly_counts.groupBy("zone").agg(
        F.map_from_entries(F.collect_list(F.struct("start_hour", "n"))).alias("counts")
    )
    pass_count = F.coalesce(F.try_element_at("counts", "start_hour"), F.lit(0))
    return (
        with_labels(counts_by_zone, zones)
        .withColumn("hours", hours)
        .withColumn("start_hour", F.explode("hours"))
        .select("zone", "label", "start_hour", pass_count.alias("n"))
    )


def zone_peaks(hourly_counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone's peak hour from `passes_by_hour_of_day`, taking the earliest on ties."""
    peaks = hourly_counts.groupBy("zone").agg(
        F.max("n").alias("peak_count"),
        F.max_by("start_hour", F.struct("n", -F.col("start_hour"))).alias("peak_hour"),
    )
    return with_labels(peaks, zones).select("zone", "label", "peak_count", "peak_hour")


def compare_weeks(archive: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute passes, distinct users and week-over-week pass growth by zone and week.

    The result covers every zone in `zones` and every week in `archive`.
    """
    weeks = (
        archive.select("week_start")
        .distinct()
        .agg(F.collect_list("week_start"))
        .scalar()
    )
    zone_week_grid = zones.select("zone", weeks.alias("weeks")).select(
        "zone", F.explode("weeks").alias("week_start")
    )
    weekly_usage = (
        explode_zone_passes(archive, "week_start", "user_id")
        .groupBy("zone", "week_start")
        .agg(F.count("*").alias("passes"), F.count_distinct("user_id").alias("users"))
    )
    prev_week_window = (
        Window.partitionBy("zone")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    growth = F.try_divide(F.col("passes") - F.col("previous_passes"), "previous_passes")
    return (
        zone_week_grid.join(weekly_usage, ["zone", "week_start"], "left")
        .fillna({"passes": 0, "users": 0})
        .withColumn("previous_passes", F.sum("passes").over(prev_week_window))
        .withColumn("growth", growth)
    )


def _passes_with_history(flows: DataFrame, lookback_weeks: int) -> DataFrame:
    """Count `passes` by `zone` and `hour_start`, along with their historical total.

    `earlier_passes` sums the same hour of the week over the previous `lookback_weeks` weeks.
    """
    hourly_counts = (
        explode_zone_passes(flows, start_of_hour("start_time").alias("hour_start"))
        .groupBy("zone", "hour_start")
        .agg(F.count("*").alias("n"))
    )
    shifted_hour = F.timestamp_add("WEEK", F.col("weeks_later"), "hour_start")

    def sum_passes_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        hourly_counts.withColumn(
            "weeks_later", F.explode(F.lit(list(range(lookback_weeks + 1))))
        )
        .groupBy("zone", shifted_hour.alias("hour_start"))
        .agg(
            sum_passes_if(F.col("weeks_later") == 0).alias("passes"),
            sum_passes_if(F.col("weeks_later") > 0).alias("earlier_passes"),
        )
    )


def find_anomalies(
    flows: DataFrame, lookback_weeks: int = 4, min_score: float = 3
) -> DataFrame:
    """Find hours when a zone's pass count far exceeds its mean for that hour in previous weeks.

    The score is a Poisson z-score, smoothed for low-traffic hours. Only dates with a full lookback
    window are scored.
    """
    first_date = flows.agg(F.to_date(F.min("start_time"))).scalar()
    score = (F.col("passes") - F.col("baseline")) / F.sqrt(F.col("baseline") + 1)
    return (
        _passes_with_history(flows, lookback_weeks)
        .where(F.datediff(F.to_date("hour_start"), first_date) >= 7 * lookback_weeks)
        .withColumn("baseline", F.col("earlier_passes") / lookback_weeks)
        .select("zone", "hour_start", "passes", "baseline", score.alias("score"))
        .where(F.col("score") >= min_score)
    )


def forecast_load(
    flows: DataFrame, zones: DataFrame, first_day: dt.date, lookback_weeks: int = 4
) -> DataFrame:
    """Return hourly `forecast` and `actual` passes per zone for the week starting on `first_day`.

    Building usage has weekly seasonality, so the forecast is the mean of the same hour over the
    previous `lookback_weeks` weeks, which `flows` should cover. Data from the target week never
    leaks into the forecast.
    """
    forecast_start = F.lit(first_day).cast("timestamp_ntz")
    start_ts, end_ts = (
        F.timestamp_add("WEEK", F.lit(offset), forecast_start)
        for offset in (-lookback_weeks, 1)
    )
    recent_flows = flows.where(
        (F.col("start_time") >= start_ts) & (F.col("start_time") < end_ts)
    )

    hour_offsets = F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1))
    zone_hour_grid = zones.select("zone", F.explode(hour_offsets).alias("hour")).select(
        "zone",
        F.timestamp_add("HOUR", F.col("hour"), forecast_start).alias("hour_start"),
    )
    return (
        zone_hour_grid.join(
            _passes_with_history(recent_flows, lookback_weeks),
            ["zone", "hour_start"],
            "left",
        )
        .fillna({"passes": 0, "earlier_passes": 0})
        .select(
            "zone",
            "hour_start",
            F.col("passes").alias("actual"),
            (F.col("earlier_passes") / lookback_weeks).alias("forecast"),
        )
    )


# User metrics: distinct counts, profiles and retention.

# A sketch of 2**14 registers takes at most 16 KB, and has a standard error of 0.8%.
_SKETCH_PRECISION = 14


def _start_date() -> Column:
    return F.to_date("start_time").alias("start_date")


def count_daily_users(flows: DataFrame) -> DataFrame:
    """Return the exact distinct user count for each visit start date."""
    return flows.groupBy(_start_date()).agg(F.count_distinct("user_id").alias("users"))


def build_usage_cube(flows: DataFrame) -> DataFrame:
    """Build a cube of visits, distinct users and mean duration by user type, weekday and hour.

    Weekday 1 is Monday. `rolled_up` is a grouping ID bitmask of the rolled-up dimensions: 4 for
    user type, 2 for weekday and 1 for hour.
    """
    dimension_bits = {"user_type": 4, "weekday": 2, "start_hour": 1}
    sum_exprs = [F.sum(name).alias(name) for name in ("flows", "total_micros")]
    user_totals = flows.groupBy(
        "user_id",
        "user_type",
        (F.weekday(F.to_date("start_time")) + 1).alias("weekday"),
        F.hour("start_time").alias("start_hour"),
    ).agg(
        F.count("*").alias("flows"),
        sum_micros(flow_duration_micros()).alias("total_micros"),
    )
    masked_dimensions = {
        name: F.when(F.col("rolled_up").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dimension_bits.items()
    }
    # A cube with a distinct count would shuffle every row eight times. Instead, roll up each user's
    # few rows within their partition, after which a plain count gives the distinct users.
    return (
        user_totals.repartition("user_id")
        .withColumn("rolled_up", F.explode(F.lit(list(range(8)))))
        .withColumns(masked_dimensions)
        .groupBy("user_id", "rolled_up", *dimension_bits)
        .agg(*sum_exprs)
        .groupBy("rolled_up", *dimension_bits)
        .agg(*sum_exprs, F.count("*").alias("users"))
        .withColumn("avg_seconds", micros_to_seconds("total_micros") / F.col("flows"))
        .drop("total_micros")
    )


def count_passers_by(flows: DataFrame) -> DataFrame:
    """Count visits by inside/outside category for each date and user type.

    `entering_share` is the fraction of visits seen outside an entrance that were also seen inside.
    """
    has_inside, has_outside = (
        F.coalesce(F.col("inout_flow").contains(side), F.lit(False))
        for side in (INSIDE, OUTSIDE)
    )
    counts = flows.groupBy(_start_date(), "user_type").agg(
        F.count_if(has_outside & ~has_inside).alias("outside_only"),
        F.count_if(has_inside & ~has_outside).alias("inside_only"),
        F.count_if(has_inside & has_outside).alias("both_sides"),
        F.count_if(~has_inside & ~has_outside).alias("undetermined"),
    )
    outside_total = F.col("both_sides") + F.col("outside_only")
    return counts.withColumn(
        "entering_share", F.try_divide("both_sides", outside_total)
    )


def retention_by_cohort(flows: DataFrame) -> DataFrame:
    """Compute weekly retention, with users assigned to cohorts by the week of their first visit."""
    active_weeks = (
        flows.select("user_id", start_of_week(F.to_date("start_time")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("users"))
        .withColumn(
            "cohort_size", F.max("users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("users") / F.col("cohort_size"))
    )


def profile_users(flows: DataFrame) -> DataFrame:
    """Return each user's visit count, active days, longest streak, median duration and top zone."""
    daily_counts = flows.groupBy("user_id", _start_date()).agg(
        F.count("*").alias("flows")
    )
    # Gaps and islands: date minus row number is constant across a user's consecutive dates.
    row_num = F.row_number().over(Window.partitionBy("user_id").orderBy("start_date"))
    activity_stats = (
        daily_counts.withColumn("streak", F.unix_date("start_date") - row_num)
        .groupBy("user_id", "streak")
        .agg(F.sum("flows").alias("flows"), F.count("*").alias("days"))
        .groupBy("user_id")
        .agg(
            F.sum("flows").alias("flows"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )
    durations = flows.select(
        "user_id", micros_to_seconds(flow_duration_micros()).alias("seconds")
    )
    top_zones = (
        explode_zone_passes(flows, "user_id")
        .groupBy("user_id", "zone")
        .agg(F.count("*").alias("n"))
        .groupBy("user_id")
        .agg(F.min_by("zone", F.struct(-F.col("n"), "zone")).alias("favourite_zone"))
    )
    medians = exact_median(durations, ["user_id"], "seconds", "median_seconds")
    return activity_stats.join(medians, "user_id", "left").join(
        top_zones, "user_id", "left"
    )


def daily_user_sketches(flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of user IDs per `start_date` for each `zone` in `zones`."""
    # Hash first so that the empty user ID is counted; the sketch ignores empty strings.
    passes = explode_zone_passes(
        flows, _start_date(), F.xxhash64("user_id").alias("user")
    )
    return (
        passes.join(zones, "zone", "left_semi")
        .groupBy("zone", "start_date")
        .agg(F.hll_sketch_agg("user", _SKETCH_PRECISION).alias("sketch"))
    )


def users_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per zone by day, week and month by merging `daily_user_sketches`."""
    start_dates = F.array(
        "start_date", start_of_week("start_date"), F.trunc("start_date", "month")
    )
    period_starts = F.map_from_arrays(F.lit(["day", "week", "month"]), start_dates)
    return (
        sketches.select(
            "zone", "sketch", F.explode(period_starts).alias("period", "period_start")
        )
        .groupBy("zone", "period", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"))
    )


# Job entry points. Each reads its input tables from `data_dir`.


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits in each of the four duration buckets."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return archive.agg(bucket_aggregate()).select(F.inline("buckets"))


def flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the visit count and the mean and maximum visit duration."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return archive.agg(*total_aggregates())


def zone_avg_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean end-to-end visit duration, grouped by the visit's last zone."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    routes = build_route_table(archive)
    return mean_duration_by_last_zone(routes, zones)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 visit durations by last zone."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return duration_quantiles(archive)


def zone_hour_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the congestion matrix of pass counts by zone and hour of day."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    hourly_counts = passes_by_hour_of_day(archive)
    return zone_hour_matrix(materialize(hourly_counts, "hourly"), zones)


def zone_peak_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's peak hour of day."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    hourly_counts = passes_by_hour_of_day(archive)
    return zone_peaks(hourly_counts, zones)


def weekly_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's usage week over week."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return compare_weeks(archive, zones)


def congestion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours when a zone's traffic was far above its baseline."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return find_anomalies(archive)


def zone_load_forecast(
    spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2024, 2, 26)
) -> DataFrame:
    """Forecast one week of hourly congestion from previous weeks and return it with the actuals."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    return forecast_load(archive, zones, first_day)


def unique_users_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per day."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return count_daily_users(archive)


def approx_unique_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and estimate distinct users per zone by day, week and month."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    zones = spark.read.schema(ZONES_SCHEMA).parquet(f"{data_dir}/zones.parquet")
    output = output or create_scratch_dir(spark, "output")
    sketches = daily_user_sketches(archive, zones)
    output_folder = OutputFolder(spark, output)
    return users_per_period(output_folder.replace("daily_user_sketches", sketches))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visits, users and mean duration by user type, weekday and hour, with subtotals."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return build_usage_cube(archive)


def passer_by_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of visits seen near an entrance that enter the building."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return count_passers_by(archive)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user retention by weekly cohort."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return retention_by_cohort(archive)


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute visit statistics for each user."""
    archive = spark.read.schema(FLOW_ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/flow_archive.parquet"
    )
    return profile_users(archive)
