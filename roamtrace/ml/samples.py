"""Load, validate, encode and class-balance labelled readings for random forest training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roamtrace import schemas
from roamtrace.config import MAX_RSSI, OUTSIDE_ZONES
from roamtrace.functions.fields import READING_COLUMNS
from roamtrace.operators.reshape import repeat_rows, collect_sorted_distinct
from roamtrace.operators.timeline import HotKeys, Timeline, row_number, running_sum
from roamtrace.storage.scratch import materialize

# Deterministic pseudo-random values, derived only from a seed and the row key.
#
# Unlike `rand`, they are stable across repartitioning and task retries.

_RESOLUTION = 2**53


def random_below(
    bound: Column, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a pseudo-random integer in [0, `bound`). Each `salt` gives an independent stream."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *key_cols), bound)


def random_fraction(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1)."""
    return random_below(F.lit(_RESOLUTION), seed, salt, *key_cols) / _RESOLUTION


# Readers for signal readings that were labelled with their zone on site.

_READING_COLUMNS = ("zone", "ap_name", "band", "rssi")


def read_samples(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read samples matching `schemas.ZONE_SAMPLES_SCHEMA` from Parquet or CSV."""
    if file_format == "parquet":
        return spark.read.schema(schemas.ZONE_SAMPLES_SCHEMA).parquet(path)
    if file_format == "csv":
        return _read_sample_csv(spark, path)
    raise ValueError(f"Samples cannot be read from {file_format!r}; use parquet or csv")


def _read_sample_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV columns by header, which must match across files. Malformed numbers become null.

    If `sample_id` is missing, deterministic IDs are derived from the readings.
    """
    raw_df = spark.read.csv(path, header=True, enforceSchema=False, escape='"')
    schemas.require_columns(raw_df, _READING_COLUMNS, "The sample CSV")
    fields = [
        f
        for f in StructType.fromDDL(schemas.ZONE_SAMPLES_SCHEMA)
        if f.name in raw_df.columns
    ]
    typed_df = raw_df.select(
        *(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in fields)
    )
    if "sample_id" in typed_df.columns:
        return typed_df
    numbered_df = repeat_rows(
        typed_df.groupBy(*_READING_COLUMNS).count(), "count", "copy_no"
    )
    reading = F.to_json(F.struct(*_READING_COLUMNS))
    return numbered_df.select(
        F.xxhash64(reading, "copy_no").alias("sample_id"), *_READING_COLUMNS
    )


# Sample validation and the train/holdout split.

DEFAULT_SEED = 42

VALID = "valid"
INSIDE_AREA = "inside"
OUTSIDE_AREA = "outside"


def validate_samples(samples: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a validation `status` and, for `VALID` rows, the `area` of the labelled zone."""
    known_zones = zones.select("zone", F.lit(True).alias("listed"))
    has_nulls = (
        F.isnull("zone") | F.isnull("ap_name") | F.isnull("band") | F.isnull("rssi")
    )
    status = (
        F.when(has_nulls | F.isnan("rssi"), "missing_field")
        .when(F.isnull("listed"), "unknown_zone")
        .when(~F.col("rssi").between(0, MAX_RSSI), "bad_rssi")
        .otherwise(VALID)
    )
    area = F.when(F.col("zone").isin(*OUTSIDE_ZONES), OUTSIDE_AREA).otherwise(
        INSIDE_AREA
    )
    return samples.join(known_zones, "zone", "left").select(
        *samples.columns,
        status.alias("status"),
        F.when(status == VALID, area).alias("area"),
    )


def filter_valid_samples(samples: DataFrame, zones: DataFrame) -> DataFrame:
    return (
        validate_samples(samples, zones).where(F.col("status") == VALID).drop("status")
    )


def add_holdout_flag(
    samples: DataFrame, seed: int = DEFAULT_SEED, fraction: float = 0.2
) -> DataFrame:
    """Flag a random `fraction` of rows as `held_out`, deterministically by seed and `sample_id`."""
    return samples.withColumn(
        "held_out", random_fraction(seed, "holdout", "sample_id") < fraction
    )


# Feature encoding for the zone models.


@dataclass(frozen=True)
class ReadingEncoder:
    """Encode a reading as a one-hot access point followed by the unscaled band and RSSI."""

    vocabulary: tuple[str, ...]

    @classmethod
    def fit(cls, samples: DataFrame) -> ReadingEncoder:
        """Fit the access point vocabulary; see `collect_sorted_distinct` for its size limit."""
        return cls(collect_sorted_distinct(samples, "ap_name"))

    def features(self, reading: Column | None = None) -> Column:
        """Return the dense feature array for a `reading` struct, by default the current row's.

        An unknown access point is one-hot encoded as all zeros.
        """
        if reading is None:
            reading = F.struct(*READING_COLUMNS)
        position = self._position(reading)
        return F.concat(
            F.array_repeat(F.lit(0.0), position - 1),
            F.array_repeat(F.lit(1.0), (position > 0).cast("int")),
            F.array_repeat(F.lit(0.0), len(self.vocabulary) - position),
            F.array(reading["band"].cast("double"), reading["rssi"]),
        )

    def entries(
        self, target: Column | None = None, fraction: Column | None = None
    ) -> Column:
        """Return the non-zero features as a sorted array of (`index`, `value`) structs.

        Encodes the current row's reading, interpolated by `fraction` towards `target` if given.
        The result has at most four entries, regardless of vocabulary size.
        """
        base = F.struct(*READING_COLUMNS)
        if target is None:
            target, fraction = base, F.lit(0.0)
        base_pos = self._position(base)
        target_pos = self._position(target)
        same_ap = (base_pos == target_pos).cast("double")
        vocab_size = F.lit(len(self.vocabulary))

        def interpolate_entry(index: Column, start: Column, end: Column) -> Column:
            value = start + fraction * (end.cast("double") - start)
            return F.struct(index.alias("index"), value.alias("value"))

        candidates = F.array(
            interpolate_entry(base_pos - 1, F.lit(1.0), same_ap),
            interpolate_entry(target_pos - 1, F.lit(0.0), 1 - same_ap),
            interpolate_entry(vocab_size, base["band"], target["band"]),
            interpolate_entry(vocab_size + 1, base["rssi"], target["rssi"]),
        )
        return F.sort_array(
            F.filter(candidates, lambda e: (e["index"] >= 0) & (e["value"] != 0))
        )

    def vector(self, entries: Column) -> Column:
        """Convert `entries` to a Spark ML sparse vector.

        Spark has no SQL function to build one, but parsing it from JSON keeps the work in the JVM.
        """
        sparse_struct = F.struct(
            F.lit(0).alias("type"),
            F.lit(len(self.vocabulary) + 2).alias("size"),
            entries["index"].alias("indices"),
            entries["value"].alias("values"),
        )
        vector_json = F.to_json(F.struct(sparse_struct.alias("vector")))
        return F.from_json(vector_json, StructType().add("vector", VectorUDT()))[
            "vector"
        ]

    def _position(self, reading: Column) -> Column:
        """Return the 1-based vocabulary index of the reading's access point, or 0 if unknown."""
        vocab_array = F.lit(list(self.vocabulary)).cast("array<string>")
        return F.array_position(vocab_array, reading["ap_name"]).cast("int")


# Exact k-nearest-neighbour search within each zone, without an all-pairs comparison.
#
# In feature space the squared distance between two readings is the sum of their squared differences
# in band and RSSI, plus 2 if their access points differ. Within a band, a reading's nearest
# neighbours are therefore adjacent to it in RSSI order, either within its own access point or
# across all access points. Only these few candidates are compared.

POINT_COLUMNS = ("zone", *READING_COLUMNS)
_CELL_KEY = ("zone", "ap_name", "band", "whole_rssi")
_LIST_KEY = ("zone", "scope", "list_band")


def find_nearest_samples(
    samples: DataFrame, k: int, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Find the `k` nearest same-zone samples for each distinct point (`POINT_COLUMNS`).

    Expects valid samples. The `nearest` column holds structs of `sample_id` and the reading,
    sorted by distance and starting with the point's own samples.
    `hot_keys` optionally identifies the zones that are too large for a single task.
    """
    # At most k duplicates of a reading can be among the k nearest.
    copy_no = F.row_number().over(
        Window.partitionBy(*POINT_COLUMNS).orderBy("sample_id")
    )
    candidates = samples.select("sample_id", *POINT_COLUMNS, copy_no.alias("copy_no"))
    candidates = materialize(candidates.where(F.col("copy_no") <= k), "copies")

    sorted_lists = materialize(_build_sorted_lists(candidates, k, hot_keys), "lists")
    members = sorted_lists.where(F.col("member")).select(
        *_LIST_KEY, "rank", F.struct("sample_id", *READING_COLUMNS).alias("other")
    )
    nearby_ranks = F.sequence(F.col("rank") - (k - 1), F.col("rank") + k)
    squared_distance = (
        F.when(F.col("ap_name") == F.col("other.ap_name"), 0).otherwise(2)
        + F.pow(F.col("band").cast("double") - F.col("other.band"), 2)
        + F.pow(F.col("rssi") - F.col("other.rssi"), 2)
    )
    by_distance = F.sort_array(F.collect_list(F.struct(squared_distance, "other")))
    # Take 2k before deduplicating: a sample can appear in both the same-AP and the all-AP list.
    closest = F.slice(by_distance, 1, 2 * k)
    return (
        sorted_lists.where(~F.col("member"))
        .withColumn("rank", F.explode(nearby_ranks))
        .join(members, [*_LIST_KEY, "rank"])
        .groupBy(*POINT_COLUMNS)
        .agg(F.slice(F.array_distinct(closest["other"]), 1, k).alias("nearest"))
    )


def _same_ap_scope() -> Column:
    return F.concat(F.lit("="), "ap_name")


def _explode_scopes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("scope", F.explode(F.array(_same_ap_scope(), F.lit("any"))))


def _build_sorted_lists(
    samples: DataFrame, k: int, hot_keys: HotKeys | None
) -> DataFrame:
    """Build RSSI-sorted sample lists, with a probe row for each point in every list it searches.

    `member` is true for samples and false for probes. `rank` is the running count of the list's
    members, including the current row.
    """
    samples = samples.withColumn("whole_rssi", F.floor("rssi"))
    members = samples.withColumns({"list_band": F.col("band"), "member": F.lit(True)})
    points = samples.where(F.col("copy_no") == 1).withColumn("member", F.lit(False))
    probes = points.join(
        materialize(_select_search_lists(samples, k), "searches"), list(_CELL_KEY)
    )
    rows = _explode_scopes(members).unionByName(probes)
    timeline = Timeline.of(rows, _LIST_KEY, ["rssi", "member", "sample_id"], hot_keys)
    return timeline.annotate(rank=running_sum(F.col("member").cast("int"))).rows


def _select_search_lists(samples: DataFrame, k: int) -> DataFrame:
    """Select the lists to search for the points in each cell (`_CELL_KEY`).

    Samples within a cell are less than 1 apart, while any other band or access point is at least 1
    away. A cell with `k` or more samples, as is typical in large datasets, needs only its own list.
    """
    cells = samples.groupBy(*_CELL_KEY).agg((F.count("*") < k).alias("sparse"))
    is_own_list = (F.col("scope") == _same_ap_scope()) & (
        F.col("list_band") == F.col("band")
    )
    search_lists = _explode_scopes(
        cells.join(_find_candidate_bands(samples, k), ["zone", "band"])
    )
    return search_lists.where(F.col("sparse") | is_own_list).drop("sparse")


def _find_candidate_bands(samples: DataFrame, k: int) -> DataFrame:
    """For each `zone` and `band`, find every `list_band` that could contain a nearest neighbour.

    The `k` closest bands supply enough samples. Bands are integers and RSSI values differ by at
    most `MAX_RSSI`, so bands more than `MAX_RSSI` ranks beyond those can be pruned.
    """
    radius = k + MAX_RSSI + 1
    band_rank = F.row_number().over(Window.partitionBy("zone").orderBy("band"))
    bands = samples.select("zone", "band").distinct().withColumn("place", band_rank)
    nearby_ranks = F.sequence(F.col("place") - radius, F.col("place") + radius)
    return (
        bands.withColumn("place", F.explode(nearby_ranks))
        .join(bands.withColumnRenamed("band", "list_band"), ["zone", "place"])
        .drop("place")
    )


# Class balancing: oversample every zone to the size of the largest, so none is underrepresented.


def _sample_with_replacement(
    samples: DataFrame, seed: int, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Sample with replacement to fill each zone's shortfall; `draws` counts selections per row."""
    zone_sizes = samples.groupBy("zone").agg(F.count("*").alias("size"))
    shortfall = zone_sizes.agg(F.max("size")).scalar() - F.col("size")
    position = random_below(F.col("size"), seed, "base", "zone", "draw_no") + 1
    draw_counts = (
        repeat_rows(
            zone_sizes.withColumn("shortfall", shortfall), "shortfall", "draw_no"
        )
        .groupBy("zone", position.alias("position"))
        .agg(F.count("*").alias("draws"))
    )
    numbered = Timeline.of(samples, ["zone"], ["sample_id"], hot_keys).annotate(
        position=row_number()
    )
    return numbered.rows.join(draw_counts, ["zone", "position"]).select(
        *samples.columns, "draws"
    )


def oversample(samples: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Balance the zones by appending random duplicates of their samples, flagged as `added`."""
    copies = repeat_rows(
        _sample_with_replacement(samples, seed), "draws", "draw_no"
    ).select(*samples.columns)
    return samples.withColumn("added", F.lit(False)).union(
        copies.withColumn("added", F.lit(True))
    )


def generate_smote_points(
    samples: DataFrame, seed: int = DEFAULT_SEED, k: int = 5
) -> DataFrame:
    """Balance the zones by appending `synthetic` points to the samples.

    Uses SMOTE (Chawla et al., 2002): a synthetic point lies a random `fraction` of the way from
    a random sample to its `neighbour`, one of the `k` nearest other samples in its zone. A zone's
    only sample is its own neighbour. Original rows are also their own neighbour, with fraction 0.
    """
    samples = samples.select("sample_id", *POINT_COLUMNS)
    originals = samples.withColumns(
        {
            "neighbour": F.struct("sample_id", *READING_COLUMNS),
            "fraction": F.lit(0.0),
            "synthetic": F.lit(False),
        }
    )

    neighbours = F.filter("nearest", lambda x: x["sample_id"] != F.col("sample_id"))
    candidates = F.when(F.size("nearest") > 1, F.slice(neighbours, 1, k)).otherwise(
        F.col("nearest")
    )
    hot_keys = HotKeys.find(samples, ["zone"])
    nearest = materialize(find_nearest_samples(samples, k + 1, hot_keys), "nearest")
    # Neighbour lists are several times larger than a sample, so join them after repartitioning.
    base_samples = repeat_rows(
        _sample_with_replacement(samples, seed, hot_keys), "draws", "draw_no"
    )
    base_samples = base_samples.join(nearest, list(POINT_COLUMNS))

    draw_key = ("sample_id", "draw_no")
    neighbour_index = random_below(
        F.size("nearest"), seed, "neighbour", *draw_key
    ).cast("int")
    synthetic = base_samples.withColumn("nearest", candidates).select(
        *samples.columns,
        F.get("nearest", neighbour_index),
        random_fraction(seed, "fraction", *draw_key),
        F.lit(True),
    )
    return originals.union(synthetic)


def smote(
    samples: DataFrame, encoder: ReadingEncoder, seed: int = DEFAULT_SEED, k: int = 5
) -> DataFrame:
    """Return dense `features`, `base_id` and `neighbour_id` for `generate_smote_points` rows."""
    interpolated = F.zip_with(
        encoder.features(),
        encoder.features(F.col("neighbour")),
        lambda base, neighbour: base + F.col("fraction") * (neighbour - base),
    )
    return generate_smote_points(samples, seed, k).select(
        "zone",
        "synthetic",
        F.col("sample_id").alias("base_id"),
        F.when(F.col("synthetic"), F.col("neighbour.sample_id")).alias("neighbour_id"),
        interpolated.alias("features"),
    )
