from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from itertools import groupby
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from roamtrace import schemas
from roamtrace.config import INSIDE, OUTSIDE, OUTSIDE_ZONES
from roamtrace.ml.forests import (
    FOREST_CONFIGS,
    ForestConfig,
    TrainingSet,
    ZoneBundle,
    train_forest,
)
from roamtrace.ml.samples import (
    ReadingEncoder,
    find_nearest_samples,
    oversample,
    smote,
    generate_smote_points,
    filter_valid_samples,
    add_holdout_flag,
)
from roamtrace.queries import learning, live
from roamtrace.queries.learning import (
    predict_samples,
    evaluate_routed_accuracy,
    train_bundle,
    training_report,
)
from roamtrace.storage.outputs import Snapshots
from tests.comparing import query_duckdb, read_table, collect_sorted_rows
from tests.made_up import make_dataframe, write_data_folder

SMALL_RECIPES = {
    area: replace(config, trees=5) for area, config in FOREST_CONFIGS.items()
}


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Generate 1 to 400 samples per zone, with many duplicate readings and extreme band values."""
    rng = random.Random(4)
    zones = ["A"] * 400 + ["C"] * 150 + ["E"] * 12 + ["H"] * 3 + ["W"]
    rssi_values = [40.0] * 30 + [0.0, 100.0, 40.5, *map(float, range(35, 46))]
    bands = [5] * 12 + [2, 6, 7, 90, -(2**31), 2**31 - 1]
    return [
        (
            7 * n,
            zone,
            rng.choice(["ap1", "ap1", "ap2", "ap10", ""]),
            rng.choice(bands),
            rssi,
        )
        for n, zone in enumerate(zones)
        for rssi in [rng.choice(rssi_values)]
    ]


@pytest.fixture(scope="module")
def trained(spark, data_dir, tmp_path_factory):
    """Train a bundle with the full forest configs and return (path, bundle, samples)."""
    path = str(tmp_path_factory.mktemp("bundle"))
    samples = read_table(spark, data_dir, "zone_samples")
    zones = read_table(spark, data_dir, "zones")
    return path, *train_bundle(samples, zones, path)


def squared_distance(a: tuple, b: tuple) -> float:
    return 2 * (a[-3] != b[-3]) + float(a[-2] - b[-2]) ** 2 + (a[-1] - b[-1]) ** 2


def test_unseen_access_point_has_all_zero_one_hot_encoding(spark):
    df = make_dataframe(
        spark,
        [("ap2", 5, 1.5), ("ap9", 2, 3.0)],
        "ap_name string, band int, rssi double",
    )
    encoded = df.select(ReadingEncoder(("ap1", "ap10", "ap2")).features())
    assert collect_sorted_rows(encoded) == [([0, 0, 0, 2, 3],), ([0, 0, 1, 5, 1.5],)]


def test_holdout_is_about_20_percent_per_zone_and_deterministic_per_seed(
    spark, data_dir
):
    split = learning.holdout_split(spark, data_dir)
    for _, n, holdout_count in (
        split.groupBy("zone").agg(F.count("*"), F.count_if("held_out")).collect()
    ):
        assert abs(holdout_count - n / 5) <= 2 * n**0.5 + 1
    assert collect_sorted_rows(
        add_holdout_flag(split.repartition(5))
    ) == collect_sorted_rows(split)
    assert collect_sorted_rows(add_holdout_flag(split, seed=1)) != collect_sorted_rows(
        split
    )


def test_nearest_samples_match_brute_force_search(spark, readings, split_hot_keys):
    actual = find_nearest_samples(
        make_dataframe(spark, readings, schemas.ZONE_SAMPLES_SCHEMA), 6
    ).collect()
    assert {row[:4] for row in actual} == {reading[1:] for reading in readings}
    for *point, nearest in actual:
        distances = sorted(
            squared_distance(point, r) for r in readings if r[1] == point[0]
        )
        assert [
            squared_distance(point, neighbour) for neighbour in nearest
        ] == distances[:6]


def test_smote_interpolates_between_nearest_neighbours(spark, readings):
    samples = make_dataframe(spark, readings, schemas.ZONE_SAMPLES_SCHEMA)
    encoder = ReadingEncoder.fit(samples)
    balanced = collect_sorted_rows(smote(samples, encoder))
    assert Counter(row[0] for row in balanced) == dict.fromkeys("ACEHW", 400)

    by_id = {reading[0]: reading for reading in readings}
    features = {
        base: np.array(values)
        for _, is_synthetic, base, _, values in balanced
        if not is_synthetic
    }
    assert features.keys() == by_id.keys()
    for zone, _, base, neighbour, values in (row for row in balanced if row[1]):
        assert by_id[base][1] == by_id[neighbour][1] == zone
        assert (base == neighbour) == (zone == "W")
        distances = sorted(
            squared_distance(by_id[base], r) for r in readings if r[1] == zone
        )
        assert squared_distance(by_id[base], by_id[neighbour]) <= distances[:6][-1]
        direction = features[neighbour] - features[base]
        offset = values - features[base]
        fraction = offset @ direction / (direction @ direction or 1)
        assert 0 <= fraction <= 1
        assert values == pytest.approx(
            features[base] + fraction * direction, rel=1e-12, abs=1e-6
        )
    assert collect_sorted_rows(smote(samples.repartition(3), encoder)) == balanced


def test_training_set_stores_smote_rows_as_sparse_vectors(spark, readings, monkeypatch):
    monkeypatch.setattr("roamtrace.ml.forests._TRAINING_ROWS_PER_TASK", 700)
    samples = make_dataframe(spark, readings, schemas.ZONE_SAMPLES_SCHEMA)
    encoder = ReadingEncoder(("", "ap1", "ap10", *(f"unused{n}" for n in range(50))))
    training = TrainingSet.of(samples, encoder, interpolate=True, seed=1)
    rows = training.rows.collect()
    assert training.rows.rdd.getNumPartitions() == 3
    assert max(len(row.features.indices) for row in rows) == 4
    actual = [
        (training.zones[int(label)], vector.toArray().tolist())
        for vector, label in rows
    ]
    assert sorted(actual) == collect_sorted_rows(
        smote(samples, encoder, 1), "zone", "features"
    )


def test_large_training_set_caps_rows_per_point_and_preserves_total_weight(spark):
    # At RSSI 40, zone A has most of the weight but the same number of training rows as zone C.
    counts = {
        ("A", 40.0): 160_003,
        ("A", 41.0): 3,
        ("C", 40.0): 50_001,
        ("C", 60.0): 110_005,
    }
    points = Counter(counts).elements()
    rows = [(n, zone, "ap1", 5, rssi) for n, (zone, rssi) in enumerate(points)]
    samples = make_dataframe(spark, rows, schemas.ZONE_SAMPLES_SCHEMA)
    encoder = ReadingEncoder(("ap1",))
    training = TrainingSet.of(samples, encoder, interpolate=False, seed=1)
    assert (training.size, training.rows.count()) == (len(rows), 8 + 3 + 8 + 8)
    weights = Counter()
    for vector, label, weight in training.rows.collect():
        weights[training.zones[int(label)], vector[2]] += weight
    assert weights == counts

    forest = train_forest(samples, encoder, ForestConfig(100, max_depth=3))
    probabilities = forest.groves[0].predictProbability(Vectors.dense(1, 5, 40))
    assert probabilities[0] == pytest.approx(160_003 / (160_003 + 50_001), abs=0.04)


def test_subforests_share_checkpointed_input_and_checkpoint_node_ids(
    spark, readings, monkeypatch
):
    original_fit = RandomForestClassifier.fit
    inputs = []
    new_checkpoints = set()

    def spy_fit(classifier: RandomForestClassifier, df):
        inputs.append(df)
        checkpoint_dir = Path(
            spark.sparkContext.getCheckpointDir().removeprefix("file:")
        )
        existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
        with ThreadPoolExecutor(1) as pool:
            future = pool.submit(original_fit, classifier, df)
            while wait([future], timeout=0.01).not_done:
                new_checkpoints.update(
                    set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
                )
        return future.result()

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)
    samples = make_dataframe(spark, readings, schemas.ZONE_SAMPLES_SCHEMA)
    train_forest(
        samples, ReadingEncoder.fit(samples), ForestConfig(6, max_depth=30, groves=2)
    )
    assert inputs[0] is inputs[1]
    assert "ReliableCheckpointRDD" in inputs[0].rdd.toDebugString().decode()
    assert len(new_checkpoints) >= 2


def test_oversampling_is_uniform_and_independent_of_partitioning(
    spark, readings, split_hot_keys
):
    samples = make_dataframe(spark, readings, schemas.ZONE_SAMPLES_SCHEMA)
    balanced = collect_sorted_rows(oversample(samples))
    assert Counter(row[1] for row in balanced) == dict.fromkeys("ACEHW", 400)
    assert [row[:-1] for row in balanced if not row[-1]] == readings
    assert {row[:-1] for row in balanced} == set(readings)
    assert all(
        100 < n < 170 for n in Counter(r[0] for r in balanced if r[1] == "H").values()
    )
    assert collect_sorted_rows(oversample(samples.repartition(3))) == balanced


def test_forests_match_or_beat_per_ap_majority_baseline(trained):
    _, bundle, samples = trained
    samples_pdf = samples.toPandas()
    for report_row in training_report(bundle, samples).collect():
        train_pdf, holdout_pdf = (
            group
            for _, group in samples_pdf[samples_pdf.area == report_row.area].groupby(
                "held_out"
            )
        )
        majority_zone = train_pdf.groupby("ap_name").zone.agg(
            lambda zones: zones.mode()[0]
        )
        assert (
            report_row.accuracy
            >= (holdout_pdf.ap_name.map(majority_zone) == holdout_pdf.zone).mean()
        )
        assert report_row.validation_rows == len(holdout_pdf)
        assert (
            report_row.balanced_rows
            == train_pdf.zone.value_counts().max() * train_pdf.zone.nunique()
        )
    for forest, num_trees in zip(bundle.forests.values(), [300, 100], strict=True):
        assert sum(subforest.getNumTrees for subforest in forest.groves) == num_trees
        assert {subforest.numFeatures for subforest in forest.groves} == {
            len(bundle.encoder.vocabulary) + 2
        }


def test_forests_split_on_fractional_rssi(spark, tmp_path):
    zone_rssi_pairs = [("1", 19.6), ("6", 20.4), ("A", 19.6), ("C", 20.4)] * 30
    samples = [
        (n, zone, "ap1", 5, rssi) for n, (zone, rssi) in enumerate(zone_rssi_pairs)
    ]
    input_dir = write_data_folder(tmp_path, zone_samples=samples)
    bundle_path = str(tmp_path / "bundle")
    report = learning.train_zone_bundle(spark, input_dir, bundle_path)
    assert collect_sorted_rows(report, "area", "samples", "zone_count", "accuracy") == [
        ("inside", 60, 2, 1.0),
        ("outside", 60, 2, 1.0),
    ]
    assert collect_sorted_rows(
        learning.zone_forest_importance(spark, input_dir, bundle_path)
    ) == [
        (area, *feature)
        for area, num_trees in (("inside", 300), ("outside", 100))
        for feature in (
            (1, "ap_name=ap1", 0, 0.0),
            (2, "band", 0, 0.0),
            (3, "rssi", num_trees, 1.0),
        )
    ]
    # For this access point and band, both RSSI values are classified as inside.
    routed = learning.routed_zone_accuracy(spark, input_dir).collect()
    assert {
        row.zone: (row.misrouted, row.lookup_correct, row.confused_with)
        for row in routed
    } == {
        "1": (30, 0, "A"),
        "6": (30, 0, "C"),
        "A": (0, 30, None),
        "C": (0, 0, None),
    }


@pytest.mark.parametrize("area", ["inside", "outside"])
def test_single_forest_meets_baseline_within_tolerance_and_reports_accuracy(
    spark, data_dir, tmp_path, area
):
    predictions = getattr(learning, f"{area}_zone_forest")(
        spark, data_dir, str(tmp_path)
    )
    readings = read_table(spark, data_dir, "zone_samples").drop("zone")
    predictions_pdf = predictions.join(readings, "sample_id").toPandas()
    train_pdf, holdout_pdf = (group for _, group in predictions_pdf.groupby("held_out"))
    majority_zone = train_pdf.groupby("ap_name").zone.agg(lambda zones: zones.mode()[0])
    accuracy = (holdout_pdf.zone_pred == holdout_pdf.zone).mean()
    assert (
        accuracy
        >= (holdout_pdf.ap_name.map(majority_zone) == holdout_pdf.zone).mean() - 0.05
    )
    assert set(predictions_pdf.zone_pred) <= set(train_pdf.zone)
    reported = spark.read.parquet(f"{tmp_path}/{area}_validation").first()
    assert reported.accuracy == pytest.approx(accuracy)


def test_feature_importances_account_for_every_split(spark, data_dir, trained):
    path, bundle, _ = trained
    importance_pdf = learning.zone_forest_importance(spark, data_dir, path).toPandas()
    for area, area_pdf in importance_pdf.groupby("area"):
        subforests = bundle.forests[area].groves
        assert 2 * area_pdf.splits.sum() == sum(
            model.totalNumNodes - model.getNumTrees for model in subforests
        )
        mllib_importances = np.mean(
            [model.featureImportances.toArray() for model in subforests], axis=0
        )
        importances = area_pdf.sort_values("feature_no").importance.to_numpy()
        assert importances == pytest.approx(mllib_importances, abs=0.005)


@pytest.mark.parametrize(
    ("query", "area"),
    [(learning.smote_inside, "inside"), (learning.oversample_outside, "outside")],
)
def test_balancing_upsamples_each_zone_to_majority_class_size(
    spark, data_dir, query, area
):
    validated = collect_sorted_rows(
        query_duckdb("validate_zone_samples", data_dir), "zone", "sample_id", "area"
    )
    valid_samples = [row[:2] for row in validated if row[2] == area]
    zone_counts = Counter(zone for zone, _ in valid_samples)
    balanced = collect_sorted_rows(query(spark, data_dir))
    assert [(row[0], row[2]) for row in balanced if not row[1]] == valid_samples
    assert Counter(row[0] for row in balanced) == dict.fromkeys(
        zone_counts, max(zone_counts.values())
    )


def test_reloaded_bundle_gives_identical_predictions(spark, trained):
    path, bundle, samples = trained
    reloaded = predict_samples(samples, ZoneBundle.load(spark, path))
    assert collect_sorted_rows(reloaded) == collect_sorted_rows(
        predict_samples(samples, bundle)
    )
    statuses = set(
        collect_sorted_rows(spark.read.parquet(f"{path}/invalid_samples"), "status")
    )
    assert statuses == {("missing_field",), ("unknown_zone",), ("bad_rssi",)}


def test_training_is_independent_of_partitioning_and_holdout_labels(spark, zones):
    rng = random.Random(6)
    rows = [
        (n, rng.choice("16"), "ap1", 5, float(rng.randrange(40))) for n in range(300)
    ]
    samples = add_holdout_flag(
        filter_valid_samples(
            make_dataframe(spark, rows, schemas.ZONE_SAMPLES_SCHEMA), zones
        )
    )
    relabelled = samples.withColumn(
        "zone", F.when(F.col("held_out"), "1").otherwise(F.col("zone"))
    )
    original_bundle = ZoneBundle.train(samples, 1, SMALL_RECIPES)
    relabelled_bundle = ZoneBundle.train(relabelled.repartition(3), 1, SMALL_RECIPES)
    assert original_bundle.forests["inside"] is None
    assert collect_sorted_rows(
        predict_samples(samples, original_bundle)
    ) == collect_sorted_rows(predict_samples(samples, relabelled_bundle))


def test_loading_missing_or_incomplete_bundle_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no zone bundle"):
        ZoneBundle.load(spark, str(tmp_path))
    with Snapshots(spark, str(tmp_path)).publish():
        pass
    with pytest.raises(FileNotFoundError, match="lacks its encoder"):
        ZoneBundle.load(spark, str(tmp_path))
    ZoneBundle(ReadingEncoder(()), {"inside": None}).save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="lacks its outside forest"):
        ZoneBundle.load(spark, str(tmp_path))


def test_events_are_routed_to_forests_by_inout_in_batch_and_streaming(
    spark, data_dir, trained
):
    predictions = collect_sorted_rows(
        learning.predict_event_zones(spark, data_dir, bundle=trained[0])
    )
    assert [row[:-1] for row in predictions] == collect_sorted_rows(
        query_duckdb("classify_inout", data_dir)
    )
    zones_by_reading = defaultdict(set)
    for _, *reading, inout, zone in predictions:
        assert inout == (zone and (OUTSIDE if zone in OUTSIDE_ZONES else INSIDE))
        zones_by_reading[tuple(reading)].add(zone)
    assert all(
        len(predicted_zones) == 1 for predicted_zones in zones_by_reading.values()
    )

    streamed = live.stream_events_learned(spark, data_dir, bundle=trained[0])
    common_columns = ("seq", "local_time", "user_id", "inout")
    assert collect_sorted_rows(streamed, *common_columns) == collect_sorted_rows(
        query_duckdb("stream_events", data_dir), *common_columns
    )
    assert set(collect_sorted_rows(streamed, "seq", "zone_pred")) <= {
        (row[0], row[-1]) for row in predictions
    }


def test_predicted_zone_flow_is_consistent_with_inout_flow(spark, data_dir, trained):
    flows = learning.flow_summary_learned(spark, data_dir, bundle=trained[0]).toArrow()
    expected = query_duckdb("flows_without_zones", data_dir)
    assert collect_sorted_rows(flows, *expected.column_names) == collect_sorted_rows(
        expected
    )
    for zone_flow, inout_flow in collect_sorted_rows(flows, "zone_flow", "inout_flow"):
        codes = zone_flow.split(" → ")
        assert codes == [code for code, _ in groupby(codes)]
        runs = groupby(OUTSIDE if code in OUTSIDE_ZONES else INSIDE for code in codes)
        assert inout_flow == " → ".join(inout for inout, _ in runs)


def test_routed_accuracy_matches_hand_computed_counts(spark, zones, lookup):
    rows = [
        *[("A", "ap1", 60.0)] * 3,
        ("A", "ap1", 10.0),  # low RSSI is classified as outside, so zone 1 is predicted
        ("A", "ap2", 60.0),
        ("C", "ap2", 60.0),
        ("E", "ap99", 60.0),
    ]
    rows_with_ids = [
        (n, zone, ap_name, 5, rssi) for n, (zone, ap_name, rssi) in enumerate(rows)
    ]
    samples = filter_valid_samples(
        make_dataframe(spark, rows_with_ids, schemas.ZONE_SAMPLES_SCHEMA), zones
    )
    split = samples.withColumn("held_out", F.col("sample_id").between(1, 5))
    assert collect_sorted_rows(evaluate_routed_accuracy(split, lookup, lookup)) == [
        ("A", 5, 1, 3, 4, 2, "1"),
        ("C", 1, 0, 1, 1, 1, None),
        ("E", 1, 0, 0, 0, 0, None),
    ]


@pytest.mark.parametrize("interpolate", [True, False])
def test_duplicate_training_rows_are_encoded_once(spark, interpolate):
    encode_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda _: encode_count.add(1) or True, "boolean")

    class CountingEncoder(ReadingEncoder):
        def entries(self, *args):
            return F.when(counting_udf("rssi"), super().entries(*args))

    rows = [(n, "A" if n % 5 else "C", "ap1", 5, 40.0 + n % 2) for n in range(1_000)]
    samples = make_dataframe(spark, rows, schemas.ZONE_SAMPLES_SCHEMA)
    training = TrainingSet.of(samples, CountingEncoder(("ap1",)), interpolate, seed=1)
    assert training.size == training.rows.count() == 2 * 800
    assert encode_count.value == 4


def test_smote_does_not_shuffle_neighbour_arrays(spark):
    rows = [(n, "A" if n % 5 else "C", "ap1", 5, 40.0 + n % 7) for n in range(200)]
    points = generate_smote_points(
        make_dataframe(spark, rows, schemas.ZONE_SAMPLES_SCHEMA)
    )
    plan = points._sc._jvm.PythonSQLUtils.explainString(
        points._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and not any(
        "nearest" in columns for columns in shuffle_inputs
    )
    assert Counter(collect_sorted_rows(points, "zone")) == {("A",): 160, ("C",): 160}
