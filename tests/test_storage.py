from __future__ import annotations

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from roamtrace.session import (
    rebind_to_session,
    create_isolated_session,
    run_concurrently,
)
from roamtrace.storage.files import Location
from roamtrace.storage.outputs import LayeredTable, OutputFolder, Snapshots
from roamtrace.storage.scratch import (
    materialize,
    materialize_with_shuffle_cleanup,
    create_scratch_dir,
    scratch_scope,
)
from tests.comparing import collect_sorted_rows
from tests.made_up import make_dataframe


def test_discard_never_deletes_external_paths(spark, tmp_path):
    (tmp_path / "theirs").write_text("keep")
    root_dir = Location(spark, str(tmp_path))
    owned_dir = root_dir.unique_child("own").make_folder()
    for location in (root_dir, root_dir / "theirs", owned_dir):
        location.discard()
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_replace_requires_successful_write_and_retains_previous_table(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.replace("numbers", spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        output.replace(
            "numbers", spark.range(2).where(F.raise_error("stopped").isNull())
        )
    assert output.read("numbers", "id bigint").count() == 1

    assert output.replace("numbers", spark.range(3)).count() == 3
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_replaced", "numbers"]
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_dir)).count() == 1


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1), "rows").inputFiles()
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert (configured_dir or spark.sparkContext.getCheckpointDir()).removeprefix(
        "file:"
    ) in file


def test_scratch_scope_cleans_up_only_its_own_dirs_across_threads(spark):
    unscoped_dir = create_scratch_dir(spark, "outside")
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: create_scratch_dir(spark, "inside")
        )
        assert Location(spark, scoped_dir).exists()
    assert not Location(spark, scoped_dir).exists()
    assert Location(spark, unscoped_dir).exists()


def test_isolated_session_inherits_config_without_leaking_overrides(spark, configure):
    configure("spark.sql.shuffle.partitions", 3)
    SparkSession.builder.config("spark.task.maxFailures", "4").getOrCreate()
    isolated_session = create_isolated_session(
        spark, {"spark.sql.adaptive.enabled": "false"}
    )
    assert (
        rebind_to_session(isolated_session, spark.range(9))
        .repartition("id")
        .rdd.getNumPartitions()
        == 3
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"

    materialized_df = materialize_with_shuffle_cleanup(
        spark.range(9).repartition(2), "rows"
    )
    assert materialized_df.sparkSession is spark and materialized_df.count() == 9
    assert not spark.catalog.listTables("global_temp")


def test_uncommitted_snapshots_are_ignored(spark, tmp_path):
    snapshots = Snapshots(spark, str(tmp_path))
    assert snapshots.current() is None
    with snapshots.publish(step="첫째"):
        pass
    with pytest.raises(RuntimeError), snapshots.publish(step="failed"):
        raise RuntimeError
    (tmp_path / "snapshot-0000000007-left-by-a-killed-run").mkdir()
    assert snapshots.current().notes == {"step": "첫째"}
    with snapshots.publish(step="next"):
        pass
    assert snapshots.current().notes == {"step": "next"}


def test_retains_latest_two_snapshots_and_those_from_previous_runs(spark, tmp_path):
    (tmp_path / "snapshot-0000000001-earlier").mkdir()
    for step in range(5):
        with Snapshots(spark, str(tmp_path)).publish(step=step):
            pass
    assert sorted(int(path.name.split("-")[1]) for path in tmp_path.iterdir()) == [
        1,
        5,
        6,
    ]


@pytest.mark.parametrize("moves_done", [1, 2])
def test_interrupted_partition_swap_is_recovered_on_next_read(
    spark, tmp_path, monkeypatch, moves_done
):
    output = OutputFolder(spark, str(tmp_path))
    output.replace_partition("numbers", spark.range(1), "day", 1)
    remaining_moves = [Location._move_to] * moves_done
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(
            Location,
            "_move_to",
            lambda source, target: remaining_moves.pop()(source, target),
        )
        output.replace_partition("numbers", spark.range(3), "day", 1)
    assert output.read("numbers", "id bigint").count() == 3


def test_layered_table_upserts_deletes_and_compacts(spark, tmp_path):
    table = LayeredTable(
        Location(spark, str(tmp_path)), "key", "key string, n int", max_layers=3
    )
    layers, expected = [], {}
    changes = [
        {"a": [1, 2], "b": [3]},
        {"a": [4]},
        {"b": [], "a": [5]},
        {"c": [6]},
        {},
        {"b": [7]},
        {},
    ]
    for change in changes:
        rows = [(key, n) for key, values in change.items() for n in values]
        keys_df = make_dataframe(spark, change, "key string")
        layers = table.replace_keys(
            layers, keys_df, make_dataframe(spark, rows, table.schema)
        )
        expected |= change
        assert collect_sorted_rows(table.read(layers)) == [
            (k, n) for k in sorted(expected) for n in expected[k]
        ]
    assert (len(layers), len(list(tmp_path.iterdir()))) == (1, 4)


def test_layered_table_replaces_rows_at_or_after_position(spark, tmp_path):
    schema = "key string, n int, version int"
    table = LayeredTable(
        Location(spark, str(tmp_path)), "key", schema, max_layers=3, position="n"
    )
    layers, expected = [], set()
    # Each change maps a key to the [start, end) position range of its new trailing rows.
    changes = [
        {"a": (1, 6), None: (1, 4)},
        {"a": (2, 5)},
        {"a": (4, 4), None: (3, 5)},
        {None: (2, 3)},
    ]
    for version, change in enumerate(changes):
        rows = {
            (key, n, version) for key, bounds in change.items() for n in range(*bounds)
        }
        keys_df = make_dataframe(
            spark,
            [(key, bounds[0]) for key, bounds in change.items()],
            "key string, n int",
        )
        layers = table.replace_keys(
            layers, keys_df, make_dataframe(spark, rows, schema)
        )
        expected = rows | {
            r for r in expected if r[0] not in change or r[1] < change[r[0]][0]
        }
        assert sorted(collect_sorted_rows(table.read(layers)), key=str) == sorted(
            expected, key=str
        )
    assert len(layers) == 1
