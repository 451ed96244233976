from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from roamtrace import schemas
from roamtrace.operators.timeline import HOT_KEY_ROWS_SETTING
from roamtrace.plans.events import ZoneLookup
from roamtrace.session import SETTINGS
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # DST starts here on 2024-03-10, within the logs' date range; results must not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **made_up.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config values for the duration of one test."""
    original_values: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def split_hot_keys(configure: Callable[[str, object], None]) -> None:
    """Lower the hot key threshold so that keys with a few dozen rows trigger skew handling."""
    configure(HOT_KEY_ROWS_SETTING, 40)


@pytest.fixture(scope="session")
def zones(spark: SparkSession) -> DataFrame:
    return made_up.make_dataframe(spark, made_up.ZONES, schemas.TABLE_SCHEMAS["zones"])


@pytest.fixture(scope="session")
def lookup(spark: SparkSession) -> ZoneLookup:
    return ZoneLookup(
        made_up.make_dataframe(
            spark, made_up.ACCESS_POINTS, schemas.TABLE_SCHEMAS["access_points"]
        )
    )
