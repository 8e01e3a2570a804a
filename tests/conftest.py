import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lendwright.datamart.layout import Datamart
from lendwright.operators.lineage import materialize_as_parquet
from lendwright.plans.inputs import LenderData
from lendwright.runtime import SETTINGS
from lendwright.sources.extracts import write_csv
from lendwright.sources.schemas import EXTRACTS
from lendwright.training.rows import labelled_rows
from tests.odd_rows import copy_with_edge_case_rows
from tests.support import DuckDbReference


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession that retries a failed task once, to mimic a cluster."""
    builder = (
        SparkSession.builder.master("local[*,2]")
        .config(map=SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    )
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """A directory of the lender's tables, each with edge-case rows added."""
    output_dir = tmp_path_factory.mktemp("tables")
    copy_with_edge_case_rows(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def data(spark, data_dir) -> LenderData:
    return LenderData(spark, data_dir)


@pytest.fixture(scope="session")
def sql(data_dir) -> DuckDbReference:
    return DuckDbReference(data_dir)


@pytest.fixture(scope="session")
def extracts_dir(data, tmp_path_factory) -> str:
    """A directory of CSV extracts. Edge-case IDs contain newlines, so all four must be declared multi-line."""
    output_dir = tmp_path_factory.mktemp("extracts")
    for name in EXTRACTS:
        write_csv(data[name], f"{output_dir}/{name}.csv")
    return str(output_dir)


@pytest.fixture(scope="session")
def store(data):
    return materialize_as_parquet(data.store, "features")


@pytest.fixture(scope="session")
def labels(data):
    return materialize_as_parquet(data.labels, "labels")


@pytest.fixture
def mart(spark, tmp_path) -> Datamart:
    return Datamart(spark, str(tmp_path / "datamart"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
