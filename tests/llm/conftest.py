import os
from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def corpus_sql(corpus_dir):
    """Return a function that runs a DuckDB query against the corpus tables."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return lambda query: connection.sql(query).to_arrow_table()


@pytest.fixture
def without_broadcasts(settings, monkeypatch):
    """Disable broadcast joins so lookups use the same query plan as they would for large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("lendwright.llm.frames.LOOKUP_BYTES", -1)
