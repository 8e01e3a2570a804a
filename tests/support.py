"""Test helpers: DataFrame builders, assertions and brute-force reference implementations of the metrics."""

from collections.abc import Iterable, Mapping
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from lendwright.periods import SCORE_REFERENCE, Period, add_months
from lendwright.plans.sql import prepend_ctes
from lendwright.sources.schemas import INPUT_TABLES, Schema, small_frame

JANUARY, FEBRUARY, MARCH = (date(2023, month, 1) for month in (1, 2, 3))


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


class DuckDbReference:
    """Run DuckDB queries over a directory of input tables. Queries can also reference ``plans/sql`` results by name."""

    def __init__(self, data_dir: str):
        self.connection = duckdb.connect()
        for name in INPUT_TABLES:
            self.connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def __call__(self, query: str) -> pa.Table:
        return self.connection.sql(prepend_ctes(query)).to_arrow_table()

    def __getitem__(self, name: str) -> pa.Table:
        return self(f"select * from {name}")


def frame(spark: SparkSession, schema: Schema, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from mappings, filling omitted columns with null."""
    return small_frame(
        spark, ([row.get(name) for name in schema] for row in rows), schema
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def filter_by_period(period: Period, pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[pdf.snapshot_date.between(period.first, period.last)]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within a tolerance."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for name, dtype in zip(actual.schema.names, actual.schema.types):
        if pa.types.is_floating(dtype):
            assert actual[name].null_count == expected[name].null_count, name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def list_data_files(path: str) -> set[str]:
    """Return relative Parquet file paths. Each write uses new file names, so equal sets mean nothing was rewritten."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def compute_pairwise_auc(scores, labels) -> float | None:
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    return (
        float(((positives > negatives) + (positives == negatives) / 2).mean())
        if positives.size and negatives.size
        else None
    )


def compute_f2(predictions, labels) -> float:
    predictions = np.asarray(predictions, bool)
    labels = np.asarray(labels, bool)
    return (
        5 * (predictions & labels).sum() / max(4 * labels.sum() + predictions.sum(), 1)
    )


def compute_bin_counts(values, edges) -> np.ndarray:
    bin_indices = np.searchsorted(edges[1:-1], np.asarray(values, float), side="right")
    return np.bincount(bin_indices, minlength=len(edges) - 1)


def compute_psi_terms(counts: np.ndarray, reference_counts: np.ndarray) -> np.ndarray:
    shares, reference_shares = (
        np.array([count / sum(hist) or 0.0001 for count in hist])
        for hist in (counts, reference_counts)
    )
    return (shares - reference_shares) * np.log(shares / reference_shares)


def compute_psi(values, reference) -> float | None:
    if not len(reference):
        return None
    sorted_ref = np.sort(np.asarray(reference, float))
    edges = np.unique(
        np.interp(
            (len(sorted_ref) - 1) * np.arange(11) / 10,
            np.arange(len(sorted_ref)),
            sorted_ref,
        )
    )
    return compute_psi_terms(
        compute_bin_counts(values, edges), compute_bin_counts(sorted_ref, edges)
    ).sum()


def compute_expected_monthly_metrics(
    predictions: pd.DataFrame, labels: pd.DataFrame
) -> dict[tuple, tuple]:
    """Return the scored row count, AUC, F2 and PSI, keyed by model and month."""
    aligned_labels = labels.assign(
        snapshot_date=[
            add_months(label_date, -6) for label_date in labels.snapshot_date
        ]
    )
    reference = filter_by_period(SCORE_REFERENCE, predictions)
    metrics = {}
    for (name, snapshot_date), month_scores in predictions.groupby(
        ["model_name", "snapshot_date"]
    ):
        pairs = month_scores.merge(aligned_labels, on=["customer_id", "snapshot_date"])
        metrics[name, snapshot_date] = (
            len(month_scores),
            compute_pairwise_auc(pairs.model_predictions, pairs.label),
            (
                compute_f2(pairs.model_predictions >= 0.5, pairs.label)
                if len(pairs)
                else None
            ),
            compute_psi(
                month_scores.model_predictions,
                reference.model_predictions[reference.model_name == name],
            ),
        )
    return metrics


def assert_metrics_match(metrics_df: DataFrame, expected: dict[tuple, tuple]) -> None:
    rows = metrics_df.select(
        "model_name", "snapshot_date", "scored_rows", "roc_auc", "f2_score", "psi"
    ).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    for row in rows:
        assert row[2:] == pytest.approx(expected[row[:2]], abs=1e-9), (
            row,
            expected[row[:2]],
        )


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
