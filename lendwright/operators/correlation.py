"""Pairwise Pearson correlations, each computed over the rows where both columns are non-null.

Each task reduces its partition to one set of moments per column pair, and Spark merges them by
pair. Moments are centred on the means of the relevant rows, and means are stored relative to an
origin taken from the column's own values, so large offsets do not cause precision loss.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.functions.literals import identifier
from lendwright.runtime import ship_package
from lendwright.sources.schemas import small_frame

CHUNK_ROWS = 2048

# Each is a square matrix whose entry (a, b) describes column a over the rows where a and b are non-null.
MOMENTS = ("size", "mean", "squares", "products", "low", "high", "origin")
PAIRS_SCHEMA = {"pair_no": "bigint", "feature_a": "string", "feature_b": "string"}


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``feature_a``, ``feature_b``, ``pair_rows`` and ``correlation`` (null if either column is constant)."""
    ship_package(df.sparkSession)
    names = sorted(columns)
    schema = ", ".join(
        [
            "pair_no bigint",
            *(f"{moment}_{side} double" for moment in MOMENTS for side in "ab"),
        ]
    )
    moments_df = df.selectExpr(
        *(f"double({identifier(name)})" for name in names)
    ).mapInArrow(_compute_partition_moments, schema)

    window = "over (partition by pair_no)"
    rebased_means = {
        f"mean_{side}": F.expr(
            f"mean_{side} + (origin_{side} - max_by(origin_{side}, size_a) {window})"
        )
        for side in "ab"
    }
    mean_deltas = {
        f"gap_{side}": F.expr(
            f"mean_{side} - sum(size_a * mean_{side}) {window} / sum(size_a) {window}"
        )
        for side in "ab"
    }
    numerator = "sum(products_a + size_a * gap_a * gap_b)"
    denominator = " * ".join(
        f"sqrt(sum(squares_{side} + size_a * gap_{side} * gap_{side}))" for side in "ab"
    )
    has_variance = "min(low_a) < max(high_a) and min(low_b) < max(high_b)"
    correlations_df = (
        moments_df.filter("size_a > 0")
        .withColumns(rebased_means)
        .withColumns(mean_deltas)
        .groupBy("pair_no")
        .agg(
            F.expr("bigint(sum(size_a)) as pair_rows"),
            F.expr(
                f"if({has_variance}, try_divide({numerator}, {denominator}), null) as correlation"
            ),
        )
    )
    pairs = [
        (pair_no, names[a], names[b])
        for pair_no, (a, b) in enumerate(zip(*np.triu_indices(len(names), 1)))
    ]
    return (
        small_frame(df.sparkSession, pairs, PAIRS_SCHEMA)
        .join(correlations_df, "pair_no", "left")
        .selectExpr(
            "feature_a",
            "feature_b",
            "coalesce(pair_rows, 0) as pair_rows",
            "correlation",
        )
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    acc, origin = None, np.nan
    for batch in batches:
        matrix = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        if np.isnan(origin).any():
            origin = np.where(np.isnan(origin), _column_medians(matrix), origin)
        for start in range(0, len(matrix), CHUNK_ROWS):
            moments = _compute_moments(matrix[start : start + CHUNK_ROWS], origin)
            acc = moments if acc is None else _merge_moments(acc, moments)
    if acc is not None:
        a, b = np.triu_indices(len(acc[0]), 1)
        output_columns = {"pair_no": np.arange(len(a))}
        for name, matrix in zip(
            MOMENTS, [*acc, np.broadcast_to(origin[:, None], acc[0].shape)]
        ):
            output_columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        yield pa.record_batch(output_columns)


def _column_medians(matrix: np.ndarray) -> np.ndarray:
    """Return the upper median of each column, or NaN if all its values are missing."""
    return np.sort(matrix, axis=0)[
        (~np.isnan(matrix)).sum(axis=0) // 2, np.arange(matrix.shape[1])
    ]


def _compute_moments(matrix: np.ndarray, origin: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group rows by missing-value pattern, then combine the within-group and between-group moments."""
    masks = np.packbits(~np.isnan(matrix), axis=1)
    _, group_ids, sizes = np.unique(
        masks.view(f"V{masks.shape[1]}").ravel(),
        return_inverse=True,
        return_counts=True,
    )
    matrix = matrix[np.argsort(group_ids)]
    starts = np.cumsum(sizes) - sizes
    present = ~np.isnan(matrix[starts])
    values = np.nan_to_num(matrix - origin)
    means = np.add.reduceat(values, starts) / sizes[:, None]
    centred = values - means.repeat(sizes, axis=0)

    weights = present * sizes[:, None].astype(float)
    size = weights.T @ present
    mean = (weights * means).T @ present / np.maximum(size, 1)
    both_present = present[:, :, None] & present[:, None, :]
    deltas = (means[:, :, None] - mean) * both_present
    squares = np.add.reduceat(centred**2, starts).T @ present + np.einsum(
        "g,gab,gab->ab", sizes, deltas, deltas
    )
    products = centred.T @ centred + np.einsum("g,gab,gba->ab", sizes, deltas, deltas)
    low = np.where(
        both_present, np.minimum.reduceat(matrix, starts)[:, :, None], np.inf
    ).min(axis=0)
    high = np.where(
        both_present, np.maximum.reduceat(matrix, starts)[:, :, None], -np.inf
    ).max(axis=0)
    return size, mean, squares, products, low, high


def _merge_moments(
    first: tuple[np.ndarray, ...], second: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1983)."""
    sizes, means, squares, products, lows, highs = zip(first, second)
    second_fraction = sizes[1] / np.maximum(sum(sizes), 1)
    delta = means[1] - means[0]
    weight = sizes[0] * second_fraction
    return (
        sum(sizes),
        means[0] + second_fraction * delta,
        sum(squares) + weight * delta**2,
        sum(products) + weight * delta * delta.T,
        np.minimum(*lows),
        np.maximum(*highs),
    )
