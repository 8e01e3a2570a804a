"""Exact per-group quantiles, computed by iterative histogram refinement instead of a full sort.

The first pass counts the values in each band. The counts are partially aggregated in the scan
tasks and identify the band containing each target rank. Later passes process only the rows in
those bands, and are skipped for bands with one distinct value. No task processes an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwright.functions.wide import without_whole_stage_codegen
from lendwright.operators.bands import coarse_band, fine_band
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import measure

# Bands with more rows than this are split into fine bands before their values are sorted.
SORTABLE_ROWS = 2**21

# Accuracy of approximate quantile sketches: the relative rank error is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def order_statistics(
    values: DataFrame, keys: Sequence[str], rank_exprs: Sequence[str]
) -> DataFrame:
    """Return the values at the given ranks for each group.

    ``values`` must have non-null key columns and a numeric ``value`` column; null values are
    ignored. It is scanned up to three times. ``rank_exprs`` are SQL expressions over the keys and
    the group's ``value_count`` that evaluate to zero-based ranks. Returns the keys, ``value_count``
    and the rank-to-value map ``value_at`` for each group with at least one non-null value.
    """
    cells_df = _find_rank_cells(values, keys, rank_exprs, too_wide="low < high")
    explode_ranks_expr = (
        f"explode(array_distinct(array({', '.join(rank_exprs)}))) as rank"
    )
    matched_df = cells_df.selectExpr("*", explode_ranks_expr).filter(
        _contains_rank("rank")
    )
    return matched_df.groupBy(*keys, "value_count").agg(
        F.expr("map_from_entries(collect_list(struct(rank, low))) as value_at")
    )


def discrete_quantiles(
    values: DataFrame, keys: Sequence[str], steps: Sequence[int], scale: int
) -> DataFrame:
    """For each step, find the smallest value with at least ``step / scale`` of the group at or below it.

    Returns the keys, ``value_count`` and the ``quantiles`` array.
    """
    rank_exprs = [
        f"greatest((value_count * {step} + {scale - 1}) div {scale} - 1, 0L)"
        for step in steps
    ]
    return order_statistics(values, keys, rank_exprs).selectExpr(
        *keys,
        "value_count",
        f"transform(array({', '.join(rank_exprs)}), rank -> value_at[rank]) as quantiles",
    )


def interpolated_quantiles(
    values: DataFrame, keys: Sequence[str], steps: Sequence[int], scale: int
) -> DataFrame:
    """For each step, linearly interpolate the sorted values at position ``(n - 1) * step / scale``.

    Positions are represented as integer ratios, so an integral position yields the exact value at that rank.
    Returns the keys, ``value_count`` and the ``quantiles`` array.
    """

    def get_bounding_ranks(position: str) -> list[str]:
        return [f"({position}) div {scale}", f"({position} + {scale - 1}) div {scale}"]

    positions = [f"(value_count - 1) * {step}" for step in steps]
    rank_exprs = [
        rank for position in positions for rank in get_bounding_ranks(position)
    ]
    low, high = (f"double(value_at[{rank}])" for rank in get_bounding_ranks("at"))
    quantile_expr = f"{low} + at % {scale} / {scale} * ({high} - {low})"
    return order_statistics(values, keys, rank_exprs).selectExpr(
        *keys,
        "value_count",
        f"transform(array({', '.join(positions)}), at -> {quantile_expr}) as quantiles",
    )


def medians(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys and ``median`` of each group, averaging the two middle values for an even count."""
    return interpolated_quantiles(values, keys, [1], 2).selectExpr(
        *keys, "quantiles[0] as median"
    )


def cut_points(values: DataFrame, keys: Sequence[str], num_buckets: int) -> DataFrame:
    """Return rows of keys and ``cut``: the upper bounds of ``num_buckets`` roughly equal-frequency buckets.

    Each cut point is the maximum value in the band containing a quantile, so one pass is enough unless
    a band is larger than a bucket. Unlike a quantile sketch, the result does not depend on row order.
    """
    rank_exprs = [
        f"(value_count - 1) * {step} div {num_buckets}" for step in range(num_buckets)
    ]
    cells_df = _find_rank_cells(
        values,
        keys,
        rank_exprs,
        too_wide=f"low < high and size > value_count / {num_buckets}",
    )
    return cells_df.selectExpr(*keys, "high as cut")


def _find_rank_cells(
    values: DataFrame, keys: Sequence[str], rank_exprs: Sequence[str], too_wide: str
) -> DataFrame:
    """Return the histogram cells containing the target ranks.

    Each cell covers ``size`` values from ``low`` to ``high``; ``before`` counts the values below it.
    """
    values = values.filter("value is not null").selectExpr(
        *keys, "value", f"{coarse_band('value')} as band"
    )
    cells_df = _find_rank_bands(values, keys, rank_exprs)
    for band_expr in (
        f"if(size > {SORTABLE_ROWS}, {fine_band('value')}, null)",
        "null",
    ):
        measured = measure(
            cells_df, largest_to_cut=f"coalesce(max(if({too_wide}, size, 0)), 0)"
        )
        cells_df = measured.rows.filter(f"not ({too_wide})")
        if measured["largest_to_cut"]:
            subcells_df = _split_cells(
                values, measured.lookup.filter(too_wide), keys, band_expr
            )
            cells_df = cells_df.unionByName(
                _filter_cells_by_rank(subcells_df, keys, rank_exprs)
            )
        if measured["largest_to_cut"] <= SORTABLE_ROWS:
            break
    return cells_df


def _find_rank_bands(
    banded_df: DataFrame, keys: Sequence[str], rank_exprs: Sequence[str]
) -> DataFrame:
    bands_df = _count_cells(banded_df, [*keys, "band"]).withColumns(
        {
            "value_count": F.sum("size").over(Window.partitionBy(*keys)),
            "before": _rows_before(keys),
        }
    )
    return _filter_cells_by_rank(bands_df, keys, rank_exprs)


def _count_cells(values: DataFrame, cell: Sequence[str]) -> DataFrame:
    return values.groupBy(*cell).agg(
        F.expr("count(*) as size"),
        F.expr("min(value) as low"),
        F.expr("max(value) as high"),
    )


def _rows_before(partition_cols: Sequence[str]):
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("size").over(preceding_window), F.lit(0))


def _split_cells(
    values: DataFrame, cells_df: DataFrame, keys: Sequence[str], band_expr: str
) -> DataFrame:
    """Split cells into the bands given by ``band_expr``, or into distinct values where it is null."""
    matched_df = splittable_join(values, cells_df, [*keys, "band"]).filter(
        "value between low and high"
    )
    parent_cols = [*keys, "band", "value_count", "before"]
    banded_df = matched_df.selectExpr(
        *parent_cols,
        "value",
        f"{band_expr} as finer",
        f"if({band_expr} is null, value, null) as single",
    )
    subcells_df = _count_cells(banded_df, [*parent_cols, "finer", "single"])
    return subcells_df.withColumn("before", F.col("before") + _rows_before(parent_cols))


def _contains_rank(rank: str) -> str:
    return f"({rank} >= before and {rank} < before + size)"


def _filter_cells_by_rank(
    cells_df: DataFrame, keys: Sequence[str], rank_exprs: Sequence[str]
) -> DataFrame:
    matched_df = cells_df.filter(
        without_whole_stage_codegen(" or ".join(map(_contains_rank, rank_exprs)))
    )
    return matched_df.select(
        *keys, "band", "value_count", "before", "size", "low", "high"
    )
