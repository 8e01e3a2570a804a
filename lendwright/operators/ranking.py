"""Running totals and ROC AUC over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwright.operators.bands import coarse_band, fine_band
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import broadcast_if_small, checkpoint, measure


def cumulative_score_counts(
    df: DataFrame, keys: Sequence[str], score_col: str
) -> DataFrame:
    """Count ``bad`` and ``good`` cases per distinct 32-bit score, with running totals.

    Adds ``bad_above`` and ``good_above`` for the group's higher scores, and ``bad_total`` and
    ``good_total``. Running totals are computed within each score band, then offset by the totals
    of the higher bands. Keys must be non-null.
    """
    sum_exprs = {"bad": "bad", "good": "good"}
    band_keys = [*keys, "_band"]
    per_score_df = df.groupBy(*keys, score_col).agg(*_sum_columns(sum_exprs))
    counts_df = checkpoint(
        per_score_df.withColumn("_band", F.expr(coarse_band(score_col)))
    )
    group_window = Window.partitionBy(*keys)
    bands_df = counts_df.groupBy(*band_keys).agg(*_sum_columns(sum_exprs))
    offsets_df = bands_df.select(
        *band_keys,
        *(
            _sum_before(label, group_window.orderBy(F.desc("_band"))).alias(
                f"{label}_above"
            )
            for label in sum_exprs
        ),
        *(
            F.sum(label).over(group_window).alias(f"{label}_total")
            for label in sum_exprs
        ),
    )
    band_window = Window.partitionBy(*band_keys).orderBy(F.desc(score_col))
    running_totals = {
        f"{label}_above": F.col(f"{label}_above") + _sum_before(label, band_window)
        for label in sum_exprs
    }
    return (
        counts_df.join(offsets_df, band_keys).withColumns(running_totals).drop("_band")
    )


def roc_auc(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    sum_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC per group: the probability that a bad case outscores a good one, ties counting half.

    Each row of ``df`` holds ``bad`` and ``good`` case counts for one non-null score. ``sum_exprs``
    maps output names to additional expressions to sum. Returns the keys, ``bad``, ``good``, the
    sums and ``roc_auc``, which is null unless both classes are present.

    Counts are aggregated by score, then by band, then by group. Each step counts the concordant
    pairs across the score ranges it merges, using a window over a bounded number of rows.
    """
    sum_exprs = {"bad": "bad", "good": "good", **(sum_exprs or {})}
    counts_df = _count_by_score(df, keys, score_col, sum_exprs)
    is_float = dict(df.dtypes)[score_col] == "float"
    for band_fn in [coarse_band] if is_float else [fine_band, coarse_band]:
        counts_df = _merge_score_counts(
            counts_df.withColumn("_band", F.expr(band_fn("low"))),
            [*keys, "_band"],
            sum_exprs,
        )
    return _auc_from_counts(
        _merge_score_counts(counts_df, keys, sum_exprs), keys, sum_exprs
    )


def approximate_roc_auc(
    df: DataFrame, keys: Sequence[str], score_col: str, max_error: float
) -> DataFrame:
    """Approximate ``roc_auc`` to within ``max_error``, shuffling one row per band instead of per score.

    Scores in the same band are treated as ties, with an error of at most half the band's share of
    good cases. Only bands where that bound exceeds ``max_error`` are rescanned and ranked exactly.
    Keys must be non-null.
    """
    sum_exprs = {"bad": "bad", "good": "good"}
    band_keys = [*keys, "_band"]
    banded_df = df.withColumn("_band", F.expr(coarse_band(score_col)))
    needs_refinement = (
        F.col("good") > 2 * max_error * F.sum("good").over(Window.partitionBy(*keys))
    ) & F.expr("bad > 0 and low < high")
    bands = measure(
        banded_df.groupBy(*band_keys)
        .agg(
            *_sum_columns(sum_exprs),
            F.min(score_col).alias("low"),
            F.max(score_col).alias("high"),
        )
        .withColumn("crowded", needs_refinement),
        crowded="count_if(crowded)",
    )
    counts_df = bands.rows.filter("not crowded").selectExpr(
        *band_keys, "bad", "good", "low", "0.5D * bad * good as wins"
    )
    if bands["crowded"]:
        rescan_df = splittable_join(
            banded_df,
            broadcast_if_small(bands.rows.filter("crowded").select(*band_keys)),
            band_keys,
        )
        counts_df = counts_df.unionByName(
            _merge_score_counts(
                _count_by_score(rescan_df, band_keys, score_col, sum_exprs),
                band_keys,
                sum_exprs,
            )
        )
    return _auc_from_counts(
        _merge_score_counts(counts_df, keys, sum_exprs), keys, sum_exprs
    )


def _sum_before(column: str, ordered_window) -> Column:
    return F.coalesce(
        F.sum(column).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )


def _sum_columns(sum_exprs: Mapping[str, str]) -> list[Column]:
    return [
        F.expr(f"sum({expression}) as {name}") for name, expression in sum_exprs.items()
    ]


def _count_by_score(
    df: DataFrame, keys: Sequence[str], score_col: str, sum_exprs: Mapping[str, str]
) -> DataFrame:
    counts_df = df.groupBy(*keys, score_col).agg(*_sum_columns(sum_exprs))
    return counts_df.selectExpr(
        *keys, *sum_exprs, f"{score_col} as low", "0.5D * bad * good as wins"
    )


def _merge_score_counts(
    counts_df: DataFrame, keys: Sequence[str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Merge counts of disjoint score ranges, adding a concordant pair for each bad case and lower-range good case."""
    cumulative_df = counts_df.withColumn(
        "good_below", _sum_before("good", Window.partitionBy(*keys).orderBy("low"))
    )
    return cumulative_df.groupBy(*keys).agg(
        *_sum_columns({name: name for name in sum_exprs}),
        F.expr("min(low) as low"),
        F.expr("sum(wins + double(bad) * good_below) as wins"),
    )


def _auc_from_counts(
    counts_df: DataFrame, keys: Sequence[str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    return counts_df.selectExpr(
        *keys, *sum_exprs, "try_divide(wins, double(bad) * good) as roc_auc"
    )
