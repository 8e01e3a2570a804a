"""Feature store monitoring: missing values, distributions, and drift against the development period.

Functions that compute exact quantiles scan the store several times, so it should be materialised first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.clickstream import CLICK_MEANS
from lendwright.datamart.features import CATEGORICAL_FEATURES, STORE_NUMERIC_FEATURES
from lendwright.operators.columns import melt
from lendwright.operators.lineage import broadcast_if_small, checkpoint
from lendwright.operators.quantiles import SKETCH_ACCURACY, medians
from lendwright.operators.stability import (
    decile_edges,
    histograms,
    reference_sum,
    stability_index,
    with_reference,
)
from lendwright.periods import WINDOWS, Period
from lendwright.sources.schemas import CLICK_MEASURES, small_frame

PERCENTILES = (1, 25, 50, 75, 99)


def count_missing_click_means(store: DataFrame) -> DataFrame:
    """Return the row count and the null count of each click mean column per snapshot date."""
    null_counts = (
        F.expr(f"count_if({mean} is null) as {name}_nulls")
        for name, mean in zip(CLICK_MEASURES, CLICK_MEANS)
    )
    return store.groupBy("snapshot_date").agg(
        F.expr("count(*) as row_count"), *null_counts
    )


def click_coverage(store: DataFrame) -> DataFrame:
    """Count rows with and without click history per snapshot date. Zero counts are returned as null."""
    return store.groupBy("snapshot_date").agg(
        F.expr("nullif(count_if(has_clickstream = 0), 0) as without_clicks"),
        F.expr("nullif(count_if(has_clickstream = 1), 0) as with_clicks"),
    )


def profile_features(store: DataFrame) -> DataFrame:
    """Compute null count, range, mean, population standard deviation and exact median per feature and date."""
    keys = ["feature", "snapshot_date"]
    values = melt(store, ["snapshot_date"], STORE_NUMERIC_FEATURES)
    summary = values.groupBy(*keys).agg(
        F.expr("count(*) as row_count"),
        F.expr("count(*) - count(value) as null_rows"),
        F.expr("min(value) as min_value"),
        F.expr("max(value) as max_value"),
        F.expr("avg(value) as mean_value"),
        F.expr("if(min(value) = max(value), 0D, stddev_pop(value)) as std_value"),
    )
    return summary.join(
        medians(values, keys).withColumnRenamed("median", "median_value"), keys, "left"
    )


def sketch_quantiles(
    store: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate quantiles of every numeric feature in one pass, with a rank error of at most 0.01%."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketches = (
        melt(store, [], STORE_NUMERIC_FEATURES)
        .groupBy("feature")
        .agg(
            F.expr("count(value) as value_count"),
            F.expr(
                f"approx_percentile(value, array({fractions_sql}), {SKETCH_ACCURACY}) as quantiles"
            ),
        )
    )
    percentile_grid = [
        (feature, *entry)
        for feature in STORE_NUMERIC_FEATURES
        for entry in enumerate(percentiles)
    ]
    return (
        small_frame(
            store.sparkSession,
            percentile_grid,
            {"feature": "string", "place": "int", "percent_level": "int"},
        )
        .join(sketches, "feature", "left")
        .selectExpr(
            "feature",
            "percent_level",
            "value_count",
            "quantiles[place] as quantile_value",
        )
        .fillna({"value_count": 0})
    )


def numeric_drift(
    store: DataFrame, reference: Period = WINDOWS.development
) -> DataFrame:
    """Compare each numeric feature with the reference period by date: population stability index and null rate."""
    keys = ["feature"]
    values = melt(store, ["snapshot_date"], STORE_NUMERIC_FEATURES)
    edges = decile_edges(values.filter(reference.holds()), keys)
    count_aggs = F.expr("count(*) as row_count"), F.expr(
        "count_if(value is null) as nulls"
    )
    monthly_histograms = histograms(values, edges, keys, *count_aggs)
    return with_reference(monthly_histograms, edges, keys, reference).select(
        "feature",
        "snapshot_date",
        stability_index().alias("psi"),
        F.expr("nulls / row_count as null_share"),
        (reference_sum("nulls", keys) / reference_sum("row_count", keys)).alias(
            "reference_null_share"
        ),
    )


def categorical_drift(
    store: DataFrame, reference: Period = WINDOWS.development
) -> DataFrame:
    """Compare each date's category shares with the reference period and flag unseen categories.

    Every reference category is listed on every date, even if it has no rows on that date.
    """
    counts = checkpoint(
        melt(store, ["snapshot_date"], CATEGORICAL_FEATURES, "string")
        .groupBy("feature", "snapshot_date", F.col("value").alias("category"))
        .agg(F.expr("count(*) as month_rows"))
        .withColumn(
            "reference_rows",
            F.when(reference.holds(), F.col("month_rows")).otherwise(0),
        )
    )
    monthly_totals = broadcast_if_small(
        counts.groupBy("feature", "snapshot_date").agg(
            F.expr("sum(month_rows) as month_total"),
            F.expr(
                "sum(sum(reference_rows)) over (partition by feature) as reference_total"
            ),
        )
    )
    in_reference = counts.filter("reference_rows > 0")
    reference_counts = in_reference.groupBy("feature", "category").agg(
        F.expr("sum(reference_rows) as known_rows")
    )
    expected_categories = reference_counts.join(
        monthly_totals.select("feature", "snapshot_date"), "feature"
    )
    category_counts = (
        counts.unionByName(expected_categories, allowMissingColumns=True)
        .groupBy("feature", "snapshot_date", "category")
        .agg(
            F.expr("coalesce(sum(month_rows), 0) as month_rows"),
            F.expr("sum(known_rows) as known_rows"),
        )
    )
    return category_counts.join(
        monthly_totals, ["feature", "snapshot_date"]
    ).selectExpr(
        "feature",
        "snapshot_date",
        "category",
        "month_rows",
        "month_rows / month_total as month_share",
        "coalesce(try_divide(known_rows, reference_total), 0D) as reference_share",
        "known_rows is null as unseen",
    )
