"""Univariate feature screening before model fitting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from lendwright.functions.metrics import divergence_term, floored_share
from lendwright.operators.columns import melt
from lendwright.operators.lineage import checkpoint
from lendwright.operators.ranking import roc_auc


def single_feature_aucs(df: DataFrame) -> DataFrame:
    """Compute each numeric feature's univariate ROC AUC per period, over its non-null values.

    Null rows are kept but count toward neither class, so an all-null feature still appears in the output.
    """
    outcomes = melt(df, ["period_name", "label"], NUMERIC_FEATURES).selectExpr(
        "feature",
        "period_name",
        "coalesce(value, 0D) as score",
        "int(value is not null and label = 1) as bad",
        "int(value is not null and label = 0) as good",
    )
    return roc_auc(outcomes, ["feature", "period_name"], "score").selectExpr(
        "feature",
        "period_name",
        "bad + good as value_count",
        "bad as bad_rows",
        "roc_auc",
    )


def information_values(df: DataFrame) -> DataFrame:
    """Compute weight of evidence (WoE) per category and information value (IV) per feature.

    The per-feature totals are only five rows, so they are broadcast-joined back to the categories.
    """
    counts = checkpoint(
        melt(df, ["label"], CATEGORICAL_FEATURES, "string")
        .groupBy("feature", F.col("value").alias("category"))
        .agg(
            F.expr("count_if(label = 0) as good_rows"),
            F.expr("count_if(label = 1) as bad_rows"),
        )
    )
    totals = counts.groupBy("feature").agg(
        F.expr("sum(good_rows) as all_good"), F.expr("sum(bad_rows) as all_bad")
    )
    good_share, bad_share = (
        floored_share(F.col(f"{label_class}_rows"), F.col(f"all_{label_class}"))
        for label_class in ("good", "bad")
    )
    woe_df = counts.join(F.broadcast(totals), "feature").withColumns(
        {
            "evidence": F.log(good_share / bad_share),
            "term": divergence_term(good_share, bad_share),
        }
    )
    iv_df = woe_df.groupBy("feature").agg(F.expr("sum(term) as information_value"))
    return woe_df.join(F.broadcast(iv_df), "feature").select(
        *counts.columns, "evidence", "information_value"
    )
