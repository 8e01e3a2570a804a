"""Root cause analysis for alerts: attribute a metric change to features and customer segments.

Every explanation is an exact decomposition of a month's change against the reference period.

* A stability alert is attributed to features using the shift in mean log-odds, and to segments
  using the population stability index (PSI) itself.
* A quality alert is attributed to features using the gap in mean log-odds between bad and good
  loans, and to segments using the F2 score itself.

Feature contributions therefore sum to ``change``, as do the segment contributions of any one
segmenting feature. ``mix_effect`` is the part of a segment's contribution caused by a change in
its relative weight; the remainder comes from change within the segment.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.features import APPLICATION_KEYS, CATEGORICAL_FEATURES
from lendwright.functions.metrics import F2_BASELINE, MODERATE_PSI
from lendwright.monitoring.outcomes import LABEL_HORIZON_MONTHS, with_outcomes
from lendwright.monitoring.quality import is_flagged
from lendwright.monitoring.score_drift import compare_with_reference
from lendwright.operators.columns import melt
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import (
    broadcast_if_small,
    checkpoint,
    materialize_as_parquet,
)
from lendwright.operators.stability import INNER_EDGES, bin_of, per_bin, stability_index
from lendwright.periods import SCORE_REFERENCE, Period
from lendwright.scoring.explanations import (
    explode_effects,
    get_model_features,
    score_with_effects,
)
from lendwright.scoring.models import Model
from lendwright.scoring.predictions import MODEL_MONTH
from lendwright.sources.schemas import small_frame

SEGMENTING_FEATURES = (*CATEGORICAL_FEATURES, "has_clickstream")
ALERT_COLUMNS = [*MODEL_MONTH, "alert", "alert_value"]
CAUSES_SCHEMA = {
    "model_name": "string",
    "snapshot_date": "date",
    "alert": "string",
    "alert_value": "double",
    "cause_kind": "string",
    "feature": "string",
    "segment": "string",
    "measure": "string",
    "change": "double",
    "contribution": "double",
    "mix_effect": "double",
    "share": "double",
}

# F2 = sum(F2_NUMERATOR) / sum(F2_DENOMINATOR).
F2_NUMERATOR = f"if({is_flagged()}, 5 * bad, 0)"
F2_DENOMINATOR = f"if({is_flagged()}, 5 * bad + good, 4 * bad)"

# Both metrics are changes in a weighted mean, sum(TOTAL) / sum(WEIGHT): the mean per-bin log ratio for
# stability alerts, and the F2 score for quality alerts.
WEIGHT = "if(alert = 'stability', size, f2_weight)"
TOTAL = "if(alert = 'stability', size * surprise[bin], hits)"
SEGMENT_SUMS = {
    "weight_now": f"if(is_now, {WEIGHT}, 0)",
    "weight_then": f"if(is_now, 0, {WEIGHT})",
    "total_now": f"if(is_now, {TOTAL}, 0)",
    "total_then": f"if(is_now, 0, {TOTAL})",
}


def explain_alerts(
    store: DataFrame,
    labels: DataFrame,
    models: Sequence[Model],
    reference: Period = SCORE_REFERENCE,
    horizon: int = LABEL_HORIZON_MONTHS,
) -> DataFrame:
    """Score the full feature store, detect alerts and return each alert's causes, largest share first."""
    if not models:
        return small_frame(store.sparkSession, [], CAUSES_SCHEMA)
    features = get_model_features(models)
    scores = (
        score_with_effects(
            store, model, [*APPLICATION_KEYS, *SEGMENTING_FEATURES], features
        )
        for model in models
    )
    outcomes = with_outcomes(
        reduce(DataFrame.unionByName, scores), labels, horizon, "left"
    )
    explained = materialize_as_parquet(
        outcomes.withColumn("in_reference", reference.holds()), "explained"
    )
    monthly_metrics = broadcast_if_small(_summarise_months(explained, reference))
    alerts = _find_alerts(monthly_metrics)
    by_feature = _feature_causes(explained, alerts, features)
    by_segment = _segment_causes(explained, monthly_metrics, alerts)
    causes = by_feature.unionByName(by_segment, allowMissingColumns=True)
    with_share = causes.withColumn(
        "share", F.expr("try_divide(contribution, change)")
    ).select(*CAUSES_SCHEMA)
    return with_share.orderBy(*MODEL_MONTH, "alert", "cause_kind", F.desc("share"))


def _summarise_months(explained: DataFrame, reference: Period) -> DataFrame:
    """Compute PSI, F2, bin edges and per-bin log ratios for each model and month.

    The ``surprise`` column holds ln(current share / reference share) for each bin.
    """
    quality = (
        explained.filter("bad is not null")
        .groupBy(*MODEL_MONTH)
        .agg(
            F.expr(
                f"coalesce(try_divide(sum({F2_NUMERATOR}), sum({F2_DENOMINATOR})), 0D) as f2_score"
            )
        )
    )
    stability = compare_with_reference(explained, reference).select(
        *MODEL_MONTH,
        *INNER_EDGES.values(),
        stability_index().alias("psi"),
        per_bin(
            lambda current_share, reference_share: F.log(
                current_share / reference_share
            )
        ).alias("surprise"),
    )
    return stability.join(quality, list(MODEL_MONTH), "left")


def _find_alerts(monthly_metrics: DataFrame) -> DataFrame:
    stack_expr = (
        "stack(2, 'stability', psi, 'quality', f2_score) as (alert, alert_value)"
    )
    unpivoted = monthly_metrics.selectExpr(*MODEL_MONTH, "surprise", stack_expr)
    return unpivoted.filter(
        f"if(alert = 'stability', alert_value >= {MODERATE_PSI}D, alert_value < {F2_BASELINE}D)"
    )


def _feature_causes(
    explained: DataFrame, alerts: DataFrame, features: Sequence[str]
) -> DataFrame:
    weights = {"all": "1", "bad": "bad", "good": "good"}
    effect_sums = (
        explode_effects(
            explained, [*MODEL_MONTH, "in_reference", "bad", "good"], features
        )
        .groupBy(*MODEL_MONTH, "in_reference", "feature")
        .agg(
            *(
                F.expr(f"sum({weight}) as {subset}_rows")
                for subset, weight in weights.items()
            ),
            *(
                F.expr(f"sum({weight} * effect) as {subset}_effect")
                for subset, weight in weights.items()
            ),
        )
    )

    def reference_total_expr(column: str) -> str:
        return f"sum(if(in_reference, {column}, null)) over (partition by model_name, feature)"

    def mean_shift_expr(subset: str) -> str:
        effect_col = f"{subset}_effect"
        count_col = f"{subset}_rows"
        reference_mean = f"try_divide({reference_total_expr(effect_col)}, {reference_total_expr(count_col)})"
        return f"try_divide({effect_col}, {count_col}) - {reference_mean} as {subset}_shift"

    return (
        effect_sums.selectExpr(*MODEL_MONTH, "feature", *map(mean_shift_expr, weights))
        .join(alerts, list(MODEL_MONTH))
        .selectExpr(
            *ALERT_COLUMNS,
            "'feature' as cause_kind",
            "feature",
            "if(alert = 'stability', 'mean_log_odds', 'log_odds_gap') as measure",
            "if(alert = 'stability', all_shift, bad_shift - good_shift) as contribution",
        )
        .filter("contribution is not null")
        .withColumn(
            "change",
            F.expr(
                "sum(contribution) over (partition by model_name, snapshot_date, alert)"
            ),
        )
    )


def _segment_sums(
    explained: DataFrame, monthly_metrics: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Aggregate ``SEGMENT_SUMS`` per alert and segment, for both the alert month and the reference period."""
    measures = {
        "size": F.lit(1),
        "hits": F.expr(F2_NUMERATOR),
        "f2_weight": F.expr(F2_DENOMINATOR),
    }
    with_edges = splittable_join(explained, monthly_metrics, MODEL_MONTH)
    binned = with_edges.withColumns(measures | {"bin": bin_of("model_predictions")})
    segments = melt(
        binned,
        [*MODEL_MONTH, "in_reference", "bin", *measures],
        SEGMENTING_FEATURES,
        "string",
    )
    keys = ["model_name", "feature", "value", "bin"]
    aggs = [F.expr(f"coalesce(sum({name}), 0) as {name}") for name in measures]
    bin_sums = checkpoint(
        segments.groupBy(*keys, "snapshot_date", "in_reference").agg(*aggs)
    )

    current_sums = splittable_join(bin_sums.drop("in_reference"), alerts, MODEL_MONTH)
    reference_sums = splittable_join(
        bin_sums.filter("in_reference").groupBy(*keys).agg(*aggs),
        alerts,
        ["model_name"],
    )
    return (
        current_sums.withColumn("is_now", F.lit(True))
        .unionByName(reference_sums.withColumn("is_now", F.lit(False)))
        .groupBy(*ALERT_COLUMNS, "feature", F.col("value").alias("segment"))
        .agg(*(F.expr(f"sum({term}) as {name}") for name, term in SEGMENT_SUMS.items()))
    )


def _segment_causes(
    explained: DataFrame, monthly_metrics: DataFrame, alerts: DataFrame
) -> DataFrame:
    segment_sums = checkpoint(_segment_sums(explained, monthly_metrics, alerts))
    total_aggs = (F.expr(f"sum({name}) as all_{name}") for name in SEGMENT_SUMS)
    totals = broadcast_if_small(
        segment_sums.groupBy(*ALERT_COLUMNS, "feature").agg(*total_aggs)
    )
    return (
        segment_sums.join(
            totals.filter("all_weight_now > 0 and all_weight_then > 0"),
            [*ALERT_COLUMNS, "feature"],
        )
        .withColumn("mean_then", F.expr("all_total_then / all_weight_then"))
        .selectExpr(
            *ALERT_COLUMNS,
            "'segment' as cause_kind",
            "feature",
            "segment",
            "if(alert = 'stability', 'psi', 'f2_score') as measure",
            "all_total_now / all_weight_now - mean_then as change",
            "(total_now - weight_now * mean_then) / all_weight_now"
            " - (total_then - weight_then * mean_then) / all_weight_then as contribution",
            "(weight_now / all_weight_now - weight_then / all_weight_then)"
            " * coalesce(try_divide(total_then, weight_then) - mean_then, 0D) as mix_effect",
        )
    )
