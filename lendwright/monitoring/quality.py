"""Model quality metrics. Inputs are scores with their counts of ``bad`` and ``good`` labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.functions.metrics import DECISION_THRESHOLD, f2_score, gini
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import checkpoint
from lendwright.operators.ranking import (
    approximate_roc_auc,
    roc_auc,
    cumulative_score_counts,
)
from lendwright.periods import WINDOWS, TrainingWindows

PERIODS = ("development", "oot", "live")


def is_flagged(strictly_above: bool = False) -> str:
    """Return the SQL predicate for the decision threshold. Monitoring uses ``>=``; model evaluation uses ``>``."""
    return (
        f"(model_predictions {'>' if strictly_above else '>='} {DECISION_THRESHOLD}D)"
    )


def compute_quality_metrics(
    outcomes: DataFrame, keys: Sequence[str], strictly_above: bool = False
) -> DataFrame:
    """Compute ``pair_count``, ``bad_rate``, ``mean_score``, exact ``roc_auc`` and ``f2_score`` per group."""
    flagged = is_flagged(strictly_above)
    sum_exprs = {
        "hits": f"if({flagged}, bad, 0)",
        "false_alarms": f"if({flagged}, good, 0)",
        "score_sum": "double(model_predictions) * (bad + good)",
    }
    return (
        roc_auc(outcomes, keys, "model_predictions", sum_exprs)
        .withColumn("f2_score", f2_score("hits", "false_alarms", "bad - hits"))
        .selectExpr(
            *keys,
            "bad + good as pair_count",
            "bad / (bad + good) as bad_rate",
            "score_sum / (bad + good) as mean_score",
            "roc_auc",
            "f2_score",
        )
    )


def estimate_monthly_auc(outcomes: DataFrame, max_error: float = 0.005) -> DataFrame:
    """Estimate each model's monthly AUC to within ``max_error``. Counts are exact."""
    keys = ["model_name", "snapshot_date"]
    estimates = approximate_roc_auc(outcomes, keys, "model_predictions", max_error)
    return estimates.selectExpr(
        *keys, "bad + good as pair_count", "bad as bad_pairs", "roc_auc"
    )


def compare_by_period(
    outcomes: DataFrame, windows: TrainingWindows = WINDOWS
) -> DataFrame:
    """Return one row per model with AUC, Gini and F2 for the development, out-of-time and live periods."""
    with_period = outcomes.withColumn("period_name", windows.period_name())
    quality = compute_quality_metrics(
        with_period, ["model_name", "period_name"], strictly_above=True
    )
    metrics = {
        "auc": F.col("roc_auc"),
        "gini": gini("roc_auc"),
        "f2": F.round("f2_score", 4),
    }
    pivot_exprs = (
        f"max({name}) filter (where period_name = '{period}') as {period}_{name}"
        for name in metrics
        for period in PERIODS
    )
    return (
        quality.withColumns(metrics)
        .groupBy("model_name")
        .agg(*map(F.expr, pivot_exprs))
    )


def quality_by_segment(
    outcomes: DataFrame, segment: str = "has_clickstream"
) -> DataFrame:
    """Compute quality metrics per model, calendar quarter and value of the ``segment`` column."""
    with_quarter = outcomes.withColumn(
        "quarter_start", F.trunc("snapshot_date", "quarter")
    )
    return compute_quality_metrics(
        with_quarter, ["model_name", "quarter_start", segment]
    )


def threshold_curve(outcomes: DataFrame) -> DataFrame:
    """Compute classification metrics using each distinct score as an inclusive threshold.

    ``is_best`` marks each model's threshold with the best F2. Ties go to the highest threshold.
    """
    curve = checkpoint(
        _cumulative_score_counts(outcomes)
        .withColumns(
            {
                "true_positives": F.expr("bad_above + bad"),
                "false_positives": F.expr("good_above + good"),
            }
        )
        .withColumn(
            "f2_score",
            f2_score("true_positives", "false_positives", "bad_total - true_positives"),
        )
        .selectExpr(
            "model_name",
            "model_predictions as threshold",
            "true_positives",
            "false_positives",
            "try_divide(true_positives, bad_total) as true_positive_rate",
            "try_divide(false_positives, good_total) as false_positive_rate",
            "true_positives / (true_positives + false_positives) as precision_rate",
            "f2_score",
        )
    )
    best = curve.groupBy("model_name").agg(
        F.expr("max(struct(f2_score, threshold)).threshold as best")
    )
    return (
        splittable_join(curve, best, ["model_name"])
        .withColumn("is_best", F.expr("threshold = best"))
        .drop("best")
    )


def gains_table(outcomes: DataFrame) -> DataFrame:
    """Compute bad rate and cumulative capture rates per decile (1 is riskiest). Tied scores share a decile."""
    decile = F.expr(
        "int(1 + 10 * (bad_above + good_above) div (bad_total + good_total)) as decile"
    )
    return (
        _cumulative_score_counts(outcomes)
        .groupBy("model_name", decile)
        .agg(
            F.expr("sum(bad + good) as pair_count"),
            F.expr("sum(bad) as bad_pairs"),
            F.expr("sum(bad) / sum(bad + good) as bad_rate"),
            F.expr("min(model_predictions) as min_score"),
            F.expr("max(model_predictions) as max_score"),
            F.expr("max(try_divide(bad_above + bad, bad_total)) as bad_caught"),
            F.expr("max(try_divide(good_above + good, good_total)) as good_caught"),
        )
    )


def swap_sets(outcomes: DataFrame) -> DataFrame:
    """Compute swap-set counts and bad rates for each pair of models, over the applications both scored.

    Applications are first aggregated by decision pattern (one decision per model), so only the few
    distinct patterns are exploded into model pairs.
    """
    application_keys = ["customer_id", "snapshot_date"]
    decisions = outcomes.groupBy(*application_keys, "model_name").agg(
        F.expr(f"any({is_flagged()}) as flagged"), F.expr("any(bad > 0) as defaulted")
    )
    patterns = (
        decisions.groupBy(*application_keys)
        .agg(
            F.expr("sort_array(collect_list(struct(model_name, flagged))) as pattern"),
            F.expr("any(defaulted) as defaulted"),
        )
        .groupBy("pattern")
        .agg(F.expr("count(*) as applications"), F.expr("count_if(defaulted) as bad"))
    )
    return (
        patterns.selectExpr("*", "posexplode(pattern) as (place, a)")
        .selectExpr("*", "explode(slice(pattern, place + 2, size(pattern))) as b")
        .selectExpr("*", "a.model_name as model_a", "a.flagged as flagged_a")
        .selectExpr("*", "b.model_name as model_b", "b.flagged as flagged_b")
        .groupBy("model_a", "model_b", "flagged_a", "flagged_b")
        .agg(
            F.expr("sum(applications) as applications"),
            F.expr("sum(bad) as bad_applications"),
        )
        .withColumn("bad_rate", F.expr("bad_applications / applications"))
    )


def _cumulative_score_counts(outcomes: DataFrame) -> DataFrame:
    return cumulative_score_counts(outcomes, ["model_name"], "model_predictions")
