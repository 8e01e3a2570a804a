"""Measure score calibration against observed default rates and recalibrate with Platt scaling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwright.functions.metrics import log_loss, sigmoid
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import checkpoint, measure

# Scores are clipped to [epsilon, 1 - epsilon] to keep their log-odds finite.
SCORE_EPSILON = 0.000001

# True if a model's coefficients have not been evaluated yet, or its next step is at least the convergence tolerance.
NOT_CONVERGED = (
    "(objective is null or greatest(abs(intercept_step), abs(slope_step)) >= 1e-5)"
)


def calibration_bands(outcomes: DataFrame) -> DataFrame:
    """Compute each model's mean score, observed bad rate and Brier score in ten equal-width score bands."""
    score = "double(model_predictions)"
    return outcomes.groupBy(
        "model_name", F.expr(f"least(int({score} * 10), 9) as band")
    ).agg(
        F.expr("sum(bad + good) as pair_count"),
        F.expr(f"sum({score} * (bad + good)) / sum(bad + good) as mean_score"),
        F.expr("sum(bad) / sum(bad + good) as bad_rate"),
        F.expr(
            f"sum(bad * pow(1 - {score}, 2) + good * pow({score}, 2)) / sum(bad + good) as brier_score"
        ),
    )


def recalibrate(outcomes: DataFrame) -> DataFrame:
    """Fit Platt scaling to each model's log-odds, minimising total log loss plus the L2 penalty ``slope**2 / 2``.

    Label counts are aggregated per score once. Coefficients are held in a DataFrame with one row per
    model, so each Newton step is a single join and aggregation across all models. Models without
    both bad and good labels are omitted.
    """
    clipped = f"least(greatest(double(model_predictions), {SCORE_EPSILON}D), {1 - SCORE_EPSILON}D)"
    label_aggs = F.expr("sum(bad) as bad"), F.expr("sum(good) as good")
    label_counts = checkpoint(
        outcomes.groupBy(
            "model_name", F.expr(f"ln({clipped} / (1 - {clipped})) as x")
        ).agg(*label_aggs)
    )
    totals = label_counts.groupBy("model_name").agg(
        *label_aggs, _loss("x").alias("loss")
    )
    fit_state = totals.filter("bad > 0 and good > 0").selectExpr(
        "model_name",
        "bad + good as pair_count",
        "ln(bad / good) as intercept",
        "0D as slope",
        "loss / (bad + good) as log_loss_before",
        "double(null) as objective",
        "0D as intercept_step",
        "0D as slope_step",
    )
    while (measured := measure(fit_state, moving=f"count_if({NOT_CONVERGED})"))[
        "moving"
    ]:
        fit_state = _newton_step(
            _evaluate_step(label_counts, measured.lookup)
        ).selectExpr(*fit_state.columns)
    log_loss_after = "(objective - slope * slope / 2) / pair_count as log_loss_after"
    return measured.rows.selectExpr(
        "model_name",
        "pair_count",
        "intercept",
        "slope",
        "log_loss_before",
        log_loss_after,
    )


def _loss(log_odds: str) -> Column:
    return F.sum(
        F.col("bad") * log_loss(log_odds, 1) + F.col("good") * log_loss(log_odds, 0)
    )


def _evaluate_step(label_counts: DataFrame, fit_state: DataFrame) -> DataFrame:
    """Compute the loss, gradient (g0, g1) and Hessian (h00, h01, h11) at each model's proposed coefficients."""
    residual = "((bad + good) * chance - bad)"
    variance = "(bad + good) * chance * (1 - chance)"
    return (
        splittable_join(label_counts, fit_state, ["model_name"])
        .withColumn(
            "log_odds", F.expr("intercept + intercept_step + (slope + slope_step) * x")
        )
        .withColumn("chance", sigmoid(F.col("log_odds")))
        .groupBy(*fit_state.columns)
        .agg(
            _loss("log_odds").alias("loss"),
            F.expr(f"sum({residual}) as g0"),
            F.expr(f"sum({residual} * x) as g1"),
            F.expr(f"sum({variance}) as h00"),
            F.expr(f"sum({variance} * x) as h01"),
            F.expr(f"sum({variance} * x * x) as h11"),
        )
    )


def _newton_step(step_stats: DataFrame) -> DataFrame:
    """Accept each step that lowers the objective and propose the next Newton step; otherwise halve the step."""
    regularised_terms = {
        "reached": "loss + pow(slope + slope_step, 2) / 2",
        "g1": "g1 + slope + slope_step",
        "h00": "h00 + 1e-12",
        "h11": "h11 + 1",
    }
    improved = "objective is null or reached < objective"
    determinant = "(h00 * h11 - h01 * h01)"
    updates = {
        "intercept": f"if({improved}, intercept + intercept_step, intercept)",
        "slope": f"if({improved}, slope + slope_step, slope)",
        "objective": "least(reached, objective)",
        "intercept_step": f"if({improved}, (h01 * g1 - h11 * g0) / {determinant}, intercept_step / 2)",
        "slope_step": f"if({improved}, (h01 * g0 - h00 * g1) / {determinant}, slope_step / 2)",
    }
    for columns in (regularised_terms, updates):
        step_stats = step_stats.withColumns(
            {name: F.expr(expr) for name, expr in columns.items()}
        )
    return step_stats
