"""Model performance and stability metrics computed from pre-aggregated counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The minimum score for flagging an application, and the alert thresholds.
DECISION_THRESHOLD = 0.5
F2_BASELINE = 0.7907
MODERATE_PSI = 0.1
SIGNIFICANT_PSI = 0.2

# Replaces a zero share to avoid log(0).
MIN_SHARE = 0.0001


def f2_score(true_positives: str, false_positives: str, false_negatives: str) -> Column:
    """Return the F2 score, which weights recall twice as much as precision, or 0 where it is undefined."""
    weighted_tp = f"5D * ({true_positives})"
    weighted_errors = f"4D * ({false_negatives}) + ({false_positives})"
    return F.expr(
        f"coalesce(try_divide({weighted_tp}, {weighted_tp} + {weighted_errors}), 0D)"
    )


def gini(auc: str) -> Column:
    """Return 2 * AUC - 1 to three decimals. The inner round stops floating-point error from affecting rounding ties."""
    return F.expr(f"round(round(2 * {auc} - 1, 12), 3)")


def floored_share(count: Column, total: Column) -> Column:
    """Return ``count / total``, or ``MIN_SHARE`` if the count is not positive, so that the logarithm is defined."""
    return F.when(count > 0, count / total).otherwise(MIN_SHARE)


def divergence_term(share: Column, other_share: Column) -> Column:
    """Return one bin's contribution to the population stability index (PSI) or information value."""
    return (share - other_share) * F.log(share / other_share)


def psi_level(psi: str = "psi") -> Column:
    """Classify a PSI as 'stable', 'moderate' or 'significant'. Return null if the PSI is null."""
    return F.expr(
        f"case when {psi} >= {SIGNIFICANT_PSI}D then 'significant' "
        f"when {psi} >= {MODERATE_PSI}D then 'moderate' "
        f"when {psi} is not null then 'stable' end"
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def log_loss(log_odds: str, label: int) -> Column:
    """Return the natural-log loss of ``log_odds`` for a label. Numerically stable for extreme values."""
    negative_margin = f"-({log_odds})" if label else f"({log_odds})"
    return F.expr(f"greatest({negative_margin}, 0D) + log1p(exp(-abs({log_odds})))")
