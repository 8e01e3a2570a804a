"""Join predictions to the labels that mature some months later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.ledger import DEFAULT_RULE
from lendwright.operators.joins import balanced_join, splittable_join
from lendwright.sources.schemas import PREDICTIONS

# A loan originates in its application month, so the label horizon equals the default rule's months on book.
LABEL_HORIZON_MONTHS = DEFAULT_RULE.mob
JOIN_KEYS = ("customer_id", "label_date")


def filter_scored(predictions: DataFrame) -> DataFrame:
    return predictions.filter("model_predictions is not null")


def with_label_date(
    predictions: DataFrame, horizon: int = LABEL_HORIZON_MONTHS
) -> DataFrame:
    """Filter to scored predictions and add ``label_date``, the date on which the label matures."""
    return filter_scored(predictions).withColumn(
        "label_date", F.add_months("snapshot_date", horizon)
    )


def join_labels(
    predictions: DataFrame, labels: DataFrame, horizon: int = LABEL_HORIZON_MONTHS
) -> DataFrame:
    """Join each scored prediction to every label for the same customer dated ``horizon`` months later."""
    matured_labels = labels.selectExpr(
        "customer_id", "snapshot_date as label_date", "loan_id", "label"
    )
    pairs = balanced_join(
        with_label_date(predictions, horizon), matured_labels, JOIN_KEYS
    )
    return pairs.select(*PREDICTIONS, "loan_id", "label_date", "label")


def with_outcomes(
    predictions: DataFrame,
    labels: DataFrame,
    horizon: int = LABEL_HORIZON_MONTHS,
    how: str = "inner",
) -> DataFrame:
    """Add the counts of matching ``bad`` and ``good`` labels to each scored prediction.

    Metrics need only these counts. Pre-aggregating the labels avoids join fan-out when a customer
    has many scores and many labels.
    """
    label_counts = labels.groupBy(
        "customer_id", F.col("snapshot_date").alias("label_date")
    ).agg(F.expr("count_if(label = 1) as bad"), F.expr("count_if(label = 0) as good"))
    return splittable_join(
        with_label_date(predictions, horizon), label_counts, JOIN_KEYS, how
    )
