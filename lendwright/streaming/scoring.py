"""Streaming job that scores applications as their financials arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwright.datamart.features import join_applications, join_feature_store
from lendwright.datamart.fences import Fences
from lendwright.datamart.financials import clean_financials, financial_features
from lendwright.datamart.layout import Datamart
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import measure
from lendwright.scoring.models import Model
from lendwright.scoring.predict import score
from lendwright.scoring.predictions import MODEL_MONTH
from lendwright.sources.schemas import PREDICTIONS
from lendwright.sources.tables import Table
from lendwright.streaming.sinks import AVAILABLE_NOW, Trigger, for_each_batch


def live_predictions_table(mart: Datamart) -> Table:
    """Return the predictions table, partitioned by model, month and batch so a replay overwrites its own output."""
    return mart.table(
        "live_predictions",
        PREDICTIONS | {"batch_id": "bigint"},
        (*MODEL_MONTH, "batch_id"),
    )


def start_scoring(
    financials: DataFrame,
    mart: Datamart,
    models: Sequence[Model],
    fences: Fences,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Clean each incoming row, join it to the gold attributes and click features, and score it.

    The outlier fences are precomputed, so a score does not depend on other rows in its micro-batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        measured = measure(financial_features(clean_financials(batch_df, fences)))
        attributes, clicks = (
            splittable_join(
                mart[table_name].read(),
                measured.lookup.select("customer_id"),
                ["customer_id"],
                "left_semi",
            )
            for table_name in ("gold_attributes", "gold_click_features")
        )
        features_df = join_feature_store(
            join_applications(attributes, measured.rows, keep_unfinanced=False), clicks
        )
        live_predictions_table(mart).replace_partitions(
            score(features_df, models).withColumn("batch_id", F.lit(batch_id))
        )

    return for_each_batch(financials, process_batch, mart, "scoring", trigger)
