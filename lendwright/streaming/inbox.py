"""Connect the streaming jobs to a landing directory and the existing datamart tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lendwright.datamart.financials import fit_fences
from lendwright.datamart.layout import Datamart
from lendwright.periods import CLICKSTREAM_MONTHS, LEDGER_MONTHS
from lendwright.scoring.bank import ModelBank
from lendwright.scoring.predictions import PredictionStore
from lendwright.sources.extracts import FILES_PER_BATCH, stream_input
from lendwright.streaming.clickstream import start_click_features, start_deduplication
from lendwright.streaming.ledger import (
    start_corrections,
    start_labelling,
    start_loan_status,
)
from lendwright.streaming.monitoring import start_matured_performance, start_score_drift
from lendwright.streaming.scoring import start_scoring
from lendwright.streaming.sinks import Trigger


@dataclass(frozen=True)
class Inbox:
    """A landing directory with each input table's Parquet files in ``<folder>/<table>``. Each method starts one job."""

    mart: Datamart
    folder: str
    trigger: Trigger
    ledger_months: Sequence[date] = LEDGER_MONTHS
    clickstream_months: Sequence[date] = CLICKSTREAM_MONTHS
    files_per_batch: int = FILES_PER_BATCH

    def __getitem__(self, name: str) -> DataFrame:
        return stream_input(
            self.mart.spark, f"{self.folder}/{name}", name, self.files_per_batch
        )

    def labels(self) -> StreamingQuery:
        return start_labelling(
            self["loan_ledger"], self.mart, self.ledger_months, trigger=self.trigger
        )

    def loan_status(self) -> StreamingQuery:
        return start_loan_status(
            self["loan_ledger"], self.mart, self.ledger_months, self.trigger
        )

    def corrections(self) -> StreamingQuery:
        return start_corrections(
            self["ledger_feed"], self.mart, self.ledger_months, self.trigger
        )

    def clickstream(self) -> StreamingQuery:
        return start_deduplication(
            self["clickstream"], self.mart, self.clickstream_months, self.trigger
        )

    def click_features(self) -> StreamingQuery:
        """Start the click features job using the stored loan dimension."""
        loans_df = self.mart["silver_loan_dimension"].read()
        return start_click_features(
            self["clickstream"],
            loans_df,
            self.mart,
            self.clickstream_months,
            self.trigger,
        )

    def scores(self) -> StreamingQuery:
        """Start scoring with all models in the model bank and outlier fences fitted on the bronze financials."""
        models = ModelBank(self.mart).load()
        fences = fit_fences(self.mart["bronze_financials"].read())
        return start_scoring(
            self["customer_financials"], self.mart, models, fences, self.trigger
        )

    def score_drift(self) -> StreamingQuery:
        """Start drift monitoring, taking each model's reference scores from the stored predictions."""
        history_df = PredictionStore(self.mart).read()
        return start_score_drift(
            self["model_scores"], history_df, self.mart, trigger=self.trigger
        )

    def performance(self) -> StreamingQuery:
        predictions_df = self["model_scores"]
        ledger_df = self["loan_ledger"]
        return start_matured_performance(
            predictions_df, ledger_df, self.mart, self.ledger_months, self.trigger
        )


STREAMS = {
    "labels": Inbox.labels,
    "loan-status": Inbox.loan_status,
    "corrections": Inbox.corrections,
    "clickstream": Inbox.clickstream,
    "click-features": Inbox.click_features,
    "scores": Inbox.scores,
    "score-drift": Inbox.score_drift,
    "performance": Inbox.performance,
}
