"""Plans that score the feature store with models from the model bank, and explain those scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendwright.datamart.layout import Datamart
from lendwright.lifecycle.schedule import catch_up
from lendwright.operators.lineage import materialize_as_parquet
from lendwright.periods import WINDOWS, date_filter
from lendwright.plans.inputs import LenderData
from lendwright.runtime import run_in_parallel
from lendwright.scoring.attribution import monthly_importance
from lendwright.scoring.bank import read_models
from lendwright.scoring.explanations import outage_impact, reason_codes
from lendwright.scoring.predictions import PredictionStore, unscored_months
from lendwright.scoring.replay import replay_scores


def score_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshot: date = WINDOWS.train_date,
    model_name: str | None = None,
) -> DataFrame:
    """Score one monthly snapshot with the named model (all by default) and return the stored predictions."""
    data = LenderData(spark, data_dir)
    prediction_store = PredictionStore(Datamart.fresh(spark))
    models = (
        data.models
        if model_name is None
        else read_models(data["model_bank"], model_name)
    )
    prediction_store.score_months(data.store_on(snapshot), models, [snapshot])
    return prediction_store.read()


def score_backfill(
    spark: SparkSession, data_dir: str, first_run_months: int = 6
) -> DataFrame:
    """Backfill both training windows in two runs and return the stored predictions.

    The first run scores ``first_run_months`` months. The second requests all months and skips those already scored.
    """
    data = LenderData(spark, data_dir)
    prediction_store = PredictionStore(Datamart.fresh(spark))
    months = WINDOWS.whole.months
    features_df = materialize_as_parquet(
        data.store.filter(date_filter(months)), "features"
    )
    prediction_store.score_months(features_df, data.models, months[:first_run_months])
    prediction_store.score_months(features_df, data.models, months)
    return prediction_store.read()


def monthly_catchup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and monitor all scheduled months for every model in the model bank, and return the stored metrics."""
    data = LenderData(spark, data_dir)
    mart = Datamart.fresh(spark)
    label_table = mart["gold_label_store"]
    features_df, _ = run_in_parallel(
        spark,
        lambda: materialize_as_parquet(data.store, "features"),
        lambda: label_table.replace(data.labels),
    )
    return catch_up(mart, features_df, data.models).drop("pair_count")


def pending_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscored scheduled months and their row counts for each model with delivered scores."""
    data = LenderData(spark, data_dir)
    return unscored_months(data["model_scores"], data.application_keys)


def click_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each model's scores would change if clickstream history were unavailable."""
    data = LenderData(spark, data_dir)
    return outage_impact(data.store, data.models)


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three risk-increasing inputs for each application flagged by a linear model."""
    data = LenderData(spark, data_dir)
    return reason_codes(data.store, data.models)


def tree_feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly feature importance for each tree model using exact Shapley values."""
    data = LenderData(spark, data_dir)
    return monthly_importance(
        materialize_as_parquet(data.store, "features"), data.models
    )


def as_of_score_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each scheduled score from data available as of its month, and return it with the backfilled score."""
    data = LenderData(spark, data_dir)
    return replay_scores(
        data.attribute_features,
        data["customer_financials"],
        data.ledger,
        data.activity,
        data.models,
    )
