"""Train on all features in the feature store and report on the saved model's inputs."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.features import get_extra_features
from lendwright.datamart.fields import get_report_field_name
from lendwright.datamart.layout import Datamart
from lendwright.operators.lineage import materialize_as_parquet
from lendwright.periods import WINDOWS, TrainingWindows
from lendwright.scoring.formulas import input_array, is_indicator
from lendwright.scoring.models import Model
from lendwright.sources.schemas import small_frame
from lendwright.training.boosting import TreeTrainer
from lendwright.training.jobs import default_model_name, evaluate, publish
from lendwright.training.preparation import category_indices, fit_preparation
from lendwright.training.rows import labelled_rows
from lendwright.training.trees import TreeSettings

INVENTORY_SCHEMA = {
    "feature": "string",
    "category_no": "int",
    "value_count": "bigint",
    "split_count": "int",
    "oot_auc": "double",
}


def train_on_all_features(
    mart: Datamart,
    settings: TreeSettings = TreeSettings(),
    windows: TrainingWindows = WINDOWS,
    name: str | None = None,
) -> DataFrame:
    """Fit boosted trees on the development set, save and backfill the model, and return its input inventory.

    If the development set lacks either label class, nothing is saved and the inventory is empty.
    """
    features_df = mart["gold_feature_store"].read()
    labelled_df = materialize_as_parquet(
        labelled_rows(features_df, mart["gold_label_store"].read(), windows), "labelled"
    )
    development_df = labelled_df.filter("period_name = 'development'")
    trainer = TreeTrainer(
        development_df, fit_preparation(development_df, get_extra_features(features_df))
    )
    if not trainer.examples.label_counts().all():
        return small_frame(mart.spark, [], INVENTORY_SCHEMA)
    model = trainer.fit(
        settings,
        default_model_name(windows.train_date) if name is None else name,
        windows.train_date,
    )
    return input_inventory(
        publish(mart, model, features_df, windows),
        development_df,
        labelled_df.filter("period_name = 'oot'"),
    )


def input_inventory(model: Model, train_df: DataFrame, oot_df: DataFrame) -> DataFrame:
    """Return each input's non-null count in ``train_df`` and tree split count, with the model's out-of-time AUC."""
    numeric_inputs = [
        model_input for model_input in model.inputs if not is_indicator(model_input)
    ]
    values_df = train_df.selectExpr(
        f"{input_array(numeric_inputs)} as inputs"
    ).selectExpr("posexplode_outer(inputs)")
    non_null_counts = {
        numeric_inputs[pos]: count
        for pos, count in values_df.groupBy("pos").agg(F.count("col")).collect()
    }
    row_count = train_df.count()
    split_counts = Counter(node.input_no for node in model.nodes)
    [auc] = evaluate(oot_df, [model]).select("roc_auc").first() or [None]
    inventory = [
        (
            get_report_field_name(model_input.feature),
            category_no,
            non_null_counts.get(model_input, row_count),
            split_counts[model_input.input_no],
            auc,
        )
        for model_input, category_no in zip(
            model.inputs, category_indices(model.inputs)
        )
    ]
    return small_frame(train_df.sparkSession, inventory, INVENTORY_SCHEMA)
