"""Plans that assemble, split, screen and preprocess training data."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.datamart.features import (
    CALENDAR_FEATURES,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
)
from lendwright.datamart.layout import Datamart
from lendwright.datamart.loan_types import COUNT_COLUMNS
from lendwright.operators.correlation import pairwise_correlations
from lendwright.operators.lineage import materialize_as_parquet
from lendwright.plans.inputs import LenderData
from lendwright.scoring.models import LINEAR, TREES
from lendwright.training.matrices import build_feature_matrix, store_numeric_stats
from lendwright.training.preparation import fit_numeric_stats, index_categories
from lendwright.training.rows import (
    ROW_COLUMNS,
    ROW_KEYS,
    labelled_rows,
    leakage_audit,
    point_in_time_rows,
    window_summary,
)
from lendwright.training.screening import information_values, single_feature_aucs
from lendwright.training.splits import assign_folds, split_rows, split_sizes

log = logging.getLogger(__name__)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all features and labels for both training windows, and return them without the loan-type counts."""
    data = LenderData(spark, data_dir)
    labelled_df = labelled_rows(
        data.store, data.labels, store_keys=data.application_keys, how="left"
    )
    return (
        Datamart.fresh(spark).store("training_rows", labelled_df).drop(*COUNT_COLUMNS)
    )


def training_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training row count and bad rate per window and month."""
    data = LenderData(spark, data_dir)
    return window_summary(data.application_keys, data.labels)


def training_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training rows whose features were recorded after the labelled loan's start date."""
    data = LenderData(spark, data_dir)
    return leakage_audit(data.labelled_keys, data.ledger)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row to the 80/20 train/test split, or to 'oot' (out-of-time)."""
    return split_rows(LenderData(spark, data_dir).labelled_keys).select(
        *ROW_COLUMNS, "split_name"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each development row a cross-validation fold and a balanced class weight."""
    return assign_folds(LenderData(spark, data_dir).labelled_keys).select(
        *ROW_KEYS, "fold_no", "class_weight"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and bad rate of the train, test and out-of-time splits."""
    return split_sizes(split_rows(LenderData(spark, data_dir).labelled_keys))


def point_in_time_split_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labels to features as of loan start and split them. Also store the feature matrix, partitioned by split."""
    data = LenderData(spark, data_dir)
    split_df = split_rows(
        point_in_time_rows(
            materialize_as_parquet(data.store, "features"), data.labels, data.loans
        )
    )
    key_columns = [*ROW_COLUMNS, "label_date", "split_name"]
    matrix_df = build_feature_matrix(
        split_df, key_columns, split_df.filter("split_name = 'train'"), LINEAR
    )
    stored_df = Datamart.fresh(spark).store(
        "training_splits", matrix_df, ("split_name",)
    )
    for split_stats in split_sizes(stored_df).collect():
        log.info("%s: %d rows, bad rate %.4f", *split_stats)
    return split_df.selectExpr(*key_columns, *MODEL_FEATURES).drop(
        *COUNT_COLUMNS, *CALENDAR_FEATURES
    )


def fit_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation values for missing features on the development set."""
    stats_df = _fit_and_store_numeric_stats(spark, data_dir).filter(
        "fill_method is not null"
    )
    return stats_df.select("feature", "fill_method", "fill_value", "missing_rows")


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the mean and standard deviation used to standardise each imputed feature."""
    return _fit_and_store_numeric_stats(spark, data_dir).select(
        "feature", "value_count", "center", "spread"
    )


def fit_one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each categorical feature's sorted categories. One-hot encoding drops the first."""
    categories_df = LenderData(spark, data_dir).development_categories
    return Datamart.fresh(spark).store(
        "training_categories", index_categories(categories_df)
    )


def prepared_tree_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tree model's feature matrix, without imputing missing clickstream means."""
    return _build_and_store_matrix(spark, data_dir, TREES)


def prepared_linear_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the linear model's feature matrix, imputing all missing numeric values."""
    return _build_and_store_matrix(spark, data_dir, LINEAR)


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate AUC on the development and out-of-time sets."""
    return single_feature_aucs(LenderData(spark, data_dir).labelled_rows)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric features on the development set."""
    correlations_df = pairwise_correlations(
        LenderData(spark, data_dir).development_rows, NUMERIC_FEATURES
    )
    return correlations_df.withColumn("correlation", F.round("correlation", 6))


def category_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight of evidence per category and information value per categorical feature."""
    return information_values(LenderData(spark, data_dir).development_categories)


def _fit_and_store_numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    development_df = materialize_as_parquet(
        LenderData(spark, data_dir).development_rows.selectExpr(*NUMERIC_FEATURES),
        "development",
    )
    return store_numeric_stats(Datamart.fresh(spark), fit_numeric_stats(development_df))


def _build_and_store_matrix(
    spark: SparkSession, data_dir: str, model_kind: str
) -> DataFrame:
    """Store the full feature matrix and return it without the loan-type counts and indicator columns."""
    labelled_df = materialize_as_parquet(
        LenderData(spark, data_dir).labelled_rows, "labelled"
    )
    matrix_df = build_feature_matrix(
        labelled_df,
        ROW_COLUMNS,
        labelled_df.filter("period_name = 'development'"),
        model_kind,
    )
    stored_df = Datamart.fresh(spark).store(f"training_{model_kind}_matrix", matrix_df)
    return stored_df.selectExpr(
        *stored_df.columns[: len(ROW_COLUMNS) + len(MODEL_FEATURES)]
    ).drop(*COUNT_COLUMNS)
