"""Join features to labels and report on the resulting training data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.features import (
    APPLICATION_KEYS,
    MODEL_FEATURES,
    get_extra_columns,
    with_calendar_features,
)
from lendwright.functions.literals import identifier
from lendwright.operators.joins import balanced_join, splittable_join
from lendwright.periods import WINDOWS, TrainingWindows

ROW_KEYS = ("customer_id", "snapshot_date", "loan_id", "label")
ROW_COLUMNS = (*ROW_KEYS, "period_name")


def labelled_rows(
    features_df: DataFrame,
    labels: DataFrame,
    windows: TrainingWindows = WINDOWS,
    store_keys: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each feature row in the training windows to all of its customer's labels, regardless of loan.

    A 'left' join keeps each unmatched feature row once, with a null label. If ``features_df`` is
    expensive to compute, pass its customer IDs and dates as ``store_keys`` for hot key detection.
    """
    outcomes = labels.select("customer_id", "loan_id", "label")
    keys_df = None if store_keys is None else _filter_to_windows(store_keys, windows)
    return _select_training_columns(
        balanced_join(
            _filter_to_windows(features_df, windows),
            outcomes,
            ["customer_id"],
            how,
            keys_df,
        )
    )


def point_in_time_rows(
    features_df: DataFrame,
    labels: DataFrame,
    loans: DataFrame,
    oot_start: date = WINDOWS.train_date,
) -> DataFrame:
    """Join each label only to the feature snapshot from its loan's start month."""
    loan_starts = loans.selectExpr("loan_id", "loan_start_date as snapshot_date")
    outcomes = labels.selectExpr(
        "customer_id", "loan_id", "label", "snapshot_date as label_date"
    )
    joined_df = balanced_join(
        features_df,
        splittable_join(outcomes, loan_starts, ["loan_id"]),
        APPLICATION_KEYS,
    )
    period_name = F.when(F.col("snapshot_date") >= oot_start, "oot").otherwise(
        "development"
    )
    return _select_training_columns(
        joined_df.withColumn("period_name", period_name), "label_date"
    )


def matured_rows(
    features_df: DataFrame, labels: DataFrame, horizon_months: int
) -> DataFrame:
    """Join each feature row to its customer's labels dated ``horizon_months`` later, as monitoring does."""
    outcomes = labels.selectExpr(
        "customer_id", "loan_id", "label", "snapshot_date as label_date"
    )
    keyed_df = features_df.withColumn(
        "label_date", F.add_months("snapshot_date", horizon_months)
    )
    return with_calendar_features(
        balanced_join(keyed_df, outcomes, ["customer_id", "label_date"])
    )


def window_summary(
    features_df: DataFrame, labels: DataFrame, windows: TrainingWindows = WINDOWS
) -> DataFrame:
    """Return row counts and bad rates of the left-joined ``labelled_rows`` per date and per window (null date).

    Labels are pre-aggregated per customer to avoid join fan-out.
    """
    label_counts = labels.groupBy("customer_id").agg(
        F.expr("count(*) as labels"), F.expr("count_if(label = 1) as bad")
    )
    joined_df = splittable_join(
        _filter_to_windows(features_df, windows), label_counts, ["customer_id"], "left"
    )
    grouping_sets = [("period_name", "snapshot_date"), ("period_name",)]
    counts = joined_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.expr("sum(coalesce(labels, 1)) as row_count"),
        F.expr("sum(coalesce(labels, 0)) as labelled_rows"),
        F.expr("sum(coalesce(bad, 0)) as bad_rows"),
    )
    return counts.withColumn("bad_rate", F.expr("try_divide(bad_rows, labelled_rows)"))


def leakage_audit(labelled_df: DataFrame, loans: DataFrame) -> DataFrame:
    """Count labelled rows whose feature snapshot falls before, on or after the loan start date."""
    loan_starts = loans.groupBy("loan_id").agg(F.min("loan_start_date").alias("start"))
    timing = F.expr(
        "case when snapshot_date < start then 'before_start' when snapshot_date = start then 'at_start' "
        "when snapshot_date > start then 'after_start' else 'unknown' end as timing"
    )
    joined_df = splittable_join(labelled_df, loan_starts, ["loan_id"], "left")
    return joined_df.groupBy("period_name", timing).agg(
        F.expr("count(*) as row_count"),
        F.expr("count(distinct loan_id) as loans"),
        F.expr("avg(label) as bad_rate"),
    )


def _filter_to_windows(df: DataFrame, windows: TrainingWindows) -> DataFrame:
    return df.filter(windows.whole.holds()).withColumn(
        "period_name", windows.period_name()
    )


def _select_training_columns(joined_df: DataFrame, *extra_keys: str) -> DataFrame:
    df = with_calendar_features(joined_df)
    standard_features = [name for name in MODEL_FEATURES if name in df.columns]
    return df.selectExpr(
        *ROW_COLUMNS,
        *extra_keys,
        *standard_features,
        *map(identifier, get_extra_columns(df))
    )
