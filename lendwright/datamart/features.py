"""Define feature names and build the feature store, with one wide row per application."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.attributes import GOLD_ATTRIBUTES_SCHEMA
from lendwright.datamart.clickstream import CLICK_FEATURES_SCHEMA, get_measure_columns
from lendwright.datamart.financials import GOLD_FINANCIALS_SCHEMA
from lendwright.datamart.loan_types import (
    EXTRA_COUNTS_COLUMN,
    TYPE_PREFIX,
    extra_count_expr,
)
from lendwright.functions.literals import identifier
from lendwright.operators.joins import balanced_join, splittable_join

APPLICATION_KEYS = ("customer_id", "snapshot_date")
FEATURE_STORE_SCHEMA = (
    GOLD_ATTRIBUTES_SCHEMA
    | GOLD_FINANCIALS_SCHEMA
    | CLICK_FEATURES_SCHEMA
    | {"has_clickstream": "int"}
)

STORE_FEATURES = tuple(
    name for name in FEATURE_STORE_SCHEMA if name not in APPLICATION_KEYS
)
CATEGORICAL_FEATURES = tuple(
    name for name in STORE_FEATURES if FEATURE_STORE_SCHEMA[name] == "string"
)
STORE_NUMERIC_FEATURES = tuple(
    name for name in STORE_FEATURES if name not in CATEGORICAL_FEATURES
)

# Additional model inputs derived from the application date.
CALENDAR_FEATURES = {
    "snapshot_year": "year(snapshot_date)",
    "snapshot_month": "month(snapshot_date)",
    "snapshot_quarter": "quarter(snapshot_date)",
}
NUMERIC_FEATURES = (*STORE_NUMERIC_FEATURES, *CALENDAR_FEATURES)
MODEL_FEATURES = (*STORE_FEATURES, *CALENDAR_FEATURES)


def join_applications(
    attributes_df: DataFrame, financials_df: DataFrame, keep_unfinanced: bool = True
) -> DataFrame:
    """Join gold attributes and financials on the application keys. Unmatched rows are padded with nulls.

    Attributes without matching financials are dropped unless ``keep_unfinanced`` is set.
    """
    return balanced_join(
        financials_df,
        attributes_df,
        APPLICATION_KEYS,
        "full" if keep_unfinanced else "left",
    )


def join_feature_store(
    applications_df: DataFrame, click_features_df: DataFrame
) -> DataFrame:
    """Build the feature store from the output of ``join_applications`` and the gold click features."""
    features_df = with_click_features(applications_df, click_features_df)
    return features_df.selectExpr(
        *FEATURE_STORE_SCHEMA, *map(identifier, get_extra_columns(features_df))
    )


def with_click_features(
    applications_df: DataFrame, click_features_df: DataFrame
) -> DataFrame:
    """Left join click features to applications by customer and add the ``has_clickstream`` flag."""
    return splittable_join(
        applications_df, click_features_df, ["customer_id"], "left"
    ).withColumns(
        {
            "has_clickstream": F.expr("int(clickstream_days is not null)"),
            "clickstream_days": F.expr("coalesce(clickstream_days, 0)"),
        }
    )


def with_calendar_features(features_df: DataFrame) -> DataFrame:
    """Add the year, month and quarter of each application."""
    return features_df.withColumns(
        {name: F.expr(expr) for name, expr in CALENDAR_FEATURES.items()}
    )


def get_extra_columns(features_df: DataFrame) -> list[str]:
    """Return the columns holding non-standard features: extra click means and the loan type count map."""
    mean_columns = sorted(
        name
        for name in get_measure_columns(features_df)
        if name not in FEATURE_STORE_SCHEMA
    )
    return (
        [*mean_columns, EXTRA_COUNTS_COLUMN]
        if EXTRA_COUNTS_COLUMN in features_df.columns
        else mean_columns
    )


def get_extra_features(features_df: DataFrame) -> tuple[str, ...]:
    """Return the extra numeric feature names: one per extra click mean and per distinct loan type in the map."""
    columns = get_extra_columns(features_df)
    if EXTRA_COUNTS_COLUMN not in columns:
        return tuple(columns)
    loan_types = (
        features_df.select(F.explode(F.map_keys(EXTRA_COUNTS_COLUMN)))
        .distinct()
        .toArrow()[0]
        .to_pylist()
    )
    return (*columns[:-1], *(TYPE_PREFIX + name for name in sorted(loan_types)))


def feature_expr(name: str) -> str:
    """Return the SQL expression that reads a standard or extra feature from the feature store."""
    return (
        extra_count_expr(name.removeprefix(TYPE_PREFIX))
        if name.startswith(TYPE_PREFIX)
        else identifier(name)
    )
