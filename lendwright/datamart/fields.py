"""Field-level statistics for detecting schema drift in the source extracts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.clickstream import get_measure_columns
from lendwright.datamart.layout import TABLES, Datamart
from lendwright.datamart.loan_types import (
    COUNT_COLUMNS,
    EXTRA_COUNTS_COLUMN,
    TYPE_PREFIX,
)
from lendwright.functions.literals import identifier, text_literal


def get_report_field_name(feature: str) -> str:
    """Return a feature's report name, giving standard loan types the same prefix as non-standard ones."""
    return TYPE_PREFIX + COUNT_COLUMNS[feature] if feature in COUNT_COLUMNS else feature


def build_field_report(mart: Datamart) -> DataFrame:
    """Report non-null counts for bronze columns, and counts and sums for the feature store's click means and loan types."""
    feature_store = mart["gold_feature_store"].read()
    column_stats = _aggregate_fields(
        feature_store,
        {
            name: get_report_field_name(name)
            for name in [*get_measure_columns(feature_store), *COUNT_COLUMNS]
        },
        True,
    )
    observed_stats = column_stats.filter(
        f"not startswith(field_name, '{TYPE_PREFIX}') or value_sum > 0"
    )
    by_type = feature_store.select(F.explode(EXTRA_COUNTS_COLUMN)).groupBy(
        F.concat(F.lit(TYPE_PREFIX), "key")
    )
    financials_count = feature_store.filter(F.isnotnull(EXTRA_COUNTS_COLUMN)).count()
    reports = {
        "gold_feature_store": observed_stats.union(
            by_type.agg(F.lit(financials_count), F.sum("value"))
        )
    }
    for table in (name for name in TABLES if name.startswith("bronze")):
        df = mart[table].read()
        reports[table] = _aggregate_fields(df, dict(zip(df.columns, df.columns)), False)
    return reduce(
        DataFrame.union,
        (df.selectExpr(f"'{name}' as table_name", "*") for name, df in reports.items()),
    )


def _aggregate_fields(
    df: DataFrame, fields: Mapping[str, str], with_sums: bool
) -> DataFrame:
    agg_exprs = (f"""struct(
            {text_literal(field)} as field_name,
            count({identifier(column)}) as value_count,
            double({f"sum({identifier(column)})" if with_sums else "null"}) as value_sum
        )""" for column, field in fields.items())
    return df.selectExpr(f"array({', '.join(agg_exprs)}) as totals").select(
        F.inline("totals")
    )
