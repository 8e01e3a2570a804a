"""Deduplicate clickstream data and average it over the months before a loan starts.

Every column prefixed with ``fe_`` is a measure. Loans are pre-aggregated by customer and month,
so join fan-out is bounded by the number of months, regardless of how many loans a
customer has.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.functions.literals import identifier
from lendwright.functions.loans import extract_customer_id
from lendwright.operators.columns import cast_to_schema
from lendwright.operators.joins import find_hot_keys, salted_join, splittable_join
from lendwright.operators.lineage import measure
from lendwright.sources.schemas import CLICK_MEASURES, CLICKSTREAM

MEASURE_PREFIX = "fe_"
CLICK_KEYS = tuple(name for name in CLICKSTREAM if name not in CLICK_MEASURES)
CLICK_MEANS = tuple(f"{name}_mean" for name in CLICK_MEASURES)
CLICK_FEATURES_SCHEMA = {
    "customer_id": "string",
    **dict.fromkeys(CLICK_MEANS, "double"),
    "clickstream_days": "bigint",
}


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the measure column names of a clickstream, or the mean column names of a feature table."""
    return [
        name for name in map(str.lower, df.columns) if name.startswith(MEASURE_PREFIX)
    ]


def clean_clickstream(clickstream: DataFrame) -> DataFrame:
    """Build the silver clickstream by casting measures to integers and dropping exact duplicates."""
    return shuffle_with_packed_measures(
        cast_clickstream(clickstream), lambda packed_df: packed_df.dropDuplicates()
    )


def cast_clickstream(clickstream: DataFrame) -> DataFrame:
    """Select the key and measure columns, casting the measures to integers."""
    columns = [*CLICK_KEYS, *get_measure_columns(clickstream)]
    return cast_to_schema(
        clickstream, {name: CLICKSTREAM.get(name, "int") for name in columns}
    )


def shuffle_with_packed_measures(
    clickstream: DataFrame,
    shuffle_fn: Callable[[DataFrame], DataFrame],
    *extra_columns: str,
) -> DataFrame:
    """Apply ``shuffle_fn`` to the keys, ``extra_columns`` and a ``packed`` measure array; return keys and unpacked measures.

    Shuffling one array takes just over half the bytes of shuffling separate columns.
    """
    measures = list(map(identifier, get_measure_columns(clickstream)))
    packed_df = clickstream.selectExpr(
        *CLICK_KEYS, *extra_columns, f"array({', '.join(measures)}) as packed"
    )
    unpack_exprs = (
        f"get(packed, {index}) as {name}" for index, name in enumerate(measures)
    )
    return shuffle_fn(packed_df).selectExpr(*CLICK_KEYS, *unpack_exprs)


@dataclass(frozen=True)
class Activity:
    """Clickstream rows with month-start dates: either silver rows, or ``raw`` rows cleaned before aggregation."""

    rows: DataFrame
    raw: bool = False

    def summarise(
        self, loan_starts_df: DataFrame, group_keys: Sequence[str], *agg_exprs: str
    ) -> DataFrame:
        """Join the silver rows to ``loan_starts_df`` by customer, keep those on or before ``last_month``, and aggregate.

        ``group_keys`` must include ``customer_id``. The clickstream is shuffled once: if the loan starts
        are too large to broadcast, cleaning, join and aggregation reuse one partitioning by customer.
        Only hot keys (shared and automated accounts too large for a single task) use a salted join.
        """
        to_silver = clean_clickstream if self.raw else lambda df: df
        measured_starts = measure(loan_starts_df)
        if measured_starts.is_small:
            joined_dfs = [
                to_silver(self.rows).join(measured_starts.lookup, "customer_id")
            ]
        else:
            hot_keys = find_hot_keys(self.rows, "customer_id")
            non_skewed_df = self.rows.filter(~F.col("customer_id").isin(*hot_keys))
            partitioned_df = shuffle_with_packed_measures(
                non_skewed_df, lambda packed_df: packed_df.repartition("customer_id")
            )
            joined_dfs = [
                to_silver(partitioned_df).join(
                    measured_starts.rows.hint("merge"), "customer_id"
                )
            ]
            if hot_keys:
                joined_dfs.append(
                    salted_join(
                        to_silver(self.rows),
                        measured_starts.rows,
                        "customer_id",
                        hot_keys,
                    )
                )
        grouped_histories = (
            df.filter("snapshot_date <= last_month").groupBy(*group_keys)
            for df in joined_dfs
        )
        return reduce(
            DataFrame.unionByName,
            (history.agg(*map(F.expr, agg_exprs)) for history in grouped_histories),
        )

    def weighted_means(
        self, loan_starts_df: DataFrame, group_keys: Sequence[str]
    ) -> DataFrame:
        """Compute each measure's mean and ``clickstream_days``, weighting rows by the ``loans`` count."""
        mean_exprs = (
            f"{' / '.join(weighted_sum_exprs(name))} as {identifier(f'{name}_mean')}"
            for name in get_measure_columns(self.rows)
        )
        return self.summarise(
            loan_starts_df, group_keys, *mean_exprs, "sum(loans) as clickstream_days"
        )


def weighted_sum_exprs(name: str) -> tuple[str, str]:
    """Return SQL for the numerator and denominator of a weighted mean; both are null if the measure is all null."""
    return (
        f"sum(double({identifier(name)}) * loans)",
        f"sum(if({identifier(name)} is null, null, loans))",
    )


def build_customer_click_features(activity: Activity, loans_df: DataFrame) -> DataFrame:
    """Compute mean activity per customer, weighting each month by the number of loans that started after it."""
    return activity.weighted_means(count_loan_starts(loans_df), ["customer_id"])


def build_loan_click_features(activity: Activity, loans_df: DataFrame) -> DataFrame:
    """Compute point-in-time mean activity before each loan's start date to prevent data leakage."""
    join_keys = ["customer_id", "last_month"]
    loan_starts_df = _get_loan_starts(loans_df)
    features_df = activity.weighted_means(
        loan_starts_df.selectExpr(*join_keys, "1L as loans").distinct(), join_keys
    )
    mean_columns = map(identifier, get_measure_columns(features_df))
    return splittable_join(loan_starts_df, features_df, join_keys, "left").selectExpr(
        "loan_id",
        "loan_start_date",
        "customer_id",
        *mean_columns,
        "coalesce(clickstream_days, 0) as clickstream_days",
    )


def count_loan_starts(loans_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``loans`` per customer and ``last_month``, the latest month start before the loan start date."""
    return (
        _get_loan_starts(loans_df)
        .groupBy("customer_id", "last_month", *extra_keys)
        .agg(F.expr("count(*) as loans"))
    )


def get_first_loans(loans_df: DataFrame) -> DataFrame:
    """Return each customer's earliest loan, for features based on activity before any borrowing."""
    earliest_df = (
        _get_loan_starts(loans_df)
        .groupBy("customer_id")
        .agg(F.expr("min(struct(loan_start_date, loan_id)) as loan"))
    )
    return earliest_df.select("loan.loan_id", "loan.loan_start_date")


def find_customers_with_history(
    clickstream: DataFrame, loans_df: DataFrame
) -> DataFrame:
    """Find customers with click features, i.e. activity before their latest loan. Duplicates do not affect the result."""
    dates_df = clickstream.select("customer_id", "snapshot_date").unionByName(
        _get_loan_starts(loans_df).select("customer_id", "last_month"),
        allowMissingColumns=True,
    )
    history_flags_df = dates_df.groupBy("customer_id").agg(
        F.expr("min(snapshot_date) <= max(last_month) as has_history")
    )
    return history_flags_df.filter("has_history").select("customer_id")


def add_clickstream_flag(df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Add ``has_clickstream``: 1 for customers in ``customers_df`` (which must have unique IDs), otherwise 0."""
    flags_df = customers_df.selectExpr("customer_id", "1 as has_clickstream")
    return splittable_join(df, flags_df, ["customer_id"], "left").fillna(
        {"has_clickstream": 0}
    )


def _get_loan_starts(loans_df: DataFrame) -> DataFrame:
    """Filter to loans with a start date and add ``customer_id`` and ``last_month``."""
    return loans_df.filter("loan_start_date is not null").withColumns(
        {
            "customer_id": extract_customer_id("loan_id"),
            "last_month": F.expr("trunc(date_sub(loan_start_date, 1), 'month')"),
        }
    )
