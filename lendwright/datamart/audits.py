"""Data quality checks for validating extracts before a load or debugging one afterwards."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwright.datamart.attributes import apply_attribute_rules
from lendwright.datamart.financials import (
    NUMERIC_COLUMN_TYPES,
    apply_financial_rules,
    fit_fences,
)
from lendwright.datamart.ledger import (
    DEFAULT_RULE,
    DefaultRule,
    derive_arrears,
    with_days_past_due,
)
from lendwright.functions.loans import is_late

EXTRACT_KEYS = {
    "loan_ledger": ("loan_id", "snapshot_date"),
    "clickstream": ("customer_id", "snapshot_date"),
    "customer_attributes": ("customer_id", "snapshot_date"),
    "customer_financials": ("customer_id", "snapshot_date"),
}

# Map each audited raw column to its cleaned column.
CHECKED_ATTRIBUTES = {name: name for name in ("age", "ssn", "occupation")}
CHECKED_FINANCIALS = {name: name for name in (*NUMERIC_COLUMN_TYPES, "credit_mix")} | {
    "credit_history_age": "credit_history_age_years",
    "payment_behaviour": "spending_behaviour",
}

# HyperLogLog sketches with 2**16 registers have a standard error of 0.4%.
SKETCH_BITS = 16


def audit_keys(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate rows, conflicting keys, non-month-start dates and customers with no application, per extract."""
    key_audit_df = reduce(
        DataFrame.unionByName,
        (_audit_extract_keys(name, extracts[name]) for name in EXTRACT_KEYS),
    )
    combined_df = key_audit_df.unionByName(
        _audit_unknown_customers(extracts), allowMissingColumns=True
    )
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) as {name}")
        for name in combined_df.columns[1:]
    )
    return combined_df.groupBy("table_name").agg(*sum_exprs)


def find_month_gaps(ledger_df: DataFrame) -> DataFrame:
    """Find missing months within each loan's history. Assumes snapshot dates are month starts."""
    snapshots_df = ledger_df.selectExpr(
        "loan_id", "snapshot_date as previous_date"
    ).distinct()
    next_date = F.lead("previous_date").over(
        Window.partitionBy("loan_id").orderBy("previous_date")
    )
    gaps_df = snapshots_df.withColumn("next_date", next_date).filter(
        "next_date > add_months(previous_date, 1)"
    )
    missing_months_expr = "sequence(add_months(previous_date, 1), add_months(next_date, -1), interval 1 month)"
    return gaps_df.selectExpr(
        "loan_id",
        f"explode({missing_months_expr}) as missing_date",
        "previous_date",
        "next_date",
    )


def audit_rounding_effects(
    ledger_df: DataFrame, rule: DefaultRule = DEFAULT_RULE
) -> DataFrame:
    """Report, per month, how many missed-instalment counts and labels change when computed in whole cents.

    Requires the raw ledger, since large amounts lose cent precision once cast to 32-bit floats.
    """
    exact_columns = {
        "missed_in_cents": F.col("installments_missed"),
        "late_in_cents": is_late(days=rule.days),
    }
    comparison_df = with_days_past_due(
        derive_arrears(ledger_df, in_cents=True).withColumns(exact_columns),
        in_cents=False,
    )
    by_month = comparison_df.withColumn("late", is_late(days=rule.days)).groupBy(
        "snapshot_date"
    )
    return by_month.agg(
        F.expr("count_if(overdue_amt > 0) as rows_in_arrears"),
        F.expr(
            "count_if(overdue_amt > 0 and missed_in_cents != installments_missed) as miscounted_rows"
        ),
        F.expr(f"count_if(mob = {rule.mob}) as label_rows"),
        F.expr(
            f"count_if(mob = {rule.mob} and late != late_in_cents) as flipped_labels"
        ),
    )


def count_rejected_values(
    attributes_df: DataFrame, financials_df: DataFrame
) -> DataFrame:
    """Count source nulls and values set to null by cleaning, per column and snapshot date."""
    cleaned_attributes_df = apply_attribute_rules(
        _add_null_flags(attributes_df, CHECKED_ATTRIBUTES)
    )
    cleaned_financials_df = apply_financial_rules(
        _add_null_flags(financials_df, CHECKED_FINANCIALS), fit_fences(financials_df)
    )
    return _count_nulled_values(cleaned_attributes_df, CHECKED_ATTRIBUTES).unionByName(
        _count_nulled_values(cleaned_financials_df, CHECKED_FINANCIALS)
    )


def estimate_active_customers(clickstream: DataFrame) -> DataFrame:
    """Estimate monthly, rolling three-month and cumulative distinct active customers.

    Builds one HyperLogLog sketch per month in a single pass, then unions them for the longer windows.
    """
    monthly_df = (
        clickstream.filter("customer_id is not null")
        .groupBy(F.expr("trunc(snapshot_date, 'month') as month_start"))
        .agg(
            F.expr("count(*) as row_count"),
            F.expr(f"hll_sketch_agg(xxhash64(customer_id), {SKETCH_BITS}) as seen"),
        )
    )
    month_window = Window.orderBy(F.expr("12 * year(month_start) + month(month_start)"))

    def estimate_distinct_since(month_offset: int):
        return F.hll_sketch_estimate(
            F.hll_union_agg("seen").over(month_window.rangeBetween(month_offset, 0))
        )

    return monthly_df.select(
        "month_start",
        "row_count",
        F.hll_sketch_estimate("seen").alias("month_customers"),
        estimate_distinct_since(-2).alias("quarter_customers"),
        estimate_distinct_since(Window.unboundedPreceding).alias("total_customers"),
    )


def find_heavy_hitters(
    clickstream: DataFrame, share_threshold: float = 0.01
) -> DataFrame:
    """Find accounts with more than ``share_threshold`` of all signed-in rows, without shuffling by customer.

    A frequent-items sketch returns at most ``2 / share_threshold`` candidates with no false
    negatives. A second pass counts the rows for each candidate.
    """
    signed_in_df = clickstream.select("customer_id").dropna()
    candidate_ids = signed_in_df.freqItems(
        ["customer_id"], share_threshold / 2
    ).first()[0]
    candidate_key = F.when(
        F.col("customer_id").isin(candidate_ids), F.col("customer_id")
    ).alias("customer_id")
    counts_df = signed_in_df.groupBy(candidate_key).agg(
        F.expr("count(*) as estimated_rows")
    )
    with_total_df = counts_df.withColumn(
        "total_rows", F.expr("sum(estimated_rows) over ()")
    )
    return with_total_df.filter(
        f"customer_id is not null and estimated_rows > {share_threshold} * total_rows"
    )


def _audit_extract_keys(table_name: str, df: DataFrame) -> DataFrame:
    row_counts_df = df.groupBy(*df.columns).agg(F.expr("count(*) as copies"))
    key_counts_df = row_counts_df.groupBy(*EXTRACT_KEYS[table_name]).agg(
        F.expr("sum(copies) as copies"), F.expr("count(*) as versions")
    )
    return key_counts_df.selectExpr(
        f"'{table_name}' as table_name",
        "sum(copies) as row_count",
        "sum(copies - versions) as repeated_rows",
        "count_if(versions > 1) as conflicting_keys",
        "sum(if(day(snapshot_date) = 1, 0, copies)) as off_calendar_rows",
    )


def _audit_unknown_customers(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count each extract's customers missing from ``customer_attributes``, using one pre-aggregated shuffle."""
    customer_id_dfs = [
        extracts[name].selectExpr("customer_id", f"'{name}' as source")
        for name in EXTRACT_KEYS
    ]
    customers_df = (
        reduce(DataFrame.unionByName, customer_id_dfs)
        .filter("customer_id is not null")
        .groupBy("customer_id")
        .agg(*(F.expr(f"any(source = '{name}') as {name}") for name in EXTRACT_KEYS))
    )
    count_exprs = (f"count_if({name}) as {name}" for name in EXTRACT_KEYS)
    unknown_counts_df = customers_df.filter("not customer_attributes").selectExpr(
        *count_exprs
    )
    return unknown_counts_df.unpivot(
        [], list(EXTRACT_KEYS), "table_name", "unknown_customers"
    )


def _add_null_flags(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        "*", *(f"{name} is null as {name}_was_null" for name in column_map)
    )


def _count_nulled_values(
    cleaned_df: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    null_count_structs = ", ".join(
        f"struct('{raw_col}' as column_name, count_if({raw_col}_was_null) as raw_nulls, "
        f"count_if({clean_col} is null and not {raw_col}_was_null) as rejected)"
        for raw_col, clean_col in column_map.items()
    )
    return (
        cleaned_df.groupBy("snapshot_date")
        .agg(
            F.expr("count(*) as row_count"),
            F.expr(f"array({null_count_structs}) as losses"),
        )
        .selectExpr("snapshot_date", "row_count", "inline(losses)")
        .select("column_name", "snapshot_date", "row_count", "raw_nulls", "rejected")
    )
