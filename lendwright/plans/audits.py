"""Plans that run data quality checks on the raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from lendwright.datamart import audits
from lendwright.datamart.fences import (
    compute_exact_fences,
    build_fence_report,
    compute_approx_fences,
)
from lendwright.datamart.financials import parse_numbers
from lendwright.plans.inputs import LenderData


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, conflicting keys, dates outside the calendar and unknown customers per extract."""
    data = LenderData(spark, data_dir)
    return audits.audit_keys({name: data[name] for name in audits.EXTRACT_KEYS})


def ledger_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months within each loan's history."""
    return audits.find_month_gaps(LenderData(spark, data_dir).ledger)


def instalment_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many missed-instalment counts and labels are rounding artefacts of dividing 32-bit amounts."""
    return audits.audit_rounding_effects(LenderData(spark, data_dir).ledger)


def annuity_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rounding audit on all months of the annuity ledger, whose instalments are not round amounts."""
    return audits.audit_rounding_effects(LenderData(spark, data_dir)["annuity_ledger"])


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that each cleaning rule sets to null, per column and date."""
    data = LenderData(spark, data_dir)
    return audits.count_rejected_values(
        data["customer_attributes"], data["customer_financials"]
    )


def count_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact quartiles, the upper fence and the number of outliers for each count column in the financials."""
    parsed_df = parse_numbers(LenderData(spark, data_dir)["customer_financials"])
    return build_fence_report(parsed_df, compute_exact_fences(parsed_df))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ``count_outlier_fences`` report using approximate quartiles."""
    parsed_df = parse_numbers(LenderData(spark, data_dir)["customer_financials"])
    return build_fence_report(parsed_df, compute_approx_fences(parsed_df))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers active online per month, over three months and cumulatively."""
    return audits.estimate_active_customers(LenderData(spark, data_dir)["clickstream"])


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared or automated accounts that generate more than 1% of the clickstream."""
    return audits.find_heavy_hitters(LenderData(spark, data_dir)["clickstream"])
