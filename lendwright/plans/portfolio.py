"""Plans that report on the loan portfolio."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendwright.periods import SCORING_MONTHS
from lendwright.plans.inputs import LenderData
from lendwright.portfolio.arrears import book_totals, current_status, find_spells
from lendwright.portfolio.defaults import compare_default_rules, compute_vintage_curves
from lendwright.portfolio.transitions import monthly_roll_rates, project_bands


def label_definition_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly bad rates under nine definitions of default."""
    return compare_default_rules(LenderData(spark, data_dir).arrears)


def vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative default rates by months on book for each monthly cohort."""
    return compute_vintage_curves(LenderData(spark, data_dir).arrears)


def roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition rates between arrears bands."""
    return monthly_roll_rates(LenderData(spark, data_dir).arrears)


def portfolio_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly balances and arrears, by loan term and in total."""
    return book_totals(LenderData(spark, data_dir).arrears)


def arrears_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spell of consecutive months in arrears, with its maximum days past due and cure status."""
    return find_spells(LenderData(spark, data_dir).arrears)


def loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's latest arrears status and worst historical delinquency."""
    return current_status(LenderData(spark, data_dir).arrears)


def arrears_projection(
    spark: SparkSession, data_dir: str, start: date = SCORING_MONTHS[-1]
) -> DataFrame:
    """Project loan counts per arrears band for twelve months from ``start``, using historical roll rates."""
    return project_bands(LenderData(spark, data_dir).arrears, start)
