"""Plans that build silver and gold tables, or apply corrections, and return the stored result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwright.datamart.attributes import clean_attributes
from lendwright.datamart.clickstream import (
    build_loan_click_features,
    build_customer_click_features,
    get_first_loans,
)
from lendwright.datamart.corrections import (
    get_corrected_ledger,
    write_validated_lines,
    merge_corrections,
    refresh_labels,
    validate_lines,
)
from lendwright.datamart.layout import Datamart
from lendwright.datamart.ledger import (
    DEFAULT_RULE,
    DefaultRule,
    label_loans,
    build_loan_products,
)
from lendwright.datamart.loan_types import count_loan_types, discover_vocabulary
from lendwright.datamart.stages import write_feature_tables
from lendwright.operators.lineage import checkpoint
from lendwright.periods import CLICKSTREAM_MONTHS, LEDGER_MONTHS
from lendwright.plans.inputs import LenderData
from lendwright.runtime import run_in_parallel
from lendwright.sources.schemas import LEDGER


def silver_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed ledger with month on book, missed instalments and days past due."""
    table = Datamart.fresh(spark)["silver_ledger"]
    table.replace_months(LenderData(spark, data_dir).arrears, LEDGER_MONTHS)
    return table.read()


def silver_loan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of loan products in the ledger: term, principal and monthly instalment."""
    return _write_and_read(
        "silver_loan_products", build_loan_products(LenderData(spark, data_dir).ledger)
    )


def silver_loan_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the loan dimension: every loan with its reported start dates."""
    return _write_and_read("silver_loan_dimension", LenderData(spark, data_dir).loans)


def silver_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean customer attributes, setting invalid ages, social security numbers and occupations to null."""
    return _write_and_read(
        "silver_attributes",
        clean_attributes(LenderData(spark, data_dir)["customer_attributes"]),
    )


def silver_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and unpack customer financials. Non-standard loan type counts are stored but not returned."""
    return _write_and_read(
        "silver_financials", LenderData(spark, data_dir).silver_financials
    ).drop("further_loan_counts")


def silver_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed clickstream with exact duplicates removed."""
    table = Datamart.fresh(spark)["silver_clickstream"]
    table.replace_months(
        LenderData(spark, data_dir).silver_clickstream, CLICKSTREAM_MONTHS
    )
    return table.read()


def gold_label_store(
    spark: SparkSession, data_dir: str, rule: DefaultRule = DEFAULT_RULE
) -> DataFrame:
    """Label whether each loan defaulted. The standard rule is 30 or more days past due in its sixth month."""
    table = Datamart.fresh(spark)["gold_label_store"]
    table.replace_months(
        label_loans(LenderData(spark, data_dir).arrears, rule), LEDGER_MONTHS
    )
    return table.read()


def gold_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer attribute features for modelling, excluding personal identifiers."""
    return _write_and_read(
        "gold_attributes", LenderData(spark, data_dir).attribute_features
    )


def gold_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build financial features with constant imputation, affordability ratios and log-scaled amounts."""
    return _write_and_read(
        "gold_financials", LenderData(spark, data_dir).financial_features
    )


def gold_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's mean web activity before their loans started."""
    return _write_and_read(
        "gold_click_features", LenderData(spark, data_dir).click_features
    )


def gold_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold tables, then join their attributes, financials and web activity per application."""
    data = LenderData(spark, data_dir)
    mart = Datamart.fresh(spark)
    write_feature_tables(
        mart,
        gold_loan_products=lambda: build_loan_products(data.ledger),
        gold_loan_dimension=lambda: data.loans,
        gold_attributes=lambda: data.attribute_features,
        gold_financials=lambda: data.financial_features,
        gold_click_features=lambda: data.click_features,
    )
    return mart["gold_feature_store"].read()


def loan_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean web activity per loan, as of its start date."""
    data = LenderData(spark, data_dir)
    return build_loan_click_features(data.activity, data.loans)


def first_loan_click_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean web activity per customer before their first loan, avoiding data leakage for all their loans."""
    data = LenderData(spark, data_dir)
    return build_customer_click_features(data.activity, get_first_loans(data.loans))


def loan_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each applicant's free-text list of other loans into counts per type."""
    return count_loan_types(LenderData(spark, data_dir)["customer_financials"])


def loan_type_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted vocabulary of loan types and the count column for each."""
    return discover_vocabulary(LenderData(spark, data_dir)["customer_financials"])


def ledger_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feed line with its validation status, read back from the valid and quarantine tables."""
    valid, quarantine = write_validated_lines(
        Datamart.fresh(spark),
        validate_lines(LenderData(spark, data_dir)["ledger_feed"]),
    )
    lines_df = (
        valid.read()
        .withColumn("line_status", F.lit("ok"))
        .unionByName(quarantine.read(), allowMissingColumns=True)
    )
    return lines_df.select("line_id", "file_name", "line_status", *LEDGER)


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed corrections into the ledger and return it with the source line of each corrected row."""
    data = LenderData(spark, data_dir)
    mart = Datamart.fresh(spark)
    valid_df, _ = run_in_parallel(
        spark,
        lambda: _load_valid_lines(data),
        lambda: mart["bronze_ledger"].replace(data.ledger),
    )
    merge_corrections(mart, valid_df)
    return get_corrected_ledger(mart).read().drop("received_at")


def label_store_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge feed corrections, refresh the downstream tables and return the loans whose label changed."""
    data = LenderData(spark, data_dir)
    mart = Datamart.fresh(spark)
    valid_df, *_ = run_in_parallel(
        spark,
        lambda: _load_valid_lines(data),
        lambda: mart["bronze_ledger"].replace(data.ledger),
        lambda: mart["silver_ledger"].replace(data.arrears),
        lambda: mart["gold_label_store"].replace(data.labels),
    )
    return refresh_labels(mart, valid_df)


def _write_and_read(name: str, rows: DataFrame) -> DataFrame:
    table = Datamart.fresh(rows.sparkSession)[name]
    table.replace(rows)
    return table.read()


def _load_valid_lines(data: LenderData) -> DataFrame:
    return checkpoint(
        validate_lines(data["ledger_feed"])
        .filter("line_status = 'ok'")
        .drop("line_text")
    )
