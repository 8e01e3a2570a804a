"""Derive monthly arrears, loan dimensions and default labels from the loan ledger."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.functions.loans import (
    LATE_DAYS,
    days_past_due,
    first_missed_date,
    instalments_missed,
    is_late,
    to_cents,
)
from lendwright.operators.columns import cast_to_schema
from lendwright.sources.schemas import LEDGER

TYPED_LEDGER_SCHEMA = {
    name: "float" if dtype == "double" else dtype for name, dtype in LEDGER.items()
}

SILVER_LEDGER_SCHEMA = {
    "loan_id": "string",
    "customer_id": "string",
    "installment_num": "int",
    "paid_amt": "float",
    "overdue_amt": "float",
    "balance": "float",
    "snapshot_date": "date",
    "mob": "int",
    "installments_missed": "int",
    "first_missed_date": "date",
    "dpd": "int",
}
LOAN_PRODUCTS_SCHEMA = {"tenure": "int", "loan_amt": "float", "due_amt": "float"}
LOAN_DIMENSION_SCHEMA = {"loan_id": "string", "loan_start_date": "date"}
LABELS_SCHEMA = {
    "loan_id": "string",
    "customer_id": "string",
    "label": "int",
    "label_def": "string",
    "snapshot_date": "date",
}


@dataclass(frozen=True)
class DefaultRule:
    """A loan has defaulted if it is at least ``days`` past due in month ``mob`` on book."""

    days: int = LATE_DAYS
    mob: int = 6

    @property
    def name(self) -> str:
        return f"{self.days}dpd_{self.mob}mob"


DEFAULT_RULE = DefaultRule()


def derive_arrears(ledger: DataFrame, in_cents: bool = False) -> DataFrame:
    """Cast the ledger to its schema, fill numeric nulls with 0, and add month on book and days past due.

    With ``in_cents``, arrears are computed in whole cents. Amounts then stay as doubles,
    because 32-bit floats lose cent precision at 131,072 and above.
    """
    typed_ledger = cast_to_schema(
        ledger, LEDGER if in_cents else TYPED_LEDGER_SCHEMA
    ).fillna(0)
    return with_days_past_due(
        typed_ledger.withColumn("mob", F.col("installment_num")), in_cents
    )


def with_days_past_due(typed_ledger: DataFrame, in_cents: bool) -> DataFrame:
    """Add missed instalments, first missed date and days past due, computed from cents or 32-bit amounts."""
    overdue, due = (
        to_cents(name) if in_cents else f"float({name})"
        for name in ("overdue_amt", "due_amt")
    )
    return (
        typed_ledger.withColumn("installments_missed", instalments_missed(overdue, due))
        .withColumn(
            "first_missed_date",
            first_missed_date("snapshot_date", "installments_missed"),
        )
        .withColumn("dpd", days_past_due("snapshot_date", "first_missed_date", overdue))
    )


def build_loan_products(ledger: DataFrame) -> DataFrame:
    """Return the distinct combinations of term, principal and instalment with a positive amount due."""
    return (
        cast_to_schema(ledger, LOAN_PRODUCTS_SCHEMA)
        .filter("due_amt > 0")
        .fillna(0)
        .distinct()
    )


def build_loan_dimension(ledger: DataFrame) -> DataFrame:
    """Return the distinct pairs of loan ID and start date, including null start dates."""
    return cast_to_schema(ledger, LOAN_DIMENSION_SCHEMA).distinct()


def label_loans(arrears: DataFrame, rule: DefaultRule = DEFAULT_RULE) -> DataFrame:
    """Label each ledger row at the rule's month on book: 1 for a default, otherwise 0."""
    labelled = arrears.filter(F.col("mob") == rule.mob).withColumns(
        {"label": is_late(days=rule.days).cast("int"), "label_def": F.lit(rule.name)}
    )
    return labelled.select(*LABELS_SCHEMA)
