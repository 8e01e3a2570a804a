"""Streaming jobs over the ledger and its correction feed: labels, loan status and corrections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwright.datamart.corrections import (
    QUARANTINE_SCHEMA,
    merge_corrections,
    validate_lines,
)
from lendwright.datamart.layout import Datamart
from lendwright.datamart.ledger import (
    DEFAULT_RULE,
    DefaultRule,
    derive_arrears,
    label_loans,
)
from lendwright.periods import LEDGER_MONTHS, date_filter
from lendwright.portfolio.arrears import current_status
from lendwright.sources.tables import Table
from lendwright.streaming.sinks import (
    AVAILABLE_NOW,
    KeyedTable,
    Trigger,
    append_batch,
    for_each_batch,
)

LOAN_STATUS_SCHEMA = {
    "loan_id": "string",
    "last_date": "date",
    "overdue_amt": "float",
    "balance": "float",
    "dpd": "int",
    "worst_dpd": "int",
    "first_late_date": "date",
    "months_seen": "int",
}


def loan_status_table(mart: Datamart) -> KeyedTable:
    return KeyedTable(mart.table("live_loan_status", LOAN_STATUS_SCHEMA), ("loan_id",))


def quarantine_table(mart: Datamart) -> Table:
    return mart.table(
        "live_quarantine", QUARANTINE_SCHEMA | {"batch_id": "bigint"}, ("batch_id",)
    )


def start_labelling(
    ledger: DataFrame,
    mart: Datamart,
    months: Sequence[date] = LEDGER_MONTHS,
    rule: DefaultRule = DEFAULT_RULE,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append a label to the label store for each incoming row at the rule's month on book.

    The rows are also appended to the bronze and silver ledger tables if those exist. Otherwise a
    correction, which rebuilds a month's labels from the ledger, would drop the new labels.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        builders = {
            "bronze_ledger": lambda: batch_df,
            "silver_ledger": lambda: derive_arrears(batch_df),
            "gold_label_store": lambda: label_loans(derive_arrears(batch_df), rule),
        }
        for table_name, build_df in builders.items():
            if table_name == "gold_label_store" or mart[table_name].exists():
                append_batch(mart, table_name, build_df, "labels", batch_id)

    return for_each_batch(
        ledger.filter(date_filter(months)), process_batch, mart, "labels", trigger
    )


def start_loan_status(
    ledger: DataFrame,
    mart: Datamart,
    months: Sequence[date] = LEDGER_MONTHS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each loan's latest and worst arrears. Streaming state is one small row per loan."""
    status_df = current_status(derive_arrears(ledger.filter(date_filter(months))))
    return for_each_batch(
        status_df, loan_status_table(mart).put, mart, "loan_status", trigger
    )


def start_corrections(
    feed: DataFrame,
    mart: Datamart,
    months: Sequence[date] = LEDGER_MONTHS,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge valid lines into the bronze ledger and quarantine invalid ones in a table partitioned by batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = batch_df.filter("line_status != 'ok'")
        quarantine_table(mart).replace_partitions(
            rejected_df.withColumn("batch_id", F.lit(batch_id))
        )
        merge_corrections(mart, batch_df.filter("line_status = 'ok'"), months)

    return for_each_batch(
        validate_lines(feed), process_batch, mart, "corrections", trigger
    )
