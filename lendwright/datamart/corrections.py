"""Validate late-arriving ledger corrections, upsert them, and refresh the affected labels."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.datamart.layout import Datamart
from lendwright.datamart.ledger import (
    DEFAULT_RULE,
    DefaultRule,
    derive_arrears,
    label_loans,
)
from lendwright.functions.parsing import parse_strict
from lendwright.operators.columns import with_columns_once
from lendwright.operators.joins import splittable_join
from lendwright.operators.lineage import checkpoint, measure
from lendwright.periods import LEDGER_MONTHS, date_filter
from lendwright.runtime import run_in_parallel
from lendwright.sources.schemas import LEDGER, LEDGER_FEED
from lendwright.sources.tables import MONTH_PARTITION_COLUMNS, Table

LOAN_MONTH_KEYS = ("loan_id", "snapshot_date")
REQUIRED_FIELDS = ("loan_id", "customer_id", "snapshot_date")
HEADER = ",".join(LEDGER)

VALID_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
} | LEDGER
QUARANTINE_SCHEMA = LEDGER_FEED | {"line_status": "string"}
CORRECTED_LEDGER_SCHEMA = LEDGER | {"line_id": "bigint", "received_at": "timestamp"}

# Ordering key for lines with the same loan and month; the highest value takes precedence.
PRECEDENCE = "struct(received_at, line_id)"


def get_corrected_ledger(mart: Datamart) -> Table:
    """Return the bronze ledger with source-line metadata columns, which are null for uncorrected rows."""
    return mart.table("bronze_ledger", CORRECTED_LEDGER_SCHEMA, MONTH_PARTITION_COLUMNS)


def validate_lines(feed_df: DataFrame) -> DataFrame:
    """Add a ``line_status`` to each feed line and populate the typed ledger columns for 'ok' lines.

    Blank lines and headers are skipped. The first failing check determines the status:
    'bad_shape' for an incorrect field count, 'bad_value' for a field that cannot be parsed as its
    type, and 'missing_key' for an empty loan ID, customer ID or snapshot date.
    """
    field_exprs = {name: f"get(fields, {index})" for index, name in enumerate(LEDGER)}
    has_parse_error = " or ".join(
        f"({field} != '' and {name} is null)" for name, field in field_exprs.items()
    )
    status_expr = f"""case
        when size(fields) != {len(LEDGER)} then 'bad_shape'
        when {has_parse_error} then 'bad_value'
        when {" or ".join(f"{name} is null" for name in REQUIRED_FIELDS)} then 'missing_key'
        else 'ok' end"""
    lines_df = feed_df.filter(~F.col("line_text").isin("", HEADER))
    lines_df = with_columns_once(
        lines_df, {"fields": F.split("line_text", ",", len(LEDGER) + 1)}
    )
    lines_df = with_columns_once(
        lines_df,
        {
            name: parse_strict(field, LEDGER[name])
            for name, field in field_exprs.items()
        },
    )
    typed_exprs = (f"if(line_status = 'ok', {name}, null) as {name}" for name in LEDGER)
    return with_columns_once(lines_df, {"line_status": F.expr(status_expr)}).selectExpr(
        *QUARANTINE_SCHEMA, *typed_exprs
    )


def write_validated_lines(mart: Datamart, lines_df: DataFrame) -> tuple[Table, Table]:
    """Write valid lines to a typed table and invalid lines to a quarantine table."""
    valid_table = mart.table("feed_valid_rows", VALID_LINES_SCHEMA)
    quarantine_table = mart.table("feed_quarantine", QUARANTINE_SCHEMA)
    lines_df = checkpoint(lines_df)
    run_in_parallel(
        mart.spark,
        lambda: valid_table.replace(lines_df.filter("line_status = 'ok'")),
        lambda: quarantine_table.replace(lines_df.filter("line_status != 'ok'")),
    )
    return valid_table, quarantine_table


def merge_corrections(
    mart: Datamart, valid_lines_df: DataFrame, months: Sequence[date] = LEDGER_MONTHS
) -> list[date]:
    """Upsert valid lines into the ledger and return the months they cover.

    The latest line for a loan and month replaces all existing rows for that key, unless they came
    from a newer line. This makes the merge idempotent and independent of delivery order. Only
    month partitions with an effective change are rewritten.
    """
    ledger_table = get_corrected_ledger(mart)
    ledger_table.recover()
    latest_df = (
        valid_lines_df.filter(date_filter(months))
        .groupBy(*LOAN_MONTH_KEYS)
        .agg(
            F.expr(
                f"max_by(struct({', '.join(CORRECTED_LEDGER_SCHEMA)}), {PRECEDENCE}) as line"
            )
        )
    )
    changes = measure(latest_df.select("line.*"), months="collect_set(snapshot_date)")
    affected_months = sorted(changes["months"])
    if affected_months:
        existing_df = ledger_table.read_or_empty().filter(date_filter(affected_months))
        applied_df = existing_df.filter("line_id is not null").selectExpr(
            *LOAN_MONTH_KEYS, f"{PRECEDENCE} as applied"
        )
        comparison_df = changes.rows.join(applied_df, list(LOAN_MONTH_KEYS), "left")
        ledger_table.upsert(
            comparison_df.filter(f"applied is null or applied < {PRECEDENCE}"),
            LOAN_MONTH_KEYS,
        )
    return affected_months


def refresh_labels(
    mart: Datamart,
    valid_lines_df: DataFrame,
    months: Sequence[date] = LEDGER_MONTHS,
    rule: DefaultRule = DEFAULT_RULE,
) -> DataFrame:
    """Merge corrections, rebuild the affected silver and label partitions, and return the changed labels.

    A loan's label is the maximum across its rows. Partitions are rebuilt even if their lines were
    already merged, so a rerun completes a refresh that was interrupted after the merge.
    """
    measured_lines = measure(valid_lines_df.select(*CORRECTED_LEDGER_SCHEMA))
    label_table = mart["gold_label_store"]

    def snapshot_labels(alias: str) -> DataFrame:
        affected_df = splittable_join(
            label_table.read(),
            measured_lines.lookup.select("loan_id"),
            ["loan_id"],
            "left_semi",
        )
        return checkpoint(
            affected_df.groupBy("loan_id").agg(F.max("label").alias(alias))
        )

    old_labels_df, affected_months = run_in_parallel(
        mart.spark,
        lambda: snapshot_labels("old_label"),
        lambda: merge_corrections(mart, measured_lines.rows, months),
    )
    arrears_df = derive_arrears(mart["bronze_ledger"].read())
    run_in_parallel(
        mart.spark,
        lambda: mart["silver_ledger"].replace_months(
            arrears_df, affected_months, clustered=True
        ),
        lambda: label_table.replace_months(
            label_loans(arrears_df, rule), affected_months, clustered=True
        ),
    )
    change_kind_expr = "case when old_label is null then 'added' when new_label is null then 'removed' else 'flipped' end"
    comparison_df = old_labels_df.join(snapshot_labels("new_label"), "loan_id", "full")
    return comparison_df.filter("old_label is distinct from new_label").withColumn(
        "change_kind", F.expr(change_kind_expr)
    )
