"""Parse and count the loan types in applicants' free-text lists of existing loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.functions.literals import text_literal
from lendwright.functions.parsing import parse_list_items
from lendwright.operators.numbering import number_rows

# The loan types offered on the application form. Each has its own count column.
STANDARD_LOAN_TYPES = (
    "Auto Loan",
    "Credit-Builder Loan",
    "Debt Consolidation Loan",
    "Home Equity Loan",
    "Mortgage Loan",
    "Not Specified",
    "Payday Loan",
    "Personal Loan",
    "Student Loan",
)
COUNT_COLUMNS = {
    "loan_" + name.lower().replace(" ", "_").replace("-", "_"): name
    for name in STANDARD_LOAN_TYPES
}

# Map column with the counts of non-standard loan types. Their model features are named TYPE_PREFIX + loan type.
EXTRA_COUNTS_COLUMN = "further_loan_counts"
TYPE_PREFIX = "type:"


def with_loan_counts(financials: DataFrame) -> DataFrame:
    """Add per-row loan type counts: standard types as columns, the rest in ``further_loan_counts``.

    The map column accepts any loan type, so free-text values are preserved and the
    table schema stays stable across runs.
    """
    standard_types_sql = ", ".join(map(text_literal, STANDARD_LOAN_TYPES))
    counts = {
        column: F.expr(
            f"size(_types) - size(array_remove(_types, {text_literal(name)}))"
        )
        for column, name in COUNT_COLUMNS.items()
    }
    run_ends = "array_compact(transform(_further, (name, at) -> if(name <=> get(_further, at + 1), null, at)))"
    run_lengths = "transform(_run_ends, (last, run) -> struct(_further[last], last - coalesce(get(_run_ends, run - 1), -1)))"
    return (
        financials.withColumn(
            "_types", F.coalesce(parse_list_items("type_of_loan"), F.array())
        )
        .withColumns(
            counts
            | {
                "_further": F.expr(
                    f"sort_array(filter(_types, name -> name not in ({standard_types_sql})))"
                )
            }
        )
        .withColumn("_run_ends", F.expr(run_ends))
        .withColumn(EXTRA_COUNTS_COLUMN, F.expr(f"map_from_entries({run_lengths})"))
        .drop("_types", "_further", "_run_ends")
    )


def extra_count_expr(loan_type: str) -> str:
    """Return SQL for a non-standard loan type's count. Like the standard counts, it is null for rows without financials."""
    return f"if({EXTRA_COUNTS_COLUMN} is null, null, coalesce({EXTRA_COUNTS_COLUMN}[{text_literal(loan_type)}], 0))"


def count_loan_types(financials: DataFrame) -> DataFrame:
    """Count mentions of each loan type per customer and snapshot date."""
    mentions = _explode_loan_types(financials)
    return mentions.groupBy(*mentions.columns).agg(F.expr("count(*) as mentions"))


def discover_vocabulary(financials: DataFrame) -> DataFrame:
    """Return the distinct loan types, numbered in sorted order, with count column names and mention and customer counts."""
    per_customer = (
        _explode_loan_types(financials).groupBy("loan_type", "customer_id").count()
    )
    type_counts = per_customer.groupBy("loan_type").agg(
        F.expr("sum(count) as mentions"), F.expr("count(*) as customers")
    )
    return number_rows(type_counts, [], ["loan_type"]).rows.selectExpr(
        "loan_type",
        "int(position + 1) as type_no",
        "concat('Loan_', translate(loan_type, ' -', '__')) as column_name",
        "mentions",
        "customers",
    )


def _explode_loan_types(financials: DataFrame) -> DataFrame:
    return financials.select(
        "customer_id",
        "snapshot_date",
        F.explode(parse_list_items("type_of_loan")).alias("loan_type"),
    )
