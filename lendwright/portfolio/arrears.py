"""Arrears reports: portfolio totals, arrears spells and current status per loan."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwright.functions.loans import is_late


def book_totals(arrears_df: DataFrame) -> DataFrame:
    """Aggregate monthly balances and arrears by loan term, plus a monthly total row with null ``tenure``.

    Loans reported more than once in a month are deduplicated to the row with the highest overdue amount.
    """
    loan_months_df = (
        arrears_df.groupBy("loan_id", "snapshot_date")
        .agg(F.expr("max(struct(overdue_amt, balance, due_amt, tenure, dpd)) as worst"))
        .select("snapshot_date", "worst.*")
        .withColumn("late", is_late())
    )
    return loan_months_df.groupingSets(
        [("snapshot_date", "tenure"), ("snapshot_date",)], "snapshot_date", "tenure"
    ).agg(
        F.expr("count(*) as loans"),
        F.expr("count_if(late) as late_loans"),
        F.expr("sum(balance) as balance_total"),
        F.expr("sum(greatest(overdue_amt, 0F)) as overdue_total"),
        F.expr("sum(if(late, balance, 0F)) as late_balance"),
    )


def find_spells(arrears_df: DataFrame) -> DataFrame:
    """Find spells of consecutive months in arrears. A spell is cured if the loan is reported the month after it ends."""
    loan_months_df = arrears_df.groupBy("loan_id", "snapshot_date").agg(
        F.expr("any(overdue_amt > 0) as behind"), F.expr("max(dpd) as dpd")
    )
    loan_window = Window.partitionBy("loan_id").orderBy("snapshot_date")
    has_next_month = (
        F.lead("snapshot_date")
        .over(loan_window)
        .eqNullSafe(F.add_months("snapshot_date", 1))
    )
    overdue_df = (
        loan_months_df.withColumn("followed", has_next_month)
        .filter("behind")
        .withColumn(
            "spell", F.add_months("snapshot_date", -F.row_number().over(loan_window))
        )
    )
    spells_df = overdue_df.groupBy("loan_id", "spell").agg(
        F.expr("min(snapshot_date) as start_date"),
        F.expr("max(snapshot_date) as end_date"),
        F.expr("int(count(*)) as month_count"),
        F.expr("max(dpd) as worst_dpd"),
        F.expr("every(followed) as cured"),
    )
    return spells_df.drop("spell")


def current_status(arrears_df: DataFrame) -> DataFrame:
    """Return each loan's latest status and worst delinquency, regardless of row order. Supports streaming input.

    The only collection in the aggregation state is a loan's set of months, bounded by the number of calendar months.
    """
    status_df = arrears_df.groupBy("loan_id").agg(
        F.expr(
            "max(struct(snapshot_date as last_date, overdue_amt, balance, dpd)) as latest"
        ),
        F.expr("max(dpd) as worst_dpd"),
        F.min(F.when(is_late(), F.col("snapshot_date"))).alias("first_late_date"),
        F.expr("size(collect_set(snapshot_date)) as months_seen"),
    )
    return status_df.select(
        "loan_id", "latest.*", "worst_dpd", "first_late_date", "months_seen"
    )
