"""Loan default rates, by definition of default and by months on book."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwright.functions.loans import is_late

DAY_LIMITS = (30, 60, 90)
MONTHS_ON_BOOK = (3, 6, 9)


def compare_default_rules(
    arrears_df: DataFrame,
    dpd_thresholds: Sequence[int] = DAY_LIMITS,
    months_on_book: Sequence[int] = MONTHS_ON_BOOK,
) -> DataFrame:
    """Compute the monthly bad rate for each combination of days-past-due threshold and months on book, in one pass."""
    bad_counts_sql = ", ".join(
        f"struct({days} as days, count_if(dpd >= {days}) as bad_rows)"
        for days in dpd_thresholds
    )
    return (
        arrears_df.filter(F.col("mob").isin(*months_on_book))
        .groupBy("mob", "snapshot_date")
        .agg(
            F.expr("count(*) as label_rows"),
            F.expr(f"array({bad_counts_sql}) as limits"),
        )
        .selectExpr("*", "inline(limits)")
        .selectExpr(
            "concat(days, 'dpd_', mob, 'mob') as label_def",
            "snapshot_date",
            "label_rows",
            "bad_rows",
            "bad_rows / label_rows as bad_rate",
        )
    )


def compute_vintage_curves(arrears_df: DataFrame) -> DataFrame:
    """Count observed, currently bad and ever-bad loans by monthly vintage and months on book."""
    loan_window = Window.partitionBy("loan_id")
    loan_months_df = (
        arrears_df.groupBy("loan_id", "mob")
        .agg(F.min("loan_start_date").alias("start"), F.bool_or(is_late()).alias("bad"))
        .withColumns(
            {
                "vintage": F.trunc(F.min("start").over(loan_window), "month"),
                "first_mob": F.min("mob").over(loan_window),
                "first_bad_mob": F.expr("min(if(bad, mob, null))").over(loan_window),
            }
        )
    )
    counts_df = (
        loan_months_df.filter("vintage is not null")
        .groupBy("vintage", "mob")
        .agg(
            F.expr("count(*) as seen_loans"),
            F.expr("count_if(bad) as bad_loans"),
            F.expr("count_if(mob = first_mob) as newly_seen"),
            F.expr("count_if(mob = first_bad_mob) as newly_bad"),
        )
    )
    vintage_window = Window.partitionBy("vintage")
    return counts_df.select(
        "vintage",
        "mob",
        F.sum("newly_seen").over(vintage_window).alias("vintage_loans"),
        "seen_loans",
        "bad_loans",
        F.sum("newly_bad").over(vintage_window.orderBy("mob")).alias("ever_bad_loans"),
    ).withColumn("ever_bad_rate", F.expr("ever_bad_loans / vintage_loans"))
