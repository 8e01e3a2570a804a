"""Expressions for calculating arrears and parsing loan IDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LATE_DAYS = 30
ARREARS_BANDS = 4
LOAN_ID_DATE_PATTERN = "_[0-9]{4}_[0-9]{2}_[0-9]{2}"

# Cap on missed instalments, so that derived dates do not overflow.
MAX_INSTALMENTS = 10_000


def to_cents(amount: str) -> str:
    return f"rint(100D * {amount})"


def instalments_missed(overdue: str, due: str) -> Column:
    """Return the number of missed instalments, rounded up, or 0 when nothing is due.

    With 32-bit floats, exactly three instalments can evaluate to just above 3 and round up to four.
    Convert the amounts with ``to_cents`` to avoid this.
    """
    quotient = f"coalesce(try_divide(double({overdue}), double({due})), 0D)"
    return F.expr(
        f"int(ceil(least(greatest({quotient}, -{MAX_INSTALMENTS}), {MAX_INSTALMENTS})))"
    )


def first_missed_date(snapshot_date: str, missed_count: str) -> Column:
    return F.expr(
        f"if({missed_count} > 0, add_months({snapshot_date}, -{missed_count}), null)"
    )


def days_past_due(snapshot_date: str, first_missed: str, overdue: str) -> Column:
    """Return days past due: 0 without arrears, or null if arrears have no first missed date because nothing is due."""
    return F.expr(f"if({overdue} > 0, datediff({snapshot_date}, {first_missed}), 0)")


def is_late(dpd: str = "dpd", days: int = LATE_DAYS) -> Column:
    """Return whether a loan is at least ``days`` past due. A null ``dpd`` counts as not late."""
    return F.expr(f"coalesce({dpd} >= {days}, false)")


def arrears_band(dpd: str = "dpd") -> Column:
    """Bucket days past due: 0 for under 30, 1 for 30-59, 2 for 60-89 and 3 for 90 or more."""
    return F.expr(
        f"int(least(coalesce({dpd}, 0) div {LATE_DAYS}, {ARREARS_BANDS - 1}))"
    )


def extract_customer_id(loan_id: str) -> Column:
    """Extract the customer ID from a '<customer>_yyyy_mm_dd' loan ID. IDs without a date are returned unchanged."""
    return F.regexp_replace(loan_id, f"(?s){LOAN_ID_DATE_PATTERN}.*", "")
