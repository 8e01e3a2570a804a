"""Expressions for parsing strings into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number formats found in manual input and spreadsheet exports.
LENIENT_INTEGER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]*)? *\z"
LENIENT_DECIMAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
)

# Formats required in ledger deliveries.
STRICT_PATTERNS = {
    "int": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]{1,15}(?:\.[0-9]+)?\z",
    "date": r"\A(?:19[0-9]{2}|2[01][0-9]{2}|2200)-[0-9]{2}-[0-9]{2}\z",
}

PAYMENT_BEHAVIOUR_PATTERN = r"\A([A-Za-z]+)_spent_([A-Za-z]+)_value_payments\z"


def safe_cast(column: str, source_type: str, target_type: str) -> Column:
    """Cast a column to another type, returning null for values that cannot be converted.

    Numeric strings may have a sign, surrounding spaces and a fractional part, which is truncated for integer types.
    """
    value = column
    if source_type == "string" and target_type in ("int", "bigint"):
        value = f"if({column} rlike r'{LENIENT_INTEGER_PATTERN}', substring_index({column}, '.', 1), null)"
    elif source_type == "string" and target_type in ("float", "double"):
        value = f"if({column} rlike r'{LENIENT_DECIMAL_PATTERN}', {column}, null)"
    return F.expr(f"try_cast({value} as {target_type})")


def parse_strict(text: str, target_type: str) -> Column:
    """Parse ``text`` as the target type, returning null if it is empty or does not match the strict format."""
    pattern = STRICT_PATTERNS.get(target_type)
    is_valid = f"{text} rlike r'{pattern}'" if pattern else f"{text} != ''"
    return F.expr(f"if({is_valid}, try_cast({text} as {target_type}), null)")


def strip_underscores(column: str) -> Column:
    return F.expr(f"btrim({column}, '_')")


def parse_duration_years(column: str) -> Column:
    """Parse a duration such as '21 Years and 4 Months' into years (21.33). Return null if either part is missing."""
    years, months = (
        rf"try_cast(nullif(regexp_extract({column}, r'(?<![0-9])([0-9]+)\s+{unit}', 1), '') as int)"
        for unit in ("Year", "Month")
    )
    return F.expr(f"float(round({years} + {months} / 12, 2))")


def parse_payment_behaviour(column: str) -> tuple[Column, Column]:
    """'High_spent_Small_value_payments' as ('High', 'Small'); nulls for any other form."""
    spending, payment_size = (
        F.expr(
            f"nullif(regexp_extract({column}, r'{PAYMENT_BEHAVIOUR_PATTERN}', {group}), '')"
        )
        for group in (1, 2)
    )
    return spending, payment_size


def parse_list_items(column: str) -> Column:
    """Split a list such as 'A, B, and C' into an array, trimming ASCII whitespace from each item."""
    items = rf"split(regexp_replace({column}, r',\s+and\s+', ', '), ', ', -1)"
    return F.expr(f"transform({items}, piece -> btrim(piece, ' \t\n\v\f\r'))")
