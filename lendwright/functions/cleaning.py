"""Data cleaning expressions for invalid and missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwright.functions.literals import double_literal, text_literal

FLOAT32_MAX = 3.4028234663852886e38


def null_if_out_of_range(
    column: str, lower: float = -FLOAT32_MAX, upper: float = FLOAT32_MAX
) -> Column:
    """Set values outside ``[lower, upper]`` to null. The default bounds reject overflowed floats."""
    in_range = (
        f"{column} >= {double_literal(lower)} and {column} <= {double_literal(upper)}"
    )
    return F.expr(f"if({in_range}, {column}, null)")


def null_if_no_match(column: str, pattern: str) -> Column:
    """Set strings that do not fully match the pattern to null."""
    return F.expr(rf"if({column} rlike r'\A(?:{pattern})\z', {column}, null)")


def null_if_placeholder(column: str, placeholder: str) -> Column:
    return F.expr(f"nullif({column}, {text_literal(placeholder)})")


def fill_unknown(column: str) -> Column:
    """Fill nulls with 'Unknown' so that models can treat missing values as a regular category."""
    return F.expr(f"coalesce({column}, 'Unknown')")
