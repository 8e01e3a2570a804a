"""Upper outlier fences (Tukey's IQR rule) for customer financial counts inflated by data entry errors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.functions.literals import double_literal
from lendwright.operators.columns import melt
from lendwright.operators.quantiles import SKETCH_ACCURACY, discrete_quantiles
from lendwright.periods import sql_date_list

OUTLIER_COUNT_COLUMNS = (
    "num_bank_accounts",
    "num_credit_card",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "num_credit_inquiries",
)
HISTOGRAM_LIMIT = 1000


@dataclass(frozen=True)
class Fence:
    """A column's first and third quartiles; both are None if it has no values."""

    q1: int | None = None
    q3: int | None = None

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + 1.5 * (self.q3 - self.q1)


Fences = Mapping[str, Fence]


def compute_exact_fences(parsed_df: DataFrame) -> Fences:
    """Compute fences from the exact quartiles of each count column's non-negative values.

    A single-pass bounded histogram resolves quartiles below ``HISTOGRAM_LIMIT``, since capping
    larger values does not change them. Otherwise, fall back to iterative range refinement.
    """
    values_df = _unpivot_counts(parsed_df)
    quartiles_sql = ", ".join(
        f"int(percentile_disc({probability}) within group (order by least(value, {HISTOGRAM_LIMIT})))"
        for probability in (0.25, 0.75)
    )
    fences = _quartiles_to_fences(
        values_df.groupBy("feature").agg(F.expr(f"array({quartiles_sql}) as quantiles"))
    )
    if any(fence.q3 == HISTOGRAM_LIMIT for fence in fences.values()):
        return _quartiles_to_fences(
            discrete_quantiles(values_df, ["feature"], [1, 3], 4)
        )
    return fences


def compute_fences_as_of(
    parsed_df: DataFrame, as_of_dates: Sequence[date]
) -> dict[date, Fences]:
    """Compute exact fences for each as-of date, using only rows dated on or before it."""
    values_df = melt(parsed_df, ["snapshot_date"], OUTLIER_COUNT_COLUMNS, "int").filter(
        "value >= 0"
    )
    as_of_df = values_df.selectExpr(
        "*", f"explode(array({sql_date_list(as_of_dates)})) as as_of"
    ).filter("snapshot_date <= as_of")
    quartile_rows = discrete_quantiles(
        as_of_df, ["as_of", "feature"], [1, 3], 4
    ).collect()
    fences = {(row.as_of, row.feature): Fence(*row.quantiles) for row in quartile_rows}
    return {
        as_of: {
            name: fences.get((as_of, name), Fence()) for name in OUTLIER_COUNT_COLUMNS
        }
        for as_of in as_of_dates
    }


def compute_approx_fences(parsed_df: DataFrame) -> Fences:
    """Compute fences in a single pass from approximate quartiles with at most 0.01% rank error."""
    quartiles_expr = F.expr(
        f"approx_percentile(value, array(0.25D, 0.75D), {SKETCH_ACCURACY}) as quantiles"
    )
    return _quartiles_to_fences(
        _unpivot_counts(parsed_df).groupBy("feature").agg(quartiles_expr)
    )


def build_fence_report(parsed_df: DataFrame, fences: Fences) -> DataFrame:
    """Return one row per count column with its quartiles, upper fence and outlier count."""
    report_exprs = (f"""struct(
            '{name}' as column_name,
            count_if({name} >= 0) as value_count,
            int({double_literal(fence.q1)}) as q1,
            int({double_literal(fence.q3)}) as q3,
            {double_literal(fence.upper)} as upper_fence,
            count_if({name} > {double_literal(fence.upper)}) as outliers
        )""" for name, fence in fences.items())
    return parsed_df.selectExpr(f"array({', '.join(report_exprs)}) as reports").select(
        F.inline("reports")
    )


def _unpivot_counts(parsed_df: DataFrame) -> DataFrame:
    return melt(parsed_df, [], OUTLIER_COUNT_COLUMNS, "int").filter("value >= 0")


def _quartiles_to_fences(quartiles_df: DataFrame) -> Fences:
    fences = {row.feature: Fence(*row.quantiles) for row in quartiles_df.collect()}
    return {name: fences.get(name, Fence()) for name in OUTLIER_COUNT_COLUMNS}
