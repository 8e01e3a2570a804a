"""Monthly calendars and date windows for training and monitoring."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from dateutil.relativedelta import relativedelta
from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months(day: date, months: int) -> date:
    return day + relativedelta(months=months)


def month_starts(start_date: date, end_date: date) -> tuple[date, ...]:
    """Return the first day of each month, from the month of ``start_date`` through that of ``end_date``."""
    month_diff = (
        (end_date.year - start_date.year) * 12 + end_date.month - start_date.month
    )
    return tuple(
        add_months(start_date.replace(day=1), offset)
        for offset in range(month_diff + 1)
    )


def sql_date_list(dates: Iterable[date]) -> str:
    """Format the dates as comma-separated SQL literals."""
    return ", ".join(f"date'{day}'" for day in dates)


def date_filter(dates: Iterable[date], column: str = "snapshot_date") -> Column:
    """Build a filter on the given dates that supports predicate pushdown and partition pruning."""
    date_literals = sql_date_list(dates)
    return F.expr(f"{column} in ({date_literals})") if date_literals else F.lit(False)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @property
    def months(self) -> tuple[date, ...]:
        return month_starts(self.first, self.last)

    def holds(self, column: str = "snapshot_date") -> Column:
        return F.expr(f"{column} between date'{self.first}' and date'{self.last}'")


@dataclass(frozen=True)
class TrainingWindows:
    """A development window followed by an out-of-time (OOT) window that ends the day before the training date."""

    train_date: date = date(2024, 9, 1)
    development_months: int = 15
    oot_months: int = 5

    @property
    def oot(self) -> Period:
        return Period(
            add_months(self.train_date, -self.oot_months),
            self.train_date - timedelta(1),
        )

    @property
    def development(self) -> Period:
        oot_start = self.oot.first
        return Period(
            add_months(oot_start, -self.development_months), oot_start - timedelta(1)
        )

    @property
    def whole(self) -> Period:
        return Period(self.development.first, self.oot.last)

    @property
    def score_reference(self) -> Period:
        """The baseline period for score comparisons, ending on the first day of the last development month."""
        return Period(self.development.first, self.development.months[-1])

    def period_name(self, column: str = "snapshot_date") -> Column:
        """Label dates as 'development', 'oot' or 'live' (from the training date on); earlier dates get null."""
        return (
            F.when(self.development.holds(column), "development")
            .when(self.oot.holds(column), "oot")
            .when(F.col(column) > self.oot.last, "live")
        )


# Default calendars: the months to load from each monthly extract, and the months to score.
LEDGER_MONTHS = month_starts(date(2023, 1, 1), date(2025, 11, 1))
CLICKSTREAM_MONTHS = month_starts(date(2023, 1, 1), date(2024, 12, 1))
SCORING_MONTHS = month_starts(date(2023, 1, 1), date(2025, 1, 1))

WINDOWS = TrainingWindows()
SCORE_REFERENCE = WINDOWS.score_reference
