"""Reporting dates and date ranges."""

import operator
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from forecourt.functions.logic import ColumnOrName, as_column

# The default reporting date for all jobs. It is fixed rather than "today" to keep reruns
# reproducible; scheduled runs pass their own ``as_of``.
DEFAULT_AS_OF = date(2026, 4, 12)


@dataclass(frozen=True)
class Period:
    """An inclusive date range. A bound of ``None`` leaves that side open-ended."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def quarter_before(cls, day: date) -> "Period":
        """Return the last calendar quarter that ended before ``day``."""
        end = date(day.year, day.month - (day.month - 1) % 3, 1) - timedelta(days=1)
        return cls(date(end.year, end.month - 2, 1), end)

    @classmethod
    def days_until(cls, end: date, n_days: int) -> "Period":
        """Return the period of ``n_days`` days ending on ``end``, inclusive."""
        return cls(end - timedelta(days=n_days - 1), end)

    def __contains__(self, day: date) -> bool:
        return (self.start or date.min) <= day <= (self.end or date.max)

    def month_starts(self) -> list[date]:
        """Return the first day of each month that the period overlaps. Requires both bounds."""
        first, last = (day.year * 12 + day.month - 1 for day in (self.start, self.end))
        return [
            date(month // 12, month % 12 + 1, 1) for month in range(first, last + 1)
        ]

    def covers(self, date_col: ColumnOrName) -> Column:
        """Check whether a date or timestamp is in the period. Nulls match only ``ALL_DATES``."""
        day = as_column(date_col).cast("date")
        in_period = lit(True)
        if self.start:
            in_period &= day >= self.start
        if self.end:
            in_period &= day <= self.end
        return in_period

    def covers_any(self, *date_cols: ColumnOrName) -> Column:
        """Check whether the period ``covers`` at least one of the date or timestamp columns."""
        return reduce(operator.or_, map(self.covers, date_cols))

    def mask(self, df: DataFrame, *date_cols: str) -> DataFrame:
        """Keep rows with any of ``date_cols`` in the period, and set dates outside it to null."""
        if self == ALL_DATES:
            return df
        in_period_df = df.filter(self.covers_any(*date_cols))
        return in_period_df.withColumns(
            {name: when(self.covers(name), col(name)) for name in date_cols}
        )


ALL_DATES = Period()
