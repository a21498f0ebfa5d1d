"""Arithmetic on timezone-naive timestamps, which represent UTC throughout the warehouse.

Spark's ``unix_micros``, ``timestampdiff`` and ``date_format`` first convert such timestamps to the session time
zone, which shifts them around daylight-saving transitions. The expressions here avoid that conversion.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
# Sentinel end of the validity window for a version that is still open.
END_OF_TIME = datetime(9999, 12, 31)

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(moment: datetime | None) -> Column:
    return F.lit(None if moment is None else moment.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact microseconds from ``start`` to ``end``; divide by ``SECOND``, ``HOUR`` or ``DAY`` to convert."""
    return F.call_function("div", end - start, F.expr("interval '0.000001' second"))


def epoch_micros(moment: Column) -> Column:
    return micros_between(time_literal(EPOCH), moment)


def is_in_days(day: Column, days: set[date | None]) -> Column:
    """Check whether ``day`` is in ``days``, where ``None`` matches a null date. The result is never null."""
    matches_date = day.isNotNull() & day.isin(sorted(days - {None}))
    return matches_date | day.isNull() if None in days else matches_date


@dataclass(frozen=True)
class Period:
    """The half-open time interval ``[start, end)``. A bound of ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"the period ends at {self.end}, before its start at {self.start}"
            )

    @classmethod
    def after(cls, moment: datetime | None) -> Period:
        """Return the period strictly after ``moment``."""
        return cls(None if moment is None else moment + timedelta(microseconds=1))

    @classmethod
    def days(cls, first_day: date, last_day: date | None = None) -> Period:
        """Return the whole days from ``first_day`` to ``last_day`` inclusive, defaulting to ``first_day`` only."""
        return cls(
            datetime.combine(first_day, time()),
            datetime.combine(last_day or first_day, time()) + timedelta(days=1),
        )

    def from_midnight(self) -> Period:
        """Truncate the start to midnight, for sources that only filter by date.

        A period created with ``after`` from a watermark starts on the watermark's date.
        """
        if self.start is None:
            return self
        lower_bound = self.start if self.end else self.start - timedelta(microseconds=1)
        return Period(datetime.combine(lower_bound.date(), time()), self.end)

    def holds(self, moment: Column) -> Column:
        """Return a range predicate that supports pushdown. Nulls pass only if the period is fully unbounded."""
        predicate = F.lit(True)
        if self.start:
            predicate &= moment >= time_literal(self.start)
        if self.end:
            predicate &= moment < time_literal(self.end)
        return predicate
