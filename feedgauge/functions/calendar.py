"""Helpers for UTC days, weeks and monitoring buckets.

All calculations use Unix time, so results are independent of the session and system time zones.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_DAY = date(1970, 1, 1)
BUCKET_SECONDS = 15 * 60
HOUR_SECONDS = 60 * 60
DAY_SECONDS = 24 * HOUR_SECONDS


def utc_day(timestamp: Column | str = "time") -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def utc_week(timestamp: Column | str = "time") -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(timestamp), "week")


def utc_day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def bucket_start(
    timestamp: Column | str = "time", seconds: int = BUCKET_SECONDS
) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * 1_000_000
    )


def format_time_of_day(timestamp: Column | str) -> Column:
    """Format the UTC time of day as 24-hour ``HH:MM``."""
    minute_of_day = F.floor(F.pmod(F.unix_seconds(timestamp), F.lit(DAY_SECONDS)) / 60)
    return F.format_string("%02d:%02d", F.floor(minute_of_day / 60), minute_of_day % 60)


def date_sequence(
    start_date: Column | str, end_date: Column | str, step: int = 1
) -> Column:
    """Return an array of dates ``step`` days apart over an inclusive range, or null if the range is reversed."""
    start = F.unix_date(start_date)
    stop = F.unix_date(end_date)
    epoch_days = F.when(start <= stop, F.sequence(start, stop, F.lit(step)))
    return F.transform(epoch_days, F.date_from_unix_date)


def is_in_dates(days: Iterable[date], day: str = "event_date") -> Column:
    """Check whether the value of a date column is in ``days``."""
    return F.unix_date(day).isin([(d - EPOCH_DAY).days for d in days])


def is_in_buckets(starts: Iterable[int], time_col: str = "time") -> Column:
    """Check whether a timestamp falls in any bucket beginning at one of ``starts`` (epoch seconds).

    Adjacent buckets are merged into range predicates on the raw column, so Parquet can skip row groups.
    """
    starts = set(starts)
    ends = {start + BUCKET_SECONDS for start in starts}
    ranges = zip(sorted(starts - ends), sorted(ends - starts))
    conditions = [
        f"{time_col} >= timestamp_seconds({start}) AND {time_col} < timestamp_seconds({end})"
        for start, end in ranges
    ]
    return F.expr(" OR ".join(conditions) or "false")


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def current_bucket_start(timestamp: datetime) -> datetime:
    """Return the start of the monitoring bucket that is still open at ``timestamp``."""
    epoch_seconds = as_utc(timestamp).timestamp()
    return datetime.fromtimestamp(
        epoch_seconds - epoch_seconds % BUCKET_SECONDS, timezone.utc
    )


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"period ends on {self.last}, before its start on {self.first}"
            )

    @classmethod
    def ending(cls, last: date, days: int = 1) -> Period:
        """Return the period of ``days`` days ending on ``last``, inclusive."""
        return cls(last - timedelta(days=days - 1), last)

    @classmethod
    def before(cls, day: date, days: int | None = None) -> Period:
        """Return the period of ``days`` days preceding ``day``, or all earlier dates if ``days`` is None."""
        last = day - timedelta(days=1)
        return cls(last=last) if days is None else cls.ending(last, days)

    @classmethod
    def parse(cls, text: str) -> Period:
        """Read ``2022-06-13..2022-06-19`` or a single date."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    @property
    def days(self) -> int:
        """The number of days in the period."""
        return (self.last - self.first).days + 1

    def with_lead(self, days: int) -> Period:
        """Return this period extended to start ``days`` days earlier."""
        return Period(
            date.fromordinal(max(self.first.toordinal() - days, 1)), self.last
        )

    def holds_time(self, time_col: str = "time") -> Column:
        """Return this period's range predicate on the raw timestamp column, so Parquet can skip row groups."""
        start = (self.first - EPOCH_DAY).days * DAY_SECONDS
        end = start + self.days * DAY_SECONDS
        return (F.col(time_col) >= F.timestamp_seconds(F.lit(start))) & (
            F.col(time_col) < F.timestamp_seconds(F.lit(end))
        )

    def holds_day(self, day: str = "event_date") -> Column:
        """Return this period's range predicate on a date column."""
        # Use epoch days: an unbounded period starts in year 1, which PySpark cannot pass as a date literal.
        first, last = (
            F.date_from_unix_date(F.lit((bound - EPOCH_DAY).days))
            for bound in (self.first, self.last)
        )
        return F.col(day).between(first, last)
