"""Date and ``timestamp_ntz`` helpers, all independent of the session time zone."""

import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_SECOND = timedelta(seconds=1)
ONE_DAY = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. A date is treated as the start of that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def date_array(days: Iterable[date]) -> Column:
    """Build a date array literal in a single call, regardless of the number of dates."""
    return F.expr(f"CAST(array({_format_date_literals(days)}) AS array<date>)")


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """Return whether a date column is in ``days``, in a form that supports predicate pushdown."""
    literals = _format_date_literals(days)
    return F.expr(f"{column} IN ({literals})") if literals else F.lit(False)


def get_days_around(
    anchor_days: Iterable[date | None], lookback: timedelta, lookahead: timedelta
) -> list[date]:
    """Return the days that overlap any anchor day extended by ``lookback`` and ``lookahead``, oldest first."""
    offsets = range(-lookback // ONE_DAY, math.ceil(lookahead / ONE_DAY) + 1)
    ordinals = {
        anchor.toordinal() + offset
        for anchor in anchor_days
        if anchor
        for offset in offsets
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(ordinals)
        if 1 <= ordinal <= date.max.toordinal()
    ]


def filter_days_near(
    days: Iterable[date | None],
    anchor_days: Iterable[date | None],
    lookback: timedelta,
    lookahead: timedelta,
) -> list:
    """Return the sorted intersection of ``days`` with :func:`get_days_around` for ``anchor_days``."""
    return sorted(
        set(days).intersection(get_days_around(anchor_days, lookback, lookahead))
    )


def day_of(timestamp: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(timestamp).cast("date")


def midnight(day: Column | str) -> Column:
    """Return the start-of-day timestamp for a date."""
    return (F.col(day) if isinstance(day, str) else day).cast("timestamp_ntz")


def is_within_interval(start: Column, end: Column, duration: timedelta) -> Column:
    """Return whether ``end`` is at most ``duration`` after ``start``."""
    return end <= start + interval_literal(duration)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference in seconds, as a decimal with scale 6."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, for window frames that need numeric ordering."""
    return (
        seconds_between(timestamp_literal(date(1970, 1, 1)), timestamp) * 1_000_000
    ).cast("long")


def period_number(
    timestamp: Column, duration: timedelta, lookahead: timedelta = timedelta(0)
) -> Column:
    """Return the index of the timestamp's tumbling window, using windows of at least ``duration``.

    With ``lookahead``, return the last window that ``timestamp + lookahead`` can fall in.
    """
    epoch_seconds = (timestamp - timestamp_literal(date(1970, 1, 1))).cast("long")
    return F.floor(
        (epoch_seconds + math.ceil(lookahead / ONE_SECOND))
        / max(1, math.ceil(duration / ONE_SECOND))
    )


def bucket_start(timestamp: Column, minutes: int) -> Column:
    """Truncate a timestamp to the start of its bucket. Buckets are ``minutes`` long and restart at midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    return midnight(timestamp.cast("date")) + F.make_dt_interval(
        mins=minute_of_day - minute_of_day % minutes
    )


def parse_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd``, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``, returning null for other formats and invalid timestamps."""
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def _format_date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day.isoformat()}'" for day in days)
