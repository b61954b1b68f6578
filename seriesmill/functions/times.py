"""Calendar arithmetic on wall-clock timestamps (``timestamp_ntz``), independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE, HOUR, DAY = 60, 3600, 86400
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_UNIT_SECONDS = {
    "s": 1,
    "second": 1,
    "min": MINUTE,
    "minute": MINUTE,
    "h": HOUR,
    "hour": HOUR,
    "d": DAY,
    "day": DAY,
}
_EPOCH_WEEKDAY = WEEKDAYS.index("Thursday")


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal that supports Parquet predicate pushdown."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_seconds(ts: Column | str) -> Column:
    """Convert a timestamp to whole wall-clock seconds since 1970-01-01."""
    return F.unix_timestamp(ts)


def from_seconds(seconds: Column) -> Column:
    """Convert seconds since 1970-01-01 to ``timestamp_ntz``; the inverse of :func:`to_seconds`."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + seconds.cast(
        "interval second"
    )


def index_to_epoch(index: Column, origin: int, step: int = HOUR) -> Column:
    """Convert a step index to Unix seconds."""
    return F.try_add(F.try_multiply(index, F.lit(step)), F.lit(origin))


def parse_bar_timestamp(date_str: Column, time_str: Column) -> Column:
    """Parse ``yyyyMMdd`` and ``HHmmss`` strings into a timestamp; return null if either is invalid."""
    pattern = r"\A(?!0000)(\d{4})(\d\d)(\d\d) ([01]\d|2[0-3])([0-5]\d)([0-5]\d)\z"
    return F.regexp_replace(
        F.concat(date_str, F.lit(" "), time_str), pattern, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")


def weekday_number(ts: Column | str) -> Column:
    """Return the day of the week, with Monday as 0."""
    return F.pmod(F.floor(to_seconds(ts) / DAY) + _EPOCH_WEEKDAY, 7).cast("int")


def weekday_name(ts: Column | str) -> Column:
    """Return the full English weekday name."""
    return F.get(F.lit(list(WEEKDAYS)), weekday_number(ts))


def second_of_day(ts: Column | str) -> Column:
    """Return the number of seconds since midnight."""
    return F.pmod(to_seconds(ts), DAY)


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    return F.substring(from_seconds(seconds).cast("string"), 12, 8)


def calendar_parts(ts: str) -> dict[str, Column]:
    """Extract the date, weekday name and time of day."""
    return {
        "day": F.to_date(ts),
        "weekday": weekday_name(ts),
        "time_of_day": format_time_of_day(second_of_day(ts)),
    }


def time_covariates(ts: str) -> dict[str, Column]:
    """Return the seven calendar features in the order the forecasting model expects."""
    day = F.to_date(ts)
    return {
        "minute": F.minute(ts),
        "hour": F.hour(ts),
        "weekday": F.weekday(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_year": F.dayofyear(day),
        "month": F.month(day),
        "iso_week": F.weekofyear(day),
    }


def week_features(ts: str) -> dict[str, Column]:
    """Return the weekday name, a Tuesday/Thursday/Saturday flag, and the seven-day bucket of the month (1 to 5)."""
    return {
        "weekday": weekday_name(ts),
        "even_day": weekday_number(ts) % 2 == 1,
        "week": F.ceil(F.dayofmonth(F.to_date(ts)) / 7),
    }


@dataclass(frozen=True)
class Frequency:
    """A resampling period: a calendar week, a calendar month, or a duration that evenly divides a day.

    ``seconds`` is the largest fixed bucket size that never crosses a period boundary.
    """

    name: str
    seconds: int

    @classmethod
    def parse(cls, name: str) -> Frequency:
        """Parse a frequency string such as ``15min``, ``hour``, ``4h``, ``day``, ``week`` or ``month``."""
        if name in ("week", "month"):
            return cls(name, DAY)
        match = re.fullmatch(r"([1-9]\d*)? ?([a-z]+)", name)
        seconds = int(match[1] or 1) * _UNIT_SECONDS.get(match[2], 0) if match else 0
        if not seconds or DAY % seconds:
            raise ValueError(
                f"Unsupported frequency {name!r}: use 'week', 'month' or a duration that divides a day."
            )
        return cls(name, seconds)

    @property
    def is_fixed(self) -> bool:
        """Whether all periods have the same length and are labelled by their start time."""
        return self.name not in ("week", "month")

    def label(self, ts: Column | str) -> Column:
        """Return the period label for ``ts``: the period start, or midnight on the last day for weeks and months."""
        if self.name == "week":
            return F.date_add(F.to_date(ts), 6 - weekday_number(ts)).cast(
                "timestamp_ntz"
            )
        if self.name == "month":
            return F.last_day(F.to_date(ts)).cast("timestamp_ntz")
        seconds = to_seconds(ts)
        return from_seconds(seconds - F.pmod(seconds, self.seconds))
