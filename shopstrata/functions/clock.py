"""Date and time arithmetic on TIMESTAMP_NTZ values.

`timestampdiff`, `date_trunc` and `unix_micros` convert these values through the session time zone,
which distorts results around daylight saving time (DST) transitions. These expressions avoid that.
"""

from __future__ import annotations

from datetime import datetime
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    date_add,
    expr,
    lit,
    make_dt_interval,
    trunc,
    when,
)

from shopstrata.functions.sql import timestamp_ntz_literal

SHOP_TIMEZONE = "America/Sao_Paulo"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def shop_now() -> datetime:
    """Return the shop's current local time as a naive datetime, for use as a transaction timestamp."""
    return datetime.now(ZoneInfo(SHOP_TIMEZONE)).replace(tzinfo=None)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def literal(value: Any) -> Column:
    """Like `lit`, but convert a datetime to TIMESTAMP_NTZ to preserve its wall-clock time."""
    return (
        expr(timestamp_ntz_literal(value))
        if isinstance(value, datetime)
        else lit(value)
    )


def days(count: int) -> Column:
    return expr(f"INTERVAL '{count}' DAY")


def hours(count: int) -> Column:
    return expr(f"INTERVAL '{count}' HOUR")


def microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return call_function("div", _to_column(end) - _to_column(start), microsecond())


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    return call_function("div", _to_column(end) - _to_column(start), days(1))


def hours_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_HOUR


def days_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_DAY


def day_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    return trunc(day_of(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    return day_of(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(timestamp)
    )


def next_daily_run(timestamp: Column | str, hour: int) -> Column:
    """Return the date of the first run at or after `timestamp` for a job scheduled daily at `hour`."""
    return date_add(day_of(_to_column(timestamp) - hours(hour) - microsecond()), 1)


def to_utc(local_ts: Column | str, timezone: str) -> Column:
    """Convert a local timestamp to UTC. Times in a DST gap or overlap use the offset before the transition."""
    return convert_timezone(lit(timezone), lit("UTC"), local_ts)


def classify_dst_transition(
    local_ts: Column | str, utc_ts: Column | str, timezone: str
) -> Column:
    """Return 'skipped' if `local_ts` falls in a DST gap in `timezone`, 'repeated' if in an overlap, else null.

    `utc_ts` must be `to_utc(local_ts, timezone)`. Only timestamps whose offset differs a day later are checked.
    """
    local_ts, utc_ts = _to_column(local_ts), _to_column(utc_ts)
    utc_with_next_day_offset = to_utc(local_ts + days(1), timezone) - days(1)

    def matches_local_time(candidate_utc: Column) -> Column:
        return convert_timezone(lit("UTC"), lit(timezone), candidate_utc) == local_ts

    kind = when(~matches_local_time(utc_ts), "skipped").when(
        matches_local_time(utc_with_next_day_offset), "repeated"
    )
    return when(utc_with_next_day_offset != utc_ts, kind)
