"""Epoch arithmetic. Nothing here depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first and last millisecond of years 1 to 9999.
EARLIEST_MS = -62_135_596_800_000
LATEST_MS = 253_402_300_799_999

EXCHANGE_ZONE = "America/New_York"

# As `weekday` counts, from 0 for Monday.
SATURDAY = 5

MILLIS_PER_UNIT = {"millis": 1, "seconds": SECOND_MS}


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_in_date_range(millis: Column | str) -> Column:
    """Whether epoch milliseconds lie in years 1 to 9999. Other values have no date."""
    return _to_column(millis).between(EARLIEST_MS, LATEST_MS)


def interval_number(value: Column | str, width: int) -> Column:
    """Floor division, exact and free of overflow for every 64-bit value."""
    value = _to_column(value)
    return F.call_function("div", value, F.lit(width)) - (value % width < 0).cast(
        "bigint"
    )


def interval_start(millis: Column | str, width_ms: int) -> Column:
    """Start, in epoch milliseconds, of the epoch-aligned interval that holds `millis`."""
    millis = _to_column(millis)
    return millis - F.pmod(millis, F.lit(width_ms))


def to_millis(ts: Column | str, unit: str) -> Column:
    """An epoch value in "millis" or "seconds" as milliseconds; null if they overflow."""
    return (
        _to_column(ts)
        if unit == "millis"
        else F.try_multiply(_to_column(ts), F.lit(MILLIS_PER_UNIT[unit]))
    )


def event_time(ts: Column | str, unit: str = "millis") -> Column:
    """The instant of an epoch value in "millis" or "seconds"; null outside the calendar."""
    millis = to_millis(ts, unit)
    return F.when(is_in_date_range(millis), F.timestamp_millis(millis))


def utc_date(millis: Column | str) -> Column:
    """The UTC date of epoch milliseconds; null outside the calendar."""
    return F.when(
        is_in_date_range(millis),
        F.date_from_unix_date(interval_number(millis, DAY_MS).cast("int")),
    )


def utc_date_of(instant: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return utc_date(F.unix_millis(instant))


def arrival_date(clock: str = "received_at") -> Column:
    """The column `arrival_date`: the UTC date on which a row arrived."""
    return utc_date_of(clock).alias("arrival_date")


def local_millis(millis: Column | str, zone: str) -> Column:
    """What a wall clock in `zone` shows at `millis`, as milliseconds since its own 1970."""
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(millis), zone))


def local_date(millis: Column | str, zone: str) -> Column:
    """The date in `zone` at epoch milliseconds."""
    return F.date_from_unix_date(
        interval_number(local_millis(millis, zone), DAY_MS).cast("int")
    )


def is_weekend(millis: Column | str, zone: str) -> Column:
    """Whether it is Saturday or Sunday in `zone` at epoch milliseconds."""
    return F.weekday(local_date(millis, zone)) >= SATURDAY


def local_hour(millis: Column | str, zone: str) -> Column:
    """The hour of the day, 0 to 23, in `zone` at epoch milliseconds."""
    return (F.pmod(local_millis(millis, zone), F.lit(DAY_MS)) / HOUR_MS).cast("int")


def is_within_clock_tolerance(
    ts: Column | str, clock: Column | str, tolerance_ms: int, unit: str = "millis"
) -> Column:
    """Whether `ts` lies within the tolerance of the timestamp `clock`, either side. Never null."""
    micros = F.try_multiply(_to_column(ts), F.lit(MILLIS_PER_UNIT[unit] * 1_000))
    now = F.unix_micros(clock)
    slack = tolerance_ms * 1_000
    return F.coalesce(micros.between(now - slack, now + slack), F.lit(False))
