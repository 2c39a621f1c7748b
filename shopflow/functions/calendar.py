"""Calendar fields derived from a sale timestamp, in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``, for any session zone."""
    return F.to_utc_timestamp(ts, F.current_timezone()).cast("timestamp_ntz")


def sale_date(ts: Column) -> Column:
    return F.to_date(utc_wall_clock(ts))


def sale_month(ts: Column) -> Column:
    return F.month(utc_wall_clock(ts)).cast("int")


def sale_year(ts: Column) -> Column:
    return F.year(utc_wall_clock(ts)).cast("int")


def sale_time(ts: Column) -> Column:
    """Time of day as ``HH:MM:SS``, followed by ``.ffffff`` when the microseconds are not zero."""
    local = utc_wall_clock(ts)
    micros = F.unix_micros(ts) % 1_000_000
    return F.when(micros == 0, F.date_format(local, "HH:mm:ss")).otherwise(
        F.date_format(local, "HH:mm:ss.SSSSSS")
    )


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding ``ts``."""
    return F.window(ts, "1 hour").start


def calendar_columns(ts: Column) -> dict[str, Column]:
    """The four derived sale fields, keyed by their column names."""
    return {
        "date": sale_date(ts),
        "time": sale_time(ts),
        "month": sale_month(ts),
        "year": sale_year(ts),
    }
