"""Ingest day helpers: ``yyyyMMdd`` strings in the lake's time zone, regardless of the session's."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklake.schemas import DAY

LAKE_TIMEZONE = "America/Sao_Paulo"
DAY_FORMAT = "yyyyMMdd"
SECONDS_PER_DAY = 86_400


def run_day(run_time: datetime, tz: str = LAKE_TIMEZONE) -> str:
    """Return the ingest day assigned to documents by a run at ``run_time``."""
    if run_time.tzinfo is None:
        raise ValueError(f"the run time {run_time} needs a time zone")
    return run_time.astimezone(ZoneInfo(tz)).strftime("%Y%m%d")


def day_of(timestamp: Column | str, tz: str = LAKE_TIMEZONE) -> Column:
    """Convert a timestamp to its ``yyyyMMdd`` day in ``tz``."""
    wall_clock_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, tz))
    return from_epoch_day(F.floor(wall_clock_seconds / SECONDS_PER_DAY).cast("int"))


def day_start(day: Column | str = DAY, tz: str = LAKE_TIMEZONE) -> Column:
    """Return the timestamp at which a day starts in ``tz``."""
    midnight = F.timestamp_seconds(to_epoch_day(day).cast("bigint") * SECONDS_PER_DAY)
    return F.to_utc_timestamp(midnight, tz)


def to_epoch_day(day: Column | str = DAY) -> Column:
    """Convert a ``yyyyMMdd`` day to days since 1970-01-01, for date arithmetic."""
    return F.unix_date(F.to_date(day, DAY_FORMAT))


def from_epoch_day(epoch_day: Column | str) -> Column:
    """Convert days since 1970-01-01 to a ``yyyyMMdd`` day; the inverse of ``to_epoch_day``."""
    return F.date_format(F.date_from_unix_date(epoch_day), DAY_FORMAT)


def day_to_int(day: str = DAY) -> Column:
    """Cast a ``yyyyMMdd`` day to an integer, preserving sort order.

    Spark uses hash aggregation for integers, but sorts all rows to take the maximum of a string.
    """
    return F.expr(f"CAST({day} AS INT)")


def day_from_int(day_int: Column) -> Column:
    """Convert an integer to a ``yyyyMMdd`` day; the inverse of ``day_to_int``."""
    return F.lpad(day_int.cast("string"), len(DAY_FORMAT), "0")


def earliest_day() -> Column:
    """Return an aggregate expression for the earliest ingest day."""
    return day_from_int(F.min(day_to_int()))


def latest_day() -> Column:
    """Return an aggregate expression for the latest ingest day."""
    return day_from_int(F.max(day_to_int()))


def collect_ingest_days(df: DataFrame) -> list[str]:
    """Collect the sorted distinct ingest days in ``df``. The result is small: one value per day."""
    return sorted(day for (day,) in df.select(DAY).distinct().collect())
