"""Helpers for timestamp columns of either Spark timestamp type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_MICROS = 86_400_000_000


def epoch_micros(df: DataFrame, column: str) -> Column:
    """Microseconds since the epoch, exact for TIMESTAMP and TIMESTAMP_NTZ.

    A TIMESTAMP_NTZ value is read as wall-clock time in UTC, so the result is
    independent of the session time zone and strictly monotonic in the value.
    """
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")
    return F.unix_micros(F.col(column))


def utc_day(df: DataFrame, column: str) -> Column:
    """Calendar day of the instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(df, column) / F.lit(DAY_MICROS)).cast("int"))
