"""Row-wise quality rules as native column expressions.

Each rule depends on its own row only, so it runs inside whole-stage codegen
with no shuffle, in batch and in streaming alike.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorqa.schema import DEFAULT_RULES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_range(value: str | Column, lo: Decimal = DEFAULT_RULES.moisture_lo,
                hi: Decimal = DEFAULT_RULES.moisture_hi) -> Column:
    """The value when lo <= value <= hi, else NULL (NULL stays NULL).

    Bounds are inclusive and values are never clamped.
    """
    v = _col(value)
    return F.when(v.between(F.lit(lo), F.lit(hi)), v)


def is_invalid(raw: str | Column, clean: str | Column) -> Column:
    """True when a measured value was removed by cleaning; never NULL."""
    return _col(raw).isNotNull() & _col(clean).isNull()


def is_dropout(battery: str | Column, channels: list[str | Column],
               below: Decimal = DEFAULT_RULES.low_battery) -> Column:
    """True when the voltage is strictly below ``below`` and every channel is NULL.

    Reads the raw channels: a value that cleaning removes still counts as
    present.  Never NULL.
    """
    all_missing = reduce(lambda a, b: a & b, [_col(c).isNull() for c in channels])
    return F.coalesce((_col(battery) < F.lit(below)) & all_missing, F.lit(False))


def with_clean_moisture(df: DataFrame, raw: str = "raw_moisture_pct", out: str = "clean_moisture_pct",
                        lo: Decimal = DEFAULT_RULES.moisture_lo,
                        hi: Decimal = DEFAULT_RULES.moisture_hi) -> DataFrame:
    """Adds the cleaned moisture copy beside the raw value."""
    return df.withColumn(out, clean_range(raw, lo, hi).cast(df.schema[raw].dataType))


def with_dropout_flag(df: DataFrame, battery: str = "battery_v",
                      channels: tuple[str, ...] = ("raw_moisture_pct", "raw_temp_c"),
                      below: Decimal = DEFAULT_RULES.low_battery,
                      out: str = "battery_dropout_flag") -> DataFrame:
    """Adds the battery dropout flag."""
    return df.withColumn(out, is_dropout(battery, list(channels), below))


def with_invalid_flag(df: DataFrame, raw: str = "raw_moisture_pct", clean: str = "clean_moisture_pct",
                      out: str = "invalid_moisture_flag") -> DataFrame:
    """Adds the flag that tells removed moisture apart from never-measured moisture."""
    return df.withColumn(out, is_invalid(raw, clean))
