"""Strict conversion of text fields to the staging types.

Spark's casts are lenient (a bare year is a timestamp, ``1e3`` a decimal,
``"1,5"`` may read as 15), so each field's shape is checked with a pattern
first and only then cast with ``try_cast``.  A present field that fails is a
violation; a load with any violation, or a missing probe, time or voltage,
is refused whole.

* integers: optional sign and digits, within int range;
* numbers: optional sign, digits, optional point and digits; rounded half
  away from zero to hundredths (decided by the third decimal digit alone,
  so the rounding is exact for any number of digits), then within the
  column's precision;
* times: ``yyyy-mm-dd``, a space or ``T``, ``hh:mm`` with optional ``:ss``
  and up to six fraction digits, then an optional ``+hh``, ``-hh`` or
  ``+hh:mm`` offset; no offset means UTC; the date must exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorqa.schema import MOISTURE_TYPE, REQUIRED_COLUMNS, TEMPERATURE_TYPE, VOLTAGE_TYPE

INT_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"
NUMBER_PATTERN = r"^\s*([+-]?)([0-9]+)(?:\.([0-9]+))?\s*$"
TIME_PATTERN = (r"^\s*([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2})"
                r"(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(?:([+-])([0-9]{2})(?::([0-9]{2}))?)?\s*$")

NUMERIC_TYPES = {"raw_moisture_pct": MOISTURE_TYPE, "raw_temp_c": TEMPERATURE_TYPE, "battery_v": VOLTAGE_TYPE}
FIELD_ORDER = ["probe_id", "timestamp_utc", "raw_moisture_pct", "raw_temp_c", "battery_v"]


def parse_int(text: Column) -> Column:
    """The integer, or NULL when the text is not an in-range integer."""
    digits = F.regexp_extract(text, INT_PATTERN, 1)
    return F.when(text.rlike(INT_PATTERN), digits.try_cast("int"))


def parse_decimal(text: Column, dtype) -> Column:
    """The number rounded half away from zero to two places, NULL if malformed or too large."""
    sign = F.regexp_extract(text, NUMBER_PATTERN, 1)
    whole = F.regexp_replace(F.regexp_extract(text, NUMBER_PATTERN, 2), r"^0+(?=[0-9])", "")
    frac3 = F.rpad(F.regexp_extract(text, NUMBER_PATTERN, 3), 3, "0")
    exact3 = F.concat(sign, whole, F.lit("."), frac3).try_cast("decimal(38,3)")
    rounded = F.round(exact3, 2).try_cast(dtype)
    return F.when(text.rlike(NUMBER_PATTERN), rounded)


def parse_timestamp(text: Column) -> Column:
    """The instant, or NULL when the text is not a valid time of the accepted shapes."""
    def g(i: int) -> Column:
        return F.regexp_extract(text, TIME_PATTERN, i)

    seconds = F.when(g(6) == "", F.lit("00")).otherwise(g(6))
    fraction = F.rpad(g(7), 6, "0")
    offset = F.when(g(8) == "", F.lit("+00:00")).otherwise(
        F.concat(g(8), g(9), F.lit(":"), F.when(g(10) == "", F.lit("00")).otherwise(g(10))))
    iso = F.concat(g(1), F.lit("-"), g(2), F.lit("-"), g(3), F.lit("T"), g(4), F.lit(":"), g(5), F.lit(":"),
                   seconds, F.lit("."), fraction, offset)
    return F.when(text.rlike(TIME_PATTERN), iso.try_cast("timestamp"))


def typed_fields(fields: DataFrame) -> DataFrame:
    """Adds ``<field>_value`` (typed) and ``<field>_ok`` (present text converts) for all five fields."""
    if "probe_id_ok" in fields.columns:
        return fields
    out = fields
    out = out.withColumn("probe_id_value", parse_int(F.col("probe_id")))
    out = out.withColumn("timestamp_utc_value", parse_timestamp(F.col("timestamp_utc")))
    for c, dtype in NUMERIC_TYPES.items():
        out = out.withColumn(f"{c}_value", parse_decimal(F.col(c), dtype))
    for c in FIELD_ORDER:
        out = out.withColumn(f"{c}_ok", F.col(c).isNull() | F.col(f"{c}_value").isNotNull())
    return out


def conform_violations(fields: DataFrame) -> DataFrame:
    """One row per malformed line (``field = 'line'``) or per present field that does not convert."""
    typed = typed_fields(fields)
    wrong_shape = typed.where(F.col("field_count") != 5).select(
        "file_name", "line_no", F.lit("line").alias("field"), F.lit(None).cast("string").alias("value"))
    bad = F.array(*[F.when(~F.col(f"{c}_ok"), F.struct(F.lit(c).alias("field"), F.col(c).alias("value")))
                    for c in FIELD_ORDER])
    bad_fields = (
        typed.where(F.col("field_count") == 5)
        .select("file_name", "line_no", F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("v"))
        .select("file_name", "line_no", "v.field", "v.value")
    )
    return wrong_shape.unionByName(bad_fields)


def required_check(fields: DataFrame, required: tuple[str, ...] = tuple(REQUIRED_COLUMNS)) -> DataFrame:
    """Well-formed lines missing a probe, a time or a voltage."""
    names = {"probe_id": "missing_probe", "timestamp_utc": "missing_time", "battery_v": "missing_voltage"}
    missing = [F.col(c).isNull().alias(names.get(c, f"missing_{c}")) for c in required]
    any_missing = F.lit(False)
    for c in required:
        any_missing = any_missing | F.col(c).isNull()
    rows = fields.where(F.col("field_count") == 5) if "field_count" in fields.columns else fields
    return rows.where(any_missing).select("file_name", "line_no", *missing)


def conform_types(fields: DataFrame) -> DataFrame:
    """Well-formed data lines converted to the staging types."""
    typed = typed_fields(fields)
    ok = F.col("field_count") == 5
    for c in FIELD_ORDER:
        ok = ok & F.col(f"{c}_ok")
    for c in REQUIRED_COLUMNS:
        ok = ok & F.col(c).isNotNull()
    return typed.where(ok).select("file_name", "line_no", *[F.col(f"{c}_value").alias(c) for c in FIELD_ORDER])


def line_problems(fields: DataFrame) -> DataFrame:
    """``file_name, line_no`` of every data line with a violation or a missing required field."""
    typed = typed_fields(fields)
    good = F.col("field_count") == 5
    for c in FIELD_ORDER:
        good = good & F.col(f"{c}_ok")
    for c in REQUIRED_COLUMNS:
        good = good & F.col(c).isNotNull()
    return typed.where(~good).select("file_name", "line_no")
