"""Small hand-built readings tables for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from sensorqa.schema import RAW_SCHEMA

UTC = timezone.utc
START = datetime(2026, 6, 1, tzinfo=UTC)


def readings(spark, rows):
    """rows: (ingestion_id, probe_id, minutes after START, moisture, temp, voltage); numbers as text or None."""
    def dec(v):
        return None if v is None else Decimal(v)

    data = [(i, p, START + timedelta(minutes=m), dec(mo), dec(t), dec(v)) for i, p, m, mo, t, v in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def temps(spark, values, probe=1, step=10, start_id=1, times=None):
    """One probe's temperatures in order; ``times`` overrides the minute offsets."""
    rows = []
    for k, v in enumerate(values):
        m = times[k] if times is not None else k * step
        rows.append((start_id + k, probe, m, "20.00", v, "3.90"))
    return readings(spark, rows)


def golden(spark):
    """Three probes, 432 readings each every ten minutes, with one planted fault class per probe."""
    rows = []
    ident = 1
    for probe in (101, 102, 103):
        for i in range(432):
            moisture = Decimal("20.00") + Decimal("0.10") * (i % 100)
            temp = Decimal("13.00") + Decimal("0.10") * (i % 50)
            volt = Decimal("4.10") - Decimal("0.01") * (i // 9)
            if probe == 101 and 150 <= i <= 258:
                volt, moisture, temp = Decimal("2.42"), None, None
            if probe == 102 and i == 50:
                moisture = Decimal("999.00")
            if probe == 102 and i == 232:
                moisture = Decimal("-45.20")
            if probe == 103 and (200 <= i <= 272 or i == 185):
                temp = Decimal("12.50")
            rows.append((ident, probe, START + timedelta(minutes=10 * i), moisture, temp, volt))
            ident += 1
    return spark.createDataFrame(rows, RAW_SCHEMA)


def golden_base(spark):
    """The golden probes without any fault."""
    rows = []
    ident = 1
    for probe in (101, 102, 103):
        for i in range(432):
            rows.append((ident, probe, START + timedelta(minutes=10 * i),
                         Decimal("20.00") + Decimal("0.10") * (i % 100),
                         Decimal("13.00") + Decimal("0.10") * (i % 50),
                         Decimal("4.10") - Decimal("0.01") * (i // 9)))
            ident += 1
    return spark.createDataFrame(rows, RAW_SCHEMA)


def at(day: int, hour: int, minute: int) -> datetime:
    """A June 2026 instant as Spark returns it to Python: naive, in the session zone UTC."""
    return datetime(2026, 6, day, hour, minute)


NAIVE_START = START.replace(tzinfo=None)
