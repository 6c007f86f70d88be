"""Schemas of the staging table and the clean layer, and the rule defaults.

The staging table keeps every reading exactly as it was loaded; cleaning never
changes it.  The clean layer adds derived columns beside the raw ones, so the
reason for distrusting a value is always kept next to the value.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import types as T

MOISTURE_TYPE = T.DecimalType(5, 2)
TEMPERATURE_TYPE = T.DecimalType(5, 2)
VOLTAGE_TYPE = T.DecimalType(4, 2)

READING_COLUMNS = ["probe_id", "timestamp_utc", "raw_moisture_pct", "raw_temp_c", "battery_v"]
RAW_COLUMNS = ["ingestion_id", *READING_COLUMNS]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("ingestion_id", T.LongType(), False),
        T.StructField("probe_id", T.IntegerType(), False),
        T.StructField("timestamp_utc", T.TimestampType(), False),
        T.StructField("raw_moisture_pct", MOISTURE_TYPE, True),
        T.StructField("raw_temp_c", TEMPERATURE_TYPE, True),
        T.StructField("battery_v", VOLTAGE_TYPE, False),
    ]
)

# Columns that a reading must carry; a load with any of them missing is refused.
REQUIRED_COLUMNS = ["probe_id", "timestamp_utc", "battery_v"]

CLEAN_COLUMNS = [
    "probe_id",
    "timestamp_utc",
    "raw_moisture_pct",
    "clean_moisture_pct",
    "raw_temp_c",
    "battery_v",
    "battery_dropout_flag",
    "frozen_temp_flag",
]

QA_COUNT_COLUMNS = ["total_rows", "invalid_moisture_rows", "battery_dropout_rows", "frozen_temp_rows"]

# Name under which the clean layer is published for SQL users.
CLEAN_VIEW_NAME = "vw_clean_farm_telemetry"


@dataclass(frozen=True)
class Rules:
    """Thresholds of the three quality rules and of the fault planting helpers.

    Decimal thresholds are kept as ``Decimal`` so comparisons stay in decimal
    arithmetic instead of casting the column to double.
    """

    moisture_lo: Decimal = Decimal("0")
    moisture_hi: Decimal = Decimal("100")
    low_battery: Decimal = Decimal("2.80")
    min_run: int = 12
    dropout_voltage: Decimal = Decimal("2.42")
    flatline_value: Decimal = Decimal("12.50")


DEFAULT_RULES = Rules()
