"""Row-wise quality rules on a stream of readings, appended to a file sink.

Each output row depends on its input row alone, so batch boundaries and late
rows change nothing, and the file sink with its checkpoint writes every row
exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorqa.functions.rules import clean_range, is_dropout, is_invalid
from sensorqa.schema import DEFAULT_RULES, MOISTURE_TYPE, Rules
from sensorqa.streaming.sources import run_available


def rule_flags(readings: DataFrame, cfg: Rules = DEFAULT_RULES) -> DataFrame:
    """Identifying columns, cleaned moisture and both row-wise flags."""
    cleaned = clean_range("raw_moisture_pct", cfg.moisture_lo, cfg.moisture_hi).cast(MOISTURE_TYPE)
    return readings.select(
        "ingestion_id", "probe_id", "timestamp_utc",
        cleaned.alias("clean_moisture_pct"),
        is_invalid(F.col("raw_moisture_pct"), cleaned).alias("invalid_moisture_flag"),
        is_dropout("battery_v", ["raw_moisture_pct", "raw_temp_c"], cfg.low_battery).alias("battery_dropout_flag"),
    )


def run_rule_flags(spark: SparkSession, stream: DataFrame, sink_dir: str, checkpoint: str,
                   cfg: Rules = DEFAULT_RULES) -> DataFrame:
    """Appends flagged rows of everything available to ``sink_dir``; returns the sink's rows."""
    writer = rule_flags(stream, cfg).writeStream.format("parquet").option("path", sink_dir).outputMode("append")
    run_available(writer, checkpoint)
    return spark.read.parquet(sink_dir)


# Reference SQL (DuckDB dialect): the flags the stream must end with, row by row.
RULE_FLAGS_SQL = """
SELECT ingestion_id, probe_id, timestamp_utc,
       CASE WHEN raw_moisture_pct BETWEEN 0 AND 100 THEN raw_moisture_pct END AS clean_moisture_pct,
       COALESCE(raw_moisture_pct IS NOT NULL AND NOT (raw_moisture_pct BETWEEN 0 AND 100), FALSE)
           AS invalid_moisture_flag,
       COALESCE(battery_v < 2.80 AND raw_moisture_pct IS NULL AND raw_temp_c IS NULL, FALSE) AS battery_dropout_flag
FROM telemetry
"""
