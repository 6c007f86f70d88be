"""Running per-probe quality counts kept up to date from a stream.

The counts are a streaming aggregation whose state lives in the checkpoint,
so a restart continues without losing or double counting rows.  After every
micro-batch the complete table (one row per probe) is written as a new
version, keyed by batch id so that a replayed batch rewrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorqa.functions.rules import clean_range, is_dropout, is_invalid
from sensorqa.schema import DEFAULT_RULES, Rules
from sensorqa.streaming.sources import run_available


def running_counts(readings: DataFrame, cfg: Rules = DEFAULT_RULES) -> DataFrame:
    cleaned = clean_range("raw_moisture_pct", cfg.moisture_lo, cfg.moisture_hi)
    return readings.groupBy("probe_id").agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_if(is_invalid(F.col("raw_moisture_pct"), cleaned)).cast("long").alias("invalid_moisture_rows"),
        F.count_if(is_dropout("battery_v", ["raw_moisture_pct", "raw_temp_c"], cfg.low_battery))
        .cast("long").alias("battery_dropout_rows"),
    )


def run_counts(spark: SparkSession, stream: DataFrame, table_dir: str, checkpoint: str,
               cfg: Rules = DEFAULT_RULES) -> DataFrame:
    """Updates the counts table from everything available; returns its latest version."""

    def write_version(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(table_dir))

    writer = running_counts(stream, cfg).writeStream.outputMode("complete").foreachBatch(write_version)
    run_available(writer, checkpoint)
    return latest_counts(spark, table_dir)


def latest_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    versions = spark.read.parquet(table_dir)
    latest = versions.agg(F.max("batch_id").alias("batch_id"))
    return versions.join(latest, "batch_id").drop("batch_id").orderBy("probe_id")


# Reference SQL (DuckDB dialect): the counts the stream must end with.
RUNNING_COUNTS_SQL = """
SELECT probe_id, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE raw_moisture_pct < 0 OR raw_moisture_pct > 100) AS invalid_moisture_rows,
       COUNT(*) FILTER (WHERE battery_v < 2.80 AND raw_moisture_pct IS NULL AND raw_temp_c IS NULL)
           AS battery_dropout_rows
FROM telemetry GROUP BY probe_id ORDER BY probe_id
"""
