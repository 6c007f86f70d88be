"""CSV export of readings and reports, and reading exports back without loss.

Readings are written with a header, times in UTC with microseconds and an
explicit offset, decimals with two places and NULL as an empty field, so the
export reads back through the same strict path as uploaded files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorqa.schema import RAW_COLUMNS
from sensorqa.sources import conform, landing

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Writes a frame as CSV part files with a header line each; NULL becomes an empty field."""
    (df.write.mode(mode).option("header", True).option("timestampFormat", TIME_FORMAT).option("timeZone", "UTC")
     .option("nullValue", "").option("emptyValue", "").csv(path))


def write_readings_csv(raw: DataFrame, path: str) -> None:
    """Exports staging rows: ingestion_id then the five reading columns."""
    write_csv(raw.select(*RAW_COLUMNS), path)


def parse_bigint(text):
    digits = F.regexp_extract(text, conform.INT_PATTERN, 1)
    return F.when(text.rlike(conform.INT_PATTERN), digits.try_cast("long"))


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an export back by position under the upload rules, ingestion_id first."""
    fields = landing.split_fields(landing.read_lines(spark, path), RAW_COLUMNS)
    typed = conform.typed_fields(fields)
    return typed.select(parse_bigint(F.col("ingestion_id")).alias("ingestion_id"),
                        *[F.col(f"{c}_value").alias(c) for c in RAW_COLUMNS[1:]])


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads a CSV report written by :func:`write_csv` with its known column types."""
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)


# Reference SQL (DuckDB dialect): a lossless round trip returns the staging table itself.
READINGS_ROUNDTRIP_SQL = """
SELECT ingestion_id, probe_id, timestamp_utc, raw_moisture_pct, raw_temp_c, battery_v FROM telemetry
"""
