"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TELEMETRY = "telemetry"
LANDING_CSV = "landing_csv"
DROPOUT_WINDOWS = "dropout_windows"
SPIKE_POINTS = "spike_points"
FLATLINE_WINDOWS = "flatline_windows"
CHART_PANELS = "chart_panels"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of the folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))
