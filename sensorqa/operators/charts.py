"""Chart-ready series: long rows of chosen probe and channel pairs with guide lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorqa.operators.joins import broadcast_if_small
from sensorqa.schema import MOISTURE_TYPE

# Largest number of charted probes turned into a literal filter on the readings scan.
MAX_PUSHED_PROBES = 1000

# Reading columns a chart panel may name.
CHART_CHANNELS = ("battery_v", "raw_moisture_pct", "raw_temp_c")


def anomaly_series(readings: DataFrame, panels: DataFrame) -> DataFrame:
    """One row per reading of every panel's probe: probe, time, channel, value, guides.

    Panel channel names are matched after trimming white space and ignoring
    case; panels naming no reading column give no rows.  The value is picked
    with a CASE expression after the join, so only the charted probes' rows
    are touched and no full unpivot of the table is built.
    """
    name = F.lower(F.regexp_replace(F.col("channel"), r"^\s+|\s+$", ""))
    wanted = panels.select(
        F.col("probe_id").alias("_pp"), name.alias("channel"),
        F.col("lower").cast(MOISTURE_TYPE).alias("lower"), F.col("upper").cast(MOISTURE_TYPE).alias("upper"),
    ).where(F.col("channel").isin(*CHART_CHANNELS))
    side = broadcast_if_small(wanted)
    probes = wanted.select("_pp").distinct()
    if probes.count() <= MAX_PUSHED_PROBES:
        # A handful of charted probes: filter the scan by them so Parquet skips other row groups.
        ids = [r["_pp"] for r in probes.collect()]
        readings = readings.where(F.col("probe_id").isin(ids))
    joined = readings.join(side, readings["probe_id"] == side["_pp"], "inner")
    value = F.lit(None).cast(MOISTURE_TYPE)
    for ch in CHART_CHANNELS:
        value = F.when(F.col("channel") == ch, F.col(ch).cast(MOISTURE_TYPE)).otherwise(value)
    return joined.select("probe_id", "timestamp_utc", "channel", value.alias("value"), "lower", "upper")


# Reference SQL (DuckDB dialect) for the chart series, used by the tests as an
# independent oracle.
ANOMALY_SERIES_SQL = """
WITH p AS (
    SELECT probe_id, lower(trim(channel, ' \t\n\r')) AS channel,
           CAST(lower AS DECIMAL(5,2)) AS lower, CAST(upper AS DECIMAL(5,2)) AS upper
    FROM chart_panels
)
SELECT t.probe_id, t.timestamp_utc, p.channel,
       CASE p.channel WHEN 'battery_v' THEN CAST(t.battery_v AS DECIMAL(5,2))
                      WHEN 'raw_moisture_pct' THEN t.raw_moisture_pct
                      WHEN 'raw_temp_c' THEN t.raw_temp_c END AS value,
       p.lower, p.upper
FROM telemetry t JOIN p ON t.probe_id = p.probe_id
WHERE p.channel IN ('battery_v', 'raw_moisture_pct', 'raw_temp_c')
"""
