"""The clean layer: raw readings with the three quality rules applied beside them.

The range rule and the dropout flag depend on each row alone and compile to
one projection.  The frozen flag needs each probe's readings in time order;
it is computed by the segmented run operator, which costs one shuffle of the
data by probe (and time segment for busy probes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorqa.functions.rules import with_clean_moisture, with_dropout_flag, with_invalid_flag
from sensorqa.operators.runs import with_frozen_flag
from sensorqa.schema import CLEAN_COLUMNS, DEFAULT_RULES, Rules

ALL_RULES = ("range", "dropout", "frozen")


def clean_readings(df: DataFrame, rules: tuple[str, ...] = ALL_RULES, cfg: Rules = DEFAULT_RULES,
                   keep_ingestion_id: bool = False, grid_seconds: float | None = None) -> DataFrame:
    """Applies the chosen rules and returns the clean-layer columns.

    ``rules`` picks the layer: ``("range",)`` gives six columns,
    ``("range", "dropout")`` seven and all three the eight columns of the
    full clean view.  Row count and raw values always equal the input's.
    """
    unknown = set(rules) - set(ALL_RULES)
    if unknown:
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    out = df
    if "frozen" in rules:  # first, so that only raw values are shuffled
        out = with_frozen_flag(out, min_run=cfg.min_run, grid_seconds=grid_seconds, whole_rows=True)
    out = with_clean_moisture(out, lo=cfg.moisture_lo, hi=cfg.moisture_hi)
    if "dropout" in rules:
        out = with_dropout_flag(out, below=cfg.low_battery)
    cols = [c for c in CLEAN_COLUMNS if c in out.columns]
    if keep_ingestion_id:
        cols = ["ingestion_id", *cols]
    return out.select(*cols)


def clean_view(df: DataFrame, cfg: Rules = DEFAULT_RULES, grid_seconds: float | None = None) -> DataFrame:
    """All three rules: the eight columns of the clean view."""
    return clean_readings(df, ALL_RULES, cfg, grid_seconds=grid_seconds)


def clean_view_range_only(df: DataFrame, cfg: Rules = DEFAULT_RULES) -> DataFrame:
    """The first clean layer: only the moisture range rule."""
    return clean_readings(df, ("range",), cfg)


def clean_view_range_dropout(df: DataFrame, cfg: Rules = DEFAULT_RULES) -> DataFrame:
    """The second clean layer: range rule and dropout flag, no frozen detection."""
    return clean_readings(df, ("range", "dropout"), cfg)


def clean_view_between(df: DataFrame, start, end, cfg: Rules = DEFAULT_RULES, grid_seconds: float | None = None,
                       column: str = "raw_temp_c") -> DataFrame:
    """Clean rows with ``start <= timestamp_utc < end``, flags judged on the whole history.

    Filtering before the frozen rule would cut runs at the window's edges, so
    each probe's slice is widened to whole runs instead: from its last *break*
    before ``start`` (the latest reading whose temperature is NULL or differs
    from that of the last reading before ``start``) to its first break at or
    after ``end``.  Runs outside that slice cannot reach the window, readings
    sharing the break's timestamp stay together, so the flags inside the
    window equal those of the full history while only the slice is shuffled
    and windowed.  The slice bounds are found by two aggregations over the
    key, time and temperature columns; their overall range is also applied
    as a plain time filter that reaches the Parquet scan.
    """
    from sensorqa.operators.joins import broadcast_if_small

    ts, temp = F.col("timestamp_utc"), F.col(column)
    order = F.struct("timestamp_utc", "ingestion_id")
    lo_lit, hi_lit = F.lit(start), F.lit(end)
    edges = df.groupBy("probe_id").agg(
        F.max_by(temp, F.when(ts < lo_lit, order)).alias("_v_lo"),
        F.max_by(temp, F.when(ts < hi_lit, order)).alias("_v_hi"),
    )
    probe_edges = broadcast_if_small(edges.checkpoint(eager=True))
    marked = df.select("probe_id", "timestamp_utc", column).join(probe_edges, "probe_id")
    differs_lo = temp.isNull() | F.col("_v_lo").isNull() | (temp != F.col("_v_lo"))
    differs_hi = temp.isNull() | F.col("_v_hi").isNull() | (temp != F.col("_v_hi"))
    bounds = marked.groupBy("probe_id").agg(
        F.max(F.when((ts < lo_lit) & differs_lo, ts)).alias("_from"),
        F.min(F.when((ts >= hi_lit) & differs_hi, ts)).alias("_until"),
    ).checkpoint(eager=True)
    # Collected as microseconds: a local time would be ambiguous when clocks are set back.
    overall = bounds.agg(F.min(F.unix_micros("_from")).alias("lo"), F.max(F.unix_micros("_until")).alias("hi"),
                         F.count_if(F.col("_from").isNull()).alias("open_lo"),
                         F.count_if(F.col("_until").isNull()).alias("open_hi")).first()
    sliced = df
    if overall["open_lo"] == 0 and overall["lo"] is not None:
        sliced = sliced.where(ts >= F.timestamp_micros(F.lit(overall["lo"])))
    if overall["open_hi"] == 0 and overall["hi"] is not None:
        sliced = sliced.where(ts < F.timestamp_micros(F.lit(overall["hi"])))
    side = broadcast_if_small(bounds)
    in_slice = ((F.col("_from").isNull() | (ts >= F.col("_from")))
                & (F.col("_until").isNull() | (ts < F.col("_until"))))
    region = sliced.join(side, "probe_id").where(in_slice).select(*df.columns)
    full = clean_view(region, cfg, grid_seconds=grid_seconds)
    return full.where((ts >= lo_lit) & (ts < hi_lit))


def range_clean(df: DataFrame, cfg: Rules = DEFAULT_RULES) -> DataFrame:
    """The input's columns plus ``clean_moisture_pct``."""
    return with_clean_moisture(df, lo=cfg.moisture_lo, hi=cfg.moisture_hi)


def dropout_flagged(df: DataFrame, cfg: Rules = DEFAULT_RULES) -> DataFrame:
    """The input's columns plus ``battery_dropout_flag``."""
    return with_dropout_flag(df, below=cfg.low_battery)


def invalid_flagged(df: DataFrame, cfg: Rules = DEFAULT_RULES) -> DataFrame:
    """The input's columns plus ``clean_moisture_pct`` and ``invalid_moisture_flag``."""
    return with_invalid_flag(range_clean(df, cfg))


# SQL (DuckDB dialect) stating what the row-wise layers return, for the tests.


RANGE_CLEAN_SQL = """
SELECT ingestion_id, probe_id, timestamp_utc, raw_moisture_pct, raw_temp_c, battery_v,
       CASE WHEN raw_moisture_pct BETWEEN 0 AND 100 THEN raw_moisture_pct END AS clean_moisture_pct
FROM telemetry
"""

DROPOUT_FLAG_SQL = """
SELECT ingestion_id, probe_id, timestamp_utc, raw_moisture_pct, raw_temp_c, battery_v,
       COALESCE(battery_v < 2.80 AND raw_moisture_pct IS NULL AND raw_temp_c IS NULL, FALSE) AS battery_dropout_flag
FROM telemetry
"""

INVALID_FLAG_SQL = """
SELECT ingestion_id, probe_id, timestamp_utc, raw_moisture_pct, raw_temp_c, battery_v,
       CASE WHEN raw_moisture_pct BETWEEN 0 AND 100 THEN raw_moisture_pct END AS clean_moisture_pct,
       COALESCE(raw_moisture_pct IS NOT NULL AND NOT (raw_moisture_pct BETWEEN 0 AND 100), FALSE)
           AS invalid_moisture_flag
FROM telemetry
"""
