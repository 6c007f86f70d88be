"""Planting known faults into real readings, to check that the rules catch them.

Fault plans are small tables of windows or points per probe.  Windows may
overlap; where they do, the lowest ``fault_id`` wins.  Instead of joining
every reading to every window and picking a winner per reading (a shuffle of
all readings), the plan is first cut into disjoint elementary intervals with
their winning fault.  Each reading then matches at most one interval, so the
readings go through a single join with no aggregation.  Intervals are bucketed
by day for the join, so a reading is compared only with the intervals of its
probe and day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorqa.functions.rules import is_dropout
from sensorqa.functions.timecols import DAY_MICROS
from sensorqa.operators.joins import broadcast_if_small
from sensorqa.operators.runs import frozen_flag_column, temperature_runs
from sensorqa.operators.sequences import assign_segments
from sensorqa.schema import DEFAULT_RULES, Rules


def _day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(DAY_MICROS)).cast("long")


def _after(ts: Column) -> Column:
    """The next representable instant: turns an inclusive end into an exclusive one."""
    return F.timestamp_add("MICROSECOND", F.lit(1), ts)


def winning_intervals(windows: DataFrame, key: str = "probe_id", start: str = "start_utc", end: str = "end_utc",
                      fault: str = "fault_id") -> DataFrame:
    """Disjoint ``[_lo, _hi)`` intervals per key with the lowest covering fault id.

    Windows whose start is after their end cover nothing.  Works on the
    fault plan only, never on the readings.
    """
    valid = windows.where(F.col(start) <= F.col(end)).select(
        F.col(key).alias("_k"), F.col(start).alias("_s"), _after(F.col(end)).alias("_e"), F.col(fault).alias("_f"))
    bounds = valid.select("_k", F.col("_s").alias("_b")).unionByName(valid.select("_k", F.col("_e").alias("_b"))).distinct()
    elementary = bounds.withColumn("_next", F.lead("_b").over(Window.partitionBy("_k").orderBy("_b"))).where(
        F.col("_next").isNotNull())
    # Windows bucketed by the days they touch; an elementary interval is
    # covered by a window exactly when its start lies inside the window.
    win_days = valid.withColumn("_d", F.explode(F.sequence(_day(F.col("_s")), _day(F.col("_e") - F.expr("INTERVAL 1 MICROSECOND")))))
    cand = elementary.withColumn("_d", _day(F.col("_b"))).alias("i").join(
        win_days.alias("w"),
        (F.col("i._k") == F.col("w._k")) & (F.col("i._d") == F.col("w._d"))
        & (F.col("w._s") <= F.col("i._b")) & (F.col("i._b") < F.col("w._e")),
    )
    return cand.groupBy(F.col("i._k").alias("_k"), F.col("i._b").alias("_lo"), F.col("i._next").alias("_hi")).agg(
        F.min(F.col("w._f")).alias("_fault"))


def _match_windows(df: DataFrame, windows: DataFrame, key: str, time: str, start: str, end: str,
                   fault: str) -> DataFrame:
    """``df`` plus ``_fault``: the winning fault id whose window holds the row, else NULL."""
    win = winning_intervals(windows, key, start, end, fault)
    by_day = win.withColumn("_wd", F.explode(F.sequence(_day(F.col("_lo")), _day(F.col("_hi") - F.expr("INTERVAL 1 MICROSECOND")))))
    side = broadcast_if_small(by_day)
    rows = df.withColumn("_rd", _day(F.col(time)))
    cond = ((rows[key] == side["_k"]) & (rows["_rd"] == side["_wd"])
            & (rows[time] >= side["_lo"]) & (rows[time] < side["_hi"]))
    return rows.join(side, cond, "left").select(*[rows[c] for c in df.columns], side["_fault"])


def _assign(df: DataFrame, keep: list[str], matched: Column, changes: dict[str, Column], fault_col: str) -> DataFrame:
    cols = []
    for c in keep:
        if c in changes:
            cols.append(F.when(matched, changes[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols, F.col("_fault").alias(fault_col))


def inject_dropout(df: DataFrame, windows: DataFrame, voltage: Decimal = DEFAULT_RULES.dropout_voltage,
                   key: str = "probe_id", time: str = "timestamp_utc", fault_col: str = "fault_id") -> DataFrame:
    """Inside each window: voltage set to ``voltage`` and both channels blanked."""
    m = _match_windows(df, windows, key, time, "start_utc", "end_utc", "fault_id")
    changes = {
        "battery_v": F.lit(voltage),
        "raw_moisture_pct": F.lit(None),
        "raw_temp_c": F.lit(None),
    }
    return _assign(m, df.columns, F.col("_fault").isNotNull(), changes, fault_col)


def inject_flatline(df: DataFrame, windows: DataFrame, value: Decimal = DEFAULT_RULES.flatline_value,
                    column: str = "raw_temp_c", key: str = "probe_id", time: str = "timestamp_utc",
                    fault_col: str = "fault_id") -> DataFrame:
    """Inside each window the channel is held at ``value``, also where it was NULL."""
    m = _match_windows(df, windows, key, time, "start_utc", "end_utc", "fault_id")
    return _assign(m, df.columns, F.col("_fault").isNotNull(), {column: F.lit(value)}, fault_col)


def inject_spikes(df: DataFrame, points: DataFrame, column: str = "raw_moisture_pct", key: str = "probe_id",
                  time: str = "timestamp_utc", fault_col: str = "fault_id") -> DataFrame:
    """Overwrites the channel at exact probe and time points; the lowest fault id wins."""
    winners = points.groupBy(F.col(key).alias("_k"), F.col(time).alias("_t")).agg(
        F.min("fault_id").alias("_fault"), F.min_by("value", F.col("fault_id")).alias("_value"))
    side = broadcast_if_small(winners)
    cond = (df[key] == side["_k"]) & (df[time] == side["_t"])
    m = df.join(side, cond, "left").select(*[df[c] for c in df.columns], side["_fault"], side["_value"])
    return _assign(m, df.columns, F.col("_fault").isNotNull(), {column: F.col("_value")}, fault_col)


def fault_injection_check(df: DataFrame, dropout_windows: DataFrame, spike_points: DataFrame,
                          flatline_windows: DataFrame, cfg: Rules = DEFAULT_RULES,
                          grid_seconds: float | None = None) -> DataFrame:
    """Plants dropouts, then spikes, then flatlines, runs the rules and scores each fault.

    ``affected_rows``: rows this fault won in its own step; ``detected_rows``:
    those that end flagged by the rule its kind should trigger.
    """
    df = assign_segments(df, "timestamp_utc", grid_seconds)
    s1 = inject_dropout(df, dropout_windows, cfg.dropout_voltage, fault_col="_f_dropout")
    s2 = inject_spikes(s1, spike_points, fault_col="_f_spike")
    s3 = inject_flatline(s2, flatline_windows, cfg.flatline_value, fault_col="_f_flatline")
    rows = temperature_runs(s3, grid_seconds=grid_seconds).rows
    m = F.col("raw_moisture_pct")
    flagged = rows.select(
        "_f_dropout", "_f_spike", "_f_flatline",
        is_dropout("battery_v", ["raw_moisture_pct", "raw_temp_c"], cfg.low_battery).alias("_det_dropout"),
        (m.isNotNull() & ~m.between(F.lit(cfg.moisture_lo), F.lit(cfg.moisture_hi))).alias("_det_spike"),
        frozen_flag_column(cfg.min_run).alias("_det_flatline"),
    )
    hits = flagged.select(F.explode(F.array(
        F.struct(F.col("_f_dropout").alias("fault_id"), F.col("_det_dropout").alias("detected")),
        F.struct(F.col("_f_spike").alias("fault_id"), F.col("_det_spike").alias("detected")),
        F.struct(F.col("_f_flatline").alias("fault_id"), F.col("_det_flatline").alias("detected")),
    )).alias("h")).where(F.col("h.fault_id").isNotNull())
    counts = hits.groupBy(F.col("h.fault_id").alias("fault_id")).agg(
        F.count(F.lit(1)).cast("long").alias("affected_rows"),
        F.count_if(F.col("h.detected")).cast("long").alias("detected_rows"))
    faults = (
        dropout_windows.select("fault_id", F.lit("dropout").alias("kind"))
        .unionByName(spike_points.select("fault_id", F.lit("spike").alias("kind")))
        .unionByName(flatline_windows.select("fault_id", F.lit("flatline").alias("kind")))
    )
    return faults.join(counts, "fault_id", "left").select(
        "fault_id", "kind",
        F.coalesce("affected_rows", F.lit(0)).cast("long").alias("affected_rows"),
        F.coalesce("detected_rows", F.lit(0)).cast("long").alias("detected_rows"),
    ).orderBy("fault_id")


# Reference SQL (DuckDB dialect) for fault planting, used by the tests as an
# independent oracle: each reading's lowest matching fault by plain joins.
INJECT_DROPOUT_SQL = """
WITH hit AS (
    SELECT t.ingestion_id, MIN(w.fault_id) AS fault_id
    FROM telemetry t JOIN dropout_windows w
      ON t.probe_id = w.probe_id AND t.timestamp_utc BETWEEN w.start_utc AND w.end_utc
    GROUP BY t.ingestion_id
)
SELECT t.ingestion_id, t.probe_id, t.timestamp_utc,
       CASE WHEN h.fault_id IS NULL THEN t.raw_moisture_pct END AS raw_moisture_pct,
       CASE WHEN h.fault_id IS NULL THEN t.raw_temp_c END AS raw_temp_c,
       CASE WHEN h.fault_id IS NULL THEN t.battery_v ELSE CAST(2.42 AS DECIMAL(4,2)) END AS battery_v,
       h.fault_id
FROM telemetry t LEFT JOIN hit h USING (ingestion_id)
"""

INJECT_FLATLINE_SQL = """
WITH hit AS (
    SELECT t.ingestion_id, MIN(w.fault_id) AS fault_id
    FROM telemetry t JOIN flatline_windows w
      ON t.probe_id = w.probe_id AND t.timestamp_utc BETWEEN w.start_utc AND w.end_utc
    GROUP BY t.ingestion_id
)
SELECT t.ingestion_id, t.probe_id, t.timestamp_utc, t.raw_moisture_pct,
       CASE WHEN h.fault_id IS NULL THEN t.raw_temp_c ELSE CAST(12.50 AS DECIMAL(5,2)) END AS raw_temp_c,
       t.battery_v, h.fault_id
FROM telemetry t LEFT JOIN hit h USING (ingestion_id)
"""

INJECT_SPIKES_SQL = """
WITH hit AS (
    SELECT t.ingestion_id, MIN(p.fault_id) AS fault_id, arg_min(p.value, p.fault_id) AS value
    FROM telemetry t JOIN spike_points p
      ON t.probe_id = p.probe_id AND t.timestamp_utc = p.timestamp_utc
    GROUP BY t.ingestion_id
)
SELECT t.ingestion_id, t.probe_id, t.timestamp_utc,
       CASE WHEN h.fault_id IS NULL THEN t.raw_moisture_pct ELSE h.value END AS raw_moisture_pct,
       t.raw_temp_c, t.battery_v, h.fault_id
FROM telemetry t LEFT JOIN hit h USING (ingestion_id)
"""
