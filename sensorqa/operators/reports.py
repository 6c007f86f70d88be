"""Quality reports and drill-down queries over the staging table or the clean layer.

Every report is an aggregation with map-side partial aggregation, so a busy
probe or a heavily repeated reading is combined before the shuffle instead
of being gathered into one task.  Sorting is the last step of a report.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorqa.functions.rules import is_invalid, with_clean_moisture, with_dropout_flag
from sensorqa.functions.timecols import utc_day
from sensorqa.operators.runs import frozen_flag_column, temperature_runs
from sensorqa.operators.sequences import RunSpec, label_runs
from sensorqa.schema import DEFAULT_RULES, QA_COUNT_COLUMNS, Rules


def qa_counts() -> list[Column]:
    """The aggregates of every quality summary over the clean layer."""
    return [
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_if(is_invalid("raw_moisture_pct", "clean_moisture_pct")).cast("long").alias("invalid_moisture_rows"),
        F.count_if(F.col("battery_dropout_flag")).cast("long").alias("battery_dropout_rows"),
        F.count_if(F.col("frozen_temp_flag")).cast("long").alias("frozen_temp_rows"),
    ]


def qa_overall(clean: DataFrame) -> DataFrame:
    """One row of counts over the whole clean layer; zeros on empty input."""
    return clean.agg(*qa_counts())


def qa_by_probe(clean: DataFrame) -> DataFrame:
    """The same counts per probe, ordered by probe; no rows on empty input."""
    return clean.groupBy("probe_id").agg(*qa_counts()).orderBy("probe_id")


def qa_by_probe_day(clean: DataFrame) -> DataFrame:
    """Counts per probe and UTC calendar day, with flags judged on full history."""
    return (
        clean.withColumn("day", utc_day(clean, "timestamp_utc"))
        .groupBy("probe_id", "day")
        .agg(*qa_counts())
        .orderBy("probe_id", "day")
    )


def quality_levels(daily: DataFrame) -> DataFrame:
    """Counts per probe and day, per probe, per day and of the fleet, from one pass over :func:`qa_by_probe_day`.

    ``level`` names the kind of row; a probe or day that a level sums over is null.
    ``probes`` and ``faulty_probes`` count different probes, all of them and those
    with any fault.  The input is far smaller than the readings and its days add
    up, so stored days serve again when new ones come.  No rows on empty input.
    """
    faults = [c for c in QA_COUNT_COLUMNS if c != "total_rows"]
    faulty = F.when(F.greatest(*faults) > 0, F.col("probe_id"))
    rows = daily.withColumns({"probe": F.col("probe_id"), "faulty": faulty})
    grouped = rows.groupingSets([["probe_id", "day"], ["probe_id"], ["day"], []], "probe_id", "day").agg(
        F.grouping_id().alias("summed"), F.count_distinct("probe").alias("probes"), F.count_distinct("faulty").alias("faulty_probes"),
        *[F.sum(c).alias(c) for c in QA_COUNT_COLUMNS])
    level = F.element_at(F.array(*map(F.lit, ("probe_day", "probe", "day", "fleet"))), (F.col("summed") + 1).cast("int"))
    return grouped.select(level.alias("level"), "probe_id", "day", "probes", "faulty_probes", *QA_COUNT_COLUMNS)


def out_of_range_rows(raw: DataFrame, column: str = "raw_moisture_pct", cfg: Rules = DEFAULT_RULES) -> DataFrame:
    """Raw readings whose value lies outside lo..hi, by probe and time."""
    v = F.col(column)
    bad = v.isNotNull() & ~v.between(F.lit(cfg.moisture_lo), F.lit(cfg.moisture_hi))
    return raw.where(bad).select("probe_id", "timestamp_utc", column).orderBy("probe_id", "timestamp_utc")


def probe_time_slice(raw: DataFrame, probe: int, start: datetime | None = None, end: datetime | None = None,
                     columns: tuple[str, ...] = ("raw_temp_c",)) -> DataFrame:
    """One probe's readings within an inclusive time range, in time order.

    Both predicates reach the Parquet scan as pushed filters.
    """
    cond = F.col("probe_id") == F.lit(probe)
    if start is not None:
        cond = cond & (F.col("timestamp_utc") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("timestamp_utc") <= F.lit(end))
    return raw.where(cond).select("probe_id", "timestamp_utc", *columns).orderBy("timestamp_utc")


def low_battery_summary(raw: DataFrame, cfg: Rules = DEFAULT_RULES) -> DataFrame:
    """Per probe, readings under the voltage threshold and what they still measured."""
    low = raw.where(F.col("battery_v") < F.lit(cfg.low_battery))
    return (
        low.groupBy("probe_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("low_battery_rows"),
            F.count_if(F.col("raw_moisture_pct").isNull()).cast("long").alias("missing_moisture_rows"),
            F.count_if(F.col("raw_temp_c").isNull()).cast("long").alias("missing_temp_rows"),
            F.min("timestamp_utc").alias("dropout_start"),
            F.max("timestamp_utc").alias("dropout_end"),
            F.min("battery_v").alias("min_battery_v"),
            F.max("battery_v").alias("max_battery_v"),
        )
        .orderBy("probe_id")
    )


def repeated_values(raw: DataFrame, min_count: int = DEFAULT_RULES.min_run, column: str = "raw_temp_c") -> DataFrame:
    """Values a probe reports at least ``min_count`` times, consecutive or not."""
    return (
        raw.where(F.col(column).isNotNull())
        .groupBy("probe_id", column)
        .agg(
            F.count(F.lit(1)).cast("long").alias("repeated_value_count"),
            F.min("timestamp_utc").alias("first_seen"),
            F.max("timestamp_utc").alias("last_seen"),
        )
        .where(F.col("repeated_value_count") >= F.lit(min_count))
        .orderBy(F.desc("repeated_value_count"), "probe_id", column)
    )


def frozen_summary(clean: DataFrame) -> DataFrame:
    """Flagged readings per probe and temperature; separate runs at one value merge."""
    return (
        clean.where(F.col("frozen_temp_flag"))
        .groupBy("probe_id", "raw_temp_c")
        .agg(
            F.count(F.lit(1)).cast("long").alias("flagged_rows"),
            F.min("timestamp_utc").alias("flag_start"),
            F.max("timestamp_utc").alias("flag_end"),
        )
        .orderBy(F.desc("flagged_rows"), "probe_id", "raw_temp_c")
    )


def dropout_sample(clean: DataFrame, n: int = 20) -> DataFrame:
    """The earliest ``n`` dropout readings over all probes (a top-k, not a full sort)."""
    return (
        clean.where(F.col("battery_dropout_flag"))
        .orderBy("timestamp_utc", "probe_id", "battery_v")
        .limit(n)
        .select("probe_id", "timestamp_utc", "raw_moisture_pct", "raw_temp_c", "battery_v", "battery_dropout_flag")
    )


def dropout_episodes(raw: DataFrame, cfg: Rules = DEFAULT_RULES, grid_seconds: float | None = None) -> DataFrame:
    """Separate battery outages per probe: maximal stretches of consecutive dropout rows.

    Rows are ordered by time, then ingestion id; any non-dropout row ends an
    episode and gaps in time do not.  Uses the segmented run operator on the
    dropout flag (NULL where not flagged), so a busy probe is not one task.
    """
    from sensorqa.functions.rules import is_dropout

    marked = raw.withColumn(
        "_dropout", F.when(is_dropout("battery_v", ["raw_moisture_pct", "raw_temp_c"], cfg.low_battery), F.lit(True)))
    spec = RunSpec(value="_dropout", ties="rows", start_col="_ep_start", id_col="_ep_id", length_col="_ep_len")
    dropouts = label_runs(marked, spec, grid_seconds=grid_seconds).rows.where("_dropout")
    return dropouts.groupBy("probe_id", "_ep_id").agg(
        F.min("timestamp_utc").alias("episode_start"),
        F.max("timestamp_utc").alias("episode_end"),
        F.count(F.lit(1)).alias("dropout_rows"),
        F.min("battery_v").alias("min_battery_v"),
        F.max("battery_v").alias("max_battery_v"),
    ).drop("_ep_id").orderBy("probe_id", "episode_start")


def probe_drilldown(raw: DataFrame, cfg: Rules = DEFAULT_RULES, grid_seconds: float | None = None) -> DataFrame:
    """One quality card per probe: rule counts, low battery, frozen runs and reading span.

    Readings are counted per run first, so that runs and readings come from one labelling.
    """
    rows = temperature_runs(raw, grid_seconds=grid_seconds).rows.withColumn("frozen_temp_flag", frozen_flag_column(cfg.min_run))
    clean = with_dropout_flag(with_clean_moisture(rows, lo=cfg.moisture_lo, hi=cfg.moisture_hi), below=cfg.low_battery)
    runs = clean.groupBy("probe_id", "temp_run_id", "temp_run_length").agg(
        *qa_counts(),
        F.count_if(F.col("battery_v") < F.lit(cfg.low_battery)).alias("low_battery_rows"),
        F.min("timestamp_utc").alias("first_reading"),
        F.max("timestamp_utc").alias("last_reading"),
    )
    return runs.groupBy("probe_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in (*QA_COUNT_COLUMNS, "low_battery_rows")],
        F.count_if(F.col("temp_run_length") >= F.lit(cfg.min_run)).cast("long").alias("frozen_runs"),
        F.max("temp_run_length").alias("longest_run"),
        F.min("first_reading").alias("first_reading"),
        F.max("last_reading").alias("last_reading"),
    ).orderBy("probe_id")


def reload_duplicates(raw: DataFrame) -> DataFrame:
    """Readings equal in all five reading columns that were loaded more than once."""
    cols = ["probe_id", "timestamp_utc", "raw_moisture_pct", "raw_temp_c", "battery_v"]
    return (
        raw.groupBy(*cols)
        .agg(
            F.count(F.lit(1)).cast("long").alias("copies"),
            F.min("ingestion_id").alias("first_ingestion_id"),
            F.max("ingestion_id").alias("last_ingestion_id"),
        )
        .where(F.col("copies") >= 2)
        .orderBy("first_ingestion_id")
    )


def timestamp_ties(raw: DataFrame) -> DataFrame:
    """Probe and time pairs carrying at least two different readings.

    Two aggregation levels: rows per distinct reading, then readings per
    probe and time; both combine map-side.
    """
    per_reading = raw.groupBy("probe_id", "timestamp_utc", "raw_moisture_pct", "raw_temp_c", "battery_v").agg(
        F.count(F.lit(1)).alias("_n"))
    return (
        per_reading.groupBy("probe_id", "timestamp_utc")
        .agg(F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("readings"))
        .where(F.col("readings") >= 2)
        .orderBy("probe_id", "timestamp_utc")
    )


# Reference SQL (DuckDB dialect) for the reports, used by the tests as an
# independent oracle.


DROPOUT_EPISODES_SQL = """
WITH f AS (
    SELECT *, COALESCE(battery_v < 2.80 AND raw_moisture_pct IS NULL AND raw_temp_c IS NULL, FALSE) AS d,
           ROW_NUMBER() OVER (PARTITION BY probe_id ORDER BY timestamp_utc, ingestion_id) AS rn
    FROM telemetry
), g AS (
    SELECT *, rn - ROW_NUMBER() OVER (PARTITION BY probe_id, d ORDER BY timestamp_utc, ingestion_id) AS grp
    FROM f
)
SELECT probe_id, MIN(timestamp_utc) AS episode_start, MAX(timestamp_utc) AS episode_end,
       COUNT(*) AS dropout_rows, MIN(battery_v) AS min_battery_v, MAX(battery_v) AS max_battery_v
FROM g WHERE d
GROUP BY probe_id, grp
"""


RELOAD_DUPLICATES_SQL = """
SELECT probe_id, timestamp_utc, raw_moisture_pct, raw_temp_c, battery_v, COUNT(*) AS copies,
       MIN(ingestion_id) AS first_ingestion_id, MAX(ingestion_id) AS last_ingestion_id
FROM telemetry
GROUP BY probe_id, timestamp_utc, raw_moisture_pct, raw_temp_c, battery_v
HAVING COUNT(*) >= 2
"""

TIMESTAMP_TIES_SQL = """
SELECT probe_id, timestamp_utc, COUNT(*) AS rows,
       COUNT(DISTINCT (raw_moisture_pct, raw_temp_c, battery_v)) AS readings
FROM telemetry
GROUP BY probe_id, timestamp_utc
HAVING COUNT(DISTINCT (raw_moisture_pct, raw_temp_c, battery_v)) >= 2
"""


def reading_gaps(raw: DataFrame, max_gap_seconds: int = 3600, clock_reset: str = "2000-01-02T00:00:00Z", grid_seconds: float | None = None) -> DataFrame:
    """Stretches where a probe's readings never arrived: consecutive readings further apart than the limit.

    A battery dropout still delivers rows; a gap is the absence of rows, which
    no flag on a row can show.  One row per gap: probe, the readings on both
    sides, and the gap's length in seconds.  Readings stamped before
    ``clock_reset`` come from a clock that restarted and are left out.  Uses the skew-safe previous-row
    operator, so a busy probe is not one task.
    """
    from sensorqa.functions.timecols import epoch_micros
    from sensorqa.operators.sequences import with_previous

    rows = raw.select("probe_id", "timestamp_utc", "ingestion_id").where(F.col("timestamp_utc") >= F.lit(clock_reset).cast("timestamp"))
    prev = with_previous(rows, ["timestamp_utc"], grid_seconds=grid_seconds)
    gap = (epoch_micros(prev, "timestamp_utc") - epoch_micros(prev, "prev_timestamp_utc")) / F.lit(1_000_000)
    return (
        prev.where(F.col("prev_timestamp_utc").isNotNull())
        .select("probe_id", F.col("prev_timestamp_utc").alias("gap_start"), F.col("timestamp_utc").alias("gap_end"),
                gap.cast("double").alias("gap_seconds"))
        .where(F.col("gap_seconds") > F.lit(max_gap_seconds))
        .orderBy("probe_id", "gap_start")
    )


READING_GAPS_SQL = """
WITH ordered AS (
    SELECT probe_id, timestamp_utc,
           LAG(timestamp_utc) OVER (PARTITION BY probe_id ORDER BY timestamp_utc, ingestion_id) AS prev_ts
    FROM telemetry WHERE timestamp_utc >= TIMESTAMPTZ '2000-01-02 00:00:00+00'
)
SELECT probe_id, prev_ts AS gap_start, timestamp_utc AS gap_end,
       CAST(epoch_us(timestamp_utc) - epoch_us(prev_ts) AS DOUBLE) / 1000000 AS gap_seconds
FROM ordered
WHERE prev_ts IS NOT NULL AND epoch_us(timestamp_utc) - epoch_us(prev_ts) > CAST(3600 AS BIGINT) * 1000000
ORDER BY probe_id, gap_start
"""
