"""Temperature runs: the frozen-sensor rule and its diagnostics.

A run is a maximal stretch of a probe's readings, in time order, with one
non-NULL temperature.  Ties in time are broken by ``ingestion_id`` for the
start marker, while the run id uses a RANGE frame over time, so readings that
share a timestamp share the id of the last of them.  A run of at least
``min_run`` measured readings marks every reading of it as frozen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorqa.operators.sequences import RunLabels, RunSpec, label_runs
from sensorqa.schema import DEFAULT_RULES


def temperature_run_spec(column: str = "raw_temp_c", key: str = "probe_id", time: str = "timestamp_utc",
                         tiebreak: str = "ingestion_id") -> RunSpec:
    return RunSpec(value=column, key=key, time=time, tiebreak=tiebreak, ties="range",
                   start_col="new_temp_run_flag", id_col="temp_run_id", length_col="temp_run_length")


def temperature_runs(df: DataFrame, column: str = "raw_temp_c", key: str = "probe_id",
                     time: str = "timestamp_utc", tiebreak: str = "ingestion_id",
                     grid_seconds: float | None = None, whole_rows: bool = False) -> RunLabels:
    """Labels every reading with its run and returns the per-run table too."""
    return label_runs(df, temperature_run_spec(column, key, time, tiebreak), grid_seconds=grid_seconds, whole_rows=whole_rows)


def run_starts(df: DataFrame, grid_seconds: float | None = None) -> DataFrame:
    """``new_temp_run_flag``: 0 when the temperature equals the previous reading's, else 1."""
    rows = temperature_runs(df, grid_seconds=grid_seconds).rows
    return rows.select("ingestion_id", "probe_id", "timestamp_utc", "raw_temp_c", "new_temp_run_flag")


def run_ids(df: DataFrame, grid_seconds: float | None = None) -> DataFrame:
    """Adds ``temp_run_id``, the per-probe running count of run starts (RANGE frame)."""
    rows = temperature_runs(df, grid_seconds=grid_seconds).rows
    return rows.select("ingestion_id", "probe_id", "timestamp_utc", "raw_temp_c", "new_temp_run_flag",
                       "temp_run_id")


def run_lengths(df: DataFrame, grid_seconds: float | None = None) -> DataFrame:
    """Measured readings per run; runs made only of NULLs give no row."""
    runs = temperature_runs(df, grid_seconds=grid_seconds).runs
    return runs.where(F.col("temp_run_length") > 0).select("probe_id", "temp_run_id", "temp_run_length")


def attach_run_length(df: DataFrame, grid_seconds: float | None = None) -> DataFrame:
    """Every reading with the id and measured length of its run (NULL for all-NULL runs)."""
    rows = temperature_runs(df, grid_seconds=grid_seconds).rows
    return rows.select("ingestion_id", "probe_id", "timestamp_utc", "raw_temp_c", "temp_run_id",
                       "temp_run_length")


def frozen_flag_column(min_run: int = DEFAULT_RULES.min_run):
    return F.coalesce(F.col("temp_run_length") >= F.lit(min_run), F.lit(False))


def with_frozen_flag(df: DataFrame, min_run: int = DEFAULT_RULES.min_run, column: str = "raw_temp_c",
                     out: str = "frozen_temp_flag", grid_seconds: float | None = None, whole_rows: bool = False) -> DataFrame:
    """Adds the frozen flag: the reading's run has at least ``min_run`` measured readings."""
    rows = temperature_runs(df, column=column, grid_seconds=grid_seconds, whole_rows=whole_rows).rows
    return rows.withColumn(out, frozen_flag_column(min_run)).drop(
        "new_temp_run_flag", "temp_run_id", "temp_run_length")


def frozen_flags(df: DataFrame, min_run: int = DEFAULT_RULES.min_run, grid_seconds: float | None = None) -> DataFrame:
    """The frozen flag per reading with its identifying columns."""
    flagged = with_frozen_flag(df, min_run, grid_seconds=grid_seconds)
    return flagged.select("ingestion_id", "probe_id", "timestamp_utc", "raw_temp_c", "frozen_temp_flag")


def frozen_run_episodes(df: DataFrame, min_run: int = DEFAULT_RULES.min_run,
                        grid_seconds: float | None = None) -> DataFrame:
    """Each frozen run on its own row: value, first and last measured time, length."""
    runs = temperature_runs(df, grid_seconds=grid_seconds).runs
    return runs.where(F.col("temp_run_length") >= F.lit(min_run)).select(
        "probe_id",
        "temp_run_id",
        F.col("first_value").alias("raw_temp_c"),
        F.col("first_time").alias("run_start"),
        F.col("last_time").alias("run_end"),
        "temp_run_length",
    )


def run_length_histogram(df: DataFrame, grid_seconds: float | None = None) -> DataFrame:
    """Number of runs of each measured length over the fleet."""
    lengths = run_lengths(df, grid_seconds=grid_seconds)
    return lengths.groupBy("temp_run_length").agg(F.count(F.lit(1)).alias("runs")).orderBy("temp_run_length")


def frozen_threshold_sweep(df: DataFrame, lo: int = 2, hi: int = 24, grid_seconds: float | None = None) -> DataFrame:
    """Readings, runs and probes the frozen rule flags at every threshold in lo..hi.

    Each run contributes to every threshold up to its length, so the runs are
    exploded over at most ``hi - lo + 1`` thresholds and summed; no join of
    runs against thresholds is needed.
    """
    runs = temperature_runs(df, grid_seconds=grid_seconds).runs.where(F.col("temp_run_length") >= F.lit(lo))
    thresholds = F.sequence(F.lit(lo), F.least(F.col("temp_run_length"), F.lit(hi)).cast("int"))
    per_run = runs.select("probe_id", "row_count", F.explode(thresholds).alias("min_run"))
    counts = per_run.groupBy("min_run").agg(
        F.sum("row_count").cast("long").alias("frozen_rows"),
        F.count(F.lit(1)).cast("long").alias("frozen_runs"),
        F.count_distinct("probe_id").cast("long").alias("probes"),
    )
    spark = df.sparkSession
    grid = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("min_run"))
    return (
        grid.join(counts, "min_run", "left")
        .select("min_run", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                             for c in ("frozen_rows", "frozen_runs", "probes")])
        .orderBy("min_run")
    )


def run_length_quantiles(df: DataFrame, accuracy: int = 1000, grid_seconds: float | None = None) -> DataFrame:
    """Approximate p50, p90 and p99 of run length per probe, with exact count and maximum.

    ``percentile_approx`` keeps a mergeable sketch per probe, so a probe with a
    huge number of runs is combined map-side instead of gathered in one task.
    Its rank error is at most ``n / accuracy``.
    """
    lengths = run_lengths(df, grid_seconds=grid_seconds)
    q = F.percentile_approx("temp_run_length", [0.5, 0.9, 0.99], accuracy)
    return (
        lengths.groupBy("probe_id")
        .agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"), F.max("temp_run_length").alias("max_run_length"))
        .select(
            "probe_id",
            F.col("runs").cast("long"),
            F.col("_q")[0].cast("long").alias("p50"),
            F.col("_q")[1].cast("long").alias("p90"),
            F.col("_q")[2].cast("long").alias("p99"),
            F.col("max_run_length").cast("long"),
        )
        .orderBy("probe_id")
    )
