"""Rules that judge each probe by its own reporting interval instead of a fixed one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorqa.functions.timecols import epoch_micros
from sensorqa.operators.runs import temperature_runs
from sensorqa.operators.sequences import assign_segments, with_previous
from sensorqa.schema import DEFAULT_RULES

# Readings before this instant come from probes whose clock restarted.
EARLIEST = "2026-01-01T00:00:00Z"


def reporting_steps(raw: DataFrame, earliest: str = EARLIEST) -> DataFrame:
    """Each distinct reading time of a probe after its first, with the one before and the microseconds between."""
    times = raw.where(F.col("timestamp_utc") >= F.lit(earliest).cast("timestamp")).select("probe_id", "timestamp_utc")
    steps = with_previous(assign_segments(times, "timestamp_utc").distinct(), ["timestamp_utc"], tiebreak=None).where(F.col("prev_timestamp_utc").isNotNull())
    return steps.withColumn("step", epoch_micros(steps, "timestamp_utc") - epoch_micros(steps, "prev_timestamp_utc"))


def reporting_intervals(steps: DataFrame, percent: int) -> DataFrame:
    """Per probe, the shortest step that at least ``percent`` of its steps do not exceed (``interval``, microseconds)."""
    counts = steps.groupBy("probe_id", "step").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy("probe_id").orderBy("step"))
    total = F.sum("_n").over(Window.partitionBy("probe_id"))
    enough = counts.select("probe_id", "step", (upto * 100 >= total * percent).alias("_enough")).where("_enough")
    return enough.groupBy("probe_id").agg(F.min("step").alias("interval"))


def cadence_gaps(raw: DataFrame, factor: int = 6, percent: int = 90, earliest: str = EARLIEST) -> DataFrame:
    """Stretches without any reading that last more than ``factor`` of the probe's own intervals."""
    steps = reporting_steps(raw, earliest)
    judged = steps.join(reporting_intervals(steps, percent), "probe_id").where(F.col("step") > F.col("interval") * factor)
    return judged.select("probe_id", F.col("prev_timestamp_utc").alias("previous_utc"), F.col("timestamp_utc").alias("next_utc"),
                         (F.col("step") / 1_000_000).alias("gap_s"), (F.col("interval") / 1_000_000).alias("interval_s"))


def cadence_frozen_flags(raw: DataFrame, span_seconds: int = 7200, earliest: str = EARLIEST) -> DataFrame:
    """The frozen flag with a threshold per probe: as many readings as it usually sends in ``span_seconds``, at least two.

    A probe without two reading times keeps the fixed threshold.
    """
    usual = reporting_intervals(reporting_steps(raw, earliest), 50)
    need = usual.select(F.col("probe_id").alias("_probe"), F.greatest(
        F.lit(2), F.ceil(F.lit(span_seconds * 1_000_000) / F.col("interval"))).cast("long").alias("_need"))
    rows = temperature_runs(raw).rows
    rows = rows.join(need, rows["probe_id"].eqNullSafe(need["_probe"]), "left").withColumn(
        "min_run", F.coalesce("_need", F.lit(DEFAULT_RULES.min_run)).cast("long"))
    return rows.select("ingestion_id", "probe_id", "timestamp_utc", "raw_temp_c", "min_run",
                       F.coalesce(F.col("temp_run_length") >= F.col("min_run"), F.lit(False)).alias("frozen_temp_flag"))
