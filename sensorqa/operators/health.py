"""Analyst tables over the clean layer: readings without reloads, hourly means, state timelines and fleet coverage."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorqa.functions.rules import is_dropout, is_invalid, with_clean_moisture, with_dropout_flag
from sensorqa.functions.timecols import epoch_micros
from sensorqa.operators.cadence import EARLIEST
from sensorqa.operators.parts import parts_for
from sensorqa.operators.runs import frozen_flag_column, temperature_runs
from sensorqa.operators.sequences import SEGMENT, RunSpec, assign_segments, label_runs, with_previous
from sensorqa.schema import CLEAN_COLUMNS, DEFAULT_RULES, READING_COLUMNS

HOUR_MICROS = 3_600_000_000


def without_reloads(raw: DataFrame) -> DataFrame:
    """The clean layer over readings counted once, however often they were loaded.

    Of equal readings the first loaded one stays.  ``copies`` counts them, and
    ``loaded_run_length`` is the run length that the reloads had made of
    ``temp_run_length``.  Equal readings share a segment, so all steps use the
    one shuffle by segment.
    """
    loaded = temperature_runs(assign_segments(raw, "timestamp_utc"), whole_rows=True).rows
    once = loaded.groupBy(*SEGMENT, *READING_COLUMNS).agg(
        F.min_by("temp_run_length", "ingestion_id").alias("loaded_run_length"),
        F.count(F.lit(1)).alias("copies"), F.min("ingestion_id").alias("ingestion_id"))
    rows = temperature_runs(once).rows.withColumn("frozen_temp_flag", frozen_flag_column())
    rows = with_dropout_flag(with_clean_moisture(rows))
    return rows.select("ingestion_id", *CLEAN_COLUMNS, "copies", "temp_run_length", "loaded_run_length")


def _exact_mean(value: Column) -> Column:
    """Mean of hundredths to six places, rounded half away from zero in whole numbers."""
    total, n = F.sum((value * 100).cast("long")), F.count(value)
    twice = F.nullif(n * 2, F.lit(0))
    doubled = F.abs(total) * 20_000 + n
    rounded = ((doubled - doubled % twice) / twice).cast("decimal(18,0)") * F.lit(Decimal("0.000001"))
    return F.when(total < 0, -rounded).otherwise(rounded).cast("decimal(9,6)")


def hourly_trusted(clean: DataFrame) -> DataFrame:
    """Per probe and UTC hour, means over trustworthy values beside the counts of faulty ones."""
    hour = F.timestamp_micros(F.floor(epoch_micros(clean, "timestamp_utc") / HOUR_MICROS) * HOUR_MICROS)
    moisture = F.col("clean_moisture_pct")
    temperature = F.when(~F.col("frozen_temp_flag"), F.col("raw_temp_c"))
    return clean.groupBy("probe_id", hour.alias("hour_utc")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(moisture).alias("moisture_readings"), _exact_mean(moisture).alias("mean_moisture_pct"),
        F.count(temperature).alias("temp_readings"), _exact_mean(temperature).alias("mean_temp_c"),
        F.count_if(is_invalid("raw_moisture_pct", "clean_moisture_pct")).alias("invalid_moisture_rows"),
        F.count_if("battery_dropout_flag").alias("battery_dropout_rows"),
        F.count_if("frozen_temp_flag").alias("frozen_temp_rows"))


def health_timeline(raw: DataFrame) -> DataFrame:
    """Each probe's history as stretches of readings with unchanged quality flags.

    ``valid_to`` is the start of the next stretch, NULL for the current state.
    """
    flags = ["invalid_moisture_flag", "battery_dropout_flag", "frozen_temp_flag"]
    parts = parts_for(raw)
    rows = with_dropout_flag(with_clean_moisture(temperature_runs(assign_segments(raw, "timestamp_utc", parts=parts), whole_rows=True).rows))
    rows = rows.withColumn("frozen_temp_flag", frozen_flag_column()).withColumn(
        "invalid_moisture_flag", is_invalid("raw_moisture_pct", "clean_moisture_pct"))
    rows = rows.select(*SEGMENT, "ingestion_id", "probe_id", "timestamp_utc", *flags, F.concat(*[F.col(f).cast("string") for f in flags]).alias("_state"))
    spec = RunSpec(value="_state", ties="rows", start_col="_opens", id_col="_stretch", length_col="readings")
    starts = label_runs(rows, spec).rows.where("_opens = 1").drop(*SEGMENT)
    # The next stretch is the previous row when time runs backwards.
    mirrored = starts.withColumn("_back", F.timestamp_micros(-epoch_micros(starts, "timestamp_utc"))).withColumn("_order", -F.col("_stretch"))
    linked = with_previous(assign_segments(mirrored, "_back", parts=parts), ["timestamp_utc"], time="_back", tiebreak="_order", prefix="_next_")
    return linked.select("probe_id", F.col("ingestion_id").alias("first_ingestion_id"), F.col("timestamp_utc").alias("valid_from"),
                         F.col("_next_timestamp_utc").alias("valid_to"), "readings", *flags)


def fleet_coverage(raw: DataFrame, earliest: str = EARLIEST) -> DataFrame:
    """Per UTC hour, how many active probes reported, stayed silent or lost power.

    A probe is active from its first to its last hour with a reading.  Probes
    are counted as they enter and leave, so no row per silent hour is made.
    """
    dropout = is_dropout("battery_v", ["raw_moisture_pct", "raw_temp_c"], DEFAULT_RULES.low_battery)
    recent = raw.where(F.col("timestamp_utc") >= F.lit(earliest).cast("timestamp"))
    seen = recent.groupBy("probe_id", F.floor(epoch_micros(recent, "timestamp_utc") / HOUR_MICROS).alias("hour")).agg(
        F.max(dropout).alias("_dropout"))
    reports = seen.groupBy("hour").agg(F.count(F.lit(1)).alias("_reporting"), F.count_if("_dropout").alias("_dropouts"))
    spans = seen.groupBy("probe_id").agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"))
    changes = spans.select(F.explode(F.array(
        F.struct(F.col("_first").alias("hour"), F.lit(1).alias("by")),
        F.struct((F.col("_last") + 1).alias("hour"), F.lit(-1).alias("by")))).alias("c")).groupBy("c.hour").agg(F.sum("c.by").alias("_change"))
    hours = spans.agg(F.min("_first").alias("a"), F.max("_last").alias("z")).where("a is not null").select(
        F.explode(F.sequence("a", "z")).alias("hour"))
    # One row per hour of the whole history: small enough for a single running sum.
    active = F.sum(F.coalesce("_change", F.lit(0))).over(Window.orderBy("hour"))
    out = hours.join(changes, "hour", "left").join(reports, "hour", "left").withColumn("active_probes", active)
    reporting = F.coalesce("_reporting", F.lit(0))
    return out.where("active_probes > 0").select(
        F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("hour_utc"), "active_probes", reporting.alias("reporting_probes"),
        (F.col("active_probes") - reporting).alias("silent_probes"), F.coalesce("_dropouts", F.lit(0)).alias("dropout_probes"))
