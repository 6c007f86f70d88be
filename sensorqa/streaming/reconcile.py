"""Comparing live frozen alerts with the authoritative batch flags, per probe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorqa.operators.joins import broadcast_if_small
from sensorqa.operators.runs import frozen_flag_column, temperature_runs
from sensorqa.schema import DEFAULT_RULES


def reconcile_alerts(readings: DataFrame, alerts: DataFrame, min_run: int = DEFAULT_RULES.min_run,
                     grid_seconds: float | None = None) -> DataFrame:
    """Per probe: frozen runs in batch, live alerts, and alerts whose reading batch does not flag.

    The readings are labelled once; only frozen ones and those that raised an
    alert are kept, which gives both the batch runs and the flags.
    """
    raised = broadcast_if_small(alerts.select(F.col("alert_ingestion_id").alias("_fid")).distinct())
    rows = temperature_runs(readings, grid_seconds=grid_seconds).rows.withColumn("_flag", frozen_flag_column(min_run))
    kept = rows.join(raised, rows["ingestion_id"] == raised["_fid"], "left").where(F.col("_flag") | F.col("_fid").isNotNull()).select(
        "probe_id", "temp_run_id", "_flag", "_fid").checkpoint(eager=True)
    batch_runs = kept.where("_flag").groupBy("probe_id").agg(F.count_distinct("temp_run_id").alias("batch_runs"))
    flags = kept.where(F.col("_fid").isNotNull()).select("_fid", "_flag")
    checked = alerts.join(flags, alerts["alert_ingestion_id"] == flags["_fid"], "left")
    per_alerts = checked.groupBy("probe_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(~F.coalesce(F.col("_flag"), F.lit(False))).alias("unconfirmed_alerts"))
    joined = batch_runs.join(per_alerts, "probe_id", "full_outer")
    return joined.select(
        "probe_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("batch_runs", "alerts", "unconfirmed_alerts")],
    ).orderBy("probe_id")
