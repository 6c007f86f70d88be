"""Live alerts for probes that have sent nothing for much longer than they usually do.

What is known of a probe is kept as the stretches of time without readings that
are worth knowing: its long silences, the time before its first reading and the
time since its last.  A new reading, however late, can only matter inside one of
these, which it splits.  So the state stays small, and neither the order of
arrival nor the size of batches changes the alerts.

After every micro-batch the stretches are written as a new version, keyed by
batch id, so that a replayed batch rewrites its own version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorqa.functions.timecols import epoch_micros
from sensorqa.operators.cadence import EARLIEST, reporting_intervals, reporting_steps
from sensorqa.operators.carry import carried
from sensorqa.streaming.sources import run_available
from sensorqa.workspace import path_exists

#: Bounds of the time before a first and after a last reading.
FAR = 1 << 60
STRETCH = ["probe_id", "since", "until", "limit"]


def silence_limits(history: DataFrame, factor: int = 6, percent: int = 90, earliest: str = EARLIEST) -> DataFrame:
    """The longest usual silence of each probe in microseconds: ``factor`` of its own reporting intervals."""
    usual = reporting_intervals(reporting_steps(history, earliest), percent)
    return usual.select("probe_id", (F.col("interval") * factor).cast("long").alias("limit"))


def split_stretches(stretches: DataFrame, times: DataFrame) -> DataFrame:
    """``stretches`` split at the ``times(probe_id, at)`` that lie inside them; parts within the limit are dropped."""
    known = stretches.select("probe_id", F.col("since").alias("at"), F.struct("since", "until", "limit").alias("stretch"), F.lit(None).cast("long").alias("reading"))
    news = times.select("probe_id", "at", F.lit(None).cast(known.schema["stretch"].dataType).alias("stretch"), F.col("at").alias("reading"))
    rows = carried(known.union(news), {"stretch": F.col("stretch"), "before": F.col("reading")}, F.col("at"), earlier_only=True)
    inside = rows.where(F.col("reading").isNotNull() & (F.col("reading") < F.col("stretch.until"))).select("probe_id", "stretch.*", "before", "reading")
    kept = lambda part: (part["until"] - part["since"] > part["limit"]) | (part["since"] == -FAR) | (part["until"] == FAR)
    part = lambda since, until: F.struct(since.alias("since"), until.alias("until"), F.col("limit"))
    upto = part(F.greatest("since", "before"), F.col("reading"))
    # Few parts are longer than the limit, so a stretch's parts fit one row and the readings are gone through once.
    split = inside.groupBy("probe_id", "since").agg(F.collect_set(F.when(kept(upto), upto)).alias("parts"), F.max("reading").alias("last"))
    after = part(F.coalesce("last", "since"), F.col("until"))
    parts = stretches.join(split, ["probe_id", "since"], "left").select(
        "probe_id", F.explode(F.concat(F.coalesce("parts", F.array().cast("array<struct<since:bigint,until:bigint,limit:bigint>>")), F.array(after))).alias("part"))
    return parts.where(kept(F.col("part"))).select("probe_id", "part.*")


def run_silence_alerts(spark: SparkSession, stream: DataFrame, limits: DataFrame, table_dir: str, checkpoint: str, earliest: str = EARLIEST) -> DataFrame:
    """Brings the table of silences up to date with everything available; returns the alerts.

    ``limits(probe_id, limit)`` is needed when the table is first written.
    """
    def write_version(batch: DataFrame, batch_id: int) -> None:
        recent = batch.where(F.col("timestamp_utc") >= F.lit(earliest).cast("timestamp"))
        times = recent.select("probe_id", epoch_micros(recent, "timestamp_utc").alias("at"))
        own = batch.sparkSession
        before = own.read.parquet(table_dir).where(F.col("batch_id") < batch_id) if path_exists(own, table_dir) else None
        last = before.agg(F.max("batch_id").alias("id"), F.max("newest").alias("newest")).first() if before is not None else None
        if last is None or last["id"] is None:
            stretches, newest = limits.select("probe_id", F.lit(-FAR).alias("since"), F.lit(FAR).alias("until"), "limit"), -FAR
        else:
            stretches, newest = before.where(F.col("batch_id") == last["id"]).select(*STRETCH), last["newest"]
        newest = max(newest, times.agg(F.max("at")).first()[0] or -FAR)
        version = split_stretches(stretches, times).withColumn("newest", F.lit(newest).cast("long"))
        version.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    run_available(stream.writeStream.foreachBatch(write_version), checkpoint)
    return latest_silences(spark, table_dir)


def latest_silences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every silence known by now; ``back_utc`` is null while it lasts."""
    versions = spark.read.parquet(table_dir)
    latest = versions.join(versions.agg(F.max("batch_id").alias("batch_id")), "batch_id")
    ended = F.col("until") < FAR
    silent = latest.where((F.col("since") > -FAR) & (ended | (F.col("newest") - F.col("since") > F.col("limit"))))
    return silent.select("probe_id", F.timestamp_micros("since").alias("silent_since"), F.timestamp_micros(F.when(ended, F.col("until"))).alias("back_utc"))
