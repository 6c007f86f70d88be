"""Series for analysis: values known at a time, one common clock, and stretches of similar shape."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorqa.functions.rules import with_clean_moisture
from sensorqa.functions.timecols import epoch_micros
from sensorqa.operators.cadence import EARLIEST
from sensorqa.operators.carry import CELL, carried, in_cells

MARK_SECONDS = 600
#: Marks whose stretches one task compares at once.
CHUNK_MARKS = 8192


def last_known_moisture(raw: DataFrame, earliest: str = EARLIEST) -> DataFrame:
    """Each temperature reading with the latest possible moisture its probe had sent by then, and its age.

    Of several moistures at that latest time the last loaded one counts, for all
    readings alike.  A reading before any moisture stays, without one.
    """
    recent = with_clean_moisture(raw.where(F.col("timestamp_utc") >= F.lit(earliest).cast("timestamp")))
    at = epoch_micros(recent, "timestamp_utc")
    known = F.when(F.col("clean_moisture_pct").isNotNull(), F.struct(at.alias("at"), "ingestion_id", "clean_moisture_pct", "timestamp_utc"))
    rows = carried(recent, {"known": known}, at).where(F.col("raw_temp_c").isNotNull())
    return rows.select("ingestion_id", "probe_id", "timestamp_utc", "raw_temp_c", F.col("known.clean_moisture_pct").alias("moisture_pct"),
                       F.col("known.timestamp_utc").alias("moisture_utc"), ((at - F.col("known.at")) / 1_000_000).alias("age_s"))


def aligned_series(clean: DataFrame, max_gap_seconds: int = 7200, earliest: str = EARLIEST) -> DataFrame:
    """Trusted moisture and temperature of every probe at common ten-minute marks.

    ``clean`` holds each reading once, with its quality flags.  A mark without a
    value gets the one on the straight line between the nearest values before and
    after, unless these are more than ``max_gap_seconds`` apart.  The gap columns
    hold that distance: 0 for a measured value, null where a side has none.

    ``clean`` is read several times, so it should be stored rather than computed.
    """
    recent = clean.where(F.col("timestamp_utc") >= F.lit(earliest).cast("timestamp"))
    trusted = recent.select("probe_id", epoch_micros(recent, "timestamp_utc").alias("at"), F.col("clean_moisture_pct").cast("double").alias("moisture"),
                            F.when(~F.col("frozen_temp_flag"), F.col("raw_temp_c").cast("double")).alias("temp"))
    step = MARK_SECONDS * 1_000_000
    spans = trusted.groupBy("probe_id").agg((F.ceil(F.min("at") / step) * step).alias("first"), (F.floor(F.max("at") / step) * step).alias("last"))
    marks = spans.where("first <= last").select("probe_id", F.explode(F.sequence("first", "last", F.lit(step))).alias("at"),
                                                F.lit(None).cast("double").alias("moisture"), F.lit(None).cast("double").alias("temp"), F.lit(True).alias("mark"))
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("at"), F.col(c).alias("value"))) for c in ("moisture", "temp")}
    points = in_cells(trusted.withColumn("mark", F.lit(False)).union(marks), F.col("at")).repartition(CELL).groupBy(CELL, "probe_id", "at").agg(
        F.avg("moisture").alias("moisture"), F.avg("temp").alias("temp"), F.max("mark").alias("mark"))
    rows = carried(points, {f"{c}_before": v for c, v in known.items()}, F.col("at"), opposite={f"{c}_after": v for c, v in known.items()}).where("mark")

    def filled(channel: str) -> tuple[Column, Column]:
        a, b = F.col(f"{channel}_before"), F.col(f"{channel}_after")
        gap = b["at"] - a["at"]
        between = a["value"] + (b["value"] - a["value"]) * ((F.col("at") - a["at"]) / gap)
        value = F.when(gap == 0, a["value"]).when(gap <= max_gap_seconds * 1_000_000, between)
        return value, gap / 1_000_000

    moisture, temp = filled("moisture"), filled("temp")
    return rows.select("probe_id", F.timestamp_micros("at").alias("mark_utc"), moisture[0].alias("moisture_pct"), moisture[1].alias("moisture_gap_s"),
                       temp[0].alias("temp_c"), temp[1].alias("temp_gap_s"))


def reconstructed_temperatures(hourly: DataFrame, held_out_days: int = 7, least_means: int = 24, earliest: str = EARLIEST) -> DataFrame:
    """Temperatures of hours in which a probe has none it can be trusted with, estimated from the other probes.

    An hour's course is how far the probes lie above or below their own means on
    average.  A probe follows that course by a factor of its own, fitted by least
    squares.  Every day whose number plus ``probe_id`` is a multiple of
    ``held_out_days`` is kept out of all of this and estimated too, which shows the
    error.  One row per hour estimated.  Probes with fewer than ``least_means``
    means on other days get no estimate.

    Sums are of whole thousandths of a degree, so each run gives the same values.
    """
    rows = hourly.where(F.col("hour_utc") >= F.lit(earliest).cast("timestamp")).select(
        "probe_id", F.floor(F.unix_micros("hour_utc") / 3_600_000_000).alias("hour"), "mean_temp_c")
    held_out = F.pmod(F.floor(F.col("hour") / 24) + F.col("probe_id"), F.lit(held_out_days)) == 0
    known = rows.where(F.col("mean_temp_c").isNotNull() & ~held_out).select("probe_id", "hour", F.round(F.col("mean_temp_c") * 1000).cast("long").alias("value"))
    level = known.groupBy("probe_id").agg(F.round(F.avg("value")).cast("long").alias("level"), F.count(F.lit(1)).alias("means"))
    known = known.join(level, "probe_id").withColumn("above", F.col("value") - F.col("level"))
    course = known.groupBy("hour").agg(F.sum("above").alias("sum"), F.count(F.lit(1)).alias("probes"))

    # A probe's own values are left out of the course it is compared with.
    others = known.join(course, "hour").where("probes > 1").withColumn(
        "course", F.round((F.col("sum") - F.col("above")) / (F.col("probes") - 1)).cast("long"))
    fits = others.groupBy("probe_id").agg(F.sum(F.col("course") * F.col("above")).alias("xy"), F.sum(F.col("course") * F.col("course")).alias("xx"))
    model = level.where(F.col("means") >= least_means).join(fits, "probe_id", "left").select(
        "probe_id", "level", F.when(F.col("xx") > 0, F.col("xy") / F.col("xx")).otherwise(1.0).alias("factor"))

    spans = rows.groupBy("probe_id").agg(F.min("hour").alias("a"), F.max("hour").alias("z")).select("probe_id", F.explode(F.sequence("a", "z")).alias("hour"))
    asked = spans.join(rows, ["probe_id", "hour"], "left").withColumn("held_out", held_out).where("held_out or mean_temp_c is null")
    estimate = (F.col("level") + F.col("factor") * F.col("sum") / F.col("probes")) / 1000
    return asked.join(model, "probe_id", "left").join(course, "hour", "left").select(
        "probe_id", F.timestamp_micros(F.col("hour") * 3_600_000_000).alias("hour_utc"), "held_out", "mean_temp_c", estimate.alias("estimated_temp_c"))


def closest_stretch(marks: np.ndarray, values: np.ndarray, example: np.ndarray) -> tuple[int, float] | None:
    """First mark and distance of the stretch of consecutive marks most like the scaled example; none without a whole stretch."""
    size = len(example)
    if len(values) < size:
        return None
    stretches = np.lib.stride_tricks.sliding_window_view(values, size)
    usable = (marks[size - 1:] - marks[:len(stretches)] == size - 1) & (stretches.max(1) > stretches.min(1))
    best = None
    for part in np.array_split(np.flatnonzero(usable), -(-usable.sum() // 1024) or 1):
        if len(part):
            own = stretches[part]
            scaled = (own - own.mean(1, keepdims=True)) / own.std(1, keepdims=True)
            distance = np.sqrt(((scaled - example) ** 2).sum(1))
            first = int(np.flatnonzero(distance <= distance.min() + 1e-9)[0])
            if best is None or distance[first] < best[1] - 1e-9:
                best = int(marks[part[first]]), float(distance[first])
    return best


def similar_stretches(aligned: DataFrame, probe_id: int, start: datetime, hours: int = 48) -> DataFrame:
    """For every other probe, the stretch whose moisture moved most like that of ``probe_id`` from ``start`` on.

    Stretches and the example are scaled to mean 0 and deviation 1 before their
    distance is taken.  Every stretch of consecutive marks with values competes.
    Long series are cut into chunks that overlap by one stretch.
    """
    size, step = hours * 3600 // MARK_SECONDS, MARK_SECONDS * 1_000_000
    mark = (F.unix_micros("mark_utc") / step).cast("long")
    known = aligned.where(F.col("moisture_pct").isNotNull()).select("probe_id", mark.alias("mark"), F.col("moisture_pct").alias("value"))
    first = int(start.timestamp()) // MARK_SECONDS
    example = known.where((F.col("probe_id") == probe_id) & F.col("mark").between(first, first + size - 1)).orderBy("mark").toPandas()["value"].to_numpy()
    out = "probe_id int, mark long, distance double"
    if len(example) < size or example.min() == example.max():
        return known.sparkSession.createDataFrame([], out).select("probe_id", F.timestamp_micros(F.col("mark")).alias("start_utc"), "distance")
    example = (example - example.mean()) / example.std()

    def closest(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("mark")
        found = closest_stretch(rows["mark"].to_numpy(), rows["value"].to_numpy(), example)
        return pd.DataFrame([(rows["probe_id"].iloc[0], *found)] if found else [], columns=["probe_id", "mark", "distance"])

    chunk = F.floor(F.col("mark") / CHUNK_MARKS)
    overlap = F.floor((F.col("mark") - (size - 1)) / CHUNK_MARKS)  # stretches of the chunks before reach this mark
    chunks = known.where(F.col("probe_id") != probe_id).withColumn("chunk", F.explode(F.sequence(overlap, chunk)))
    best = chunks.groupBy("probe_id", "chunk").applyInPandas(closest, out)
    least = best.groupBy("probe_id").agg(F.min("distance").alias("least"), F.collect_list(F.struct("mark", "distance")).alias("all"))
    tied = F.array_min(F.filter("all", lambda s: s["distance"] <= F.col("least") + 1e-9))
    return least.select("probe_id", F.timestamp_micros(tied["mark"] * step).alias("start_utc"), tied["distance"].alias("distance"))

