"""Silence alerts from readings in any order and in batches of any size."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sensorqa.streaming import silences
from sensorqa.streaming.sources import readings_stream
from sensorqa.schema import RAW_SCHEMA
from sensorqa.tables import read_table
from sensorqa.workspace import scratch_path

START = datetime(2026, 6, 1, tzinfo=timezone.utc)


def expected(rows, limits: dict[int, int]) -> set[tuple]:
    """Silences of each probe among its sorted reading times; minutes."""
    newest = max(m for _, m in rows)
    out = set()
    for probe, limit in limits.items():
        times = sorted({m for p, m in rows if p == probe})
        out |= {(probe, a, b) for a, b in zip(times, times[1:]) if b - a > limit}
        if times and newest - times[-1] > limit:
            out.add((probe, times[-1], None))
    return out


def test_alerts_do_not_depend_on_order_batches_or_restarts(spark, scratch):
    rng = random.Random(7)
    rows = [(p, m) for p in (1, 2, 3) for m in range(0, 900, 10) if rng.random() < 0.5 and not (p == 2 and m > 500)] + [(9, 1500)]
    rows += rows[:20]
    limits = {1: 20, 2: 35, 3: 60, 4: 10}
    rng.shuffle(rows)
    minutes = lambda t: None if t is None else (t.replace(tzinfo=timezone.utc) - START) // timedelta(minutes=1)
    table, checkpoint, source = (scratch_path(spark, n) for n in ("silences", "silence-checkpoint", "silence-source"))
    known = spark.createDataFrame([(p, m * 60_000_000) for p, m in limits.items()], "probe_id int, limit long")
    done = 0
    for sizes in ([1, 40], [30, 5, 60]):  # two runs; each file is a batch
        for size in sizes:
            part = [(i, p, START + timedelta(minutes=m), None, None, None) for i, (p, m) in enumerate(rows[done:done + size])]
            filled = spark.createDataFrame(part, "ingestion_id long, probe_id int, timestamp_utc timestamp, m string, t string, v string").select(
                "ingestion_id", "probe_id", "timestamp_utc", *[F.lit(3).cast(RAW_SCHEMA[c].dataType).alias(c) for c in RAW_SCHEMA.names[3:]])
            filled.coalesce(1).write.mode("append").parquet(source)
            done += size
        got = silences.run_silence_alerts(spark, readings_stream(spark, source, files_per_batch=1), known, table, checkpoint).collect()
        assert sorted((r.probe_id, minutes(r.silent_since), minutes(r.back_utc) or 0) for r in got) == sorted(
            (p, a, b or 0) for p, a, b in expected(rows[:done], limits))


def test_silences_go_through_new_readings_once(spark, sf_small):
    known = spark.createDataFrame([(1, -silences.FAR, silences.FAR, 3)], "probe_id int, since long, until long, limit long")
    times = read_table(spark, sf_small, "telemetry").select("probe_id", F.unix_micros("timestamp_utc").alias("at"))
    # The second scan only sums up each cell of time.
    assert silences.split_stretches(known, times)._jdf.queryExecution().executedPlan().toString().count("FileScan") <= 2
