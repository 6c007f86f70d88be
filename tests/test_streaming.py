"""Streaming jobs end where the batch definitions say, across a stop and restart."""

from __future__ import annotations

import random
import time
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from builders import NAIVE_START, golden, readings, temps
from sensorqa.operators import reports
from sensorqa.plans.clean import clean_view
from sensorqa.streaming import alerts, counts, flags, reconcile
from sensorqa.streaming.sources import readings_stream
from sensorqa.workspace import scratch_path


def _feed(df, src, parts):
    """Writes the rows as ``parts`` files in ingestion-id order, one file at a time."""
    bounds = df.agg(F.min("ingestion_id"), F.max("ingestion_id")).first()
    width = (bounds[1] - bounds[0]) // parts + 1
    for k in range(parts):
        lo = bounds[0] + k * width
        df.where((F.col("ingestion_id") >= lo) & (F.col("ingestion_id") < lo + width)).coalesce(1) \
            .write.mode("append").parquet(src)
        time.sleep(0.05)


def _run_twice(spark, df, run, parts=4, extra=None):
    src, ckpt = scratch_path(spark, "src"), scratch_path(spark, "ckpt")
    first = df.where(F.col("ingestion_id") <= 600)
    _feed(first, src, parts)
    run(readings_stream(spark, src, files_per_batch=1), ckpt)
    _feed(df.where(F.col("ingestion_id") > 600), src, parts)
    if extra is not None:
        extra.coalesce(1).write.mode("append").parquet(src)
    return run(readings_stream(spark, src, files_per_batch=1), ckpt)


def test_rule_flags_stream_equals_batch_rules(spark):
    df = golden(spark)
    sink = scratch_path(spark, "sink")
    out = _run_twice(spark, df, lambda s, c: flags.run_rule_flags(spark, s, sink, c))
    assert out.count() == 1296 and out.select("ingestion_id").distinct().count() == 1296
    assert out.where("battery_dropout_flag").count() == 109 and out.where("invalid_moisture_flag").count() == 2


def test_running_counts_equal_batch_counts(spark):
    df = golden(spark)
    table = scratch_path(spark, "counts")
    out = _run_twice(spark, df, lambda s, c: counts.run_counts(spark, s, table, c))
    expected = {r.probe_id: tuple(r)[1:4] for r in reports.qa_by_probe(clean_view(df)).collect()}
    assert {r.probe_id: tuple(r)[1:] for r in out.collect()} == expected


def _expected_alerts(rows, min_run=12, lateness=timedelta(hours=1)):
    by_probe = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        by_probe[r[1]].append(r)
    out = set()
    for probe, rs in by_probe.items():
        kept, top = [], None
        for r in rs:
            if top is not None and r[2] < top - lateness:
                continue
            kept.append(r)
            top = r[2] if top is None else max(top, r[2])
        kept.sort(key=lambda r: (r[2], r[0]))
        last, n, start = None, 0, None
        for r in kept:
            v = r[4]
            if v is not None and v == last:
                n += 1
            elif v is not None:
                last, n, start = v, 1, r[2]
            else:
                last, n, start = None, 0, None
            if n == min_run:
                out.add((probe, Decimal(v), start, r[2], r[0]))
    return out


def test_frozen_alerts_match_the_definition_with_late_rows(spark):
    rnd = random.Random(4)
    rows = []
    for probe in (1, 2):
        t = 0
        for k in range(700):
            t += 10
            minute = t - rnd.choice([90, 120]) if rnd.random() < 0.03 else t
            temp = rnd.choice(["12.50", "12.50", "12.50", "13.00", None])
            if 200 <= k < 240 or 400 <= k < 420 or 600 <= k < 612:
                temp = "12.50" if probe == 1 else "13.00"
            rows.append((len(rows) + 1, probe, minute, "20.00", temp, "3.90"))
    df = readings(spark, rows)
    markers = alerts.end_of_input_markers(df, len(rows))
    sink = scratch_path(spark, "alerts")
    out = _run_twice(spark, df, lambda s, c: alerts.run_frozen_alerts(spark, s, sink, c), extra=markers)
    got = {(r.probe_id, r.raw_temp_c, r.run_start, r.alert_ts, r.alert_ingestion_id) for r in out.collect()}
    py_rows = [(i, p, NAIVE_START + timedelta(minutes=m), mo, None if t is None else Decimal(t))
               for i, p, m, mo, t, _ in rows]
    expected = _expected_alerts(py_rows)
    assert got == expected and len(got) >= 6
    rec = {r.probe_id: tuple(r)[1:] for r in reconcile.reconcile_alerts(df, out).collect()}
    assert set(rec) == {1, 2} and all(a >= u for _, a, u in rec.values())


def test_alert_times_do_not_depend_on_the_session_time_zone(spark):
    def alerts_in(zone):
        spark.conf.set("spark.sql.session.timeZone", zone)
        sink = scratch_path(spark, "alerts-zone")
        out = _run_twice(spark, df, lambda s, c: alerts.run_frozen_alerts(spark, s, sink, c), extra=markers)
        return out.select(F.unix_micros("run_start"), F.unix_micros("alert_ts"), "alert_ingestion_id").collect()

    df = readings(spark, [(k + 595, 1, 10 * k, "20.00", "12.50", "3.90") for k in range(14)]).checkpoint()
    markers = alerts.end_of_input_markers(df, 608)
    try:
        assert alerts_in("UTC") == alerts_in("America/New_York") != []
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_stream_goes_on_after_its_end_was_marked(spark):
    df = readings(spark, [(k + 1, 1, 10 * k, "20.00", "12.50", "3.90") for k in range(8)])
    later = readings(spark, [(k + 101, 1, 10 * k, "20.00", "12.50", "3.90") for k in range(8, 16)])
    step_input = df.unionByName(alerts.end_of_input_markers(df, 8))
    src, sink, ckpt = (scratch_path(spark, n) for n in ("resume-src", "resume-sink", "resume-ckpt"))
    for part in (step_input, later.unionByName(alerts.end_of_input_markers(df, 200))):
        part.coalesce(1).write.mode("append").parquet(src)
        out = alerts.run_frozen_alerts(spark, readings_stream(spark, src), sink, ckpt)
    assert [r.alert_ingestion_id for r in out.collect()] == [112]


def test_reconciliation_labels_the_readings_once(spark):
    readings = temps(spark, ["20.00"] * 12 + ["21.00"] * 3 + ["20.00"] * 12)
    alerts = readings.where(F.col("ingestion_id").isin(12, 14)).select("probe_id", F.col("ingestion_id").alias("alert_ingestion_id"))
    got = reconcile.reconcile_alerts(readings, alerts)
    assert "Window" not in got._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in got.collect()] == [(1, 2, 2, 1)]
