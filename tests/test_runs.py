"""Runs of equal temperatures: the documented edge cases and brute-force checks at any segmentation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

import reference_runs
from builders import NAIVE_START, readings, temps
from sensorqa.operators import reports, runs
from sensorqa.operators.sequences import RunSpec, label_runs
from sensorqa.plans.clean import clean_view

A, B = "12.50", "13.00"


def frozen_count(df, grid_seconds=None):
    return runs.frozen_flags(df, grid_seconds=grid_seconds).where("frozen_temp_flag").count()


@pytest.mark.parametrize("seq, expected", [
    ([A] * 11, 0),
    ([A] * 12, 12),
    ([A] * 6 + [None] + [A] * 6, 0),
    ([None] * 12, 0),
    ([A] * 6 + [B] + [A] * 6, 0),
    ([A] * 12 + [B] * 12, 24),
    ([A] * 12 + [B] + [A] * 12, 24),
])
def test_frozen_rule_cases(spark, seq, expected):
    df = temps(spark, seq)
    assert frozen_count(df) == expected
    assert frozen_count(df, grid_seconds=3) == expected


def test_gaps_do_not_break_runs_and_probes_do(spark):
    gap = temps(spark, [A] * 12, times=[k * 10 if k < 6 else 4320 + k * 10 for k in range(12)])
    assert frozen_count(gap) == 12
    two = temps(spark, [A] * 6).unionByName(temps(spark, [A] * 6, probe=2, start_id=100))
    assert frozen_count(two) == 0


def test_rows_loaded_twice_count_twice(spark):
    once = temps(spark, [A] * 6)
    twice = once.unionByName(temps(spark, [A] * 6, start_id=100))
    assert frozen_count(twice) == 12


def test_tied_rows_take_the_later_run_id(spark):
    times = list(range(0, 110, 10)) + [200, 200]
    df = temps(spark, [A] * 11 + [A, B], times=times)
    assert frozen_count(df) == 0
    ids = {r.ingestion_id: r.temp_run_id for r in runs.run_ids(df).collect()}
    assert ids[12] == ids[13] == 2 and ids[1] == 1


def test_tied_null_row_joins_the_run(spark):
    times = [0, 0] + [10 * (k + 1) for k in range(11)]
    df = temps(spark, [None, A] + [A] * 11, times=times)
    assert frozen_count(df) == 13
    summary = {r.raw_temp_c: r.flagged_rows for r in reports.frozen_summary(clean_view(df)).collect()}
    assert summary == {Decimal(A): 12, None: 1}


def test_markers_and_ids_documented_example(spark):
    df = temps(spark, [A, A, None, None, A, B])
    rows = sorted(runs.run_ids(df).collect(), key=lambda r: r.ingestion_id)
    assert [r.new_temp_run_flag for r in rows] == [1, 0, 1, 1, 1, 1]
    assert [r.temp_run_id for r in rows] == [1, 1, 2, 3, 4, 5]
    lengths = {(r.temp_run_id, r.temp_run_length) for r in runs.run_lengths(df).collect()}
    assert lengths == {(1, 2), (4, 1), (5, 1)}
    attached = {r.ingestion_id: r.temp_run_length for r in runs.attach_run_length(df).collect()}
    assert attached[3] is None and attached[1] == 2


def _random_rows(seed, probes=(1, 2, 3), busy=1, n_busy=1500, n_other=150):
    rnd = random.Random(seed)
    rows, ident = [], 0
    for p in probes:
        t = 0
        for _ in range(n_busy if p == busy else n_other):
            t += rnd.choice([0, 0, 1, 10, 10, 10, 4320])
            v = rnd.choice([None, A, A, A, B, B]) if rnd.random() < 0.8 else None
            ident += 1
            rows.append((ident, p, t, "20.00", v, rnd.choice(["2.50", "3.90", "2.79"])))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("target", [None, 60, 10**9])
@pytest.mark.parametrize("ties", ["range", "rows"])
def test_labels_match_brute_force_at_any_segmentation(spark, target, ties):
    rows = _random_rows(7)
    df = readings(spark, rows)
    dicts = [dict(ingestion_id=i, probe_id=p, timestamp_utc=NAIVE_START + timedelta(minutes=m),
                  raw_temp_c=None if v is None else Decimal(v)) for i, p, m, _, v, _ in rows]
    expected = reference_runs.label(dicts, ties=ties)
    spec = RunSpec(value="raw_temp_c", ties=ties)
    labels = label_runs(df, spec, grid_seconds=target)
    got = {r.ingestion_id: (r.run_start, r.run_id, r.run_length) for r in labels.rows.collect()}
    assert got == expected
    # The run table agrees with the rows: lengths, first values and times of measured rows.
    by_run = defaultdict(list)
    for d in dicts:
        by_run[(d["probe_id"], expected[d["ingestion_id"]][1])].append(d)
    table = {(r.probe_id, r.run_id): r for r in labels.runs.collect()}
    assert set(table) == set(by_run)
    for k, members in by_run.items():
        measured = sorted((m for m in members if m["raw_temp_c"] is not None),
                          key=lambda m: (m["timestamp_utc"], m["ingestion_id"]))
        r = table[k]
        assert r.run_length == len(measured) and r.row_count == len(members)
        if measured:
            assert r.first_value == measured[0]["raw_temp_c"]
            assert r.first_time == measured[0]["timestamp_utc"] and r.last_time == measured[-1]["timestamp_utc"]


def test_run_reports_are_consistent(spark):
    df = readings(spark, _random_rows(11))
    lengths = runs.run_lengths(df).collect()
    measured = df.where("raw_temp_c IS NOT NULL").count()
    hist = {r.temp_run_length: r.runs for r in runs.run_length_histogram(df).collect()}
    assert sum(k * v for k, v in hist.items()) == measured
    assert sum(hist.values()) == len(lengths)
    sweep = runs.frozen_threshold_sweep(df).collect()
    assert [r.min_run for r in sweep] == list(range(2, 25))
    for a, b in zip(sweep, sweep[1:]):
        assert a.frozen_rows >= b.frozen_rows and a.frozen_runs >= b.frozen_runs and a.probes >= b.probes
    at12 = next(r for r in sweep if r.min_run == 12)
    assert at12.frozen_rows == frozen_count(df)
    episodes = runs.frozen_run_episodes(df).collect()
    assert at12.frozen_runs == len(episodes)


def test_quantiles_are_run_lengths_within_rank_error(spark):
    df = readings(spark, _random_rows(3))
    per_probe = defaultdict(list)
    for r in runs.run_lengths(df).collect():
        per_probe[r.probe_id].append(r.temp_run_length)
    for r in runs.run_length_quantiles(df).collect():
        values = sorted(per_probe[r.probe_id])
        n = len(values)
        assert r.runs == n and r.max_run_length == values[-1]
        assert r.p50 <= r.p90 <= r.p99 <= r.max_run_length
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_dropout_episodes_match_brute_force(spark):
    rows = _random_rows(5)
    df = readings(spark, [(i, p, m, None if v == "2.79" else mo, None if v == "2.79" else t, v)
                          for i, p, m, mo, t, v in rows])
    for target in (None, 600):
        got = Counter((r.probe_id, r.dropout_rows) for r in reports.dropout_episodes(df, grid_seconds=target).collect())
        data = sorted(df.collect(), key=lambda r: (r.probe_id, r.timestamp_utc, r.ingestion_id))
        expected = Counter()
        run = 0
        for k, r in enumerate(data):
            flagged = r.battery_v < Decimal("2.80") and r.raw_moisture_pct is None and r.raw_temp_c is None
            if flagged:
                run += 1
            last = k == len(data) - 1 or data[k + 1].probe_id != r.probe_id
            if run and (not flagged or last):
                expected[(r.probe_id, run)] += 1
                run = 0
            if not flagged:
                run = 0
        assert got == expected


def test_previous_row_matches_brute_force_at_any_segmentation(spark):
    from sensorqa.operators.sequences import with_previous

    rows = _random_rows(13)
    df = readings(spark, rows)
    ordered = defaultdict(list)
    for i, p, m, _, v, _ in rows:
        ordered[p].append((m, i, v))
    expected = {}
    for p, rs in ordered.items():
        rs.sort()
        for k, (m, i, v) in enumerate(rs):
            expected[i] = None if k == 0 else (None if rs[k - 1][2] is None else Decimal(rs[k - 1][2]))
    for target in (None, 600):
        got = {r.ingestion_id: r.prev_raw_temp_c
               for r in with_previous(df, ["raw_temp_c", "timestamp_utc"], grid_seconds=target).collect()}
        assert got == expected


def test_reading_gaps_lists_missing_stretches(spark):
    df = temps(spark, [A] * 5, times=[0, 10, 200, 210, 400])
    gaps = [(r.gap_seconds) for r in reports.reading_gaps(df).collect()]
    assert gaps == [190 * 60.0, 190 * 60.0]
    assert reports.reading_gaps(df, grid_seconds=2).count() == 2


def test_split_busy_probes_give_the_same_flags_on_real_data(spark, data_root):
    import os

    from sensorqa.tables import read_table

    for scale in ("sf0.01", "odd"):
        df = read_table(spark, os.path.join(data_root, scale), "telemetry")
        plain = runs.temperature_runs(df, grid_seconds=10**9)
        split = runs.temperature_runs(df)
        cols = ["ingestion_id", "new_temp_run_flag", "temp_run_id", "temp_run_length"]
        assert sorted(map(tuple, split.rows.select(*cols).collect())) == \
            sorted(map(tuple, plain.rows.select(*cols).collect()))
        run_cols = ["probe_id", "temp_run_id", "temp_run_length", "row_count", "first_value", "first_time", "last_time"]
        assert sorted(map(tuple, split.runs.select(*run_cols).collect())) == \
            sorted(map(tuple, plain.runs.select(*run_cols).collect()))


def test_reading_gaps_accept_wall_clock_times(spark):
    from pyspark.sql import functions as F

    df = temps(spark, [A] * 3, times=[0, 10, 200]).withColumn("timestamp_utc", F.col("timestamp_utc").cast("timestamp_ntz"))
    assert [r.gap_seconds for r in reports.reading_gaps(df).collect()] == [190 * 60.0]


def test_split_dropout_episodes_and_gaps_match_on_real_data(spark, data_root):
    import os

    from sensorqa.tables import read_table

    for scale in ("sf0.01", "odd"):
        df = read_table(spark, os.path.join(data_root, scale), "telemetry")
        for report in (reports.dropout_episodes, reports.reading_gaps):
            plain = sorted(map(tuple, report(df, grid_seconds=10**9).collect()))
            split = sorted(map(tuple, report(df).collect()))
            assert split == plain and plain


def test_a_busy_hour_spreads_over_segments_and_the_plan_holds_no_data(spark, scratch):
    path = f"{scratch}/readings"
    temps(spark, [A] * 20, times=[k // 4 for k in range(20)]).write.parquet(path)
    flagged = lambda: runs.frozen_flags(spark.read.schema(readings(spark, []).schema).parquet(path), grid_seconds=60)
    assert flagged().where("frozen_temp_flag").count() == 20
    temps(spark, [A] * 9 + [B], start_id=100, times=range(5, 15)).write.mode("append").parquet(path)
    assert flagged().where("frozen_temp_flag").count() == 29


def test_gaps_leave_out_readings_of_a_reset_clock(spark):
    df = temps(spark, [A] * 3, times=[-26 * 365 * 24 * 60 - 60 * 24 * 400, 0, 10])
    assert reports.reading_gaps(df).count() == 0
