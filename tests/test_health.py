"""Cadence rules and health tables against plain Python over the smallest real table."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from sensorqa.operators import cadence, health
from sensorqa.operators.runs import attach_run_length, frozen_flags
from sensorqa.plans.clean import clean_readings
from sensorqa.tables import read_table

CUT = int(datetime(2026, 1, 1, tzinfo=timezone.utc).timestamp()) * 10**6
HOUR = 3_600_000_000


@pytest.fixture(scope="module")
def telemetry(spark, sf_small):
    return read_table(spark, sf_small, "telemetry").cache()


@pytest.fixture(scope="module")
def rows(telemetry):
    return telemetry.withColumn("us", F.unix_micros("timestamp_utc")).collect()


def _micros(df, *names):
    return df.select(*[F.unix_micros(c).alias(c) if c in names else F.col(c) for c in df.columns])


def _interval(steps, percent):
    ordered = sorted(steps)
    return ordered[math.ceil(len(ordered) * percent / 100) - 1]


def _steps(rows):
    times = defaultdict(set)
    for r in rows:
        if r.us >= CUT:
            times[r.probe_id].add(r.us)
    return {p: list(zip(sorted(t), sorted(t)[1:])) for p, t in times.items() if len(t) > 1}


def test_gaps_follow_each_probes_interval(telemetry, rows):
    want = set()
    for probe, pairs in _steps(rows).items():
        usual = _interval([b - a for a, b in pairs], 90)
        want |= {(probe, a, b, (b - a) / 1e6, usual / 1e6) for a, b in pairs if b - a > 6 * usual}
    got = list(map(tuple, _micros(cadence.cadence_gaps(telemetry), "previous_utc", "next_utc").collect()))
    assert want and len(got) == len(want) and set(got) == want


def test_frozen_threshold_follows_each_probes_interval(telemetry, rows):
    need = {p: max(2, math.ceil(7200e6 / _interval([b - a for a, b in pairs], 50))) for p, pairs in _steps(rows).items()}
    length = {r.ingestion_id: r.temp_run_length or 0 for r in attach_run_length(telemetry).collect()}
    got = cadence.cadence_frozen_flags(telemetry).collect()
    assert len(got) == len(rows) and len({r.min_run for r in got}) > 1
    for r in got:
        assert r.min_run == need.get(r.probe_id, 12)
        assert r.frozen_temp_flag == (length[r.ingestion_id] >= r.min_run)


def test_reloads_are_counted_once(spark, telemetry, rows):
    first = {}
    for r in sorted(rows, key=lambda r: r.ingestion_id):
        first.setdefault(tuple(r)[1:6], []).append(r.ingestion_id)
    copies = {ids[0]: len(ids) for ids in first.values()}
    kept = telemetry.where(F.col("ingestion_id").isin(list(copies)))
    got = health.without_reloads(telemetry)
    assert {r.ingestion_id: r.copies for r in got.collect()} == copies and max(copies.values()) > 1
    want = clean_readings(kept, keep_ingestion_id=True)
    assert Counter(map(tuple, got.select(*want.columns).collect())) == Counter(map(tuple, want.collect()))
    loaded = {r.ingestion_id: r.temp_run_length for r in attach_run_length(telemetry).collect()}
    alone = {r.ingestion_id: r.temp_run_length for r in attach_run_length(kept).collect()}
    assert all((r.temp_run_length, r.loaded_run_length) == (alone[r.ingestion_id], loaded[r.ingestion_id]) for r in got.collect())


def test_hourly_means_use_trusted_values_only(telemetry):
    clean = health.without_reloads(telemetry)
    hours = defaultdict(list)
    for r in clean.withColumn("us", F.unix_micros("timestamp_utc")).collect():
        hours[r.probe_id, r.us // HOUR * HOUR].append(r)

    def mean(values):
        return (sum(values) / len(values)).quantize(Decimal("0.000001"), ROUND_HALF_UP) if values else None

    want = set()
    for key, rs in hours.items():
        moist = [r.clean_moisture_pct for r in rs if r.clean_moisture_pct is not None]
        temp = [r.raw_temp_c for r in rs if r.raw_temp_c is not None and not r.frozen_temp_flag]
        want.add((*key, len(rs), len(moist), mean(moist), len(temp), mean(temp),
                  sum(r.raw_moisture_pct is not None and r.clean_moisture_pct is None for r in rs),
                  sum(r.battery_dropout_flag for r in rs), sum(r.frozen_temp_flag for r in rs)))
    got = health.hourly_trusted(clean)
    assert dict(got.dtypes)["mean_temp_c"] == "decimal(9,6)"
    assert set(map(tuple, _micros(got, "hour_utc").collect())) == want


def test_means_round_half_away_from_zero(spark):
    values = [(Decimal("-0.01"),)] + [(Decimal("0.00"),)] * 31  # -0.0003125
    df = spark.createDataFrame(values, "v decimal(5,2)")
    assert df.agg(health._exact_mean(F.col("v"))).first()[0] == Decimal("-0.000313")
    assert df.limit(0).agg(health._exact_mean(F.col("v"))).first()[0] is None


def test_timeline_covers_every_reading(telemetry, rows):
    frozen = {r.ingestion_id: r.frozen_temp_flag for r in frozen_flags(telemetry).collect()}

    def state(r):
        bad = r.raw_moisture_pct is not None and not 0 <= r.raw_moisture_pct <= 100
        lost = r.battery_v < Decimal("2.80") and r.raw_moisture_pct is None and r.raw_temp_c is None
        return bad, lost, frozen[r.ingestion_id]

    want = set()
    ordered = sorted(rows, key=lambda r: (r.probe_id, r.us, r.ingestion_id))
    for probe, rs in groupby(ordered, key=lambda r: r.probe_id):
        stretches = [list(g) for _, g in groupby(rs, key=state)]
        ends = [s[0].us for s in stretches[1:]] + [None]
        want |= {(probe, s[0].ingestion_id, s[0].us, end, len(s), *state(s[0])) for s, end in zip(stretches, ends)}
    got = _micros(health.health_timeline(telemetry), "valid_from", "valid_to")
    assert set(map(tuple, got.collect())) == want


def test_coverage_counts_every_active_hour(telemetry, rows):
    seen, lost = defaultdict(set), defaultdict(set)
    for r in rows:
        if r.us >= CUT:
            seen[r.probe_id].add(r.us // HOUR)
            if r.battery_v < Decimal("2.80") and r.raw_moisture_pct is None and r.raw_temp_c is None:
                lost[r.us // HOUR].add(r.probe_id)
    want = set()
    for hour in range(min(map(min, seen.values())), max(map(max, seen.values())) + 1):
        active = [p for p, hs in seen.items() if min(hs) <= hour <= max(hs)]
        if active:
            reporting = sum(hour in seen[p] for p in active)
            want.add((hour * HOUR, len(active), reporting, len(active) - reporting, len(lost[hour])))
    got = _micros(health.fleet_coverage(telemetry), "hour_utc").collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)
    assert health.fleet_coverage(telemetry.limit(0)).count() == 0
