"""Series and fleet reports against plain Python over whole tables."""

from __future__ import annotations

import bisect
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from sensorqa.functions.rules import with_clean_moisture
from sensorqa.operators import fleet, health, series
from sensorqa.operators.links import linked_groups
from sensorqa.plans.clean import clean_readings
from sensorqa.tables import read_table

EARLIEST, HOUR = datetime(2026, 1, 1), timedelta(hours=1)


@pytest.fixture(scope="module")
def raw(spark, sf_mid):
    return read_table(spark, sf_mid, "telemetry")


@pytest.fixture(scope="module")
def rows(raw):
    return [r for r in with_clean_moisture(raw).collect() if r.timestamp_utc >= EARLIEST]


@pytest.fixture(scope="module")
def once(raw):
    """Readings counted once, with their flags."""
    return health.without_reloads(raw).checkpoint()


def by_probe(rows):
    out = defaultdict(list)
    for r in rows:
        out[r.probe_id].append(r)
    return out


def seconds(span: timedelta) -> float:
    return span / timedelta(microseconds=1) / 1_000_000


def test_last_known_moisture(raw, rows):
    expected = {}
    for own in by_probe(rows).values():
        known = {}
        for r in sorted(own, key=lambda r: r.ingestion_id):
            if r.clean_moisture_pct is not None:
                known[r.timestamp_utc] = r.clean_moisture_pct
        times = sorted(known)
        for r in own:
            if r.raw_temp_c is not None:
                i = bisect.bisect_right(times, r.timestamp_utc)
                t = times[i - 1] if i else None
                expected[r.ingestion_id] = (r.raw_temp_c, known.get(t), t, seconds(r.timestamp_utc - t) if i else None)
    got = {r.ingestion_id: tuple(r)[3:] for r in series.last_known_moisture(raw).collect()}
    assert got == expected


def test_aligned_series(once):
    own = by_probe(r for r in once.collect() if r.timestamp_utc >= EARLIEST)
    got = by_probe(series.aligned_series(once).collect())
    step = timedelta(minutes=10)
    for probe, readings in own.items():
        times = [r.timestamp_utc for r in readings]
        mark = EARLIEST + -((EARLIEST - min(times)) // step) * step
        marks = []
        while mark <= max(times):
            marks.append(mark)
            mark += step
        assert [r.mark_utc for r in sorted(got[probe], key=lambda r: r.mark_utc)] == marks
        for column, gap_column, trusted in (("moisture_pct", "moisture_gap_s", lambda r: r.clean_moisture_pct),
                                            ("temp_c", "temp_gap_s", lambda r: None if r.frozen_temp_flag else r.raw_temp_c)):
            at = defaultdict(list)
            for r in readings:
                if trusted(r) is not None:
                    at[r.timestamp_utc].append(float(trusted(r)))
            known = sorted(at)
            for r in got[probe]:
                i, j = bisect.bisect_right(known, r.mark_utc) - 1, bisect.bisect_left(known, r.mark_utc)
                if i < 0 or j == len(known):
                    assert r[column] is None and r[gap_column] is None
                    continue
                a, b = known[i], known[j]
                va, vb = (sum(at[t]) / len(at[t]) for t in (a, b))
                assert r[gap_column] == pytest.approx(seconds(b - a))
                value = va if a == b else va + (vb - va) * ((r.mark_utc - a) / (b - a)) if b - a <= timedelta(hours=2) else None
                assert r[column] == (value if value is None else pytest.approx(value, abs=1e-9))


@pytest.mark.parametrize("chunk", [700, 8192])
def test_similar_stretches(once, monkeypatch, chunk):
    monkeypatch.setattr(series, "CHUNK_MARKS", chunk)
    aligned = series.aligned_series(once).checkpoint()
    probes = by_probe(r for r in aligned.collect() if r.moisture_pct is not None)
    values = {p: {r.mark_utc: r.moisture_pct for r in own} for p, own in probes.items()}
    step, start = timedelta(minutes=10), datetime(2026, 6, 5)
    scaled = lambda x: (np.array(x) - np.mean(x)) / np.std(x)
    example = scaled([values[100][start + i * step] for i in range(144)])
    expected = {}
    for probe, own in values.items():
        best = None
        for mark in sorted(own):
            stretch = [own.get(mark + i * step) for i in range(144)] if mark + 143 * step in own else [None]
            if probe != 100 and None not in stretch and len(set(stretch)) > 1:
                distance = float(np.sqrt(((scaled(stretch) - example) ** 2).sum()))
                if best is None or distance < best[1] - 1e-9:
                    best = mark, distance
        if best:
            expected[probe] = best
    got = {r.probe_id: (r.start_utc, r.distance) for r in series.similar_stretches(aligned, 100, start.replace(tzinfo=timezone.utc), hours=24).collect()}
    assert {p: s for p, (s, _) in got.items()} == {p: s for p, (s, _) in expected.items()}
    assert all(d == pytest.approx(expected[p][1]) for p, (_, d) in got.items())
    # An example with a gap has no shape.
    assert series.similar_stretches(aligned, 100, datetime(2030, 1, 1, tzinfo=timezone.utc)).collect() == []


def test_reconstructed_temperatures(once):
    hourly = health.hourly_trusted(once).checkpoint()
    rows = [r for r in hourly.collect() if r.hour_utc >= EARLIEST]
    held_out = lambda r: ((r.hour_utc - datetime(1970, 1, 1)).days + r.probe_id) % 7 == 0
    training, at = defaultdict(list), defaultdict(set)
    for r in rows:
        if r.mean_temp_c is not None and not held_out(r):
            training[r.probe_id].append(float(r.mean_temp_c))
            at[r.hour_utc].add(r.probe_id)
    means = {(r.probe_id, r.hour_utc): r.mean_temp_c for r in rows}
    got = series.reconstructed_temperatures(hourly).collect()
    wanted = set()
    for p, own in by_probe(rows).items():
        first, last = (f(r.hour_utc for r in own) for f in (min, max))
        hours = [first + i * HOUR for i in range((last - first) // HOUR + 1)]
        wanted |= {(p, h) for h in hours if means.get((p, h)) is None or ((h - datetime(1970, 1, 1)).days + p) % 7 == 0}
    assert {(r.probe_id, r.hour_utc) for r in got} == wanted and len(got) == len(wanted)
    for r in got:
        assert r.held_out == held_out(r) and r.mean_temp_c == means.get((r.probe_id, r.hour_utc))
        assert (r.estimated_temp_c is not None) == (len(training[r.probe_id]) >= 24 and bool(at[r.hour_utc] - {r.probe_id}))
    both = [r for r in got if r.held_out and r.mean_temp_c is not None and r.estimated_temp_c is not None]
    error = sum(abs(float(r.mean_temp_c) - r.estimated_temp_c) for r in both)
    guessed = sum(abs(float(r.mean_temp_c) - np.mean(training[r.probe_id])) for r in both)
    assert both and error <= guessed / 2
    assert sorted(map(str, got)) == sorted(map(str, series.reconstructed_temperatures(hourly.repartition(5)).collect()))


def test_temperature_drift(once):
    hourly = health.hourly_trusted(once).checkpoint()
    means = [(r.probe_id, r.hour_utc, Fraction(r.mean_temp_c)) for r in hourly.collect() if r.mean_temp_c is not None and r.hour_utc >= EARLIEST]
    per_hour, per_clock = defaultdict(list), defaultdict(list)
    for _, hour, mean in means:
        per_hour[hour].append(mean)
    offsets = [(p, h, m - median(per_hour[h])) for p, h, m in means]
    for p, h, offset in offsets:
        per_clock[p, h.hour].append(offset)
    habit = {k: median(v) for k, v in per_clock.items()}
    # A lower alarm than usual gives the test many drifts.
    for slack, alarm in ((Decimal("0.25"), Decimal("6")), (Decimal("0.05"), Decimal("0.5"))):
        expected = set()
        for direction, sign in (("up", 1), ("down", -1)):
            own = defaultdict(list)
            for p, h, offset in sorted(offsets):
                own[p].append((h, sign * (offset - habit[p, h.hour]) - Fraction(slack)))
            for p, steps in own.items():
                total, stretch = Fraction(0), []
                for h, by in [*steps, (None, Fraction(-10**6))]:
                    total = max(Fraction(0), total + by)
                    if total > 0:
                        stretch.append((h, total))
                    elif stretch:
                        peak = max(t for _, t in stretch)
                        if peak > Fraction(alarm):
                            expected.add((p, direction, stretch[0][0], stretch[-1][0], len(stretch), peak))
                        stretch = []
        got = {(*tuple(r)[:5], Fraction(r.peak)) for r in fleet.temperature_drift(hourly, slack, alarm).collect()}
        assert got == expected and (alarm > 1 or len(expected) > 5)


@pytest.mark.parametrize("percent", [60, 20])
def test_shared_outages(raw, rows, percent):
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    lost = {}
    for p, own in by_probe(rows).items():
        measured = {hour(r.timestamp_utc) for r in own if r.raw_moisture_pct is not None or r.raw_temp_c is not None}
        first, last = (hour(f(r.timestamp_utc for r in own)) for f in (min, max))
        lost[p] = {first + i * HOUR for i in range((last - first) // HOUR + 1)} - measured
    group = {p: p for p in lost}
    for a, b in combinations(sorted(lost), 2):
        both = len(lost[a] & lost[b])
        if both >= 3 and both * 100 >= percent * len(lost[a] | lost[b]):
            old, new = sorted((group[a], group[b]), reverse=True)
            group = {p: new if g == old else g for p, g in group.items()}
    members = defaultdict(list)
    for p, g in group.items():
        members[g].append(p)
    expected = {(p, g, len(own), len(lost[p]), len(set.intersection(*(lost[o] for o in own)))) for g, own in members.items() for p in own if len(own) > 1}
    assert {tuple(r) for r in fleet.shared_outages(raw, percent=percent).collect()} == expected and expected


def test_long_chains_form_one_group(spark):
    chain = [(i, i + 1) for i in range(1, 70)] + [(100, 101), (101, 100), (5, 5)]
    got = {r.node: r.group for r in linked_groups(spark.createDataFrame(chain, "a int, b int")).collect()}
    assert got == {**{i: 1 for i in range(1, 71)}, 100: 100, 101: 100}
    assert linked_groups(spark.createDataFrame([], "a int, b int")).collect() == []


def test_affected_probes(raw):
    clean = [r for r in clean_readings(raw).collect() if r.timestamp_utc >= EARLIEST]
    kinds = [lambda r: True, lambda r: r.raw_moisture_pct is not None and r.clean_moisture_pct is None, lambda r: r.battery_dropout_flag, lambda r: r.frozen_temp_flag]
    seen = [defaultdict(set) for _ in kinds]
    for r in clean:
        for own, is_kind in zip(seen, kinds):
            if is_kind(r):
                own[r.timestamp_utc.date()].add(r.probe_id)
    day, last = min(seen[0]), max(seen[0])
    expected = []
    while day <= last:
        week = [day - timedelta(days=i) for i in range(7)]
        expected.append((day, *(len(s[day]) for s in seen), *(len(set().union(*(s[d] for d in week))) for s in seen)))
        day += timedelta(days=1)
    assert sorted(map(tuple, fleet.affected_probes(raw).collect())) == expected


@pytest.mark.parametrize("cell_ids", [500, 1_000_000])
def test_lateness_profile(raw, rows, cell_ids):
    delays = []
    for p, own in by_probe(rows).items():
        newest = None
        for r in sorted(own, key=lambda r: r.ingestion_id):
            if newest is not None:
                delays.append((p, newest - r.timestamp_utc))
            newest = max(newest or r.timestamp_utc, r.timestamp_utc)
    expected = [(s, len(late), len(set(late))) for s in fleet.LATENESS_LIMITS for late in [[p for p, d in delays if d > timedelta(seconds=s)]]]
    assert sorted(map(tuple, fleet.lateness_profile(raw, cell_ids=cell_ids).collect())) == expected


def test_battery_plan(once):
    levels = defaultdict(lambda: defaultdict(list))
    for r in once.collect():
        if r.timestamp_utc >= EARLIEST:
            levels[r.probe_id][r.timestamp_utc.date()].append(r.battery_v)
    got = {r.probe_id: r for r in fleet.battery_plan(once).collect()}
    assert got.keys() == levels.keys()
    for probe, own in levels.items():
        days = sorted((day, median(volts)) for day, volts in own.items())
        start = max((d for (_, before), (d, level) in zip(days, days[1:]) if level - before >= Decimal("0.50")), default=days[0][0])
        life = [(d, level) for d, level in days if d >= start]
        r = got[probe]
        assert (r.life_start, r.level_days, r.last_day, r.last_level_v) == (start, len(life), *life[-1])
        if len(life) < 3:
            assert r.slope_v_per_day is None and r.days_left is None
            continue
        slope, base = np.polyfit([(d - start).days for d, _ in life], [float(level) for _, level in life], 1)
        above = base + slope * (life[-1][0] - start).days - 2.8
        assert r.slope_v_per_day == pytest.approx(slope, abs=1e-9)
        if abs(slope) > 1e-9:
            assert r.days_left == (0 if above <= 0 else pytest.approx(above / -slope, rel=1e-6) if slope < 0 else None)


def test_batteries_are_judged_from_their_last_change(spark):
    rows = [(1, datetime(2026, 6, d, 12), Decimal(v)) for d, v in ((1, "3.00"), (2, "2.90"), (3, "3.40"), (4, "3.30"), (6, "3.10"))]
    rows += [(2, datetime(2026, 6, d, 12), Decimal(v)) for d, v in ((1, "2.90"), (2, "2.80"), (3, "2.70"))]
    rows += [(3, datetime(2026, 6, d, 12), Decimal("3.33")) for d in (1, 2, 5, 9)]  # level: it never falls
    got = {r.probe_id: r for r in fleet.battery_plan(spark.createDataFrame(rows, "probe_id int, timestamp_utc timestamp, battery_v decimal(4,2)")).collect()}
    assert got[1].life_start == date(2026, 6, 3) and got[1].slope_v_per_day == pytest.approx(-0.1) and got[1].days_left == pytest.approx(3)
    assert got[2].life_start == date(2026, 6, 1) and got[2].days_left == 0
    assert got[3].slope_v_per_day == 0 and got[3].days_left is None
