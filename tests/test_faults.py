"""Fault planting: planting the golden faults into a clean base must reproduce the golden counts."""

from __future__ import annotations

from decimal import Decimal

from builders import at, golden_base, readings
from sensorqa.operators import faults, reports
from sensorqa.plans.clean import clean_view


def _windows(spark, rows):
    return spark.createDataFrame(rows, "fault_id long, probe_id int, start_utc timestamp, end_utc timestamp")


def _points(spark, rows):
    return spark.createDataFrame(rows, "fault_id long, probe_id int, timestamp_utc timestamp, value decimal(5,2)")


def test_planting_the_golden_faults_gives_the_golden_counts(spark):
    base = golden_base(spark)
    dropouts = _windows(spark, [(1, 101, at(2, 1, 0), at(2, 19, 0))])
    spikes = _points(spark, [(2, 102, at(1, 8, 20), Decimal("999.00")), (3, 102, at(2, 14, 40), Decimal("-45.20"))])
    flats = _windows(spark, [(4, 103, at(2, 9, 20), at(2, 21, 20)), (5, 103, at(2, 6, 50), at(2, 6, 50))])
    planted = faults.inject_flatline(
        faults.inject_spikes(faults.inject_dropout(base, dropouts).drop("fault_id"), spikes).drop("fault_id"),
        flats).drop("fault_id")
    assert planted.count() == 1296
    assert tuple(reports.qa_overall(clean_view(planted)).first()) == (1296, 2, 109, 73)
    check = {r.fault_id: (r.kind, r.affected_rows, r.detected_rows)
             for r in faults.fault_injection_check(base, dropouts, spikes, flats).collect()}
    assert check == {1: ("dropout", 109, 109), 2: ("spike", 1, 1), 3: ("spike", 1, 1),
                     4: ("flatline", 73, 73), 5: ("flatline", 1, 0)}


def test_overlapping_windows_lowest_fault_wins_and_inverted_windows_match_nothing(spark):
    df = readings(spark, [(i + 1, 7, 10 * i, "20.00", "15.00", "3.90") for i in range(10)])
    wins = _windows(spark, [
        (30, 7, at(1, 0, 20), at(1, 1, 0)),   # readings 3..7
        (10, 7, at(1, 0, 40), at(1, 1, 20)),  # readings 5..9
        (5, 7, at(1, 1, 30), at(1, 0, 0)),    # start after end
        (1, 8, at(1, 0, 0), at(1, 2, 0)),     # another probe
    ])
    got = {r.ingestion_id: r.fault_id for r in faults.inject_dropout(df, wins).collect()}
    assert got == {1: None, 2: None, 3: 30, 4: 30, 5: 10, 6: 10, 7: 10, 8: 10, 9: 10, 10: None}
    changed = faults.inject_dropout(df, wins).where("fault_id IS NOT NULL").collect()
    assert all(r.battery_v == Decimal("2.42") and r.raw_temp_c is None and r.raw_moisture_pct is None for r in changed)


def test_spikes_hit_every_row_at_the_point_with_the_lowest_fault(spark):
    df = readings(spark, [(1, 7, 0, "20.00", "15.00", "3.90"), (2, 7, 0, "21.00", "15.00", "3.90"),
                          (3, 7, 10, "22.00", "15.00", "3.90")])
    pts = _points(spark, [(9, 7, at(1, 0, 0), Decimal("999.00")), (4, 7, at(1, 0, 0), Decimal("-45.20")),
                          (5, 7, at(1, 0, 5), Decimal("150.00"))])
    got = {r.ingestion_id: (r.raw_moisture_pct, r.fault_id) for r in faults.inject_spikes(df, pts).collect()}
    assert got == {1: (Decimal("-45.20"), 4), 2: (Decimal("-45.20"), 4), 3: (Decimal("22.00"), None)}
