"""The documented results of the three planted faults, on the closed-form golden table."""

from __future__ import annotations

from decimal import Decimal

from builders import at, golden
from sensorqa.operators import reports
from sensorqa.plans.clean import clean_view


def test_overall_counts(spark):
    row = reports.qa_overall(clean_view(golden(spark))).first()
    assert tuple(row) == (1296, 2, 109, 73)


def test_per_probe_counts_in_probe_order(spark):
    rows = [tuple(r) for r in reports.qa_by_probe(clean_view(golden(spark))).collect()]
    assert rows == [(101, 432, 0, 109, 0), (102, 432, 2, 0, 0), (103, 432, 0, 0, 73)]


def test_out_of_range_rows(spark):
    rows = [tuple(r) for r in reports.out_of_range_rows(golden(spark)).collect()]
    assert rows == [(102, at(1, 8, 20), Decimal("999.00")), (102, at(2, 14, 40), Decimal("-45.20"))]


def test_low_battery_summary(spark):
    rows = [tuple(r) for r in reports.low_battery_summary(golden(spark)).collect()]
    assert rows == [(101, 109, 109, 109, at(2, 1, 0), at(2, 19, 0), Decimal("2.42"), Decimal("2.42"))]


def test_repeated_values_include_the_chance_repeat(spark):
    rows = [tuple(r) for r in reports.repeated_values(golden(spark)).collect()]
    assert rows == [(103, Decimal("12.50"), 74, at(2, 6, 50), at(2, 21, 20))]


def test_frozen_summary_is_the_true_run(spark):
    rows = [tuple(r) for r in reports.frozen_summary(clean_view(golden(spark))).collect()]
    assert rows == [(103, Decimal("12.50"), 73, at(2, 9, 20), at(2, 21, 20))]


def test_dropout_sample_is_the_first_twenty(spark):
    rows = reports.dropout_sample(clean_view(golden(spark))).collect()
    assert len(rows) == 20
    assert {r.probe_id for r in rows} == {101}
    assert rows[0].timestamp_utc == at(2, 1, 0) and rows[-1].timestamp_utc == at(2, 4, 10)
    assert all(r.raw_moisture_pct is None and r.raw_temp_c is None and r.battery_dropout_flag for r in rows)
    assert [r.timestamp_utc for r in rows] == sorted(r.timestamp_utc for r in rows)


def test_time_slice_shows_the_transition(spark):
    rows = reports.probe_time_slice(golden(spark), 103, at(2, 8, 30), at(2, 10, 30)).collect()
    assert len(rows) == 13
    assert [r.raw_temp_c for r in rows[-8:]] == [Decimal("12.50")] * 8
    assert rows[4].raw_temp_c != Decimal("12.50")


def test_dropout_episodes_single_outage(spark):
    rows = [tuple(r) for r in reports.dropout_episodes(golden(spark)).collect()]
    assert rows == [(101, at(2, 1, 0), at(2, 19, 0), 109, Decimal("2.42"), Decimal("2.42"))]
