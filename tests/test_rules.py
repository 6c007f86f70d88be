"""Row-wise rules at their boundaries."""

from __future__ import annotations

from decimal import Decimal

from builders import readings
from sensorqa.plans import clean


def test_range_rule_bounds_are_inclusive(spark):
    values = ["0.00", "100.00", "100.01", "-0.01", None, "999.99", "50.00"]
    df = readings(spark, [(i + 1, 1, i, v, "15.00", "3.90") for i, v in enumerate(values)])
    out = {r.ingestion_id: (r.clean_moisture_pct, r.invalid_moisture_flag) for r in clean.invalid_flagged(df).collect()}
    assert out[1] == (Decimal("0.00"), False)
    assert out[2] == (Decimal("100.00"), False)
    assert out[3] == (None, True)
    assert out[4] == (None, True)
    assert out[5] == (None, False)
    assert out[6] == (None, True)
    assert out[7] == (Decimal("50.00"), False)


def test_dropout_rule_is_strict_and_reads_raw_columns(spark):
    cases = [
        ("2.79", None, None, True),
        ("2.80", None, None, False),
        ("2.42", "20.00", None, False),
        ("2.42", None, "15.00", False),
        ("2.42", "999.00", None, False),
        ("2.42", None, None, True),
    ]
    df = readings(spark, [(i + 1, 1, i, m, t, v) for i, (v, m, t, _) in enumerate(cases)])
    got = {r.ingestion_id: r.battery_dropout_flag for r in clean.dropout_flagged(df).collect()}
    assert [got[i + 1] for i in range(len(cases))] == [c[3] for c in cases]


def test_partial_layers_keep_rows_and_columns(spark):
    df = readings(spark, [(1, 1, 0, "150.00", None, "2.10"), (2, 1, 10, None, None, "2.10")])
    only = clean.clean_view_range_only(df)
    assert only.columns == ["probe_id", "timestamp_utc", "raw_moisture_pct", "clean_moisture_pct", "raw_temp_c",
                            "battery_v"]
    two = clean.clean_view_range_dropout(df).collect()
    assert [r.battery_dropout_flag for r in sorted(two, key=lambda r: r.timestamp_utc)] == [False, True]
    assert only.count() == 2
