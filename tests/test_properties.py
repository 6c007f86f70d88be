"""Properties over generated tables: labelling equals brute force, layers keep rows, reports add up."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import reference_runs
from builders import NAIVE_START, readings
from sensorqa.operators import reports
from sensorqa.operators.sequences import RunSpec, label_runs
from sensorqa.plans.clean import clean_view

reading = st.tuples(
    st.sampled_from([1, 2, 3]),
    st.integers(min_value=0, max_value=60),
    st.sampled_from([None, "12.50", "12.50", "13.00"]),
    st.sampled_from([None, "50.00", "150.00"]),
    st.sampled_from(["2.50", "3.90"]),
)
tables = st.lists(reading, min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _df(spark, rows):
    return readings(spark, [(i + 1, p, m, mo, t, v) for i, (p, m, t, mo, v) in enumerate(rows)])


@SETTINGS
@given(rows=tables, target=st.sampled_from([None, 60, 240, 10**9]), ties=st.sampled_from(["range", "rows"]))
def test_labels_equal_brute_force(spark, rows, target, ties):
    df = _df(spark, rows)
    dicts = [dict(ingestion_id=i + 1, probe_id=p, timestamp_utc=NAIVE_START + timedelta(minutes=m),
                  raw_temp_c=None if t is None else Decimal(t)) for i, (p, m, t, _, _) in enumerate(rows)]
    expected = reference_runs.label(dicts, ties=ties)
    got = label_runs(df.repartition(3), RunSpec(value="raw_temp_c", ties=ties), grid_seconds=target).rows
    assert {r.ingestion_id: (r.run_start, r.run_id, r.run_length) for r in got.collect()} == expected


@SETTINGS
@given(rows=tables)
def test_clean_view_keeps_rows_and_reports_add_up(spark, rows):
    df = _df(spark, rows)
    view = clean_view(df)
    raw_cols = ["probe_id", "timestamp_utc", "raw_moisture_pct", "raw_temp_c", "battery_v"]
    assert Counter(map(tuple, view.select(*raw_cols).collect())) == Counter(map(tuple, df.select(*raw_cols).collect()))
    overall = tuple(reports.qa_overall(view).first())
    per_probe = [tuple(r)[1:] for r in reports.qa_by_probe(view).collect()]
    assert overall == tuple(sum(c) for c in zip(*per_probe))
    shuffled = clean_view(df.repartition(5).sortWithinPartitions("battery_v"))
    assert Counter(map(tuple, shuffled.collect())) == Counter(map(tuple, view.collect()))


def test_empty_table_gives_zeros_overall_and_no_probe_rows(spark):
    empty = readings(spark, [])
    view = clean_view(empty)
    assert tuple(reports.qa_overall(view).first()) == (0, 0, 0, 0)
    assert reports.qa_by_probe(view).count() == 0


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(min_value=0, max_value=40),
                               st.sampled_from([None, "12.50", "12.50", "12.50", "13.00"]),
                               st.just("50.00"), st.just("3.90")), min_size=1, max_size=80),
       lo=st.integers(min_value=0, max_value=40), width=st.integers(min_value=0, max_value=20))
def test_time_window_equals_full_view_filtered(spark, rows, lo, width):
    from pyspark.sql import functions as F

    from builders import START
    from sensorqa.plans.clean import clean_view_between

    # Minutes are multiplied so that many readings share a timestamp.
    df = _df(spark, [(p, m * 10, t, mo, v) for p, m, t, mo, v in rows])
    start, end = START + timedelta(minutes=lo * 10), START + timedelta(minutes=(lo + width) * 10)
    got = clean_view_between(df, start, end)
    ts = F.col("timestamp_utc")
    want = clean_view(df).where((ts >= F.lit(start)) & (ts < F.lit(end)))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
