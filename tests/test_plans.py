"""Physical plans: one shuffle for the clean view, none for row-wise layers, pushed filters."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sensorqa import queries as q
from sensorqa.operators import health, runs, series
from sensorqa.plans import clean
from sensorqa.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_view_shuffles_by_probe_and_time_and_runs_no_python(spark, sf_mid):
    plan = _plan(clean.clean_view(read_table(spark, sf_mid, "telemetry")))
    assert "hashpartitioning(probe_id" in plan and "_seq_seg" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_labelled_readings_are_dealt_once_by_segment(spark, sf_mid):
    readings = read_table(spark, sf_mid, "telemetry")
    for df in (runs.attach_run_length(readings), health.without_reloads(readings)):
        dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", _plan(df))
        assert {re.sub(r"#\d+L?", "", by) for by in dealt} == {"_seq_key, _seq_seg", "probe_id"}


def test_row_wise_layers_do_not_shuffle(spark, sf_mid):
    for df in (q.clean_view_range_only(spark, sf_mid), q.clean_view_range_dropout(spark, sf_mid),
               q.invalid_flag(spark, sf_mid)):
        assert "Exchange" not in _plan(df)


def test_time_slice_filters_reach_the_scan(spark, sf_mid):
    plan = _plan(q.probe_time_slice(spark, sf_mid))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "probe_id" in pushed and "timestamp_utc" in pushed


def test_reports_read_only_needed_columns(spark, sf_mid):
    plan = _plan(q.low_battery_summary(spark, sf_mid))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "ingestion_id" not in schema


def test_chart_series_filters_the_scan_by_panel_probes(spark, sf_mid):
    plan = _plan(q.anomaly_series(spark, sf_mid))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "In(probe_id" in pushed


def test_the_common_clock_reads_its_input_few_times(spark, sf_small):
    readings = clean.clean_view_range_only(read_table(spark, sf_small, "telemetry")).withColumn("frozen_temp_flag", F.lit(False))
    assert _plan(series.aligned_series(readings)).count("FileScan") <= 4
