"""The number of parts follows the number of rows, so that no task grows with the table."""

from __future__ import annotations

import re

import pytest

from builders import temps
from sensorqa.operators import fleet, health, parts, sequences
from sensorqa.plans import clean


@pytest.fixture()
def small_parts(monkeypatch):
    monkeypatch.setattr(parts, "PART_ROWS", 10)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parts_hold_equally_many_rows_however_large_the_table(spark, small_parts):
    assert parts.parts_for(spark.range(30)) == 8  # as many as the session's shuffles
    assert parts.parts_for(spark.range(301)) == 31
    assert parts.parts_for(spark.range(301), spark.range(99)) == 40


def test_labelled_readings_are_dealt_into_parts_by_their_number(spark, small_parts):
    readings = temps(spark, ["20.00"] * 200)
    assert sequences.assign_segments(readings, "timestamp_utc").rdd.getNumPartitions() == 20
    dealt = re.findall(r"Exchange hashpartitioning\(_seq_key#\d+L?, _seq_seg#\d+L?, (\d+)\)", _plan(health.health_timeline(readings)))
    assert set(dealt) == {"20"}


@pytest.mark.parametrize("job", [lambda r: clean.clean_readings(r, keep_ingestion_id=True), fleet.affected_probes])
def test_readings_are_shuffled_once_for_labels_and_summaries(spark, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows which shuffles are shared before it runs
    try:
        plan = _plan(job(temps(spark, ["20.00"] * 30)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"- Exchange hashpartitioning\(_seq_key#\d+L?, _seq_seg#\d+L?, \d+\), REPARTITION_BY_NUM", plan)) == 1
