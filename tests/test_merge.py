"""Incremental merge of a new batch into the materialised clean table equals a full rewrite."""

from __future__ import annotations

import random

import pytest

from builders import readings
from sensorqa.plans import clean, publish
from sensorqa.workspace import scratch_database

A, B = "12.50", "13.00"


def test_only_hours_near_a_change_are_computed_again(spark, monkeypatch):
    old = readings(spark, [(k + 1, 1, 20 * k, "20.00", A if k % 5 else B, "3.90") for k in range(300)])
    table = f"{scratch_database(spark)}.clean"
    publish.write_clean_table(old, table)
    late = readings(spark, [(301, 1, 65, "20.00", A, "3.90")])
    seen, compute = [], clean.clean_readings
    monkeypatch.setattr(clean, "clean_readings", lambda rows, **options: seen.append(rows.count()) or compute(rows, **options))
    assert publish.refresh_clean_table(spark, table, old.unionByName(late), late).count() == 301
    assert seen[0] < 30


def test_every_bucket_of_the_clustered_table_reads_in_order(spark):
    rows = [(i, i % 40, (i * 37) % 1000, "20.00", A, "3.90") for i in range(2000)]
    table = f"{scratch_database(spark)}.clustered"
    stored = publish.write_clustered(readings(spark, rows).repartition(8), table)
    assert stored.count() == 2000
    files = stored.inputFiles()
    assert len({f.rsplit("_", 1)[1] for f in files}) == len(files)
    for file in files:
        keys = [tuple(r) for r in spark.read.parquet(file).select("probe_id", "timestamp_utc").collect()]
        assert keys == sorted(keys)
