"""Batches checked on append, quality per upload, and taking resent uploads back."""

from __future__ import annotations

import pytest

from builders import readings
from sensorqa.plans import  uploads

A, B = "12.50", "13.00"


@pytest.fixture()
def history(spark):
    """Ten equal temperatures, then two uploads that both bring the next two, and one of another value."""
    start = [(k, 1, 10 * k, "20.00", A, "3.90") for k in range(1, 11)]
    end = [(0, 1, 110, "150.00", A, "3.90"), (0, 1, 120, None, A, "3.90")]
    other = [(15, 1, 130, None, None, "2.10"), (16, 1, 140, None, B, "2.10")]
    sent = [(ident, *row[1:]) for ident, row in zip(range(11, 15), end + end)]
    files = spark.createDataFrame([("b.csv", 11, 12), ("c.csv", 13, 14), ("a.csv", 15, 16)],
                                  "file_name string, first_ingestion_id long, last_ingestion_id long")
    return readings(spark, start + sent + other), files


def test_quality_per_upload_sees_runs_begun_before_it(history):
    rows = {tuple(r) for r in uploads.upload_quality(*history).collect()}
    assert rows == {("b.csv", 11, 12, 2, 1, 0, 2, 0), ("c.csv", 13, 14, 2, 1, 0, 2, 2), ("a.csv", 15, 16, 2, 0, 1, 0, 0)}


def test_files_that_miss_different_values_are_not_resends(spark):
    rows = readings(spark, [(1, 1, 0, "20.00", None, "3.90"), (2, 1, 0, None, "20.00", "3.90")])
    files = spark.createDataFrame([("a", 1, 1), ("b", 2, 2)], "file_name string, first_ingestion_id long, last_ingestion_id long")
    assert uploads.resent_uploads(rows, files).count() == 0
