"""Reading uploads by position, strict typing, whole-file loads, restarts and CSV round trips."""

from __future__ import annotations

import csv
import os
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import golden
from sensorqa.plans import load
from sensorqa.schema import RAW_COLUMNS
from sensorqa.sources import conform, export, landing
from sensorqa.workspace import scratch_path


def _write(root, name, lines, newline="\n"):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(newline.join(lines))


# Made-up upload files for the tests, with deliberately malformed lines.
GOOD = ["probe_id,timestamp_utc,raw_moisture_pct,raw_temp_c,battery_v",
        "7,2026-06-15 00:00:00,20.004,15.005,3.9",
        '7,2026-06-15T00:10:00+02,"21.50", 15.1 ,3.90',
        "7,2026-06-15 00:20,,,2.41",
        '8,2026-06-15 00:30:00.123456,"",12.5,4.0']
BAD = ['"probe","ts","m","t","v"',
       '9,2026-06-15 01:00:00,"1,5",14.2,3.91',
       "9,2030,21.5,14.2,3.91",
       "9,2026-06-15 01:00:00,21.5,14.2",
       ",2026-06-15 01:00:00,21.5,14.2,3.91",
       "",
       "9,2026-06-15 01:00:00,NaN,14.2,3.91"]


@pytest.fixture()
def uploads(scratch):
    _write(scratch, "inbox/a/good.csv", GOOD, newline="\r\n")
    _write(scratch, "inbox/b/bad.csv", BAD)
    _write(scratch, "inbox/c/header_only.csv", ["﻿probe_id,timestamp_utc,raw_moisture_pct,raw_temp_c,battery_v"])
    return scratch


def test_lines_are_numbered_and_split_by_position(spark, uploads):
    fields = {(r.file_name, r.line_no): r for r in landing.read_fields(spark, uploads).collect()}
    assert len(fields) == 4 + 6
    g = fields[("inbox/a/good.csv", 3)]
    assert (g.probe_id, g.raw_moisture_pct, g.raw_temp_c, g.battery_v, g.field_count) == \
        ("7", "21.50", " 15.1 ", "3.90", 5)
    assert fields[("inbox/a/good.csv", 4)].raw_moisture_pct is None
    assert fields[("inbox/a/good.csv", 5)].raw_moisture_pct is None
    assert fields[("inbox/b/bad.csv", 2)].raw_moisture_pct == "1,5"
    assert fields[("inbox/b/bad.csv", 4)].field_count == 4
    assert fields[("inbox/b/bad.csv", 6)].field_count == 1


def test_conformed_values_round_half_away_and_convert_offsets(spark, uploads):
    typed = {(r.file_name, r.line_no): r for r in conform.conform_types(landing.read_fields(spark, uploads)).collect()}
    assert set(typed) == {("inbox/a/good.csv", n) for n in (2, 3, 4, 5)}
    r2 = typed[("inbox/a/good.csv", 2)]
    assert (r2.raw_moisture_pct, r2.raw_temp_c, r2.battery_v) == (Decimal("20.00"), Decimal("15.01"), Decimal("3.90"))
    assert typed[("inbox/a/good.csv", 3)].timestamp_utc == datetime(2026, 6, 14, 22, 10)
    assert typed[("inbox/a/good.csv", 5)].timestamp_utc == datetime(2026, 6, 15, 0, 30, 0, 123456)


@pytest.mark.parametrize("text, dtype, expected", [
    ("100.005", "decimal(5,2)", Decimal("100.01")), ("-0.004", "decimal(5,2)", Decimal("0.00")),
    ("2.795", "decimal(4,2)", Decimal("2.80")), ("999.995", "decimal(5,2)", None), ("99.995", "decimal(4,2)", None),
    ("12.501", "decimal(5,2)", Decimal("12.50")), ("12.504", "decimal(5,2)", Decimal("12.50")),
    ("-0.005", "decimal(5,2)", Decimal("-0.01")), ("1e3", "decimal(5,2)", None), ("NaN", "decimal(5,2)", None),
    ("1,5", "decimal(5,2)", None), (" 7 ", "decimal(5,2)", Decimal("7.00")), ("0.0049999999999999999999", "decimal(5,2)", Decimal("0.00")),
])
def test_number_rules(spark, text, dtype, expected):
    got = spark.createDataFrame([(text,)], "s string").select(conform.parse_decimal(F.col("s"), dtype)).first()[0]
    assert got == expected


@pytest.mark.parametrize("text, ok", [
    ("2026-06-15 00:00:00", True), ("2026-06-15T00:00", True), ("2026-06-15 00:00:00+02", True),
    ("2026-06-15 00:00:00-03:30", True), ("2030", False), ("15/06/2026 03:00", False), ("2026-02-30 00:00:00", False),
    ("2026-06-15 24:00:00", False), ("2026-06-15 00:00:00.1234567", False), ("2026-06-15 00:00:00Z", False),
])
def test_time_rules(spark, text, ok):
    got = spark.createDataFrame([(text,)], "s string").select(conform.parse_timestamp(F.col("s"))).first()[0]
    assert (got is not None) == ok


def test_violations_and_missing_fields(spark, uploads):
    fields = landing.read_fields(spark, uploads)
    bad = {(r.line_no, r.field, r.value) for r in conform.conform_violations(fields).collect()}
    assert bad == {(2, "raw_moisture_pct", "1,5"), (3, "timestamp_utc", "2030"), (4, "line", None),
                   (6, "line", None), (7, "raw_moisture_pct", "NaN")}
    req = [tuple(r) for r in conform.required_check(fields).collect()]
    assert req == [("inbox/b/bad.csv", 5, True, False, False)]
    assert conform.required_check(golden(spark).withColumn("field_count", F.lit(5))
                                  .withColumn("file_name", F.lit("x")).withColumn("line_no", F.lit(1))).count() == 0


def test_csv_round_trip_is_lossless(spark):
    df = golden(spark)
    path = scratch_path(spark, "roundtrip")
    export.write_readings_csv(df, path)
    back = export.read_readings_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.select(*RAW_COLUMNS).collect()))


def test_assign_ids_numbers_in_order_without_gaps(spark):
    from pyspark.sql import Window

    from sensorqa.operators.ordinals import assign_ids

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("g"))
    got = assign_ids(df, ["k", "g"], start=101, out_col="n", partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.orderBy("k", "g")) + F.lit(100))
    assert sorted(map(tuple, got.select("k", "g", "n").collect())) == sorted(map(tuple, want.collect()))


def test_field_count_equals_that_of_a_csv_reader(spark):
    """Made-up lines with quotes anywhere, also in the middle of fields and never closed."""
    rng = random.Random(3)
    lines = ['5" a,2026-01-01 00:00,3" b,4,5', '"' + "x," * 20_000 + '",1', '"' + '""' * 5_000 + '",1']
    lines += ["".join(rng.choice('",,a "') for _ in range(rng.randrange(1, 14))) for _ in range(3000)]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 2)], "file_name string, line_no long, line string")
    got = {r.line_no: r.field_count for r in landing.split_fields(df).collect()}
    assert got == {i: len(next(csv.reader([line]))) for i, line in enumerate(lines, 2)}


def test_upload_fields_are_converted_once(spark):
    lines = spark.createDataFrame([("a.csv", 1, "header"), ("a.csv", 2, "1,2026-06-01 10:00,20.1,13.2,3.9")], "file_name string, line_no long, line string")
    plan = load.plan_load(lines)
    assert plan.accepted_rows.count() == 1
    assert "regexp" not in plan.accepted_rows._jdf.queryExecution().executedPlan().toString()
    assert "regexp" not in plan.problems._jdf.queryExecution().executedPlan().toString()
