"""Carried values against a plain search over all rows of the key."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sensorqa.operators.carry import carried


@pytest.mark.parametrize("width", [1, 7, 10_000])
@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("earlier_only", [False, True])
def test_carried_values_equal_a_search(spark, width, backward, earlier_only):
    rng = random.Random(width)
    rows = [(i, rng.choice([1, 1, 1, 2, None]), rng.randrange(-40, 60), rng.choice([None, None, rng.randrange(99)])) for i in range(250)]
    df = spark.createDataFrame(rows, "id int, probe_id int, t long, v int")
    value = F.when(F.col("v").isNotNull(), F.struct("t", "v"))
    got = {r.id: r.known and tuple(r.known) for r in carried(df, {"known": value}, F.col("t"), width, backward=backward, earlier_only=earlier_only).collect()}
    expected = {}
    for i, key, t, _ in rows:
        if backward:
            seen = [(u, v) for _, k, u, v in rows if k == key and v is not None and (u > t or (u == t and not earlier_only))]
        else:
            seen = [(u, v) for _, k, u, v in rows if k == key and v is not None and (u < t or (u == t and not earlier_only))]
        expected[i] = (min if backward else max)(seen, default=None)
    assert got == expected


def test_an_empty_table_stays_empty(spark):
    df = spark.createDataFrame([], "probe_id int, t long")
    assert carried(df, {"known": F.col("t")}, F.col("t")).collect() == []


def test_values_of_both_ways_come_from_one_pass(spark):
    df = spark.createDataFrame([(1, 0, 5), (1, 3, None), (1, 9, 7), (None, 4, 1)], "probe_id int, t long, v int")
    known = F.when(F.col("v").isNotNull(), F.struct("t", "v"))
    got = {r.t: (r.before and r.before.v, r.after and r.after.v) for r in carried(df, {"before": known}, F.col("t"), width=2, opposite={"after": known}).collect()}
    assert got == {0: (5, 5), 3: (5, 7), 9: (7, 7), 4: (1, 1)}
