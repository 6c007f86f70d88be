"""Quality counts at every level against plain Python."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from sensorqa.operators.reports import qa_by_probe_day, quality_levels
from sensorqa.plans.clean import clean_view
from sensorqa.tables import read_table


def counted(rows) -> dict:
    sums, probes, faulty = defaultdict(lambda: [0] * 4), defaultdict(set), defaultdict(set)
    for r in rows:
        faults = [r.raw_moisture_pct is not None and r.clean_moisture_pct is None, r.battery_dropout_flag, r.frozen_temp_flag]
        probe, day = r.probe_id, r.timestamp_utc.date()
        for key in (("probe_day", probe, day), ("probe", probe, None), ("day", None, day), ("fleet", None, None)):
            sums[key] = [n + bool(x) for n, x in zip(sums[key], [True, *faults])]
            probes[key].add(probe)
            faulty[key] |= {probe} if any(faults) else set()
    return {k: (len(probes[k]), len(faulty[k]), *n) for k, n in sums.items()}


def test_levels_equal_plain_counts_also_from_stored_days(spark, sf_small, scratch):
    clean = clean_view(read_table(spark, sf_small, "telemetry"))
    expected = counted(clean.collect())
    daily = qa_by_probe_day(clean)
    middle = sorted(k[2] for k in expected if k[0] == "day")[len({k[2] for k in expected if k[0] == "day"}) // 2]
    daily.where(F.col("day") < middle).write.parquet(f"{scratch}/daily/part=old")
    daily.where(F.col("day") >= middle).write.parquet(f"{scratch}/daily/part=new")
    for days in (daily, spark.read.parquet(f"{scratch}/daily")):
        got = quality_levels(days).collect()
        assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected and len(got) == len(expected)
    assert quality_levels(daily.limit(0)).count() == 0
