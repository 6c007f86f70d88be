"""The published clean view: live, visible to every session, equal to the clean layer."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sensorqa.operators import reports
from sensorqa.plans import clean, publish
from sensorqa.tables import read_table, table_path
from sensorqa.workspace import scratch_database


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_view_equals_the_clean_layer(spark, sf_mid):
    view = publish.publish_view(spark, f"parquet.`{table_path(sf_mid, 'telemetry')}`")
    layer = clean.clean_view(read_table(spark, sf_mid, "telemetry"))
    assert view.columns == layer.columns
    assert [f.dataType for f in view.schema] == [f.dataType for f in layer.schema]
    assert _bag(view) == _bag(layer)


def test_files_of_the_clean_table_follow_its_size(spark, sf_mid, monkeypatch):
    monkeypatch.setattr(publish, "CLEAN_BUCKET_ROWS", 4000)
    raw = read_table(spark, sf_mid, "telemetry").repartition(16)
    table = f"{scratch_database(spark)}.clean"
    publish.write_clean_table(raw, table)
    parts = spark.table(table).select("probe_bucket", "month", F.input_file_name().alias("file")).distinct().collect()
    partitions = {(r.probe_bucket, r.month) for r in parts}
    assert max(r.probe_bucket for r in parts) > publish.LEAST_BUCKETS and len(parts) <= 2 * len(partitions)


def test_report_files_hold_the_counts_of_the_clean_layer(spark, sf_mid, scratch):
    rows = clean.clean_readings(read_table(spark, sf_mid, "telemetry")).checkpoint()
    overall_path, probe_path = publish.export_reports(rows, f"file:{scratch}")
    flags = [lambda r: True, lambda r: r.raw_moisture_pct is not None and r.clean_moisture_pct is None,
             lambda r: r.battery_dropout_flag, lambda r: r.frozen_temp_flag]
    own, daily = defaultdict(lambda: [0] * 4), defaultdict(lambda: [0] * 4)
    for r in rows.collect():
        for i, flag in enumerate(flags):
            own[r.probe_id][i] += bool(flag(r))
            daily[r.probe_id, r.timestamp_utc.date()][i] += bool(flag(r))
    header = "total_rows,invalid_moisture_rows,battery_dropout_rows,frozen_temp_rows"
    lines = lambda path: [r.value for r in spark.read.text(path).collect()]
    assert lines(overall_path) == [header, ",".join(str(sum(c[i] for c in own.values())) for i in range(4))]
    assert sorted(lines(probe_path)) == sorted([f"probe_id,{header}", *(",".join(map(str, (p, *c))) for p, c in own.items())])
    assert {(r[0], r[1]): [*r[2:]] for r in reports.qa_by_probe_day(rows).collect()} == daily
