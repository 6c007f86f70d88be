"""Every query with reference SQL agrees with DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import oracle
from reference_runs import label
from sensorqa import queries as q
from sensorqa.operators import charts, faults, reports, runs
from sensorqa.plans import clean, publish
from sensorqa.sources import export
from sensorqa.tables import read_table

CASES = {
    "range_clean": clean.RANGE_CLEAN_SQL,
    "dropout_flag": clean.DROPOUT_FLAG_SQL,
    "invalid_flag": clean.INVALID_FLAG_SQL,
    "dropout_episodes": reports.DROPOUT_EPISODES_SQL,
    "reload_duplicates": reports.RELOAD_DUPLICATES_SQL,
    "timestamp_ties": reports.TIMESTAMP_TIES_SQL,
    "inject_dropout": faults.INJECT_DROPOUT_SQL,
    "inject_spikes": faults.INJECT_SPIKES_SQL,
    "inject_flatline": faults.INJECT_FLATLINE_SQL,
    "anomaly_series": charts.ANOMALY_SERIES_SQL,
    "reading_gaps": reports.READING_GAPS_SQL,
    "csv_roundtrip": export.READINGS_ROUNDTRIP_SQL,
    "clustered_layout": publish.CLUSTERED_LAYOUT_SQL,
}

# Also checked on the copy with nulls, repeated rows and repeated keys.
ODD_CASES = ["dropout_episodes", "reload_duplicates", "timestamp_ties", "inject_dropout", "inject_spikes", "anomaly_series"]


@pytest.fixture(scope="module")
def small_con(sf_small):
    return oracle.connect(sf_small)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, sf_small, small_con, name):
    ok, msg = oracle.compare(getattr(q, name)(spark, sf_small), small_con, CASES[name])
    assert ok, msg


@pytest.mark.parametrize("name", ODD_CASES)
def test_query_matches_sql_on_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    ok, msg = oracle.compare(getattr(q, name)(spark, folder), oracle.connect(folder), CASES[name])
    assert ok, msg


def test_run_queries_match_plain_labels_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [r.asDict() for r in read_table(spark, folder, "telemetry").withColumn("us", F.unix_micros("timestamp_utc")).collect()]
    for n, r in enumerate(rows):
        r["place"] = (r["ingestion_id"] is not None, r["ingestion_id"] or 0, n)
    labels = label(rows, time="us", tiebreak="place")
    runs = {(r["probe_id"], labels[r["place"]][1]): labels[r["place"]][2] or 0 for r in rows}
    flagged = Counter(r["probe_id"] for r in rows if (labels[r["place"]][2] or 0) >= 12)

    got = Counter((r.ingestion_id, r.probe_id, r.temp_run_id, r.temp_run_length) for r in q.attach_run_length(spark, folder).collect())
    assert got == Counter((r["ingestion_id"], r["probe_id"], *labels[r["place"]][1:]) for r in rows)
    assert Counter(r.probe_id for r in q.clean_view(spark, folder).where("frozen_temp_flag").collect()) == flagged
    episodes = {(r.probe_id, r.temp_run_id): r.temp_run_length for r in q.frozen_run_episodes(spark, folder).collect()}
    assert episodes == {k: n for k, n in runs.items() if n >= 12}
    for r in q.frozen_threshold_sweep(spark, folder).collect():
        assert r.frozen_runs == sum(n >= r.min_run for n in runs.values())
    cards = {r.probe_id: r for r in q.probe_drilldown(spark, folder).collect()}
    assert set(cards) == {r["probe_id"] for r in rows}
    for probe, card in cards.items():
        own = [n for (p, _), n in runs.items() if p == probe]
        assert (card.frozen_temp_rows, card.frozen_runs, card.longest_run) == (
            flagged[probe], sum(n >= 12 for n in own), max(own) or None)


def test_ordered_reports_come_sorted(spark, sf_small):
    by_probe = [r.probe_id for r in q.qa_by_probe(spark, sf_small).collect()]
    assert by_probe == sorted(by_probe)
    oor = [(r.probe_id, r.timestamp_utc) for r in q.out_of_range_rows(spark, sf_small).collect()]
    assert oor == sorted(oor)
    rep = [r.repeated_value_count for r in q.repeated_values(spark, sf_small).collect()]
    assert rep == sorted(rep, reverse=True)
