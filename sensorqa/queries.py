"""Named jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``.  Jobs that write use
a fresh scratch area under the session's checkpoint folder (see
:mod:`sensorqa.workspace`) and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from sensorqa import tables
from sensorqa.operators import cadence, charts, faults, fleet, health, reports, runs, series
from sensorqa.plans import clean

UTC = timezone.utc

# Inspection window of the time-slice drill-down and day of the one-day clean layer.
SLICE_PROBE = 100
SLICE_START = datetime(2026, 6, 8, 0, 0, 0, tzinfo=UTC)
SLICE_END = datetime(2026, 6, 8, 6, 0, 0, tzinfo=UTC)
DAY_START = datetime(2026, 6, 10, 0, 0, 0, tzinfo=UTC)
DAY_END = datetime(2026, 6, 11, 0, 0, 0, tzinfo=UTC)
# The stretch that other probes are compared with.
EXAMPLE_PROBE = 100
EXAMPLE_START = datetime(2026, 6, 5, 0, 0, 0, tzinfo=UTC)


def _telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, tables.TELEMETRY)


# Clean layers -------------------------------------------------------------

def clean_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with cleaned moisture, dropout flag and frozen flag."""
    return clean.clean_view(_telemetry(spark, folder))


def clean_view_range_only(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with only the moisture range rule applied."""
    return clean.clean_view_range_only(_telemetry(spark, folder))


def clean_view_range_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with the range rule and the dropout flag."""
    return clean.clean_view_range_dropout(_telemetry(spark, folder))


def clean_view_time_window(spark: SparkSession, folder: str) -> DataFrame:
    """One day of the clean layer, frozen flags judged on the whole history."""
    return clean.clean_view_between(_telemetry(spark, folder), DAY_START, DAY_END)


def range_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Staging columns plus the cleaned moisture copy."""
    return clean.range_clean(_telemetry(spark, folder))


def dropout_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Staging columns plus the battery dropout flag."""
    return clean.dropout_flagged(_telemetry(spark, folder))


def invalid_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Staging columns plus cleaned moisture and the invalid-moisture flag."""
    return clean.invalid_flagged(_telemetry(spark, folder))


# Runs ---------------------------------------------------------------------

def run_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Start marker of temperature runs per reading."""
    return runs.run_starts(_telemetry(spark, folder))


def run_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Run id of every reading."""
    return runs.run_ids(_telemetry(spark, folder))


def run_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Measured readings per run."""
    return runs.run_lengths(_telemetry(spark, folder))


def attach_run_length(spark: SparkSession, folder: str) -> DataFrame:
    """Run id and run length of every reading."""
    return runs.attach_run_length(_telemetry(spark, folder))


def frozen_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Frozen-sensor flag of every reading."""
    return runs.frozen_flags(_telemetry(spark, folder))


def frozen_run_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each frozen run with value, start, end and length."""
    return runs.frozen_run_episodes(_telemetry(spark, folder))


def run_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per run length over the fleet."""
    return runs.run_length_histogram(_telemetry(spark, folder))


def frozen_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged readings, runs and probes at thresholds 2 to 24."""
    return runs.frozen_threshold_sweep(_telemetry(spark, folder))


def approx_run_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate run-length quantiles per probe."""
    return runs.run_length_quantiles(_telemetry(spark, folder))


# Reports ------------------------------------------------------------------

def qa_overall(spark: SparkSession, folder: str) -> DataFrame:
    """One-row quality summary."""
    return reports.qa_overall(clean.clean_view(_telemetry(spark, folder)))


def qa_by_probe(spark: SparkSession, folder: str) -> DataFrame:
    """Per-probe quality summary."""
    return reports.qa_by_probe(clean.clean_view(_telemetry(spark, folder)))


def qa_by_probe_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per-probe, per-day quality summary."""
    return reports.qa_by_probe_day(clean.clean_view(_telemetry(spark, folder)))


def quality_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts per probe and day, per probe, per day and of the fleet."""
    return reports.quality_levels(reports.qa_by_probe_day(clean.clean_view(_telemetry(spark, folder))))


def out_of_range_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with impossible moisture."""
    return reports.out_of_range_rows(_telemetry(spark, folder))


def probe_time_slice(spark: SparkSession, folder: str) -> DataFrame:
    """One probe's temperatures over an inclusive time range."""
    return reports.probe_time_slice(_telemetry(spark, folder), SLICE_PROBE, SLICE_START, SLICE_END)


def low_battery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-probe low-battery readings."""
    return reports.low_battery_summary(_telemetry(spark, folder))


def repeated_values(spark: SparkSession, folder: str) -> DataFrame:
    """Frequently repeated temperatures per probe."""
    return reports.repeated_values(_telemetry(spark, folder))


def frozen_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged readings per probe and temperature value."""
    return reports.frozen_summary(clean.clean_view(_telemetry(spark, folder)))


def dropout_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest 20 dropout readings."""
    return reports.dropout_sample(clean.clean_view(_telemetry(spark, folder)))


def dropout_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Separate battery outages per probe."""
    return reports.dropout_episodes(_telemetry(spark, folder))


def probe_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """One quality card per probe."""
    return reports.probe_drilldown(_telemetry(spark, folder))


def reload_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Readings loaded more than once."""
    return reports.reload_duplicates(_telemetry(spark, folder))


def timestamp_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Probe and time pairs with conflicting readings."""
    return reports.timestamp_ties(_telemetry(spark, folder))


# Fault planting and charts -----------------------------------------------

def inject_dropout(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with the planned battery dropouts planted."""
    return faults.inject_dropout(_telemetry(spark, folder), tables.read_table(spark, folder, tables.DROPOUT_WINDOWS))


def inject_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with the planned moisture spikes planted."""
    return faults.inject_spikes(_telemetry(spark, folder), tables.read_table(spark, folder, tables.SPIKE_POINTS))


def inject_flatline(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with the planned frozen temperature windows planted."""
    return faults.inject_flatline(_telemetry(spark, folder), tables.read_table(spark, folder, tables.FLATLINE_WINDOWS))


def fault_injection_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per planted fault, rows affected and rows the rules caught."""
    return faults.fault_injection_check(
        _telemetry(spark, folder),
        tables.read_table(spark, folder, tables.DROPOUT_WINDOWS),
        tables.read_table(spark, folder, tables.SPIKE_POINTS),
        tables.read_table(spark, folder, tables.FLATLINE_WINDOWS),
    )


def anomaly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart-ready series of the configured panels."""
    return charts.anomaly_series(_telemetry(spark, folder), tables.read_table(spark, folder, tables.CHART_PANELS))


# Jobs that write: each uses fresh scratch locations under the checkpoint folder.

def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Exports the staging table to CSV and reads it back through the strict upload path."""
    from sensorqa.sources import export
    from sensorqa.workspace import scratch_path

    path = scratch_path(spark, "csv-roundtrip")
    export.write_readings_csv(_telemetry(spark, folder), path)
    return export.read_readings_csv(spark, path)


def clustered_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the readings bucketed by probe and sorted by probe and time; returns the table."""
    from sensorqa.plans import publish
    from sensorqa.workspace import scratch_database

    table = f"{scratch_database(spark)}.staging_clustered"
    return publish.write_clustered(_telemetry(spark, folder), table)


def publish_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the clean view under its fixed name and reads it through that name."""
    from sensorqa.plans import publish

    return publish.publish_view(spark, f"parquet.`{tables.table_path(folder, tables.TELEMETRY)}`")


def csv_export_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Writes both quality summaries as CSV; returns the per-probe one read back."""
    from sensorqa.plans import publish
    from sensorqa.workspace import scratch_path

    out = scratch_path(spark, "reports")
    _, probe_path = publish.export_reports(clean.clean_view(_telemetry(spark, folder)), out)
    return publish.read_probe_summary(spark, probe_path)


def clean_table_write(spark: SparkSession, folder: str) -> DataFrame:
    """Materialises the clean layer keyed by ingestion id; returns the table read back."""
    from sensorqa.plans import publish
    from sensorqa.workspace import scratch_database

    table = f"{scratch_database(spark)}.clean_readings"
    return publish.write_clean_table(_telemetry(spark, folder), table)


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of more than an hour without any reading, per probe."""
    return reports.reading_gaps(_telemetry(spark, folder))


# Cadence and health -------------------------------------------------------

def cadence_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps judged against each probe's own reporting interval."""
    return cadence.cadence_gaps(_telemetry(spark, folder))


def cadence_aware_frozen_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Frozen flag with a run threshold per probe."""
    return cadence.cadence_frozen_flags(_telemetry(spark, folder))


def duplicate_free_clean_view(spark: SparkSession, folder: str) -> DataFrame:
    """The clean layer over readings counted once."""
    return health.without_reloads(_telemetry(spark, folder))


def hourly_trusted_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly means of trustworthy readings with fault counts."""
    return health.hourly_trusted(health.without_reloads(_telemetry(spark, folder)))


def fleet_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting, silent and powerless probes per hour."""
    return health.fleet_coverage(_telemetry(spark, folder))


def probe_health_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each probe's stretches of unchanged flags as a table; returns the table."""
    from sensorqa.plans import publish
    from sensorqa.workspace import scratch_database

    return publish.write_timeline(_telemetry(spark, folder), f"{scratch_database(spark)}.probe_health")


# Series and the fleet -----------------------------------------------------

def last_known_moisture(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature readings with the moisture known at that moment."""
    return series.last_known_moisture(_telemetry(spark, folder))


def aligned_series(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every probe's trusted series on a ten-minute clock as a table; the clean readings are written once."""
    from sensorqa.workspace import scratch_database, scratch_path

    path = scratch_path(spark, "clean-readings")
    clean_readings = health.without_reloads(_telemetry(spark, folder))
    clean_readings.select("probe_id", "timestamp_utc", "clean_moisture_pct", "raw_temp_c", "frozen_temp_flag").write.parquet(path)
    table = f"{scratch_database(spark)}.aligned_series"
    series.aligned_series(spark.read.parquet(path)).write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


def similar_stretches(spark: SparkSession, folder: str) -> DataFrame:
    """Where each other probe's moisture moved most like two days of one probe."""
    return series.similar_stretches(aligned_series(spark, folder), EXAMPLE_PROBE, EXAMPLE_START)


def temperature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Probes whose temperature slowly leaves its usual distance from the fleet."""
    return fleet.temperature_drift(hourly_trusted_series(spark, folder))


def temperature_reconstruction(spark: SparkSession, folder: str) -> DataFrame:
    """Temperatures through faults, estimated from the other probes; the hourly means are written once."""
    from sensorqa.workspace import scratch_path

    path = scratch_path(spark, "hourly-means")
    hourly_trusted_series(spark, folder).write.parquet(path)
    return series.reconstructed_temperatures(spark.read.parquet(path))


def shared_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of probes that keep losing the same hours."""
    return fleet.shared_outages(_telemetry(spark, folder))


def affected_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Probes with each kind of fault, per day and over seven days."""
    return fleet.affected_probes(_telemetry(spark, folder))


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and probes that each allowed lateness would lose."""
    return fleet.lateness_profile(_telemetry(spark, folder))


def battery_replacement_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Battery drain per probe and days until readings are lost."""
    return fleet.battery_plan(health.without_reloads(_telemetry(spark, folder)))
