"""The routine job: load each new upload folder, refresh the clean table and keep a history of the runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorqa.operators.joins import broadcast_if_small
from sensorqa.operators.reports import qa_overall
from sensorqa.plans import load, publish
from sensorqa.schema import QA_COUNT_COLUMNS
from sensorqa.sources import landing

HISTORY_SCHEMA = ", ".join(["upload_folder string", *[f"{c} long" for c in (
    "files", "refused_files", "appended_rows", *QA_COUNT_COLUMNS, "newly_frozen_rows", "unfrozen_rows")]])


def _frozen(spark: SparkSession, clean_table: str, probes: DataFrame, upto: int) -> DataFrame:
    """Ids of the frozen readings of ``probes`` that were staged by ``upto``."""
    rows = publish.read_clean_table(spark, clean_table).where(F.col("frozen_temp_flag") & (F.col("ingestion_id") <= upto))
    return rows.join(broadcast_if_small(probes), "probe_id", "left_semi").select("ingestion_id").checkpoint(eager=True)


def run_folder(spark: SparkSession, staging_table: str, clean_table: str, history_table: str, folder: str, lines: DataFrame, **load_options) -> None:
    """Loads one folder's files, given as ``lines``, and adds the run to the history.

    What the clean table lacks of the staging table counts as this run's, so a run
    that stopped after loading is completed when the folder is run again.
    """
    report = load.load_lines(spark, staging_table, lines, **load_options)
    counts = report.agg(F.count(F.lit(1)).alias("files"), F.count_if(~F.col("accepted")).alias("refused")).first()
    known = int(publish.read_clean_table(spark, clean_table).agg(F.max("ingestion_id")).first()[0] or 0)
    new = spark.table(staging_table).where(F.col("ingestion_id") > known)
    appended, frozen, unfrozen = new.count(), 0, 0
    if appended:
        probes = new.select("probe_id").distinct()
        before = _frozen(spark, clean_table, probes, known)
        publish.refresh_clean_table(spark, clean_table, spark.table(staging_table), new)
        after = _frozen(spark, clean_table, probes, known)
        frozen, unfrozen = (a.join(b, "ingestion_id", "left_anti").count() for a, b in ((after, before), (before, after)))
    totals = qa_overall(publish.read_clean_table(spark, clean_table)).first()
    row = (folder, counts["files"], counts["refused"], appended, *[totals[c] for c in QA_COUNT_COLUMNS], frozen, unfrozen)
    spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write.mode("append").saveAsTable(history_table)


def run_upload_folders(spark: SparkSession, staging_table: str, clean_table: str, history_table: str, landing_root: str, **load_options) -> DataFrame:
    """Runs every folder under ``landing_root`` that the history does not have yet, by name; returns the history.

    A file's folder is its name up to the last ``/``.  Earlier rows of the history
    never change.  ``load_options`` go to :func:`sensorqa.plans.load.load_lines`;
    with a ``log_path`` a stopped run can be repeated.
    """
    if not spark.catalog.tableExists(clean_table):
        publish.write_clean_table(spark.table(staging_table), clean_table)
    lines = landing.read_lines(spark, landing_root)
    lines = lines.withColumn("_folder", F.regexp_replace("file_name", "(?s)/?[^/]*$", ""))
    done = {r[0] for r in spark.table(history_table).select("upload_folder").collect()} if spark.catalog.tableExists(history_table) else set()
    for folder in sorted({r[0] for r in lines.select("_folder").distinct().collect()} - done):
        run_folder(spark, staging_table, clean_table, history_table, folder, lines.where(F.col("_folder") == folder).drop("_folder"), **load_options)
    return spark.table(history_table)
