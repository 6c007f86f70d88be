"""Loading uploaded CSV files into the staging table: whole files or nothing.

A file is accepted only when none of its data lines is malformed, fails
type conversion or lacks a probe, a time or a voltage.  Accepted files are
appended with consecutive ingestion ids after the table's current maximum,
in file-name then line order, without deduplication.

With a commit log, loads survive being stopped at any point.  Before a
group of files is written, an *intent* record with each file's id range is
logged; after the write, a *committed* record.  A new run first settles the
group whose commit is missing by counting the staging rows in its id range:
all there is a commit, none is a group to load anew, and of a part only the
missing rows are appended, under their logged ids.  Then it skips committed
files and numbers the rest above every id in use.  A file is known by its name.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorqa.operators.joins import broadcast_if_small
from sensorqa.operators.ordinals import exclusive_prefix_sum
from sensorqa.schema import RAW_COLUMNS
from sensorqa.sources import conform, landing, staging
from sensorqa.workspace import path_exists

LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("first_id", T.LongType()),
    T.StructField("last_id", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType()),
])

REJECTS_SCHEMA = "file_name string, line_no long, field string, reason string, value string, line string"


@dataclass
class LoadPlan:
    """What a load would do, before anything is written."""

    files: DataFrame  # file_name, data_lines, bad_lines, accepted, appended_rows, first_bad_line
    problems: DataFrame  # file_name, line_no, field, value, reason
    accepted_rows: DataFrame  # file_name, line_no and the typed reading columns of accepted files
    lines: DataFrame  # file_name, line_no, line


def problems_of(typed: DataFrame) -> DataFrame:
    """Violations and missing required fields, one row per line and field."""
    bad = conform.conform_violations(typed).withColumn("reason", F.lit("malformed"))
    req = conform.required_check(typed)
    missing = req.select("file_name", "line_no", F.explode(F.array(
        F.when(F.col("missing_probe"), F.lit("probe_id")),
        F.when(F.col("missing_time"), F.lit("timestamp_utc")),
        F.when(F.col("missing_voltage"), F.lit("battery_v")),
    )).alias("field")).where(F.col("field").isNotNull()).select(
        "file_name", "line_no", "field", F.lit(None).cast("string").alias("value"), F.lit("missing").alias("reason"))
    return bad.unionByName(missing)


def plan_load(lines: DataFrame) -> LoadPlan:
    """Validates numbered lines (``file_name, line_no, line``) file by file.

    The lines are checkpointed first, so validation and the write see the
    same rows and the files are read only once.  So are the typed fields:
    conversion costs far more than reading them again.
    """
    lines = lines.checkpoint(eager=True)
    typed = conform.typed_fields(landing.split_fields(lines)).checkpoint(eager=True)
    problems = problems_of(typed)
    per_file = lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).cast("long").alias("data_lines"))
    bad = problems.groupBy(F.col("file_name").alias("_bf")).agg(
        F.count_distinct("line_no").cast("long").alias("bad_lines"), F.min("line_no").alias("first_bad_line"))
    files = per_file.join(bad, per_file["file_name"] == bad["_bf"], "left").select(
        "file_name", "data_lines",
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
        F.coalesce(F.col("bad_lines") == 0, F.lit(True)).alias("accepted"),
        F.when(F.col("bad_lines").isNull(), F.col("data_lines")).otherwise(F.lit(0)).cast("long").alias("appended_rows"),
        F.col("first_bad_line").cast("long"),
    ).checkpoint(eager=True)
    accepted = files.where(F.col("accepted")).select(F.col("file_name").alias("_af"))
    rows = conform.conform_types(typed)
    side = broadcast_if_small(accepted)
    accepted_rows = rows.join(side, rows["file_name"] == side["_af"], "left_semi")
    return LoadPlan(files=files, problems=problems, accepted_rows=accepted_rows, lines=lines)


def number_rows(accepted_rows: DataFrame, files: DataFrame, after_id: int) -> DataFrame:
    """Ingestion ids ``after_id + n`` for the n-th accepted row (from 1) in file-name, line order.

    Data lines of an accepted file are lines 2..N, so a row's rank in its file
    is ``line_no - 1``; files get their offsets from a parallel prefix sum
    (or bring them as ``_offset``).
    """
    offsets = files if "_offset" in files.columns else exclusive_prefix_sum(
        files.select("file_name", "data_lines"), ["file_name"], ["data_lines"], ["_offset"])
    side = broadcast_if_small(offsets.select(F.col("file_name").alias("_of"), "_offset"))
    joined = accepted_rows.join(side, accepted_rows["file_name"] == side["_of"])
    ident = (F.lit(after_id) + F.col("_offset") + F.col("line_no") - F.lit(1)).cast("long")
    return joined.select(ident.alias("ingestion_id"), "file_name", "line_no", *RAW_COLUMNS[1:])


def _read_log(spark: SparkSession, log_path: str | None) -> DataFrame | None:
    if log_path and path_exists(spark, log_path):
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    return None


def _write_log(records: DataFrame, log_path: str) -> None:
    records.select(*[F.col(f.name).cast(f.dataType) for f in LOG_SCHEMA.fields]).write.mode("append").parquet(log_path)


def _ids_between(spark: SparkSession, table: str, first: int, last: int) -> DataFrame:
    """The ingestion ids in a range; the bounds reach the scan and skip most of the table."""
    return spark.table(table).where(F.col("ingestion_id").between(first, last)).select("ingestion_id")


def settle_open_intents(spark: SparkSession, table: str, log_path: str, plan: LoadPlan) -> DataFrame:
    """Settles every group of files that was announced in the log but never committed.

    Returns the number of missing rows appended per file (``file_name, _added``).
    """
    added = spark.createDataFrame([], "file_name string, _added long")
    log = _read_log(spark, log_path)
    if log is None:
        return added
    finals = log.where(F.col("status") != "intent").select("run_id", "file_name")
    opened = log.where(F.col("status") == "intent").join(finals, ["run_id", "file_name"], "left_anti").checkpoint(eager=True)
    spark.catalog.refreshTable(table)
    # A run leaves at most one group open, and a group's ids are one range.
    groups = opened.groupBy("run_id").agg(F.min("first_id").alias("first"), F.max("last_id").alias("last"),
                                          F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))
    for group in groups.collect():
        files = opened.where(F.col("run_id") == group["run_id"])
        there = _ids_between(spark, table, group["first"], group["last"])
        found = there.count()
        if 0 < found < group["rows"]:
            named = files.select("file_name", F.col("rows").alias("data_lines"), (F.col("first_id") - 1).alias("_offset"))
            same = plan.files.where(F.col("accepted")).join(named, ["file_name", "data_lines"], "left_semi").count()
            if same != group["files"]:
                raise RuntimeError(f"files partly in {table} are gone or changed; load them again as they were")
            rows = number_rows(plan.accepted_rows, named, 0)
            missing = rows.join(there, "ingestion_id", "left_anti").checkpoint(eager=True)
            staging.append_rows(missing, table)
            added = added.unionByName(missing.groupBy("file_name").agg(F.count(F.lit(1)).alias("_added")))
        _write_log(files.withColumn("status", F.lit("committed" if found else "abandoned")), log_path)
    return added


def last_used_id(spark: SparkSession, table: str, log_path: str | None) -> int:
    """The largest ingestion id in the table or the log; with a log only later ids are looked for in the table."""
    log = _read_log(spark, log_path)
    logged = log.agg(F.max("last_id")).first()[0] if log is not None else None
    return staging.max_ingestion_id(spark, table, above=logged)


def committed_files(spark: SparkSession, log_path: str | None) -> DataFrame | None:
    log = _read_log(spark, log_path)
    if log is None:
        return None
    return log.where(F.col("status") == "committed").select("file_name").distinct()


def loaded_uploads(spark: SparkSession, log_path: str) -> DataFrame:
    """Every file the log shows as loaded, with the first and last ingestion id of its rows."""
    log = _read_log(spark, log_path)
    if log is None:
        return spark.createDataFrame([], "file_name string, first_ingestion_id long, last_ingestion_id long")
    done = log.where(F.col("status") == "committed").select("run_id", "file_name")
    return log.where(F.col("status") == "intent").join(done, ["run_id", "file_name"], "left_semi").select(
        "file_name", F.col("first_id").alias("first_ingestion_id"), F.col("last_id").alias("last_ingestion_id"))


def write_rejects(spark: SparkSession, plan: LoadPlan, rejects_path: str) -> None:
    """Adds the problems of newly refused files, with their lines, to the rejects output."""
    refused = plan.files.where(~F.col("accepted")).select("file_name")
    if path_exists(spark, rejects_path):
        refused = refused.join(spark.read.parquet(rejects_path).select("file_name"), "file_name", "left_anti")
    refused = refused.checkpoint(eager=True)
    if not refused.isEmpty():
        problems = plan.problems.join(refused, "file_name", "left_semi")
        problems.join(plan.lines, ["file_name", "line_no"]).write.mode("append").parquet(rejects_path)


def read_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """Every problem of the refused files: the line, the field, the reason and the text as sent.

    A missing folder means that nothing was refused.
    """
    if not path_exists(spark, rejects_path):
        return spark.createDataFrame([], REJECTS_SCHEMA)
    reason = F.when(F.col("field") == "line", F.lit("field_count")).otherwise(F.col("reason"))
    return spark.read.parquet(rejects_path).select(
        "file_name", "line_no", "field", reason.alias("reason"), "value", F.regexp_replace("line", "\r$", "").alias("line"))


def load_lines(spark: SparkSession, table: str, lines: DataFrame, log_path: str | None = None,
               rejects_path: str | None = None, files_per_commit: int | None = None,
               on_written: Callable[[int], None] | None = None) -> DataFrame:
    """Validates numbered lines and appends accepted files to ``table``; returns the per-file report.

    ``files_per_commit`` groups accepted files into separate appends (all in
    one by default); ``on_written`` is called after each group's rows are
    written and before its commit is logged.  The report counts the rows that
    this call appends.  ``rejects_path`` keeps each refused file's problems
    once, however often the file is loaded.
    """
    plan = plan_load(lines)
    files = plan.files
    if rejects_path:
        write_rejects(spark, plan, rejects_path)
    todo = files.where(F.col("accepted") & (F.col("data_lines") > 0))
    if log_path:
        added = settle_open_intents(spark, table, log_path, plan)
        done = committed_files(spark, log_path)
        if done is not None:
            todo = todo.join(done, "file_name", "left_anti")
            earlier = done.join(added, "file_name", "left").select("file_name", F.coalesce("_added", F.lit(0)).alias("_now"))
            files = files.join(earlier, "file_name", "left").withColumn(
                "appended_rows", F.coalesce("_now", "appended_rows")).drop("_now").checkpoint(eager=True)
    per_commit = files_per_commit or (1 << 62)
    todo = exclusive_prefix_sum(todo.withColumn("_one", F.lit(1)), ["file_name"], ["data_lines", "_one"],
                                ["_offset", "_rank"])
    todo = todo.withColumn("_group", F.floor(F.col("_rank") / F.lit(per_commit)).cast("long")).checkpoint(eager=True)
    groups = todo.agg(F.max("_group").alias("g")).first()["g"]
    if groups is None:
        return files
    after = last_used_id(spark, table, log_path)
    run_id = uuid.uuid4().hex
    numbered = number_rows(plan.accepted_rows, todo.select("file_name", "data_lines", "_offset"), after)
    if groups > 0:
        numbered = numbered.checkpoint(eager=True)  # typed once, then read by every group
    for g in range(int(groups) + 1):
        group_files = todo.where(F.col("_group") == g)
        if log_path:
            _write_log(group_files.select(
                F.lit(run_id).alias("run_id"), "file_name",
                (F.lit(after) + F.col("_offset") + F.lit(1)).alias("first_id"),
                (F.lit(after) + F.col("_offset") + F.col("data_lines")).alias("last_id"),
                F.col("data_lines").alias("rows"), F.lit("intent").alias("status")), log_path)
        side = broadcast_if_small(group_files.select(F.col("file_name").alias("_gf")))
        staging.append_rows(numbered.join(side, numbered["file_name"] == side["_gf"], "left_semi"), table)
        if on_written is not None:
            on_written(g)
        if log_path:
            _write_log(group_files.select(
                F.lit(run_id).alias("run_id"), "file_name", F.lit(None).alias("first_id"),
                F.lit(None).alias("last_id"), F.col("data_lines").alias("rows"),
                F.lit("committed").alias("status")), log_path)
    spark.catalog.refreshTable(table)
    return files


def load_files(spark: SparkSession, table: str, landing_root: str, **kwargs) -> DataFrame:
    """Reads every uploaded file under ``landing_root`` and loads it; see :func:`load_lines`.

    Spark's readers pass over names that start with ``_`` or ``.``.  The report
    lists these as not accepted, with unknown line counts, so that they can be
    renamed and sent again.
    """
    report = load_lines(spark, table, landing.read_lines(spark, landing_root), **kwargs)
    unread = landing.unread_names(spark, landing_root)
    if not unread:
        return report
    names = spark.createDataFrame([(n,) for n in unread], "file_name string")
    return report.unionByName(names.select("file_name", F.lit(False).alias("accepted"), F.lit(0).cast("long").alias(
        "appended_rows")), allowMissingColumns=True)
