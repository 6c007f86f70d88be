"""Uploads after they were loaded: which file brought which readings, and taking files back.

A staging row does not name its file, but every loaded file holds one unbroken
range of ingestion ids, kept in the loader's commit log.  Rows find their file
through these ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorqa.operators.reports import qa_counts
from sensorqa.operators.sequences import SEGMENT, assign_segments
from sensorqa.plans.clean import clean_readings
from sensorqa.plans.publish import read_clean_table, refresh_clean_table
from sensorqa.schema import DEFAULT_RULES, READING_COLUMNS, Rules
from sensorqa.sources import staging

#: Ids are compared with a file's range only within blocks of this many ids.
BLOCK_IDS = 1024


def _block(ident: Column) -> Column:
    return F.floor(ident / F.lit(BLOCK_IDS))


def join_uploads(rows: DataFrame, uploads: DataFrame, how: str = "inner") -> DataFrame:
    """Joins rows to the upload whose id range holds their ``ingestion_id``.

    ``uploads`` has ``file_name, first_ingestion_id, last_ingestion_id`` with
    ranges that do not overlap.  ``how`` may also be ``left_semi`` or
    ``left_anti``, to keep or leave out the rows of these uploads.
    """
    first, last = F.col("first_ingestion_id"), F.col("last_ingestion_id")
    blocks = uploads.select("*", F.explode(F.sequence(_block(first), _block(last))).alias("_block"))
    held = (_block(F.col("ingestion_id")) == F.col("_block")) & F.col("ingestion_id").between(first, last)
    return rows.join(blocks, held, how).drop("_block")


def upload_quality(staged: DataFrame, uploads: DataFrame, cfg: Rules = DEFAULT_RULES) -> DataFrame:
    """Quality counts of the readings each upload brought, to trace bad readings to their file.

    Frozen runs are judged on the whole staging table, so a run that began
    before the upload counts.  ``reloaded_rows`` are readings that the table
    already held under a smaller id, equal in every reading column.
    """
    staged = assign_segments(staged, "timestamp_utc")  # equal readings share a segment, so all steps use one shuffle
    key = ["file_name", "first_ingestion_id", "last_ingestion_id"]
    counts = join_uploads(clean_readings(staged, cfg=cfg, keep_ingestion_id=True), uploads).groupBy(*key).agg(*qa_counts())
    originals = staged.groupBy(*SEGMENT, *READING_COLUMNS).agg(F.min("ingestion_id").alias("ingestion_id"))
    new = join_uploads(originals, uploads).groupBy("file_name").agg(F.count(F.lit(1)).alias("_new"))
    reloaded = F.col("total_rows") - F.coalesce("_new", F.lit(0))
    return counts.join(new, "file_name", "left").withColumn("reloaded_rows", reloaded).drop("_new")


def resent_uploads(staged: DataFrame, uploads: DataFrame) -> DataFrame:
    """The uploads whose readings equal, line by line, those of an upload with a smaller name.

    Files are compared by their number of rows and two independent 64-bit
    digests over position and typed values, so how a file writes its header,
    numbers and line ends does not matter.  An upload without staged rows is
    never a resend.
    """
    # Hashes skip nulls, so which values are missing is hashed too.
    line = [F.col("ingestion_id") - F.col("first_ingestion_id"), *[F.col(c) for c in READING_COLUMNS],
            *[F.col(c).isNull() for c in READING_COLUMNS]]
    same = ["_rows", "_digest_a", "_digest_b"]
    files = join_uploads(staged, uploads).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bit_xor(F.xxhash64(F.lit("a"), *line)).alias("_digest_a"),
        F.bit_xor(F.xxhash64(F.lit("b"), *line)).alias("_digest_b"))
    kept = files.groupBy(*same).agg(F.min("file_name").alias("_kept"))
    resent = files.join(kept, same).where(F.col("file_name") > F.col("_kept"))
    return uploads.join(resent.select("file_name"), "file_name", "left_semi")


def withdraw_resent(spark: SparkSession, staging_table: str, clean_table: str, uploads: DataFrame) -> DataFrame:
    """Takes resent uploads out of the staging and the clean table and returns the clean table.

    Rows that stay keep their ids; flags are computed again where a run lost
    readings.  The staging table is never overwritten: what stays is written to a
    new table first, then the clean table is mended, then the new table takes the
    old one's name, and the old one stays beside it under ``_before_``.  So a job
    that stops at any step has lost nothing; run again, it finds the same resends
    and goes on, while a finished one finds none.
    """
    staging.finish_switch(spark, staging_table)
    staged = spark.table(staging_table)
    resent = resent_uploads(staged, uploads).checkpoint(eager=True)
    removed = join_uploads(staged, resent, "left_semi").checkpoint(eager=True)
    if not removed.isEmpty():
        replacement = staging.write_replacement(join_uploads(staged, resent, "left_anti"), staging_table)
        refresh_clean_table(spark, clean_table, spark.table(replacement), removed)
        staging.switch_to(spark, staging_table, replacement)
    return read_clean_table(spark, clean_table)
