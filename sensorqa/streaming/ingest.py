"""Continuous ingest: upload files picked up as they land, loaded whole or refused.

The folder is read as a text stream, one file per micro-batch.  Each batch's
lines are numbered by position and handed to the batch loader with its
commit log, so a replayed batch after a restart skips files already
committed and a file is never appended twice or in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorqa.plans import load
from sensorqa.sources import landing
from sensorqa.streaming.sources import run_available


def landing_stream(spark: SparkSession, landing_root: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of newly landed files with their file path and block."""
    return (
        spark.readStream.format("text").option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch).load(landing_root)
        .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_blk"),
                F.col("value"))
    )


def run_landing_ingest(spark: SparkSession, table: str, landing_root: str, log_path: str, rejects_path: str,
                       checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Loads every file that has landed and was not yet handled; returns the staging table."""
    root = landing.qualified_root(spark, landing_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        raw = batch.withColumn("_pos", F.monotonically_increasing_id())
        lines = landing.number_lines(raw, root)
        load.load_lines(spark, table, lines, log_path=log_path, rejects_path=rejects_path)

    run_available(landing_stream(spark, landing_root, files_per_batch).writeStream.foreachBatch(handle), checkpoint)
    spark.catalog.refreshTable(table)
    return spark.table(table)
