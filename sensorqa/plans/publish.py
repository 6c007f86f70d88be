"""Publishing and materialising the clean layer, and the whole refresh job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorqa.functions.timecols import epoch_micros, utc_day
from sensorqa.operators import health, reports
from sensorqa.operators.joins import broadcast_if_small
from sensorqa.plans import clean, load
from sensorqa.plans.layout import gathered
from sensorqa.schema import CLEAN_VIEW_NAME, DEFAULT_RULES, QA_COUNT_COLUMNS, Rules
from sensorqa.sources import export, staging

#: The clean table has as many probe buckets as give each about so many readings, and at least so many.
CLEAN_BUCKET_ROWS, LEAST_BUCKETS = 20_000_000, 16
BUCKETS_PROPERTY = "sensorqa.probe_buckets"
#: Ranges of changed hours are broadcast up to this size as JSON, several times what they take in memory.
RANGE_BYTES = 256 << 20

QA_SUMMARY_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in QA_COUNT_COLUMNS])
PROBE_SUMMARY_SCHEMA = T.StructType([T.StructField("probe_id", T.IntegerType()), *QA_SUMMARY_SCHEMA.fields])


# The clean layer as a view's text.  Readings are cut into hourly cells, so a busy
# probe is spread over many tasks; only one row per probe and cell is windowed by probe.
CLEAN_VIEW_DDL = """
CREATE OR REPLACE VIEW {name} AS
WITH numbered AS (
    SELECT *, ROW_NUMBER() OVER in_order AS place,
           IF(raw_temp_c = LAG(raw_temp_c) OVER in_order, 0, 1) AS opens
    FROM (SELECT *, FLOOR(UNIX_MICROS(timestamp_utc) / 3600000000) AS cell FROM {source})
    WINDOW in_order AS (PARTITION BY probe_id, cell ORDER BY timestamp_utc, ingestion_id)
), pieced AS (
    SELECT *, SUM(opens) OVER (PARTITION BY probe_id, cell ORDER BY timestamp_utc) AS piece FROM numbered
), measured AS (
    SELECT *, COUNT(raw_temp_c) OVER (PARTITION BY probe_id, cell, piece) AS here FROM pieced
), cells AS (
    SELECT probe_id, cell, SUM(opens) AS opened, MIN(piece) AS head, MAX(piece) AS tail,
           MIN_BY(here, piece) AS head_count, MAX_BY(here, piece) AS tail_count,
           MIN_BY(raw_temp_c, place) AS enters, MAX_BY(raw_temp_c, place) AS leaves
    FROM measured GROUP BY probe_id, cell
), joined AS (
    SELECT *, IF(enters = LAG(leaves) OVER (PARTITION BY probe_id ORDER BY cell), 1, 0) AS joins FROM cells
), placed AS (
    SELECT *, SUM(opened - joins) OVER (PARTITION BY probe_id ORDER BY cell) - opened AS shift FROM joined
), ends AS (
    SELECT probe_id, cell, head, tail, EXPLODE(IF(head = tail,
               ARRAY(STRUCT(head AS piece, head + shift AS run, head_count AS n)),
               ARRAY(STRUCT(head AS piece, head + shift AS run, head_count AS n),
                     STRUCT(tail AS piece, tail + shift AS run, tail_count AS n)))) AS edge
    FROM placed
), totals AS (
    SELECT *, SUM(edge.n) OVER (PARTITION BY probe_id, edge.run) AS total FROM ends
), whole AS (
    SELECT probe_id, cell, MIN(head) AS head, MAX(tail) AS tail,
           MIN_BY(total, edge.piece) AS head_total, MAX_BY(total, edge.piece) AS tail_total
    FROM totals GROUP BY probe_id, cell
)
SELECT m.probe_id, m.timestamp_utc, m.raw_moisture_pct,
       CASE WHEN m.raw_moisture_pct BETWEEN {rules.moisture_lo} AND {rules.moisture_hi} THEN m.raw_moisture_pct END
           AS clean_moisture_pct,
       m.raw_temp_c, m.battery_v,
       COALESCE(m.battery_v < {rules.low_battery} AND m.raw_moisture_pct IS NULL AND m.raw_temp_c IS NULL, FALSE)
           AS battery_dropout_flag,
       CASE m.piece WHEN w.head THEN w.head_total WHEN w.tail THEN w.tail_total ELSE m.here END >= {rules.min_run}
           AS frozen_temp_flag
FROM measured m JOIN whole w ON m.probe_id <=> w.probe_id AND m.cell <=> w.cell
"""


def publish_view(spark: SparkSession, source: str, name: str = CLEAN_VIEW_NAME, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Creates or replaces the clean view ``name`` over a staging table and returns it read by name.

    ``source`` is a table name, or a folder written as parquet.`path`.  The view
    is kept in the catalog as SQL text, so every session sees it and each read
    covers the rows the table holds by then.
    """
    spark.catalog.dropTempView(name)
    spark.sql(CLEAN_VIEW_DDL.format(name=name, source=source, rules=rules))
    return spark.table(name)


def write_clustered(raw: DataFrame, table: str, bucket_rows: int = 5_000_000) -> DataFrame:
    """Stores readings bucketed by probe and sorted by probe and time within each bucket.

    The number of buckets follows the table's size.  Each bucket is written by
    one task into one file, so it reads in order.

    Later per-probe window work over the table reads each bucket in order
    and needs no shuffle.
    """
    buckets = max(16, -(-raw.count() // bucket_rows))
    (raw.repartition(buckets, "probe_id").write.mode("overwrite").format("parquet").bucketBy(buckets, "probe_id")
     .sortBy("probe_id", "timestamp_utc").saveAsTable(table))
    return raw.sparkSession.table(table)


def _bucket(probe: str, buckets: int) -> Column:
    return F.pmod(F.hash(probe), F.lit(buckets))


def _with_partitions(rows: DataFrame, buckets: int) -> DataFrame:
    """Adds the clean table's partition columns: a probe bucket and the UTC month."""
    return rows.withColumn("probe_bucket", _bucket("probe_id", buckets)).withColumn(
        "month", F.trunc(utc_day(rows, "timestamp_utc"), "month"))


def write_clean_table(raw: DataFrame, table: str) -> DataFrame:
    """Materialises the clean layer with ingestion ids, replacing any earlier table.

    The table is partitioned by probe bucket and month, so that a later
    change rewrites only the partitions it touches.  The number of buckets
    follows the number of readings and is kept with the table.
    """
    buckets = max(LEAST_BUCKETS, -(-raw.count() // CLEAN_BUCKET_ROWS))
    rows = _with_partitions(clean.clean_readings(raw, keep_ingestion_id=True), buckets)
    gathered(rows, "probe_bucket", "month").write.mode("overwrite").format("parquet").partitionBy("probe_bucket", "month").saveAsTable(table)
    raw.sparkSession.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")
    return read_clean_table(raw.sparkSession, table)


def write_timeline(raw: DataFrame, table: str) -> DataFrame:
    """Writes the health timeline of all probes as a table, replacing any earlier one."""
    health.health_timeline(raw).write.mode("overwrite").format("parquet").saveAsTable(table)
    return raw.sparkSession.table(table)


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select("ingestion_id", *clean.CLEAN_COLUMNS)


def _hour(rows: DataFrame) -> Column:
    return F.floor(epoch_micros(rows, "timestamp_utc") / health.HOUR_MICROS)


def _reach_of_changes(staged: DataFrame, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ranges of hours per probe: those whose flags may change, and those that decide these flags.

    In a *varied* hour, one with a missing or two different temperatures, a run
    ends and another begins.  So a changed reading reaches no further than the
    next varied hour on either side, and the runs of that hour no further than
    the varied hour after it.
    """
    hours = changed.select("probe_id", _hour(changed).alias("hour")).distinct().withColumn("_changed", F.lit(True)).checkpoint(eager=True)
    temp, probes = F.col("raw_temp_c"), broadcast_if_small(hours.select("probe_id").distinct())
    seen = staged.join(probes, "probe_id", "left_semi").groupBy("probe_id", _hour(staged).alias("hour")).agg(
        ((F.count(temp) < F.count(F.lit(1))) | (F.min(temp) < F.max(temp))).cast("int").alias("_varied"))
    by_time = Window.partitionBy("probe_id").orderBy("hour")
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # An hour that lost all its readings is in ``hours`` alone.
    rows = seen.join(hours, ["probe_id", "hour"], "full").withColumn("_varied", F.coalesce("_varied", F.lit(0)))
    rows = rows.withColumn("_upto", F.sum("_varied").over(upto)).withColumn("_before", F.col("_upto") - F.col("_varied"))
    # Varied hours between this one and the nearest change.
    between = F.least(F.col("_before") - F.max(F.when(F.col("_changed"), F.col("_upto"))).over(upto),
                      F.min(F.when(F.col("_changed"), F.col("_before"))).over(onward) - F.col("_upto"))
    rows = rows.withColumn("_between", between).withColumns({f"_range_{most}": F.count_if(F.col("_between") > most).over(upto) for most in (0, 1)})
    rows = rows.where("_between <= 1").select("probe_id", "hour", "_between", "_range_0", "_range_1").checkpoint(eager=True)
    return tuple(rows.where(F.col("_between") <= most).groupBy(F.col("probe_id").alias("_probe"), f"_range_{most}").agg(
        F.min("hour").alias("_first"), F.max("hour").alias("_last")).drop(f"_range_{most}") for most in (0, 1))


def _replace_partitions(rows: DataFrame, table: str) -> None:
    """Replaces only the partitions that ``rows`` fall into, once all of them are written; so they may come from the table itself.

    Writes into a table ignore the writer's option for this, so the session's
    setting is changed for the time of the write.
    """
    conf, mode = rows.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        conf.set(mode, before)


def refresh_clean_table(spark: SparkSession, clean_table: str, staged: DataFrame, changed: DataFrame) -> DataFrame:
    """Brings the clean table up to date after readings were added to staging or taken out.

    ``staged`` holds the staging rows after the change, ``changed`` the readings
    that came or went.  Flags change only where runs change, so only the hours
    that a change can reach are computed again, from the readings around them.
    Only the partitions that hold such hours are written again (dynamic partition
    overwrite).
    """
    buckets = int(spark.sql(f"SHOW TBLPROPERTIES {clean_table} ('{BUCKETS_PROPERTY}')").first()["value"])
    stale, around = _reach_of_changes(staged, changed)
    stale_side, around_side = broadcast_if_small(stale, RANGE_BYTES), broadcast_if_small(around, RANGE_BYTES)
    within = lambda rows: (F.col("probe_id") == F.col("_probe")) & _hour(rows).between(F.col("_first"), F.col("_last"))

    region = staged.join(around_side, within(staged), "left_semi")
    fresh = clean.clean_readings(region, keep_ingestion_id=True)
    fresh = _with_partitions(fresh.join(stale_side, within(fresh), "left_semi"), buckets)
    month = lambda hour: F.trunc(F.date_from_unix_date(F.floor(F.col(hour) / 24).cast("int")), "month")
    touched = stale.select(_bucket("_probe", buckets).alias("probe_bucket"),
                           F.explode(F.sequence(month("_first"), month("_last"), F.expr("INTERVAL 1 MONTH"))).alias("month")).distinct()
    old = spark.table(clean_table)
    kept = old.join(F.broadcast(touched), ["probe_bucket", "month"], "left_semi").join(stale_side, within(old), "left_anti")
    # Rows that stay are read by partition, so only the others need to be gathered.
    _replace_partitions(kept.select(*old.columns).unionByName(gathered(fresh.select(*old.columns), "probe_bucket", "month")), clean_table)
    spark.catalog.refreshTable(clean_table)
    return read_clean_table(spark, clean_table)


def merge_clean_table(spark: SparkSession, clean_table: str, staging_table: str, batch: DataFrame) -> DataFrame:
    """Appends a batch of new readings to staging and brings the clean table up to date."""
    staging.append_rows(batch, staging_table)
    return refresh_clean_table(spark, clean_table, spark.table(staging_table), batch)


def export_reports(clean_rows: DataFrame, out_dir: str) -> tuple[str, str]:
    """Writes ``qa_summary`` (one row) and ``probe_quality_summary`` (by probe) as CSV.

    The clean layer is evaluated once: the per-probe summary (one row per
    probe) is checkpointed and the overall row is summed from it.
    """
    overall_path = f"{out_dir.rstrip('/')}/qa_summary"
    probe_path = f"{out_dir.rstrip('/')}/probe_quality_summary"
    by_probe = reports.qa_by_probe(clean_rows).checkpoint(eager=True)
    overall = by_probe.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in QA_COUNT_COLUMNS])
    export.write_csv(overall, overall_path, mode="overwrite")
    export.write_csv(by_probe.orderBy("probe_id"), probe_path, mode="overwrite")
    return overall_path, probe_path


def read_probe_summary(spark: SparkSession, path: str) -> DataFrame:
    return export.read_report_csv(spark, path, PROBE_SUMMARY_SCHEMA).orderBy("probe_id")


def full_refresh(spark: SparkSession, staging_table: str, landing_root: str, reports_dir: str,
                 view: str = CLEAN_VIEW_NAME, rejects_path: str | None = None) -> DataFrame:
    """Reset staging, load the uploads, publish the clean view, write both summaries.

    Returns the per-probe summary as read back from its CSV.
    """
    staging.reset_staging(spark, staging_table, view)
    load.load_files(spark, staging_table, landing_root, rejects_path=rejects_path)
    published = publish_view(spark, staging_table, view)
    _, probe_path = export_reports(published, reports_dir)
    return read_probe_summary(spark, probe_path)


# Reference SQL (DuckDB dialect) for the layout and reset jobs, used by the tests as an independent oracle.

CLUSTERED_LAYOUT_SQL = """
SELECT ingestion_id, probe_id, timestamp_utc, raw_moisture_pct, raw_temp_c, battery_v FROM telemetry
"""

EMPTY_STAGING_SQL = """
SELECT ingestion_id, probe_id, timestamp_utc, raw_moisture_pct, raw_temp_c, battery_v FROM telemetry WHERE FALSE
"""
