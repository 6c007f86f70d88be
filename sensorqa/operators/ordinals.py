"""Ordered numbering without a single-task window.

A window with no ``partitionBy`` moves every row into one task.  Here the
rows are range-partitioned on the order key instead, each range is summed
locally, and only the per-range totals (one row per range, bounded by the
partition count) are combined in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exclusive_prefix_sum(df: DataFrame, order_cols: list[str], value_cols: list[str], out_cols: list[str],
                         partitions: int | None = None) -> DataFrame:
    """Adds ``out_cols``: sums of ``value_cols`` over all rows before this one in ``order_cols`` order.

    The order key should be unique.  The range-partitioned frame is
    checkpointed with its range id, so the local sums and the range totals
    are computed from the same assignment of rows to ranges.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged
    for i, v in enumerate(value_cols):
        local = local.withColumn(f"_local{i}", F.coalesce(F.sum(v).over(before), F.lit(0)))
    totals = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"_total{i}") for i, v in enumerate(value_cols)])
    # One row per range: a bounded, tiny table, so a global window is fine here.
    all_before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select("_range", *[F.coalesce(F.sum(f"_total{i}").over(all_before), F.lit(0)).alias(f"_base{i}")
                                     for i in range(len(value_cols))])
    out = local.join(F.broadcast(base), "_range")
    for i, o in enumerate(out_cols):
        out = out.withColumn(o, (F.col(f"_base{i}") + F.col(f"_local{i}")).cast("long"))
    drop = ["_range"] + [f"_local{i}" for i in range(len(value_cols))] + [f"_base{i}" for i in range(len(value_cols))]
    return out.drop(*drop)


def assign_ids(df: DataFrame, order_cols: list[str], start: int = 1, out_col: str = "ingestion_id",
               partitions: int | None = None) -> DataFrame:
    """Consecutive ids ``start, start + 1, ...`` in ``order_cols`` order, computed in parallel.

    Rows are range-partitioned on the order key (Spark samples the key to
    balance the ranges), numbered within each range, and offset by the row
    counts of the earlier ranges, one row per range.  Rows equal in the whole
    order key are numbered in an arbitrary but fixed order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols)))
    totals = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: a bounded, tiny table.
    base = totals.select("_range", F.coalesce(
        F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"))
    out = local.join(F.broadcast(base), "_range")
    return out.withColumn(out_col, (F.lit(start - 1) + F.col("_base") + F.col("_rn")).cast("long")).drop(
        "_range", "_rn", "_base")
