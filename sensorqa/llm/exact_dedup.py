"""Exact duplicates by a content sort.

Texts are range-partitioned on their normalised content by sampled splitters,
sorted externally inside each range, and compared in full with their
neighbours.  Everything runs in built-in DataFrame functions.

A text copied very often would fill one range, so its rows are dealt over
slices first; the one leading row of each slice is then compared again, in
full, and the slices of equal texts are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorqa.llm.common import ascii_lower, packed, unpacked

#: A text is sliced when it holds more than this share of all rows, so at most as many texts are.
MAX_SHARE = 1 / 2048
MIN_SLICE_ROWS = 256
#: Characters of the text that lead the sort key; the splitters stay small however long texts are.
HEAD_CHARS = 32

ADDED = ("keep_id", "group_size", "kept", "text_sha256")


def mark_exact_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", keep: str = "smallest",
                      max_share: float = MAX_SHARE, min_slice_rows: int = MIN_SLICE_ROWS) -> DataFrame:
    """All rows of ``docs`` with their group of equal texts.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Adds ``keep_id`` (the ``smallest`` or ``largest`` identifier of the
    group), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.
    Exactly one row per group is kept, also when identifiers repeat or are null
    (a null identifier is kept only if the group has no other).  Columns that
    already have one of the added names are replaced.
    """
    return unpacked(_groups(docs, text_col, id_col, keep, max_share, min_slice_rows), *ADDED)


def drop_exact_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """One row per group of equal texts, with the columns of ``docs``."""
    return unpacked(_groups(docs, text_col, id_col, keep, MAX_SHARE, MIN_SLICE_ROWS).where("kept"))


def _groups(docs: DataFrame, text_col: str, id_col: str, keep: str, max_share: float, min_slice_rows: int) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    doc_id, text = F.col("doc")[id_col], ascii_lower(F.col("doc")[text_col])
    keyed = packed(docs).withColumn("digest", F.xxhash64(text)).withColumn("head", F.substring(text, 1, HEAD_CHARS))
    slice_rows = max(int(docs.count() * max_share), min_slice_rows)
    often = (keyed.groupBy("digest").agg(F.count("*").alias("copies")).where(F.col("copies") > slice_rows)
             .select("digest", F.ceil(F.col("copies") / slice_rows).alias("slices")).checkpoint())
    # At most 1 / max_share texts hold more than that share of the rows, whatever the input's size.
    keyed = keyed.join(F.broadcast(often), "digest", "left").withColumn(
        "slice", F.coalesce(F.pmod(F.xxhash64(doc_id), F.col("slices")), F.lit(0)))

    found = _compared(keyed, doc_id, text, keep)
    if often.isEmpty():
        return found
    leading = _compared(keyed.where("slices is not null"), doc_id, text, keep).where("kept")
    order = F.col("keep_id").asc_nulls_last() if keep == "smallest" else F.col("keep_id").desc_nulls_last()
    equal = Window.partitionBy("digest", "body")
    merged = leading.select(
        "digest", "slice", "text_sha256",
        (F.min if keep == "smallest" else F.max)("keep_id").over(equal).alias("all_keep_id"),
        F.sum("group_size").over(equal).alias("all_size"),
        (F.row_number().over(equal.orderBy(order, "slice")) == 1).alias("leads"))
    # One row per slice: about twice 1 / max_share rows at most.
    found = found.join(F.broadcast(merged), ["digest", "slice", "text_sha256"], "left")
    sliced = F.col("leads").isNotNull()
    return found.select(
        "doc", "text_sha256",
        F.when(sliced, F.col("all_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("leads", F.lit(True))).alias("kept"))


def _compared(keyed: DataFrame, doc_id, text, keep: str) -> DataFrame:
    """Sorts by content and groups neighbours whose whole texts are equal, slice by slice."""
    key = ["head", "digest", "slice"]
    ranges = keyed.repartitionByRange(*key).withColumn("body", text).withColumn("id", doc_id)
    order = F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()
    equal = Window.partitionBy(*key, "body").orderBy(order)
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ranges.select(
        "doc", "digest", "slice", "body",
        F.first("id").over(whole).alias("keep_id"),
        F.count("*").over(whole).alias("group_size"),
        (F.row_number().over(equal) == 1).alias("kept"),
    ).withColumn("text_sha256", F.sha2(F.col("body"), 256))
