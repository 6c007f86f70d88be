"""Reading uploaded CSV files by position, one row per text line.

Files are read as text so that every line keeps its exact position: a CSV
reader drops blank lines and gives no line numbers.  A line's number is its
position within its file block (``monotonically_increasing_id`` captured at
the scan, minus the block's first id) plus the lines of the file's earlier
blocks, so large files split across tasks are numbered exactly.  Fields are
then cut by the CSV parser (``from_csv``) under double-quote rules, into five
text columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorqa.schema import READING_COLUMNS

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
# A field that begins with a quote: up to its closing quote and on to the next comma, or to the end of the line.
QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+(?:"[^,]*|$)'


def qualified_root(spark: SparkSession, root: str) -> str:
    """The folder as Hadoop names its files, e.g. ``file:/data/landing``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString().rstrip("/")


def _relative_name(path_col, root: str):
    decoded = F.url_decode(F.regexp_replace(path_col, r"\+", "%2B"))
    return F.when(decoded.startswith(root + "/"), F.substring(decoded, len(root) + 2, 1 << 30)).otherwise(decoded)


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Turns scanned text lines into ``file_name, line_no, line``.

    ``raw`` must carry ``_path``, ``_blk`` and ``_pos`` taken at the scan.
    """
    blocks = raw.groupBy("_path", "_blk").agg(F.min("_pos").alias("_p0"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_before", F.coalesce(before, F.lit(0)))
    lines = raw.join(blocks, ["_path", "_blk"])
    return lines.select(
        _relative_name(F.col("_path"), root).alias("file_name"),
        (F.col("_before") + (F.col("_pos") - F.col("_p0")) + F.lit(1)).cast("long").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root``: ``file_name`` (relative to root), ``line_no``, ``line``."""
    raw = spark.read.option("recursiveFileLookup", "true").text(root).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_blk"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value"),
    )
    return number_lines(raw, qualified_root(spark, root))


def unread_names(spark: SparkSession, root: str) -> list[str]:
    """Files and folders under ``root``, by relative name, that Spark's readers pass over as hidden.

    Each folder level is matched by pattern on the storage side, so only the
    hidden names themselves are fetched.
    """
    jvm = spark.sparkContext._jvm
    base = qualified_root(spark, root)
    fs = jvm.org.apache.hadoop.fs.Path(base).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names, level = [], base
    while len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{level}/*")) or []):
        hidden = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{level}/[_.]*")) or []
        names += [status.getPath().toString()[len(base) + 1:] for status in hidden]
        level += "/*"
    return sorted(n for n in names if not n.endswith("_SUCCESS"))


def field_count(line) -> object:
    """Number of comma-separated fields on a line; commas in a field that begins with a quote do not part it."""
    return F.size(F.split(F.regexp_replace(line, QUOTED_FIELD, "$1"), ",", -1)).cast("int")


def split_fields(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Data lines (all but line 1 of each file) cut into text fields by position.

    ``columns`` names the fields in order (the five reading columns by
    default).

    An empty field or ``""`` is NULL, fields a short line lacks are NULL,
    white space is kept as written.  ``field_count`` tells short and long
    lines apart from well-formed ones.
    """
    names = columns or READING_COLUMNS
    schema = ", ".join(f"{c} STRING" for c in names)
    parsed = F.from_csv(F.col("line"), schema, CSV_OPTIONS)
    data = lines.where(F.col("line_no") > 1)
    return data.select(
        "file_name",
        "line_no",
        *[F.nullif(parsed[c], F.lit("")).alias(c) for c in names],
        field_count(F.col("line")).alias("field_count"),
    )


def read_fields(spark: SparkSession, root: str) -> DataFrame:
    """All data lines of the uploaded files as five text fields."""
    return split_fields(read_lines(spark, root))
