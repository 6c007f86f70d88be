"""Runs of equal consecutive values per key, balanced even when one key is huge.

A *run* is a maximal stretch of consecutive rows of one key, in time order,
that carry the same non-NULL value; a NULL value never continues a run.  This
is the gaps-and-islands pattern: a start marker from ``lag`` and a running sum
of the markers as the run id.

The textbook form windows over ``partitionBy(key)``, which puts every row of a
key into one task.  A key can hold a large share of all rows, so every key is
cut on a fixed time grid instead.  The plan holds no data, only the number of
parts: read again after the table grew, it gives the new rows too.

1. Rows are sorted once per segment.  Local start markers, run ids and run
   lengths all come from running counts in that order: a run's length is the
   count where the next run opens less the count where it opened itself.
2. Each segment gives one summary row (first and last value, start count,
   length of the first and last run).  Windows over the summaries of a key give
   each segment its id offset and add up the runs that cross segment edges.
3. The summaries are joined back on the segment, by which the rows are already
   dealt, so the rows themselves are shuffled once.

Timestamps that tie always fall into one segment, so the RANGE semantics of
the running sum (tied rows share the id of the last of them) stay exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorqa.functions.timecols import epoch_micros
from sensorqa.operators.parts import parts_for

#: Width of the time grid: few summaries for a quiet key, small parts of a busy one.
GRID_SECONDS = 6 * 3600

#: Key and grid cell of a row, never null, so that plain joins match segments of missing keys and times too.
SEGMENT = ["_seq_key", "_seq_seg"]
_NO_TIME = -(1 << 60)
_RN = "_seq_rn"
_START = "_seq_start"
_LRID = "_seq_lrid"
_LLEN = "_seq_llen"
# Measured rows, all rows and last measured time up to a row; where a run opens, those before it.
_UPTO = ("_seq_upto_n", "_seq_upto_rows", "_seq_upto_time")
_BEFORE = ("_seq_before_n", "_seq_before_rows", "_seq_before_time")


@dataclass(frozen=True)
class RunSpec:
    """Which rows form a sequence and which value forms runs.

    ``ties='range'``: rows sharing a time share one run id, that of the last of
    them (a RANGE frame).  ``ties='rows'``: strict order by time, then
    ``tiebreak`` (a ROWS frame).
    """

    value: str
    key: str = "probe_id"
    time: str = "timestamp_utc"
    tiebreak: str | None = "ingestion_id"
    ties: str = "range"
    start_col: str = "run_start"
    id_col: str = "run_id"
    length_col: str = "run_length"


@dataclass
class RunLabels:
    """Result of :func:`label_runs`.

    ``rows``: every input row plus the start marker, the run id and the run
    length (non-NULL values in the run; NULL when it has none).
    ``runs``: one row per run with ``key, id_col, length_col`` (non-NULL
    count), ``row_count`` (all rows), ``first_value`` (first non-NULL value in order) and ``first_time``
    and ``last_time`` (smallest and largest time among non-NULL rows).
    """

    rows: DataFrame
    runs: DataFrame


def assign_segments(df: DataFrame, time: str, grid_seconds: float | None = None, key: str = "probe_id",
                    parts: int | None = None) -> DataFrame:
    """Adds the segment columns and deals the rows by them: the key and the cell of the time grid a row falls into.

    Rows that come with segments keep them, so that steps on the same key and
    time share one shuffle.  The number of parts follows the number of rows, so
    that the memory of a task does not grow with the table.  Rows that are costly
    to count bring it as ``parts``.
    """
    if SEGMENT[1] in df.columns:
        return df
    width = int((grid_seconds or GRID_SECONDS) * 1_000_000)
    cell = F.coalesce(F.floor(epoch_micros(df, time) / F.lit(width)).cast("long"), F.lit(_NO_TIME))
    return df.withColumns({
        SEGMENT[0]: F.coalesce(F.col(key), F.lit(0).cast(df.schema[key].dataType)),
        SEGMENT[1]: cell * 2 + F.col(key).isNull().cast("long"),
    }).repartition(parts or parts_for(df), *SEGMENT)


def _order(spec: RunSpec) -> list[Column]:
    cols = [F.col(spec.time).asc()]
    if spec.tiebreak:
        cols.append(F.col(spec.tiebreak).asc())
    return cols


def _next_value(column: str, spec: RunSpec) -> Column:
    """The column's next non-NULL value after this row within the segment."""
    order = ", ".join(f"`{c}`" for c in (spec.time, spec.tiebreak) if c)
    return F.expr(f"lead(`{column}`) IGNORE NULLS OVER (PARTITION BY {", ".join(SEGMENT)} ORDER BY {order})")


def _local_runs(df: DataFrame, spec: RunSpec) -> DataFrame:
    """Start markers, run ids and running counts within each segment."""
    w_rows = Window.partitionBy(*SEGMENT).orderBy(*_order(spec))
    if spec.ties == "range":
        w_cum = Window.partitionBy(*SEGMENT).orderBy(F.col(spec.time).asc())
    elif spec.ties == "rows":
        w_cum = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        raise ValueError(f"ties must be 'range' or 'rows', not {spec.ties!r}")
    v = F.col(spec.value)
    marked = df.withColumns({
        _RN: F.row_number().over(w_rows),
        _START: F.when(v.isNotNull() & (v == F.lag(v).over(w_rows)), F.lit(0)).otherwise(F.lit(1)),
    })
    counted = marked.withColumns({
        _LRID: F.sum(_START).over(w_cum).cast("long"),
        _UPTO[0]: F.count(v).over(w_cum),
        _UPTO[1]: F.count(F.lit(1)).over(w_cum),
        _UPTO[2]: F.max(F.when(v.isNotNull(), F.col(spec.time))).over(w_cum),
    })
    opens = F.col(_LRID) != F.coalesce(F.lag(_LRID).over(w_rows), F.lit(0))
    return counted.withColumns({
        _BEFORE[0]: F.when(opens, F.coalesce(F.lag(_UPTO[0]).over(w_rows), F.lit(0))),
        _BEFORE[1]: F.when(opens, F.coalesce(F.lag(_UPTO[1]).over(w_rows), F.lit(0))),
        _BEFORE[2]: F.when(opens, F.lag(_UPTO[2]).over(w_rows)),
    })


def _segment_summary(local: DataFrame, spec: RunSpec, columns: list[str] | None = None) -> DataFrame:
    """One row per segment with the corrections for its rows.

    With ``columns`` it reads these too, so that Spark can take its rows from
    the shuffle that also brings the rows to be labelled.

    ``_cont``: its first row continues the previous segment's last value.
    ``_shift``: what to add to its local run ids.  ``_joins``: its first run
    began in an earlier segment.  ``_first_total`` and ``_last_total``: measured
    rows of its first (if it joins) and last run over all segments;
    ``_last_rows`` and ``_last_time``: all rows and last measured time of the latter.
    """
    v, later = F.col(spec.value), F.col(_RN) > 1
    last_value = F.max_by(F.struct(*columns), _RN)[spec.value] if columns else F.max_by(v, _RN)
    ends = local.groupBy(*SEGMENT).agg(
        F.first(spec.key).alias(spec.key), F.sum(_START).alias("_n_starts"), F.min(_LRID).alias("_first_lrid"), F.max(_LRID).alias("_last_lrid"),
        F.min_by(v, _RN).alias("_first_value"), last_value.alias("_last_value"),
        # The second run opens where the first one ends.
        *[F.min(F.when(later, F.col(c))).alias(f"_first_{i}") for i, c in enumerate(_BEFORE)],
        (F.count(v) - F.max(_BEFORE[0])).alias("_last_0"), (F.count(F.lit(1)) - F.max(_BEFORE[1])).alias("_last_1"),
        F.max(F.when(v.isNotNull(), F.col(spec.time))).alias("_last_2"),
    )

    by_time = Window.partitionBy(spec.key).orderBy(F.col(SEGMENT[1]).asc())
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_cont", F.coalesce(F.col("_first_value") == F.lag("_last_value").over(by_time), F.lit(False)))
    offset = F.coalesce(F.sum(F.col("_n_starts") - F.col("_cont").cast("long")).over(before), F.lit(0))
    ends = ends.withColumn("_shift", (offset - F.col("_cont").cast("long")).cast("long"))
    ends = ends.withColumn("_run", F.col("_last_lrid") + F.col("_shift"))
    ends = ends.withColumn("_joins", F.coalesce(F.col("_first_lrid") + F.col("_shift") == F.lag("_run").over(by_time), F.lit(False)))

    # A run's total: the last runs of all segments with its id, and the first run of the segment it ends in.
    ends_here = F.col("_joins") & (F.col("_first_lrid") < F.col("_last_lrid"))
    ends = ends.withColumns({f"_tail_{i}": F.lead(F.when(ends_here, F.col(f"_first_{i}"))).over(by_time) for i in range(3)})
    of_run = Window.partitionBy(spec.key, "_run")
    total = lambda i: F.sum(F.col(f"_last_{i}") + F.coalesce(F.col(f"_tail_{i}"), F.lit(0))).over(of_run)
    ends = ends.withColumns({"_last_total": total(0), "_last_rows": total(1), "_last_time": F.max(F.greatest("_last_2", "_tail_2")).over(of_run)})
    return ends.select(*SEGMENT, "_cont", "_shift", "_joins", "_first_lrid", "_last_lrid", "_last_total", "_last_rows", "_last_time",
                       F.lag("_last_total").over(by_time).alias("_first_total"))


def label_runs(df: DataFrame, spec: RunSpec, grid_seconds: float | None = None, whole_rows: bool = False) -> RunLabels:
    """Labels runs of ``spec.value`` per ``spec.key``; see the module docstring.

    Set ``whole_rows`` when all columns of ``df`` are used afterwards.  Otherwise
    Spark shuffles the few columns that form runs once more for the summaries.
    """
    local = _local_runs(assign_segments(df, spec.time, grid_seconds, spec.key), spec)
    summary = _segment_summary(local, spec)
    row_summary = _segment_summary(local, spec, df.columns) if whole_rows else summary
    run_id = (F.col(_LRID) + F.col("_shift")).cast("long").alias(spec.id_col)
    in_first, in_last = F.col("_joins") & (F.col(_LRID) == F.col("_first_lrid")), F.col(_LRID) == F.col("_last_lrid")

    opened = F.max(_BEFORE[0]).over(Window.partitionBy(*SEGMENT).orderBy(*_order(spec)).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    length = F.when(in_last, F.col("_last_total")).when(in_first, F.col("_first_total")).otherwise(F.col(_LLEN))
    rows = local.withColumn(_LLEN, _next_value(_BEFORE[0], spec) - opened).join(row_summary, SEGMENT).select(
        *df.columns,
        F.when((F.col(_RN) == 1) & F.col("_cont"), F.lit(0)).otherwise(F.col(_START)).cast("int").alias(spec.start_col),
        run_id,
        F.when(length > 0, length).cast("long").alias(spec.length_col),
    )

    # A run is told by the row that opens it; measured rows of a run begin at its first time.
    ahead = local.withColumns({
        **{f"_next_{i}": _next_value(c, spec) for i, c in enumerate(_BEFORE)},
        "_value": F.coalesce(F.col(spec.value), _next_value(spec.value, spec)),
    })
    opening = ahead.where(F.col(_BEFORE[0]).isNotNull()).join(summary, SEGMENT).where(~in_first)
    n = F.when(in_last, F.col("_last_total")).otherwise(F.col("_next_0") - F.col(_BEFORE[0]))
    measured = lambda c: F.when(n > 0, c)
    runs = opening.select(
        F.col(spec.key),
        run_id,
        n.cast("long").alias(spec.length_col),
        F.when(in_last, F.col("_last_rows")).otherwise(F.col("_next_1") - F.col(_BEFORE[1])).cast("long").alias("row_count"),
        measured(F.col("_value")).alias("first_value"),
        measured(F.col(spec.time)).alias("first_time"),
        measured(F.when(in_last, F.col("_last_time")).otherwise(F.col("_next_2"))).alias("last_time"),
    )
    return RunLabels(rows=rows, runs=runs)


def with_previous(df: DataFrame, columns: list[str], key: str = "probe_id", time: str = "timestamp_utc",
                  tiebreak: str | None = "ingestion_id", prefix: str = "prev_",
                  grid_seconds: float | None = None) -> DataFrame:
    """Adds ``prefix + c``: the value of ``c`` on the key's previous row in time, then tiebreak, order.

    A ``lag`` that splits busy keys on the time grid of :func:`label_runs`; the
    first row of a segment takes the previous segment's last row, found from
    one summary row per segment.
    """
    spec = RunSpec(value=columns[0], key=key, time=time, tiebreak=tiebreak)
    w = Window.partitionBy(*SEGMENT).orderBy(*_order(spec))
    local = assign_segments(df, time, grid_seconds, key).withColumn(_RN, F.row_number().over(w))
    local = local.withColumns({prefix + c: F.lag(c).over(w) for c in columns})
    last = local.groupBy(*SEGMENT).agg(F.first(key).alias("_ck"), F.max_by(F.struct(*columns), F.col(_RN)).alias("_last"))
    w_seg = Window.partitionBy("_ck").orderBy(F.col(SEGMENT[1]).asc())
    carried = last.select(*SEGMENT, F.lag("_last").over(w_seg).alias("_carry"))
    joined = local.join(carried, SEGMENT, "left")
    return joined.select(*df.columns, *[
        F.when(F.col(_RN) == 1, F.col(f"_carry.{c}")).otherwise(F.col(prefix + c)).alias(prefix + c) for c in columns])
