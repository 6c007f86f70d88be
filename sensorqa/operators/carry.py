"""Values carried along each key's rows in order, balanced even when one key is huge.

This serves as-of lookups (the last value known at a time), interpolation
between the values before and after, and running maxima.  Merge the rows that
ask and the rows that know into one table, and carry.

A window over a whole key would put all its rows into one task, so keys are cut
into cells of a fixed width.  Rows look back within their own cell; what the
cells before hold comes from one summary row per cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: Width of a cell of time in microseconds: few rows of a quiet key, a small part of a busy one.
CELL_MICROS = 6 * 3_600_000_000

#: Key and cell of a row in one column that is never null itself.
CELL = "_carry_cell"
_AT = "_carry_at"


def in_cells(df: DataFrame, at: Column, width: int = CELL_MICROS, key: str = "probe_id") -> DataFrame:
    """Adds the cell of each row; steps on the same ``at`` that share it shuffle the rows only once."""
    return df.withColumn(CELL, F.struct(F.col(key).alias("key"), F.floor(at.cast("long") / F.lit(width)).alias("cell")))


def carried(df: DataFrame, values: dict[str, Column], at: Column, width: int = CELL_MICROS, key: str = "probe_id",
            backward: bool = False, earlier_only: bool = False, opposite: dict[str, Column] | None = None) -> DataFrame:
    """Adds, under each name in ``values``, the largest value among the key's rows up to this one's ``at``.

    ``at`` is a whole number.  Rows with equal ``at`` see each other, unless
    ``earlier_only``.  ``backward`` gives the smallest value from this row's
    ``at`` on.  Values are usually structs that begin with ``at``, so that the
    largest is the latest.  Null values are passed over; without any value the
    result is null.  Values in ``opposite`` are looked for the other way in the
    same pass.  Rows that come with cells keep them.
    """
    looked = [(name, value, backward) for name, value in values.items()] + [(name, value, not backward) for name, value in (opposite or {}).items()]
    rows = (df if CELL in df.columns else in_cells(df, at, width, key)).withColumns(
        {_AT: at.cast("long"), **{f"_carry_{i}": value for i, (_, value, _) in enumerate(looked)}})
    ordered = lambda c, back: F.col(c).desc() if back else F.col(c).asc()
    ways = {i: (F.min, F.least) if back else (F.max, F.greatest) for i, (_, _, back) in enumerate(looked)}

    def within(back: bool) -> WindowSpec:
        return Window.partitionBy(CELL).orderBy(ordered(_AT, back)).rangeBetween(Window.unboundedPreceding, -1 if earlier_only else Window.currentRow)

    def before(back: bool) -> WindowSpec:
        return Window.partitionBy(f"{CELL}.key").orderBy(ordered(f"{CELL}.cell", back)).rowsBetween(Window.unboundedPreceding, -1)

    cells = rows.groupBy(CELL).agg(*[best(f"_carry_{i}").alias(f"_carry_{i}") for i, (best, _) in ways.items()])
    cells = cells.select(CELL, *[ways[i][0](f"_carry_{i}").over(before(back)).alias(f"_carry_{i}_before") for i, (_, _, back) in enumerate(looked)])
    found = rows.withColumns({f"_carry_{i}_here": ways[i][0](f"_carry_{i}").over(within(back)) for i, (_, _, back) in enumerate(looked)}).join(cells, CELL, "left")
    names = [name for name, _, _ in looked]
    return found.select(*[c for c in df.columns if c not in names],
                        *[ways[i][1](f"_carry_{i}_here", f"_carry_{i}_before").alias(name) for i, name in enumerate(names)])
