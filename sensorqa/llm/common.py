"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorqa.workspace import scratch_path

#: A joined side with at most this many narrow rows is broadcast.
BROADCAST_ROWS = 1_000_000
#: Characters that Python code works on at once.
PORTION_CHARS = 1 << 22
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z only; null becomes the empty text.

    ``lower`` would also change letters outside ASCII, so it serves only texts
    that have none, where it is several times faster.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def packed(df: DataFrame) -> DataFrame:
    """All columns in one struct ``doc``, so that working columns can never clash with them."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("doc"))


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The columns of ``doc`` again, then ``added``, which replace columns of the same name."""
    names = {a.lower() for a in added}
    kept = [f.name for f in df.schema["doc"].dataType.fields if f.name.lower() not in names]
    return df.select(*[F.col("doc")[c].alias(c) for c in kept], *added)


def materialised(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once under the checkpoint folder and reads it back.

    Later steps then start from files every executor can read, so a lost
    executor costs only its own tasks.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marks a table of a few numbers per row for broadcast when its counted size allows it.

    The large side of a join is then not shuffled; beyond the limit Spark
    plans a shuffle join with the same result.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def portions(texts: pd.Series) -> Iterator[pd.Series]:
    """The texts in consecutive parts of bounded size; a single longer text is a part of its own."""
    part = texts.str.len().fillna(0).astype("int64").cumsum() // PORTION_CHARS
    for _, own in texts.groupby(part.to_numpy(), sort=False):
        yield own
