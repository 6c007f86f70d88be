"""Join helpers that only broadcast what has been measured to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Marks ``df`` for broadcast when its rows, written as JSON, take at most ``most_bytes``.

    Meant for sides derived from small planning tables, which are cheap to
    measure and to compute again for the broadcast.  A larger side is returned
    unmarked and Spark plans a shuffle join with the same result, with adaptive
    execution splitting skewed partitions.
    """
    names = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"})
    size = df.agg(F.sum(F.octet_length(names))).first()[0] or 0
    return F.broadcast(df) if size <= most_bytes else df
