"""How many parts a large table is dealt into, so that the memory of one task does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task sorts or joins at a time.
PART_ROWS = 500_000


def parts_for(*frames: DataFrame) -> int:
    """As many parts as hold about ``PART_ROWS`` rows of all frames each, and no fewer than the session's shuffles have.

    The frames are counted, so they should be tables or steps that are cheap to count.
    """
    least = int(frames[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-sum(f.count() for f in frames) // PART_ROWS))
