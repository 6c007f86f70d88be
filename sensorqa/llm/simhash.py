"""Near-duplicates by SimHash fingerprints.

Each text gets a 64-bit fingerprint of its word shingles.  Fingerprints within
a few differing bits are linked, and linked texts form one group.  Candidates
come from the generalised pigeonhole search of :mod:`sensorqa.llm.pigeonhole`;
every link is verified on the whole fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorqa.llm.common import materialised, packed, unpacked
from sensorqa.llm.components import connected_components
from sensorqa.llm.pigeonhole import Partition, plan_partitions
from sensorqa.operators.joins import broadcast_if_small

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints the search plan is costed on.
SAMPLE_ROWS = 2048
#: A bucket with more rows is compared in tiles of about this size, each by a task of its own.
BUCKET_ROWS = 50_000
SHINGLES_AT_ONCE = 1 << 17
#: Buckets up to this size are compared pair by pair in one numpy pass over many buckets.
SMALL_BUCKET = 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit i is set when it is set in over half of the shingle hashes.

    A-Z is lower-cased and words end at ASCII white space.  A text with fewer
    words than a shingle counts as one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle_words + 1, 1)
    ends = ends[min(shingle_words, len(words)) - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        spans = zip(starts[at:min(at + SHINGLES_AT_ONCE, n)].tolist(), ends[at:at + SHINGLES_AT_ONCE].tolist())
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    @F.pandas_udf("long")
    def compute(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return compute


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _bucket_links(prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, int]]:
    """The linked groups of one bucket, each with its first member, found by a search that removes what it reaches."""
    left, out = prints, []
    while len(left) > 1:
        first, left = left[0], left[1:]
        frontier, members = [first], []
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= distance
            if near.any():
                members.append(left[near])
                frontier.extend(left[near])
                left = left[~near]
        if members:
            out.append((np.concatenate(members), first))
    return out


def _links(distance: int):
    """Links inside buckets; rows arrive sorted by bucket, and only the open bucket is held."""

    def small(keys: np.ndarray, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for step in range(1, SMALL_BUCKET):
            same = keys[step:] == keys[:-step]
            if not same.any():
                return
            near = same & (np.bitwise_count(prints[step:] ^ prints[:-step]) <= distance)
            yield prints[step:][near], prints[:-step][near]

    def closed(keys: np.ndarray, prints: np.ndarray) -> Iterator[pd.DataFrame]:
        if not len(keys):
            return
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        sizes = np.diff(edges)
        large = np.repeat(sizes > SMALL_BUCKET, sizes)
        found = list(small(keys[~large], prints[~large]))
        for i in np.flatnonzero(sizes > SMALL_BUCKET):
            for members, first in _bucket_links(np.unique(prints[edges[i]:edges[i + 1]]), distance):
                found.append((members, np.full(len(members), first, np.uint64)))
        if found:
            yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]).view(np.int64),
                                "b": np.concatenate([b for _, b in found]).view(np.int64)})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_rows: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not len(batch):
                continue
            keys, prints = batch["bucket"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            cut = int(np.searchsorted(keys, keys[-1]))
            if not open_rows or open_rows[0][0][0] != keys[-1]:
                open_rows.append((keys[:cut], prints[:cut]))
                yield from closed(*map(np.concatenate, zip(*open_rows)))
                open_rows = []
            open_rows.append((keys[cut:], prints[cut:]))
        if open_rows:
            yield from closed(*map(np.concatenate, zip(*open_rows)))

    return search


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all values of ``prints(print)`` within ``distance`` bits.

    ``print`` must be unique.  Not every close pair is listed, but each close
    pair is connected through listed links, and every listed link is within the
    distance or joins two values that such links connect.
    """
    sample = [r[0] for r in prints.orderBy(F.xxhash64("print")).limit(SAMPLE_ROWS).collect()]
    rows = prints.count()
    plan = plan_partitions(np.array(sample, dtype=np.int64).view(np.uint64), rows, distance)
    probes = prints.select("print", F.explode(F.array(*[_probe(i, p) for i, p in enumerate(plan)])).alias("p"))
    probes = probes.select("print", F.explode("p.flips").alias("flip"), "p.number", "p.mask").select(
        "print", F.xxhash64("number", F.col("print").bitwiseAND(F.col("mask")).bitwiseXOR(F.col("flip"))).alias("bucket"))

    large = materialised(probes.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > bucket_rows)
                         .select("bucket", F.ceil(F.col("n") / bucket_rows).cast("int").alias("slots")), "simhash-large-buckets")
    slot = F.pmod(F.xxhash64("print", F.lit(1)), F.col("slots"))
    tiled = probes.join(broadcast_if_small(large), "bucket", "left").withColumn("slot", slot).select(
        "print", F.explode(F.when(F.col("slots").isNull(), F.array("bucket")).otherwise(F.transform(
            F.sequence(F.lit(0), F.col("slots") - 1),
            lambda other: F.xxhash64("bucket", F.least(other, "slot"), F.greatest(other, "slot"))))).alias("bucket"))
    return (tiled.repartition("bucket").sortWithinPartitions("bucket")
            .select("bucket", "print").mapInPandas(_links(distance), "a long, b long"))


def _probe(number: int, part: Partition):
    flips = F.array(*[F.lit(_signed(f)).cast("long") for f in part.flips()])
    return F.struct(F.lit(number).alias("number"), F.lit(_signed(part.mask)).cast("long").alias("mask"), flips.alias("flips"))


def with_fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the SimHash of each text as a signed 64-bit ``fingerprint``."""
    return docs.withColumn("fingerprint", _fingerprints(shingle_words)(F.col(text_col)))


def group_fingerprints(docs: DataFrame, id_col: str = "doc_id", distance: int = MAX_DISTANCE) -> DataFrame:
    """All rows of ``docs``, which has a ``fingerprint``, with their group of linked fingerprints.

    Adds ``component_id``, the smallest identifier of the group, and ``kept``,
    true for exactly one row per group: the one with that identifier, or any
    one of them when it repeats.  Null identifiers come last.
    """
    rows = materialised(
        packed(docs).select("doc", F.col("doc")[id_col].alias("id"), F.col("doc")["fingerprint"].alias("print"),
                            F.monotonically_increasing_id().alias("row")), "simhash-rows")
    prints = materialised(
        rows.groupBy("print").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")),
        "simhash-prints")
    linked = connected_components(near_links(prints.select("print"), distance))
    member = prints.join(linked.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    leader = member.groupBy("component").agg(F.min("first").alias("leader"))
    groups = member.join(leader, "component").select("print", "leader")
    return unpacked(
        rows.join(groups, "print").select("doc", F.col("leader.id").alias("component_id"),
                                          (F.col("row") == F.col("leader.row")).alias("kept")),
        "component_id", "kept")


def drop_near_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                     shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of near-duplicates, with the columns of ``docs``."""
    rows = packed(docs).select("doc", F.col("doc")[id_col].alias("id"), F.col("doc")[text_col].alias("text"))
    rows = with_fingerprints(rows, "text", shingle_words).drop("text")
    return unpacked(group_fingerprints(rows, "id", distance).where("kept"))
