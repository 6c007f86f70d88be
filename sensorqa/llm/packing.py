"""Packs tokenized documents into sequences of one length with very little padding.

Harmonic packing puts lengths between ``capacity / (k + 1)`` and ``capacity / k``
into class ``k``, whose sequences hold ``k`` pieces each.  Documents may be cut,
so every piece gets the largest length its class allows, ``capacity // k``, and
``k`` pieces fill a sequence but for fewer than ``sqrt(capacity)`` tokens.

A piece's place follows from its number within its class alone.  Workers number
their own pieces; one row per worker and class shifts those numbers to the whole
table.  No piece is shuffled.  What a class has left over after its last full
sequence is bounded by the capacity, not by the data; these rests share the last
few sequences.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorqa.llm.common import materialised
from sensorqa.llm.tokens import word_ids
from sensorqa.operators.joins import broadcast_if_small

CAPACITY = 4096


def next_cut(tokens: int, capacity: int = CAPACITY) -> int:
    """Length of the next piece of a document with ``tokens`` left: the largest ``capacity // k`` that fits."""
    if tokens >= capacity:
        return capacity
    k = capacity // tokens
    return tokens if capacity // k == tokens else capacity // (k + 1)


def plan_sequences(pieces: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: runs ``(length, first number, pieces, first sequence, offset)``.

    ``pieces`` counts the pieces of each length.  Full sequences hold one
    length; then the rests of all classes fill sequences, longest first.
    """
    runs, rests, sequence = [], {}, 0
    for length in sorted(pieces, reverse=True):
        fit = capacity // length
        full = pieces[length] // fit
        if full:
            runs.append((length, 0, full * fit, sequence, 0))
            sequence += full
        if pieces[length] % fit:
            rests[length] = (full * fit, pieces[length] % fit)
    while rests:
        offset = 0
        for length, (first, left) in list(rests.items()):
            taken = min(left, (capacity - offset) // length)
            if taken:
                runs.append((length, first, taken, sequence, offset))
                offset += taken * length
                rests[length] = (first + taken, left - taken)
        rests = {length: rest for length, rest in rests.items() if rest[1]}
        sequence += 1
    return runs


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, id_column: str = "doc_id",
                  text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Pieces of each document with their number (``nth``) among the worker's pieces of that length."""
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker, numbers, words = TaskContext.get().partitionId(), Counter(), word_ids(tokenizer)
        for batch in batches:
            rows, columns = [], [[] for _ in range(7 + keep_ids)]
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(words.of_text(text.as_py() or "") + end)
                start, total = 0, len(ids) // 4
                while start < total:
                    length = next_cut(total - start, capacity)
                    piece = ids[4 * start:4 * (start + length)]
                    rows.append(row)
                    values = (start, length, zlib.crc32(piece), total, worker, numbers[length], *([bytes(piece)] if keep_ids else []))
                    for column, value in zip(columns, values):
                        column.append(value)
                    numbers[length] += 1
                    start += length
            ends = [pa.array(c, pa.int64()) for c in columns[:6]] + ([pa.array(columns[6], pa.binary())] if keep_ids else [])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *ends], names)

    kind = docs.schema[id_column].dataType.simpleString()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "worker", "nth"] + ["ids"] * keep_ids
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, worker long, nth long" + ", ids binary" * keep_ids
    return docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, id_column: str = "doc_id",
                   text_column: str = "text", keep_ids: bool = False) -> DataFrame:
    """Every document's pieces with the sequence each goes to and its offset there.

    ``tokenizer`` is the definition (the JSON text) of a tokenizer that drops
    white space; ``end_id`` ends each document.  One row per piece: the
    identifier, ``start`` and ``length`` in the document's tokens, ``ids_crc32``
    of the ids as little-endian unsigned 32-bit numbers, ``doc_tokens``,
    ``sequence_id`` and ``offset``; with ``keep_ids`` also those ``ids``.

    Empty and null texts hold the end token only.  Repeated rows and identifiers
    are packed like any other.  Other columns are not used, whatever their
    names.  An empty table gives an empty table.
    """
    pieces = materialised(cut_documents(docs, tokenizer, end_id, capacity, id_column, text_column, keep_ids), "packing-pieces")
    own = pieces.groupBy("length", "worker").agg(F.count(F.lit(1)).alias("own"))
    # At most two square roots of the capacity many lengths occur.
    totals = {r["length"]: r["n"] for r in own.groupBy("length").agg(F.sum("own").alias("n")).collect()}
    before = F.sum("own").over(Window.partitionBy("length").orderBy("worker")) - F.col("own")
    numbered = pieces.join(broadcast_if_small(own.select("length", "worker", before.alias("before")), 8 << 20), ["length", "worker"])
    numbered = numbered.withColumn("number", F.col("nth") + F.col("before"))

    runs = docs.sparkSession.createDataFrame(
        plan_sequences(totals, capacity), "run_length long, first long, pieces long, sequence long, place long")
    here = (F.col("length") == F.col("run_length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("first") + F.col("pieces"))
    nth, fit = F.col("number") - F.col("first"), F.floor(F.lit(capacity) / F.col("length"))
    return numbered.join(F.broadcast(runs), here).select(
        F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.floor(nth / fit)).cast("long").alias("sequence_id"),
        (F.col("place") + nth % fit * F.col("length")).cast("long").alias("offset"), *["ids"] * keep_ids)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces with their ``ids``: ``sequence_id``, ``length`` and ``ids`` without padding."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
