"""Mixing document sources to target weights.

Each source gets a target number of words.  Whole repeats of the source come
first.  The rest of the target is fitted as a subset sum over document lengths:
every length gives its share of documents, a bounded knapsack closes the gap
that remains, and the documents of a length are picked by a seeded hash.  Only
counts by length are ever gathered, never the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorqa.llm.common import materialised, packed, unpacked
from sensorqa.operators.joins import broadcast_if_small
from sensorqa.operators.ordinals import assign_ids

WORD = r"[^\x20\x09-\x0D]+"
#: Largest gap the knapsack closes exactly; the longest documents fill a larger one down to it.
KNAPSACK_WORDS = 1 << 16
#: Documents of one source and length are ranked within this many slices, so none gathers in one task.
SLICE_BITS = 12
#: Bits of a document's draw that only tell apart rows with equal identifier and text.
ROW_BITS = 20
ADDED = ("size", "source_size", "target", "copies")


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, knapsack_words: int = KNAPSACK_WORDS) -> np.ndarray:
    """How many documents of each size to take so that their words come near ``budget``.

    ``budget`` is at most the words of all documents.  The last
    ``knapsack_words`` are met exactly where the documents left allow it, and
    else missed by at most half of the shortest document left.
    """
    total = int((sizes * counts).sum())
    taken = counts * 0 if not total else np.array([int(c) * budget // total for c in counts], np.int64)
    gap = budget - int((sizes * taken).sum())
    order = np.argsort(-sizes)
    for i in order:
        if gap <= knapsack_words or not sizes[i]:
            break
        more = min(int(counts[i] - taken[i]), gap // int(sizes[i]))
        taken[i] += more
        gap -= more * int(sizes[i])
    wanted, gap = gap, min(gap, knapsack_words)
    reached = np.zeros(gap + 1, bool)
    reached[0] = True
    step = np.full(gap + 1, -1)
    pieces: list[tuple[int, int]] = []
    for i in order:
        left, part = int(counts[i] - taken[i]), 1
        while left > 0 and 0 < int(sizes[i]) * part <= gap and not reached[gap]:
            part = min(part, left)
            weight = int(sizes[i]) * part
            if weight > gap:
                break
            fresh = np.flatnonzero(reached[:gap + 1 - weight] & ~reached[weight:]) + weight
            reached[fresh], step[fresh] = True, len(pieces)
            pieces.append((int(i), part))
            left, part = left - part, part * 2
    at = int(np.flatnonzero(reached)[-1])
    missed = wanted - at
    while at:
        i, part = pieces[step[at]]
        taken[i] += part
        at -= part * int(sizes[i])
    above = [i for i in order if taken[i] < counts[i] and 0 <= sizes[i] - missed < missed]
    if above:
        taken[above[-1]] += 1
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    """The picks of one source from its counts by length."""
    sizes, counts = rows["size"].to_numpy(np.int64), rows["docs"].to_numpy(np.int64)
    words, target = int((sizes * counts).sum()), float(rows["target"].iloc[0])
    repeats = int(target // words) if words else 0
    picks = fit_budget(sizes, counts, max(round(target) - repeats * words, 0)) if words else counts * 0
    return rows[["source_no", "source_size", "target", "size", "docs"]].assign(repeats=repeats, picks=picks)


def _targets(sources: DataFrame, weights: Sequence[float], share: float, limit: float) -> Column:
    """Each source's target: its weight times a common level, at most ``limit`` times its words.

    The level rises while sources reach their limit, until what they leave over
    is dealt out; only two sums come to the driver each time.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") % len(weights)).cast("int") + 1)
    most = F.col("source_size") * float(limit)
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        above = (most <= weight * level) if full >= 0 else F.lit(False)
        spent, free, now_full = sources.agg(F.sum(F.when(above, most).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(weight)),
                                            F.count_if(above)).first()
        if not free or now_full == full:
            return F.least(most, weight * level) if free else most
        level, full = (budget - spent) / free, now_full


def _draw(ident: Column, text: Column, seed: int) -> Column:
    """A number that orders the documents of one length; the last bits part rows that are alike in identifier and text."""
    own = F.xxhash64(ident, text, F.lit(seed)).bitwiseAND(F.lit(-1 << ROW_BITS))
    return own.bitwiseOR(F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << ROW_BITS) - 1)))


def _mixed(docs: DataFrame, source_col: str, id_col: str, text_col: str, weights: Sequence[float], share: float,
           limit: float, seed: int) -> DataFrame:
    if share > limit:
        raise ValueError("share cannot exceed limit: no source may be repeated more often than that")
    doc = F.col("doc")
    rows = packed(docs).select(
        "doc", doc[source_col].isNull().alias("no_source"), F.coalesce(doc[source_col].cast("string"), F.lit("")).alias("source"),
        F.regexp_count(F.coalesce(doc[text_col], F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        _draw(doc[id_col], doc[text_col], seed).alias("draw"))
    small = materialised(rows.drop("doc"), "mixing-sizes")
    source = ["no_source", "source"]
    numbered = assign_ids(small.groupBy(*source).agg(F.sum("size").alias("source_size")), source, 0, "source_no")
    sources = materialised(numbered, "mixing-sources")
    sources = sources.withColumn("target", _targets(sources, weights, share, limit))

    lengths = small.groupBy(*source, "size").agg(F.count("*").alias("docs")).join(sources, source).drop(*source)
    fitted = materialised(
        lengths.groupBy("source_no").applyInPandas(
            _fit_source, "source_no long, source_size long, target double, size long, docs long, repeats int, picks long")
        .join(sources.select(*source, "source_no"), "source_no"), "mixing-fits")

    # The documents of one length up to the draw that completes its picks are taken.
    key = [*source, "size"]
    part = F.shiftright("draw", 64 - SLICE_BITS)
    wanted = fitted.where("picks > 0 and picks < docs").select(*key, "picks")
    slices = small.groupBy(*key, part.alias("part")).agg(F.count("*").alias("n")).join(wanted, key)
    before = F.sum("n").over(Window.partitionBy(*key).orderBy("part")) - F.col("n")
    last = slices.withColumn("rest", F.col("picks") - before).where("rest > 0 and rest <= n").select(*key, "part", "rest")
    rank = F.row_number().over(Window.partitionBy(*key, "part").orderBy("draw"))
    cuts = small.withColumn("part", part).join(last, [*key, "part"]).withColumn("rank", rank).where("rank = rest")
    plan = fitted.join(cuts.select(*key, F.col("draw").alias("cut")), key, "left")
    picked = (F.col("picks") == F.col("docs")) | F.coalesce(F.col("draw") <= F.col("cut"), F.lit(False))
    # One row per source and length: the documents themselves need no shuffle while this is small.
    return rows.join(broadcast_if_small(materialised(plan, "mixing-plan")), key).select(
        "doc", "size", "source_size", "target", (F.col("repeats") + picked.cast("int")).alias("copies"))


def mark_mix(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id", text_col: str = "text",
             weights: Sequence[float] = (3, 1, 2), share: float = 1.5, limit: float = 2.0, seed: int = 17) -> DataFrame:
    """All rows of ``docs`` with how often the mix takes each.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times all words; a source stops at ``limit`` times its own words
    and the others take the excess.  Adds ``size`` (words ending at ASCII white
    space, null texts have none), ``source_size``, ``target`` (words of the
    row's source in the mix) and ``copies``.  The same seed gives the same mix.
    Repeated identifiers are drawn one by one like any others, and so are equal
    rows, by their place in the input; where that changes between reads, as after
    a shuffle, their number is met nearly.
    """
    return unpacked(_mixed(docs, source_col, id_col, text_col, weights, share, limit, seed), *ADDED)


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in the mix, each once, with its ``copies``; rows it leaves out are dropped."""
    return mark_mix(docs, **options).where("copies > 0").drop("size", "source_size", "target")
