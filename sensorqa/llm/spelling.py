"""Groups spelling variants: rare words one edit away from a much more frequent word.

All pairs of words one edit apart come from a composition of finite-state
machines: the vocabulary's minimised acceptor, a transducer that makes one edit,
and the acceptor again (:mod:`sensorqa.llm.acceptor`).  Two words one edit apart
share their first or their last half.  All words with one such half enter the
composition in one initial state, so workers enumerate the pairs of different
initial states independently; a last half is read backwards.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorqa.llm.acceptor import Acceptor
from sensorqa.llm.common import materialised
from sensorqa.operators.joins import broadcast_if_small

#: Different words gathered before their counts are passed on.
WORDS_HELD = 200_000
#: About as many words meet in one group of initial states.
GROUP_WORDS = 8192
#: Bytes of a text that are split into words at once.
PORTION = 1 << 22
#: Words in UTF-8: letters a-z and U+00C0 to U+00FF.
_WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_BREAK = re.compile(rb"[\x00-\x60\x7b-\x7f]")


def letter_runs(text: str | None) -> Counter[bytes]:
    """Maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF with their counts, in UTF-8 with A-Z lower-cased."""
    data = (text or "").encode("utf-8", "surrogatepass").lower()
    if len(data) <= PORTION:
        return Counter(_WORD.findall(data))
    runs, start = Counter(), 0
    while start < len(data):
        stop = _BREAK.search(data, start + PORTION)
        end = stop.end() if stop else len(data)
        runs.update(_WORD.findall(data, start, end))
        start = end
    return runs


def summed_counts(counts: Iterator[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
    """Batches ``(word, n)`` of bounded size, with the counts of equal words added up."""
    total: defaultdict[bytes, int] = defaultdict(int)

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()).cast(pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    for word, n in counts:
        total[word] += n
        if len(total) >= WORDS_HELD:
            yield batch()
            total.clear()
    yield batch()


def word_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Partial counts ``(word, n)`` of the words of all texts; a null text has none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from summed_counts(pair for b in batches for text in b.column(0) for pair in letter_runs(text.as_py()).items())

    return docs.select(F.col(f"`{text_column}`")).mapInArrow(count, "word string, n long")


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Words of the given initial states that have near words: how many, and the most frequent."""
    words, short, backward = rows["word"].tolist(), rows["short"].to_numpy(), rows["backward"].to_numpy()
    half = short // 2
    heads = [w[:h] for w, h in zip(words, half)]
    entries = [(s, b, w[len(w) - s + h:], w[:len(w) - s + h][::-1]) if b else (s, b, head, w[h:])
               for w, s, b, h, head in zip(words, short, backward, half, heads)]
    order = sorted(range(len(words)), key=entries.__getitem__)
    lists, _ = pd.factorize(pd.Series([entries[i][:3] for i in order]))
    u, v = Acceptor(lists, [entries[i][3] for i in order]).one_edit_pairs()
    order = np.array(order)
    u, v = order[u], order[v]

    length, head = rows["word"].str.len().to_numpy(), pd.factorize(pd.Series(heads))[0]
    once = np.minimum(length[u], length[v]) == short[u]  # the pair belongs to its shorter length
    once &= ~backward[u] | (head[u] != head[v])  # and to the first half when both are shared
    u, v = np.r_[u[once], v[once]], np.r_[v[once], u[once]]

    n = rows["n"].to_numpy()
    by_rank = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])))
    rank = np.empty_like(by_rank)
    rank[by_rank] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, u, rank[v])
    some = np.flatnonzero(best < len(words))
    near = by_rank[best[some]]
    return pd.DataFrame({"word": rows["word"].to_numpy()[some], "n_near": np.bincount(u, minlength=len(words))[some],
                         "near": rows["word"].to_numpy()[near], "near_n": n[near]})


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """``(word, n, n_near, near, near_n)`` for each word of ``words(word, n)``.

    ``near`` is the most frequent word one edit away, the smallest in code-point
    order of several; null without any.
    """
    length = F.char_length("word")
    halves = words.withColumn("short", F.explode(F.array(length - 1, length))).where(F.col("short") >= shortest)
    halves = halves.withColumn("backward", F.explode(F.array(F.lit(False), F.lit(True))))
    half = F.floor(F.col("short") / 2).cast("int")
    shared = F.when(F.col("backward"), F.right("word", F.col("short") - half)).otherwise(F.left("word", half))
    groups = max(1, 4 * words.count() // GROUP_WORDS)
    found = halves.groupBy(F.pmod(F.xxhash64("short", "backward", shared), F.lit(groups)).alias("states")).applyInPandas(
        _near_words, "word string, n_near long, near string, near_n long")
    every = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))))
    merged = every.union(found.select("word", F.lit(None).cast("long").alias("n"), "n_near", "near", "near_n")).groupBy("word").agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.word").alias("near"), (-F.col("best.less")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of the chain of forms that starts at each word of ``forms(word, form)``.

    Each round doubles the part of a chain that is followed.  Chains are short,
    since every form is at least twice as frequent as its word.
    """
    found = forms.select("word", F.col("form").alias("root"))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialised(found.join(broadcast_if_small(further, 8 << 20), "root", "left"), "spelling-roots")
        found = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further is not null").isEmpty():
            return found


def group_spellings(counts: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """The usual form of each word, and the word at the end of its chain of forms.

    ``counts(word, n)`` may hold a word several times; its counts are added.
    Words of at least ``shortest`` code points that occur at least ``least``
    times take part.  A word's ``form`` is its most frequent near word (one
    code point inserted, deleted or replaced; the smallest of several), if that
    is at least ``ratio`` (2 or more) times as frequent; otherwise null.
    ``root`` is where the forms lead, the word itself without any.

    Null words do not take part.  An empty table gives an empty table.
    """
    words = counts.where(F.char_length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    near = near_words(materialised(words, "spelling-words"), shortest)
    form = F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near"))
    found = materialised(near.select("word", form.alias("form"), "n", "n_near", F.when(form.isNotNull(), F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
