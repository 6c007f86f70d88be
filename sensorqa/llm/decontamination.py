"""Finding benchmark passages in documents by a prefix-filtered join.

Benchmark items are cut into windows of consecutive words.  The short shingles
of a window are ordered by how often the documents use them, and only the
rarest one, the necessary prefix for whole containment, is looked up.  Its
offset in the window fixes where the window must start; windows that would
leave the document are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorqa.llm.common import packed, unpacked

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
#: Benchmark text per block; larger benchmarks take several passes, each with an index of bounded size.
BLOCK_BYTES = 2 << 20

#: Lower-cases A-Z and turns every byte that belongs to no word into a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words are runs of ASCII letters, digits and all characters outside ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


@dataclass
class PassageIndex:
    """Windows of a block of items, found through their rarest shingle.

    ``windows`` holds word numbers, 0 past the end of a shorter window;
    ``owners[i]`` lists the items window i comes from.
    """

    vocabulary: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    owners: list[list[str]]
    #: By shingle length: sorted shingle codes, and the window and offset of each.
    entries: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window_words: int = WINDOW_WORDS) -> PassageIndex:
        vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
            for at in range(max(len(ids) - window_words, 0) + 1 if ids else 0):
                found = owners.setdefault(tuple(ids[at:at + window_words]), set())
                if item_id is not None:
                    found.add(item_id)
        windows = np.zeros((len(owners), window_words), np.int64)
        for row, window in zip(windows, owners):
            row[:len(window)] = window
        return cls(vocabulary, windows, np.count_nonzero(windows, axis=1), [sorted(o) for o in owners.values()])

    def shingles(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Shingle length, offset, and the windows that have a shingle there with its codes."""
        for size in range(1, SHINGLE_WORDS + 1):
            own = np.flatnonzero(np.minimum(self.lengths, SHINGLE_WORDS) == size)
            for offset in range(self.windows.shape[1] - size + 1):
                fits = own[self.lengths[own] >= offset + size]
                if len(fits):
                    yield size, offset, fits, _codes(self.windows[fits, offset:offset + size].T)

    def order_by_rarity(self, counts: dict[tuple[int, int], int]) -> None:
        """Keeps, of each window's shingles, the one with the lowest count."""
        best = np.full(len(self.windows), np.iinfo(np.int64).max)
        code, place = np.zeros(len(best), np.int64), np.zeros(len(best), np.int64)
        for size, offset, own, codes in self.shingles():
            seen = np.array([counts.get((size, c), 0) for c in codes.tolist()], np.int64)
            rarer = seen < best[own]
            own, codes, seen = own[rarer], codes[rarer], seen[rarer]
            best[own], code[own], place[own] = seen, codes, offset
        for size in range(1, SHINGLE_WORDS + 1):
            own = np.flatnonzero(np.minimum(self.lengths, SHINGLE_WORDS) == size)
            own = own[np.argsort(code[own], kind="stable")]
            if len(own):
                self.entries[size] = code[own], own, place[own]

    def number(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts in a row, 0 for other words, and where each text ends."""
        get = self.vocabulary.get
        ids = [np.array([get(w, 0) for w in words_of(t)], np.int64) for t in texts]
        return np.concatenate([*ids, np.zeros(0, np.int64)]), np.cumsum([len(i) for i in ids], dtype=np.int64)

    def find(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and window of every occurrence."""
        starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, (codes, windows, offsets) in self.entries.items():
            at, seen = _known_shingles(ids, size)
            low, high = np.searchsorted(codes, seen), np.searchsorted(codes, seen, "right")
            times = high - low
            entry = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at, window = np.repeat(at, times), windows[entry]
            start = at - offsets[entry]
            text = np.searchsorted(ends, at, "right")
            begin = np.where(text > 0, ends[text - 1], 0)
            fits = (start >= begin) & (start + self.lengths[window] <= ends[text])
            start, window = start[fits], window[fits]
            for k in range(self.windows.shape[1]):
                word = self.windows[window, k]
                same = (word == 0) | (ids[np.minimum(start + k, len(ids) - 1)] == word)
                start, window = start[same], window[same]
            starts.append(start)
            found.append(window)
        return np.concatenate(starts), np.concatenate(found)


def _codes(words: np.ndarray) -> np.ndarray:
    """One number per shingle; ``words`` has a row for each of its up to three places."""
    code = np.zeros(words.shape[1], np.int64)
    for row in words:
        code = (code << 21) | row
    return code


def _known_shingles(ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where ``size`` words of the benchmark's vocabulary follow each other, and their codes."""
    n = max(len(ids) - size + 1, 0)
    at = np.flatnonzero(np.logical_and.reduce([ids[k:k + n] > 0 for k in range(size)])) if n else np.zeros(0, np.int64)
    return at, _codes(np.stack([ids[at + k] for k in range(size)]))


def _shingle_counts(texts: DataFrame, index: PassageIndex) -> dict[tuple[int, int], int]:
    """How often all texts hold each shingle of the index; bounded by the size of the index."""
    wanted: dict[int, np.ndarray] = {}
    for size in range(1, SHINGLE_WORDS + 1):
        codes = [c for s, _, _, c in index.shingles() if s == size]
        if codes:
            wanted[size] = np.unique(np.concatenate(codes))
    shared = texts.sparkSession.sparkContext.broadcast((index, wanted))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, codes = shared.value
        totals = {size: np.zeros(len(c), np.int64) for size, c in codes.items()}
        for batch in batches:
            ids, _ = known.number(batch["text"])
            for size, c in codes.items():
                _, seen = _known_shingles(ids, size)
                place = np.minimum(np.searchsorted(c, seen), len(c) - 1)
                totals[size] += np.bincount(place[c[place] == seen], minlength=len(c))
        for size, total in totals.items():
            own = total > 0
            yield pd.DataFrame({"size": size, "code": codes[size][own], "n": total[own]})

    rows = texts.mapInPandas(count, "size int, code long, n long").groupBy("size", "code").agg(F.sum("n").alias("n"))
    return {(r["size"], r["code"]): r["n"] for r in rows.collect()}


_HITS = "n_words long, starts array<long>, ends array<long>, items array<string>"


def _scan(index: PassageIndex, spark):
    """Finds the passages of one block; spans of earlier blocks are merged in."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf(_HITS)
    def scan(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        known = shared.value
        ids, ends = known.number(texts)
        start, window = known.find(ids, ends)
        text = np.searchsorted(ends, start, "right")
        items = [set(i) if i is not None else set() for i in earlier["items"]]
        for t, w in np.unique(np.stack([text, window]), axis=1).T.tolist():
            items[t].update(known.owners[w])
        steps = np.zeros(len(ids) + 1, np.int64)
        np.add.at(steps, start, 1)
        np.add.at(steps, start + known.lengths[window], -1)
        begins = np.concatenate(([0], ends[:-1]))
        hit = np.cumsum(steps[:-1]) > 0
        for t, (a, b) in enumerate(zip(earlier["starts"], earlier["ends"])):
            for x, y in zip(a if a is not None else (), b if b is not None else ()):
                hit[begins[t] + x:begins[t] + y] = True
        first = np.zeros(len(ids) + 1, bool)
        first[begins[begins < len(ids)]] = True
        before = np.concatenate(([False], hit[:-1]))
        opens = np.flatnonzero(hit & (~before | first[:-1]))
        closes = np.flatnonzero(hit & (np.concatenate((~hit[1:], [True])) | first[1:])) + 1
        own = np.searchsorted(opens, np.concatenate((begins, [len(ids)])))
        return pd.DataFrame({
            "n_words": ends - begins,
            "starts": [opens[own[t]:own[t + 1]] - begins[t] for t in range(len(texts))],
            "ends": [closes[own[t]:own[t + 1]] - begins[t] for t in range(len(texts))],
            "items": [sorted(i) for i in items]})

    return scan


ADDED = ("n_words", "n_hit", "n_items", "item_ids", "contaminated")


def _marked(docs: DataFrame, benchmark: DataFrame, text_col: str, item_id_col: str, item_text_col: str,
            window_words: int, block_bytes: int) -> DataFrame:
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    texts = docs.select(F.col(text_col).alias("text"))
    rows = packed(docs).withColumn("hits", F.lit(None).cast(f"struct<{_HITS.replace(' ', ':').replace(',:', ',')}>"))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        index = PassageIndex.of([tuple(r) for r in own.collect()], window_words)
        index.order_by_rarity(_shingle_counts(texts, index))
        rows = rows.withColumn("hits", _scan(index, spark)(F.col("doc")[text_col], "hits"))
    total = lambda c: F.aggregate(c, F.lit(0).cast("long"), lambda a, x: a + x)
    hit = total("hits.ends") - total("hits.starts")
    return rows.select("doc", F.col("hits.n_words").alias("n_words"), hit.alias("n_hit"),
                       F.size("hits.items").cast("long").alias("n_items"), F.col("hits.items").alias("item_ids"),
                       (hit > 0).alias("contaminated"))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows of ``docs`` with the benchmark passages they hold.

    A window is ``window_words`` consecutive words of an item; an item with
    fewer words, but not none, is one window.  Adds ``n_words``, ``n_hit`` (words
    inside any occurrence of a window), ``n_items`` and ``item_ids`` (items with
    occurring windows, sorted as strings) and ``contaminated``.  Null texts have
    no words; items with a null identifier count for hits only.
    """
    return unpacked(_marked(docs, benchmark, text_col, item_id_col, item_text_col, window_words, block_bytes), *ADDED)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with the columns of ``docs``."""
    return unpacked(_marked(docs, benchmark, text_col, "item_id", "text", WINDOW_WORDS, BLOCK_BYTES).where("not contaminated"))
