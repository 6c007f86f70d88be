"""Scoring documents by the difference of two language models' losses.

A target model and a background model are built alike: the same bigram order,
smoothing and vocabulary, and counts brought to the same total.  A document is
the closer to the target the more its loss per word under the target model lies
below its loss under the background model.

Every word and word pair has its own exact count.  The counts grow with the
corpus, so no process holds them all.  Texts are read in chunks.  Each chunk
lists its distinct words once; they are dealt over buckets that number and
count them, the commonest with the lowest numbers.  Word pairs then travel as
sorted pairs of numbers and are counted the same way.  However common a word or
pair is, it comes up once per chunk.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorqa.llm.common import materialised, packed, portions, unpacked

#: Share of the bigram estimate against the unigram estimate.
BIGRAM_WEIGHT = 0.6
#: Words and pairs are dealt over a bucket per so many characters of text, and over this many at least.
BUCKET_CHARS = 1 << 24
LEAST_BUCKETS = 32
ADDED = ("n_words", "target_loss", "background_loss", "loss_difference")

#: A chunk's row in bucket -1 holds its texts as word codes; its other rows hold the words of one bucket each.
_CHUNKS = "chunk long, bucket int, words binary, n binary, keys array<string>, lengths binary, codes binary, models binary"
_WORDS = "chunk long, bucket int, numbers binary, n binary, words long, size long, size_target long"
_PAIRS = "chunk long, bucket int, pairs binary, n binary"
_SCORES = "key string, n_words long, target_loss double, background_loss double, loss_difference double"


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers by byte place, so that the many zero bytes take no room."""
    return zlib.compress(np.ascontiguousarray(numbers.astype("<i8").ravel().view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _joined(blocks: Sequence[bytes]) -> np.ndarray:
    """Blocks of two rows of numbers each, side by side."""
    return np.concatenate([np.zeros((2, 0), np.int64), *(_unpack(b).reshape(2, -1) for b in blocks)], axis=1)


def _parts(bucket: np.ndarray) -> list[tuple[int, slice]]:
    """Each bucket with its stretch of the sorted ``bucket``."""
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    return [(int(bucket[a]), slice(a, b)) for a, b in zip(starts, [*starts[1:], len(bucket)])]


def _places(order: np.ndarray) -> np.ndarray:
    places = np.empty_like(order)
    places[order] = np.arange(len(order))
    return places


def _counts(codes: np.ndarray, models: np.ndarray, size: int) -> np.ndarray:
    """How often each code comes up in the background model (bit 0) and the target model (bit 1)."""
    return np.stack([np.bincount(codes, models >> m & 1, size) for m in (0, 1)]).astype(np.int64)


def _chunk(rows: pd.DataFrame, chunk: int, buckets: int) -> pd.DataFrame:
    """The texts as codes of their words, which are listed by bucket; an empty word starts each text."""
    texts = [["", *words_of(t)] for t in rows["text"]]
    lengths = np.array([len(t) for t in texts])
    codes, words = pd.factorize(np.array(list(chain.from_iterable(texts)), object))
    bucket = (pd.util.hash_array(words, categorize=False) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    codes, words = _places(order)[codes], words[order]
    models = rows["models"].to_numpy(np.int64)
    n = _counts(codes, np.repeat(models, lengths), len(words))
    listed = [(chunk, b, zlib.compress("\n".join(words[p]).encode(), 1), _pack(n[:, p]), *[None] * 4) for b, p in _parts(bucket[order])]
    own = (chunk, -1, None, None, rows["key"].tolist(), _pack(lengths), _pack(codes), _pack(models))
    return pd.DataFrame([own, *listed], columns=[c.split()[0] for c in _CHUNKS.split(", ")])


def _totals(codes: np.ndarray, blocks: pd.Series) -> tuple[np.ndarray, list[slice]]:
    """Counts of each code summed over all chunks, and the stretch of ``codes`` that belongs to each chunk."""
    own = [_unpack(b).reshape(2, -1) for b in blocks]
    ends = np.cumsum([o.shape[1] for o in own])
    n = np.stack([np.bincount(codes, o) for o in np.concatenate(own, axis=1)]).astype(np.int64)
    return n, [slice(e - o.shape[1], e) for e, o in zip(ends, own)]


def _count_words(rows: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Numbers and totals of one bucket's words, for each chunk in its own order; the first row has the bucket's sums too."""
    listed = chain.from_iterable(zlib.decompress(w).decode().split("\n") for w in rows["words"])
    codes, known = pd.factorize(np.array(list(listed), object))
    n, parts = _totals(codes, rows["n"])
    numbers = _places(np.argsort(-n[0], kind="stable")) * buckets + rows["bucket"].iloc[0]
    word = (known != "") & (n[0] > 0)
    out = pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "numbers": [_pack(numbers[codes[p]]) for p in parts],
                        "n": [_pack(n[:, codes[p]]) for p in parts]})
    for name, value in (("words", word.sum()), ("size", n[0][word].sum()), ("size_target", n[1][word].sum())):
        out[name] = [int(value), *[0] * (len(out) - 1)]
    return out


def _pairs(codes: np.ndarray, lengths: np.ndarray, numbers: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and second words of a chunk's distinct pairs by bucket and number, their buckets, and the pair that each word ends."""
    ends = np.delete(np.arange(len(codes)), np.cumsum(lengths) - lengths)
    pair_of, pairs = pd.factorize(codes[ends - 1] * len(numbers) + codes[ends])
    first, second = np.divmod(pairs, len(numbers))
    a, b = numbers[first], numbers[second]
    mixed = (a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (b.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    bucket = ((mixed >> np.uint64(29)) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((b, a, bucket))
    return first[order], second[order], bucket[order], _places(order)[pair_of]


def _list_pairs(texts: pd.DataFrame, words: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """A chunk's distinct word pairs as sorted numbers, a row for each bucket."""
    lengths, codes, models = (_unpack(texts[c].iloc[0]) for c in ("lengths", "codes", "models"))
    numbers = np.concatenate([_unpack(b) for b in words.sort_values("bucket")["numbers"]])
    first, second, bucket, pair_of = _pairs(codes, lengths, numbers, buckets)
    n = _counts(pair_of, np.repeat(models, lengths - 1), len(first))
    listed = [(texts["chunk"].iloc[0], b, _pack(np.stack([np.diff(numbers[first[p]], prepend=0), numbers[second[p]]])), _pack(n[:, p])) for b, p in _parts(bucket)]
    return pd.DataFrame(listed, columns=["chunk", "bucket", "pairs", "n"])


def _count_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Totals of one bucket's word pairs, for each chunk in its own order."""
    pairs = [_unpack(p).reshape(2, -1) for p in rows["pairs"]]
    first = pd.factorize(np.concatenate([p[0].cumsum() for p in pairs]))[0]
    second, known = pd.factorize(np.concatenate([p[1] for p in pairs]))
    codes = pd.factorize(first * len(known) + second)[0]
    n, parts = _totals(codes, rows["n"])
    return pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "n": [_pack(n[:, codes[p]]) for p in parts]})


def _key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def score_documents(docs: DataFrame, target_col: str, text_col: str = "text", counted_col: str | None = None) -> DataFrame:
    """All rows of ``docs`` with their losses per word, in nats.

    The target model counts the rows where ``target_col`` is true, the background
    model all rows.  Rows where ``counted_col`` is not true are scored but not
    counted.  Adds ``n_words``, ``target_loss``, ``background_loss`` and
    ``loss_difference`` (target minus background: the lower, the closer to the
    target).  A text without words has losses of 0; a null target counts as false.
    """
    docs = packed(docs)
    text = F.col("doc")[text_col]
    buckets = max(LEAST_BUCKETS, (docs.agg(F.sum(F.char_length(text))).first()[0] or 0) // BUCKET_CHARS)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in portions(batch["text"]):
                yield _chunk(batch.loc[texts.index], chunk, buckets)
                chunk += 1

    flag = lambda c: F.coalesce(F.col("doc")[c], F.lit(False))
    models = F.when(flag(counted_col) if counted_col else F.lit(True), F.when(flag(target_col), 3).otherwise(1)).otherwise(0)
    chunks = materialised(docs.select(_key(text).alias("key"), text.alias("text"), models.alias("models")).mapInPandas(read, _CHUNKS), "lm-chunks")
    words = materialised(chunks.where("bucket >= 0").select("chunk", "bucket", "words", "n")
                         .groupBy("bucket").applyInPandas(lambda rows: _count_words(rows, buckets), _WORDS), "lm-words")
    vocabulary, *sizes = (v or 0 for v in words.agg(F.sum("words"), F.sum("size"), F.sum("size_target")).first())
    scales = (sizes[1] / sizes[0] if sizes[0] else 1.0, 1.0)

    def score(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        lengths, codes = (_unpack(texts[c].iloc[0]) for c in ("lengths", "codes"))
        found = found.sort_values("bucket")
        alone, paired = found[found["numbers"].notna()], found[found["numbers"].isna()]
        first, second, _, pair_of = _pairs(codes, lengths, np.concatenate([_unpack(b) for b in alone["numbers"]]), buckets)
        owner, losses = np.repeat(np.arange(len(lengths)), lengths - 1), []
        for n, n_pair, scale in zip(_joined(alone["n"]), _joined(paired["n"]), scales):
            p = (BIGRAM_WEIGHT * n_pair * scale / np.maximum(n[first] * scale, 1e-9)
                 + (1 - BIGRAM_WEIGHT) * (n[second] * scale + 1) / (sizes[1] + vocabulary + 1))
            losses.append(np.bincount(owner, -np.log(p)[pair_of], len(lengths)) / np.maximum(lengths - 1, 1))
        return pd.DataFrame({"key": texts["keys"].iloc[0], "n_words": lengths - 1, "target_loss": losses[1],
                             "background_loss": losses[0], "loss_difference": losses[1] - losses[0]})

    coded = chunks.where("bucket < 0")
    pairs = (coded.select("chunk", "lengths", "codes", "models").groupBy("chunk")
             .cogroup(words.select("chunk", "bucket", "numbers").groupBy("chunk"))
             .applyInPandas(lambda texts, own: _list_pairs(texts, own, buckets), _PAIRS)
             .groupBy("bucket").applyInPandas(_count_pairs, "chunk long, bucket int, n binary"))
    found = words.select("chunk", "bucket", "numbers", "n").unionByName(pairs, allowMissingColumns=True)
    # Equal texts have equal scores, so a text's hash finds them again without a copy of the documents.
    scores = coded.select("chunk", "keys", "lengths", "codes").groupBy("chunk").cogroup(found.groupBy("chunk")).applyInPandas(score, _SCORES)
    return unpacked(docs.withColumn("key", _key(text)).join(materialised(scores.dropDuplicates(["key"]), "lm-scores"), "key"), *ADDED)
