"""Language-model scores: a hand-computed corpus, and telling two styles apart."""

from __future__ import annotations

from collections import Counter
from math import log

import pytest
from corpus import SCHEMA, empty_docs, odd_rows, sentence
from pyspark.sql import functions as F

from sensorqa.llm.lm_scoring import BIGRAM_WEIGHT, score_documents


def test_losses_of_a_small_corpus(spark):
    docs = spark.createDataFrame([("a b a b", True, True), ("a c", False, True), ("a b", True, False)], "text string, good boolean, counted boolean")
    row = score_documents(docs, "good", counted_col="counted").where("text = 'a b'").first()
    assert row.n_words == 2
    # Target: 4 words, 2 each of a and b; one text starts with a; a is followed by b both times.  3 words are known, and one entry is for all others.
    alone = 3 / (4 + 3 + 1)
    start = BIGRAM_WEIGHT * 1 + (1 - BIGRAM_WEIGHT) * alone
    assert row.target_loss == pytest.approx(-log(start))
    assert row.background_loss > row.target_loss


def test_every_word_and_pair_has_its_own_count(spark):
    """More distinct words than any fixed vocabulary would hold, against plain counting over several chunks."""
    rows = [(" ".join(f"w{(i * 7919 + k * k) % 60_000}" for k in range(3000)), i % 3 == 0) for i in range(40)]
    words, pairs, sizes = [Counter(), Counter()], [Counter(), Counter()], [0, 0]
    for text, good in rows:
        own = ["", *text.split()]
        for m in (0, 1) if good else (0,):
            words[m].update(own)
            pairs[m].update(zip(own, own[1:]))
            sizes[m] += len(own) - 1
    assert len(words[0]) > 1 << 15

    def loss(text, m):
        scale, own = (1.0 if m else sizes[1] / sizes[0]), ["", *text.split()]
        return -sum(log(BIGRAM_WEIGHT * pairs[m][a, b] / max(words[m][a], 1e-9) + (1 - BIGRAM_WEIGHT) * (words[m][b] * scale + 1) / (sizes[1] + len(words[0])))
                    for a, b in zip(own, own[1:])) / (len(own) - 1)

    out = score_documents(spark.createDataFrame(rows, "text string, good boolean").repartition(3), "good").collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.background_loss, r.target_loss) == (pytest.approx(loss(r.text, 0)), pytest.approx(loss(r.text, 1)))


def test_documents_like_the_target_score_lower(spark):
    rows = odd_rows() + [(1000 + i, sentence(i, 50) if i % 2 else "plain words of another kind of text " * 6, None, None, None, None) for i in range(80)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    out = score_documents(docs.withColumn("good", F.expr("doc_id >= 1000 and doc_id < 1040 and doc_id % 2 = 0")), "good").collect()
    assert len(out) == len(rows)
    held = [r for r in out if (r.doc_id or 0) >= 1040]
    assert max(r.loss_difference for r in held if r.doc_id % 2 == 0) < min(r.loss_difference for r in held if r.doc_id % 2)
    assert all(r.loss_difference == 0 and r.n_words == 0 for r in out if not (r.text or "").strip())


def test_empty_tables(spark):
    assert score_documents(empty_docs(spark).withColumn("good", F.lit(True)), "good").count() == 0
    uncounted = spark.createDataFrame([("a b", True, False)], "text string, good boolean, counted boolean")
    assert score_documents(uncounted, "good", counted_col="counted").first().loss_difference == pytest.approx(0)
