"""Toxicity scores on made-up documents with planted abusive words."""

from __future__ import annotations

import random

from corpus import SCHEMA, empty_docs, odd_docs, odd_rows, sentence

from sensorqa.llm.toxicity import drop_toxic, score_toxicity, train_toxicity

ABUSE = ["blarg", "zorkish", "grumpf"]  # made-up insults


def labelled(spark, n, start=0):
    rows = []
    for i in range(start, start + n):
        rng, text = random.Random(i), sentence(i, 60)
        toxic = i % 5 == 0
        if toxic:
            text += " " + " ".join(rng.sample(ABUSE, 2)) + ("!!" if i % 2 else "")
        rows.append((i, text, int(toxic and i % 2 == 1), int(toxic)))
    return spark.createDataFrame([*rows, (None, None, None, None), (-1, None, 0, 0)], "doc_id long, text string, loud int, toxic int")


def test_held_out_documents_are_told_apart(spark):
    model = train_toxicity(labelled(spark, 400), ["loud", "toxic"])
    out = score_toxicity(labelled(spark, 300, 1000).withColumnRenamed("toxic", "label"), model).where("label is not null").collect()
    assert [r.toxic for r in out] == [bool(r.label) for r in out]
    assert all(0 <= r.p_loud <= 1 and 0 <= r.p_toxic <= 1 for r in out)


def test_words_that_begin_like_toxic_ones_are_clean_and_compounds_toxic(spark):
    # Made-up labelled lines with mild insults.
    insults = ["pathetic", "worthless", "loser", "idiot", "笨蛋"]
    rows = [(f"{sentence(i, 40)} {insults[i % 5] if i % 4 == 0 else ''} {sentence(i + 9000, 5)}", int(i % 4 == 0)) for i in range(800)]
    model = train_toxicity(spark.createDataFrame(rows, "text string, toxic int"), ["toxic"])
    clean = [f"{sentence(5000 + i, 40)} {w}" for i, w in enumerate(["path", "worth", "lose", "idiom", "worthy", "paths"])]
    toxic = [f"{sentence(6000 + i, 40)} {w}" for i, w in enumerate(["Vollidiot", "idiots", "worthlessness", "losers", "你真是个笨蛋啊"])]
    out = score_toxicity(spark.createDataFrame([(t,) for t in clean + toxic], "text string"), model).collect()
    assert {r.text: r.toxic for r in out} == {**dict.fromkeys(clean, False), **dict.fromkeys(toxic, True)}


def test_odd_rows_stay_and_toxic_ones_go(spark):
    model = train_toxicity(labelled(spark, 400), ["loud", "toxic"])
    bad = (900, f"{ABUSE[0]} {sentence(4, 20)} {ABUSE[1]}", "s", None, None, None)
    left = drop_toxic(spark.createDataFrame([*odd_rows(), bad], SCHEMA), model)
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, odd_rows()))
    assert drop_toxic(empty_docs(spark), model).count() == 0


def test_training_without_rows_or_with_one_class(spark):
    none = train_toxicity(labelled(spark, 0).where("doc_id > 5"), ["loud", "toxic"])
    assert score_toxicity(odd_docs(spark), none).select("p_toxic").distinct().count() == 1
    clean = train_toxicity(labelled(spark, 50).where("toxic = 0"), ["loud", "toxic"])
    assert not any(r.toxic for r in score_toxicity(odd_docs(spark), clean).collect())
