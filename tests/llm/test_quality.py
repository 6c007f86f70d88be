"""The rule ensemble: held-out accuracy on made-up junk, and the rules it reads from trees."""

from __future__ import annotations

from corpus import odd_docs, sentence
from pyspark.sql import functions as F

from sensorqa.llm.quality import Rule, score_quality, text_statistics, train_rules, tree_rules


def scored(df):
    return df.select("*", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()])


NAMES = "chars word_length repeated_words repeated_lines line_length symbols bars stops shouts capitals digits".split()


def test_held_out_junk_is_told_apart(spark):
    junk = [lambda i: "again " * (20 + i), lambda i: sentence(i, 20).replace(" ", " %%% "), lambda i: "One line.\n" * (5 + i % 9)]
    rows = [(i, sentence(i, 20 + i % 50) if i % 4 else junk[i // 4 % 3](i), int(i % 4 > 0)) for i in range(400)]
    docs = scored(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    rules = train_rules(docs.where("doc_id < 300"), NAMES, trees=5)
    assert 0 < len(rules.rules) < 60
    out = docs.where("doc_id >= 300").select("label", rules.score().alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in out) >= 0.95 * len(out)
    odd = scored(odd_docs(spark).select("text")).select(rules.score().alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_tables_with_odd_rows_and_clashing_names(spark):
    """Columns named like a statistic keep their values; every row is scored once, whether its text is null, empty or long."""
    docs = odd_docs(spark).withColumnsRenamed({"source": "chars", "size": "score"}).withColumn("digits", F.lit("own"))
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(3, None), (4, 1), (None, 1), (999, 0)], "doc_id long, label int")
    out = score_quality(docs, labels)
    assert out.columns == ["doc_id", "chars", "doc", "kept", "digits", "score"]
    kept = ["doc_id", "chars", "doc", "kept", "digits"]
    rows = out.collect()
    assert sorted(map(repr, (r[:5] for r in rows))) == sorted(map(repr, map(tuple, docs.select(*kept).collect())))
    assert all(0 <= r.score <= 1 for r in rows)
    assert score_quality(docs.limit(0), labels).collect() == []


def test_one_label_or_none(spark):
    docs = scored(spark.createDataFrame([("a", 1), ("b", None)], "text string, label int"))
    assert docs.select(train_rules(docs, NAMES).score().alias("s")).first().s == 0.75
    assert docs.select(train_rules(docs.limit(0), NAMES).score().alias("s")).first().s == 0.5


def test_paths_become_rules_with_the_tighter_bound():
    tree = "Tree 0\n  If (feature 0 <= 5.0)\n   If (feature 0 <= 2.0)\n    Predict: 0.0\n   Else (feature 0 > 2.0)\n    Predict: 1.0\n  Else (feature 0 > 5.0)\n   Predict: 1.0\n"
    terms = {r.terms for r in tree_rules(tree, ["a"])}
    assert terms == {(("a", False, 5.0),), (("a", False, 2.0),), (("a", False, 5.0), ("a", True, 2.0)), (("a", True, 5.0),)}
    assert Rule((("a", True, 5.0),)) in tree_rules(tree, ["a"])
