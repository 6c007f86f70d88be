"""Toxicity scores from a chain of linear classifiers.

The categories are predicted in order.  Each model sees the text's words,
their parts and the probabilities of the categories before it; in training
those come from models that did not see the row (out of fold), so later models
learn how far the earlier ones can be trusted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorqa.llm.common import packed, unpacked
from sensorqa.llm.linear import fit_logistic, predict_logistic

#: Letters of the word parts that stand for inflected and compound forms.
PART_LETTERS = 4
#: The same from Thai on, where most scripts put no spaces between words.
UNSPACED_FROM, UNSPACED_LETTERS = "\u0e00", 2
TERMS = 256
FOLDS = 3
#: Labelled rows the models are fitted on; terms are chosen from all labelled rows.
TRAINING_ROWS = 12_000
THRESHOLD = 0.5
SEED = 11
#: L2 penalty of every model.
RIDGE = 0.1
_WORDS = re.compile(r"[^\W\d_]+")


def terms_of(text: str | None) -> set[str]:
    """Whole words, between spaces, and every part of a word; only parts where no spaces show the words.

    A toxic word's weight is shared by all its parts, so a compound with it has
    most of the weight, and a clean word that only begins like it has little.
    """
    words = set(_WORDS.findall((text or "").lower()))
    found = {f" {w} " for w in words if w[0] < UNSPACED_FROM}
    for w in words:
        n = PART_LETTERS if w[0] < UNSPACED_FROM else UNSPACED_LETTERS
        found.update([w[i:i + n] for i in range(len(w) - n + 1)])
    return found


@dataclass
class ToxicityModel:
    categories: list[str]
    terms: dict[str, int]
    weights: list[np.ndarray]

    def features(self, texts: Sequence[str | None]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.terms)), np.float32)
        for row, text in zip(x, texts):
            row[[self.terms[s] for s in terms_of(text) & self.terms.keys()]] = 1
        return x

    def predict(self, x: np.ndarray) -> np.ndarray:
        """A column of probabilities per category."""
        for weights in self.weights:
            x = np.column_stack([x, predict_logistic(x, weights)])
        return x[:, len(self.terms):]


def fit_chain(x: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> list[np.ndarray]:
    """One model per column of ``labels``, each given the out-of-fold predictions of those before."""
    fold, models = np.arange(len(x)) % folds, []
    for y in labels.T:
        models.append(fit_logistic(x, y, RIDGE))
        held = np.zeros(len(x))
        for k in range(folds):
            held[fold == k] = predict_logistic(x[fold == k], fit_logistic(x[fold != k], y[fold != k], RIDGE))
        x = np.column_stack([x, held])
    return models


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen, toxic = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"]):
            terms = terms_of(text)
            seen.update(terms)
            if label:
                toxic.update(terms)
        yield pd.DataFrame({"term": pd.Series(list(seen), dtype=object), "docs": list(seen.values()), "toxic": [toxic[s] for s in seen]})


def train_toxicity(labelled: DataFrame, categories: Sequence[str], text_col: str = "text", terms: int = TERMS,
                   training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fits the chain on rows with a 0/1 column per category, the overall verdict last.

    Rows without a label in any category are left out.  Terms are ranked by how
    much better they tell the last category apart than chance, counted over all
    labelled rows.  The models are fitted on a seeded sample of about
    ``training_rows`` rows.  Without labelled rows every probability is one half.
    """
    rows = labelled.select(F.col(text_col).alias("text"), *[F.col(c).cast("int").alias(f"y{i}") for i, c in enumerate(categories)]).na.drop(
        subset=[f"y{i}" for i in range(len(categories))])
    last = f"y{len(categories) - 1}"
    size, share = rows.agg(F.count("*"), F.avg(last)).first()
    counts = (rows.select("text", F.col(last).alias("label")).mapInPandas(_count_terms, "term string, docs long, toxic long")
              .groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")))
    expected = F.col("docs") * float(share or 0.0)
    gain = F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1.0)
    chosen = [r["term"] for r in counts.where("docs >= 3").orderBy(gain.desc(), "term").limit(terms).collect()]
    model = ToxicityModel(list(categories), {s: i for i, s in enumerate(chosen)}, [])

    width = len(chosen)

    @F.pandas_udf("array<int>")
    def active(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(model.terms[s] for s in terms_of(t) & model.terms.keys()) for t in texts])

    picked = rows if size <= training_rows else rows.sample(training_rows / size, SEED)
    found = picked.select(active("text").alias("on"), *[f"y{i}" for i in range(len(categories))]).collect()
    x = np.zeros((len(found), width), np.float32)
    for row, r in zip(x, found):
        row[r["on"]] = 1
    model.weights = fit_chain(x, np.array([list(r)[1:] for r in found], float).reshape(len(found), len(categories)))
    return model


def _scored(docs: DataFrame, model: ToxicityModel, text_col: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series(list(known.predict(known.features(texts))))

    return packed(docs).withColumn("scores", score(F.col("doc")[text_col]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """All rows of ``docs`` with ``p_<category>`` per category and ``toxic``, true from ``threshold`` on in the last one.

    Null and empty texts get the probabilities of a text without known terms.
    """
    names = [f"p_{c}" for c in model.categories]
    rows = _scored(docs, model, text_col)
    return unpacked(rows.select("doc", *[F.col("scores")[i].alias(n) for i, n in enumerate(names)]).withColumn(
        "toxic", F.col(names[-1]) >= threshold), *names, "toxic")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that are not toxic, with the columns of ``docs``."""
    return unpacked(_scored(docs, model, text_col).where(F.element_at("scores", -1) < threshold))
