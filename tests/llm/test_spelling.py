"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sensorqa.llm import spelling
from corpus import empty_docs, odd_docs, odd_rows


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts: dict[str, int], shortest: int = 5, least: int = 3) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= shortest and n >= least}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best is not None and words[best] >= 2 * words[w] else None

    def root(w: str) -> str:
        while form[w] is not None:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("group_words", [8192, 20])
def test_forms_equal_a_comparison_of_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    rng = random.Random(4)
    counts = Counter()
    for _ in range(900):
        counts["".join(rng.choice("abé") for _ in range(rng.randrange(3, 9)))] += rng.choice([1, 2, 3, 5, 9, 20, 50, 120, 400])
    counts["a" * 3000], counts["a" * 2999 + "b"] = 9, 3
    rows = [(w, n - n // 2) for w, n in counts.items()] + [(w, n // 2) for w, n in counts.items()] + [(None, 5)]
    got = spelling.group_spellings(spark.createDataFrame(rows, "word string, n long")).collect()
    assert len(got) == len({r.word for r in got})
    assert {tuple(r) for r in got} == expected(counts)


def test_words_are_runs_of_letters_with_only_ascii_lower_cased(spark, monkeypatch):
    assert spelling.letter_runs("ÄrGer, x2y ärgerĀÿ don't ×÷ 日本") == Counter(
        {w.encode(): 1 for w in ("Ärger", "x", "y", "ärger", "ÿ", "don", "t", "×÷")})
    text = "Élan vital " * 50 + "z" * 300 + "7zz"
    whole = spelling.letter_runs(text)
    monkeypatch.setattr(spelling, "PORTION", 16)
    assert spelling.letter_runs(text) == whole
    counts = Counter()
    for r in spelling.word_counts(odd_docs(spark)).collect():
        counts[r.word] += r.n
    assert counts == sum((Counter({w.decode(): n for w, n in spelling.letter_runs(r[1]).items()}) for r in odd_rows()), Counter())


def test_an_empty_table_has_no_words(spark):
    assert spelling.group_spellings(spelling.word_counts(empty_docs(spark))).count() == 0
