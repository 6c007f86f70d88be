"""Small made-up documents with the odd rows every text operator must take."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, doc string, kept int, size string"
WORDS = "river stone lamp Ärger field éclair note wind paper glass tower seven 42 north bread music".split()


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty and long texts, copies in other case, repeated rows and identifiers."""
    rows = [(i, sentence(i, 30), f"s{i % 3}", "x", i, None) for i in range(12)]
    rows += [
        (20, rows[0][1].upper().replace("Ä", "ä").replace("É", "é"), "s0", None, None, "a"), (21, rows[0][1], None, "x", 1, "b"),
        (22, None, "s1", "x", 1, "c"), (23, "", "s1", "x", 1, "c"), (24, " \t\n", None, None, None, None),
        (25, sentence(99, 30_000), "s2", "x", 1, "c"), (None, sentence(3, 30), "s2", "x", 1, "c"), (None, None, None, None, None, None),
        (26, "Ärger", "", "x", 1, "c"), (27, "ärger", "s1", "x", 1, "c"), (3, sentence(77, 12), "s1", "x", 1, "c"),
    ]
    return rows + [rows[5], rows[5]]


def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def empty_docs(spark):
    return spark.createDataFrame([], SCHEMA)
