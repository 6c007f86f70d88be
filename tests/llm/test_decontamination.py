"""Benchmark passages against a plain scan of every window."""

from __future__ import annotations

import re

import pytest
from corpus import SCHEMA, empty_docs, odd_docs, odd_rows, sentence

from sensorqa.llm.decontamination import drop_contaminated, mark_contaminated

ITEMS = [(1, sentence(500, 25)), (2, sentence(501, 10)), (10, "Only FOUR words, here"), (3, "lone"), (4, ""), (5, None),
         (None, sentence(502, 14)), (6, sentence(500, 25)), (7, "a a a a a a a a a a a a"), (7, sentence(503, 12)), (8, "two words")]
ITEM_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(text, items):
    doc, hit, found = words(text), set(), set()
    for item, body in items:
        ws = words(body)
        for i in range(max(len(ws) - 10, 0) + 1 if ws else 0):
            window = ws[i:i + 10]
            for at in range(len(doc) - len(window) + 1):
                if doc[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found |= {str(item)} if item is not None else set()
    return len(doc), len(hit), len(found), sorted(found), bool(hit)


def planted():
    whole, other = ITEMS[0][1], ITEMS[9][1]
    return [
        (50, f"Before! {whole.upper().replace('Ä', 'ä').replace('É', 'é')} after {other}", "s", None, None, None),
        (51, " ".join(whole.split()[:9]), "s", None, None, None), (52, " ".join(whole.split()[3:13]) + " x", "s", None, None, None),
        (53, "only, four! words\nHERE and lone", "s", None, None, None), (54, "only four", "s", None, None, None), (55, "words here", "s", None, None, None),
        (56, "a " * 11, "s", None, None, None), (57, ITEMS[6][1], "s", None, None, None), (58, f"{whole} {whole}", "s", None, None, None),
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_hits_equal_a_plain_scan(spark, block_bytes):
    rows = odd_rows() + planted()
    out = mark_contaminated(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(ITEMS, ITEM_SCHEMA), block_bytes=block_bytes)
    got = [(r.doc_id, r.n_words, r.n_hit, r.n_items, r.item_ids, r.contaminated) for r in out.collect()]
    want = [(r[0], *plain_scan(r[1], ITEMS)) for r in rows]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_clean_documents_stay_with_their_columns(spark):
    docs = spark.createDataFrame(odd_rows() + planted(), SCHEMA)
    left = drop_contaminated(docs, spark.createDataFrame(ITEMS, ITEM_SCHEMA))
    assert left.schema == docs.schema
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(repr(r) for r in odd_rows() + planted() if not plain_scan(r[1], ITEMS)[4])


def test_empty_tables(spark):
    none = spark.createDataFrame([], ITEM_SCHEMA)
    assert mark_contaminated(empty_docs(spark), spark.createDataFrame(ITEMS, ITEM_SCHEMA)).count() == 0
    assert not any(r.contaminated for r in mark_contaminated(odd_docs(spark), none).collect())
