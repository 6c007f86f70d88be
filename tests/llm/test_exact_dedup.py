"""Exact duplicates against a dictionary of normalised texts."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from corpus import SCHEMA, empty_docs, odd_docs, odd_rows, sentence

from sensorqa.llm.exact_dedup import drop_exact_copies, mark_exact_copies


def normalised(text):
    return (text or "").encode().lower()


def expected(rows, keep):
    groups = defaultdict(list)
    for r in rows:
        groups[normalised(r[1])].append(r[0])
    out = Counter()
    for body, ids in groups.items():
        known = [i for i in ids if i is not None]
        kept = keep(known) if known else None
        out.update((i, kept, len(ids), hashlib.sha256(body).hexdigest()) for i in ids)
    return out, len(groups)


@pytest.mark.parametrize("side, keep", [("smallest", min), ("largest", max)])
@pytest.mark.parametrize("slice_rows", [256, 2])
def test_groups_match_a_dictionary(spark, side, keep, slice_rows):
    rows = odd_rows() + [(100 + i, "the same text" if i % 4 else "The Same Text", "s", None, None, None) for i in range(60)]
    out = mark_exact_copies(spark.createDataFrame(rows, SCHEMA), keep=side, max_share=0.01, min_slice_rows=slice_rows)
    found = out.select("doc_id", "keep_id", "group_size", "text_sha256", "kept").collect()
    want, groups = expected(rows, keep)
    assert Counter(tuple(r)[:4] for r in found) == want
    assert sum(r.kept for r in found) == groups
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_keeps_the_columns_and_one_whole_row_per_text(spark):
    docs = odd_docs(spark)
    left = drop_exact_copies(docs)
    assert left.schema == docs.schema
    rows = [tuple(r) for r in left.collect()]
    assert set(rows) <= set(odd_rows())
    assert Counter(normalised(r[1]) for r in rows) == Counter({normalised(r[1]) for r in odd_rows()})


def test_an_empty_table_stays_empty(spark):
    assert mark_exact_copies(empty_docs(spark)).count() == 0


def test_texts_with_one_start_are_told_apart(spark):
    start = sentence(1, 40)
    rows = [(i, start + str(i // 2)) for i in range(20)]
    out = mark_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.keep_id) for r in out} == {(i, i // 2 * 2) for i in range(20)}


def test_the_plan_runs_no_python(spark, capsys):
    mark_exact_copies(odd_docs(spark)).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Pandas" not in plan and "rangepartitioning" in plan
