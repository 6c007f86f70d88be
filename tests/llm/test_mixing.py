"""The source mix: targets against repeated resharing, picks against their budget."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus import SCHEMA, empty_docs, odd_docs, odd_rows, sentence

from sensorqa.llm.mixing import fit_budget, mark_mix, take_mix


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, limit=2.0):
    """Deals the budget by weight and reshares what sources cannot take until none is above its limit."""
    order = sorted((s for s in sizes if s is not None), key=str) + [s for s in sizes if s is None]
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, free, target = share * sum(sizes.values()), set(order), {}
    while free:
        total = sum(weight[s] for s in free)
        above = {s for s in free if left * weight[s] / total > limit * sizes[s]}
        if not above:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: limit * sizes[s] for s in above}
        left -= sum(target[s] for s in above)
        free -= above
    return target


def many_rows():
    rng = random.Random(2)
    return odd_rows() + [(1000 + i, sentence(i, rng.randrange(1, 60)), rng.choice(("s0", "s0", "s0", "s1", "zz", None)), None, None, None)
                         for i in range(400)]


def test_targets_and_picks(spark):
    rows = [r for r in many_rows() if r[0] != 25]  # beside a document that is most of its source, no subset comes near
    out = mark_mix(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == len(rows)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r[2]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    for r in out:
        assert 0 <= r.copies <= 2 and r.source_size == sizes[r.source]
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
    want = plain_targets(dict(sizes))
    for source in sizes:
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - want[source]) <= 60


@pytest.mark.parametrize("ident", [7, None])
@pytest.mark.parametrize("same_text", [False, True])
def test_targets_are_met_when_identifiers_and_rows_repeat(spark, ident, same_text):
    rows = [(ident, sentence(0 if same_text else i, 5), ("a", "b")[i % 3 == 0], None, None, None) for i in range(999)]
    out = mark_mix(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    for source in ("a", "b"):
        own = [r for r in out if r.source == source]
        # Equal rows differ by their place only, which a shuffled input may change between two reads.
        assert abs(sum(r["copies"] * 5 for r in own) - own[0].target) <= (0.05 * own[0].target if same_text else 5)


def test_reruns_agree_in_any_row_order(spark):
    rows = many_rows()
    mixes = []
    for parts in (1, 5):
        random.Random(parts).shuffle(rows)
        out = mark_mix(spark.createDataFrame(rows, SCHEMA).repartition(parts))
        mixes.append(Counter((r.doc_id, r.text, r.copies) for r in out.collect()))
    assert mixes[0] == mixes[1]


def test_the_mix_holds_only_taken_documents(spark):
    docs = odd_docs(spark)
    mix = take_mix(docs)
    assert all(r.copies > 0 for r in mix.collect())
    assert set(docs.columns) - {"size"} <= set(mix.columns)


def test_empty_table(spark):
    assert mark_mix(empty_docs(spark)).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_budget_is_met_whenever_a_subset_can(seed):
    rng = random.Random(seed)
    sizes = np.array(rng.sample(range(0, 30), rng.randrange(1, 6)))
    counts = np.array([rng.randrange(1, 5) for _ in sizes])
    budget = rng.randrange(0, int((sizes * counts).sum()) + 1)
    picks = fit_budget(sizes, counts, budget)
    assert (picks >= 0).all() and (picks <= counts).all()
    got = int((sizes * picks).sum())
    assert abs(got - budget) <= sizes.max() / 2


def test_large_gaps_are_filled_by_long_documents_first():
    sizes, counts = np.arange(1, 3000), np.full(2999, 3)
    for budget in (4_000_001, 12_345_678):
        assert int((sizes * fit_budget(sizes, counts, budget, 5000)).sum()) == budget
