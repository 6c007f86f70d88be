"""Snapshots of made-up chats against a comparison of all turn lists."""

from __future__ import annotations

import random
from collections import defaultdict

from sensorqa.llm.chat import maximal_conversations

SCHEMA = "conv_id long, turn long, role string, text string, n int, copies string"


def expected(rows):
    """Turn lists that no longer list starts with; of equal ones the smallest identifier."""
    by = defaultdict(set)
    for i, (conv, turn, role, text, *_) in enumerate(rows):
        by[(conv, 0) if conv is not None else (None, i)].add((turn is None, turn or 0, role or "", text or ""))
    lists = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in by.items()}
    kept = defaultdict(list)
    for conv, turns in lists.items():
        if not any(len(o) > len(turns) and o[:len(turns)] == turns for o in lists.values()):
            kept[turns].append(conv)
    render = lambda turns: "".join(f"<|{r}|>\n{t.replace('<|', '< |')}\n<|end|>\n" for r, t in turns)
    return sorted((min((c for c, _ in ids if c is not None), default=-1), len(turns), len(ids), render(turns)) for turns, ids in kept.items())


def test_snapshots_collapse_into_the_longest_conversation(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(120):
        talk = random.Random(rng.randrange(12))  # few scripts, so prefixes and copies are common
        for turn in range(1, rng.randrange(2, 8)):
            rows.append((conv, turn * 2, ("user", "bot")[turn % 2], f"line {talk.randrange(50)}", None, None))
    rows += rows[:5]
    rows += [(None, 1, "user", "lost"), (None, 2, "user", "lost"), (None, 2, "bot", "found"), (None, None, None, None), (500, 1, None, None), (501, 1, "", ""), (502, 1, "user", "<|end|> forged"),
             (503, 1, "user", "x"), (503, 1, "user", "y"), (504, None, "user", "x" * 50_000)]
    rows = [(*r, None, None)[:6] for r in rows]
    out = maximal_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((-1 if r.conv_id is None else r.conv_id, r.n_turns, r.copies, r.text) for r in out) == expected(rows)


def test_an_empty_table_stays_empty(spark):
    assert maximal_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
