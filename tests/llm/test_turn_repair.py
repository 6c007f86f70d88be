"""Conversation repair against every possible repair of short made-up conversations."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from sensorqa.llm import turn_repair as tr

SCHEMA = "conv_id long, turn long, role string, text string, at string, cost int"
LEGAL = {"", *("ua" * n for n in range(1, 12)), *("s" + "ua" * n for n in range(1, 12))}


def every_repair(initials: str, faults: str):
    """``(cost, audit, roles)`` of all repairs with up to two insertions in each gap."""
    turn_edits = []
    for initial, fault in zip(initials, faults):
        options = [(4, "D", "")]
        if fault not in "bd":
            extra = 3 * (fault == "t")
            options += [(extra, "K", initial), *((extra + 3, "R", new) for new in "ua")]
        turn_edits.append(options)
    gap = [(3 * n, "I" * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)]
    for turns in itertools.product(*turn_edits):
        for gaps in itertools.product(gap, repeat=len(turns) + 1):
            parts = [gaps[0], *itertools.chain(*zip(turns, gaps[1:]))]
            yield sum(p[0] for p in parts), "".join(p[1] for p in parts), "".join(p[2] for p in parts)


def best_by_trial(initials: str, faults: str) -> tuple[int, str]:
    return min((cost, audit) for cost, audit, roles in every_repair(initials, faults) if roles in LEGAL)


def repaired(initials: str, faults: str) -> tuple[int, str]:
    tables = [tr.turn_table(*k) for k in zip(initials, faults)]
    cost, end = tr.close(tables)
    return cost, "".join(e for _, _, e, _ in tr.edits_of(initials, faults, tr.EMPTY, end)) + "I" * tr.CLOSING[end]


def test_short_conversations_get_the_cheapest_repair_with_the_smallest_audit():
    for n in (1, 2):
        for initials in itertools.product("sua-", repeat=n):
            for faults in itertools.product("-bdt", repeat=n):
                assert repaired("".join(initials), "".join(faults)) == best_by_trial("".join(initials), "".join(faults))
    rng = random.Random(5)
    for _ in range(40):
        initials, faults = ("".join(rng.choice(a) for _ in range(3)) for a in ("ssuuaa-", "---bdt"))
        assert repaired(initials, faults) == best_by_trial(initials, faults)


def table_driven(initials: str, faults: str) -> tuple[int, str]:
    """Plain dynamic programming that carries whole audits."""
    ways = {tr.EMPTY: (0, "")}
    for key in zip(initials, faults):
        new = defaultdict(list)
        for before, (cost, audit) in ways.items():
            for after, (more, letters) in enumerate(tr.turn_table(*key)[before]):
                new[after].append((cost + more, audit + letters))
        ways = {s: min(w) for s, w in new.items()}
    return min((c + 3 * tr.CLOSING[s], a + "I" * tr.CLOSING[s]) for s, (c, a) in ways.items())


def test_long_conversations_equal_plain_dynamic_programming():
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randrange(1, 80)
        initials, faults = ("".join(rng.choice(a) for _ in range(n)) for a in ("suuuaaa-", "-----bdt"))
        assert repaired(initials, faults) == table_driven(initials, faults)


def rows_of(rng: random.Random) -> list[tuple]:
    """Made-up chats with nulls, ties, repeated rows, white space, and one much longer chat."""
    rows = []
    for conv in [*range(30), *[77] * 40, *[None] * 3]:
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", None, "", "tool"])
            text = rng.choice(["Yes.", "no", "Why?", " \t\n", "", None, f"line {rng.randrange(9)}!", "dots . \n"])
            rows.append((conv, rng.choice([turn, turn, turn + 1, None]), role, text, "x", None))
    return rows + rows[:7]


def expected(rows: list[tuple]) -> dict:
    by = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in by.items():
        turns.sort()
        seen, faults = set(), ""
        for _, _, role, text in turns:
            end = text.rstrip(" \t\n\x0b\f\r")
            faults += "b" if not end else "d" if (role, text) in seen else "t" if end[-1] not in ".!?" else "-"
            seen.add((role, text))
        initials = "".join(t[2][:1] if t[2][:1] in ("s", "u", "a") else "-" for t in turns)
        cost, audit = table_driven(initials, faults)
        numbers = {t[1] for t in turns if t[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        out[conv] = (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit)
    return out


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_tables_of_turns_with_odd_rows(spark, partitions):
    """With several partitions the long chat is repaired in stretches."""
    rows = rows_of(random.Random(8))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        script, summary = tr.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
        edits = defaultdict(list)
        for r in script.collect():
            edits[r.conversation].append((r.at, r.slot, r.edit, r.role, r.text))
        found = {r.conversation: (*r[1:], "".join(e[2] for e in sorted(edits[r.conversation], key=lambda e: e[:2]))) for r in summary.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert found == expected(rows)
    for turns in edits.values():
        left = [e for e in sorted(turns, key=lambda e: e[:2]) if e[2] != "D"]
        assert "".join(e[3][0] for e in left) in {"", "s" * (left[:1] != [] and left[0][3][0] == "s") + "ua" * (len(left) // 2)}
        assert all(e[4] == "" for e in left if e[2] == "I") and all(e[4].strip() for e in left if e[2] != "I")


def test_an_empty_table_gives_empty_tables(spark):
    script, summary = tr.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert script.count() == 0 and summary.count() == 0
