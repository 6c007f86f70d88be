"""Repairs the turn structure of conversations at least cost.

A conversation should hold an optional system turn and then pairs of a user and
an assistant turn.  Turns may be kept, given another role, deleted or inserted.
After every turn the repaired conversation is in one of four states: empty, or
ended by a system, user or assistant turn.

Hirschberg's divide and conquer finds the cheapest edits in linear space: costs
from the start and from the end meet in the middle of the conversation, the best
state there splits it, and both halves are repaired on their own.  Of equally
cheap repairs the one with the smallest audit (its edits' initials) is taken.

Costs of a stretch of turns from any state to any state are a small table, so a
very long conversation is repaired in parallel: every worker sums up its own
stretch, the states between stretches are chosen from those tables, and then
every stretch is repaired alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorqa.llm.common import materialised

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
NO_FAULT, BLANK, DUPLICATE, TRUNCATED = "-", "b", "d", "t"
ROLES = {"s": "system", "u": "user", "a": "assistant"}

#: Edits gathered before they are passed on.
EDITS_HELD = 100_000

#: States: empty, ended by a system, a user or an assistant turn; and the turn that may follow besides a first system turn.
EMPTY, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
#: Turns to insert after the last one.
CLOSING = {EMPTY: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

#: For each state before, and each state after: the cost, and what orders equally cheap ways from that state before.
Table = tuple[tuple[tuple[float, str | int], ...], ...]
#: For each state: the cost to be there, and its place among the states by audit.
Front = tuple[tuple[float, int], ...]
NEVER = (math.inf, "")


@lru_cache(maxsize=None)
def turn_table(initial: str, fault: str) -> Table:
    """Costs and edits of one turn; insertions come right before the turn that they serve."""
    table = []
    for before in STATES:
        ways = [(DELETE_COST, DELETE, before)]
        state, inserted = before, 0
        while inserted < 3 and fault not in (BLANK, DUPLICATE):
            cost, letters = inserted * INSERT_COST + TRUNCATED_COST * (fault == TRUNCATED), INSERT * inserted
            if initial == INITIAL[FOLLOWS[state]]:
                ways.append((cost, letters + KEEP, FOLLOWS[state]))
            elif state == EMPTY and initial == "s":
                ways.append((cost, letters + KEEP, SYSTEM))
            ways.append((cost + REROLE_COST, letters + REROLE, FOLLOWS[state]))
            state, inserted = FOLLOWS[state], inserted + 1
        table.append(tuple(min([(c, e) for c, e, after in ways if after == state], default=NEVER) for state in STATES))
    return tuple(table)


def start_at(state: int) -> Front:
    return tuple((0, 0) if s == state else (math.inf, 0) for s in STATES)


@lru_cache(maxsize=1 << 16)
def _forward(front: Front, table: Table) -> tuple[float, Front]:
    """The front after one more table, with its least cost taken out.

    Audits that end in different states differ before either ends, so the order
    of two audits never depends on what comes later.
    """
    ways = []
    for after in STATES:
        reach = [(cost + table[before][after][0], place, table[before][after][1]) for before, (cost, place) in enumerate(front)]
        ways.append(min((w for w in reach if w[0] < math.inf), default=(math.inf, 9, "")))
    places = {s: i for i, s in enumerate(sorted((s for s in STATES if ways[s][0] < math.inf), key=lambda s: ways[s][1:]))}
    least = min(w[0] for w in ways)
    return least, tuple((ways[s][0] - least, places.get(s, 0)) for s in STATES)


@lru_cache(maxsize=1 << 16)
def _backward(costs: tuple[float, ...], table: Table) -> tuple[float, tuple[float, ...]]:
    ways = [min(table[before][after][0] + costs[after] for after in STATES) for before in STATES]
    least = min(ways)
    return least, tuple(w - least for w in ways)


def advance(tables: Sequence[Table], start: int) -> tuple[float, Front]:
    """The least cost after all tables, and each state's cost beyond it."""
    total, front = 0, start_at(start)
    for table in tables:
        more, front = _forward(front, table)
        total += more
    return total, front


def crossings(tables: Sequence[Table], start: int, end: int) -> list[int]:
    """The state after each table on the cheapest way from ``start`` to ``end`` with the smallest audit."""
    if len(tables) == 1:
        return [end]
    half = len(tables) // 2
    front = advance(tables[:half], start)[1]
    costs = tuple(0 if s == end else math.inf for s in STATES)
    for table in reversed(tables[half:]):
        costs = _backward(costs, table)[1]
    middle = min((s for s in STATES if front[s][0] + costs[s] < math.inf), key=lambda s: (front[s][0] + costs[s], front[s][1]))
    return crossings(tables[:half], start, middle) + crossings(tables[half:], middle, end)


def close(tables: Sequence[Table]) -> tuple[int, int]:
    """Cost of the whole repair, and the state after the last table."""
    total, front = advance(tables, EMPTY)
    cost, _, end = min((c + INSERT_COST * CLOSING[s], place, s) for s, (c, place) in enumerate(front))
    return int(total + cost), end


def edits_of(initials: str, faults: str, start: int, end: int) -> Iterator[tuple[int, int, str, str]]:
    """``(turn's index, slot, edit, initial of the new role)`` of a stretch between two states."""
    tables = [turn_table(i, f) for i, f in zip(initials, faults)]
    state = start
    for index, (table, after) in enumerate(zip(tables, crossings(tables, start, end))):
        for slot, edit in enumerate(table[state][after][1]):
            if edit != DELETE:
                state = SYSTEM if edit == KEEP and after == SYSTEM else FOLLOWS[state]
            yield index, slot, edit, "" if edit == DELETE else INITIAL[state]


def _packed(front: Front, total: float) -> list[int]:
    return [v for cost, place in front for v in (-1 if cost == math.inf else int(cost + total), place)]


def _unpacked(numbers: Sequence[int]) -> Table:
    pairs = [(math.inf if numbers[i] < 0 else numbers[i], numbers[i + 1]) for i in range(0, 32, 2)]
    return tuple(tuple(pairs[4 * s:4 * s + 4]) for s in STATES)


def _initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin(*ROLES), first).otherwise(F.lit("-"))


def ordered_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Written turns with ``at``, their place in the order of all turns, and each turn's first fault.

    The order is dealt out by ranges, so a conversation of any length is spread
    over as many workers as it needs.
    """
    rows = turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"),
                        F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("text"))
    order = [F.col(c).asc_nulls_first() for c in ("conversation", "turn", "role")]
    # Long texts stay out of the range bounds; the last key parts any number of equal rows.
    rows = rows.withColumns({"_start": F.substring("text", 1, 40), "_row": F.monotonically_increasing_id()})
    rows = rows.repartitionByRange(*order, F.col("_start"), F.col("_row")).sortWithinPartitions(*order, "_start", "text")
    end = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    rows = materialised(rows.select("conversation", "turn", "role", "text", F.monotonically_increasing_id().alias("at"),
                                    (end == "").alias("blank"), F.right(end, F.lit(1)).isin(*".!?").alias("ended")), "repair-turns")
    firsts = rows.groupBy("conversation", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(F.col("blank"), BLANK).when(F.col("first").isNull(), DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(NO_FAULT))
    return rows.join(firsts, "at", "left").select("conversation", "turn", "role", "text", "at", fault.alias("fault"))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The edit script and the summary of each conversation.

    Turns are taken by ``turn``, nulls first; ties by role, then text.  Null
    roles and texts count as one space.  Blank and repeated turns must go;
    truncated ones, which end without ``.``, ``!`` or ``?``, cost more to keep.

    Script: one row per edit with ``conversation``, ``at`` and ``slot`` (which
    order the edits), ``edit`` (K, R, D or I), ``role`` and ``text`` of the
    repaired turn (null where deleted; inserted turns have an empty text).
    Summary: ``conversation``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours out of order before
    the repair) and ``cost``.

    Turns without a conversation form one.  Other columns are not used, whatever
    their names.  An empty table gives empty tables.
    """
    rows = materialised(ordered_turns(turns, conversation, turn, role, text), "repair-faults")
    worker = F.shiftright("at", 33)  # rows of one task of the ordering have this in common
    row = F.struct("at", _initial(F.col("role")).alias("initial"), "fault")
    stretches = rows.groupBy("conversation", worker).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    joined = lambda field: F.array_join(F.transform("rows", lambda r: r[field]), "")
    stretches = materialised(stretches.select("conversation", F.col("rows")[0]["at"].alias("stretch"), F.col("rows")["at"].alias("ats"),
                                              joined("initial").alias("initials"), joined("fault").alias("faults")), "repair-stretches")

    @F.pandas_udf("array<long>")
    def stretch_table(initials: pd.Series, faults: pd.Series) -> pd.Series:
        def table(i: str, f: str) -> list[int]:
            tables = [turn_table(*k) for k in zip(i, f)]
            return [v for s in STATES for v in _packed(*reversed(advance(tables, s)))]
        return pd.Series([table(i, f) for i, f in zip(initials, faults)])

    @F.pandas_udf("array<long>")
    def route(tables: pd.Series) -> pd.Series:
        """The cost, then the state before the first stretch and after each."""
        def states(packed: Sequence[Sequence[int]]) -> list[int]:
            own = [_unpacked(t) for t in packed]
            cost, end = close(own)
            return [cost, EMPTY, *crossings(own, EMPTY, end)]
        return pd.Series([states(t) for t in tables])

    @F.pandas_udf("long")
    def out_of_order(initials: pd.Series) -> pd.Series:
        return pd.Series([sum(a + b not in ("su", "ua", "au") for a, b in zip(i, i[1:])) for i in initials], dtype="int64")

    # As many stretches as the ordering had tasks at most.
    known = stretches.select("conversation", F.struct(
        "stretch", stretch_table("initials", "faults").alias("table"), out_of_order("initials").alias("illegal"),
        F.left("initials", F.lit(1)).alias("first"), F.right("initials", F.lit(1)).alias("last")).alias("part"))
    parts = known.groupBy("conversation").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    edges = F.array_join(F.flatten(F.transform("parts", lambda p: F.array(p["first"], p["last"]))), "")
    inner = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["illegal"])
    # Neighbours across stretches: every second pair of the edges.
    across = out_of_order(edges) - F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + (
        ~F.concat(p["first"], p["last"]).isin("su", "ua", "au")).cast("long"))
    routes = materialised(parts.select("conversation", F.col("parts")["stretch"].alias("stretches"), (inner + across).alias("illegal"),
                                       route(F.col("parts")["table"]).alias("route")), "repair-routes")
    ends = routes.select(F.posexplode("stretches").alias("i", "stretch"), "route", F.size("stretches").alias("parts")).select(
        "stretch", F.get("route", F.col("i") + 1).alias("start"), F.get("route", F.col("i") + 2).alias("end"),
        (F.col("i") + 1 == F.col("parts")).alias("closes"))

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["at", "slot", "edit", "initial"]
        for batch in batches:
            done = []
            for s in batch.itertuples():
                done += [(s.ats[i], slot, edit, new) for i, slot, edit, new in edits_of(s.initials, s.faults, s.start, s.end)]
                state = s.end
                for slot in range(CLOSING[s.end] if s.closes else 0):
                    state = FOLLOWS[state]
                    done.append((s.ats[-1], 9 + slot, INSERT, INITIAL[state]))
                if len(done) >= EDITS_HELD:
                    yield pd.DataFrame(done, columns=columns)
                    done = []
            yield pd.DataFrame(done, columns=columns)

    script = stretches.join(ends, "stretch").select("ats", "initials", "faults", "start", "end", "closes").mapInPandas(
        edits, "at long, slot int, edit string, initial string")
    new_role = F.when(F.col("edit") == KEEP, F.col("role"))
    for initial, name in ROLES.items():
        new_role = new_role.when(F.col("initial") == initial, name)
    new_text = F.when(F.col("edit") == INSERT, "").when(F.col("edit") != DELETE, F.col("text"))
    script = script.join(rows, "at").select("conversation", "at", "slot", "edit", new_role.alias("role"), new_text.alias("text"))

    counted = lambda fault: F.count_if(F.col("fault") == fault)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)) - F.count_distinct("turn")
    counts = rows.groupBy("conversation").agg(gaps.cast("long").alias("gaps"), counted(BLANK).alias("blank"),
                                              counted(DUPLICATE).alias("duplicate"), counted(TRUNCATED).alias("truncated"))
    summary = counts.join(routes.select(F.col("conversation").alias("_own"), "illegal", F.col("route")[0].alias("cost")),
                          F.col("conversation").eqNullSafe(F.col("_own"))).drop("_own")
    return script, summary
