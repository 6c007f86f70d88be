"""Logged conversations, collapsed to their longest snapshots and rendered for training.

Chat logs often store a conversation again after every turn.  Each turn gets a
hash of the conversation up to it.  A conversation whose last hash appears
earlier in a longer one is a snapshot of that one and is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorqa.llm.common import materialised

#: Opens a turn, with its role, and closes it.
TURN_FORMAT = ("<|{role}|>\n", "<|end|>\n")


def maximal_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                          text_col: str = "text") -> DataFrame:
    """One row per conversation that no longer one contains from its start.

    Returns ``conv_id``, ``n_turns``, ``copies`` (equal conversations, of which the
    smallest identifier stays) and ``text``, the rendered turns.  Turns are taken
    in order of turn number (null last), role and text; turns equal in all of
    them count once.  Null roles and texts count as empty.  Each row
    without a conversation identifier is a conversation of its own.  A rendered
    conversation is one value, so the turns of one identifier must fit a row of
    Spark (2 GB): identifiers that stand for no conversation, such as 0, belong
    nulled first.  Turn marks inside a text are broken up, so a text cannot open
    or close a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    alone, rows = rows.where("conv_id is null"), rows.where("conv_id is not null")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    same = [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in ("turn", "role", "text")]
    first = F.row_number().over(order) == 1
    rows = rows.withColumn("new", first | ~(same[0] & same[1] & same[2])).where("new")
    rows = rows.withColumn("n", F.row_number().over(order))

    # Four running sums of 32 hash bits each: 128 bits that depend on every turn and its place.
    digests = [F.xxhash64("n", "role", "text"), F.xxhash64("text", "n", "role")]
    parts = [part for d in digests for part in (d.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(d, 32))]
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prefixes = materialised(
        rows.select("conv_id", "n", F.count("*").over(whole).alias("n_turns"),
                    F.struct(*[F.sum(p).over(upto).alias(f"h{i}") for i, p in enumerate(parts)]).alias("prefix"),
                    F.lit(None).cast("struct<n:int,role:string,text:string>").alias("alone"))
        .unionByName(alone.withColumn("n", F.lit(1)).select(
            "conv_id", "n", F.lit(1).cast("long").alias("n_turns"), F.struct(*[p.alias(f"h{i}") for i, p in enumerate(parts)]).alias("prefix"),
            F.struct("n", "role", "text").alias("alone"))),
        "chat-prefixes")
    longer = prefixes.where("n < n_turns").select("n", "prefix").distinct()
    ends = (prefixes.where("n = n_turns").groupBy("n", "prefix")
            .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("copies"), F.any_value("alone", True).alias("alone")))
    kept = materialised(ends.join(longer, ["n", "prefix"], "left_anti").select(
        F.col("conv_id").alias("kept_id"), F.col("n").alias("n_turns"), "copies", "alone"), "chat-kept")

    opening, closing = TURN_FORMAT
    before, after = opening.split("{role}")
    safe = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    shown = lambda t: F.concat(F.lit(before), safe(t["role"]), F.lit(after), safe(t["text"]), F.lit("\n" + closing))
    turns_of = F.transform(F.array_sort(F.collect_list(F.struct("n", "role", "text"))), shown)
    return (rows.join(kept.drop("alone"), F.col("conv_id") == F.col("kept_id")).groupBy("conv_id", "n_turns", "copies")
            .agg(F.array_join(turns_of, "").alias("text"))
            .unionByName(kept.where("kept_id is null").select(F.col("kept_id").alias("conv_id"), "n_turns", "copies", shown(F.col("alone")).alias("text"))))
