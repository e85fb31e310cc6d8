"""Repairs the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by turns of
user and assistant in alternation, the assistant's last. Edits walk a lattice
whose nodes pair a number of turns read with the role written last. Keeping a
turn is free, a new role or an inserted empty turn costs 3, deleting 4, and a
truncated turn that stays costs 3 more. Blank and repeated turns must go.

The cheapest way is found by Dijkstra's search from both ends. The two searches
go on until no way through both can cost as little as the best one, so every
equally cheap crossing is known, and the one with the least audit (the edits'
initials D, I, K and R in order) is taken.

A conversation of any length is cut into blocks of at most ``BLOCK`` turns, each
solved for all pairs of states at its ends in a task of its own. What one task
then joins for a conversation is a letter or so for each turn, never its texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.session import materialize

NONBLANK = r"[^\x20\x09-\x0D]"
WHOLE = r"[.!?][\x20\x09-\x0D]*\z"
BLOCK = 512
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# States of the lattice: nothing written yet, or the role written last.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
SOUND_ENDS = (START, ASSISTANT)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}

# A turn's code is its role's initial (x for any other): as it is for a good turn,
# upper case for a truncated one, and a digit for one that must go.
INITIALS = "suax"
MUST_GO = "1234"


class Repair(NamedTuple):
    """Cost and audit of the edits; compares like a tuple, cheapest and then least audit first."""

    cost: int
    audit: str


def kept_state(code: str, state: int) -> int | None:
    """The state after keeping a turn, or None if its role can't follow."""
    role = code.lower()
    if role == "s":
        return SYSTEM if state == START else None
    follows = FOLLOWS[state]
    return follows if role == ROLE_NAMES[follows][0] else None


def edits(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Initial, cost and next state of every edit that reads a turn."""
    yield "D", DELETE, state
    if code not in MUST_GO:
        extra = TRUNCATED if code.isupper() else 0
        yield "R", REROLE + extra, FOLLOWS[state]
        kept = kept_state(code, state)
        if kept is not None:
            yield "K", extra, kept


def cheapest(codes: str, enter: int, leave: Iterable[int]) -> Repair | None:
    """The cheapest edits that lead from state ``enter`` through all turns to a state
    of ``leave``; of equally cheap ones those with the least audit."""
    size = len(codes)
    ahead = {(0, enter): Repair(0, "")}
    back = {(size, state): Repair(0, "") for state in leave}
    # Free edits read a turn, so among equal costs those nearer to a search's start come first.
    forward = [(0, 0, "", enter)]
    reverse = [(0, 0, "", state) for state in leave]
    heapq.heapify(reverse)
    best = None

    def reach(labels, others, heap, node, way, depth):
        nonlocal best
        if node not in labels or way < labels[node]:
            labels[node] = way
            heapq.heappush(heap, (way.cost, depth, way.audit, node[1]))
            if node in others:
                total = way.cost + others[node].cost
                best = total if best is None else min(best, total)

    if size == 0 and enter in leave:
        best = 0
    while forward and reverse and (best is None or forward[0][0] + reverse[0][0] <= best):
        if forward[0][0] <= reverse[0][0]:
            cost, at, audit, state = heapq.heappop(forward)
            if ahead[at, state] != (cost, audit):
                continue
            reach(ahead, back, forward, (at, FOLLOWS[state]), Repair(cost + INSERT, audit + "I"), at)
            if at < size:
                for edit, price, after in edits(codes[at], state):
                    reach(ahead, back, forward, (at + 1, after), Repair(cost + price, audit + edit), at + 1)
        else:
            cost, depth, audit, state = heapq.heappop(reverse)
            at = size - depth
            if back[at, state] != (cost, audit):
                continue
            for before in FOLLOWS:
                if FOLLOWS[before] == state:
                    reach(back, ahead, reverse, (at, before), Repair(cost + INSERT, "I" + audit), depth)
                if at > 0:
                    for edit, price, after in edits(codes[at - 1], before):
                        if after == state:
                            reach(back, ahead, reverse, (at - 1, before), Repair(cost + price, edit + audit), depth + 1)
    ways = [Repair(ahead[node].cost + back[node].cost, ahead[node].audit + back[node].audit)
            for node in ahead.keys() & back.keys()]
    return min(ways, default=None)


@lru_cache(maxsize=1 << 14)
def block_repairs(codes: str, first: bool, last: bool) -> list[dict]:
    """The cheapest repair of a block for each pair of states that it can join."""
    found = []
    for enter in (START,) if first else FOLLOWS:
        for leave in (SOUND_ENDS,) if last else [(state,) for state in FOLLOWS]:
            repair = cheapest(codes, enter, leave)
            if repair:
                found.append({"enter": enter, "leave": leave[-1], "cost": repair.cost, "audit": repair.audit})
    return found


def join_blocks(blocks: list[dict]) -> list[tuple[int, str, int]]:
    """Cost, audit and first state of each block in a conversation's cheapest repair."""
    ways = {START: (0, "", None)}
    for block in blocks:
        longer = {}
        for r in block["repairs"]:
            if r["enter"] in ways:
                cost, audit, _ = ways[r["enter"]]
                way = (cost + r["cost"], audit + r["audit"], (ways[r["enter"]][2], r))
                if r["leave"] not in longer or way[:2] < longer[r["leave"]][:2]:
                    longer[r["leave"]] = way
        ways = longer
    path, taken = min(ways.values(), key=lambda way: way[:2])[2], []
    while path:
        path, r = path
        taken.append((r["cost"], r["audit"], r["enter"]))
    return taken[::-1]


def written_turns(codes: str, audit: str, state: int) -> list[dict]:
    """The turns that the edits leave: which turn of the block it was (None if
    inserted) and its new role (None if it keeps its own)."""
    turns, at = [], 0
    for edit in audit:
        if edit == "K":
            state = kept_state(codes[at], state)
            turns.append({"source": at, "role": None})
        elif edit != "D":
            state = FOLLOWS[state]
            turns.append({"source": at if edit == "R" else None, "role": ROLE_NAMES[state]})
        at += edit != "I"
    return turns


REPAIRS = "array<struct<enter:int,leave:int,cost:long,audit:string>>"
WRITTEN = "array<struct<source:int,role:string>>"


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        rows = zip(*(batch[c].to_pylist() for c in ("codes", "first", "last")))
        yield pa.record_batch([batch["id"], batch["block"], batch["codes"], pa.array([block_repairs(*r) for r in rows], kind)],
                              names=["id", "block", "codes", "repairs"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("source", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        out = {"id": [], "block": [], "cost": [], "audit": [], "written": []}
        for key, blocks in zip(batch["id"].to_pylist(), batch["blocks"].to_pylist()):
            for block, (cost, audit, state) in zip(blocks, join_blocks(blocks)):
                row = key, block["block"], cost, audit, written_turns(block["codes"], audit, state)
                for values, value in zip(out.values(), row):
                    values.append(value)
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), kind
        yield pa.record_batch([pa.array(v, k) for v, k in zip(out.values(), kinds)], names=list(out))


def _digest(role: Column, text: Column) -> Column:
    """Equal for turns of equal role and text only."""
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))


class RepairedConversations(NamedTuple):
    """``summary`` has a row for each conversation, ``turns`` its turns after the repair."""

    summary: DataFrame
    turns: DataFrame


def repair_conversations(spark: SparkSession, turns: DataFrame, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> RepairedConversations:
    """Repairs every conversation of ``turns``.

    ``summary``: ``id``; ``gaps`` (turn numbers missing between the first and the
    last); how many turns are ``blank``, else ``duplicate`` (role and text seen
    earlier in the conversation), else ``truncated`` (not ended by a full stop,
    exclamation or question mark); ``illegal`` neighbours by role; and ``cost`` and
    ``audit`` of the repair. ``turns``: ``id``, ``place`` (ascending, not gapless),
    ``edit``, ``role`` and ``text``.

    Turns are taken in order of their number, null first; equal numbers in order of
    role and of a hash of role and text. A null role or text counts as empty. Rows
    without an id belong to no conversation and are left out. Repeated rows are
    duplicates. Other columns are ignored.
    """
    said, by = F.coalesce(F.col(text), F.lit("")), F.coalesce(F.col(role), F.lit(""))
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(turn).cast("long").alias("turn"), by.alias("role"), said.alias("text"),
        _digest(by, said).alias("digest"))
    initial = F.substring("role", 1, 1)
    order = ["id", "turn", "role", "digest"]
    # Sorted by ranges, so that a long conversation spreads over tasks; the number says the order from then on.
    ordered = rows.select(
        *order, F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        (~F.col("text").rlike(NONBLANK)).alias("blank"), (~F.col("text").rlike(WHOLE)).alias("truncated"),
    ).repartitionByRange(*order).sortWithinPartitions(*order).select(
        "id", "turn", "digest", "initial", "blank", "truncated", F.monotonically_increasing_id().alias("at"))
    ordered = materialize(spark, ordered, "ordered-turns")

    repeated = ordered.where(~F.col("blank")).groupBy("id", "digest").agg(F.min("at").alias("seen"), F.count("*").alias("n"))
    again = F.coalesce(F.col("at") > F.col("seen"), F.lit(False))
    fault = F.when(F.col("blank"), "blank").when(again, "duplicate").when(F.col("truncated"), "truncated")
    judged = ordered.join(repeated.where("n > 1").drop("n"), ["id", "digest"], "left").withColumn("fault", fault)
    code = (F.when(F.col("fault") == "truncated", F.upper("initial"))
            .when(F.col("fault").isNotNull(), F.translate("initial", INITIALS, MUST_GO)).otherwise(F.col("initial")))
    members = F.array_sort(F.collect_list(F.struct("at", code.alias("code"), "digest")))
    blocks = judged.groupBy("id", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        members.alias("members"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    blocks = materialize(spark, blocks.select(
        "id", "block", "blank", "duplicate", "truncated", F.array_join("members.code", "").alias("codes"),
        F.col("members.digest").alias("digests")), "turn-blocks")

    ends = Window.partitionBy("id")
    known = blocks.select("id", "block", "codes", (F.col("block") == F.min("block").over(ends)).alias("first"),
                          (F.col("block") == F.max("block").over(ends)).alias("last"))
    solved = known.mapInArrow(_solve, f"id long, block long, codes string, repairs {REPAIRS}")
    joined = solved.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("block", "codes", "repairs"))).alias("blocks"))
    chosen = materialize(spark, joined.mapInArrow(
        _choose, f"id long, block long, cost long, audit string, written {WRITTEN}"), "conversation-repairs")

    return RepairedConversations(_summary(ordered, blocks, chosen), _written(rows, blocks, chosen))


def _summary(ordered: DataFrame, blocks: DataFrame, chosen: DataFrame) -> DataFrame:
    gaps = ordered.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    parts = blocks.join(chosen, ["id", "block"]).groupBy("id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "cost")],
        F.array_sort(F.collect_list(F.struct("block", "codes", "audit"))).alias("parts"))
    roles = F.translate(F.lower(F.array_join("parts.codes", "")), MUST_GO, INITIALS)
    # Every neighbour pair but a system turn before a user and user and assistant in turns.
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    return gaps.join(parts, "id").select(
        "id", "gaps", "blank", "duplicate", "truncated", (F.length(roles) - 1 - legal).cast("long").alias("illegal"),
        "cost", F.array_join("parts.audit", "").alias("audit"))


def _written(rows: DataFrame, blocks: DataFrame, chosen: DataFrame) -> DataFrame:
    left = chosen.select("id", "block", F.posexplode("written").alias("n", "turn")).join(
        blocks.select("id", "block", "digests"), ["id", "block"])
    left = left.select("id", (F.col("block") * (1 << 20) + F.col("n")).alias("place"), F.col("turn.role").alias("new_role"),
                       F.get("digests", F.col("turn.source")).alias("digest"))
    # Of equal turns in a conversation one at most is left, so a digest names it.
    texts = rows.dropDuplicates(["id", "digest"]).select("id", "digest", "role", "text")
    edit = F.when(F.col("digest").isNull(), "I").when(F.col("new_role").isNotNull(), "R").otherwise("K")
    return left.join(texts, ["id", "digest"], "left").select(
        "id", "place", edit.alias("edit"), F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
