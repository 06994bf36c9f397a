"""Conversations brought back into order with the cheapest edits.

A conversation is in order if its roles are an optional system turn followed by
pairs of user and assistant turns, or if it is empty. Turns can be kept, given
another role, deleted or inserted. Every way through a conversation is a path
over a lattice of (turns read, role written last), and the cheapest path is
found by a search from both ends: two heaps grow towards each other, and once
they meet, every crossing of equal cost is finished. Of these the edits that come
first in ASCII order are taken, so the repair does not depend on the machine.

Long conversations are cut into blocks. Each block is searched once per pair of
roles at its ends, and neighbouring blocks are joined in pairs. What a task holds
of a conversation is a few bytes per turn; the texts stream past it.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.batches import groups, in_batches
from talentlake.llm.stored import stored

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
START, SYSTEM, USER, ASSISTANT = range(4)  # the role written last
WRITES = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
ROLES = {"u": "user", "a": "assistant"}
BLOCK_TURNS = 512
_SPACE = r"[\x20\x09-\x0D]"
FAULTS = ("blank", "duplicate", "truncated")

Path = tuple[int, str]  # cost and edits
Node = tuple[int, int]  # turns read and role written last


def _steps(turns: str, node: Node, back: bool) -> Iterator[tuple[int, str, Node]]:
    """Cost, edit and other end of every lattice edge that leaves ``node``, or that enters it."""
    at, last = node
    read = at - 1 if back else at
    moves = [(role, before if back else after) for (role, before), after in WRITES.items() if (after if back else before) == last]
    for role, other in moves:
        if role in ROLES:
            yield INSERT, "I", (at, other)
    if 0 <= read < len(turns):
        turn, beyond = turns[read], at - 1 if back else at + 1
        yield DELETE, "D", (beyond, last)
        if turn != "-":
            extra = TRUNCATED if turn.isupper() else 0
            for role, other in moves:
                if role == turn.lower():
                    yield extra, "K", (beyond, other)
                if role in ROLES:
                    yield REROLE + extra, "R", (beyond, other)


@functools.lru_cache(maxsize=20_000)
def cheapest_edits(turns: str, first: int = START, last: tuple[int, ...] = (START, ASSISTANT)) -> Path | None:
    """Cost and edits (K, R, D, I in order) of the best way through ``turns``.

    A turn is the initial of its role, in upper case if its text is cut off, ``-``
    if it has to go, and ``x`` for a role that cannot stay. ``first`` and ``last``
    are the roles written before and after. None if no way leads there.
    """
    best: list[dict[Node, Path]] = [{(0, first): (0, "")}, {(len(turns), role): (0, "") for role in last}]
    heaps = [[(0, 0, node) for node in side] for side in best]
    done: list[set[Node]] = [set(), set()]
    met = float("inf")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= met:
        back = heaps[1][0][0] < heaps[0][0][0]
        cost, _, node = heapq.heappop(heaps[back])
        if node in done[back]:
            continue
        done[back].add(node)
        edits = best[back][node][1]
        for step, edit, other in _steps(turns, node, back):
            found = cost + step, edit + edits if back else edits + edit
            if other not in best[back] or found < best[back][other]:
                best[back][other] = found
                # keeping is free: ties are taken in reading order, so that a node is final when it is taken
                heapq.heappush(heaps[back], (found[0], len(turns) - other[0] if back else other[0], other))
                if other in best[not back]:
                    met = min(met, found[0] + best[not back][other][0])
    return min(((there[0] + best[1][node][0], there[1] + best[1][node][1])
                for node, there in best[0].items() if node in best[1]), default=None)


def repair_plan(turns: str, block_turns: int = BLOCK_TURNS) -> Path:
    """``cheapest_edits`` of a conversation of any length."""
    if len(turns) <= block_turns:
        return cheapest_edits(turns)
    ways = [{(first, last): path for first in range(4) for last in range(4)
             if (path := cheapest_edits(turns[at:at + block_turns], first, (last,)))} for at in range(0, len(turns), block_turns)]
    while len(ways) > 1:
        ways = [_joined(*ways[at:at + 2]) if at + 1 < len(ways) else ways[at] for at in range(0, len(ways), 2)]
    return min(ways[0][START, last] for last in (START, ASSISTANT) if (START, last) in ways[0])


def _joined(left: dict[Node, Path], right: dict[Node, Path]) -> dict[Node, Path]:
    """The best ways through two neighbouring blocks."""
    ways: dict[Node, Path] = {}
    for (first, middle), (cost, edits) in left.items():
        for (start, last), (more, then) in right.items():
            if start == middle and (cost + more, edits + then) < ways.get((first, last), (float("inf"), "")):
                ways[first, last] = cost + more, edits + then
    return ways


def _in_order(conversations: DataFrame) -> DataFrame:
    """Turns with nulls of role and text as one space, and ``digest``, which orders turns of equal number and role."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                                F.unhex(F.md5(text.cast("binary"))).alias("digest"))


def _text_fault() -> Column:
    return (F.when(~F.col("text").rlike(rf"[^\x20\x09-\x0D]"), "blank")
            .when(~F.col("text").rlike(rf"[.!?]{_SPACE}*\z"), "truncated"))


def inspect(conversations: DataFrame) -> DataFrame:
    """One row per conversation (conv_id, turn, role, text): what is wrong with it and how to repair it.

    ``gaps`` counts turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault: no visible
    character, role and text of an earlier turn, no end mark after the last word.
    ``illegal`` counts neighbours whose roles may not follow each other. ``cost`` and
    ``audit`` are those of the cheapest repair, one letter per edit.

    Turns without a number come first; turns of the same number are ordered by
    role, then by a digest of their text. Null roles and texts count as one space,
    repeated rows as duplicates. Rows without conv_id are one conversation. An
    empty table gives no rows. Other columns are not read.
    """
    key = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groups(batches):
            seen, faults, turns, illegal, numbers, lowest, before = set(), dict.fromkeys(FAULTS, 0), [], 0, 0, None, None
            initial = ""
            for _, turn, role, digest, fault in rows:
                if turn is not None and turn != before:
                    numbers, before, lowest = numbers + 1, turn, turn if lowest is None else lowest
                illegal += bool(turns) and initial + role[:1] not in ("su", "ua", "au")
                initial = role[:1]
                if fault != "blank" and (role, digest) in seen:
                    fault = "duplicate"
                seen.add((role, digest))
                if fault:
                    faults[fault] += 1
                kind = initial if initial and initial in "sua" else "x"
                turns.append("-" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
            gaps = before - lowest + 1 - numbers if numbers else 0
            yield conv_id, gaps, *faults.values(), illegal, *repair_plan("".join(turns))

    marks = _in_order(conversations).select("conv_id", "turn", "role", "digest", _text_fault().alias("fault"))
    ordered = marks.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest")
    return ordered.mapInArrow(in_batches(describe, schema), schema)


def repaired(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all ``conversations`` after the edits that ``plans`` (from
    ``inspect``) hold: ``conv_id``, ``place`` (from 0), ``role`` and ``text``.

    Turns of a conversation come one after the other in one partition. Inserted
    turns have an empty text. Conversations of which nothing is left give no rows.
    """
    key = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, place long, role string, text string"

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groups(batches):
            place, last = 0, START
            audit = next(rows)[1]  # the plan comes before the turns
            for letter in audit:
                role, text = ("", "") if letter == "I" else next(rows)[2:]
                if letter == "D":
                    continue
                if letter != "K":
                    role = ROLES["a" if last == USER else "u"]
                last = WRITES[role[0], last]
                yield conv_id, place, role, text
                place += 1

    turns = _in_order(conversations).withColumn("audit", F.lit(None).cast("string"))
    first = plans.select("conv_id", "audit").withColumns({c: F.lit(None).cast(turns.schema[c].dataType) for c in ("turn", "role", "text", "digest")})
    ordered = (turns.unionByName(first).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest"))
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(in_batches(edit, schema), schema)


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``inspect`` finds, and the turns after the repair."""
    plans = stored(inspect(conversations), "repair-plans")
    return plans, repaired(conversations, plans)
