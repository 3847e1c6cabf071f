"""Repair the turn structure of conversations: an optional system turn, then user and assistant in turn.

A generalised LR parser reads the roles of a conversation in order.  At every
turn it may keep, rerole or delete the turn or insert an empty one before it,
each at a cost, so several parses go on side by side.  They share a
graph-structured stack: parses that reach the same top after the same turn are
merged, and only the one with the smallest (cost, audit) goes on.  The audit is
the string of the edits' initials, so equal costs have one defined winner.
The grammar leaves at most four tops, so a conversation of any length is
repaired in one pass and in little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"

# Costs of the edits, by initial: Keep, Rerole, Delete, Insert.
COST = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1  # for a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}  # those that an edit can give

# s, u and a are turns; U is a conversation that ends with a user's turn, T one that is complete.
GRAMMAR = {("u",): "U", ("s", "u"): "U", ("T", "u"): "U", ("U", "a"): "T"}
COMPLETE = ((), ("T",))

Stack = tuple[str, ...]


@lru_cache(maxsize=None)
def shift(stack: Stack, turn: str) -> Stack | None:
    """The stack after reading one turn and all reductions, or None if no conversation goes on so."""
    stack += (turn,)
    for start in range(len(stack)):
        if stack[start:] in GRAMMAR:
            stack = stack[:start] + (GRAMMAR[stack[start:]],)
            break
    return stack if any(right[:len(stack)] == stack for right in GRAMMAR) else None


class Step(NamedTuple):
    """Edits around one turn that lead from one stack to another."""

    stack: Stack
    cost: int
    edits: str
    written: tuple[str, ...]  # roles of written turns by initial; "-" is the turn with its own role


@lru_cache(maxsize=None)
def _insertions(stack: Stack) -> list[Step]:
    """Up to two inserted turns; more would only come back to a stack reached before."""
    found = [Step(stack, 0, "", ())]
    for step in found:
        if len(step.edits) < 2:
            found += [Step(after, step.cost + COST["I"], step.edits + "I", (*step.written, f"+{role}"))
                      for role in ROLES if (after := shift(step.stack, role)) is not None]
    return found


@lru_cache(maxsize=None)
def steps(stack: Stack, role: str, fault: str) -> list[Step]:
    """The cheapest edits over one turn from ``stack`` to each stack that can follow."""
    best: dict[Stack, Step] = {}
    for before in _insertions(stack):
        edits = [("D", before.stack, ())]
        if fault not in ("blank", "duplicate"):
            edits += [("K", shift(before.stack, role), ("-",))]
            edits += [("R", shift(before.stack, new), (new,)) for new in ROLES]
        for edit, after, written in edits:
            if after is not None:
                cost = before.cost + COST[edit] + (TRUNCATED_COST if fault == "truncated" and written else 0)
                step = Step(after, cost, before.edits + edit, before.written + written)
                if after not in best or step[1:3] < best[after][1:3]:
                    best[after] = step
    return list(best.values())


class Parse(NamedTuple):
    """The best parse that ends in one stack."""

    cost: int
    rank: int  # among the audits of the parses at hand
    audit: tuple  # (earlier part, latest edits): parses share their earlier parts
    digest: object  # SHA-256 over the turns written so far


def _grown(audit: tuple, edits: str) -> tuple:
    return (audit, edits) if len(audit[1]) >= 4096 else (audit[0], audit[1] + edits)


def _whole(audit: tuple) -> str:
    parts = []
    while audit is not None:
        parts.append(audit[1])
        audit = audit[0]
    return "".join(reversed(parts))


def _written(digest, first: bool, roles: tuple[str, ...], role: str, text: str):
    """The digest after more turns, each on a line of its own as ``role:text``."""
    if not roles:
        return digest
    lines = [f"{ROLES[r[1]]}:" if r[0] == "+" else f"{role if r == '-' else ROLES[r]}:{text}" for r in roles]
    digest = digest.copy()
    digest.update((("" if first else "\n") + "\n".join(lines)).encode())
    return digest


class Repair:
    """One conversation, read turn by turn."""

    def __init__(self) -> None:
        self.parses = {(): Parse(0, 0, (None, ""), hashlib.sha256())}
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.numbers = 0
        self.lowest = self.highest = self.last_role = None

    def read(self, number: int | None, role: str, text: str, fault: str | None) -> None:
        initial = role[:1]
        if self.last_role is not None and self.last_role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last_role = initial
        if number is not None and number != self.highest:
            self.lowest = number if self.lowest is None else self.lowest
            self.highest, self.numbers = number, self.numbers + 1
        if fault:
            self.faults[fault] += 1
        # Both edits and audits at one turn are complete codes: none is the start of another.  So
        # audits compare like the earlier audits, and only if those are equal like the new edits.
        best: dict[Stack, tuple] = {}
        for stack, parse in self.parses.items():
            for step in steps(stack, initial, fault or ""):
                found = (parse.cost + step.cost, parse.rank, step.edits)
                if step.stack not in best or found < best[step.stack][0]:
                    best[step.stack] = found, stack, step.written
        ranks = {edits: rank for rank, edits in enumerate(sorted(found[1:] for found, _, _ in best.values()))}
        self.parses = {
            stack: Parse(found[0], ranks[found[1:]], _grown(self.parses[before].audit, found[2]),
                         _written(self.parses[before].digest, not before, written, role, text))
            for stack, (found, before, written) in best.items()}

    def result(self) -> tuple:
        ends = [(parse.cost + end.cost, parse.rank, end.edits, end.written, stack)
                for stack, parse in self.parses.items() for end in _insertions(stack) if end.stack in COMPLETE]
        cost, _, edits, written, stack = min(ends)
        parse = self.parses[stack]
        gaps = 0 if self.lowest is None else self.highest - self.lowest + 1 - self.numbers
        return (gaps, *self.faults.values(), self.illegal, cost, _whole(parse.audit) + edits,
                _written(parse.digest, not stack, written, "", "").hexdigest())


def checked_turns(turns: DataFrame, key: str, number: str, role: str, text: str) -> DataFrame:
    """``_key``, ``_number``, ``_role``, ``_text`` and ``_fault`` of every turn; NULL text and role are empty."""
    rows = turns.select(F.col(key).alias("_key"), F.col(number).cast("long").alias("_number"),
                        F.coalesce(F.col(role), F.lit("")).alias("_role"),
                        F.coalesce(F.col(text), F.lit("")).alias("_text"))
    trimmed = F.rtrim("_text", F.lit(WHITE_SPACE))
    earlier = F.row_number().over(Window.partitionBy("_key", "_role", "_text").orderBy("_number")) > 1
    return rows.withColumn("_earlier", earlier).select(
        "_key", "_number", "_role", "_text",
        F.when(trimmed == "", "blank").when(F.col("_earlier"), "duplicate")
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated").alias("_fault"))


def _order() -> list:
    """Order of a conversation's turns; of equal turns the original comes first."""
    return [F.col("_number"), F.col("_role"), F.col("_text"), F.coalesce(F.col("_fault"), F.lit("")) == "duplicate"]


def repair_conversations(turns: DataFrame, key: str = "conv_id", number: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row for each conversation: its faults and its cheapest repair.

    The turns of a conversation are taken by ``number``, NULL first, then by role
    and text.  Counted are turns that are ``blank``, a ``duplicate`` of an earlier turn or
    ``truncated`` (no closing ``.``, ``!`` or ``?``), each turn by its first fault; ``gaps``
    in the numbers; and ``illegal`` neighbours.  ``audit`` has the initials of the
    edits (Keep, Rerole, Delete, Insert) and ``cost`` their price; ``repaired_sha256``
    is the digest of the repaired turns as lines ``role:text``.  Roles count by their
    initial.  Blank and repeated turns are always deleted.  A NULL key is a
    conversation of its own; an empty table gives no rows.

    Turns of a conversation are streamed through one task in order, never held together.
    """
    kind = turns.schema[key].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [pa.int64()] * 6 + [pa.string()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, keys, results = None, None, [], []

        def finished() -> pa.RecordBatch:
            columns = list(zip(*results)) or [()] * len(names)
            out = pa.RecordBatch.from_arrays([pa.array(keys, key_type), *map(pa.array, columns, types)],
                                             [key, *names])
            keys.clear()
            results.clear()
            return out

        key_type = pa.null()
        for batch in batches:
            key_type = batch.schema.field(0).type
            for one, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if repair is None or one != current:
                    if repair is not None:
                        keys.append(current)
                        results.append(repair.result())
                    current, repair = one, Repair()
                repair.read(*turn)
            if keys:
                yield finished()
        if repair is not None:
            keys.append(current)
            results.append(repair.result())
            yield finished()

    return (checked_turns(turns, key, number, role, text).repartition("_key")
            .sortWithinPartitions("_key", *_order())
            .mapInArrow(run, f"`{key}` {kind}, " + ", ".join(
                f"{name} {'string' if t == pa.string() else 'long'}" for name, t in zip(names, types))))


def repaired_turns(turns: DataFrame, repairs: DataFrame, key: str = "conv_id", number: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """The turns that ``repairs`` leave: ``key``, ``place`` from 0, ``role`` and ``text``.

    ``repairs`` is the result of :func:`repair_conversations` for the same turns.
    """
    kind = turns.schema[key].dataType.simpleString()
    rows = checked_turns(turns, key, number, role, text).withColumn("_audit", F.lit(None).cast("string"))
    plans = repairs.select(F.col(key).alias("_key"), *[F.lit(None).cast(t).alias(name) for name, t in (
        ("_number", "long"), ("_role", "string"), ("_text", "string"), ("_fault", "string"))],
        F.col("audit").alias("_audit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, stack, place = "", 0, (), 0
        for batch in batches:
            found = []

            def write(one, new_role: str, body: str) -> None:
                nonlocal stack, place
                stack = shift(stack, new_role[:1])
                found.append((one, place, new_role, body))
                place += 1

            def insert(one) -> None:
                nonlocal at
                while audit[at:at + 1] == "I":
                    write(one, ROLES["a" if stack == ("U",) else "u"], "")
                    at += 1

            for one, own_role, body, plan in zip(*(batch.column(k).to_pylist() for k in (0, 2, 3, 5))):
                if plan is not None:
                    audit, at, stack, place = plan, 0, (), 0
                else:
                    edit, at = audit[at], at + 1
                    if edit == "K":
                        write(one, own_role, body)
                    elif edit == "R":
                        write(one, ROLES["a" if stack == ("U",) else "u"], body)
                insert(one)
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (batch.schema.field(0).type, pa.int64(), pa.string(),
                                                          pa.string()))], [key, "place", "role", "text"])

    return (rows.unionByName(plans).repartition("_key")
            .sortWithinPartitions("_key", F.col("_audit").isNull(), *_order())
            .mapInArrow(run, f"`{key}` {kind}, place long, role string, text string"))
