"""Conversation repair against a search over all edits.  The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from phylloscope.llm import dialogue

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def faults(turns):
    """The first fault of each turn, in order of the turns."""
    found, seen = [], set()
    for _, role, text in turns:
        bare = text.rstrip(" \t\n\v\f\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else
                     "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, audit, lines) of the best repair among all, with up to two inserted turns at each gap."""
    inserts = ["", "u", "a", "ua", "au"]
    paths = [(0, "", (), "")]
    for (_, role, text), fault in zip(turns, faults(turns)):
        edits = [("D", None, None)]
        if fault not in ("blank", "duplicate"):
            edits += [("K", role, role[:1] or "?"), ("R", "user", "u"), ("R", "assistant", "a")]
        extra = 1 if fault == "truncated" else 0
        grown = []
        for cost, audit, lines, initials in paths:
            for added, (edit, new, initial) in product(inserts, edits):
                new_lines = lines + tuple({"u": "user:", "a": "assistant:"}[r] for r in added)
                grown.append((cost + 2 * len(added) + COSTS[edit] + (extra if new is not None else 0),
                              audit + "I" * len(added) + edit,
                              new_lines + ((f"{new}:{text}",) if new is not None else ()),
                              initials + added + (initial if new is not None else "")))
        # Only starts of legal conversations go on.
        paths = [p for p in grown if re.fullmatch("s?(ua)*u?", p[3])]
    ends = [(c + 2 * len(a), u + "I" * len(a), l + tuple({"u": "user:", "a": "assistant:"}[r] for r in a), i + a)
            for c, u, l, i in paths for a in inserts]
    return min(e for e in ends if re.fullmatch("(s?(ua)+)?", e[3]))[:3]


def made_up_conversations():
    rng = random.Random(4)
    rows = []
    for conversation in range(120):
        for number in range(rng.randint(1, 4)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""])
            text = rng.choice(["Yes.", "No!", "Well", " ", "", f"Text {number}?", "é ü.  "])
            rows.append((conversation, number * rng.choice([1, 1, 2]), role, text))
    return rows


def test_equals_a_search_over_all_edits(spark):
    rows = made_up_conversations()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in dialogue.repair_conversations(frame).collect()}
    assert len(got) == 120
    for one, found in got.items():
        turns = sorted(r[1:] for r in rows if r[0] == one)
        cost, audit, lines = cheapest(turns)
        assert (found.cost, found.audit) == (cost, audit), turns
        assert found.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        known = faults(turns)
        assert [found.blank, found.duplicate, found.truncated] == [
            known.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for _, role, _ in turns]
        assert found.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {n for n, _, _ in turns}
        assert found.gaps == max(numbers) - min(numbers) + 1 - len(numbers)


def test_written_turns_have_the_reported_digest(spark):
    frame = spark.createDataFrame(made_up_conversations(), "conv_id long, turn long, role string, text string")
    repairs = dialogue.repair_conversations(frame)
    turns = dialogue.repaired_turns(frame, repairs)
    lines = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "role", "text"))),
                                     lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    written = {r.conv_id: r.digest for r in turns.groupBy("conv_id").agg(F.sha2(lines, 256).alias("digest")).collect()}
    empty = hashlib.sha256().hexdigest()
    assert all(written.get(r.conv_id, empty) == r.repaired_sha256 for r in repairs.collect())
    assert written


def test_odd_rows(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hello."), (1, None, "user", "Hello."),
            (1, None, "user", "Hello."), (1, 3, "assistant", "Yes."), (2, 0, "user", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "1 AS _key", "2 AS cost")
    got = {r.conv_id: r for r in dialogue.repair_conversations(frame).collect()}
    assert (got[None].audit, got[None].blank) == ("DKI", 1)
    assert (got[1].audit, got[1].gaps, got[1].duplicate) == ("KDK", 0, 1)
    assert (got[2].audit, got[2].cost) == ("D", 3)
    assert dialogue.repair_conversations(frame.limit(0)).count() == 0


@pytest.mark.parametrize("role", ["user", "tool"])
def test_a_long_conversation_is_read_once(role):
    repair = dialogue.Repair()
    for number in range(30_000):
        repair.read(number, role, f"Turn {number}.", None)
    result = repair.result()
    # Every second turn gets the other role, or every turn a role of its own.
    assert result[5] == (30_000 if role == "user" else 60_000)
    assert len(result[6]) == 30_000
