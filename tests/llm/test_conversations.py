"""Conversation repair against trying all edits."""

import hashlib
import random
from functools import cache

from paddock.llm.conversations import Decoder, repair_conversations, summarise_repairs

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FULL = {"u": "user", "a": "assistant"}


def expected(rows):
    """The figures of one conversation (``turn``, ``role``, ``text``), from the best of all ways to go on."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i, last, inserted):
        ways = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def go(cost, edit, role, text, *then):
            rest = best(*then)
            ways.append((cost + rest[0], edit + rest[1], (((role, text),) if role is not None else ()) + rest[2]))

        if inserted < 3:
            go(3, "I", FULL[NEXT[last]], "", i, NEXT[last], inserted + 1)
        if i < len(rows):
            _, role, text = rows[i]
            go(4, "D", None, None, i + 1, last, 0)
            if faults[i] in (None, "truncated"):
                more = 3 if faults[i] else 0
                if role[:1] == NEXT[last] or role[:1] == "s" and last == "":
                    go(more, "K", role, text, i + 1, role[0], 0)
                go(more + 3, "R", FULL[NEXT[last]], text, i + 1, NEXT[last], 0)
        return min(ways, key=lambda w: w[:2]) if ways else (10**9, "", ())

    cost, audit, repaired = best(0, "", 0)
    turns = {r[0] for r in rows} - {None}
    initials = [r[1][:1] for r in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())


def test_repairs_equal_all_ways(spark):
    # Made-up conversations for the test, with nulls, blanks, repeats, unknown roles and tied turns.
    rnd = random.Random(3)
    turn = lambda: (rnd.choice([None, 1, 2, 3, 4, 5, 6, 9]), rnd.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]),
                    rnd.choice(["a.", "b", "c!", " ", "d.", "e.", "f.", "g", "h?", None]))
    talks = {2**60 + i: [turn() for _ in range(rnd.randint(1, 12))] for i in range(1500)} | {None: [(1, "user", "a."), (2, "user", "b.")]}
    rows = spark.createDataFrame([(i, *r, "x") for i, talk in talks.items() for r in talk], "conv_id long, turn long, role string, text string, step string")
    found = summarise_repairs(repair_conversations(rows)).collect()
    assert len(found) == len(talks)
    assert {r.conv_id: tuple(r)[1:] for r in found} == {i: expected(talk) for i, talk in talks.items()}


def test_empty_table(spark):
    edits = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert edits.count() == 0 and summarise_repairs(edits).count() == 0


def test_a_long_conversation_leaves_the_tree():
    """Edits become certain a few turns later, so the tree stays small."""
    decoder, edits, behind = Decoder(), "", 0
    for i in range(20_000):
        role = "user" if i % 2 == 0 or i % 97 == 0 else "assistant"
        edits += "".join(e for e, _ in decoder.add({"role": role, "fault": "truncated" if i % 11 == 0 else None}))
        behind = max(behind, i + 1 - len(edits))
    assert behind < 200
    assert len(edits) + len(list(decoder.finish())) >= 20_000
