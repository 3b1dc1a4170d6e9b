"""Repairing the turns of conversations with the cheapest edits.

A sound conversation may open with a system turn, and then users and assistants
take turns, the assistant having the last word.  Turns can be kept, given
another role, deleted, or inserted empty, each at a cost.  Which edits are
cheapest is found by the Viterbi algorithm over four states: nothing kept yet,
after a system turn, after a user and after an assistant.

One edit sequence survives per state.  Survivors are the leaves of a tree of
backpointers.  Once all of them descend from one node, the edits up to there are
certain and leave the tree, so memory holds the open part of one conversation,
whatever its length.  Of equally cheap sequences the one that sorts first wins.
Two open sequences that cover the same turns never begin one another, so their
order never changes once they differ; it is carried along as the survivors'
order, which compares whole sequences at the price of one character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for a truncated turn that stays
OPEN, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
SPACE = " \t\n\x0b\f\r"
# The role that comes next, and what it costs to end the conversation, by state.
_NEXT = {OPEN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_CLOSING = {OPEN: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# LEAD[i][j]: whatever follows costs at most so much more from state i than from state j.
LEAD = {OPEN: {SYSTEM: 0, USER: 3, ASSISTANT: 0}, SYSTEM: {OPEN: 6, USER: 3, ASSISTANT: 6},
        USER: {OPEN: 7, SYSTEM: 3, ASSISTANT: 3}, ASSISTANT: {OPEN: 4, SYSTEM: 0, USER: 3}}


def _moves(state: int, initial: str, fault: str | None) -> list[tuple[int, str, int]]:
    """(cost, edits, next state) of every sensible way past a turn, insertions before it included."""
    out = [(COSTS[DELETE], DELETE, state)]
    if fault in ("blank", "duplicate"):
        return out
    more = TRUNCATED_COST if fault == "truncated" else 0
    for inserted in range(3 if state in (OPEN, SYSTEM) else 2):
        before, cost = INSERT * inserted, COSTS[INSERT] * inserted + more
        role = _INITIALS.get(initial)
        if role == _NEXT[state] or role == SYSTEM and state == OPEN:
            out.append((cost + COSTS[KEEP], before + KEEP, role))
        out.append((cost + COSTS[REROLE], before + REROLE, _NEXT[state]))
        state = _NEXT[state]
    return out


MOVES = {(state, initial, fault): _moves(state, initial, fault) for state in range(4) for initial in ["s", "u", "a", ""]
         for fault in (None, "blank", "duplicate", "truncated")}


class _Node:
    """Edits at one turn, in the tree of backpointers."""

    __slots__ = ("parent", "children", "edits", "turn")

    def __init__(self, parent: _Node | None, edits: str, turn: dict | None):
        self.parent, self.children, self.edits, self.turn = parent, [], edits, turn
        if parent:
            parent.children.append(self)

    def release(self) -> None:
        """Take the node, and those that then lead nowhere, out of the tree."""
        node = self
        while node.parent and not node.children:
            node.parent.children.remove(node)
            node = node.parent


class Decoder:
    """The cheapest edits of one conversation, given turn by turn."""

    def __init__(self):
        self.root = _Node(None, "", None)
        self.survivors = [(OPEN, 0, self.root)]  # in the order of their edits

    def add(self, turn: dict) -> Iterator[tuple[str, dict | None]]:
        """Take the next turn (with ``role`` and ``fault``); yields the edits, with their turns, that are certain by now."""
        initial = turn["role"][:1] if turn["role"][:1] in _INITIALS else ""
        best: dict[int, tuple] = {}
        for order, (state, cost, _) in enumerate(self.survivors):
            for added, edits, after in MOVES[state, initial, turn["fault"]]:
                way = (cost + added, order, edits)
                if after not in best or way < best[after]:
                    best[after] = way
        alive = [(order, edits, state, cost) for state, (cost, order, edits) in best.items()
                 if not any(cost > best[other][0] + lead for other in best if (lead := LEAD[other].get(state)) is not None)]
        before = [node for *_, node in self.survivors]
        self.survivors = [(state, cost, _Node(before[order], edits, turn)) for order, edits, state, cost in sorted(alive)]
        for node in before:
            node.release()
        yield from self._certain()

    def finish(self) -> Iterator[tuple[str, dict | None]]:
        """The remaining edits."""
        ends = [(cost + COSTS[INSERT] * len(_CLOSING[state]), order) for order, (state, cost, _) in enumerate(self.survivors)]
        chosen = min(ends)[1]
        for order, (_, _, node) in enumerate(self.survivors):
            if order != chosen:
                node.release()
        yield from self._certain()
        yield from ((INSERT, None) for _ in _CLOSING[self.survivors[chosen][0]])

    def _certain(self) -> Iterator[tuple[str, dict | None]]:
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            for edit in self.root.edits:
                yield edit, None if edit == INSERT else self.root.turn


def turn_faults(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``fault``, each conversation's turns in order in one partition.

    The first of these that holds: ``blank`` (nothing but white space),
    ``duplicate`` (role and text came before) or ``truncated`` (the last
    character but white space doesn't end a sentence); else null.
    """
    rows = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(end == "", "blank").when(F.col("seen") > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (rows.withColumn("seen", seen).withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "turn", "role", "text", "seen").drop("seen"))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits that repair every conversation at the least cost, in order.

    One row per edit: ``conv_id``, ``step`` (from 0), ``edit`` (K keep, R give
    another role, D delete, I insert), ``turn``, ``role``, ``text`` and ``fault``
    of the turn (null for an insertion, whose text is empty), and ``new_role``,
    null where the turn goes.  Turns are taken by ``turn``, nulls first, and by
    role and text where that is equal.  Null roles and texts are empty.  Rows
    without an id are one conversation.  Repeated rows are duplicates.  Other
    columns are ignored; an empty table gives an empty result.
    """
    faults = turn_faults(conversations)
    types = dict(faults.dtypes)
    schema = StructType.fromDDL(f"conv_id {types['conv_id']}, step long, edit string, turn {types['turn']}, role string, text string, "
                                "fault string, new_role string")
    arrow = to_arrow_schema(schema)

    def edited(conv_id, edits: Iterator[tuple[str, dict | None]], place: dict) -> Iterator[dict]:
        for edit, turn in edits:
            role = None
            if edit in (REROLE, INSERT):
                role = ROLES[_NEXT[place["state"]]]
            elif edit == KEEP:
                role = turn["role"]
            if role is not None:
                place["state"] = _INITIALS[role[0]]
            yield {**(turn or {}), "conv_id": conv_id, "step": place["step"], "edit": edit, "new_role": role}
            place["step"] += 1

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = conv_id = place = None
        for batch in batches:
            out = []
            for turn in batch.to_pylist():
                if decoder is None or turn["conv_id"] != conv_id:
                    if decoder:
                        out += edited(conv_id, decoder.finish(), place)
                    decoder, conv_id, place = Decoder(), turn["conv_id"], {"state": OPEN, "step": 0}
                out += edited(conv_id, decoder.add(turn), place)
            yield pa.RecordBatch.from_pylist(out, arrow)
        if decoder:
            yield pa.RecordBatch.from_pylist(list(edited(conv_id, decoder.finish(), place)), arrow)

    return faults.mapInArrow(repair, schema)


class _Summary:
    """The figures of one conversation, from its edits in order."""

    def __init__(self, conv_id):
        self.figures = {"conv_id": conv_id, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
        self.audit, self.digest, self.kept = [], hashlib.sha256(), 0
        self.first = self.last = self.initial = None

    def add(self, row: dict) -> None:
        figures, edit = self.figures, row["edit"]
        self.audit.append(edit)
        figures["cost"] += COSTS[edit]
        if edit != INSERT:
            if row["fault"]:
                figures[row["fault"]] += 1
                if row["fault"] == "truncated" and edit != DELETE:
                    figures["cost"] += TRUNCATED_COST
            initial, turn = row["role"][:1], row["turn"]
            figures["illegal"] += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if turn is not None:
                figures["gaps"] += turn - self.last - 1 if self.last is not None and turn > self.last else 0
                self.last = turn
        if edit != DELETE:
            self.digest.update(("\n" * (self.kept > 0) + f"{row['new_role']}:{row['text'] or ''}").encode())
            self.kept += 1

    def result(self) -> dict:
        return self.figures | {"audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, given as it returns them.

    ``gaps`` (turn numbers missing between the first and the last), the number
    of ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal``
    neighbours (roles that may not follow each other), the ``cost`` of all edits,
    their letters (``audit``), and the SHA-256 of the repaired lines ``role:text``.
    """
    schema = StructType.fromDDL(f"conv_id {dict(edits.dtypes)['conv_id']}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                "cost long, audit string, repaired_sha256 string")
    arrow = to_arrow_schema(schema)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if held is None or row["step"] == 0:
                    if held:
                        out.append(held.result())
                    held = _Summary(row["conv_id"])
                held.add(row)
            yield pa.RecordBatch.from_pylist(out, arrow)
        if held:
            yield pa.RecordBatch.from_pylist([held.result()], arrow)

    return edits.mapInArrow(summarise, schema)
