"""Repair of conversations whose turns don't alternate.

A repaired conversation has a system turn or none, then user and assistant turns
in alternation, ending with an assistant turn; or no turns at all.  Every row is
kept (``K``), given another role (``R``) or deleted (``D``), and empty turns may be
inserted (``I``).  The audit of a conversation is the string of its edits: the
cheapest one, and of equally cheap ones the first in ASCII order.

A dynamic program walks over the rows with one best audit for each state of the
role grammar.  Audits are persistent: each edit is a node that points to the one
before it, so all audits share their common beginnings.  Equally cheap audits are
compared by their longest common prefix, searched with ancestors at distances of
powers of two and rolling hashes.

Rows are range-partitioned by conversation and order, so a conversation of any
length is split over tasks.  A task solves its stretches of rows for every state
they may start in, and one small table of these solutions gives the audits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provtypes.operators.lineage import materialise

#: Costs of the edits; a row that breaks off costs 1 more unless it is deleted.
RENAME, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

#: Rows that one program walks over; longer stretches are put together afterwards.
BLOCK = 4096

#: States of the role grammar: nothing yet, or the role of the last turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The states that a turn of each role may follow, and the state it leads to.
FOLLOWS = {"s": ((NOTHING,), SYSTEM), "u": ((NOTHING, SYSTEM, ASSISTANT), USER), "a": ((USER,), ASSISTANT)}
LEGAL = {"su", "ua", "au"}

SPACES = " \t\n\x0b\x0c\r"

_HASH_PRIME, _HASH_BASE = (1 << 61) - 1, 0x2545F4914F6CDD1D


class Audit:
    """An edit and all before it.  ``up[i]`` is the audit ``2**i`` edits shorter."""

    __slots__ = ("edit", "length", "hash", "up")

    def __init__(self, before: Audit | None, edit: str):
        self.edit = edit
        if before is None:
            self.length, self.hash, self.up = 0, 0, ()
            return
        self.length = before.length + 1
        self.hash = (before.hash * _HASH_BASE + ord(edit)) % _HASH_PRIME
        up = [before]
        while len(up[-1].up) >= len(up):
            up.append(up[-1].up[len(up) - 1])
        self.up = up

    def cut(self, length: int) -> Audit:
        """The first ``length`` edits."""
        at = self
        while at.length > length:
            at = at.up[(at.length - length).bit_length() - 1]
        return at

    def __str__(self) -> str:
        edits, at = [], self
        while at.length:
            edits.append(at.edit)
            at = at.up[0]
        return "".join(reversed(edits))


def _parting(a: Audit, b: Audit) -> tuple[Audit, Audit] | None:
    """Where two audits of equal length first differ, ``None`` if they are equal."""
    ends = a, b
    if a.hash != b.hash:
        for i in reversed(range(len(a.up))):
            if i < len(a.up) and a.up[i].hash != b.up[i].hash:
                a, b = a.up[i], b.up[i]
        ends = a.up[0], b.up[0]
        parting = a, b
    else:
        parting = None
    # equal hashes are verified: a different edit further back comes first
    a, b = ends
    while a is not b:
        if a.edit != b.edit:
            parting = a, b
        a, b = (a.up[0], b.up[0]) if a.length else (a, a)
    return parting


def comes_first(a: Audit, b: Audit) -> bool:
    """Whether ``a`` stands before ``b`` in ASCII order."""
    shared = min(a.length, b.length)
    parting = _parting(a.cut(shared), b.cut(shared))
    return parting[0].edit < parting[1].edit if parting else a.length < b.length


Best = list[tuple[int, Audit] | None]


def _better(best: tuple[int, Audit] | None, cost: int, before: Audit, edit: str) -> tuple[int, Audit]:
    """The cheaper of an audit and another one with one more edit."""
    if best is None or cost < best[0]:
        return cost, Audit(before, edit)
    if cost == best[0]:
        other = Audit(before, edit)
        if comes_first(other, best[1]):
            return cost, other
    return best


def with_inserts(best: Best) -> Best:
    """The best audits after inserting any number of turns.  Among audits of one
    cost and the same rows none continues another, as every insert costs."""
    best = list(best)
    for role in "ua":
        sources, to = FOLLOWS[role]
        for state in sources:
            if best[state] is not None:
                best[to] = _better(best[to], best[state][0] + INSERT, best[state][1], "I")
    return best


def after_row(best: Best, initial: str, must_go: bool, truncated: bool) -> Best:
    """The best audits after one more row."""
    best = with_inserts(best)
    after: Best = [None] * 4
    if not must_go:
        extra = TRUNCATED if truncated else 0
        for role, (sources, to) in FOLLOWS.items():
            if role != initial and role == "s":
                continue
            cost, edit = (extra, "K") if role == initial else (extra + RENAME, "R")
            for state in sources:
                if best[state] is not None:
                    after[to] = _better(after[to], best[state][0] + cost, best[state][1], edit)
    for state in range(4):
        if best[state] is not None:
            after[state] = _better(after[state], best[state][0] + DELETE, best[state][1], "D")
    return after


# ----------------------------------------------------------------- the rows


def _turn_keys(key: str, turn: str, role: str, text: str) -> list[Column]:
    """The columns that order a conversation's rows; equal rows are equal in all."""
    return [F.col(key).alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.md5(F.coalesce(text, F.lit("")).cast("binary")).alias("digest")]


ORDER = ["conv", "turn", "role", "digest"]


def _row_table(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One small row for each distinct turn, with ``copies`` and its faults."""
    end = F.rtrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    rows = turns.where(F.col(key).isNotNull()).select(
        *_turn_keys(key, turn, role, text), (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
    )
    distinct = materialise(rows.groupBy(*ORDER, "blank", "truncated").agg(F.count("*").alias("copies")), "turns")
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    # only texts that come back in another turn have an earlier one
    first = distinct.groupBy("conv", "role", "digest").agg(F.min(place).alias("first"), F.count("*").alias("turns")).where("turns > 1").drop("turns")
    return distinct.join(first, ["conv", "role", "digest"], "left").select(
        *ORDER, "blank", "truncated", "copies", F.coalesce(F.col("first") < place, F.lit(False)).alias("seen"),
    )


class Stretch:
    """The rows of one conversation that a program walks over, solved for each
    state in ``starts``, with what its neighbours need to count faults."""

    def __init__(self, starts: range):
        root = Audit(None, "")
        self.best = {s: [(0, root) if s == state else None for state in range(4)] for s in starts}
        self.rows = self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first_turn = self.last_turn = None
        self.first_role = self.last_role = ""

    def add(self, turn: int | None, initial: str, blank: bool, seen: bool, truncated: bool) -> None:
        if not self.rows:
            self.first_role = initial
        elif self.last_role + initial not in LEGAL:
            self.illegal += 1
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        self.rows, self.last_role = self.rows + 1, initial
        self.blank += blank
        self.duplicate += seen and not blank
        self.truncated += truncated and not seen and not blank
        for start, best in self.best.items():
            self.best[start] = after_row(best, initial, blank or seen, truncated)

    def row(self, conv: object, part: int, place: int) -> tuple:
        audits = [
            (start, state, found[0], str(found[1])) for start, best in self.best.items() for state, found in enumerate(best) if found is not None
        ]
        return (
            conv, part, place, [dict(zip(("start", "state", "cost", "audit"), a)) for a in audits], self.blank, self.duplicate, self.truncated,
            self.illegal, self.turns, self.first_turn, self.last_turn, self.first_role, self.last_role,
        )


_COUNTS = ["blank", "duplicate", "truncated", "illegal", "turns", "first_turn", "last_turn"]
_STRETCHES = "part int, place int, audits array<struct<start: int, state: int, cost: long, audit: string>>, " + ", ".join(
    [*(f"{c} long" for c in _COUNTS), "first_role string", "last_role string"]
)
_ITEM = pa.struct([("start", pa.int32()), ("state", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])
_STRETCH_TYPES = [pa.int32(), pa.int32(), pa.list_(_ITEM), *[pa.int64()] * 7, pa.string(), pa.string()]


def _table(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, place = TaskContext.get().partitionId(), 0
    at, stretch, done, types = None, None, [], []
    names = ["conv", "part", "place", "audits", *_COUNTS, "first_role", "last_role"]
    for batch in batches:
        types = [batch.schema[0].type, *_STRETCH_TYPES]
        for conv, turn, role, _, blank, truncated, copies, seen in zip(*(c.to_pylist() for c in batch.columns)):
            for copy in range(copies):
                if stretch is None or conv != at or stretch.rows == BLOCK:
                    if stretch is not None:
                        done.append(stretch.row(at, part, place))
                        place += 1
                    # the first rows of a task may go on with a conversation of the task before it
                    stretch = Stretch(range(4) if stretch is None or conv == at else range(1))
                    at = conv
                stretch.add(turn, role[:1], blank, seen or copy > 0, truncated)
        if len(done) > 1000:
            yield _table(done, types, names)
            done = []
    if stretch is not None:
        yield _table([*done, stretch.row(at, part, place)], types, names)


def joined(stretches: list[dict]) -> tuple:
    """A conversation's faults, cost and audit from its stretches in order."""
    best, settled = {NOTHING: (0, "")}, []
    total = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0)
    first = last = role = None
    for s in stretches:
        for name in total:
            total[name] += s[name]
        total["turns"] -= last is not None and s["first_turn"] == last
        total["illegal"] += role is not None and role + s["first_role"] not in LEGAL
        role = s["last_role"]
        first = s["first_turn"] if first is None else first
        last = last if s["last_turn"] is None else s["last_turn"]
        after: dict[int, tuple[int, str]] = {}
        for a in s["audits"]:
            if a["start"] in best:
                cost, edits = best[a["start"]]
                found = cost + a["cost"], edits + a["audit"]
                after[a["state"]] = min(found, after.get(a["state"], found))
        # what all audits share is settled, so the strings compared stay short
        low, high = min(e for _, e in after.values()), max(e for _, e in after.values())
        shared = next((i for i, (x, y) in enumerate(zip(low, high)) if x != y), len(low))
        settled.append(low[:shared])
        best = {state: (cost, edits[shared:]) for state, (cost, edits) in after.items()}
    ends = [best[s] for s in (NOTHING, ASSISTANT) if s in best]
    ends += [(best[s][0] + INSERT * n, best[s][1] + "I" * n) for s, n in ((SYSTEM, 2), (USER, 1)) if s in best]
    cost, edits = min(ends)
    gaps = 0 if first is None else last - first + 1 - total["turns"]
    return gaps, total["blank"], total["duplicate"], total["truncated"], total["illegal"], cost, "".join(settled) + edits


AUDITED = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, held = None, []
    types = []
    for batch in batches:
        types = [batch.schema[0].type, *[pa.int64()] * 6, pa.string()]
        done = []
        for row in batch.to_pylist():
            if held and row["conv"] != at:
                done.append((at, *joined(held)))
                held = []
            at = row["conv"]
            held.append(row)
        if done:
            yield _table(done, types, ["conv", *AUDITED])
    if held:
        yield _table([(at, *joined(held))], types, ["conv", *AUDITED])


def audits(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The faults and the cheapest repair of every conversation in ``turns``:
    ``key, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    ``gaps`` counts the turn numbers missing between the first and the last one.
    Each row counts once as ``blank`` (no text but white space), ``duplicate`` (role
    and text seen earlier in the conversation) or ``truncated`` (its end is no full
    stop, exclamation or question mark); blank and duplicate rows must be deleted.
    ``illegal`` counts neighbouring roles that may not follow each other.

    Rows stand by turn, null first; rows of one turn by role and a hash of the text.
    Roles are known by their first letter; a null or other role must be changed or
    deleted.  A null text is blank.  Rows without a ``key`` belong to no conversation
    and are left out.  An empty table gives no rows."""
    rows = _row_table(turns, key, turn, role, text)
    kind = rows.schema["conv"].dataType.simpleString()
    ordered = rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).select(*ORDER, "blank", "truncated", "copies", "seen")
    stretches = ordered.mapInArrow(_stretches, f"conv {kind}, {_STRETCHES}")
    whole = stretches.repartition("conv").sortWithinPartitions("conv", "part", "place")
    found = whole.mapInArrow(_audits, f"conv {kind}, " + ", ".join(f"{c} long" for c in AUDITED[:-1]) + ", audit string")
    return found.withColumnRenamed("conv", key)


# --------------------------------------------------------------- the repair


def _applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, edits, done, state, place = None, "", 0, NOTHING, 0

    def emit(edit: str, role: str, text: str) -> tuple:
        nonlocal state, place
        if edit != "K":
            role = "assistant" if state == USER else "user"
        state, place = FOLLOWS[role[:1]][1], place + 1
        return at, place, edit, role, text

    types = []
    for batch in batches:
        types = [batch.schema[0].type, pa.int64(), pa.string(), pa.string(), pa.string()]
        out = []
        for conv, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text"))):
            if audit is not None:
                out += [emit("I", "", "") for _ in edits[done:]]
                at, edits, done, state, place = conv, audit, 0, NOTHING, 0
                continue
            while edits[done] == "I":
                out.append(emit("I", "", ""))
                done += 1
            if edits[done] != "D":
                out.append(emit(edits[done], role, text))
            done += 1
        if out:
            yield _table(out, types, ["conv", "place", "edit", "role", "text"])
    if edits[done:]:
        yield _table([emit("I", "", "") for _ in edits[done:]], types, ["conv", "place", "edit", "role", "text"])


def repaired(turns: DataFrame, found: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The repaired conversations: ``key, place`` (from 1)``, edit, role, text``,
    without the deleted rows.  ``found`` is the result of :func:`audits` for
    ``turns``.  The rows of a conversation stand together and in order."""
    heads = found.select(F.col(key).alias("conv"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("digest"), "audit", F.lit("").alias("text"))
    rows = turns.where(F.col(key).isNotNull()).select(
        *_turn_keys(key, turn, role, text), F.lit(1).alias("kind"), F.lit(None).cast("string").alias("audit"), F.coalesce(text, F.lit("")).alias("text"),
    )
    stream = heads.unionByName(rows).repartition("conv").sortWithinPartitions("conv", "kind", "turn", "role", "digest")
    kind = stream.schema["conv"].dataType.simpleString()
    return stream.mapInArrow(_applied, f"conv {kind}, place long, edit string, role string, text string").withColumnRenamed("conv", key)
