"""Conversation repair against a search of all edits, on made-up turns."""

import hashlib
import itertools
import random
import re

from provtypes.llm import repair
from provtypes.llm.jobs import repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place long"
ROLES = ["system", "user", "assistant", "user", "assistant", "tool"]
TEXTS = ["Yes.", "No!", "Why?", "and then", "", " \n", "Good. "]


def in_order(rows):
    key = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", hashlib.md5((r[3] or "").encode()).hexdigest())
    return sorted(rows, key=key)


def faults(rows):
    seen, out = set(), []
    for _, _, role, text in rows:
        end = (text or "").rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows, kinds):
    """Tries every edit of every row and every place of inserted turns."""
    def inserted(states):
        grown = dict(states)
        for _ in range(2):
            for (roles, edits), (cost, turns) in list(grown.items()):
                for r in "ua":
                    to = roles + r, edits + "I"
                    if re.fullmatch("s?(ua)*u?", to[0]) and (to not in grown or grown[to][0] > cost + 2):
                        grown[to] = cost + 2, (*turns, ({"u": "user", "a": "assistant"}[r], ""))
        return grown

    states = {("", ""): (0, ())}
    for (_, _, role, text), kind in zip(rows, kinds):
        after = {}
        for (roles, edits), (cost, turns) in inserted(states).items():
            options = [("", "D", 3, None)]
            if kind not in ("blank", "duplicate"):
                extra = kind == "truncated"
                options += [((role or "")[:1], "K", extra, role)] if role else []
                options += [("u", "R", 2 + extra, "user"), ("a", "R", 2 + extra, "assistant")]
            for r, edit, more, name in options:
                if re.fullmatch("s?(ua)*u?", roles + r):
                    to = roles + r, edits + edit
                    new = cost + more, turns if edit == "D" else (*turns, (name, text))
                    after[to] = min(after.get(to, new), new, key=lambda x: x[0])
        # a state's dearer audits can't win: only the grammar's last role matters
        least = {}
        for (roles, _), (cost, _) in after.items():
            mark = roles[-1:]
            least[mark] = min(cost, least.get(mark, cost))
        states = {k: v for k, v in after.items() if v[0] == least[k[0][-1:]]}
    ends = [(cost, edits, turns) for (roles, edits), (cost, turns) in inserted(states).items() if re.fullmatch("(s?(ua)+)?", roles)]
    return min(ends, key=lambda e: e[:2])


def expected(rows):
    rows = in_order(rows)
    kinds = faults(rows)
    cost, audit, turns = cheapest(rows, kinds)
    numbers = [r[1] for r in rows if r[1] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [(a[2] or "")[:1] + (b[2] or "")[:1] for a, b in itertools.pairwise(rows)]
    text = "\n".join(f"{r}:{t}" for r, t in turns)
    return (gaps, *(kinds.count(k) for k in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(text.encode()).hexdigest())


def conversation(rng, conv, length):
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice([*ROLES, None] if rng.random() < 0.2 else ROLES), rng.choice([*TEXTS, None])) for _ in range(length)]
    return rows + rng.choices(rows, k=length // 3)


def talks(seed):
    rng = random.Random(seed)
    return {i: conversation(rng, i, rng.randrange(1, 9)) for i in range(250)}


NAMES = ["conv", "part", "place", "audits", *repair._COUNTS, "first_role", "last_role"]


def test_repairs_equal_a_full_search(spark):
    made = talks(21)
    rows = [(*r, "own", 1) for t in made.values() for r in t] + [(None, 1, "user", "Hi.", "own", 1)]
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: expected(t) for i, t in made.items()}


def test_stretches_join_to_the_same_repair():
    """Stretches of three rows, joined as those of a very long conversation are."""
    for rows in talks(23).values():
        ordered, parts = in_order(rows), []
        for i, (row, kind) in enumerate(zip(ordered, faults(ordered))):
            if i % 3 == 0:
                parts.append(repair.Stretch(range(4)))
            parts[-1].add(row[1], (row[2] or "")[:1], kind == "blank", kind == "duplicate", kind == "truncated")
        assert repair.joined([dict(zip(NAMES, p.row(0, 0, i))) for i, p in enumerate(parts)]) == expected(rows)[:-1]


def test_a_conversation_split_over_tasks(spark):
    """Tens of thousands of turns of one conversation, with every tenth dropped."""
    turns = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(30_000) if i % 10]
    table = spark.createDataFrame([(*t, "own", 1) for t in turns], SCHEMA).repartition(20)
    row = repair_report(table).first()
    stretch = repair.Stretch(range(1))
    for _, turn, role, _ in turns:
        stretch.add(turn, role[:1], False, False, False)
    whole = dict(zip(NAMES, stretch.row(7, 0, 0)))
    assert tuple(row)[1:-1] == repair.joined([whole])
    assert row.gaps == 2999 and row.illegal == 2999


def test_equal_hashes_are_verified():
    def audit(edits):
        at = repair.Audit(None, "")
        for e in edits:
            at = repair.Audit(at, e)
            at.hash = 0  # as if all hashes collided
        return at

    rng = random.Random(22)
    for _ in range(300):
        a, b = ("".join(rng.choices("DK", k=rng.randrange(1, 7))) for _ in range(2))
        assert repair.comes_first(audit(a), audit(b)) == (a < b)
        assert str(audit(a)) == a


def test_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
