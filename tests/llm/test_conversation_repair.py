"""The conversations here are made up for the tests, their faults included."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from holdfast.llm import conversation_repair
from holdfast.llm.conversation_repair import repair_conversations, report_conversations

WHITE = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = {"": ["u", "s"], "s": ["u"], "u": ["a"], "a": ["u"]}


def faults(lines):
    seen, found = set(), []
    for _, role, text in lines:
        fault = None
        if not text.strip(WHITE):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif text.rstrip(WHITE)[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def cheapest(lines):
    """Every sequence of edits is tried, with at most two inserts before a line."""
    best = {"": (0, "", ())}
    for (_, role, text), fault in zip(lines, faults(lines), strict=True):
        found = defaultdict(list)
        for last, (cost, audit, out) in best.items():
            for _ in range(3):
                found[last].append((cost + 2, audit + "D", out))
                if fault not in ("blank", "duplicate"):
                    late = 5 * (fault == "truncated")
                    if role[:1] in SOUND[last]:
                        found[role[:1]].append((cost + late, audit + "K", (*out, f"{role}:{text}")))
                    for new in ("user", "assistant"):
                        if new[0] in SOUND[last]:
                            found[new[0]].append((cost + 1 + late, audit + "R", (*out, f"{new}:{text}")))
                last, out = ("a", (*out, "assistant:")) if last == "u" else ("u", (*out, "user:"))
                cost, audit = cost + 5, audit + "I"
        best = {last: min(ways) for last, ways in found.items()}
    ends = []
    for last, (cost, audit, out) in best.items():
        lacks = {"s": ("user:", "assistant:"), "u": ("assistant:",)}.get(last, ())
        ends.append((cost + 5 * len(lacks), audit + "I" * len(lacks), (*out, *lacks)))
    return min(ends)


def expected(rows):
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append((turn, " " if role is None else role, " " if text is None else text))
    report = {}
    for conv, lines in conversations.items():
        lines.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        found, turns = faults(lines), {t for t, _, _ in lines if t is not None}
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(lines, lines[1:], strict=False)]
        cost, audit, out = cheapest(lines)
        report[conv] = (
            max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *(found.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, sha256("\n".join(out).encode()).hexdigest(),
        )
    return report


@pytest.mark.parametrize("bits", [14, 1])
def test_equals_all_edits(spark, monkeypatch, bits):
    """With blocks of two lines, conversations span many blocks."""
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", bits)
    rng = random.Random(4)
    rows = []
    for conv in range(400):
        for turn in range(rng.randrange(1, 14)):
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""])
            text = rng.choice(["", " \n", None, "Yes.", "No!", f"said {turn}", f"said {turn}. ", f"é {turn}?\n", "ends. "])
            rows += [(conv if conv else None, rng.choice([turn, turn, turn + 40]) if turn else None, role, text)] * rng.choice([1, 1, 1, 3])
    # Lines of one turn have no order of their own, so each conversation has one for each turn.
    single = {(r[0], r[1]): r for r in rows}
    rows = [r for r in rows if single[r[0], r[1]] == r]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r[0]: tuple(r[1:]) for r in report_conversations(table, table).collect()}
    assert got == expected(rows)


def test_long_conversation(spark, monkeypatch):
    """Many blocks, with many lines cut short or in a wrong role."""
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", 7)
    rows = [(1, t, "user" if t % 5 else "assistant", f"line {t}" + "." * (t % 3)) for t in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = report_conversations(table, table).first()
    assert tuple(got)[1:] == expected(rows)[1]


def test_lost_conversations_and_extra_columns(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", 3, "x"), (1, 1, "user", "Hello.", 3, "x")], SCHEMA + ", place int, line string")
    every = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in report_conversations(rows, every).collect()}
    assert len(got) == 3 and got[1].audit == "KR" and got[1].cost == 1
    empty = (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert tuple(got[2])[1:] == tuple(got[None])[1:] == empty
    lines = repair_conversations(rows).orderBy("place").collect()
    assert [(r.text, r.roles) for r in lines] == [("Hi.", [None]), ("Hello.", ["assistant"])]
    assert report_conversations(rows.limit(0), rows.limit(0)).count() == 0
