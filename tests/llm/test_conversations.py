"""Conversation repair against an exhaustive search; all chats are made up for the test."""

import hashlib
import heapq
import random

import pytest

from postlens.llm.conversations import audit_conversations, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, piece string, old int"
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NAMES = {"u": "user", "a": "assistant"}


def faults(rows: list[tuple]) -> list[str]:
    seen, out = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return out


def search(rows: list[tuple]) -> tuple:
    """Cheapest edits, first in byte order, by trying paths in order of cost and initials."""
    found = faults(rows)
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return cost, audit, out
        if (i, state) in done:
            continue
        done.add((i, state))
        for r, n in NEXT[state].items():
            if r in NAMES:
                heapq.heappush(heap, (cost + 5, audit + "I", i, n, (*out, (NAMES[r], ""))))
        if i == len(rows):
            continue
        heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, out))
        if found[i] in ("blank", "duplicate"):
            continue
        role, text = rows[i]
        extra = 5 * (found[i] == "truncated")
        for r, n in NEXT[state].items():
            if role[:1] == r:
                heapq.heappush(heap, (cost + extra, audit + "K", i + 1, n, (*out, rows[i])))
            elif r in NAMES:
                heapq.heappush(heap, (cost + extra + 1, audit + "R", i + 1, n, (*out, (NAMES[r], text))))


def expected(chat: list[tuple]) -> tuple:
    chat = sorted(chat, key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
    rows = [m[1:] for m in chat]
    cost, audit, out = search(rows)
    turns = {m[0] for m in chat} - {None}
    found = faults(rows)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    text = "\n".join(f"{r}:{t}" for r, t in out)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(found.count(f) for f in ("blank", "duplicate", "truncated")),
        illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def made_up(seed: int, chats: int) -> dict:
    rng = random.Random(seed)
    texts = [None, "", " \t", "Yes.", "No!", "Why?\n", "cut off", "also cut, ", "Well. then", "日本。", "Ja. "]
    out = {}
    for c in [None, *range(chats)]:
        n = rng.choice([1, 2, 3, 5, 9, 40])
        out[c] = [
            (rng.choice([t, t, t, t, None, t // 2, t + 3]), rng.choice(["user", "assistant", "assistant", "user", "system", "tool", None]),
             rng.choice(texts) if rng.random() < 0.5 else f"Line {rng.randint(0, 99)}.")
            for t in range(n)
        ]
    return out


@pytest.mark.parametrize("piece_turns", [3, 512])
def test_equals_exhaustive_search(spark, piece_turns):
    chats = made_up(piece_turns, 60)
    df = spark.createDataFrame([(c, *m, "x", 1) for c, ms in chats.items() for m in ms], SCHEMA)
    _, report = repair_conversations(df, piece_turns)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    want = {c: expected([(t, r or "", x or "") for t, r, x in ms]) for c, ms in chats.items()}
    assert got == {c: w[:-1] for c, w in want.items()}
    if piece_turns == 512:
        assert {r.conv_id: tuple(r)[1:] for r in audit_conversations(df, df).collect()} == want


def test_messages_that_are_left(spark):
    chat = [(7, 0, "user", "Hi.", "x", 1), (7, 1, "user", "Hello?", "x", 1), (7, 2, "assistant", " ", "x", 1)]
    messages, report = repair_conversations(spark.createDataFrame(chat, SCHEMA))
    assert [tuple(r) for r in messages.orderBy("position").collect()] == [(7, 0, "user", "Hi.", "K"), (7, 1, "assistant", "Hello?", "R")]
    assert report.first().audit == "KRD"


def test_long_run_of_one_symbol(spark):
    chat = [(1, t, "user", f"Question {t}?", "x", 1) for t in range(3000)]
    _, report = repair_conversations(spark.createDataFrame(chat, SCHEMA))
    row = report.first()
    assert (row.cost, row.audit) == (1500, "KR" * 1500)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(none, none).collect() == []
    gone = audit_conversations(none, spark.createDataFrame([(4,)], "conv_id long")).collect()
    assert [tuple(r) for r in gone] == [(4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())]
