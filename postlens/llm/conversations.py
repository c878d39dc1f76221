"""Repairing the structure of chats: an optional system message, then user and assistant in turn.

Messages are kept, given the other role, deleted or put in, at the least total cost.  Equal consecutive messages, as far
as the costs can tell, form a run, and a run costs a table: from each state before it to each state after it, the least
cost and the edits that reach it.  Tables are put together by adding costs along a path and taking the least over all
paths, so a run of any length comes from a few stored powers, and a long chat can be solved in pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from postlens.config import stored

PIECE = 512  # turns that are solved together
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_COST = 5  # for leaving a truncated message in

# Where each role leads: nothing yet (0), after the system message (1), after a user (2), after an assistant (3).
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_DONE = (0, 3)
_SIZE = range(len(_NEXT))

# The edits from one state to another: their cost and their initials in order.  None: there is no way.
Way = tuple[int, str] | None
Table = tuple[tuple[Way, ...], ...]


def _least(ways: Iterator[Way]) -> Way:
    """The cheapest way; of equally cheap ones, the first in byte order."""
    return min((w for w in ways if w), default=None)


def join(a: Table, b: Table) -> Table:
    """The table of doing ``a``, then ``b``."""
    return tuple(tuple(
        _least((x[0] + row[j][0], x[1] + row[j][1]) for x, row in zip(start, b, strict=True) if x and row[j]) for j in _SIZE)
        for start in a)


def _table(ways: dict[tuple[int, int], Way]) -> Table:
    return tuple(tuple(ways.get((i, j)) for j in _SIZE) for i in _SIZE)


NOTHING = _table({(i, i): (0, "") for i in _SIZE})


def _inserts() -> Table:
    one = _table({(i, n): (COSTS[INSERT], INSERT) for i in _SIZE for r, n in _NEXT[i].items() if r != "s"})
    both = tuple(tuple(_least(iter(w)) for w in zip(a, b, strict=True)) for a, b in zip(NOTHING, one, strict=True))
    return join(both, both)  # a third would only lead round in a circle


INSERTS = _inserts()


@cache
def power(role: str, fault: str, k: int) -> Table:
    """The table of 2**k messages in a row with this role initial and fault, messages put in before each included."""
    if k:
        half = power(role, fault, k - 1)
        return join(half, half)
    ways: dict[tuple[int, int], Way] = {}
    for i in _SIZE:
        ways[i, i] = (COSTS[DELETE], DELETE)
        if fault in ("blank", "duplicate"):
            continue
        stays = CUT_COST if fault else 0
        for r, n in _NEXT[i].items():
            edit = KEEP if r == role else REROLE
            if r != "s" or edit == KEEP:
                ways[i, n] = _least(iter((ways.get((i, n)), (COSTS[edit] + stays, edit))))
    return join(INSERTS, _table(ways))


def solve(symbols: list[tuple[str, str]]) -> Table:
    """The table of a list of messages, each given as its role initial and fault."""
    done = NOTHING
    for (role, fault), run in groupby(symbols):
        length = sum(1 for _ in run)
        for k in range(length.bit_length()):
            if length >> k & 1:
                done = join(done, power(role, fault, k))
    return done


def _symbol(role: str, fault: str) -> tuple[str, str]:
    """What the costs depend on: a message that must go has no role, and all roles without a place are one."""
    return ("", fault and "blank") if fault in ("blank", "duplicate") else (role if role in ("s", "u", "a") else "", fault)


_SUMS = ("blank", "duplicate", "truncated", "illegal")
_PIECE = (
    "size int, first string, last string, low long, high long, turns long, costs array<int>, edits array<string>, "
    "blank long, duplicate long, truncated long, illegal long")
_CHAT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "plan array<struct<piece:bigint,edits:string,place:bigint,system:boolean>>")
_MESSAGE = "messages array<struct<position:bigint,role:string,text:string,edit:string>>"


def _illegal(pairs: Iterator[tuple[str, str]]) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in pairs)


def _solve_piece(row: dict) -> dict:
    """What the rest of a chat has to know of one piece: its table of edits, its counts and its ends."""
    known, faults, roles = set(row["seen"] or ()), [], row["initial"]
    for fault, same in zip(row["fault"], row["same"], strict=True):
        faults.append("duplicate" if same in known and fault != "blank" else fault)
        known.add(same)
    ways = [w or (-1, "") for start in solve([_symbol(r, f) for r, f in zip(roles, faults, strict=True)]) for w in start]
    turns = set(row["turn"]) - {None}
    return {
        "size": len(roles), "first": roles[0], "last": roles[-1],
        "low": min(turns, default=None), "high": max(turns, default=None), "turns": len(turns),
        "costs": [c for c, _ in ways], "edits": [e for _, e in ways],
        **{c: faults.count(c) for c in _SUMS[:3]}, "illegal": _illegal(zip(roles, roles[1:], strict=False)),
    }


def _solve_chat(row: dict) -> dict:
    """Put the pieces of a chat together, unroll its cheapest edits and cut them up for the pieces again."""
    pieces, done, n = row["pieces"], NOTHING, len(_NEXT)
    for p in pieces:
        ways = [(c, e) if c >= 0 else None for c, e in zip(p["costs"], p["edits"], strict=True)]
        done = join(done, tuple(tuple(ways[i * n:i * n + n]) for i in _SIZE))
    cost, audit = _least(join(done, INSERTS)[0][j] for j in _DONE)
    left = len(audit) - audit.count(DELETE)
    plan, start, place = [], 0, 0
    for p in pieces:
        end = start
        for _ in range(p["size"]):
            while audit[end] == INSERT:
                end += 1
            end += 1
        edits = audit[start:] if p is pieces[-1] else audit[start:end]
        plan.append({"piece": p["piece"], "edits": edits, "place": place, "system": left % 2 == 1})
        start, place = end, place + len(edits) - edits.count(DELETE)
    timed = [p for p in pieces if p["turns"]]
    span = max(p["high"] for p in timed) - min(p["low"] for p in timed) + 1 if timed else 0
    sums = {c: sum(p[c] for p in pieces) for c in _SUMS}
    sums["illegal"] += _illegal((a["last"], b["first"]) for a, b in zip(pieces, pieces[1:], strict=False))
    return {"gaps": span - sum(p["turns"] for p in timed), **sums, "cost": cost, "audit": audit, "plan": plan}


def _apply(row: dict) -> dict:
    """The messages that a piece keeps or gains, each with its place in the chat and the edit that gave it."""
    out, old = [], iter(row["old"])
    for edit in row["edits"]:
        message = next(old) if edit != INSERT else {"text": ""}
        if edit == DELETE:
            continue
        at = row["place"] + len(out)
        # What is left has a system message first if its number is odd, so the place tells the role.
        role = message["role"] if edit == KEEP else ("user", "assistant")[(at - row["system"]) % 2]
        out.append({"position": at, "role": role, "text": message["text"], "edit": edit})
    return {"messages": out}


def _map_rows(df: DataFrame, keep: list[str], fields: str, work: Callable[[dict], dict]) -> DataFrame:
    """The columns ``keep`` and those of the DDL string ``fields``, which ``work`` makes of each row."""
    schema = T.StructType([df.schema[c] for c in keep] + T.StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                made = [work(row) for row in part.to_pylist()]
                columns = [part.column(c) for c in keep]
                columns += [pa.array([m[f.name] for m in made], f.type) for f in list(arrow)[len(keep):]]
                yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return df.mapInArrow(run, schema)


def _with(df: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on ``keys``, where NULL equals NULL."""
    other = other.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return df.join(other, on, "left").drop(*(f"_{k}" for k in keys))


def repair_conversations(conversations: DataFrame, piece_turns: int = PIECE) -> tuple[DataFrame, DataFrame]:
    """Repair chats given as rows of ``conv_id``, ``turn``, ``role`` and ``text``; more columns are ignored.

    A chat's messages are read by turn, NULL first, ties by role and text.  A message is at fault if it is blank, repeats
    the role and text of an earlier one, or ends without a full stop, question or exclamation mark.  Blank and
    repeated ones are deleted.  NULL roles and texts are empty, and rows without ``conv_id`` make up one chat.

    Returns two tables:

    - the repaired messages: ``conv_id``, ``position``, ``role``, ``text`` and ``edit`` (K kept, R other role, I put in);
    - a report on each chat: ``conv_id``, ``gaps`` in its turns, the faults counted, the neighbours whose roles don't
      follow each other (``illegal``), and the ``cost`` and initials (``audit``) of the cheapest edits, D for deleted.

    Long chats are solved in pieces of ``piece_turns`` turns, so no task holds one whole; only the edits' initials come together.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    fault = F.when(~text.rlike(r"[^ \t-\r]"), "blank").when(~text.rlike(r"[.!?][ \t-\r]*\z"), "truncated").otherwise("")
    message = F.struct(
        F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), F.left(role, F.lit(1)).alias("initial"),
        fault.alias("fault"), F.xxhash64(role, text).alias("same"))
    piece = F.coalesce(F.floor(F.col("turn") / piece_turns), F.lit(-(1 << 63))).cast("long")
    pieces = stored(
        conversations.groupBy("conv_id", piece.alias("piece")).agg(F.sort_array(F.collect_list(message)).alias("old")), "chats")

    said = pieces.select("conv_id", "piece", F.explode(F.array_distinct("old.same")).alias("same"))
    first = F.min("piece").over(Window.partitionBy("conv_id", "same"))
    seen = said.withColumn("first", first).where("piece > first").groupBy("conv_id", "piece").agg(F.collect_list("same").alias("seen"))
    parts = _with(
        pieces.select("conv_id", "piece", "old.turn", "old.initial", "old.fault", "old.same"), seen, ["conv_id", "piece"])
    solved = _map_rows(parts, ["conv_id", "piece"], _PIECE, _solve_piece)
    fields = [c for c in solved.columns if c != "conv_id"]
    chats = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("pieces"))
    report = stored(_map_rows(chats, ["conv_id"], _CHAT, _solve_chat), "chat-repairs")

    edits = report.select("conv_id", F.inline("plan"))
    left = _map_rows(_with(pieces.select("conv_id", "piece", "old"), edits, ["conv_id", "piece"]), ["conv_id"], _MESSAGE, _apply)
    return left.select("conv_id", F.inline("messages")), report.drop("plan")


def fingerprint(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, a digest of each chat written as lines of ``role:text``.

    A digest has to read a chat from end to end, so a chat passes through one task, but a message at a time.
    """
    schema = T.StructType([messages.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
    kind = to_arrow_schema(schema).field(0).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chat, digest, done = None, None, []
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if digest and conv == chat:
                    digest.update(b"\n")
                else:
                    if digest:
                        done.append((chat, digest.hexdigest()))
                    chat, digest = conv, hashlib.sha256()
                digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            yield rows(done)
            done = []
        if digest:
            yield rows([(chat, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=schema.names)

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "role", "text").mapInArrow(run, schema)


def audit_conversations(conversations: DataFrame, chats: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a digest of each repaired chat, one row for each id in ``chats``.

    A chat that has lost all its messages has zeros, no edits and the digest of an empty text.
    """
    messages, report = repair_conversations(conversations)
    found = _with(_with(chats.select("conv_id").distinct(), report, ["conv_id"]), fingerprint(messages), ["conv_id"])
    counts = ("gaps", *_SUMS, "cost")
    return found.select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
