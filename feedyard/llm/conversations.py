"""Repair conversations: the cheapest edits after which the turns alternate, and what was wrong before.

A conversation is in order if it is empty, or user and assistant take turns from a user's turn to
an assistant's, after at most one system turn. Four edits lead there: keep a turn, give it another
role, delete it, insert an empty turn. Blank and repeated turns must go; a truncated turn that stays
costs something too.

The edits are paths through a lattice of turns read and role written last. A path is searched from
both ends at once, always from the cheapest place reached, until no pair of places can give a path
as cheap as the best one. Of the cheapest paths, the one whose edits read first in the alphabet wins.

A conversation may hold much of all rows. So the turns are sorted into ranges, whatever conversation
they belong to, and a conversation that spans several, or is long, is searched piece by piece: for
each role before a piece and each after it. The pieces' best paths are then joined in order.

Rows: turns are read in the order of their number, null first, equal ones by role and text. A null
role or text counts as empty. Repeated rows are repeated turns. An empty table gives empty results,
texts may have any length, and further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedyard.llm.storage import WorkTable
from feedyard.runtime import ship_library

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# What was written last, and what each role's initial makes of it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
BEFORE = tuple([(initial, last) for last in range(4) for initial, then in NEXT[last].items() if then == now] for now in range(4))
ROLES = {"u": "user", "a": "assistant"}
IN_ORDER = (NOTHING, ASSISTANT)
LEGAL = ("su", "ua", "au")

SPACE = " \t\n\v\f\r"
#: Turns and characters of text that a piece of a conversation may reach.
PIECE_TURNS, PIECE_CHARS = 1_000, 32_000_000
#: Parts that the turns with one content are dealt into when repeats are marked.
CONTENT_PARTS = 16

_PATHS = "array<struct<enter int, leave int, cost long, audit string>>"
_ROWS = "array<struct<role string, text string, deleted long>>"
_COUNTS = ("blank", "duplicate", "truncated", "illegal")


class Turn(NamedTuple):
    """A turn that may stay, or ``deleted`` turns in a row that must go."""

    initial: str = ""
    extra: int = 0
    deleted: int = 0


Place = tuple[int, int]


def _edges(turns: list[Turn], place: Place, forward: bool) -> Iterator[tuple[int, str, Place]]:
    """Cost, edits and other end of each edge from or to a place (turns read, what was written last)."""
    read, last = place
    roles = list(NEXT[last].items()) if forward else BEFORE[last]
    for initial, other in roles:
        if initial in ROLES:
            yield INSERT, "I", (read, other)
    if not (read < len(turns) if forward else read > 0):
        return
    turn, beyond = (turns[read], read + 1) if forward else (turns[read - 1], read - 1)
    if turn.deleted:
        yield DELETE * turn.deleted, "D" * turn.deleted, (beyond, last)
        return
    yield DELETE, "D", (beyond, last)
    for initial, other in roles:
        if initial == turn.initial:
            yield turn.extra, "K", (beyond, other)
        elif initial in ROLES:
            yield RELABEL + turn.extra, "R", (beyond, other)


class _Side:
    """A search from one end: the cheapest way to each place, of equal ones the first in the alphabet.

    Places come in order of cost, then of turns read. An edge without cost reads a turn, so all
    ways to a place are known when it comes.
    """

    def __init__(self, turns: list[Turn], starts: list[Place], forward: bool) -> None:
        self.turns, self.forward = turns, forward
        self.ways: dict[Place, tuple[int, str]] = {}
        self.settled: set[Place] = set()
        self.heap: list[tuple[int, int, int]] = []
        for place in starts:
            self._reach(place, 0, "")

    def _reach(self, place: Place, cost: int, audit: str) -> None:
        known = self.ways.get(place)
        if known is None or (cost, audit) < known:
            self.ways[place] = cost, audit
            if known is None or cost < known[0]:
                heappush(self.heap, (cost, place[0] if self.forward else -place[0], place[1]))

    def next_cost(self) -> float:
        while self.heap:
            cost, read, last = self.heap[0]
            if (abs(read), last) not in self.settled:
                return cost
            heappop(self.heap)
        return float("inf")

    def settle(self, other: "_Side", best: float) -> float:
        """Go on from the cheapest place, and return the cost of the best path known now."""
        _, read, last = heappop(self.heap)
        place = abs(read), last
        self.settled.add(place)
        cost, audit = self.ways[place]
        if place in other.ways:
            best = min(best, cost + other.ways[place][0])
        for price, edits, beyond in _edges(self.turns, place, self.forward):
            self._reach(beyond, cost + price, audit + edits if self.forward else edits + audit)
            if beyond in other.ways:
                best = min(best, cost + price + other.ways[beyond][0])
        return best


def cheapest_edits(turns: list[Turn], enter: int = NOTHING, leave: tuple[int, ...] = IN_ORDER) -> tuple[int, str] | None:
    """Cost and edits of the best path from ``enter`` to one of ``leave``: K(eep), R(elabel), D(elete), I(nsert)."""
    ahead = _Side(turns, [(0, enter)], forward=True)
    back = _Side(turns, [(len(turns), last) for last in leave], forward=False)
    best = float("inf")
    while (costs := (ahead.next_cost(), back.next_cost())) and sum(costs) <= best and sum(costs) < float("inf"):
        side, other = (ahead, back) if costs[0] <= costs[1] else (back, ahead)
        best = side.settle(other, best)
    audits = []
    for place in ahead.settled:
        cost, audit = ahead.ways[place]
        if place in back.ways and cost + back.ways[place][0] == best:
            audits.append(audit + back.ways[place][1])
        for price, edits, beyond in _edges(turns, place, forward=True):
            if beyond in back.ways and cost + price + back.ways[beyond][0] == best:
                audits.append(audit + edits + back.ways[beyond][1])
    return (int(best), min(audits)) if audits else None


def apply_edits(rows: list[dict], audit: str, last: int = NOTHING) -> list[dict]:
    """The turns that the edits leave, as ``role`` and ``text``, after a turn of role ``last``."""
    repaired, at, gone = [], 0, 0
    for edit in audit:
        if edit == "D":
            gone += 1
            if gone >= rows[at]["deleted"]:
                at, gone = at + 1, 0
            continue
        role, text = ("", "") if edit == "I" else (rows[at]["role"], rows[at]["text"])
        if edit != "K":
            role = next(ROLES[initial] for initial in NEXT[last] if initial in ROLES)
        last, at = NEXT[last][role[0]], at + (edit != "I")
        repaired.append({"role": role, "text": text})
    return repaired


class _Piece:
    """Turns of one conversation in a row, with what is wrong with them."""

    def __init__(self) -> None:
        self.turns: list[Turn] = []
        self.rows: list[dict] = []
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.numbers: list[int] = []
        self.initials: list[str] = []
        self.chars = 0

    def add(self, number: int | None, role: str, text: str, copies: int, seen: bool) -> None:
        written = text.rstrip(SPACE)
        fault = "blank" if not written else "duplicate" if seen else "truncated" if written[-1] not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        if copies > 1:
            self.counts["duplicate" if written else "blank"] += copies - 1
        self.counts["illegal"] += copies - 1 + bool(self.initials and self.initials[-1] + role[:1] not in LEGAL)
        kept = fault not in ("blank", "duplicate")
        if kept:
            self.turns.append(Turn(role[:1], TRUNCATED * (fault == "truncated")))
            self.rows.append({"role": role, "text": text, "deleted": 0})
            self.chars += len(text)
        if gone := copies - kept:
            self.turns.append(Turn(deleted=gone))
            self.rows.append({"role": "", "text": "", "deleted": gone})
        if number is not None and self.numbers[-1:] != [number]:
            self.numbers.append(number)
        self.initials = [*self.initials[:1], role[:1]]

    def full(self) -> bool:
        return len(self.turns) >= PIECE_TURNS or self.chars >= PIECE_CHARS

    def summary(self, whole: bool) -> dict:
        ways = [(NOTHING, ASSISTANT, cheapest_edits(self.turns))] if whole else [
            (enter, leave, cheapest_edits(self.turns, enter, (leave,))) for enter in range(4) for leave in range(4)
        ]
        return self.counts | {
            "whole": whole,
            "paths": [{"enter": e, "leave": l, "cost": way[0], "audit": way[1]} for e, l, way in ways if way],
            "rows": self.rows,
            "first_turn": self.numbers[0] if self.numbers else None,
            "last_turn": self.numbers[-1] if self.numbers else None,
            "n_turns": len(self.numbers),
            "first_role": self.initials[0],
            "last_role": self.initials[-1],
        }


def _pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Cut sorted rows into pieces: ``(conversation, number of the piece, summary)``.

    The first and the last conversation of a task may go on in another one.
    """
    piece, current, number, first = _Piece(), None, 0, True
    for conversation, *turn in rows:
        if piece.turns and (conversation != current or piece.full()):
            ends = conversation != current
            yield current, number, piece.summary(whole=ends and not number and not first)
            piece, number, first = _Piece(), 0 if ends else number + 1, first and not ends
        current = conversation
        piece.add(*turn)
    if piece.turns:
        yield current, number, piece.summary(whole=False)


def _mark_repeats(turns: DataFrame) -> DataFrame:
    """Add ``seen``: an earlier turn of the conversation has the same role and text.

    Few contents recur, so the join moves one row for each that does, and their turns are dealt
    into parts, in case one content makes up much of the table.
    """
    content = turns.withColumn("content", F.md5(F.concat_ws("\n", "role", "text").cast("binary"))).withColumn("at", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn"))
    first = content.groupBy("conversation", "content").agg(F.min("at").alias("first"), F.count("*").alias("turns")).filter("turns > 1")
    first = first.select("conversation", "content", "first", F.explode(F.sequence(F.lit(0), F.lit(CONTENT_PARTS - 1))).alias("dealt"))
    dealt = content.withColumn("dealt", F.pmod(F.xxhash64("turn"), F.lit(CONTENT_PARTS)).cast("int"))
    joined = dealt.join(first, ["conversation", "content", "dealt"], "left")
    return joined.select("conversation", "turn", "role", "text", "copies", F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias("seen"))


def _best_path(pieces: list[dict]) -> list[dict]:
    """The paths to take through the pieces of one conversation, one for each, that are best together."""
    found, choices = {NOTHING: (0, "")}, []
    for piece in pieces:
        ways: dict[int, tuple] = {}
        for path in piece["paths"]:
            if path["enter"] in found:
                cost, audit = found[path["enter"]]
                way = cost + path["cost"], audit + path["audit"], path["enter"], path["audit"], path["cost"]
                ways[path["leave"]] = min(way, ways.get(path["leave"], way))
        found = {leave: way[:2] for leave, way in ways.items()}
        choices.append(ways)
    last = min((leave for leave in IN_ORDER if leave in found), key=found.get)
    chosen = []
    for ways in reversed(choices):
        _, _, last, audit, cost = ways[last]
        chosen.append({"enter": last, "audit": audit, "cost": cost})
    return chosen[::-1]


def _join_pieces(table: pa.Table) -> pa.Table:
    """A row for each piece of one conversation, with its share of the best path and of what was wrong."""
    pieces = table.sort_by([("part", "ascending"), ("number", "ascending")]).to_pylist()
    for piece, path in zip(pieces, _best_path(pieces)):
        piece |= path
        piece["gaps"] = 0
    for piece, following in zip(pieces, pieces[1:]):
        following["illegal"] += piece["last_role"] + following["first_role"] not in LEGAL
        following["n_turns"] -= piece["last_turn"] is not None and piece["last_turn"] == following["first_turn"]
    numbered = [p for p in pieces if p["first_turn"] is not None]
    if numbered:
        pieces[0]["gaps"] = numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - sum(p["n_turns"] for p in pieces)
    types = {"conversation": table.schema.field("conversation").type, "part": pa.int32(), "number": pa.int32(), "enter": pa.int32(), "audit": pa.string()}
    names = ["conversation", "part", "number", "gaps", *_COUNTS, "cost", "enter", "audit"]
    return pa.Table.from_pylist(pieces, pa.schema([(name, types.get(name, pa.int64())) for name in names]))


@dataclass(frozen=True)
class RepairedConversations:
    """``audits`` has a row for each conversation: ``gaps`` in the turn numbers, turns that are
    ``blank``, ``duplicate`` or ``truncated`` (the first that holds), ``illegal`` neighbours, and the
    ``cost`` and ``audit`` of the repair. ``pieces`` has the repaired turns: ``turns`` (role and
    text) of each piece, in the order of ``part`` and ``number``."""

    audits: DataFrame
    pieces: DataFrame


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> RepairedConversations:
    """Find the cheapest repair of every conversation and apply it."""
    ship_library(turns.sparkSession)
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    id_type = rows.schema["conversation"].dataType.simpleString()
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    order = ["conversation", "turn", "role"]
    ordered = _mark_repeats(counted).repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
    schema = (
        f"conversation {id_type}, part int, number int, whole boolean, {', '.join(f'{c} long' for c in _COUNTS)}, paths {_PATHS}, "
        f"rows {_ROWS}, first_turn long, last_turn long, n_turns long, first_role string, last_role string"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting = TaskContext.get().partitionId(), []
        for name, number, summary in _pieces(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            waiting.append(summary | {"conversation": name, "part": part, "number": number})
            if len(waiting) >= 256 or len(summary["rows"]) >= PIECE_TURNS:
                yield pa.RecordBatch.from_pylist(waiting, arrow_schema)
                waiting = []
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, arrow_schema)

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    pieces = WorkTable(ordered.mapInArrow(cut, schema), "conversation-pieces").rows

    path = F.col("paths")[0]
    gaps = F.coalesce(F.col("last_turn") - F.col("first_turn") + 1 - F.col("n_turns"), F.lit(0))
    columns = [*_COUNTS, path["cost"].alias("cost"), path["enter"].alias("enter"), path["audit"].alias("audit")]
    whole = pieces.filter("whole").select("conversation", "part", "number", gaps.alias("gaps"), *columns)
    split = pieces.filter("not whole").drop("rows").groupBy("conversation").applyInArrow(_join_pieces, whole.schema)
    split = WorkTable(split, "conversation-paths").rows

    in_order = F.sort_array(F.collect_list(F.struct("part", "number", "audit")))
    joined = split.groupBy("conversation").agg(*(F.sum(c).alias(c) for c in ("gaps", *_COUNTS, "cost")), in_order.alias("pieces"))
    audits = whole.drop("part", "number", "enter").unionByName(
        joined.withColumn("audit", F.array_join("pieces.audit", "")).drop("pieces")
    )

    def repair(rows: pa.Array, audits: pa.Array, enters: pa.Array) -> pa.Array:
        return pa.array([apply_edits(*r) for r in zip(rows.to_pylist(), audits.to_pylist(), enters.to_pylist())], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    key = ["conversation", "part", "number"]
    rows = pieces.filter("whole").select(*key, "rows", path["audit"].alias("audit"), path["enter"].alias("enter"))
    rows = rows.unionByName(pieces.filter("not whole").select(*key, "rows").join(split.select(*key, "audit", "enter"), key))
    repaired = rows.select(*key, F.arrow_udf(repair, "array<struct<role string, text string>>")("rows", "audit", "enter").alias("turns"))
    return RepairedConversations(audits.withColumnRenamed("conversation", conversation), repaired.withColumnRenamed("conversation", conversation))


def conversation_checksums(pieces: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each repaired conversation's lines ``role:text``: ``repaired_sha256``.

    A conversation is read in order, a piece at a time, since the checksum can't be put together from parts.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sums, running = [], [], None
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is None or name != names[-1]:
                    if running is not None:
                        sums.append(running.hexdigest())
                    names.append(name)
                    running, begun = hashlib.sha256(), False
                if text is not None:
                    running.update(("\n" * begun + text).encode())
                    begun = True
            yield pa.record_batch([pa.array(names[: len(sums)], ids), pa.array(sums, pa.string())], ["conversation", "sum"])
            names, sums = names[len(sums) :], []
        if running is not None:
            yield pa.record_batch([pa.array(names, ids), pa.array([running.hexdigest()])], ["conversation", "sum"])

    lines = F.array_join(F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"])), "\n")
    text = F.when(F.size("turns") > 0, lines).alias("lines")
    key = F.col(conversation)
    ordered = pieces.repartition(key).sortWithinPartitions(key, "part", "number").select(key, text)
    ids = to_arrow_schema(ordered.schema)[0].type
    id_type = ordered.schema[0].dataType.simpleString()
    return ordered.mapInArrow(digest, f"`{conversation}` {id_type}, repaired_sha256 string")
