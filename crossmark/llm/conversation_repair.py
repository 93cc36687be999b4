"""Cheapest repairs that turn damaged chats into a system turn, if any, and pairs of user and assistant.

A repair walks through a conversation in one of four states: nothing kept yet, or a last
kept turn of system, user or assistant. Each turn, and each stretch of turns, is a table of
what it costs to get from one state to another. A conversation is cut in the middle; costs
from the front and from the back meet there, the best state for the cut is chosen, and both
halves are solved alike. That needs no table over all turns and works the same on the
stretches that a very long conversation is cut into, so several tasks can share one.

Of equally cheap repairs the one with the least audit trail is taken. Trails up to a cut all
end with the edit of the same turn, so none is the beginning of another, and comparing
them at the cut is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crossmark.llm.storage import Workspace

START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_FINE, _BLANK, _DUPLICATE, _TRUNCATED, _END = "fbdt."
_PIECE_CHARS = 1 << 20

#: For each pair of states the least cost, and a key that orders ways from the same first state; None if there is no way.
Steps = Sequence[Sequence[tuple[int, object] | None]]


@lru_cache(maxsize=None)
def turn_steps(initial: str, fault: str) -> Steps:
    """What one turn allows: its edit, with empty turns inserted before it. The order key is the audit trail."""
    table: list[list[tuple[int, object] | None]] = [[None] * 4 for _ in STATES]
    for first in STATES:
        state, cost, trail = first, 0, ""
        for _ in range(3):  # two inserted turns lead from any state to every later one
            after = []
            if fault == _END:
                if state in (START, ASSISTANT):
                    after.append((START, 0, ""))
            else:
                after.append((state, 3, "D"))
                if fault not in (_BLANK, _DUPLICATE):
                    cut = fault == _TRUNCATED
                    after += [(_NEXT[state, initial], cut, "K")] if (state, initial) in _NEXT else []
                    after.append((USER if state != USER else ASSISTANT, 2 + cut, "R"))
            for last, more, edit in after:
                found = (cost + more, trail + edit)
                table[first][last] = min(table[first][last] or found, found)
            state, cost, trail = USER if state != USER else ASSISTANT, cost + 2, trail + "I"
    return table


def _forward(steps: Sequence[Steps], first: int) -> list[tuple[int, int] | None]:
    """For each state after ``steps``: the least cost from ``first``, and the place of its trail among the states' trails."""
    at: list[tuple[int, int] | None] = [(0, 0) if s == first else None for s in STATES]
    for table in steps:
        best: list[tuple | None] = [None] * 4
        for s in STATES:
            for t in STATES:
                if at[s] and table[s][t]:
                    way = (at[s][0] + table[s][t][0], at[s][1], table[s][t][1])
                    best[t] = min(best[t] or way, way)
        order = sorted((b[1:], t) for t, b in enumerate(best) if b)
        place = {t: i for i, (_, t) in enumerate(order)}
        at = [(b[0], place[t]) if b else None for t, b in enumerate(best)]
    return at


def _backward(steps: Sequence[Steps], last: int) -> list[int | None]:
    """For each state before ``steps``: the least cost to ``last``."""
    left: list[int | None] = [0 if s == last else None for s in STATES]
    for table in reversed(steps):
        left = [
            min((table[s][t][0] + left[t] for t in STATES if table[s][t] and left[t] is not None), default=None)
            for s in STATES
        ]
    return left


def states_between(steps: Sequence[Steps], first: int, last: int) -> list[int]:
    """The states at all cuts between ``steps`` on the best way from ``first`` to ``last``."""
    if len(steps) < 2:
        return []
    middle = len(steps) // 2
    front, back = _forward(steps[:middle], first), _backward(steps[middle:], last)
    met = min((front[s][0] + back[s], front[s][1], s) for s in STATES if front[s] and back[s] is not None)[2]
    return [*states_between(steps[:middle], first, met), met, *states_between(steps[middle:], met, last)]


@lru_cache(maxsize=1 << 14)
def stretch_steps(turns: str) -> Steps:
    """The table of several turns, given as initial and fault in turn; the order key is the place of the trail."""
    steps = [turn_steps(turns[i], turns[i + 1]) for i in range(0, len(turns), 2)]
    return [_forward(steps, s) for s in STATES]


@lru_cache(maxsize=1 << 14)
def best_trail(turns: str, first: int, last: int) -> tuple[int, tuple[str, ...]]:
    """The cost of the best way through ``turns``, and the trail of each turn."""
    steps = [turn_steps(turns[i], turns[i + 1]) for i in range(0, len(turns), 2)]
    states = [first, *states_between(steps, first, last), last] if steps else [first]
    ways = [steps[i][states[i]][states[i + 1]] for i in range(len(steps))]
    return sum(w[0] for w in ways), tuple(w[1] for w in ways)


def apply_trail(trails: Sequence[str], turns: Sequence[dict | None], state: int) -> list[dict]:
    """The repaired turns; ``state`` is the one before the first turn."""
    out = []
    for edits, turn in zip(trails, turns):
        for edit in edits:
            if edit == "D":
                continue
            kept = _NEXT.get((state, (turn or {}).get("role", "")[:1])) if edit == "K" else None
            state = kept if edit == "K" else USER if state != USER else ASSISTANT
            text = "" if edit == "I" else turn["text"]
            out.append({"role": turn["role"] if edit == "K" else _ROLES[state], "text": text})
    return out


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _schema(**types: pa.DataType) -> pa.Schema:
    return pa.schema(list(types.items()))


def _longs(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, pa.int64())


_PIECE_SCHEMA = _schema(
    **_longs("conv_id", "piece"), codes=pa.string(), turns=_TURNS,
    **_longs("first_turn", "last_turn", "different", *_COUNTS[1:]),
)
_PLAN_SCHEMA = _schema(**_longs("piece", "part", "parts", "enter", "leave", *_COUNTS))
_REPAIR_SCHEMA = _schema(**_longs("conv_id", "part", "parts", *_COUNTS, "cost"), audit=pa.string(), turns=_TURNS)
_DIGEST_SCHEMA = _schema(**_longs("conv_id", *_COUNTS, "cost"), audit=pa.string(), repaired_sha256=pa.string())
_LEGAL = {"su", "ua", "au"}
_FAULT_COUNTS = {_BLANK: "blank", _DUPLICATE: "duplicate", _TRUNCATED: "truncated"}


def _to_pieces(most_turns: int):
    """Bundle sorted turns into stretches of bounded size that hold one conversation each."""

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        piece, chars = None, 0
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if (
                    piece is None
                    or row["conv_id"] != piece["conv_id"]
                    or len(piece["turns"]) >= most_turns
                    or chars > _PIECE_CHARS
                ):
                    done += [piece] if piece else []
                    piece = dict.fromkeys(_PIECE_SCHEMA.names, 0) | {"conv_id": row["conv_id"], "piece": number}
                    piece |= {"codes": "", "turns": [], "first_turn": None, "last_turn": None}
                    number, chars = number + 1, 0
                _add_turn(piece, row)
                chars += len(row["text"])
            if done:
                yield pa.RecordBatch.from_pylist(done, _PIECE_SCHEMA)
        if piece:
            yield pa.RecordBatch.from_pylist([piece], _PIECE_SCHEMA)

    return bundle


def _add_turn(piece: dict, row: dict) -> None:
    initial, fault = row["role"][:1] or " ", row["fault"]
    if piece["codes"]:
        piece["illegal"] += piece["codes"][-2] + initial not in _LEGAL
    piece["codes"] += initial + fault
    piece["turns"].append({"role": row["role"], "text": "" if fault in (_BLANK, _DUPLICATE) else row["text"]})
    if row["turn"] is not None:
        piece["different"] += row["turn"] != piece["last_turn"]
        piece["last_turn"] = row["turn"]
        piece["first_turn"] = row["turn"] if piece["first_turn"] is None else piece["first_turn"]
    if fault in _FAULT_COUNTS:
        piece[_FAULT_COUNTS[fault]] += 1


def _meet(pieces: list[dict]) -> list[dict]:
    """Where the best repair of one conversation stands between its pieces, and the counts of the whole."""
    steps = [stretch_steps(p["codes"]) for p in pieces] + [turn_steps("", _END)]
    states = [START, *states_between(steps, START, START)]
    total = {name: sum(p[name] for p in pieces) for name in _COUNTS[1:]}
    different, last_turn, first_turn, initial = 0, None, None, None
    for p in pieces:
        if p["codes"]:
            total["illegal"] += initial is not None and initial + p["codes"][0] not in _LEGAL
            initial = p["codes"][-2]
        if p["last_turn"] is not None:
            different += p["different"] - (p["first_turn"] == last_turn)
            last_turn = p["last_turn"]
            first_turn = p["first_turn"] if first_turn is None else first_turn
    total["gaps"] = 0 if last_turn is None else last_turn - first_turn + 1 - different
    parts = len(pieces)
    return [
        {"piece": p["piece"], "part": i, "parts": parts, "enter": states[i], "leave": START if i == parts - 1 else states[i + 1]} | total
        for i, p in enumerate(pieces)
    ]


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces: list[dict] = []
    for batch in batches:
        done: list[dict] = []
        for row in batch.to_pylist():
            if pieces and pieces[0]["conv_id"] != row["conv_id"]:
                done += _meet(pieces)
                pieces = []
            pieces.append(row)
        if done:
            yield pa.RecordBatch.from_pylist(done, _PLAN_SCHEMA)
    if pieces:
        yield pa.RecordBatch.from_pylist(_meet(pieces), _PLAN_SCHEMA)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs, audits, repaired = [], [], []
        for codes, turns, part, parts, enter, leave in zip(
            *(batch.column(c).to_pylist() for c in ("codes", "turns", "part", "parts", "enter", "leave"))
        ):
            if part == parts - 1:
                codes, turns = codes + " " + _END, [*turns, None]
            cost, trails = best_trail(codes, enter, leave)
            costs.append(cost)
            audits.append("".join(trails))
            repaired.append(apply_trail(trails, turns, enter))
        same = [batch.column(c) for c in ("conv_id", "part", "parts", *_COUNTS)]
        made = [pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(repaired, _TURNS)]
        yield pa.RecordBatch.from_arrays(same + made, schema=_REPAIR_SCHEMA)


def repair_conversations(turns: DataFrame, part_turns: int = 1000) -> DataFrame:
    """The cheapest repair of every conversation in ``conv_id, turn, role, text``.

    Turns are taken in the order of ``turn`` (nulls first), then role and text. A turn is blank without any
    character but ASCII white space, else a duplicate if its conversation had the same role
    and text before, else truncated if its last such character is none of ``.!?``. Keeping a
    turn costs 0, making it the user's or assistant's 2, deleting it 3, and inserting an empty turn 2.
    Blank and duplicate turns must go; a truncated one that stays costs 1 more. ``audit`` has
    the edits' initials in order, the least one of equally cheap repairs.

    The result has one row for each ``part`` (from 0) of a conversation, of up to ``part_turns`` turns or
    about a million characters: its ``cost``, ``audit`` and repaired ``turns``. ``gaps`` (turn
    numbers left out), ``blank``, ``duplicate``, ``truncated`` and ``illegal`` (neighbouring roles that
    can't follow each other) count over the whole conversation and are the same in all parts. Null
    roles and texts count as one space. Rows without ``conv_id`` make up one conversation.
    """
    work = Workspace(turns.sparkSession, "conversation-repair")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(end == "", _BLANK)
        .when(F.col("copy") > 1, _DUPLICATE)
        .when(~end.isin(".", "!", "?"), _TRUNCATED)
        .otherwise(_FINE)
    )
    order = ["conv_id", "turn", "role", "text", "copy"]
    pieces = work.store(
        rows.withColumn("copy", F.row_number().over(same))
        .withColumn("fault", fault)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", "turn", "role", "text", "fault")
        .mapInArrow(_to_pieces(part_turns), from_arrow_schema(_PIECE_SCHEMA))
    )
    plan = (
        pieces.drop("turns")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(_plan, from_arrow_schema(_PLAN_SCHEMA))
    )
    planned = pieces.select("conv_id", "piece", "codes", "turns").join(plan, "piece")
    return planned.mapInArrow(_repair, from_arrow_schema(_REPAIR_SCHEMA))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, with the SHA-256 of its repaired text.

    The text has a line ``role:text`` for each turn. Parts are hashed one after another as they
    pass, so a long conversation is never held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["part"] == 0:
                    sha, cost, audit, line_end = hashlib.sha256(), 0, [], ""
                for turn in row["turns"]:
                    sha.update(f"{line_end}{turn['role']}:{turn['text']}".encode())
                    line_end = "\n"
                cost += row["cost"]
                audit.append(row["audit"])
                if row["part"] == row["parts"] - 1:
                    done.append(row | {"cost": cost, "audit": "".join(audit), "repaired_sha256": sha.hexdigest()})
            if done:
                yield pa.RecordBatch.from_pylist([{c: r[c] for c in _DIGEST_SCHEMA.names} for r in done], _DIGEST_SCHEMA)

    in_order = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return in_order.mapInArrow(digest, from_arrow_schema(_DIGEST_SCHEMA))
