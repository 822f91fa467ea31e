"""Repair the order of speakers in chat transcripts with the cheapest edits.

A sound conversation may start with a system turn, and then user and assistant alternate, the
assistant last; an empty one is sound too. Faulty turns are ``blank``, ``duplicate`` (role and
text said before in the conversation) or ``truncated`` (text without an end mark). Keeping a
turn is free; giving it to the user or the assistant, deleting it and inserting an empty turn
cost ``RENAME``, ``DELETE`` and ``INSERT``. Blank and duplicate turns must go; a truncated turn
that stays costs ``TRUNCATED`` more. Of equally cheap repairs, the one whose initials (D, I, K,
R) come first in the alphabet counts.

The cost of the rest of a conversation depends on four states only (nothing said yet, and last
spoken by system, user or assistant), so a turn is a 4 x 4 min-plus matrix of edit costs. Equal
turns in a row form a run, which is crossed by powers of two of its matrix; these and the edits
they unroll to are cached.

Turns are sorted by Spark inside partitions that hold whole conversations, and read twice: first
their roles and faults, from which the edits follow, then their texts, which are edited as they
pass. So a task keeps a few bytes a turn of one conversation, never its texts.

Turns are ordered by number (nulls first), then role and text. A null role or text is one space,
so a turn with a null text is blank. A null conversation id is an id like others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\f\r"
NEVER = 1 << 40
BATCH_CHARS, BATCH_ROWS = 1 << 21, 10_000
MOST_REMEMBERED = 1 << 14
START, SYSTEM, USER, ASSISTANT = range(4)
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}
# Who may speak next in each state besides a system turn at the start.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
# A conversation may end without a word or after an assistant turn.
END = (0, NEVER, NEVER, 0)

Costs = tuple[int, ...]


def remembered(work: Callable) -> Callable:
    """Keep the results of ``work`` by its arguments. Unlike functools' caches, this goes to executors by value."""
    known: dict[tuple, object] = {}

    def call(*args):
        if args not in known:
            result = work(*args)
            if len(known) >= MOST_REMEMBERED:
                known.clear()
            known[args] = result
        return known[args]

    return call


def after_keeping(state: int, initial: str) -> int | None:
    """The state after a kept turn, None where it may not stand."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == SPEAKERS[NEXT[state]][0] else None


def with_inserts(costs: Costs) -> Costs:
    """Costs to the end from each state, if empty turns may come first; two are enough to reach any state."""
    for _ in range(2):
        costs = tuple(min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs))
    return costs


def edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn, in order of their initials: initial, cost, state after it.

    The symbol is the role's initial, then the fault's: b (blank), d (duplicate), t (truncated) or a dash.
    """
    yield "D", DELETE, state
    if symbol[1] in "bd":
        return
    stays = TRUNCATED if symbol[1] == "t" else 0
    if (kept := after_keeping(state, symbol[0])) is not None:
        yield "K", stays, kept
    yield "R", stays + RENAME, NEXT[state]


@remembered
def power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Cheapest edits of 2**k such turns, from each state to each state."""
    if k == 0:
        to = [with_inserts(tuple(0 if t == end else NEVER for t in range(4))) for end in range(4)]
        one = [[NEVER] * 4 for _ in range(4)]
        for state in range(4):
            for _, cost, after in edits(symbol, state):
                one[state][after] = min(one[state][after], cost)
        return tuple(tuple(min(to[m][s] + one[m][t] for m in range(4)) for t in range(4)) for s in range(4))
    half = power(symbol, k - 1)
    return tuple(tuple(min(half[s][m] + half[m][t] for m in range(4)) for t in range(4)) for s in range(4))


def before(symbol: str, k: int, costs: Costs) -> Costs:
    """Costs to the end before 2**k turns, from those after them."""
    return tuple(min(row[t] + costs[t] for t in range(4)) for row in power(symbol, k))


@remembered
def unroll(symbol: str, k: int, state: int, costs: Costs) -> tuple[str, int]:
    """Initials of the first of the cheapest edits of 2**k turns, and the state after them."""
    if k:
        first, middle = unroll(symbol, k - 1, state, level(before(symbol, k - 1, costs)))
        second, end = unroll(symbol, k - 1, middle, costs)
        return first + second, end
    here, initials = before(symbol, 0, costs), ""
    while True:
        options = [(i, c + costs[t], t, True) for i, c, t in edits(symbol, state)]
        options.insert(1, ("I", INSERT + here[NEXT[state]], NEXT[state], False))
        initial, _, state, done = next(o for o in options if o[1] == here[state])
        initials += initial
        if done:
            return initials, state


def level(costs: Costs) -> Costs:
    """The same differences between states with 0 as the least cost, so that fewer cases are cached."""
    least = min(costs)
    return tuple(min(c - least, NEVER) for c in costs)


def cheapest_edits(symbols: Iterable[str]) -> tuple[int, str]:
    """Cost of the cheapest repair of a conversation, and its edits' initials in order."""
    blocks = []
    for symbol, run in groupby(symbols):
        n = sum(1 for _ in run)
        blocks += [(symbol, k) for k in range(n.bit_length()) if n >> k & 1]
    costs, after = with_inserts(END), []
    total = 0
    for symbol, k in reversed(blocks):
        after.append(costs)
        costs = before(symbol, k, costs)
        total += min(costs)
        costs = level(costs)
    total += costs[START]
    state, initials = START, []
    for symbol, k in blocks:
        some, state = unroll(symbol, k, state, after.pop())
        initials.append(some)
    while state not in (START, ASSISTANT):
        initials.append("I")
        state = NEXT[state]
    return total, "".join(initials)


def faults(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns as ``conv, turn, role, text`` with their ``place`` in the conversation and first ``fault``."""
    said = lambda c: F.coalesce(F.col(f"`{c}`"), F.lit(" "))
    rows = turns.select(F.col(f"`{conv}`").alias("conv"), F.col(f"`{turn}`").alias("turn"), said(role).alias("role"), said(text).alias("text"))
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    place = F.row_number().over(Window.partitionBy("conv").orderBy("turn", "role", "text"))
    time_said = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy("turn"))
    fault = (F.when(end == "", "blank").when(time_said > 1, "duplicate")
             .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated"))
    return rows.withColumn("fault", fault).withColumn("place", place.cast("long"))


def as_rows(batches: Iterator[pa.RecordBatch], types: dict[str, pa.DataType]) -> Iterator[tuple]:
    """The batches' rows; ``types`` gets the types of their columns."""
    for batch in batches:
        types.update({f.name: f.type for f in batch.schema})
        yield from zip(*(c.to_pylist() for c in batch.columns))


def as_batches(rows: Iterator[tuple], types: dict[str, pa.DataType], names: list[str], text: str) -> Iterator[pa.RecordBatch]:
    """Batches of some megabytes, judged by their ``text``."""
    held, size = [], 0
    for row in chain(rows, [None]):
        if row is None or size > BATCH_CHARS or len(held) > BATCH_ROWS:
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(c, types[n]) for c, n in zip(zip(*held), names)], names)
            held, size = [], 0
        held.append(row)
        size += len(row[names.index(text)] or "") if row else 0


def repair_turns(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """All edits, with the rows of a conversation together and in order inside one partition.

    Columns: ``conv``; ``edit``, its initial; the turn as it was (``turn``, ``old_role`` and
    ``fault``, null for an insert) and as it is now (``role`` and ``text``, null once deleted); ``cost`` of
    the conversation's whole repair.
    """
    found = faults(turns, conv, turn, role, text)
    # Each turn comes twice: first without its text, for the decision.
    twice = found.select("conv", F.posexplode(F.array(F.lit(None).cast("string"), F.col("text"))).alias("reading", "text"), "place", "turn", "role", "fault")
    ordered = twice.sortWithinPartitions("conv", "reading", "place").select("conv", "reading", "turn", "role", "fault", "text")
    names = ["conv", "edit", "turn", "old_role", "fault", "role", "text", "cost"]

    def edited(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, read in groupby(rows, key=itemgetter(0)):
            readings = groupby(read, key=itemgetter(1))
            symbols = ((role[:1] if role[:1] in ("s", "u", "a") else "-") + (fault or "-")[0] for _, _, _, role, fault, _ in next(readings)[1])
            cost, initials = cheapest_edits(symbols)
            state, old = START, next(readings)[1]
            for edit in initials:
                if edit == "I":
                    state = NEXT[state]
                    yield conv, edit, None, None, None, SPEAKERS[state], "", cost
                    continue
                _, _, turn, role, fault, text = next(old)
                if edit == "D":
                    yield conv, edit, turn, role, fault, None, None, cost
                    continue
                state = after_keeping(state, role[:1]) if edit == "K" else NEXT[state]
                yield conv, edit, turn, role, fault, role if edit == "K" else SPEAKERS[state], text, cost

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = dict.fromkeys(names, pa.string()) | {"cost": pa.int64()}
        return as_batches(edited(as_rows(batches, types)), types, names, "text")

    kinds = {c: found.schema[c].dataType.simpleString() for c in ("conv", "turn")}
    return ordered.mapInArrow(repair, f"conv {kinds['conv']}, edit string, turn {kinds['turn']}, old_role string, fault string, role string, text string, cost long")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`: its faults, the edits' initials and a digest of the repaired turns.

    ``gaps`` counts turn numbers that are missing between the least and the greatest, ``illegal`` neighbours
    whose roles may not follow one another. It has to read the rows as they come, in the same partitions.
    """
    counted = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    names = ["conv", *counted, "audit", "repaired_sha256"]

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, edits in groupby(rows, key=itemgetter(0)):
            seen, audit, said, separator = dict.fromkeys(counted, 0), [], hashlib.sha256(), ""
            last_turn = last_role = None
            for _, edit, turn, old_role, fault, role, text, seen["cost"] in edits:
                audit.append(edit)
                if fault:
                    seen[fault] += 1
                if old_role is not None:
                    seen["illegal"] += last_role is not None and last_role[:1] + old_role[:1] not in ("su", "ua", "au")
                    last_role = old_role
                if turn is not None:
                    seen["gaps"] += max(turn - last_turn - 1, 0) if last_turn is not None else 0
                    last_turn = turn
                if role is not None:
                    said.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
            yield conv, *seen.values(), "".join(audit), said.hexdigest()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = dict.fromkeys(counted, pa.int64()) | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
        # The input's columns have some of these names and the same types.
        return as_batches(digests(as_rows(batches, types)), types, names, "audit")

    kind = repaired.schema["conv"].dataType.simpleString()
    return repaired.mapInArrow(digest, f"conv {kind}, {', '.join(f'{c} long' for c in counted)}, audit string, repaired_sha256 string")


def repaired_conversations(turns: DataFrame, conversations: DataFrame, conv: str = "conv_id") -> DataFrame:
    """The digests of all ``conversations``, also of those without turns, which need no repair."""
    found = conversation_digests(repair_turns(turns, conv))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    ids = conversations.select(conv).distinct()
    return ids.join(found, ids[conv].eqNullSafe(found["conv"]), "left").select(
        conv, *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
