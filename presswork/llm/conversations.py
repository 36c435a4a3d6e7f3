"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. The cheapest edits that reach this form are found by a min-plus dynamic
program: equal consecutive turns are one run, and a run of n turns is crossed with about
log n products, as the powers of its transition are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from presswork.llm.columns import limit_batches

#: Cost of each edit; a cut-off turn that stays costs ``CUT_OFF`` more.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3
_SPACE = " \t\n\x0b\x0c\r"
_OK, _TRUNCATED, _BLANK, _DUPLICATE = range(4)
_COUNTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
_ROWS = 1000

# What a conversation may have reached: nothing, a system turn, a user turn, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
_END = (0, float("inf"), float("inf"), 0)
#: State after an inserted or re-roled turn; its role follows from the state.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}

Costs = tuple[float, ...]


def _kept(role: str, state: int) -> int | None:
    """State after a kept turn with this role initial, if it may stand there."""
    if role == "s":
        return _SYSTEM if state == _START else None
    return _NEXT[state] if role and role == _ROLES[_NEXT[state]][0] else None


def _edits(symbol: tuple[str, int], state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of one turn, in the order of their letters."""
    role, fault = symbol
    yield "D", DELETE, state
    if fault in (_OK, _TRUNCATED):
        extra = CUT_OFF if fault == _TRUNCATED else 0
        if (after := _kept(role, state)) is not None:
            yield "K", KEEP + extra, after
        yield "R", REROLE + extra, _NEXT[state]


def _with_inserts(costs: Costs) -> Costs:
    """Least cost from each state if turns may be inserted first; two always suffice."""
    for _ in range(2):
        costs = tuple(min(costs[s], INSERT + costs[_NEXT[s]]) for s in _STATES)
    return costs


@lru_cache(maxsize=4096)
def _power(symbol: tuple[str, int], k: int) -> tuple[Costs, ...]:
    """Min-plus transition over ``2**k`` equal turns: least cost from each state to each state."""
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[s][m] + half[m][t] for m in _STATES) for t in _STATES) for s in _STATES)
    columns = []
    for target in _STATES:
        turn = [min((cost for _, cost, after in _edits(symbol, s) if after == target), default=float("inf")) for s in _STATES]
        columns.append(_with_inserts(tuple(turn)))
    return tuple(zip(*columns))


@lru_cache(maxsize=1 << 16)
def _cross(symbol: tuple[str, int], k: int, later: Costs) -> Costs:
    """Least cost to the end from each state before ``2**k`` equal turns, given that after them."""
    return tuple(min(row[t] + later[t] for t in _STATES) for row in _power(symbol, k))


def _level(costs: Costs) -> tuple[Costs, int]:
    """Costs less their minimum, so that equal choices are met again, and the minimum."""
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(maxsize=1 << 16)
def _choose(symbol: tuple[str, int], later: Costs, state: int) -> tuple[str, int]:
    """ASCII-least letters of the cheapest way through one turn, and the state after it."""
    letters = ""
    before = _cross(symbol, 0, later)
    while True:
        options = [(letter, cost + later[after], after) for letter, cost, after in _edits(symbol, state)]
        options.append(("I", INSERT + before[_NEXT[state]], _NEXT[state]))
        letter, _, state = next(o for o in sorted(options) if o[1] == before[state])
        letters += letter
        if letter != "I":
            return letters, state


def _unroll(symbol: tuple[str, int], n: int, later: Costs, state: int) -> Iterator[tuple[str, int]]:
    """Letters and next state of each of ``n`` equal turns; only log n cost rows are held."""
    while n > 1:
        k = (n - 1).bit_length() - 1
        middle, _ = _level(_cross(symbol, k, later))
        for step in _unroll(symbol, n - 2**k, middle, state):
            yield step
            state = step[1]
        n = 2**k
    yield _choose(symbol, later, state)


def cheapest_edits(runs: list[tuple[tuple[str, int], int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of runs of equal turns (role initial and fault, length).

    ``K`` keeps a turn, ``R`` gives it the role that its place needs, ``D`` deletes it and ``I``
    inserts an empty one. Of equally cheap repairs the one with the ASCII-least letters is taken.
    """
    later, total = _level(_with_inserts(_END))
    after = [later]
    for symbol, n in reversed(runs):
        for k in range(n.bit_length()):
            if n >> k & 1:
                later, more = _level(_cross(symbol, k, later))
                total += more
        after.append(later)
    cost = total + later[_START]
    state, letters = _START, []
    for (symbol, n), later in zip(runs, reversed(after[:-1])):
        for some, state in _unroll(symbol, n, later, state):
            letters.append(some)
    while state in (_SYSTEM, _USER):
        letters.append("I")
        state = _NEXT[state]
    return int(cost), "".join(letters)


def _repaired(letters: str, turns: Iterable[tuple]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of every turn of the repaired conversation."""
    state, turns = _START, iter(turns)
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "D":
            continue
        state = _kept(role[:1], state) if letter == "K" else _NEXT[state]
        yield letter, role if letter == "K" else _ROLES[state], text


def _examine(turns: Iterable[tuple]) -> tuple[list[tuple[tuple[str, int], int]], list[int]]:
    """Runs of equal turns, and the counts of gaps, faults and illegal neighbours."""
    runs: list[list] = []
    found = [0, 0, 0, 0]
    first = last = None
    distinct = illegal = 0
    before = None
    for turn, role, fault in turns:
        found[fault] += 1
        illegal += before is not None and before + role not in ("su", "ua", "au")
        before = role
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if runs and runs[-1][0] == (role, fault):
            runs[-1][1] += 1
        else:
            runs.append([(role, fault), 1])
    gaps = last - first + 1 - distinct if distinct else 0
    return runs, [gaps, found[_BLANK], found[_DUPLICATE], found[_TRUNCATED], illegal]


def _prepared(turns: DataFrame) -> DataFrame:
    """Each conversation in one partition: first its turns without texts, then again with them.

    A worker thus knows all faults before the first text comes, and holds no texts.
    """
    limit_batches(turns.sparkSession)
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("place")
    bare = F.rtrim(F.col("text"), F.lit(_SPACE))
    fault = (
        F.when(bare == "", _BLANK).when(F.row_number().over(same) > 1, _DUPLICATE)
        .when(F.right(bare, F.lit(1)).isin(*".!?"), _OK).otherwise(_TRUNCATED)
    )
    no_text = F.lit(None).cast("string")
    return (
        turns.select(
            "conv_id", F.col("turn").cast("long").alias("turn"),
            *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
        )
        .repartition("conv_id")
        .select("*", F.row_number().over(in_order).alias("place"), F.xxhash64("text").alias("digest"))
        .select("*", fault.alias("fault"))
        .select("conv_id", "place", "turn", "fault", F.inline(F.array(
            F.struct(F.lit(0).alias("with_text"), F.left("role", F.lit(1)).alias("role"), no_text.alias("text")),
            F.struct(F.lit(1).alias("with_text"), "role", "text"),
        )))
        .sortWithinPartitions("conv_id", "with_text", "place")
        .select("conv_id", "with_text", "turn", "fault", "role", "text")
    )


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Id, counts, cost, letters and repaired turns of each conversation; read the turns before the next one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, both in groupby(rows, key=itemgetter(0)):
        halves = groupby(both, key=itemgetter(1))
        runs, counts = _examine((turn, role, fault) for _, _, turn, fault, role, _ in next(halves)[1])
        cost, letters = cheapest_edits(runs)
        yield conv_id, [*counts, cost], letters, _repaired(letters, (row[4:] for row in next(halves)[1]))


def _in_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _run(turns: DataFrame, added: str, rows_of) -> DataFrame:
    prepared = _prepared(turns)
    schema = StructType([prepared.schema["conv_id"], *StructType.fromDDL(added).fields])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        return _in_batches((row for found in _conversations(batches) for row in rows_of(*found)), to_arrow_schema(schema))

    return prepared.mapInArrow(work, schema)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation, and the cheapest edits that repair it.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are taken by number, those without one first, ties by role and text. A null role or text is
    one space. Each turn has at most one fault: ``blank`` (only white space), ``duplicate`` (role
    and text seen earlier in the conversation) or ``truncated`` (does not end with ``.``, ``!``
    or ``?``).

    Returns one row per ``conv_id``: ``gaps`` (missing turn numbers between the first and the
    last), the number of turns with each fault, ``illegal`` (neighbours other than system and
    user, user and assistant, assistant and user), ``cost`` and ``audit`` of the repair (see
    ``cheapest_edits``) and ``repaired_sha256``, the SHA-256 of the repaired ``role:text`` lines,
    which tells whether a stored copy is the repaired one. An empty table gives no rows.

    A conversation is read by one task, as every edit depends on all turns. The task reads it
    as a stream and holds its runs and letters, not its texts.
    """

    def row(conv_id, counts, letters, repaired):
        digest, join = sha256(), ""
        for _, role, text in repaired:
            digest.update(f"{join}{role}:{text}".encode())
            join = "\n"
        yield conv_id, *counts, letters, digest.hexdigest()

    return _run(turns, f"{_COUNTS}, audit string, repaired_sha256 string", row)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``conv_id``, ``turn`` from 0, ``role``, ``text`` and ``edit``.

    ``edit`` is ``K`` for a turn kept as it was, ``R`` for one with a new role and ``I`` for an
    inserted, empty one. Takes what ``audit_conversations`` takes. A conversation of which
    nothing can be kept has no rows.
    """

    def rows(conv_id, counts, letters, repaired):
        for turn, (letter, role, text) in enumerate(repaired):
            yield conv_id, turn, role, text, letter

    return _run(turns, "turn long, role string, text string, edit string", rows)
