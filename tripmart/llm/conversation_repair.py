"""Repair of conversations whose turns are missing, doubled, cut off or under the wrong role.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, ending with the assistant. The cheapest edits that make a
conversation sound come from a dynamic program over the place reached in that
pattern. Every kind of turn (its role and its fault) is a fixed table of
costs between places, so a row of equal turns is advanced through powers of
that table, and powers of two are kept for reuse. The choices behind the lowest
cost are then unrolled in the same steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# Places in the pattern: at the start, after a system, a user and an assistant turn.
# For each, the role that a new or changed turn gets there, and the place it leads to.
EXPECTED = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
PLACES = range(4)
AFTER_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
# Inserted turns that complete a conversation that ends at each place.
COMPLETION = ("", INSERT * 2, INSERT, "")

SPACES = " \t\n\x0b\x0c\r"
FOLLOWING = {"su", "ua", "au"}

Vector = tuple[int, ...]


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The faults of each conversation and its cheapest repair.

    ``turns`` has ``id_col``, ``turn``, ``role`` and ``text``; further columns
    are ignored. Turns are read in the order of ``turn``, those without a number
    first and equal numbers by role and text. Returns one row per conversation:

    - ``gaps``: numbers missing between the smallest and the largest ``turn``;
    - ``blank``, ``duplicate``, ``truncated``: turns without words, turns whose
      role and text came before, and turns that do not end in ``.``, ``!`` or
      ``?``; each turn counts for the first that applies;
    - ``illegal``: neighbouring turns whose roles may not follow each other;
    - ``cost`` and ``audit``: the cheapest edits, one letter each (Keep, Rerole,
      Delete, Insert), and of equally cheap ones the first by alphabet;
    - ``repaired``: the turns after the edits, as structs of ``role`` and ``text``.

    Keeping costs nothing, a new role 1, a deletion 2 and an inserted empty turn
    5. Blank and duplicate turns must be deleted; truncated ones that stay cost 5
    more. A null role or text counts as empty. Turns without a conversation id
    form one conversation. An empty table gives an empty result.

    A conversation is one row of the result, so one task reads its turns. It
    gets them sorted, a batch at a time, and conversations spread over all tasks.
    """
    columns = [F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"), "role", "text"]
    ordered = turns.select(*columns).repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    turn = T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    schema = T.StructType(
        [
            ordered.schema["id"],
            *(T.StructField(name, T.LongType()) for name in counts),
            T.StructField("audit", T.StringType()),
            T.StructField("repaired", T.ArrayType(turn)),
        ]
    )
    return ordered.mapInArrow(_repairs(schema), schema).withColumnRenamed("id", id_col)


def _repairs(schema: T.StructType, most_bytes: int = 8 << 20):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        done, size = [], 0
        for key, conversation in groupby(rows, itemgetter(0)):
            _, numbers, roles, texts = zip(*conversation, strict=True)
            done.append({"id": key, **repair(numbers, [r or "" for r in roles], [t or "" for t in texts])})
            size += sum(len(text or "") for text in texts) + 100
            if size > most_bytes:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done, size = [], 0
        yield pa.RecordBatch.from_pylist(done, arrow)

    return run


def repair(numbers: tuple[int | None, ...], roles: list[str], texts: list[str]) -> dict:
    """Faults and cheapest repair of one conversation, given turn by turn."""
    faults = _faults(roles, texts)
    kinds = [(role[:1], fault) for role, fault in zip(roles, faults, strict=True)]
    cost, audit = plan(tuple((kind, sum(1 for _ in equal)) for kind, equal in groupby(map(_symbol, kinds))))
    known = {number for number in numbers if number is not None}
    return {
        "gaps": max(known) - min(known) + 1 - len(known) if known else 0,
        "blank": faults.count("blank"),
        "duplicate": faults.count("duplicate"),
        "truncated": faults.count("truncated"),
        "illegal": sum(one + other not in FOLLOWING for (one, _), (other, _) in pairwise(kinds)),
        "cost": cost,
        "audit": audit,
        "repaired": _edited(audit, roles, texts),
    }


def _faults(roles: list[str], texts: list[str]) -> list[str | None]:
    faults, seen = [], set()
    for turn in zip(roles, texts, strict=True):
        words = turn[1].strip(SPACES)
        if not words:
            faults.append("blank")
        elif turn in seen:
            faults.append("duplicate")
        else:
            faults.append(None if words[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def _symbol(kind: tuple[str, str | None]) -> tuple[str, bool] | None:
    """What the costs of a turn depend on: nothing if it must go, else its role and whether it is cut off."""
    role, fault = kind
    return None if fault in ("blank", "duplicate") else (role if role in {"s", "u", "a"} else "", fault == "truncated")


def _edited(audit: str, roles: list[str], texts: list[str]) -> list[dict]:
    turns, place, result = zip(roles, texts, strict=True), 0, []
    for edit in audit:
        role, text = (None, "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit == KEEP:
            place = AFTER_KEPT[place, role[0]]
        else:
            role, place = EXPECTED[place]
        result.append({"role": role, "text": text})
    return result


@lru_cache(maxsize=4096)
def plan(runs: tuple[tuple[tuple[str, bool] | None, int], ...]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, for runs of equal turns and their lengths."""
    ahead, steps = tuple(COSTS[INSERT] * len(turns) for turns in COMPLETION), []
    for symbol, length in reversed(runs):
        for power in range(length.bit_length()):
            if length >> power & 1:
                steps.append((symbol, power, ahead))
                ahead = _advance(_table(symbol, power), ahead)
    place, audit = 0, []
    for symbol, power, after in reversed(steps):
        edits, place = _unroll(symbol, power, place, _relative(after))
        audit.append(edits)
    return ahead[0], "".join(audit) + COMPLETION[place]


def _advance(table: tuple[Vector, ...], ahead: Vector) -> Vector:
    """Costs still ahead before some turns, from those after them."""
    return tuple(min(map(sum, zip(row, ahead, strict=True))) for row in table)


def _relative(ahead: Vector) -> Vector:
    """The same differences from place to place, so that equal choices are found again."""
    return tuple(cost - min(ahead) for cost in ahead)


@cache
def _table(symbol: tuple[str, bool] | None, power: int) -> tuple[Vector, ...]:
    """Lowest costs from each place to each other over ``2 ** power`` turns of a kind."""
    if power:
        half = _table(symbol, power - 1)
        columns = [_advance(half, column) for column in zip(*half, strict=True)]
        return tuple(zip(*columns, strict=True))
    far = 1 << 40
    columns = [_ahead_of_turn(symbol, tuple(0 if p == end else far for p in PLACES)) for end in PLACES]
    return tuple(zip(*columns, strict=True))


def _edits(symbol: tuple[str, bool] | None, place: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in alphabetical order, with their costs and the places they lead to."""
    yield DELETE, COSTS[DELETE], place
    if symbol:
        role, truncated = symbol
        extra = TRUNCATED_COST * truncated
        if (place, role) in AFTER_KEPT:
            yield KEEP, COSTS[KEEP] + extra, AFTER_KEPT[place, role]
        yield REROLE, COSTS[REROLE] + extra, EXPECTED[place][1]


def _ahead_of_turn(symbol: tuple[str, bool] | None, after: Vector) -> Vector:
    """Costs ahead of one turn, from those after it. Turns may be inserted before it."""
    ahead = [min(cost + after[end] for _, cost, end in _edits(symbol, place)) for place in PLACES]
    for _ in PLACES:
        ahead = [min(ahead[place], COSTS[INSERT] + ahead[EXPECTED[place][1]]) for place in PLACES]
    return tuple(ahead)


@lru_cache(maxsize=4096)
def _unroll(symbol: tuple[str, bool] | None, power: int, place: int, after: Vector) -> tuple[str, int]:
    """The first cheapest edits by alphabet of ``2 ** power`` equal turns, and the place they lead to."""
    if power:
        middle = _relative(_advance(_table(symbol, power - 1), after))
        first, place = _unroll(symbol, power - 1, place, middle)
        second, place = _unroll(symbol, power - 1, place, after)
        return first + second, place
    ahead, inserted = _ahead_of_turn(symbol, after), ""
    while True:
        choices = {edit: end for edit, cost, end in _edits(symbol, place) if cost + after[end] == ahead[place]}
        if COSTS[INSERT] + ahead[EXPECTED[place][1]] == ahead[place]:
            choices[INSERT] = EXPECTED[place][1]
        edit = min(choices)
        place = choices[edit]
        if edit != INSERT:
            return inserted + edit, place
        inserted += edit
