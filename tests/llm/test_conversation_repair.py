import random
from hashlib import sha256
from itertools import pairwise

from tests.llm import brute
from tripmart.llm.conversation_repair import plan, repair_conversations
from tripmart.llm.queries import conversation_repairs

TURNS = "conv_id long, turn int, role string, text string, id string, cost string"
ROLES = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
# Chat turns made up for the test.
TEXTS = ["Yes.", "No!", "Why? ", "cut off", "cut off, too", "", " \t", None, "Ü ", "One.\nTwo."]


def _conversations(rng, count):
    rows = []
    for key in range(count):
        for turn in range(rng.randrange(1, 9)):
            number = rng.choice([turn, turn, turn, turn + 3, None])
            rows.append((key, number, rng.choice(ROLES), rng.choice(TEXTS), "i", "c"))
            rows += [rows[-1]] * (rng.random() < 0.1)
    return rows


def _ordered(rows, key):
    turns = sorted(
        ((r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or "") for r in rows if r[0] == key)
    )
    return [t[1] if t[0] else None for t in turns], [(t[3], t[5]) for t in turns]


def test_repairs_equal_a_search_through_all_edits(spark):
    rows = _conversations(random.Random(1), 250)
    df = spark.createDataFrame(rows, TURNS).repartition(7)
    repaired = {r.conv_id: [tuple(t) for t in r.repaired] for r in repair_conversations(df).collect()}
    got = {r.conv_id: r for r in conversation_repairs(df).collect()}
    assert len(got) == 250
    for key in range(250):
        numbers, turns = _ordered(rows, key)
        known = {n for n in numbers if n is not None}
        found = brute.faults(turns)
        cost, audit, kept = brute.cheapest_repair(turns)
        assert repaired[key] == kept
        assert tuple(got[key]) == (
            key,
            max(known) - min(known) + 1 - len(known) if known else 0,
            *map(found.count, ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)),
            cost,
            audit,
            sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest(),
        )


def test_long_rows_of_equal_turns_are_planned_like_short_ones():
    user, assistant = ("u", False), ("a", False)
    assert plan(((user, 1), (assistant, 1))) == (0, "KK")
    assert plan(((user, 100_000),)) == (50_000, "KR" * 50_000)
    for symbol in (user, assistant, ("", False), ("s", True), ("u", True), None):
        for length in range(1, 12):
            assert plan(((symbol, length),)) == plan(((symbol, 1),) * length)


def test_turns_without_conversation_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, 2, "assistant", "Hi.", "", ""), (None, 1, "user", "Hi.", "", "")], TURNS)
    assert [(r.conv_id, r.cost, r.audit) for r in repair_conversations(df).collect()] == [(None, 0, "KK")]
    assert repair_conversations(df.where("false")).count() == 0
