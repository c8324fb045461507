import random
from collections import defaultdict

import pytest

from tests.llm import brute
from tripmart.llm import mixing
from tripmart.llm.mixing import mix_sources, source_targets


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string, size int, key int, target int")


def _rows(seed, sources, count):
    rng = random.Random(seed)
    return [(i, rng.choice(sources), "word " * rng.choice([0, 1, 5, 40, 300]), 0, 0, 0) for i in range(count)]


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10}, {"z": 1, "é": 5, None: 900, "": 0, "B": 70}, {"a": 0}, {}])
def test_targets_equal_repeated_sharing_of_the_excess(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df, (5, 2, 1)).collect()}
    assert got == pytest.approx(brute.targets(sizes, (5, 2, 1)))


@pytest.mark.parametrize("sorted_at_once", [5, 2000])
def test_each_source_meets_its_target_within_half_a_document(spark, monkeypatch, sorted_at_once):
    monkeypatch.setattr(mixing, "SORTED_AT_ONCE", sorted_at_once)
    rows = _rows(7, ["a", "a", "a", "a", "b", "c", "d", None, "e"], 900)
    got = mix_sources(_docs(spark, rows)).collect()
    assert {r.doc_id: r.size for r in got} == {r[0]: len(r[2].split()) for r in rows}
    taken, targets = defaultdict(int), {}
    for r in got:
        source = rows[r.doc_id][1]
        taken[source] += r.copies * r.size
        targets[source] = r.target
        assert r.copies in (r.target // r.source_size, r.target // r.source_size + 1) and r.copies <= 3
    assert all(abs(taken[s] - targets[s]) <= 150 for s in targets)
    assert sorted(got) == sorted(mix_sources(_docs(spark, rows).repartition(3)).collect())


def test_odd_rows(spark):
    rows = [(None, None, None, 0, 0, 0), (1, None, "", 0, 0, 0), (2, "s", "a b", 0, 0, 0), (2, "s", "a b", 0, 0, 0)]
    got = mix_sources(_docs(spark, rows)).collect()
    assert sorted((r.size, r.copies) for r in got) == [(0, 0), (0, 0), (2, 1), (2, 1)]
    assert mix_sources(_docs(spark, [])).count() == 0
