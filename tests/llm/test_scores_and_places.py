import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ODD_TEXTS, prose, table
from tripmart.llm.neighbours import build_index, nearest, usable_vectors
from tripmart.llm.quality import WORD_SLOTS, amounts, features, fit, train_quality, with_quality
from tripmart.llm.sharding import slot_owners, with_shard


def test_score_equals_the_sum_over_all_pairs_of_features():
    rng = np.random.default_rng(0)
    found = [features(b"some words here %d" % i) for i in range(40)]
    machine = fit(found, [i % 2 for i in range(40)], WORD_SLOTS + 1000)
    machine.vectors[:] = rng.normal(size=machine.vectors.shape) / 4
    x, v = amounts(found[0]), machine.vectors[found[0]]
    pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(len(x)) for j in range(i))
    expected = 1 / (1 + np.exp(-(machine.bias + machine.weights[found[0]] @ x + pairs)))
    assert machine.score(found[0]) == pytest.approx(expected, rel=1e-3)


def test_quality_of_texts_that_were_not_trained_on(spark):
    """Good texts are prose; bad ones shout or repeat a word. All are made up."""
    rng = random.Random(8)
    texts = []
    for i in range(600):
        words = prose(rng, rng.choice([20, 80, 300]))
        texts.append(" ".join(words) + "." if i % 3 else " ".join(words).upper().replace(" ", "!! ") if i % 2 else words[0] * 3 + " b" * 90)
    docs = table(spark, [*enumerate(texts), *((i, t) for i, t in enumerate(ODD_TEXTS, start=1000)), (None, "x")])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(None, 1), (5, None), (9999, 0)], "doc_id long, quality int")
    machine = train_quality(docs, labels, ["words", "hash"])
    scored = with_quality(docs, machine, ["words", "hash"]).collect()
    assert len(scored) == 600 + len(ODD_TEXTS) + 1 and all(0 <= r.score <= 1 for r in scored)
    unseen = [r for r in scored if r.doc_id is not None and 400 <= r.doc_id < 600]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in unseen]) > 0.95


def test_quality_without_labels_or_documents(spark):
    docs, labels = table(spark, [(1, "a b")]), spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in with_quality(docs, train_quality(docs, labels)).collect()] == [0.5]
    assert with_quality(docs.where(F.lit(False)), train_quality(docs, labels)).count() == 0


def _neighbours(spark, rows, queries, k=10, **options):
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = nearest(build_index(vectors, k, **options), vectors.where(F.col("id").isin(queries)), k)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.distance))
    return got


def test_neighbours_reach_the_recall_of_an_exact_search(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 24)).astype(np.float32)
    got = _neighbours(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], list(range(0, 1500, 50)), shard_vectors=500)
    right = 0
    for query, found in got.items():
        apart = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        assert [d for _, d in found] == pytest.approx([apart[i] for i, _ in found]) and len(found) == 10
        right += len({i for i, _ in found} & set(np.argsort(apart)[1:11].tolist()))
    assert right / (10 * len(got)) > 0.9


@pytest.mark.parametrize("large", [3e19, 1e38])
def test_a_very_large_vector_hides_no_others(spark, large):
    vectors = np.random.default_rng(5).normal(size=(300, 8)).astype(np.float32)
    vectors[0] = large
    got = _neighbours(spark, [(i, v.tolist()) for i, v in enumerate(vectors)], [0, 7, 100])
    for query in (7, 100):
        apart = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        assert len({i for i, _ in got[query]} & set(np.argsort(apart)[1:11].tolist())) >= 9
    assert len(got[0]) == 10


def test_common_vectors_ties_and_vectors_that_cannot_be_searched(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(50, [1.0, 1.0]), (51, [1.0, -1.0]), (60, [1.0]), (61, [2.0])]
    rows += [(70, None), (71, []), (72, [0.0, 0.0]), (73, [float("nan"), 1.0]), (74, [None, 1.0]), (None, [1.0, 0.0])]
    got = _neighbours(spark, rows, [0, 5, 50, 60, 72])
    assert got[0] == [(i, 0.0) for i in range(1, 11)]
    assert [i for i, _ in got[5]] == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]
    assert got[50] == [(i, 1.0) for i in range(10)] and got[60] == [(61, 1.0)] and 72 not in got
    assert _neighbours(spark, [], [1]) == {}


def test_slots_are_even_and_mostly_stay_when_a_shard_goes():
    names = [f"s{i}" for i in range(40)]
    before, after = slot_owners(names), slot_owners(names[:-1])
    sizes = Counter(before).values()
    assert len(before) == 65537 and max(sizes) - min(sizes) <= 1
    assert sum(a != b for a, b in zip(before, after) if b != 39 and a != 39) < 0.1 * len(before)
    with pytest.raises(ValueError):
        slot_owners([])


def test_placement_keeps_rows_and_depends_on_the_key_alone(spark):
    df = table(spark, [(None, "a"), (None, "b"), (7, "a"), (7, "a"), *((i, "x") for i in range(100, 3000))])
    placed = with_shard(df.withColumn("slot", F.lit(1)).withColumn("shard", F.lit(2)), ["a", "b", "c"])
    rows = placed.collect()
    assert len(rows) == df.count() and set(placed.columns) == {*df.columns, "slot", "shard"}
    assert all(len({r.shard for r in rows if r.doc_id == key}) == 1 for key in (None, 7))
    assert min(Counter(r.shard for r in rows).values()) > 850
    assert with_shard(df.where(F.lit(False)), ["a"]).count() == 0
