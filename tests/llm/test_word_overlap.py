import random

import numpy as np

from tests.llm import brute
from tests.llm.corpus import documents, prose, table
from tripmart.llm.hyperminhash import estimated_similarity, near_duplicates, sketch
from tripmart.llm.queries import similar_documents


def _family(rng, size, edits, count):
    """Copies of one text with up to ``edits`` words changed, dropped or added."""
    base, copies = prose(rng, size, vocabulary=10**6), []
    for _ in range(count):
        words = list(base)
        for _ in range(rng.randrange(edits)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [f"new{rng.randrange(50)}"] * rng.randrange(2)
        copies.append(" ".join(words))
    return copies


def _expected(rows):
    sets = {key: brute.shingles(text) for key, text in rows}
    roots = brute.overlap_groups(sets)
    return {key: (len(sets[key]), roots[key]) for key in sets}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = [text for _, text in documents()]
    for size, edits, count in ((150, 12, 90), (60, 5, 40), (8, 3, 20), (5, 2, 10), (400, 60, 40)):
        texts += _family(rng, size, edits, count)
    # A chain: each text is linked to its neighbours only.
    long = prose(rng, 300, vocabulary=10**6)
    texts += [" ".join(long[i : i + 100]) for i in range(0, 200, 9)]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=5))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table(spark, rows)).collect()}
    assert got == _expected(rows)


def test_registered_query_on_whole_tables(spark, tmp_path):
    rows = documents(seed=4)
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in similar_documents(spark, str(tmp_path)).collect()}
    assert got == {key: (n, root, key == root) for key, (n, root) in _expected(rows).items()}


def test_rows_without_id_repeated_rows_and_an_empty_table(spark):
    text = "a b c d e f g"
    df = table(spark, [(None, text), (4, text), (4, text), (None, "q r s t u"), (4, "x y"), (None, None), (3, "")])
    got = sorted((tuple(r) for r in near_duplicates(df).collect()), key=str)
    assert got == sorted([(None, 4, 4), (4, 4, 4), (4, 4, 4), (None, 2, None), (4, 1, 4), (None, 0, None), (3, 0, 3)], key=str)
    assert near_duplicates(df.where("false")).count() == 0


def test_estimates_are_close_to_the_true_overlap():
    rng = np.random.default_rng(1)
    for size in (500, 5000, 100_000):
        hashes = rng.integers(0, 2**64, size, dtype=np.uint64)
        for share in (0.0, 0.5, 0.8, 1.0):
            common = int(size * share)
            one, other = hashes[:common], rng.integers(0, 2**64, 2 * (size - common), dtype=np.uint64)
            pair = [sketch(np.append(one, part)) for part in np.split(other, 2)]
            truth = common / (common + len(other)) if size else 0
            assert abs(estimated_similarity(*pair) - truth) < 0.12
