import random

from pyspark.sql import functions as F

from tests.llm import brute
from tests.llm.corpus import ODD_TEXTS, documents, prose, table
from tripmart.llm.decontaminate import find_benchmark_passages
from tripmart.llm.substring_dedup import remove_repeated_passages


def _contamination(spark, docs, items):
    found = find_benchmark_passages(table(spark, docs), spark.createDataFrame(items, "item_id long, text string"))
    return {r.doc_id: (r.n_words, r.n_hit, r.items) for r in found.collect()}


def test_benchmark_passages_equal_a_search_for_every_window(spark):
    docs, rng = documents(2), random.Random(3)
    texts = [text for _, text in docs if text and len(text.split()) > 8]
    items = [(i, " ".join(prose(rng, 4) + rng.choice(texts).split()[:n] + prose(rng, 3))) for i, n in enumerate([9, 10, 11, 30, 80])]
    items += [(90, texts[0].replace(" ", "--").upper()), (91, None), (92, "!"), (10, texts[1])]
    assert _contamination(spark, docs, items) == brute.contamination(docs, items)


def test_short_items_are_found_whole(spark):
    docs = [(1, "Alpha beta gamma delta, epsilon zeta eta theta"), (2, "beta alpha"), (3, "alpha beta gamma delta epsilon"), (4, None)]
    items = [(1, "alpha"), (2, "beta gamma"), (3, "gamma delta epsilon zeta eta theta"), (4, "alpha beta gamma delta epsilon"), (4, "zzz")]
    assert _contamination(spark, docs, items) == brute.contamination(docs, items)


def test_benchmark_search_over_empty_tables(spark):
    assert _contamination(spark, [(1, "a b")], []) == {1: (2, 0, [])}
    assert _contamination(spark, [], [(1, "a b")]) == {}


def test_repeated_passages_equal_a_count_of_every_window(spark):
    docs = documents(4)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(table(spark, docs)).collect()}
    assert got == brute.without_repeats(docs)
    assert sum(removed > 0 for _, removed, _ in got.values()) > 20


def test_passages_at_every_offset_and_just_too_short(spark):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(36)]
    docs = []
    for i in range(45):
        size = 35 if i % 2 else 34
        start = i % 2 + (i // 2) % 2
        docs.append((i, " ".join([*(f"u{i}_{k}" for k in range(i)), *passage[start : start + size], f"v{i}", *prose(rng, i)])))
    for chosen in (docs, docs[0::2], docs[1:4], docs[1:2]):
        got = remove_repeated_passages(table(spark, chosen)).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == brute.without_repeats(chosen)


def test_passages_of_rows_without_id_and_of_an_empty_table(spark):
    text = " ".join(f"w{i}" for i in range(40))
    df = table(spark, [(None, text), (1, text), *((i + 2, t) for i, t in enumerate(ODD_TEXTS))])
    removed = {r.doc_id: r.n_removed for r in remove_repeated_passages(df).collect()}
    assert removed == {None: 40, 1: 40} | {i + 2: 0 for i in range(len(ODD_TEXTS))}
    assert remove_repeated_passages(df.where(F.lit(False))).count() == 0
