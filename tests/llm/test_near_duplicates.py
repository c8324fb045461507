import random

from pyspark.sql import functions as F

from tests.llm import brute
from tests.llm.corpus import documents, table
from tripmart.llm.components import connected_components
from tripmart.llm.simhash import links, near_duplicates


def _signed(value):
    return value - 2**64 if value >= 2**63 else value


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = documents()
    got = {r.doc_id: (r.simhash, r.component_id) for r in near_duplicates(table(spark, rows)).collect()}
    prints = {i: brute.simhash(text) for i, text in rows}
    roots = brute.components(prints)
    assert got == {i: (_signed(prints[i]), roots[i]) for i in prints}


def test_links_in_sparse_and_dense_neighbourhoods(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for p in prints[:20]]
    prints += [p ^ (7 << rng.randrange(60)) for p in prints[20:30]]
    dense = rng.getrandbits(64)
    for _ in range(150):
        prints.append(dense ^ sum(1 << b for b in rng.sample(range(20), rng.randrange(6))))
    nodes = dict(enumerate(dict.fromkeys(prints)))
    df = spark.createDataFrame([(_signed(p), n) for n, p in nodes.items()], "simhash long, node long")
    found = {r.node: r.root for r in connected_components(links(df)).collect()}
    assert {n: found.get(n, n) for n in nodes} == brute.components(nodes)


def test_components_of_a_chain_a_star_and_odd_links(spark):
    rows = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 4), (200, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(rows, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}


def test_rows_without_id_repeated_rows_and_an_empty_table(spark):
    df = table(spark, [(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, "q r s t u")])
    got = sorted(near_duplicates(df).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in got] == [(2, 2), (2, 2), (None, 2), (None, None)]
    assert near_duplicates(df.where(F.lit(False))).count() == 0
