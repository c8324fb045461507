"""The stages of the corpus pipeline over small tables. All texts and ids are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_contaminated, keep_good, keep_one_of_each, mix, place, run
from tests.llm.corpus import prose
from tripmart.llm.queries import SHARDS

# The columns of documents, and others whose names the stages might use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, key long, doc string, score double, copies int"

RNG = random.Random(21)
PASSAGE = " ".join(prose(RNG, 14))


def _documents(spark, rows):
    """Documents from rows of id, text and source."""
    return spark.createDataFrame(
        [(i, text, "en", source, len(text or ""), 1, "d", 0.5, 2) for i, text, source in rows], COLUMNS
    ).repartition(3)


def _text(words=60):
    return " ".join(prose(RNG, words, 5000))


def _kept(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of benchmark items and of labels, the latter without any row."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([("b1", PASSAGE), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_rejected_documents_go_whatever_their_other_columns(spark, tmp_path):
    good, bad = [_text() for _ in range(80)], [f"BUY {i} NOW!!! " * 30 for i in range(80)]
    rows = [(i, text, "a") for i, text in enumerate(good + bad)]
    labels = [(i, int(i < 80), 0) for i in range(160) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = _documents(spark, [*rows, (None, good[0], None), (None, None, None), (500, "", "a")])
    kept = keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} == {0.5}
    texts = {r.text for r in kept.collect()}
    assert set(good) <= texts and not texts & set(bad)


def test_one_document_of_each_group_stays(spark, folder):
    one, two, three, four = (_text() for _ in range(4))
    docs = _documents(
        spark,
        [(9, one, "a"), (4, one, "b"), (None, one, "a")]
        + [(5, two, "a")] * 3
        + [(None, three, "a")] * 2
        + [(5, four, "a"), (30, None, "a"), (20, "", None), (None, None, None)],
    )
    kept = keep_one_of_each(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _kept(kept) == Counter([(4, one), (5, two), (None, three), (5, four), (20, "")])


def test_contaminated_rows_go_alone(spark, folder):
    clean, leak = _text(), f"{_text()} {PASSAGE} {_text()}"
    docs = _documents(
        spark, [(1, clean, "a"), (1, leak, "a"), (None, leak, "a"), (None, clean, "a"), (2, leak, "a"), (3, None, "a"), (4, "", "a")]
    )
    kept = drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns
    assert _kept(kept) == Counter([(1, clean), (None, clean), (3, None), (4, "")])


def test_sources_meet_their_shares_also_without_ids(spark, folder):
    rows = [(None if i % 3 else i, _text(20), ("a", "b", None)[i % 3]) for i in range(900)]
    mixed = mix(spark, _documents(spark, rows), folder)
    words = {r.source: r.words for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " "))).alias("words")).collect()}
    assert words == {"a": pytest.approx(11250, abs=20), "b": pytest.approx(4500, abs=20), None: pytest.approx(2250, abs=20)}
    assert max(_kept(mixed).values()) <= 3


def test_every_stage_takes_an_empty_table(spark, folder):
    docs = _documents(spark, [])
    for _, stage in STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_the_whole_run_places_what_all_stages_keep(spark, folder):
    texts = [_text() for _ in range(30)]
    rows = [(i, text, "a") for i, text in enumerate(texts)]
    copies = [(100 + i, text, "a") for i, text in enumerate(texts[:10])]
    docs = _documents(spark, [*rows, *copies, (200, f"{_text()} {PASSAGE}", "a")])
    docs.write.parquet(f"{folder}/documents.parquet")
    placed = run(spark, folder)
    assert placed.columns == [*docs.columns, "shard"]
    assert _kept(placed) == Counter((i, text) for i, text, _ in rows)
    assert {r.shard for r in placed.collect()} <= set(SHARDS)
    assert place(spark, docs, folder).count() == docs.count()
