"""Prepares a training corpus: five stages from raw documents to placed ones.

Each stage reads what the one before kept. ``run`` writes every stage's result
to the shared checkpoint folder, so a lost executor costs one stage's work at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontaminate import find_benchmark_passages
from tripmart.llm.mixing import mix_sources
from tripmart.llm.quality import with_quality
from tripmart.llm.queries import GOOD_SCORE, SHARDS, quality_classifier
from tripmart.llm.sharding import with_shard
from tripmart.llm.simhash import near_duplicates
from tripmart.session import read_table, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null and empty texts are scored too."""
    machine = quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    scored = with_quality(docs.select(F.struct("*").alias("doc")), machine, ["doc.n_chars"], text_col="doc.text")
    return scored.where(F.col("score") >= GOOD_SCORE).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id.

    A document without an id stays only if no copy has one. Of repeated rows,
    equal in id and text, one stays. Null and empty texts are copies of each other.
    """
    rows = _keyed(docs)
    groups = near_duplicates(rows.select("key", "doc.text"), shingle=3, id_col="key")
    copies = groups.where("key != component_id").select("key")
    return rows.dropDuplicates(["key"]).join(copies, "key", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item, whether or not they have an id."""
    rows = _keyed(docs)
    benchmark = read_table(spark, sf_dir, "benchmark")
    found = find_benchmark_passages(rows.select("key", "doc.text"), benchmark, window=10, id_col="key")
    return rows.join(found.where("n_hit > 0").select("key"), "key", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources weigh 5, 2 and 1 in turn: one row per copy.

    Repeated rows, equal in id and text, are taken equally often.
    """
    rows = _keyed(docs)
    copies = (
        mix_sources(rows.select("key", "doc.source", "doc.text"), shares=(5, 2, 1), most_epochs=3, id_col="key")
        .groupBy("key")
        .agg(F.max("copies").cast("int").alias("copies"))
        .where("copies > 0")
    )
    return rows.join(copies, "key").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def place(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard that each document belongs to."""
    return with_shard(docs, SHARDS)


def _keyed(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, with a ``key`` that differs unless both id and text are equal.

    Keys sort by id, with those of rows without an id last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))
    return docs.select(key.alias("key"), F.struct("*").alias("doc"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", place),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table: the kept documents with their shards."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
