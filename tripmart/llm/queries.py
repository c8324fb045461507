"""The operators applied to named tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import (
    conversation_repair,
    decontaminate,
    hyperminhash,
    mixing,
    neighbours,
    periodic_runs,
    personal_data,
    quality,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    token_counts,
)
from tripmart.session import checkpointed, read_table, work_dir

# Documents scored at least this are kept.
GOOD_SCORE = 0.3

SHARDS = [f"shard-{k:03}" for k in range(64)]

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its direct and indirect near copies."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat ten words in a row of benchmark items, and of which."""
    found = decontaminate.find_benchmark_passages(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that occur more than once."""
    left = substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"), length=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secret_findings(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in each document: how many of each kind, and where they lie.

    ``ledger`` is the folder that keeps what earlier runs have scanned; without
    one, every text is scanned.
    """
    documents = read_table(spark, folder, "documents")
    found = secret_scan.find_secrets(documents, ledger or work_dir(spark, "secret-ledger"))
    return found.select(
        "doc_id",
        *(_count("secrets", rule.kind).alias(f"n_{rule.kind}") for rule in secret_scan.RULES),
        F.sha2(_listed("secrets"), 256).alias("base_sha256"),
        _listed("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix whose sources weigh 5, 2 and 1 in turn."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"), shares=(5, 2, 1), most_epochs=3)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, from a classifier fitted on the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    scored = quality.with_quality(docs, quality_classifier(docs, read_table(spark, folder, "labels")), ["n_chars"])
    return scored.select(
        "doc_id",
        quality.held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def quality_classifier(docs: DataFrame, labels: DataFrame) -> quality.FactorisationMachine:
    """The classifier behind ``quality_scores``, which reads texts and their lengths only."""
    return quality.train_quality(docs, labels.where(~quality.held_out("doc_id")), ["n_chars"])


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, found through the graph index of all."""
    vectors = neighbours.usable_vectors(read_table(spark, folder, "embeddings"))
    index = checkpointed(neighbours.build_index(vectors, k=10))
    found = neighbours.nearest(index, vectors.where("id % 100 = 0"), k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document."""
    return sharding.with_shard(read_table(spark, folder, "documents").select("doc_id"), SHARDS)


def section_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of each line of each document, by the vocabulary in ``tokenizers`` (by default ``TOKENIZER_DIR``)."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return token_counts.count_section_tokens(read_table(spark, folder, "documents"), ranks)


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: how many plain identifiers of each kind, and where all lie."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *(_count("plain", kind).alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(_listed("plain"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """How many runs each document has, the one with most periods, and hashes of all runs and of the text without them."""
    found = periodic_runs.find_periodic_runs(docs, least_length=24, least_periods=3)
    longer = "run.length * most.period > most.length * run.period"
    most = F.expr(f"reduce(slice(runs, 2, size(runs)), runs[0], (most, run) -> if({longer}, run, most))")
    listed = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return found.withColumn("most", F.when(F.size("runs") > 0, most)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, the cheapest edits that repair it, and a hash of the repaired turns."""
    lines = F.transform("repaired", lambda turn: F.concat_ws(":", turn["role"], turn["text"]))
    return conversation_repair.repair_conversations(turns).select(
        *("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"),
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, and the one of each to keep."""
    groups = hyperminhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, percent=80)
    return groups.select("*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
