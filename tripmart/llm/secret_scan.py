r"""Secrets in texts, with a ledger that keeps every text from being scanned twice.

Many paths and versions hold the same text. The scan therefore works on blobs:
texts addressed by their SHA-256. A ledger lists which version of each rule has
seen which blob and what it found. A run scans only pairs of blob and rule
version that the ledger lacks, and findings are joined back to every path.

All row-level work is Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import broadcast_if_small, checkpointed, is_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` of which group ``group`` has ``least`` characters or more.

    ``hint`` matches every text that can hold such a secret, and is quick to
    test. Change ``version`` whenever the rule changes.
    """

    kind: str
    pattern: str
    least: int
    hint: str
    group: int = 0
    version: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        r"""(?i:passw(?:or)?d|secret|token|api_?key)["']?\x20*[:=]""",
        group=1,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 18, r"AKIA[A-Z0-9]{14}"),
    Rule("hex", r"[0-9a-f]{16,}", 16, r"[0-9a-f]{16}"),
)

# Tasks among which the paths of one blob are dealt out.
PATH_GROUPS = 16

LEDGER = "blob string, kind string, version int, spans array<struct<start:int,end:int>>"


def versions_of(texts: DataFrame, path_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``path``, ``text`` and the text's address ``blob``; a null text is empty."""
    text = F.coalesce(text_col, F.lit(""))
    return texts.select(F.col(path_col).alias("path"), text.alias("text"), F.sha2(text, 256).alias("blob"))


def scan(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Ledger rows for all pairs of blob and rule version that ``ledger`` lacks.

    Each has the secrets' ``spans`` in the blob: code points, end exclusive, in
    order; none found gives an empty list, so that the blob counts as seen. Append the result to
    the ledger. ``versions`` comes from ``versions_of``.
    """
    wanted = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    if ledger is None:
        unseen = versions.groupBy("blob").agg(F.first("text").alias("text")).withColumn("missing", wanted)
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("seen"))
        missing = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<struct<kind:string,version:int>>")))
        blobs = versions.select("blob").distinct().join(seen, "blob", "left").select("blob", missing.alias("missing"))
        # Only addresses are compared with the ledger. Few unseen ones are sent to the texts, so that known texts stay in place.
        blobs = broadcast_if_small(checkpointed(blobs.where(F.size("missing") > 0)))
        unseen = versions.join(blobs, "blob").groupBy("blob", "missing").agg(F.first("text").alias("text"))
    found = F.coalesce(*(F.when(F.col("rule.kind") == r.kind, _spans(F.col("text"), r)) for r in rules))
    return unseen.select("blob", "text", F.explode("missing").alias("rule")).select(
        "blob", "rule.kind", "rule.version", found.alias("spans")
    )


def findings(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per path, the secrets that the current rules found in its text.

    One row per row of ``versions``: ``path`` and ``secrets``, an array of
    ``kind``, ``start`` and ``end``, by start and then in the order of the rules.
    """
    order = F.array(*(F.lit(r.kind) for r in rules))
    current = reduce(Column.__or__, ((F.col("kind") == r.kind) & (F.col("version") == r.version) for r in rules))
    found = (
        ledger.where(current & (F.size("spans") > 0))
        .select("blob", F.array_position(order, F.col("kind")).alias("rank"), F.explode("spans").alias("span"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("span.start", "rank", "span.end"))).alias("found"))
    )
    secrets = F.transform(
        "found", lambda s: F.struct(F.get(order, s["rank"].cast("int") - 1).alias("kind"), s["start"], s["end"])
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    # A blob may have very many paths; its few findings are repeated for each group of them.
    paths = versions.select("path", "blob", F.pmod(F.xxhash64("path"), F.lit(PATH_GROUPS)).cast("int").alias("part"))
    found = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PATH_GROUPS - 1))))
    return paths.join(found, ["blob", "part"], "left").select("path", F.coalesce(secrets, none).alias("secrets"))


def find_secrets(
    texts: DataFrame, ledger: str, path_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """The secrets of every text (see ``findings``), scanning only what the ledger in folder ``ledger`` lacks.

    The folder is made by the first run and kept for the next ones, also for
    those over other tables. Each of its rows stands for itself: after a run that
    stopped halfway, or two at once, the ledger is as good as before.
    """
    spark = texts.sparkSession
    versions = versions_of(texts, path_col, text_col)
    known = spark.read.schema(LEDGER).parquet(ledger) if is_folder(spark, ledger) else None
    scan(versions, known, rules).write.mode("append").parquet(ledger)
    return findings(versions, spark.read.schema(LEDGER).parquet(ledger), rules).withColumnRenamed("path", path_col)


def _spans(text: Column, rule: Rule) -> Column:
    """Where a rule's secrets lie: the leftmost matches that do not overlap, less those too short."""
    # Each piece is one match with the text before it, from where the last match ended (\G).
    piece = rf"\G(?s)(.*?)({rule.pattern})"
    gaps, matches = (F.regexp_extract_all(text, F.lit(piece), F.lit(group)) for group in (1, 2))
    sizes = F.regexp_extract_all(text, F.lit(piece), F.lit(2 + rule.group)) if rule.group else matches
    lengths = F.arrays_zip(
        F.transform(gaps, F.length).alias("gap"),
        F.transform(matches, F.length).alias("match"),
        F.transform(sizes, F.length).alias("size"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        begin = done["at"] + piece["gap"]
        end = begin + piece["match"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        kept = F.when(piece["size"] >= rule.least, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = F.aggregate(lengths, start, step, lambda done: done["spans"])
    return F.when(text.rlike(rule.hint), found).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
