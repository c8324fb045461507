r"""Mixing the documents of several sources to target shares of words.

A source whose target is larger than itself repeats whole: complete epochs come
first. What is then missing is filled by a weighted sample without replacement
after Efraimidis and Spirakis: each document draws an exponential key, scaled by
its quality weight, and documents are taken by ascending key until the running
total of words meets the budget.

A source may hold most of the corpus, so its keys are never sorted in one task:
they are counted in narrow ranges first, which tells in which range the budget
ends, and only that range is sorted.

All row-level work is Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import broadcast_if_small, checkpointed

WORD = r"[^\x20\x09-\x0D]+"

# Quality weight of texts that do not look like prose; prose has weight one.
LEAST_WEIGHT = 0.25

# Documents aimed at in the one range of keys that is sorted.
SORTED_AT_ONCE = 500


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column, size: Column) -> Column:
    """Quality weight of a text: low where words are too short or too long on average for prose."""
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.when(mean.between(3, 15), 1.0).otherwise(LEAST_WEIGHT)


def source_targets(sizes: DataFrame, shares: Sequence[float], most_epochs: int = 3) -> DataFrame:
    """How many words the mix wants of each source.

    ``sizes`` has ``source`` and ``source_size``. By code point, null last, the
    sources weigh ``shares``, repeating. They share the total of all sizes by weight, but none
    exceeds ``most_epochs`` times its size: what is too much goes to the others by
    weight. Adds ``target``. The result has one row per source; these rows are
    the only ones that pass through a single task.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # Sources reach their limits in this order while the others' targets rise.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    weights = F.array(*(F.lit(float(share)) for share in shares))
    return (
        sizes.withColumn("weight", F.get(weights, (F.row_number().over(by_name) - 1) % len(shares)))
        .withColumn("limit", F.col("source_size") * F.lit(float(most_epochs)))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("others", F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.col("left") / F.col("others"))
        .withColumn("free", F.col("level") * F.col("weight") < F.col("limit"))
        # The first source below its limit fixes the level for all after it.
        .withColumn(
            "level",
            F.first(F.when(F.col("free"), F.col("level")), ignorenulls=True).over(
                by_limit.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("target", F.coalesce(F.least("limit", F.col("level") * F.col("weight")), F.col("limit")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    shares: Sequence[float] = (5, 2, 1),
    most_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``id_col``, ``size`` in words, ``source_size``,
    ``target`` (words wanted of its source; see ``source_targets``) and ``copies``.
    A source's documents are taken whole, so its total differs from the target
    by half of a document at most.
    Null sources form one source. Null and empty texts have no words; they come
    with every complete epoch. A source without any words is left out. Rows that are equal draw equal keys and count one after the other.
    The same input and ``seed`` give the same mix.
    """
    size = count_words(F.col(text_col))
    docs = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"))
    # Uniform in (0, 1): 53 bits of a hash of the id.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + 0.5) / float(2**53)
    sized = checkpointed(
        docs.select("id", "source", "text", size.alias("size"))
        .select("id", "source", "size", prose_weight(F.col("text"), F.col("size")).alias("quality"))
        .withColumn("key", -F.log(uniform) / F.col("quality"))
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(totals.select("source", "source_size"), shares, most_epochs)
    budgets = (
        targets.alias("t").join(totals.alias("n"), F.col("t.source").eqNullSafe(F.col("n.source")))
        .select("t.*", (F.floor(F.col("n") / SORTED_AT_ONCE) + 1).alias("ranges"))
        # Rounding may leave a target a little below a whole number of epochs.
        .withColumn("epochs", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)) + 1e-9))
        .withColumn("budget", F.greatest(F.col("target") - F.col("epochs") * F.col("source_size"), F.lit(0.0)))
        .withColumnRenamed("source", "name")
    )
    budgets = broadcast_if_small(checkpointed(budgets))
    # Ranges of keys that hold about equally many documents, whatever their weights.
    spread = 1 - (F.exp(-F.col("key")) + F.exp(-F.col("key") * LEAST_WEIGHT)) / 2
    keyed = (
        sized.join(budgets, sized.source.eqNullSafe(budgets.name))
        .withColumn("range", F.floor(spread * F.col("ranges")))
    )
    ends = (
        keyed.groupBy("name", "range", "budget").agg(F.sum("size").alias("words"))
        .withColumn("until", F.sum("words").over(Window.partitionBy("name").orderBy("range")))
        .where("until >= budget")
        .groupBy(F.col("name").alias("ends_in"))
        .agg(F.min(F.struct("range", (F.col("until") - F.col("words")).alias("before"))).alias("last"))
    )
    ends = broadcast_if_small(checkpointed(ends))
    placed = keyed.join(ends, keyed.name.eqNullSafe(ends.ends_in), "left")
    in_last = F.col("range") == F.col("last.range")
    # Documents outside the last range need no order: each is a group of its own.
    alone = F.when(in_last, F.lit(0)).otherwise(F.xxhash64("id", "key"))
    by_key = Window.partitionBy("name", "range", alone).orderBy("key", "id")
    upto = F.sum("size").over(by_key.rowsBetween(Window.unboundedPreceding, 0))
    taken = F.when(in_last, F.col("last.before") + upto - F.col("size") / 2 <= F.col("budget")).otherwise(
        F.coalesce(F.col("range") < F.col("last.range"), F.lit(True))
    )
    return placed.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("epochs") + F.when(taken & (F.col("budget") > 0), 1).otherwise(0)).cast("long").alias("copies"),
    )
