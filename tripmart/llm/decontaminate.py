"""Benchmark passages inside training documents, found by winnowing.

Of every window of consecutive word k-grams, only the one with the smallest
hash is kept as a fingerprint. A passage long enough to fill a window yields
the same fingerprint in the benchmark and in a document, so joining the two
sets of fingerprints misses no such passage. Each match is then extended word
by word to the passage's true length, which also rules out equal hashes of
different words.

All row-level work is Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.session import broadcast_if_small

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words per fingerprinted gram.
GRAM = 5

# Bits in the table of benchmark fingerprints that documents are screened with:
# about this many per fingerprint, between the two bounds.
BITS_PER_FINGERPRINT, LEAST_BITS, MOST_BITS = 256, 1 << 16, 1 << 22


def words_of(text: Column) -> Column:
    """Lower-case words: runs of ASCII letters and digits and all non-ASCII characters."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), SEPARATORS), "")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """How much of each document repeats benchmark items.

    A document word is hit if it lies in ``window`` words in a row that an item
    also has. An item with fewer words counts as one passage. Returns per
    distinct ``id_col``: the id, ``n_words``, ``n_hit`` (words hit), and ``items``, the
    sorted ids (as text) of the items whose passages occur. A null or empty text has no words and an
    empty item matches nothing. Items that share an id count as one; passages of
    an item without id are hit but not listed. Documents that share an id
    count as one, with the words of the longest.
    """
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), words_of(F.col(item_text_col)).alias("words")
    ).where(F.size("words") > 0)
    sizes = {
        row["size"] for row in items.select(F.least(F.size("words"), F.lit(window)).alias("size")).distinct().collect()
    }
    # Short items are looked up whole, or by their first gram.
    grams = sorted({min(size, GRAM) for size in sizes}) or [GRAM]
    postings = reduce(DataFrame.unionByName, [_postings(items, size, window) for size in grams]).distinct()
    screens = _screens(postings, grams)

    worded = docs.select(F.col(id_col).alias("id"), words_of(F.coalesce(text_col, F.lit(""))).alias("words"))
    for size in grams:
        worded = worded.withColumn(f"grams{size}", _gram_hashes(F.col("words"), size))
    found = worded.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.explode_outer(F.concat(*(_candidates(size, window, *screens[size]) for size in grams))).alias("at"),
    ).select("id", "n_words", "at.*")

    postings = broadcast_if_small(postings)
    left, right = _equal_words(-1, window), _equal_words(1, window)
    matched = (
        found.join(postings, (found.hash == postings.item_hash) & (found.size == postings.item_size), "left")
        .withColumn("left", left)
        .withColumn("right", right)
        .withColumn("hit", F.col("left") + F.col("right") >= F.col("needed") + 1)
    )
    hit = F.when(
        F.col("hit"), F.sequence(F.col("position") - F.col("left") + 1, F.col("position") + F.col("right") - 1)
    )
    return (
        matched.groupBy("id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.size(F.array_distinct(F.flatten(F.collect_set(hit)))).cast("long").alias("n_hit"),
            F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("item")))).alias("items"),
        )
        .withColumnRenamed("id", id_col)
    )


def _gram_hashes(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words, by their first word's position."""
    return F.when(
        F.size(words) >= size,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - size), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))
        ),
    ).otherwise(F.array().cast("array<bigint>"))


def _is_fingerprint(hashes: Column, i: Column, grams: int) -> Column:
    """Whether gram ``i`` has the smallest hash of any window of ``grams`` grams that holds it."""
    last = F.size(hashes) - grams
    windows = F.sequence(F.greatest(F.lit(0), i - grams + 1), F.least(i, last))
    return F.when(
        last >= 0, F.exists(windows, lambda j: F.array_min(F.slice(hashes, j + 1, grams)) == F.get(hashes, i))
    ).otherwise(False)


def _near(words: Column, i: Column, size: int, window: int) -> list[Column]:
    """The words that a passage through gram ``i`` can reach, and the gram's place among them."""
    start = F.greatest(F.lit(0), i - (window - size))
    return [F.slice(words, start + 1, i - start + window), i - start]


def _postings(items: DataFrame, size: int, window: int) -> DataFrame:
    """The benchmark's fingerprints of ``size`` words, with the words around them."""
    n = F.size("words")
    long_enough = F.lit(size == GRAM) & (n >= window)
    whole = (n < window) & (F.least(n, F.lit(GRAM)) == size)
    hashes = _gram_hashes(F.col("words"), size)
    positions = F.when(
        long_enough,
        F.filter(F.sequence(F.lit(0), n - size), lambda i: _is_fingerprint(F.col("hashes"), i, window - size + 1)),
    ).when(whole, F.array(F.lit(0)))
    near, lead = _near(F.col("words"), F.col("i"), size, window)
    return (
        items.withColumn("hashes", hashes)
        .withColumn("short", whole)
        .withColumn("needed", F.least(n, F.lit(window)))
        .select("*", F.explode(positions).alias("i"))
        .select(
            "item",
            "short",
            "needed",
            F.get("hashes", F.col("i")).alias("item_hash"),
            F.lit(size).alias("item_size"),
            near.alias("item_near"),
            lead.alias("item_lead"),
        )
    )


def _screens(postings: DataFrame, grams: list[int]) -> dict[int, tuple[Column, Column | None]]:
    """Per gram size, bit tables of all fingerprints and of short items', as constants.

    A table's size is bounded whatever the benchmark's; a full one lets more
    candidates through to the join, which decides.
    """
    bits = LEAST_BITS
    wanted = postings.count() * BITS_PER_FINGERPRINT
    while bits < min(wanted, MOST_BITS):
        bits *= 2
    slot = F.pmod("item_hash", F.lit(bits))
    rows = (
        postings.select("item_size", "short", slot.alias("slot"))
        .groupBy("item_size", "short", F.expr("slot div 64").alias("part"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.expr("int(slot % 64)"))).alias("bits"))
        .collect()
    )

    def table(size: int, kinds: tuple[bool, ...]) -> Column | None:
        parts = [0] * (bits // 64)
        for row in rows:
            if row["item_size"] == size and row["short"] in kinds:
                parts[row["part"]] |= row["bits"]
        # Spark folds this into one constant array.
        return F.split(F.lit(",".join(map(str, parts))), ",").cast("array<bigint>") if any(parts) else None

    return {size: (table(size, (True, False)), table(size, (True,))) for size in grams}


def _listed(table: Column | None, value: Column) -> Column:
    if table is None:
        return F.lit(False)
    slot = F.pmod(value, F.size(table) * F.lit(64).cast("long"))
    return F.getbit(F.get(table, F.shiftright(slot, 6).cast("int")), F.pmod(slot, F.lit(64)).cast("int")) == 1


def _candidates(size: int, window: int, table: Column | None, short: Column | None) -> Column:
    """Fingerprints of a document that the benchmark may have too."""
    hashes, words = F.col(f"grams{size}"), F.col("words")
    listed = F.filter(
        F.sequence(F.lit(0), F.size(hashes)),
        lambda i: _listed(table, F.get(hashes, i))
        & (_listed(short, F.get(hashes, i)) | _is_fingerprint(hashes, i, window - size + 1)),
    )

    def candidate(i: Column) -> Column:
        near, lead = _near(words, i, size, window)
        return F.struct(
            F.get(hashes, i).alias("hash"),
            F.lit(size).alias("size"),
            i.alias("position"),
            near.alias("near"),
            lead.alias("lead"),
        )

    return F.transform(listed, candidate)


def _equal_words(step: int, window: int) -> Column:
    """How many words in a row are equal from the gram's first word on, in one direction."""
    equal, total = F.lit(True), F.lit(0)
    for k in range(window):
        equal = equal & F.coalesce(
            F.get("near", F.col("lead") + k * step) == F.get("item_near", F.col("item_lead") + k * step), F.lit(False)
        )
        total = total + equal.cast("int")
    return total
