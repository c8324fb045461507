"""Small invented corpora. All texts are made up for the tests."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", "   \t\n", "One", "ÉTÉ Straße x naïve", "a\x0bb\x0cc d\x1ce", "İ K ſ", "x" * 5000, "-- !! ??"]

DOCS = "doc_id long, text string, simhash string, id string, words int, hash double"


def prose(rng: random.Random, count: int, vocabulary: int = 400) -> list[str]:
    return [f"{rng.choice(['w', 'W', 'é', 'Z'])}{rng.randrange(vocabulary)}" for _ in range(count)]


def documents(seed: int = 0, count: int = 60) -> list[tuple[int, str | None]]:
    """Documents of many lengths, with exact copies, near copies, shared passages and odd texts."""
    rng = random.Random(seed)
    shared = prose(rng, 60)
    texts: list[str | None] = list(ODD_TEXTS)
    for i in range(count):
        words = prose(rng, rng.choice([2, 8, 40, 120, 600]))
        if i % 4 == 0:
            at = rng.randrange(len(words) + 1)
            words[at:at] = shared[rng.randrange(20) :]
        texts.append(" ".join(words))
    for text in texts[-20:]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        texts += [text, " ".join(words)]
    texts.append(" ".join((shared[:7] * 30)))
    return list(enumerate(texts, start=3))


def table(spark, rows):
    """Rows of id and text, with further columns whose names operators might use themselves."""
    return spark.createDataFrame([(i, t, "s", "i", 1, 0.5) for i, t in rows], DOCS).repartition(5)
