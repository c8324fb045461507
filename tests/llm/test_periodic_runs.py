import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm import brute
from tests.llm.corpus import ODD_TEXTS, prose, table
from tripmart.llm.periodic_runs import find_periodic_runs
from tripmart.llm.queries import periodic_run_summary


def _looped_texts():
    """Texts made up for the test: loops of many periods, side by side, nested, overlapping and cut off."""
    rng = random.Random(3)
    texts = [*ODD_TEXTS, "a " * 23, "a " * 24, "a " * 500, "a b " * 12, " a b\tb\n" * 9 + "a", "a " * 30 + "b " + "a " * 30]
    texts += ["a a b a a b a a b " * 3 + "c " + "a a b " * 9, ("a " * 24 + "b ") * 4, "ab cd " * 40 + "cd ab " * 40]
    for _ in range(120):
        words = prose(rng, rng.choice([1, 5, 60]), vocabulary=rng.choice([1, 2, 400]))
        for _ in range(rng.randrange(4)):
            block = prose(rng, rng.randrange(1, 40), vocabulary=rng.choice([1, 2, 30]))
            length = rng.randrange(1, 5 * len(block) + 20)
            at = rng.randrange(len(words) + 1)
            words[at:at] = (block * length)[:length]
        texts.append(" ".join(words))
    return list(enumerate(texts))


def test_runs_equal_a_trial_of_every_period(spark):
    rows = _looped_texts()
    got = {r.doc_id: r for r in find_periodic_runs(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    for key, text in rows:
        tokens = brute.words(text)
        runs = brute.periodic_runs(tokens)
        assert (got[key].n_words, [tuple(r) for r in got[key].runs]) == (len(tokens), runs), text
        assert got[key].collapsed_text == brute.without_runs(tokens, runs)


def test_summary_names_the_run_with_most_periods(spark):
    rows = _looped_texts()
    got = {r.doc_id: r for r in periodic_run_summary(table(spark, rows)).collect()}
    for key, text in rows:
        tokens = brute.words(text)
        runs = brute.periodic_runs(tokens)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(got[key]) == (
            key,
            len(runs),
            *best,
            1000 * best[1] // best[2] if runs else None,
            sha256(lines.encode()).hexdigest(),
            sha256(brute.without_runs(tokens, runs).encode()).hexdigest(),
        )


def test_a_very_long_text_repeated_rows_and_an_empty_table(spark):
    rng = random.Random(5)
    block = prose(rng, 50_000, vocabulary=10**6)
    df = table(spark, [(1, " ".join(block * 3 + block[:7])), (1, "x " * 30), (1, "x " * 30), (None, None)])
    got = sorted(([tuple(r) for r in row.runs], row.collapsed_text) for row in find_periodic_runs(df).collect())
    assert got == [([], ""), ([(0, 30, 1)], "x"), ([(0, 30, 1)], "x"), ([(0, 150_007, 50_000)], " ".join(block))]
    assert find_periodic_runs(df.where(F.lit(False))).count() == 0
    with pytest.raises(ValueError, match="least_periods"):
        find_periodic_runs(df, least_periods=2)
