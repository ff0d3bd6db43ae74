"""Phrases and misspellings against plain Python on random made-up words."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.spans import most_at_once
from quarry.operators.vocabulary import likely_misspellings, neighbours, phrase_scores


def one_change_away(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if a == b or len(longer) - len(shorter) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_misspellings_match_comparing_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé😀") for _ in range(rng.randint(1, 6))) for _ in range(250)}
    counts = {w: rng.choice([1, 1, 2, 3, 10, 20, 20, 35]) for w in words}
    want = set()
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m >= 10 * n and one_change_away(word, other)]
        if len(word) >= 4 and near:
            want.add((word, n, min(near)[1], -min(near)[0]))
    found = likely_misspellings(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert {tuple(r) for r in found.collect()} == want
    assert len(want) > 20
    assert likely_misspellings(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_phrase_scores_match_plain_counts(spark):
    rng = random.Random(6)
    lines = [[rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(60)] + [[], None]
    pairs = Counter(p for line in lines if line for p in zip(line, line[1:], strict=False))
    total = sum(pairs.values())
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    rows = spark.createDataFrame([(line,) for line in lines], "words array<string>").select(F.explode(neighbours(F.col("words"))).alias("p")).select("p.*")
    got = {(r["first_word"], r["second_word"]): (r["n"], r["score"]) for r in phrase_scores(rows).collect()}
    assert {pair: n for pair, (n, _) in got.items()} == dict(pairs)
    for (a, b), (n, score) in got.items():
        assert abs(score - n * math.log(n * total / (first[a] * second[b]))) < 1e-5


def test_most_at_once_counts_long_spans_in_every_period(spark):
    rng = random.Random(7)
    spans = [(at, at + rng.choice([0, 3, 9, 10, 70])) for at in (rng.randrange(300) for _ in range(25))] + [(900, 900)]
    want = set()
    for period in range(91):
        n, start = max((sum(a <= t <= b for a, b in spans), -t) for t in range(period * 10, period * 10 + 10))
        if n:
            want.add((period, n, -start))
    assert {tuple(r) for r in most_at_once(spark.createDataFrame(spans, "first bigint, last bigint"), 10).collect()} == want
    assert most_at_once(spark.createDataFrame([], "first bigint, last bigint"), 10).count() == 0
