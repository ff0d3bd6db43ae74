"""Phrase mining against counting every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n int"


def counted(rows, longest):
    """All phrases of each language with their counts; the empty tuple counts the words."""
    found = {}
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = found.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i : i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    return found


def strongest(rows, least, longest, k):
    result = []
    for lang, f in counted(rows, longest).items():
        n = f[()]
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and f[p[i:j]] == a}
        scored = []
        for p, a in frequent.items():
            if p not in held:
                score, _, left, right = min((1000 * a * n // (f[p[:c]] * f[p[c:]]), c, f[p[:c]], f[p[c:]]) for c in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:k])]
    return sorted(result)


def texts(n, seed):
    rng = random.Random(seed)
    words = ["The", "the", "a", "of", "new", "york", "YORK", "é", "\x00", "\x1c", "#", "x" * 40]
    fixed = ["in the city of new york", "once upon a time there was", "a b a b a b a b"]
    ends = [" ", "  ", "\t", " ", ", ", ".\n", "?!", "\r\n", " "]
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        yield "".join(p + rng.choice(ends) for p in parts), rng.choice(["en", "en", "de", None])


@pytest.mark.parametrize("sample", [0.0, 0.5])
def test_matches_plain_counting_whatever_the_sample(spark, sample):
    rows = [*texts(300, 1), (None, "en"), ("", "fr"), *[("one very long repeat of words here", "es")] * 12]
    df = spark.createDataFrame([(i, t, lang, "x", i) for i, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    got = phrases.collocations(df, least=10, longest=5, k=30, sample=sample)
    assert sorted(tuple(r) for r in got.collect()) == strongest(rows, 10, 5, 30)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_task_names_each_phrase_once(spark):
    rows = spark.createDataFrame([(t, lang or "und") for t, lang in texts(60, 2)], "text string, lang string").coalesce(1)
    every = np.full(1 << (phrases.FILTER_BITS - 6), ~np.uint64(0))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "10")
    try:
        got = [((r["lang"], r["phrase"]), r["n"]) for r in phrases._counted(rows, 3, every, every).collect()]
    finally:
        spark.conf.set(setting, before)
    want = {(lang, " ".join(p)): n for lang, own in counted(rows.select("text", "lang").collect(), 3).items() for p, n in own.items()}
    assert len(got) == len(want) and dict(got) == want


def test_counts_beyond_what_a_task_holds_are_passed_on():
    batches = [pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "phrase": [f"{i % 5} {j}" for j in range(4)], "n": [1] * 4}) for i in range(50)]
    found = Counter()
    for batch in phrases.added_up(batches, held_rows=10):
        for row in batch.to_pylist():
            found[row["phrase"]] += row["n"]
    assert found == {f"{i} {j}": 10 for i in range(5) for j in range(4)}
