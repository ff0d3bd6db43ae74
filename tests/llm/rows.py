"""Small document tables built for the tests."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Characters and strings that tokenizers and splitters treat in special ways.
ODD = [" ", "  ", "   ", "\n", "\n\n", "\t", "\r", "\x00", "\x1c", "\x85", "\xa0", "　", "▁", "a", "the", "The", "'s", "don't", ".", "--", "12", "é", "中文", "😀", "<s>", "<|endoftext|>", "</s>"]


def odd_texts(n: int, seed: int = 0) -> list[str | None]:
    """Random mixtures of odd strings, with null, empty and blank texts and repeats."""
    rng = random.Random(seed)
    texts = ["".join(rng.choices(ODD, k=rng.randint(1, 12))) for _ in range(n)]
    return [None, "", " ", "  ", "\n", *texts, texts[0], texts[0]]


def prose(words: int, seed: int) -> str:
    """Made-up words in lines of ten, some of them frequent."""
    rng = random.Random(seed)
    drawn = ["".join(rng.choices(["ka", "lo", "mi", "ter", "an", "the"], k=rng.randint(1, 3))) for _ in range(words)]
    return "\n".join(" ".join(drawn[i : i + 10]) for i in range(0, words, 10))


def documents(spark, texts, ids=None):
    """A documents table; ``ids`` defaults to 0, 1, 2, ..."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", "s0", None) for i, t in zip(ids, texts, strict=True)], DOC_SCHEMA)
