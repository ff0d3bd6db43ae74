"""The tree of conversation beginnings against a plain dictionary of prefixes."""

import hashlib
import random
import re

import pytest

from quarry.llm import prefix_tree, queries

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


def plain_tree(rows, conversations):
    """Nodes by their turns, each with its members, found by walking every conversation."""
    said = {c: [] for c in conversations if c is not None}
    for conv, turn, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        said[conv].append((role or "", text or ""))
    members = {}
    for conv, turns in said.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    result = []
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in under if not any(m[:-1] == n for m in members if len(m) == len(n) + 1)]
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in under if n)
        ended = ",".join(map(str, sorted(c for c in convs if len(said[c]) == len(node))))
        children = sum(len(n) == len(node) + 1 for n in under)
        parent = min(members[node[:-1]]) if node else None
        result.append((min(convs), len(node), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ended.encode()).hexdigest()))
    return sorted(result)


@pytest.mark.parametrize("seed", [0, 1])
def test_matches_a_dictionary_of_prefixes(spark, seed):
    # Made-up turns, few enough that many conversations begin alike.
    rng = random.Random(seed)
    texts = ["hi", "hi there", " a\tb\n c ", "", None, "é\x1cü x", "no"]
    rows = []
    for conv in rng.sample(range(-50, 1000), 80):
        start = rng.choice([None, 0, 3, -(2**62)])
        rows += [(conv, start if start is None and i == 0 else i * 5000 + (start or 0), rng.choice(["user", "user", None]), rng.choice(texts)) for i in range(rng.choice([1, 2, 3, 5, 9]))]
    same = rng.choice(rows)[0]
    rows += [(5000 + i, *r[1:]) for i in range(30) for r in rows if r[0] == same]
    rows.append((None, 0, "user", "left out"))
    conversations = [*{r[0] for r in rows}, 7000, 7001, 7001]
    rng.shuffle(rows)
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = queries.shared_beginnings(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id bigint"))
    assert sorted(tuple(r) for r in got.collect()) == plain_tree(rows, conversations)


@pytest.mark.parametrize("parts", [1, 7, 300])
def test_places_of_a_shuffled_list(spark, parts):
    rng = random.Random(parts)
    steps = [(rng.randrange(parts) << 34) + i for i in range(300)]
    rng.shuffle(steps)
    links = list(zip(steps, [*steps[1:], None], strict=True))
    rng.shuffle(links)
    got = prefix_tree.rank_list(spark.createDataFrame(links, "step bigint, next bigint")).collect()
    assert {r["step"]: r["place"] for r in got} == {s: i for i, s in enumerate(steps)}


def test_without_conversations(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert queries.shared_beginnings(turns, turns.select("conv_id")).count() == 0
