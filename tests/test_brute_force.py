"""Shared expressions against plain-Python versions of the same rules on random lines."""

from __future__ import annotations

import random
import re

import pytest

from quarry.functions import (
    access_log_fields,
    non_space_chars,
    parse_int32,
    purchase_fields,
    repeated_tokens,
    split_tokens,
    strip_control,
)

# made-up characters for random lines: spaces, tabs, \r, signs, digits,
# punctuation, a comma, accented and non-BMP characters
ALPHABET = [" ", " ", " ", "a", "b", "A", "\t", "\r", "+", "-", ".", ",", "0", "7", "9", "é", "\U0001F600", "\x00"]


def java_split(s: str) -> list[str]:
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_trim(s: str) -> str:
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def second_occurrences(tokens: list[str]) -> list[str]:
    seen: dict[str, int] = {}
    out = []
    for t in tokens:
        seen[t] = seen.get(t, 0) + 1
        if seen[t] == 2:
            out.append(t)
    return out


def int32(s: str):
    t = java_trim(s)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


@pytest.fixture(scope="module")
def lines():
    rnd = random.Random(20260309)
    rows = ["", " ", "  ", "a", " a", "a ", "a  b", "\t", "2147483648", " -2147483648 ", "+0", "1,a,2.5"]
    for _ in range(3000):
        rows.append("".join(rnd.choice(ALPHABET) for _ in range(rnd.randint(0, 14))))
    return rows


def test_tokens_trim_and_counts(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = df.select(
        "line",
        split_tokens("line").alias("t"),
        strip_control("line").alias("s"),
        non_space_chars("line").alias("c"),
        repeated_tokens(split_tokens("line")).alias("d"),
        parse_int32("line").alias("v"),
    ).collect()
    for r in got:
        s = r["line"]
        assert r["t"] == java_split(s), s
        assert r["s"] == java_trim(s), s
        assert r["c"] == len(s.replace(" ", "")), s
        assert r["d"] == second_occurrences(java_split(s)), s
        assert r["v"] == int32(s), s


def test_purchase_and_log_fields(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    p = purchase_fields("line")
    a = access_log_fields("line")
    got = df.select("line", p["price"].alias("price"), a["client"].alias("client"), a["status"].alias("status")).collect()
    for r in got:
        s = r["line"]
        f = s.split(",")
        price = f[2].strip(" ") if len(f) == 3 else None
        ok = price is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]{1,2})?", price) is not None
        assert (r["price"] is not None) == ok, s
        if ok:
            assert float(r["price"]) == pytest.approx(float(price)), s
        toks = java_split(java_trim(s).lower())
        assert r["client"] == (toks[0] if toks else None), s
        assert r["status"] == (toks[8] if len(toks) > 8 else None), s


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_numbering_and_frames_on_random_tables(spark, seed):
    from pyspark.sql import functions as F

    from quarry.operators.frames import frame_sums
    from quarry.operators.numbering import index_rows

    rnd = random.Random(seed)
    rows = []
    for g in range(3):
        keys = rnd.sample(range(-500, 500), rnd.randint(0, 60))
        rows += [(g, k, rnd.randint(-9, 9)) for k in keys]
    df = spark.createDataFrame(rows, "g int, k int, v int")
    bits = rnd.randint(0, 4)
    numbered = index_rows(df, [F.col("k")], {"b": F.shiftright(F.col("k"), bits)}, name="pos", group_by=["g"])
    got = {(r["g"], r["k"]): r["pos"] for r in numbered.collect()}
    want = {}
    for g in range(3):
        for i, k in enumerate(sorted(k for gg, k, _ in rows if gg == g)):
            want[(g, k)] = i
    assert got == want
    width = rnd.randint(1, 5)
    sums = frame_sums(numbered, "pos", "v", width=width, group_by=["g"], bucket_size=rnd.randint(1, 6))
    got_sums = {(r["g"], r["pos"]): r["window_sum"] for r in sums.collect()}
    want_sums = {}
    for g in range(3):
        vals = [v for _, v in sorted((k, v) for gg, k, v in rows if gg == g)]
        for p in range(len(vals) - width + 1):
            want_sums[(g, p)] = sum(vals[p : p + width])
    assert got_sums == want_sums


@pytest.mark.parametrize("seed", [5, 6])
def test_tree_levels_on_random_forests(spark, seed):
    from quarry.operators.hierarchy import node_levels, tree_metrics

    rnd = random.Random(seed)
    rows = []
    for tree in range(6):
        n = rnd.choice([1, 2, 5, 40, 300])
        shape = rnd.choice(["chain", "bushy", "random"])
        if n == 1 and rnd.random() < 0.5:
            rows.append((tree, 1, None, "empty", None))
            continue
        for node in range(1, n + 1):
            if node == 1:
                parent = None
            elif shape == "chain":
                parent = node - 1
            elif shape == "bushy":
                parent = 1 + (node - 2) // 8
            else:
                parent = rnd.randint(1, node - 1)
            rows.append((tree, node, parent, rnd.choice(["branch", "leaf"]), rnd.randint(-5, 9)))
    rows += rnd.sample(rows, len(rows) // 10)  # repeated deliveries
    df = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, kind string, value long")
    levels = {(r["tree_id"], r["node_id"]): r["level"] for r in node_levels(df).collect()}
    parent = {(t, n): p for t, n, p, _, _ in rows}

    def level(t, n):
        d = 1
        while parent[(t, n)] is not None:
            n = parent[(t, n)]
            d += 1
        return d

    assert levels == {key: level(*key) for key in parent}
    metrics = {r["tree_id"]: r for r in tree_metrics(node_levels(df)).collect()}
    for t in {t for t, _ in parent}:
        nodes = {(n, k, v) for tt, n, _, k, v in rows if tt == t}
        real = [(n, k, v) for n, k, v in nodes if k != "empty"]
        depth = max((level(t, n) for n, _, _ in real), default=0)
        assert metrics[t]["depth"] == depth
        assert metrics[t]["branch_height"] == max((level(t, n) for n, k, _ in real if k == "branch"), default=0)
        assert metrics[t]["total"] == sum(v for _, _, v in real)
        assert metrics[t]["leaf_total"] == sum(v for _, k, v in real if k == "leaf")


def test_global_rank_on_a_random_table(spark):
    from pyspark.sql import functions as F

    from quarry.operators.ranking import global_rank

    rnd = random.Random(8)
    rows = [(f"k{i:04d}", rnd.choice([1, 1, 1, 2, 3, 50])) for i in range(700)]
    df = spark.createDataFrame(rows, "key string, n int")
    got = {r["key"]: r["rank"] for r in global_rank(df, [F.col("n").desc(), F.col("key")], partitions=5).collect()}
    want = {k: i + 1 for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert got == want
