"""SimHash fingerprints, close pairs and components against brute force."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash
from quarry.llm.components import connected_components
from tests.llm.rows import documents, odd_texts, prose


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(nodes, close):
    """Smallest reachable node of every node, by repeated relaxation."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in close:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_groups_match_brute_force(spark):
    base = prose(150, 3).split(" ")
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 130, 3)]
    texts = [*odd_texts(60), *near, prose(90_000, 4), "One Two", "one two", None]
    docs = documents(spark, texts).withColumn("component_id", F.lit("clash"))
    rows = simhash.near_groups(simhash.fingerprints(docs)).collect()
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == prints
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_groups(prints, close)


@pytest.mark.parametrize("distance", [1, 4])
def test_links_connect_all_close_fingerprints(spark, distance):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 7))) for c in centres for _ in range(120)}
    codes |= {rng.getrandbits(64) for _ in range(500)}
    signed = np.array(sorted(codes), np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(c,) for c in signed], "_print bigint")
    links = [(r["a"], r["b"]) for r in simhash.close_pairs(frame, distance).collect()]
    close = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % 2**64).bit_count() <= distance]
    assert brute_groups(signed, links) == brute_groups(signed, close)
    assert len(links) < 20 * len(signed)


def test_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b", "a b", "c d e"], [None, 5, None])
    rows = simhash.near_groups(simhash.fingerprints(docs)).collect()
    assert sorted((r["text"], r["component_id"]) for r in rows if r["text"] == "a b") == [("a b", 5), ("a b", 5)]
    assert [r["component_id"] for r in rows if r["text"] != "a b"] == [None]
    assert simhash.near_groups(simhash.fingerprints(documents(spark, []))).count() == 0


def test_components_of_chains_hubs_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, i) for i in range(1, 50)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    want = {i: 100 for i in range(101, 161)} | {i: 0 for i in range(1, 50)} | {201: 200}
    assert {r["node"]: r["root"] for r in found} == want
