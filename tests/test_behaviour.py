"""Clients, baskets, keywords and subtrees: results worked out by hand, and the quality of suggestions."""

import datetime as dt
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from quarry.operators.hierarchy import subtree_totals
from quarry.operators.numbering import sums_before
from quarry.operators.spans import STRETCH, busiest_span, visits
from quarry.plans import client_jobs, log_jobs
from quarry.sources import fresh_dir

START = 1_772_323_200  # 1 March 2026, midnight UTC


@pytest.fixture
def line_table(spark):
    def write(name, lines):
        folder = fresh_dir(spark, "tables")
        rows = [("f", i + 1, line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def test_requests_are_typed_and_other_lines_set_aside(spark, line_table):
    # Made-up log lines.
    folder = line_table("access_lines", [
        ' 10.0.0.1 - Ann [28/FEB/2026:23:30:00 -0100] "GET /a b HTTP/1.1" 200 12 "-" "" \r',
        '10.0.0.2 - - [01/Mar/2026:00:00:00 +0000] "GET /x HTTP/1.1" 404 -',
        '10.0.0.2 - - [31/Feb/2026:00:00:00 +0000] "GET /x HTTP/1.1" 404 -',
        '10.0.0.3 - - [01/Mar/2026:00:00:00 +0000] "GET /x"',
        "",
    ])
    out = fresh_dir(spark, "log")
    first, second = client_jobs.load_access_log(spark, folder, out).orderBy("line_no").collect()
    at = dt.datetime(2026, 3, 1, 0, 30)
    assert tuple(first) == ("f", 1, "10.0.0.1", "Ann", at, "GET", "/a b", 200, 12, None, "")
    assert (second["user"], second["bytes"], second["referrer"], second["agent"]) == (None, 0, None, None)
    assert {str(r["day"]) for r in spark.read.parquet(f"{out}/requests").collect()} == {"2026-03-01"}
    assert {r["line_no"] for r in spark.read.parquet(f"{out}/unreadable").collect()} == {3, 4, 5}


def test_an_empty_log_gives_empty_results(spark, line_table):
    folder = line_table("access_lines", [])
    for job in (client_jobs.load_access_log, client_jobs.client_sessions, client_jobs.client_peak_rate, client_jobs.bytes_per_client):
        assert job(spark, folder).count() == 0


def _events(spark, seconds):
    return spark.createDataFrame([("a", s) for s in seconds], "k string, s long").select("k", F.timestamp_seconds("s").alias("t"))


def test_visits_end_after_silence_and_cross_stretches(spark):
    edge = (START // STRETCH + 1) * STRETCH
    found = visits(_events(spark, [edge - 5, edge + 5, edge + 15, edge + 26, edge + 26]), "k", "t", gap=10)
    assert sorted((r["first"] - edge, r["last"] - edge, r["n"]) for r in found.collect()) == [(-5, 15, 3), (26, 26, 2)]


@pytest.mark.parametrize("width", [1, 7, 60, STRETCH + 3])
def test_busiest_span_matches_brute_force(spark, width):
    rng = random.Random(width)
    edge = (START // STRETCH + 1) * STRETCH
    seconds = [edge + rng.randint(-90, 90) for _ in range(80)] + [edge + 3 * STRETCH + rng.randint(0, 9) for _ in range(5)]
    counts = {s: sum(s <= other < s + width for other in seconds) for s in set(seconds)}
    most = max(counts.values())
    got = busiest_span(_events(spark, seconds), "k", "t", width).first()
    assert (got["n_peak"], got["start"]) == (most, min(s for s, n in counts.items() if n == most))


def test_bytes_follow_the_request_even_if_a_path_holds_spaces(spark, line_table):
    # Made-up log lines.
    head = "10.0.0.1 - - [01/Mar/2026:00:00:00 +0000] "
    folder = line_table("access_lines", [head + '"GET /a b HTTP/1.1" 200 7 "-" "x 1"', head + '"GET / HTTP/1.1" 200 -', head + '"GET / HTTP/1.1"', "", "B x"])
    assert [(r["client"], int(r["bytes"]), r["rank"]) for r in client_jobs.bytes_per_client(spark, folder).orderBy("rank").collect()] == [
        ("10.0.0.1", 7, 1), ("", 0, 2), ("b", 0, 3),
    ]


def test_error_patterns_join_messages_that_differ_in_numbers(spark, line_table):
    folder = line_table("app_log_lines", ["ERROR\tdb-07 lost", "ERROR\t db-12 lost\tmore", "ERROR none", "INFO\tdb-1 lost", "error\tdb-1 lost"])
    rows = {r["pattern"]: (r["n"], r["example"]) for r in log_jobs.error_patterns(spark, folder).collect()}
    assert rows == {"db-# lost": (2, "db-07 lost"), None: (1, None)}


def test_subtree_totals_of_a_chain_and_a_bush(spark):
    chain = [(1, n, n - 1 or None, "branch", 1) for n in range(1, 301)]
    bush = [(2, 1, None, "branch", None)] + [(2, n, 1, "leaf", n) for n in range(2, 102)]
    odd = [(3, 1, None, "empty", None), (4, 5, 9, "leaf", 7)]
    df = spark.createDataFrame(chain + chain[:9] + bush + odd, "tree_id long, node_id long, parent_id long, kind string, value long")
    got = {(r["tree_id"], r["node_id"]): (r["n_nodes"], r["total"]) for r in subtree_totals(df).collect()}
    want = {(1, n): (301 - n, 301 - n) for n in range(1, 301)} | {(2, n): (1, n) for n in range(2, 102)}
    assert got == want | {(2, 1): (101, sum(range(2, 102))), (4, 5): (1, 7)}


def test_subtree_totals_report_cycles(spark):
    df = spark.createDataFrame([(1, 1, 2, "branch", 1), (1, 2, 1, "branch", 1)], "tree_id long, node_id long, parent_id long, kind string, value long")
    with pytest.raises(ValueError, match="cycle"):
        subtree_totals(df)


def test_running_sums_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(g, k, rng.randint(0, 5)) for g in range(3) for k in rng.sample(range(10**9), 200 if g else 1)]
    df = spark.createDataFrame(rows, "g int, k int, n int")
    per_group = sums_before(df, ["k"], "n", "before", ["g"]).collect()
    assert len(per_group) == len(rows)
    assert all(r["before"] == sum(n for g, k, n in rows if g == r["g"] and k < r["k"]) for r in per_group)
