"""As-of joins, overlaps, quantiles, table changes and daily summaries against plain Python."""

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import spans as spans_module
from quarry.operators.asof import carry_last, latest_before
from quarry.operators.changes import changed_keys
from quarry.operators.quantiles import exact_quantiles
from quarry.operators.spans import count_overlaps
from quarry.plans import client_jobs
from quarry.plans.client_jobs import timed_requests, unique_clients_by_period
from quarry.sources import fresh_dir


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_latest_before(spark, stretch):
    rng = random.Random(stretch)
    rows = [(i, rng.choice([1, 1, 1, 2, None]), rng.choice([None, *range(-30, 30)])) for i in range(400)]
    left, right = rows[:200], [*rows[200:], rows[201]]
    schema = "id int, who int, at bigint"
    got = latest_before(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), "who", "at", "id", "found", stretch)
    want = {i: max(((a, j) for j, w, a in right if None not in (w, a, at, who) and w == who and a < at), default=None) for i, who, at in left}
    assert {r["id"]: r["found"] and (r["found"]["at"], r["found"]["id"]) for r in got.collect()} == want
    assert got.count() == len(left)


@pytest.mark.parametrize("stretch", [1, 7, 1000])
def test_the_last_value_is_carried_on_without_a_join(spark, stretch):
    rng = random.Random(stretch)
    rows = [(i, rng.choice(["a", "a", "b", None]), rng.choice([None, *range(-30, 30)]), rng.choice([None, None, i])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, who string, at int, value int")
    got = carry_last(df, ["who"], ["at", "id"], F.floor(F.col("at") / stretch), F.col("value"), "last")
    last, want = {}, {}
    for i, who, _, value in sorted(rows, key=lambda r: (r[2] is not None, r[2], r[0])):
        want[i] = last.get(who)
        last[who] = last.get(who) if value is None else value
    assert got.columns == [*df.columns, "last"] and got.count() == len(rows)
    assert {r["id"]: r["last"] for r in got.collect()} == want
    assert "Join" not in got._jdf.queryExecution().executedPlan().toString()


def test_values_of_short_use_are_carried_on_in_one_shuffle(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", None]), rng.choice([None, *range(-30, 30)])) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, who string, at int")
    stretch, until = (F.floor((F.col("at") + after) / 7) for after in (0, 5))
    got = carry_last(df, ["who"], ["at", "id"], stretch, F.struct("at", "id"), "last", until)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    last, want = {}, {}
    for i, who, at in sorted(rows, key=lambda r: (r[2] is not None, r[2], r[0])):
        want[i] = last.get(who)
        last[who] = (at, i)
    assert got.columns == [*df.columns, "last"] and got.count() == len(rows)
    for r in got.collect():
        if r["at"] is not None and want[r["id"]] and want[r["id"]][0] is not None and r["at"] - want[r["id"]][0] <= 5:
            assert tuple(r["last"]) == want[r["id"]]


def _log(spark, requests):
    """A folder with made-up log lines of ``(client, seconds, path, status)``; every third line is delivered twice."""
    rows = []
    for i, (client, second, path, status) in enumerate(requests):
        at = dt.datetime(2026, 3, 1) + dt.timedelta(seconds=second)
        rows += [("f", i, f'{client} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {path} HTTP/1.1" {status} {i}')] * (2 if i % 3 == 0 else 1)
    folder = fresh_dir(spark, "tables")
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{folder}/access_lines.parquet")
    return folder


def test_outages_are_told_from_failures_and_the_answers_after_them(spark, monkeypatch):
    rng = random.Random(3)
    requests = [("c", rng.randrange(200_000), rng.choice(["/a", "/a?x=1", "/b", "/c"]), rng.choice([200, 200, 200, 404, 500, 599])) for _ in range(300)]
    want, n_kept = [], 0
    for page in ("/a", "/b", "/c"):
        start, n = None, 0
        for second, _, status in sorted((s, i, status) for i, (_, s, path, status) in enumerate(requests) if path.split("?")[0] == page):
            if status >= 500:
                start, n = second if n == 0 else start, n + 1
            elif n:
                want.append((page, start, second, n))
                n_kept, n = n_kept + n + 1, 0
        if n:
            want.append((page, start, None, n))
            n_kept += n
    written, write = {}, client_jobs.materialize

    def noted(df, label):
        written[label] = write(df, label)
        return written[label]

    monkeypatch.setattr(client_jobs, "materialize", noted)
    seconds = [(F.unix_seconds(c) - 1_772_323_200).alias(c) for c in ("outage_start", "outage_end")]
    got = client_jobs.page_outages(spark, _log(spark, requests)).select("page", *seconds, "n_failed").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert written["troubled"].count() == n_kept


@pytest.mark.parametrize("gap", [-1, 0, 1800, 30_000])
def test_next_pages_follow_within_the_gap(spark, gap):
    rng = random.Random(gap)
    requests = [(rng.choice(["Hot", "hot", "hot", "few"]), rng.randrange(0, 150_000, 300), rng.choice(["/a", "/a?x=1", "/b", "/c"]), 200) for _ in range(400)]
    last, steps = {}, defaultdict(Counter)
    for second, _, client, page in sorted((s, i, client.lower(), path.split("?")[0]) for i, (client, s, path, _) in enumerate(requests)):
        if client in last and second - last[client][0] <= gap:
            steps[last[client][1]][page] += 1
        last[client] = second, page
    want = {
        (page, rank, follower, n, n / sum(found.values()))
        for page, found in steps.items()
        for rank, (follower, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:2], 1)
    }
    assert {tuple(r) for r in client_jobs.next_pages(spark, _log(spark, requests), 2, gap).collect()} == want


def test_count_overlaps(spark, monkeypatch):
    rng = random.Random(5)
    passes, add_up = [], spans_module.sums_before
    monkeypatch.setattr(spans_module, "sums_before", lambda *given: passes.append(given) or add_up(*given))

    def spans(n):
        return [(s, s + rng.choice([0, 0, 1, 5, 60])) for s in (rng.randrange(200) for _ in range(n))]

    asked, others = [*spans(60), (3, None), (500, 501), (500, None)], [*spans(150), (0, 190)]
    got = count_overlaps(spark.createDataFrame(asked, "first bigint, last bigint"), spark.createDataFrame(others, "first bigint, last bigint"), "n")
    want = [(a, b, sum(y >= a and (b is None or x <= b) for x, y in others)) for a, b in asked]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert len(passes) == 1, "begun and ended spans are added up in one pass over the moments"


def test_exact_quantiles(spark):
    rng = random.Random(8)
    values = [0, 1, -1, 2**62, -(2**63), 2**63 - 1, 65535, 65536, None]
    rows = [(g, rng.choice([rng.choice(values), rng.randrange(-(10**6), 10**6)])) for g in ["hot"] * 500 + [None] * 30 + ["few"] * 3] + [("none", None), ("one", 7)]
    shares = {"low": 1, "mid": 50, "high": 99, "top": 100}
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    want = {g: (len(v), *[sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in shares.values()]) for g, v in groups.items()}
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = exact_quantiles(df, ["g"], "v", shares)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == plan.count("Join") == 1, "single values are joined once, where they lie"
    assert exact_quantiles(df.limit(0), ["g"], "v", shares).count() == 0
    assert {r["g"]: tuple(r)[1:] for r in got.collect()} == want


def test_changes_turn_the_old_version_into_the_new(spark):
    rng = random.Random(2)
    old = {k: rng.choice([None, 0, 1]) for k in rng.sample(range(-5000, 5000), 800)}
    new = {k: v if rng.random() < 0.9 else rng.choice([None, 0, 2]) for k, v in old.items() if rng.random() < 0.95} | {9000: 0, 9001: None}
    old_df, new_df = (spark.createDataFrame(list(d.items()), "key bigint, value bigint") for d in (old, new))
    want = {(k, "removed" if k not in new else "added" if k not in old else "changed", old.get(k), new.get(k)) for k in old.keys() | new.keys() if k not in new or k not in old or old[k] != new[k]}
    rows = [tuple(r) for r in changed_keys(old_df, new_df, "key", "value").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want
    assert changed_keys(old_df, old_df, "key", "value").count() == 0


def test_stored_summaries_estimate_clients_of_every_period(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    days = defaultdict(set)
    for r in timed_requests(spark, folder).select("client", F.to_date("time").alias("day")).distinct().collect():
        days[r["day"]].add(r["client"])
    exact = {(a, b): len(set().union(*[days[d] for d in days if a <= d <= b])) for a, b in itertools.combinations_with_replacement(sorted(days), 2)}
    got = {(r["first_day"], r["last_day"]): r["n_clients"] for r in unique_clients_by_period(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[p] - n) <= 0.05 * n for p, n in exact.items())
