"""Properties that hold whatever the data: layouts, numbering, samplers, sources and plans."""

from __future__ import annotations

import glob
import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import numbering as N
from quarry.operators.combine import CounterStore
from quarry.operators.frames import frame_sums
from quarry.plans import log_jobs, purchase_jobs, text_jobs
from quarry.sources import fresh_dir


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_bucketed_index_equals_a_global_row_number(spark):
    rows = [(f"f{i % 3}", i // 3, i) for i in range(500)] + [("f1", 7, -1)]  # a repeated position
    df = spark.createDataFrame(rows, "file_name string, line_no int, v int")
    got = N.index_rows(df, [F.col("file_name"), F.col("line_no")], {"f": F.col("file_name"), "b": F.floor(F.col("line_no") / 5)})
    plain = df.withColumn("want", F.row_number().over(Window.orderBy("file_name", "line_no")) - 1)
    pairs = got.join(plain, ["file_name", "line_no", "v"]).select("pos", "want", "file_name", "line_no")
    assert sorted(r["pos"] for r in got.collect()) == list(range(501))
    mism = pairs.filter(F.col("pos") != F.col("want")).collect()
    assert all(r["file_name"] == "f1" and r["line_no"] == 7 for r in mism)


def test_frames_match_a_plain_window(spark):
    df = spark.range(0, 50).select(F.col("id").alias("pos"), (F.col("id") * 7 % 11).alias("value"))
    got = {r["pos"]: r["window_sum"] for r in frame_sums(df, "pos", "value", width=4, bucket_size=3).collect()}
    w = Window.orderBy("pos").rowsBetween(0, 3)
    want = {r["pos"]: r["s"] for r in df.select("pos", F.sum("value").over(w).alias("s")).collect() if r["pos"] <= 46}
    assert got == want


def test_search_partitions_lines(spark, odd):
    total = text_jobs.text_lines(spark, odd).count()
    with_ = text_jobs.lines_with_token(spark, odd, word="the").count()
    without = text_jobs.lines_without_token(spark, odd, word="the").count()
    assert with_ + without == total


def test_word_counts_add_up(spark, odd):
    total = text_jobs.total_words(spark, odd).first()["n"]
    assert text_jobs.word_count(spark, odd).agg(F.sum("n")).first()[0] == total
    merged = text_jobs.merge_word_counts(spark, odd)
    assert merged.agg(F.sum("n")).first()[0] == total
    assert merged.filter(F.col("n") != F.col("n_a") + F.col("n_b")).count() == 0


def test_duplicate_words_agree_with_counts(spark, odd):
    df = text_jobs.duplicate_words_per_line(spark, odd)
    assert df.filter(F.size("duplicates") != F.col("n_duplicates")).count() == 0
    assert sorted(r[0] for r in df.select("line_index").collect()) == list(range(df.count()))


def _bounds(n, f):
    spread = 5 * math.sqrt(f * (1 - f) * n) + 1
    return f * n - spread, f * n + spread


def test_counter_store_skips_applied_batches(spark, small):
    root = fresh_dir(spark, "store-test")
    t = spark.read.parquet(os.path.join(small, "tally_updates.parquet"))
    store = CounterStore(spark, root)
    store.apply_all(t)
    first = sorted(map(tuple, store.table().collect()))
    again = CounterStore(spark, root)
    assert again.apply(2, t.filter("batch = 2").select("key", "value")) is False
    assert sorted(map(tuple, again.apply_all(t).collect())) == first


def test_plans_stay_in_the_jvm(spark, small):
    for job in (text_jobs.top_words, text_jobs.read_text_lines, purchase_jobs.revenue_by_product, log_jobs.requests_per_hour):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = text_jobs.read_text_lines(spark, small)._jdf.queryExecution().executedPlan().toString()
    # the only single-partition exchange is over the small bucket-count table
    assert plan.count("SinglePartition") <= 1


def test_ranking_every_word_matches_a_global_rank(spark, odd):
    from tests.oracle import assert_matches, duck

    sql = (
        "SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n "
        f"FROM ({text_jobs.NON_STOP_WORD_COUNTS_SQL})"
    )
    assert_matches(text_jobs.top_words(spark, odd, k=None), duck(odd), sql)


def _scan_line(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return next(line for line in plan.splitlines() if "FileScan" in line)


def test_filters_and_columns_reach_the_scan(spark, small):
    assert "StringStartsWith(line,ERROR)" in _scan_line(log_jobs.error_messages(spark, small))
    assert "StringContains(line,are)" in _scan_line(text_jobs.lines_containing_text(spark, small))
    assert "ReadSchema: struct<line:string>" in _scan_line(text_jobs.word_count(spark, small))
