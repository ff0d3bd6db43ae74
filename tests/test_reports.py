"""Report jobs: besides their result row they write the outputs a data team reads."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import log_jobs, purchase_jobs, tally_jobs, text_jobs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_word_count_report_writes_counts_stats_and_stopwords(spark, folder, tmp_path):
    out = str(tmp_path / "wc")
    summary = text_jobs.word_count_report(spark, folder, out_dir=out).first()
    counts = spark.read.parquet(f"{out}/word_counts")
    assert counts.agg(F.sum("n")).first()[0] == summary["total_words"]
    stats = spark.read.parquet(f"{out}/line_stats")
    assert stats.count() == text_jobs.text_lines(spark, folder).count()
    assert stats.agg(F.sum("n_words")).first()[0] == summary["total_words"]
    assert spark.read.parquet(f"{out}/stopwords").count() == text_jobs.load_stopwords(spark, folder).count()


def test_purchase_report_quarantines_and_lists_buyers(spark, folder, tmp_path):
    out = str(tmp_path / "pr")
    row = purchase_jobs.purchase_report(spark, folder, out_dir=out).first()
    lines = spark.read.parquet(f"{out}/lines")
    assert lines.count() == spark.read.parquet(os.path.join(folder, "purchase_lines.parquet")).count()
    bad = lines.filter(F.col("part") == "quarantine")
    assert bad.filter(F.col("bad_line").isNull() | F.col("user").isNotNull()).count() == 0
    assert spark.read.parquet(f"{out}/buyers").count() == row["n_buyers"]


def test_web_log_report_writes_the_404_lines(spark, folder, tmp_path):
    out = str(tmp_path / "web")
    row = log_jobs.web_log_report(spark, folder, out_dir=out).first()
    assert spark.read.parquet(f"{out}/not_found").count() == row["n_not_found"]


def test_upsert_tallies_rerun_changes_nothing(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    first = sorted(map(tuple, tally_jobs.upsert_tallies(spark, folder, store_dir=store).collect()))
    again = sorted(map(tuple, tally_jobs.upsert_tallies(spark, folder, store_dir=store).collect()))
    assert first == again
    assert sorted(r["batch"] for r in spark.read.parquet(f"{store}/applied").collect()) == [1, 2]
