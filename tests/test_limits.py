"""Cases at the edges of size and form: empty tables, odd fields, cycles, large means, many files."""

import os

import pytest
from quarry.operators.combine import CounterStore
from quarry.operators.hierarchy import node_levels
from quarry.plans import log_jobs, purchase_jobs, text_jobs, tree_jobs
from quarry.sources import fresh_dir

LINES = "file_name string, line_no int, line string"


@pytest.fixture
def tables(spark):
    """Writes line tables to a fresh folder and returns its path."""
    folder = fresh_dir(spark, "tables")

    def write(**lines):
        for name, rows in lines.items():
            numbered = [("f", i + 1, row) if isinstance(row, str) else row for i, row in enumerate(rows)]
            spark.createDataFrame(numbered, LINES).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def test_only_spaces_around_a_price_are_ignored(spark, tables):
    folder = tables(purchase_lines=["a,b, 9.99 ", "a,b,9.99\t", "a,b,9.99\r", "a,b,\t1", "c,d,-2.5"])
    rows = purchase_jobs.quarantine_purchase_lines(spark, folder).orderBy("line_no").collect()
    assert [r["price"] and str(r["price"]) for r in rows] == ["9.99", None, None, None, "-2.50"]


def test_missing_paths_keep_their_case(spark, tables):
    line = '10.0.0.1 - - [01/Mar/2026:00:00:00 +0000] "GET {} HTTP/1.1" 404 5'
    folder = tables(access_lines=[line.format(p) for p in ("/Logo.png", "/logo.png", "/Logo.png")])
    assert [(r["path"], r["n"]) for r in log_jobs.not_found_paths(spark, folder).orderBy("rank").collect()] == [("/Logo.png", 2), ("/logo.png", 1)]


def test_files_are_split_at_the_lower_median(spark, tables):
    folder = tables(text_lines=[(f"f{i:03}", 1, "w") for i in range(8)] + [("f000", 2, "w w")])
    assert text_jobs.lower_median_file(text_jobs.text_lines(spark, folder)) == "f003"
    assert [tuple(r) for r in text_jobs.merge_word_counts(spark, folder).collect()] == [("w", 6, 4, 10)]


def test_the_word_report_prints_its_summary(spark, tables, capsys):
    folder = tables(text_lines=["the cup the"])
    spark.createDataFrame([(1, "the")], "line_no int, line string").write.parquet(f"{folder}/common_words.parquet")
    text_jobs.word_count_report(spark, folder)
    assert "cup" in capsys.readouterr().out


@pytest.mark.parametrize("parents", [[(1, 2), (2, 1)], [(1, None), (2, 4), (3, 2), (4, 3)]])
def test_cycles_are_reported(spark, parents):
    df = spark.createDataFrame([(1, n, p, "branch", 1) for n, p in parents], "tree_id long, node_id long, parent_id long, kind string, value long")
    with pytest.raises(ValueError, match="cycle"):
        node_levels(df)


def test_batches_are_folded_in_once(spark):
    store = CounterStore(spark, fresh_dir(spark, "store"))
    rows = [(1, 1, 5), (1, 2, 1), (2, 1, 7), (3, 9, 1)]
    df = spark.createDataFrame(rows, "batch int, key bigint, value bigint")
    assert store.apply(1, df.filter("batch = 1").select("key", "value"))
    for _ in range(2):
        assert {(r["key"], r["value"]) for r in store.apply_all(df).collect()} == {(1, 12), (2, 1), (9, 1)}
    assert store.applied().count() == 3
    assert not store.apply(3, df.select("key", "value"))


def test_repeated_rows_are_dropped_without_sorting(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (purchase_jobs.dedup_repeated_lines, tree_jobs.tree_sum, tree_jobs.tree_leaf_sum):
        assert "SortAggregate" not in job(spark, folder)._jdf.queryExecution().executedPlan().toString()
