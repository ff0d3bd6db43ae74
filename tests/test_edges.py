"""Edge cases from the hand-worked examples: tokenising, trimming, ties, trees."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions import parse_int32, purchase_fields, repeated_tokens, split_tokens, strip_control
from quarry.operators import aggregates as A
from quarry.operators import text as T
from quarry.operators.combine import merge_sum
from quarry.operators.frames import frame_sums
from quarry.operators.hierarchy import node_levels, tree_metrics
from quarry.operators.ranking import arg_max, arg_min, top_k


def test_split_follows_java_rules(spark):
    rows = ["a  b", " a", "a b  ", "", " ", "a\tb", "x\r"]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [r[0] for r in df.select(split_tokens("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["a\tb"], ["x\r"]]


def test_strip_removes_control_characters(spark):
    df = spark.createDataFrame([("\ta \n",), ("\x00\x01 b\r",), ("",)], "s string")
    assert [r[0] for r in df.select(strip_control("s")).collect()] == ["a", "b", ""]


def test_length_counts_code_points(spark):
    df = spark.createDataFrame([("\U0001F600 x",)], "line string")
    assert T.corpus_totals(df).first()["total_chars"] == 2


def test_repeated_tokens_in_second_occurrence_order(spark):
    df = spark.createDataFrame([("a b b a a c",), ("x y z",), ("",), ("q q q",)], "line string")
    got = [r[0] for r in df.select(repeated_tokens(split_tokens("line"))).collect()]
    assert got == [["b", "a"], [], [], ["q"]]


def test_repeated_tokens_on_a_long_line(spark):
    words = [f"w{i % 700}" for i in range(5000)]
    df = spark.createDataFrame([(" ".join(words),)], "line string")
    got = df.select(repeated_tokens(split_tokens("line"))).first()[0]
    assert got == [f"w{i}" for i in range(700)]


def test_greeting_word_count(spark):
    df = spark.createDataFrame([("Hello how are you are",)], "line string")
    got = {r["word"]: r["n"] for r in T.word_count(df).collect()}
    assert got == {"Hello": 1, "how": 1, "are": 2, "you": 1}


def test_documents_split_on_spaces_only(spark):
    docs = spark.createDataFrame([("d1", "a b\nc a\n")], "path string, text string")
    got = {r["word"]: r["n"] for r in T.term_frequencies(docs).collect()}
    assert got == {"a": 2, "b\nc": 1}


def test_substring_and_token_search_differ(spark):
    df = spark.createDataFrame([("we share",), ("are,",), ("are you",)], "line string")
    assert T.lines_containing(df, "are").count() == 3
    assert [r[0] for r in T.lines_with_token(df, "are").collect()] == ["are you"]
    assert T.lines_without_token(df, "are").count() == 2


def test_stopword_tokens_skip_comments_but_keep_other_words(spark):
    lines = spark.createDataFrame([("# common words",), ("the #x",), ("",), ("  and  ",), ("The",)], "line string")
    got = sorted(r[0] for r in T.load_stopwords(lines).collect())
    assert got == ["The", "and", "common", "the", "words"]
    whole = sorted(r[0] for r in T.load_stopwords(lines, comments="line").collect())
    assert whole == ["The", "and", "the"]


def test_integer_parse_rejects_non_integers(spark):
    # made-up lines for the test, including forms a plain cast would accept
    vals = [" 12 ", "+7", "-3", "3.5", "12a", "", " ", "1e3", "9999999999", "2147483647", "-2147483648", "n/a"]
    df = spark.createDataFrame([(v,) for v in vals], "line string")
    got = [r[0] for r in df.select(parse_int32("line")).collect()]
    assert got == [12, 7, -3, None, None, None, None, None, None, 2147483647, -2147483648, None]


def test_integer_mean_truncates_and_sums_in_64_bits(spark):
    a = spark.createDataFrame([(-3,), (-4,)], "value int")
    assert tuple(A.integer_mean(a).first()) == (-7, 2, -3)
    b = spark.createDataFrame([(2147483647,), (2147483647,)], "value int")
    assert tuple(A.integer_mean(b).first()) == (4294967294, 2, 2147483647)
    empty = spark.createDataFrame([], "value int")
    assert tuple(A.integer_mean(empty).first()) == (None, 0, None)


def test_purchase_fields(spark):
    # made-up purchase lines, good and bad
    rows = ["John,iPhone Cover,9.99", "user,product,price", "a,b", "a,b,c,1.00", 'Ann,"X, Y",1.00',
            "Bo,Cable, 12.5 ", "Cy,Cable,-3.10", "Di,Cable,$9.99", "Ed,Cable,9,99", "Fa,Cable,n/a", "Gi,Cable,"]
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    f = purchase_fields("line")
    got = [tuple(r) for r in df.select(f["user"], f["product"], f["price"]).collect()]
    assert got[0] == ("John", "iPhone Cover", Decimal("9.99"))
    assert got[5] == ("Bo", "Cable", Decimal("12.50"))
    assert got[6] == ("Cy", "Cable", Decimal("-3.10"))
    assert all(r == (None, None, None) for i, r in enumerate(got) if i not in (0, 5, 6))


def test_purchase_sample_metrics(spark):
    rows = [("John", "iPhone Cover", "9.99"), ("John", "Headphones", "5.49"), ("Jack", "iPhone Cover", "9.99"),
            ("Jill", "Samsung Galaxy Cover", "8.95"), ("Bob", "iPad Cover", "5.49")]
    df = spark.createDataFrame(rows, "user string, product string, price string").withColumn("price", F.col("price").cast("decimal(18,2)"))
    assert A.row_count(df).first()[0] == 5
    assert A.distinct_count(df, "user").first()[0] == 4
    assert A.total(df, "price", "revenue").first()[0] == Decimal("39.91")
    best = top_k(A.count_by_key(df, "product"), [F.col("n").desc(), F.col("product")], 1).first()
    assert (best["product"], best["n"], best["rank"]) == ("iPhone Cover", 2, 1)


def test_top_k_breaks_ties_by_key_and_handles_empty(spark):
    df = spark.createDataFrame([("b", 1), ("a", 1)], "word string, n long")
    assert top_k(df, [F.col("n").desc(), F.col("word")], 1).first()["word"] == "a"
    assert top_k(df.limit(0), [F.col("n").desc(), F.col("word")], 3).count() == 0


def test_arg_max_last_wins_and_arg_min_first_wins(spark):
    df = spark.createDataFrame([("A", 9, 1), ("B", 9, 2), ("C", 3, 3)], "name string, score int, pos int")
    assert arg_max(df, "score", ["pos"]).first()["name"] == "B"
    lines = spark.createDataFrame([("xx", 1), ("yy", 2)], "line string, pos int")
    assert arg_min(lines, -F.length("line"), ["pos"]).first()["line"] == "xx"


def test_students_example(spark):
    rows = [(1, "Alex", 83), (2, "David", 80), (3, "Frank", 85), (4, "Julia", 90), (5, "Kim", 95)]
    df = spark.createDataFrame(rows, "pos int, name string, score int")
    assert arg_max(df, "score", ["pos"]).first()["name"] == "Kim"


def test_min_max_of_doubles(spark):
    df = spark.createDataFrame([(25.5,), (88.9,), (14.2,), (19.9,), (6.1,)], "value double")
    assert tuple(A.min_max(df, "value").first()) == (6.1, 88.9)
    assert tuple(A.min_max(df.limit(0), "value").first()) == (None, None)


def test_merge_sum_example(spark):
    left = spark.createDataFrame([(1, 9), (2, 20)], "key int, value int")
    right = spark.createDataFrame([(1, 11), (4, 15), (2, 11)], "key int, value int")
    got = {r["key"]: r["value"] for r in merge_sum(left, right).collect()}
    assert got == {1: 20, 2: 31, 4: 15}


def test_moving_sums_over_0_to_10(spark):
    df = spark.range(0, 11).select(F.col("id").alias("value"), F.col("id").alias("pos"))
    got = [(r["pos"], r["window_sum"]) for r in frame_sums(df, "pos", "value", 3, bucket_size=2).orderBy("pos").collect()]
    assert got == [(p, 3 * p + 3) for p in range(9)]
    two = spark.range(0, 2).select(F.col("id").alias("value"), F.col("id").alias("pos"))
    assert frame_sums(two, "pos", "value", 3).count() == 0


TREES = [
    # (tree, [(node, parent, kind, value)], depth, height, branch_height, total, leaf_total)
    (1, [(1, None, "branch", 2), (2, 1, "leaf", 7), (3, 1, "branch", 5), (4, 3, "branch", 3), (5, 3, "branch", 1),
         (6, 4, "branch", 4), (7, 5, "leaf", 8), (8, 6, "leaf", 9)], 5, 4, 4, 39, 24),
    (2, [(1, None, "branch", 2), (2, 1, "leaf", 1), (3, 1, "branch", 4), (4, 3, "leaf", 3), (5, 3, "leaf", 5)], 3, 2, 2, 15, 9),
    (3, [(1, None, "leaf", 7)], 1, 0, 0, 7, 7),
    (4, [(1, None, "branch", 7)], 1, 0, 1, 7, 0),
    (5, [(1, None, "empty", None)], 0, 0, 0, 0, 0),
]


def test_tree_examples(spark):
    rows = [(t, n, p, k, v) for t, nodes, *_ in TREES for n, p, k, v in nodes]
    rows += rows[:3]  # repeated deliveries count once
    df = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, kind string, value long")
    got = {r["tree_id"]: tuple(r)[2:] for r in tree_metrics(node_levels(df)).collect()}
    for t, _, depth, height, bh, total, leaf in TREES:
        assert got[t] == (depth, height, bh, total, leaf)


def test_deep_chain_needs_many_doublings(spark):
    n = 3000
    rows = [(7, i, i - 1 if i > 1 else None, "branch", 1) for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, kind string, value long")
    levels = node_levels(df)
    assert levels.agg(F.max("level")).first()[0] == n
    assert levels.filter(F.col("level") != F.col("node_id")).count() == 0


def test_missing_parent_is_reported(spark):
    df = spark.createDataFrame([(1, 1, None, "branch", 1), (1, 2, 9, "leaf", 1)], "tree_id long, node_id long, parent_id long, kind string, value long")
    with pytest.raises(ValueError, match="missing parent"):
        node_levels(df)


def test_tokenising_example(spark):
    df = spark.createDataFrame([("line1 word1",), ("line2 word2 word1",), ("line3 word3 word4",), ("line4 word1",)], "line string")
    assert T.tokenize_lines(df).first()["tokens"] == ["line1", "word1"]
    words = [r["word"] for r in T.explode_words(df).collect()]
    assert words[:3] == ["line1", "word1", "line2"]


def test_discount_example(spark):
    from quarry.operators.columns import scale

    prices = spark.createDataFrame([(f"Item{i + 1}", p) for i, p in enumerate([100, 70, 80, 90, 50, 60, 40, 20])], "item string, price int")
    got = [r["price"] for r in scale(prices, "price", 0.9).collect()]
    assert got == pytest.approx([90.0, 63.0, 72.0, 81.0, 45.0, 54.0, 36.0, 18.0])
    as_map = prices.groupBy().agg(F.map_from_entries(F.collect_list(F.struct("item", "price"))).alias("m"))
    scaled = scale(as_map, "m", 0.9).first()["m"]
    assert scaled["Item2"] == pytest.approx(63.0)


def test_map_and_array_forms(spark):
    from quarry.operators.columns import array_extremes, array_keep_first, merge_map_sums

    df = spark.createDataFrame([({1: 9, 2: 20}, {1: 11, 4: 15, 2: 11})], "a map<int,int>, b map<int,int>")
    assert df.select(merge_map_sums("a", "b")).first()[0] == {1: 20, 2: 31, 4: 15}
    arr = spark.createDataFrame([([25.5, 88.9, 14.2, 19.9, 6.1], ["Hello", "How", "Scala", "Java", "How"])], "x array<double>, w array<string>")
    assert tuple(arr.select(*array_extremes("x")).first()) == (6.1, 88.9)
    assert arr.select(array_keep_first("w")).first()[0] == ["Hello", "How", "Scala", "Java"]
