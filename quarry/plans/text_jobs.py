"""Word-count jobs over the ``text_lines`` and ``common_words`` tables.

Tokens are split on single spaces with Java ``split`` rules; stop words come
from ``common_words``. Each ``*_SQL`` constant states in DuckDB SQL what the
job of the same name returns, over views named after the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as T
from quarry.operators.ranking import global_rank, top_k, top_k_per_group
from quarry.operators.sketches import approx_distinct
from quarry.plans.common import (
    attach,
    file_order_index,
    stopwords,
    tokens_sql,
)
from quarry.sources import fresh_dir, read_table

TOKENS = tokens_sql("line")

STOPWORDS_SQL = f"""
SELECT DISTINCT w AS word
FROM (SELECT unnest({TOKENS}) AS w FROM common_words)
WHERE w <> '' AND NOT starts_with(w, '#')
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS n
FROM (SELECT unnest({TOKENS}) AS word FROM text_lines)
GROUP BY word
"""

NON_STOP_WORD_COUNTS_SQL = f"""
WITH sw AS ({STOPWORDS_SQL}), wc AS ({WORD_COUNT_SQL})
SELECT word, n FROM wc WHERE word NOT IN (SELECT word FROM sw)
"""

TOP_WORDS_SQL = f"""
SELECT rank, word, n FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
  FROM ({NON_STOP_WORD_COUNTS_SQL})
) WHERE rank <= 20
"""

TOKENIZE_LINES_SQL = f"SELECT file_name, line_no, line, {TOKENS} AS tokens FROM text_lines"

EXPLODE_WORDS_SQL = f"""
SELECT file_name, line_no, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word
FROM (SELECT file_name, line_no, {TOKENS} AS t FROM text_lines)
"""

READ_TEXT_LINES_SQL = """
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS line_index, file_name, line_no, line
FROM text_lines
"""

WORDS_PER_LINE_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS line_index,
       CAST(len({TOKENS}) AS INTEGER) AS n_words
FROM text_lines
"""

DUPLICATE_WORDS_PER_LINE_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) - 1 AS line_index,
       CAST(len(t) AS INTEGER) AS n_words, d AS duplicates, CAST(len(d) AS INTEGER) AS n_duplicates
FROM (SELECT file_name, line_no, t,
             list_filter(t, lambda x, i: len(list_filter(t[1:i - 1], lambda y: y = x)) = 1) AS d
      FROM (SELECT file_name, line_no, {TOKENS} AS t FROM text_lines))
"""

MERGE_WORD_COUNTS_SQL = f"""
WITH files AS (SELECT DISTINCT file_name FROM text_lines),
split AS (SELECT file_name AS s FROM files ORDER BY file_name
          LIMIT 1 OFFSET (SELECT (count(*) - 1) // 2 FROM files)),
w AS (SELECT file_name <= (SELECT s FROM split) AS in_a, unnest({TOKENS}) AS word FROM text_lines)
SELECT word, count(*) FILTER (WHERE in_a) AS n_a, count(*) FILTER (WHERE NOT in_a) AS n_b, count(*) AS n
FROM w GROUP BY word
"""

LINES_CONTAINING_TEXT_SQL = "SELECT file_name, line_no, line FROM text_lines WHERE contains(line, 'are')"

LINES_WITH_TOKEN_SQL = f"SELECT file_name, line_no, line FROM text_lines WHERE list_contains({TOKENS}, 'are')"

LINES_WITHOUT_TOKEN_SQL = f"SELECT file_name, line_no, line FROM text_lines WHERE NOT list_contains({TOKENS}, 'your')"

REMOVE_STOPWORDS_SQL = f"""
SELECT * FROM ({EXPLODE_WORDS_SQL}) WHERE word NOT IN (SELECT word FROM ({STOPWORDS_SQL}))
"""

TOTAL_WORDS_SQL = f"SELECT CAST(coalesce(sum(len({TOKENS})), 0) AS BIGINT) AS n FROM text_lines"

TOTAL_CHARS_SQL = "SELECT CAST(coalesce(sum(length(replace(line, ' ', ''))), 0) AS BIGINT) AS n FROM text_lines"

TOKEN_OCCURRENCES_SQL = f"""
SELECT 'are' AS word, CAST(coalesce(sum(len(list_filter({TOKENS}, lambda x: x = 'are'))), 0) AS BIGINT) AS n
FROM text_lines
"""

KEYWORD_LINE_COUNTS_SQL = """
SELECT k.keyword, count(t.line) AS n
FROM (VALUES ('are'), ('how'), ('your')) k(keyword)
LEFT JOIN text_lines t ON contains(t.line, k.keyword)
GROUP BY k.keyword
"""

TEXT_STATS_SQL = f"""
WITH top AS (
  SELECT list(struct_pack(word := word, n := n) ORDER BY n DESC, word) AS top_words
  FROM (SELECT word, n FROM ({NON_STOP_WORD_COUNTS_SQL}) ORDER BY n DESC, word LIMIT 2)
)
SELECT CAST(coalesce(sum(length(replace(line, ' ', ''))), 0) AS BIGINT) AS total_chars,
       CAST(coalesce(sum(len({TOKENS})), 0) AS BIGINT) AS total_words,
       coalesce((SELECT top_words FROM top), []) AS top_words
FROM text_lines
"""

FIRST_OCCURRENCE_WORDS_SQL = f"""
WITH w AS ({EXPLODE_WORDS_SQL}),
first AS (SELECT word, min((file_name, line_no, pos)) AS k FROM w GROUP BY word)
SELECT word, row_number() OVER (ORDER BY k) - 1 AS first_pos FROM first
"""

TOP_WORDS_PER_FILE_SQL = f"""
WITH sw AS ({STOPWORDS_SQL}),
c AS (
  SELECT file_name, word, count(*) AS n
  FROM (SELECT file_name, unnest({TOKENS}) AS word FROM text_lines)
  WHERE word NOT IN (SELECT word FROM sw)
  GROUP BY file_name, word
)
SELECT file_name, rank, word, n FROM (
  SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
  FROM c
) WHERE rank <= 5
"""

# The report returns the same summary row as text_stats with k = 2.
WORD_COUNT_REPORT_SQL = TEXT_STATS_SQL

WORD_SEARCH_REPORT_SQL = f"""
SELECT file_name, line_no, line, list_contains({TOKENS}, 'your') AS has_word FROM text_lines
"""


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines with a gap-free, zero-based ``line_index`` in (file_name, line_no) order."""
    df = file_order_index(text_lines(spark, folder))
    return df.select("line_index", "file_name", "line_no", "line")


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each text line with its token array."""
    return T.tokenize_lines(text_lines(spark, folder)).select("file_name", "line_no", "line", "tokens")


def explode_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token with its zero-based position in the line."""
    return T.explode_words(text_lines(spark, folder), keep=["file_name", "line_no"])


def words_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every line, keyed by its index in file order."""
    df = text_lines(spark, folder).select("file_name", "line_no", F.size(T.split_tokens("line")).alias("n_words"))
    return file_order_index(df).select("line_index", "n_words")


def duplicate_words_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """For each line: token count and the tokens it repeats, in order of second occurrence."""
    df = T.line_statistics(text_lines(spark, folder)).drop("line")
    return file_order_index(df).select("line_index", "n_words", "duplicates", "n_duplicates")


def lines_containing_text(spark: SparkSession, folder: str, text: str = "are") -> DataFrame:
    """Lines holding ``text`` as a case-sensitive substring."""
    return T.lines_containing(text_lines(spark, folder), text)


def lines_with_token(spark: SparkSession, folder: str, word: str = "are") -> DataFrame:
    """Lines holding ``word`` as a whole token."""
    return T.lines_with_token(text_lines(spark, folder), word)


def lines_without_token(spark: SparkSession, folder: str, word: str = "your") -> DataFrame:
    """Lines that do not hold ``word`` as a whole token."""
    return T.lines_without_token(text_lines(spark, folder), word)


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens with their positions, stop words removed."""
    words = T.explode_words(text_lines(spark, folder), keep=["file_name", "line_no"])
    return T.remove_stopwords(words, stopwords(spark, folder)).select("file_name", "line_no", "pos", "word")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over all lines."""
    return T.word_count(text_lines(spark, folder))


def total_words(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens in the corpus."""
    return T.corpus_totals(text_lines(spark, folder)).select(F.col("total_words").alias("n"))


def total_chars(spark: SparkSession, folder: str) -> DataFrame:
    """Number of token characters in the corpus (everything but spaces)."""
    return T.corpus_totals(text_lines(spark, folder)).select(F.col("total_chars").alias("n"))


def token_occurrences(spark: SparkSession, folder: str, word: str = "are") -> DataFrame:
    """Occurrences of one exact token."""
    return T.token_count(text_lines(spark, folder), word)


def keyword_line_counts(spark: SparkSession, folder: str, keywords: Sequence[str] = ("are", "how", "your")) -> DataFrame:
    """Lines containing each keyword as a substring, zero counts kept."""
    return T.matching_line_counts(text_lines(spark, folder), list(keywords))


def non_stop_counts(counts: DataFrame, stop: DataFrame) -> DataFrame:
    """Word counts without the stop words; the join runs on the already-combined counts."""
    return T.remove_stopwords(counts, stop)


def top_words_list(counts: DataFrame, k: int) -> DataFrame:
    """One row: ``top_words``, the k most frequent words as ``(word, n)`` structs."""
    best = counts.orderBy(F.col("n").desc(), F.col("word")).limit(k)
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("neg"), "word", "n")))
    return best.agg(ordered.alias("_l")).select(
        F.transform("_l", lambda e: F.struct(e["word"].alias("word"), e["n"].alias("n"))).alias("top_words")
    )


def summary_from_counts(counts: DataFrame, stop: DataFrame, k: int) -> DataFrame:
    """Corpus summary from a ``(word, n)`` table: character and word totals, top k non-stop words."""
    totals = counts.agg(
        F.coalesce(F.sum(F.length("word") * F.col("n")), F.lit(0)).cast("bigint").alias("total_chars"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_words"),
    )
    return attach(totals, top_words_list(non_stop_counts(counts, stop), k))


def text_stats(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Character total, word total and the k most frequent non-stop words, in one row."""
    counts = T.word_count(text_lines(spark, folder))
    return summary_from_counts(counts, stopwords(spark, folder), k)


def top_words(spark: SparkSession, folder: str, k: int | None = 20) -> DataFrame:
    """The k most frequent non-stop words with 1-based rank; all of them when k is None."""
    counts = non_stop_counts(T.word_count(text_lines(spark, folder)), stopwords(spark, folder))
    order = [F.col("n").desc(), F.col("word")]
    return top_k(counts, order, k).select("rank", "word", "n")


def first_occurrence_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tokens numbered by their first occurrence in file order, then line position.

    Each word's first position in a file is one number, line and place packed
    together, so its minimum is combined in hash tables without sorting the
    tokens; only one row per word and file is left to compare. The distinct
    words are then ranked by that position with a range-partitioned global
    rank: most of a vocabulary first appears early in a corpus, so buckets
    of line numbers would put most words in the first bucket.
    """
    words = T.explode_words(text_lines(spark, folder), keep=["file_name", "line_no"])
    place = F.shiftleft(F.col("line_no").cast("bigint"), 32) + F.col("pos")
    per_file = words.groupBy("word", "file_name").agg(F.min(place).alias("place"))
    first = per_file.groupBy("word").agg(F.min(F.struct("file_name", "place")).alias("k")).select("word", "k.*")
    ranked = global_rank(first, [F.col("file_name"), F.col("place")], rank="_rank", rank_type="bigint")
    return ranked.select("word", (F.col("_rank") - 1).cast("bigint").alias("first_pos"))


def top_words_per_file(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most frequent non-stop words of each file."""
    counts = non_stop_counts(T.word_count(text_lines(spark, folder), by=["file_name"]), stopwords(spark, folder))
    ranked = top_k_per_group(counts, ["file_name"], [F.col("n").desc(), F.col("word")], k)
    return ranked.select("file_name", "rank", "word", "n")


def lower_median_file(lines: DataFrame) -> str | None:
    """The lower median of the distinct file names of ``lines``; null names do not count."""
    files = lines.select("file_name").filter("file_name is not null").distinct()
    ranked = global_rank(files, [F.col("file_name")], rank="_rank", rank_type="bigint")
    median = ranked.filter(F.col("_rank") == (ranked.count() + 1) // 2).first()
    return median["file_name"] if median else None


def merge_word_counts(spark: SparkSession, folder: str, split_file: str | None = None) -> DataFrame:
    """Word counts of two groups of files merged: ``n_a``, ``n_b`` and their sum ``n``.

    Group a holds files named at most ``split_file``; by default that is the
    lower median file name, so the groups hold about half the files each.
    Both groups are counted in one pass over the lines.
    """
    lines = text_lines(spark, folder)
    if split_file is None:
        split_file = lower_median_file(lines)
    words = T.explode_words(lines, keep=["file_name"])
    in_a = F.coalesce(F.col("file_name") <= F.lit(split_file), F.lit(False))
    counts = words.groupBy("word").agg(F.count_if(in_a).alias("n_a"), F.count_if(~in_a).alias("n_b"))
    return counts.withColumn("n", F.col("n_a") + F.col("n_b"))


def word_count_report(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 2) -> DataFrame:
    """The whole word-count job, with its outputs written under ``out_dir``.

    Writes ``word_counts`` (word, n), ``line_stats`` (line_index, n_words,
    duplicates), ``stopwords`` and ``summary``; prints and returns the one-row
    summary. It is computed once, from the written counts.
    """
    out = out_dir or fresh_dir(spark, "word_count_report")
    lines = text_lines(spark, folder)
    T.word_count(lines).write.parquet(f"{out}/word_counts")
    stats = file_order_index(T.line_statistics(lines).drop("line"))
    stats.select("line_index", "n_words", "duplicates", "n_duplicates").write.parquet(f"{out}/line_stats")
    stopwords(spark, folder).write.parquet(f"{out}/stopwords")
    counts = spark.read.parquet(f"{out}/word_counts")
    stop = spark.read.parquet(f"{out}/stopwords")
    summary_from_counts(counts, stop, k).write.parquet(f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    summary.show(truncate=False)
    return summary


def word_search_report(spark: SparkSession, folder: str, word: str = "your", out_dir: str | None = None) -> DataFrame:
    """Word counts plus lines split by whether they hold ``word`` as a whole token.

    Writes ``word_counts`` and, by ``has_word``, ``lines`` under ``out_dir``; returns every line with its ``has_word`` flag.
    """
    out = out_dir or fresh_dir(spark, "word_search_report")
    lines = text_lines(spark, folder)
    T.word_count(lines).write.parquet(f"{out}/word_counts")
    flagged = lines.select("file_name", "line_no", "line", T.has_token("line", word).alias("has_word"))
    flagged.write.partitionBy("has_word").parquet(f"{out}/lines")
    result = spark.read.schema(flagged.schema).parquet(f"{out}/lines")
    return result.select("file_name", "line_no", "line", F.col("has_word").cast("boolean"))


def load_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct stop words of ``common_words``."""
    return stopwords(spark, folder)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct tokens (about 1% standard error)."""
    words = text_lines(spark, folder).select(F.explode(T.split_tokens("line")).alias("word"))
    return approx_distinct(words, "word", rsd=0.01).select(F.col("n_estimate").cast("bigint"))
