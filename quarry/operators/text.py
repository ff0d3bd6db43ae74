"""Word counting, search and indexing over text lines and documents.

Lines are rows of ``(file_name, line_no, line)``; documents are rows of
``(path, text)``. Tokens follow :func:`quarry.functions.split_tokens`.
Counting always aggregates before any join, so the map-side combine shrinks
the data before the only shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import non_space_chars, repeated_tokens, split_tokens, strip_control


def tokenize_lines(df: DataFrame, col: str = "line", name: str = "tokens") -> DataFrame:
    """Add the token array of each line."""
    return df.withColumn(name, split_tokens(col))


def explode_words(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` (zero-based in its line) and ``word``."""
    return df.select(*keep, F.posexplode(split_tokens(col)).alias("pos", "word"))


def load_stopwords(lines: DataFrame, col: str = "line", comments: str = "token") -> DataFrame:
    """Distinct stop words from lines of space-separated words.

    Empty tokens and tokens that start with ``#`` are skipped. With
    ``comments='line'`` a line whose first character is ``#`` is dropped whole.
    """
    if comments not in ("token", "line"):
        raise ValueError("comments must be 'token' or 'line'")
    if comments == "line":
        lines = lines.filter(~F.col(col).startswith("#"))
    words = lines.select(F.explode(split_tokens(col)).alias("word"))
    return words.filter((F.col("word") != "") & ~F.col("word").startswith("#")).distinct()


def remove_stopwords(words: DataFrame, stopwords: DataFrame, col: str = "word") -> DataFrame:
    """Rows whose ``col`` is not a stop word (exact match); surviving duplicates stay."""
    return words.join(stopwords.select(F.col("word").alias(col)), col, "left_anti")


def word_count(df: DataFrame, col: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of every token, optionally per ``by`` group: ``by``, ``word``, ``n``."""
    words = df.select(*by, F.explode(split_tokens(col)).alias("word"))
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def token_count(df: DataFrame, word: str, col: str = "line") -> DataFrame:
    """One row: ``word`` and ``n``, the number of tokens exactly equal to it."""
    hits = F.size(F.filter(split_tokens(col), lambda t: t == F.lit(word)))
    return df.agg(F.lit(word).alias("word"), F.coalesce(F.sum(hits), F.lit(0)).cast("bigint").alias("n"))


def corpus_totals(df: DataFrame, col: str = "line") -> DataFrame:
    """One row: ``total_chars`` (token characters, i.e. all but spaces) and ``total_words``."""
    return df.agg(
        F.coalesce(F.sum(non_space_chars(col)), F.lit(0)).cast("bigint").alias("total_chars"),
        F.coalesce(F.sum(F.size(split_tokens(col))), F.lit(0)).cast("bigint").alias("total_words"),
    )


def line_statistics(df: DataFrame, col: str = "line") -> DataFrame:
    """Add ``n_words``, ``duplicates`` (tokens repeated in the line) and ``n_duplicates``."""
    tokens = split_tokens(col)
    return (
        df.withColumn("_tokens", tokens)
        .withColumn("n_words", F.size("_tokens"))
        .withColumn("duplicates", repeated_tokens("_tokens"))
        .withColumn("n_duplicates", F.size("duplicates"))
        .drop("_tokens")
    )


def has_token(col: str, word: str) -> Column:
    """True when some token of the line equals ``word`` exactly."""
    return F.array_contains(split_tokens(col), F.lit(word))


def lines_containing(df: DataFrame, text: str, col: str = "line") -> DataFrame:
    """Rows whose line holds ``text`` as a case-sensitive substring."""
    return df.filter(F.col(col).contains(text))


def lines_with_token(df: DataFrame, word: str, col: str = "line") -> DataFrame:
    """Rows whose line holds ``word`` as a whole token."""
    return df.filter(has_token(col, word))


def lines_without_token(df: DataFrame, word: str, col: str = "line") -> DataFrame:
    """Rows whose line does not hold ``word`` as a whole token."""
    return df.filter(~has_token(col, word))


def matching_line_counts(df: DataFrame, keywords: Sequence[str], col: str = "line") -> DataFrame:
    """Lines containing each keyword as a substring, all keywords in one scan; zeros kept."""
    counts = df.agg(
        *[F.count_if(F.col(col).contains(k)).alias(f"k{i}") for i, k in enumerate(keywords)]
    )
    pairs = F.array(
        *[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("n")) for i, k in enumerate(keywords)]
    )
    return counts.select(F.inline(pairs)).select("keyword", F.col("n").cast("bigint"))


def term_frequencies(docs: DataFrame, id_col: str = "path", text_col: str = "text") -> DataFrame:
    """Occurrences of each token per document: ``word``, ``id_col``, ``n``.

    The whole text is split on single spaces, so a line break does not end a
    word; each token is then stripped of characters up to U+0020.
    """
    words = docs.select(id_col, F.explode(split_tokens(text_col)).alias("word"))
    words = words.select(strip_control("word").alias("word"), id_col)
    return words.groupBy("word", id_col).agg(F.count(F.lit(1)).alias("n"))


def inverted_index(frequencies: DataFrame, id_col: str = "path") -> DataFrame:
    """Postings per word: an array of ``(id_col, n)`` structs sorted by ``id_col``."""
    return frequencies.groupBy("word").agg(
        F.sort_array(F.collect_list(F.struct(F.col(id_col), F.col("n")))).alias("postings")
    )
