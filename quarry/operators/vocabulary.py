"""Words of a corpus in relation to each other: phrases of two words, and words one change apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import bind


def neighbours(words: Column) -> Column:
    """Each two words next to each other in an array, as structs ``first_word, second_word``."""

    def pair(w: Column) -> Column:
        both = F.transform(w, lambda word, i: F.struct(word.alias("first_word"), F.get(w, i + 1).alias("second_word")))
        return F.filter(both, lambda p: p["second_word"].isNotNull())

    return bind(words, pair)


def phrase_scores(pairs: DataFrame) -> DataFrame:
    """``first_word, second_word, n, score`` of every distinct pair.

    The score is n * ln(n * N / (a * b)), rounded to six decimals, for a pairs
    with the same first word, b with the same second word and N in all: how often
    the pair occurs, weighed by how much more often than words that don't know
    each other. All totals come from the counted pairs, not from the text.
    """
    counts = pairs.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))
    firsts = counts.groupBy("first_word").agg(F.sum("n").alias("_a"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").alias("_b"))
    total = firsts.agg(F.sum("_a").alias("_total"))
    n = F.col("n").cast("double")
    score = F.round(n * F.log(n * F.col("_total") / (F.col("_a").cast("double") * F.col("_b"))), 6)
    # The total is one row.
    joined = counts.join(firsts, "first_word").join(seconds, "second_word").join(F.broadcast(total))
    return joined.select("first_word", "second_word", "n", score.alias("score"))


def _without(word: Column, put: str) -> Column:
    """The word with each of its characters in turn replaced by ``put``."""
    size = F.length(word)
    return F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.lit(put), F.substring(word, i + 1, size)))


def _forms(word: Column, whole: str, shorter: str) -> Column:
    """What a word has in common with those one change away: itself, itself less a character, and with a gap."""
    gap = F.transform(_without(word, " "), lambda form: F.struct(F.lit("replaced").alias("change"), form.alias("form")))
    less = F.transform(F.array_distinct(_without(word, "")), lambda form: F.struct(F.lit(shorter).alias("change"), form.alias("form")))
    return F.concat(F.array(F.struct(F.lit(whole).alias("change"), word.alias("form"))), gap, less)


def likely_misspellings(counts: DataFrame, times: int = 10, least_length: int = 4) -> DataFrame:
    """``word, n, suggestion, n_suggestion`` for words one change away from a far more frequent one.

    ``counts`` has one row per ``word`` (not empty, without spaces) with its
    frequency ``n``. A change inserts, removes or replaces one character; the
    other word is at least ``times`` as frequent, and the most frequent of
    several is suggested, on a tie the first in code point order.

    Words one change apart share a form, so they meet in an equality join whose
    groups hold no more words than there are characters to put in one place.
    """
    frequent = counts.filter(F.col("n") >= times)
    meant = frequent.select(F.col("word").alias("suggestion"), F.col("n").alias("n_suggestion"), F.explode(_forms(F.col("word"), "removed", "inserted")).alias("_f"))
    written = counts.filter(F.length("word") >= least_length).select("word", "n", F.explode(_forms(F.col("word"), "inserted", "removed")).alias("_f"))
    near = written.select("word", "n", "_f.*").join(meant.select("suggestion", "n_suggestion", "_f.*"), ["change", "form"])
    best = F.min(F.struct((-F.col("n_suggestion")).alias("order"), "suggestion", "n_suggestion")).alias("_best")
    found = near.filter(F.col("n_suggestion") >= times * F.col("n")).groupBy("word", "n").agg(best)
    return found.select("word", "n", "_best.suggestion", "_best.n_suggestion")
