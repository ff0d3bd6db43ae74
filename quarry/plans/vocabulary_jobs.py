"""Jobs over the words of ``text_lines``: fixed phrases and probable misspellings.

Words are lower-cased, without the punctuation at their ends; a line that was
delivered twice counts once. Each ``*_SQL`` constant states the job's result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import bare_words
from quarry.operators.ranking import top_k
from quarry.operators.vocabulary import likely_misspellings, neighbours, phrase_scores
from quarry.sources import read_table
from quarry.sources.workspace import materialize

_WORDS_SQL = r"""
SELECT list_filter(list_transform(regexp_split_to_array(lower(line), '[\x00-\x20]+'),
                                  lambda w: regexp_replace(w, '^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$', '', 'g')), lambda w: w <> '') AS words
FROM (SELECT DISTINCT file_name, line_no, line FROM text_lines)
"""

COMMON_PHRASES_SQL = f"""
WITH pairs AS (SELECT words[i] AS first_word, words[i + 1] AS second_word
               FROM (SELECT words, unnest(range(1, len(words))) AS i FROM ({_WORDS_SQL}))),
     counts AS (SELECT first_word, second_word, count(*) AS n FROM pairs GROUP BY ALL),
     totals AS (SELECT *, sum(n) OVER (PARTITION BY first_word) AS a, sum(n) OVER (PARTITION BY second_word) AS b, sum(n) OVER () AS total FROM counts),
     scored AS (SELECT first_word, second_word, n, round(n * ln(CAST(n AS DOUBLE) * total / (CAST(a AS DOUBLE) * b)), 6) AS score FROM totals)
SELECT CAST(row_number() OVER (ORDER BY score DESC, first_word, second_word) AS INTEGER) AS rank, first_word, second_word, n, score
FROM scored ORDER BY rank LIMIT 100
"""

SPELLING_SUGGESTIONS_SQL = f"""
WITH w AS (SELECT word, count(*) AS n FROM (SELECT unnest(words) AS word FROM ({_WORDS_SQL})) GROUP BY word),
     cut AS (SELECT word, n, i, substr(word, 1, i - 1) AS head, substr(word, i + 1) AS tail
             FROM (SELECT word, n, unnest(range(1, length(word) + 1)) AS i FROM w)),
     near AS (SELECT a.word, a.n, b.word AS suggestion, b.n AS n_suggestion FROM cut a JOIN cut b ON a.head = b.head AND a.tail = b.tail
              UNION ALL SELECT a.word, a.n, b.word, b.n FROM cut a JOIN w b ON a.head || a.tail = b.word
              UNION ALL SELECT a.word, a.n, b.word, b.n FROM w a JOIN cut b ON a.word = b.head || b.tail)
SELECT word, n, suggestion, n_suggestion
FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY n_suggestion DESC, suggestion) AS place
      FROM near WHERE length(word) >= 4 AND n_suggestion >= 10 * n)
WHERE place = 1
"""


def _words(spark: SparkSession, folder: str) -> DataFrame:
    """The array ``words`` of every line."""
    lines = read_table(spark, folder, "text_lines").select("file_name", "line_no", "line").distinct()
    return lines.select(bare_words("line").alias("words"))


def common_phrases(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` pairs of neighbouring words that stand together most beyond chance, such as names and fixed expressions."""
    pairs = _words(spark, folder).select(F.explode(neighbours(F.col("words"))).alias("pair")).select("pair.*")
    best = top_k(phrase_scores(pairs), [F.desc("score"), F.col("first_word"), F.col("second_word")], k)
    return best.select("rank", "first_word", "second_word", "n", "score")


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Words that are probably misspelt, each with the far more frequent word that was probably meant."""
    counts = _words(spark, folder).select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    # Both sides of the comparison read the counts.
    return likely_misspellings(materialize(counts, "words"))
