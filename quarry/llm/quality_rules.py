"""Quality rules over text measures, compiled into one projection.

The rules are a table of thresholds. :func:`judge` turns the table into Spark
expressions over measures of length, symbols, stop words and lines, so that
the whole verdict is one projection without user functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import bind

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 3

# Frequent function words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the of and to in is that for it as was with be by on not he from at this are or an a "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es "
    "de la le les et des en du un une que est pour qui dans par sur pas au plus avec "
    "el los se del las con una su para al lo como más y no"
).split()

# A language code that names another language than these four.
OTHER_LANGUAGE = r"(?i)^(?!(en|eng|de|deu|ger|fr|fra|fre|es|spa|und)([-_]|$))[a-z]{2,3}([-_]|$)"


class Rule(NamedTuple):
    """A document passes if its measure lies between both limits, which count as inside."""

    measure: str
    least: float | None = None
    most: float | None = None


BASE_RULES = [Rule("n_words", least=50), Rule("repeat_word_share", most=0.5)]
RULES = [
    Rule("mean_word_length", least=2, most=15),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.02),
    Rule("duplicate_line_share", most=0.5),
]


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use. Null counts as the empty text, which has none of anything.

    ``n_words``: runs of anything but ASCII white space; ``word_chars``: their
    characters; ``n_symbols``: characters of ``#*$%&|<>``; ``n_lines`` and
    ``n_dup_lines``: lines with a word, and those equal to an earlier line;
    ``n_repeat_words``: words inside a window of three words that the text
    holds twice or more; ``n_stop_words``, in any case. Columns with these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    of_words = bind(
        words,
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"),
        ),
    )
    of_lines = bind(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    symbols = F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", ""))
    counted = df.withColumns({"_words": of_words, "_lines": of_lines, "n_symbols": symbols.cast("bigint")})
    names = {"_words": ["n_words", "word_chars", "n_repeat_words", "n_stop_words"], "_lines": ["n_lines", "n_dup_lines"]}
    return counted.withColumns({n: F.col(s)[n].cast("bigint") for s, own in names.items() for n in own}).drop("_words", "_lines")


def _repeated(words: Column) -> Column:
    """How many words lie in a window of three that occurs at least twice.

    Windows are compared by their 64-bit hashes. Most texts repeat none, which
    a hash set shows at once; only the others are sorted to find the places.
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(ordered, lambda o: F.aggregate(F.sort_array(_places(o)), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), _extend, lambda acc: acc["n"]))

    repeated = bind(hashes, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found)))
    return F.when(F.size(words) < WINDOW + 1, 0).otherwise(repeated)


def _places(ordered: Column) -> Column:
    """Places of the windows whose hash equals that of a neighbour in hash order."""

    def same(window: Column, i: Column) -> Column:
        before, after = F.get(ordered, i - 1)["h"], F.get(ordered, i + 1)["h"]
        return F.coalesce(before == window["h"], F.lit(False)) | F.coalesce(after == window["h"], F.lit(False))

    return F.transform(F.filter(ordered, same), lambda window: window["i"])


def _extend(acc: Column, place: Column) -> Column:
    end = place + WINDOW
    return F.struct((acc["n"] + end - F.greatest(acc["end"], place)).alias("n"), end.alias("end"))


def judge(df: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES, text: str = "text") -> DataFrame:
    """Measure each text and add ``base_failed`` and ``kept``.

    ``kept`` is true if the text passes all base rules and all ``rules``. A
    text without words fails the rule on length. The rule on stop words holds
    only for texts that the list covers: not for those mostly in another script
    than Latin, nor for those whose ``lang``, if there is such a column, names
    another language.
    """
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    measures = {
        "n_words": F.col("n_words"),
        "repeat_word_share": F.col("n_repeat_words") / words,
        "mean_word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "stop_word_share": F.col("n_stop_words") / words,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
    }
    foreign = _other_script(F.col(text))
    if "lang" in df.columns:
        foreign = F.coalesce(F.col("lang").rlike(OTHER_LANGUAGE), F.lit(False)) | foreign
    passes = [_compiled(measures[rule.measure], rule) | (foreign if rule.measure == "stop_word_share" else F.lit(False)) for rule in rules]
    failed = ~_all([_compiled(measures[rule.measure], rule) for rule in base])
    return measure(df, text).withColumns({"base_failed": failed, "kept": ~failed & _all(passes)})


def _other_script(text: Column) -> Column:
    """Whether most letters of a text are not Latin."""
    latin = F.length(F.regexp_replace(text, r"\P{IsLatin}+", ""))
    others = F.length(F.regexp_replace(text, r"[\P{L}\p{IsLatin}]+", ""))
    return F.coalesce(others > latin, F.lit(False))


def _compiled(value: Column, rule: Rule) -> Column:
    limits = [value >= rule.least] if rule.least is not None else []
    return _all([*limits, value <= rule.most] if rule.most is not None else limits)


def _all(conditions: Sequence[Column]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition
    return out
