"""Column expressions for splitting and cleaning text.

All of these are built from Spark's own expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set that Java's String.trim
# removes from both ends of a string (control characters and the space).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

ASCII_PUNCTUATION = string.punctuation


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(c: Column | str) -> Column:
    """Tokens of a line split on each single space, with Java ``split(" ")`` rules.

    Empty tokens before or between spaces are kept, trailing empty tokens are
    dropped, a line made only of spaces has no token and the empty line has
    one empty token. Tabs, ``\\r`` and punctuation stay inside tokens.
    Spark's ``split`` keeps trailing empties, so the trailing spaces are
    removed first (``rtrim`` strips only U+0020).
    """
    c = _col(c)
    body = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )


def strip_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 from both ends, as Java's ``trim`` does."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def bare_words(c: Column | str) -> Column:
    """Lower-cased words between characters up to U+0020, without ASCII punctuation at their ends."""
    words = F.split(F.lower(_col(c)), r"[\x00-\x20]+", -1)
    return F.filter(F.transform(words, lambda w: F.btrim(w, F.lit(ASCII_PUNCTUATION))), lambda w: w != "")


def non_space_chars(c: Column | str) -> Column:
    """Number of code points other than U+0020: the summed length of a line's tokens."""
    return F.length(F.replace(_col(c), F.lit(" "), F.lit("")))


def repeated_tokens(tokens: Column | str) -> Column:
    """Distinct tokens that occur at least twice, ordered by their second occurrence.

    The tokens are paired with their positions and sorted, so the copies of
    a token sit side by side in position order; the second element of each
    run is that token's second occurrence. Sorting those by position gives
    the answer in O(n log n), which matters for lines of thousands of tokens.
    """
    t = _col(tokens)

    def second_occurrences(runs: Column) -> Column:
        return F.filter(
            runs,
            lambda e, k: (F.get(runs, k - 1)["w"] == e["w"])
            & F.coalesce(F.get(runs, k - 2)["w"] != e["w"], F.lit(True)),
        )

    runs = F.sort_array(F.transform(t, lambda x, i: F.struct(x.alias("w"), i.alias("p"))))
    seconds = bind(runs, second_occurrences)
    by_position = F.sort_array(F.transform(seconds, lambda e: F.struct(e["p"].alias("p"), e["w"].alias("w"))))
    return F.transform(by_position, lambda e: e["w"])


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A column expression used inside a lambda is re-evaluated for every
    element; routing it through a one-element ``transform`` computes it once.
    """
    return F.get(F.transform(F.array(value), body), 0)
