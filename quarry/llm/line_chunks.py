"""Removing passages of several lines that repeat across documents.

Documents are cut into chunks of lines at content-defined boundaries: a
rolling hash over the hashes of the last two lines decides whether a chunk
ends there. The same passage is thus cut the same way wherever it stands, and
lines inserted before it shift nothing. Several independent cuts make up for
the lines lost at the borders of a passage.

Such chunks find short passages by chance only. Long ones are found in any
case: from each line on, and up to each line, the shortest run of lines that
reaches a number of words is a chunk too. A repeated passage with that many
words holds such runs, and together they cover all its lines.

Chunks are compared by hash first. Those whose hash occurs again are compared
line by line: by the hashes of their lines, and each of these lines byte by byte,
once for every document. Every occurrence but the first is removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import bind
from quarry.sources.workspace import materialize

CUTS = 4
LONG_LINE = 50
LEAST_WORDS = 12

KEY = ["_id", "_text_hash"]
PLACE = [*KEY, "start"]


def remove_repeated_passages(df: DataFrame, cuts: int = CUTS, long_line: int = LONG_LINE, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove repeated passages of whole lines from ``text`` and add ``removed_lines``.

    Every repeated passage of ``long_line`` words or more goes, be it one line
    or many. Shorter ones of two lines or more and at least ``least_words``
    words go if one of the ``cuts`` falls on their borders. The occurrence with
    the smallest ``doc_id``, then the first in its text, stays; one that
    overlaps it in the same text is no repeat. A document is known by its id
    and text, so exact repeats of a row are one document and are treated alike. Null and empty texts stay as they are, all rows are kept, and other
    columns are untouched; one called ``removed_lines`` is replaced.
    """
    docs = df.drop("removed_lines").withColumns({"_id": F.col("doc_id"), "_text_hash": F.xxhash64("text")})
    chunks = docs.select(*KEY, F.explode(_chunks(F.col("text"), cuts, long_line, least_words)).alias("_chunk")).select(*KEY, "_chunk.*")
    repeated = chunks.groupBy("hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("hash")
    suspects = materialize(chunks.join(repeated, "hash"), "suspects")

    extras = _later_copies(docs, suspects)
    lines = F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("end") - 1))))
    removed = extras.groupBy(*KEY).agg(lines.alias("_removed"))
    kept = bind(
        F.split("text", "\n"),
        lambda line: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(line) - 1), "_removed"), lambda i: F.get(line, i)), "\n"),
    )
    return _by_key(docs, removed, "left").select(
        *[F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else docs[c] for c in df.columns if c != "removed_lines"],
        F.coalesce(F.size("_removed"), F.lit(0)).alias("removed_lines"),
    )


def _by_key(docs: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on the document key, where null ids equal each other."""
    named = other.withColumnsRenamed({k: f"{k}_2" for k in KEY})
    same = docs["_id"].eqNullSafe(named["_id_2"]) & (docs["_text_hash"] == named["_text_hash_2"])
    return docs.join(named, same, how).drop(*[f"{k}_2" for k in KEY])


def _later_copies(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """Occurrences of chunks that equal an earlier one byte by byte.

    Should different chunks or different lines share a 64-bit hash, no chunk
    with that hash or such a line counts as a copy.
    """
    listed = suspects.groupBy(*KEY).agg(F.collect_set(F.struct("hash", "start", "end")).alias("_chunks"))

    def parts(line: Column, hashes: Column) -> Column:
        """The chunks with the hashes of their lines, and all lines in them with their text."""
        chunks = F.transform("_chunks", lambda c: F.struct(c["hash"].alias("hash"), c["start"].alias("start"), F.slice(hashes, c["start"] + 1, c["end"] - c["start"]).alias("lines"), F.lit(None).cast("string").alias("text")))
        places = F.array_distinct(F.flatten(F.transform("_chunks", lambda c: F.sequence(c["start"], c["end"] - 1))))
        lines = F.transform(places, lambda i: F.struct(F.get(hashes, i).alias("hash"), F.lit(None).cast("int").alias("start"), F.lit(None).cast("array<bigint>").alias("lines"), F.get(line, i).alias("text")))
        return F.concat(chunks, lines)

    both = bind(F.split("text", "\n"), lambda line: bind(F.transform(line, lambda x: F.xxhash64(x)), lambda hashes: parts(line, hashes)))
    read = _by_key(docs.select(*KEY, "text"), listed, "inner").select(*KEY, F.explode(both).alias("_c")).select(*KEY, "_c.*")
    place = F.when(F.col("start").isNotNull(), F.struct(*PLACE))
    compared = read.groupBy("hash", F.col("start").isNull().alias("_line")).agg(
        F.min(place).alias("_first"), F.min("lines").alias("_lines"), (F.min("lines").eqNullSafe(F.max("lines")) & F.min("text").eqNullSafe(F.max("text"))).alias("_equal")
    )
    compared = materialize(compared, "repeated-chunks")
    equal = compared.filter("not _line and _equal")
    unlike = compared.filter("_line and not _equal").select(F.col("hash").alias("_other"))
    doubtful = equal.select("hash", F.explode("_lines").alias("_other")).join(unlike, "_other").select("hash")
    equal = equal.join(doubtful, "hash", "left_anti").select("hash", "_first")
    same_text = F.struct(*KEY).eqNullSafe(F.struct(*[F.col("_first")[k].alias(k) for k in KEY]))
    overlaps = same_text & (F.col("start") - F.col("_first")["start"] < F.col("end") - F.col("start"))
    return suspects.join(equal, "hash").filter(~overlaps).select(*KEY, "start", "end")


def _chunks(text: Column, cuts: int, long_line: int, least_words: int) -> Column:
    """All chunks of a text as ``(hash, start, end)`` with line numbers from 0, ``end`` not included."""

    def of_lines(line: Column) -> Column:
        measured = F.transform(line, lambda x: F.struct(F.xxhash64(x).alias("hash"), (F.length(x) - F.length(F.replace(F.replace(x, F.lit(" "), F.lit("")), F.lit("\t"), F.lit(""))) + 1).alias("words")))
        return bind(measured, lambda m: F.array_distinct(F.flatten(F.array(_runs(m, long_line), *[_cut(m, cut, long_line, least_words) for cut in range(cuts)]))))

    return bind(F.split(F.coalesce(text, F.lit("")), "\n"), of_lines)


def _runs(lines: Column, least: int) -> Column:
    """From each line on, and up to each line, the shortest run of lines with ``least`` words."""
    size = F.size(lines)
    words = F.transform(lines, lambda line: line["words"])
    onwards = F.transform(_reach(words, least), lambda n, i: F.struct(i.alias("start"), (i + n).alias("end")))
    back = F.transform(_reach(F.reverse(words), least), lambda n, i: F.struct((size - i - n).alias("start"), (size - i).alias("end")))
    inside = F.filter(F.array_union(onwards, back), lambda run: (run["start"] >= 0) & (run["end"] <= size))
    return F.transform(inside, lambda run: F.struct(_hash(F.slice(lines, run["start"] + 1, run["end"] - run["start"])).alias("hash"), run["start"], run["end"]))


def _reach(words: Column, least: int) -> Column:
    """For each place, how many entries from there on it takes to sum up to ``least``.

    Entries are 1 or more. Where the rest of the array is too small, the number
    leads past its end. Sums over 1, 2, 4, ... entries are built first, so a
    place takes as many steps as ``least`` has binary digits.
    """

    def search(levels: list[Column]) -> Column:
        steps = F.array(*[F.struct(F.lit(2**k).alias("width"), sums.alias("sums")) for k, sums in reversed(list(enumerate(levels)))])

        def step(i: Column, acc: Column, level: Column) -> Column:
            total = acc["total"] + F.coalesce(F.get(level["sums"], i + acc["n"]), F.lit(0))
            return F.when(total < least, F.struct((acc["n"] + level["width"]).alias("n"), total.alias("total"))).otherwise(acc)

        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("total"))
        return bind(steps, lambda s: F.transform(levels[0], lambda _, i: F.aggregate(s, start, lambda acc, level: step(i, acc, level), lambda acc: acc["n"] + 1)))

    def widen(levels: list[Column]) -> Column:
        if len(levels) == least.bit_length():
            return search(levels)
        last, width = levels[-1], 2 ** (len(levels) - 1)
        wider = F.transform(last, lambda total, i: total + F.coalesce(F.get(last, i + width), F.lit(0)))
        return bind(wider, lambda sums: widen([*levels, sums]))

    return bind(words, lambda w: widen([w]))


def _hash(lines: Column) -> Column:
    return F.xxhash64(F.transform(lines, lambda line: line["hash"]))


def _cut(lines: Column, cut: int, long_line: int, least_words: int) -> Column:
    """The chunks of one cut with fewer than ``long_line`` words: each cut looks at another bit of the rolling hash."""

    def ends(line: Column, i: Column) -> Column:
        before = F.coalesce(F.get(lines, i - 1)["hash"], F.lit(0))
        rolling = line["hash"].bitwiseXOR(F.shiftleft(before, 1))
        after = F.coalesce(F.get(lines, i + 1)["words"] >= long_line, F.lit(True))
        return (F.shiftright(rolling, 7 * cut + 3).bitwiseAND(1) == 0) | (line["words"] >= long_line) | after

    numbered = F.transform(lines, lambda line, i: F.when(ends(line, i), i + 1))
    borders = F.concat(F.array(F.lit(0)), F.array_compact(numbered))

    def chunk(border: Column, start: Column, end: Column) -> Column:
        part = F.slice(lines, start + 1, end - start)
        words = F.aggregate(part, F.lit(0), lambda total, line: total + line["words"])
        return F.struct(_hash(part).alias("hash"), start.alias("start"), end.alias("end"), words.alias("words"))

    def all_chunks(border: Column) -> Column:
        pairs = F.transform(F.slice(border, 2, F.size(border)), lambda end, i: chunk(border, F.get(border, i), end))
        long_enough = F.filter(pairs, lambda c: (c["end"] - c["start"] > 1) & (c["words"] >= least_words) & (c["words"] < long_line))
        return F.transform(long_enough, lambda c: F.struct(c["hash"], c["start"], c["end"]))

    return bind(borders, all_chunks)
