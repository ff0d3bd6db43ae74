"""Phrases that occur often and stand together more often than chance explains.

A sample proposes phrases. One pass over the whole corpus then counts the
proposed phrases and their border: those that were not proposed, but whose parts
without the first and without the last word were. No phrase can be frequent
unless its parts are. So if no phrase of the border is frequent, the sample missed
nothing. The last pass counts the frequent phrases by name, and with those of the
border also all longer ones that they make possible. Nothing is left after that.

The first pass tells phrases apart by hash, and the workers know the results from
bit tables of fixed size. A phrase that shares a bit or a hash with another is
merely counted without need.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_arrow, text_slices
from quarry.llm.spread import join_spread
from quarry.operators.ranking import top_k_per_group
from quarry.sources.workspace import materialize

# Lower-cases A to Z, makes every end of a piece a full stop and every tab a space.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9 + b" ")
STOP = b"."
SLICE_BYTES = 16 << 20
# Counts by name that a task holds before it adds them up.
HELD_ROWS = 1 << 19
FILTER_BITS = 27
COUNT_BITS = 8
MOST = (1 << COUNT_BITS) - 1
STEP = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, k: int = 2000, sample: float = 1 / 16) -> DataFrame:
    """The ``k`` most strongly bound phrases of each ``lang``.

    Words are runs of anything but spaces and tabs, with A to Z lower-cased;
    phrases do not cross ``. , ; : ! ?`` or line breaks. A phrase has 2 to
    ``longest`` words and occurs ``least`` times or more. Cut in two after any
    word, its score is 1,000 times its frequency over the one that its parts
    would have by chance, rounded down; the weakest cut counts, the first one
    on ties. Phrases that never occur outside a longer one are left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``: occurrences of the phrase
    and of the two parts, words of the language, and the score. Null texts are
    empty and a null ``lang`` is :data:`UNKNOWN`; repeated rows all count.
    ``sample`` is the share of rows that propose phrases, which never changes
    the result.
    """
    counts = frequent_phrases(docs, least, longest, sample)
    totals = counts.filter("words = 0").select("lang", F.col("n").alias("total"))
    known = counts.filter("words > 0").select("lang", "phrase", "n")
    word = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1))
    cuts = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), cut.alias("cut"))
    parts = cuts.withColumns({
        "first": F.array_join(F.slice(word, F.lit(1), F.col("cut")), " "),
        "rest": F.array_join(F.slice(word, F.col("cut") + 1, F.col("words")), " "),
    })
    parts = parts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    parts = materialize(parts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]), "cuts")

    # A part as frequent as the whole never occurs without it.
    within = [parts.filter(f"{n} = a").select("lang", F.col(part).alias("phrase")) for part, n in (("first", "l"), ("rest", "r"))]
    free = parts.join(within[0].unionByName(within[1]).distinct(), ["lang", "phrase"], "left_anti")

    score = F.expr("(1000 * cast(a as decimal(16,0)) * cast(total as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = join_spread(free, totals, ["lang"], "phrase").withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r", F.col("total").alias("n"))).alias("_weakest")).select("lang", "phrase", "_weakest.*")
    best = top_k_per_group(weakest, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], k)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(docs: DataFrame, least: int, longest: int, sample: float) -> DataFrame:
    """Exact counts ``lang, phrase, words, n`` of all phrases with ``least`` occurrences or more.

    The empty phrase, with 0 ``words``, stands for the number of all words of a language.
    """
    rows = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    proposed = _bit_table(_hash_totals(_counted(rows.sample(sample, seed=0), longest)), least * sample / 2)
    frequent = _bit_table(_hash_totals(_counted(rows, longest, proposed)), least)
    totals = _counted(rows, longest, proposed, frequent).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return materialize(totals.filter((F.col("n") >= least) | (F.col("phrase") == "")).withColumn("words", words), "phrases")


def _hash_totals(counted: DataFrame) -> DataFrame:
    """``hash, n`` from packed counts. These are few bytes and rarely repeat within a task, so they are added up after the shuffle only."""
    key = F.shiftrightunsigned("packed", COUNT_BITS)
    return counted.repartition(key).groupBy(key.alias("hash")).agg(F.sum(F.col("packed").bitwiseAND(F.lit(MOST))).alias("n"))


def _bit_table(totals: DataFrame, least: float) -> np.ndarray:
    """A table of ``2**FILTER_BITS`` bits with the bit of each ``hash`` set that has ``least`` counts, built in pieces of 64 bits."""
    slot = F.shiftrightunsigned("hash", 64 - COUNT_BITS - FILTER_BITS).alias("slot")
    pieces = totals.filter(F.col("n") >= least).select(slot).groupBy(F.shiftright("slot", 6).alias("at"))
    words = pieces.agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def _holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on all others."""
    h = (hashes ^ (hashes >> np.uint64(32))) * STEP
    return (h ^ (h >> np.uint64(29))) * STEP


def _counted(rows: DataFrame, longest: int, *tables: np.ndarray) -> DataFrame:
    """Phrase counts of each slice of texts, to be added up; see :func:`slice_counts`.

    With both tables these are ``lang, phrase, n``, added up over the slices of a
    task, else ``packed`` hashes and counts.
    """
    shared = [rows.sparkSession.sparkContext.broadcast(table) for table in tables]

    def run(batches):
        for part in text_slices(batches, "text", SLICE_BYTES):
            langs = part["lang"].dictionary_encode()
            texts = part["text"].cast(pa.binary())
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                own = texts.filter(pc.equal(langs.indices, code)).to_pylist()
                for found, n in slice_counts(own, lang, longest, *[table.value for table in shared]):
                    if len(shared) == 2:
                        yield pa.RecordBatch.from_arrays([pa.array([lang]).take(pa.array(np.zeros(len(n), np.int8))), found, pa.array(n)], names=["lang", "phrase", "n"])
                    else:
                        yield pa.RecordBatch.from_arrays([pa.array(pack(found, n).view(np.int64))], names=["packed"])

    if len(tables) == 2:
        return map_arrow(rows, lambda batches: added_up(run(batches)), "lang string, phrase string, n bigint")
    return map_arrow(rows, run, "packed bigint")


def added_up(counts: Iterable[pa.RecordBatch], held_rows: int = HELD_ROWS) -> Iterator[pa.RecordBatch]:
    """``lang, phrase, n`` with one row for all counts of a phrase.

    A phrase gets further rows only if more than half of ``held_rows`` different ones came between.
    """
    held, n_rows = [], 0
    for batch in counts:
        held.append(batch)
        n_rows += batch.num_rows
        if n_rows > held_rows:
            held = _sums(held)
            n_rows = sum(part.num_rows for part in held)
            if n_rows > held_rows // 2:
                yield from held
                held, n_rows = [], 0
    if held:
        yield from _sums(held)


def _sums(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    sums = pa.Table.from_batches(counts).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
    return sums.select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"]).to_batches()


def pack(hashes: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Hashes with a count in their last :data:`COUNT_BITS` bits; greater counts take several."""
    times = -(-n // MOST)
    counts = np.full(times.sum(), MOST)
    counts[np.cumsum(times) - 1] = n - (times - 1) * MOST
    return (np.repeat(hashes, times) & ~np.uint64(MOST)) | counts.astype(np.uint64)


def slice_counts(texts: list[bytes], lang: str, longest: int, proposed: np.ndarray | None = None, frequent: np.ndarray | None = None) -> Iterator[tuple]:
    """Phrases of some texts of one language with their counts, one number of words at a time.

    Without bit tables these are the hashes of all phrases. With ``proposed`` they
    are those of the phrases that it holds and of their border. With ``frequent``
    too, they are the names of the phrases among these that it holds and of all
    that these may be parts of, and the number of all words as the empty phrase.
    """
    tokens = pa.array(STOP.join(texts).translate(FOLD).replace(STOP, b" . ").split(), pa.binary()).dictionary_encode()
    names, at = tokens.dictionary, tokens.indices.to_numpy().astype(np.int64)
    seed = xxhash.xxh64_intdigest(lang)
    word_hash = np.array([xxhash.xxh64_intdigest(name, seed) for name in names.to_pylist()], np.uint64)[at]
    # Where phrases start that may be parts of others to count, and where they do so by the proposals alone.
    going = hinted = at != pc.index(names, pa.scalar(STOP, pa.binary())).as_py()
    if frequent is not None:
        yield pa.array([""]), np.array([going.sum()])

    code, hashes = np.zeros(len(at), np.int64), np.zeros(len(at), np.uint64)
    for length in range(1, longest + 1):
        if length > 1:
            going, hinted = going[:-1] & going[1:], hinted[:-1] & hinted[1:]
        places = np.flatnonzero(going)
        if not len(places):
            return
        # The number of the phrase without its last word, and that word, tell phrases apart.
        ids, unique = pd.factorize(code[places] * len(names) + at[places + length - 1])
        first = np.empty(len(unique), np.int64)
        first[ids[::-1]] = places[::-1]
        code[places] = ids
        hashes = hashes[: len(going)] * STEP + word_hash[length - 1 :]
        keys, n = _mixed(hashes[first]), np.bincount(ids)
        if frequent is None:
            yield keys, n
        if proposed is None:
            continue
        counted = hinted[first]
        hint = counted & _holds(proposed, keys)
        goes_on = hint if frequent is None else ~counted | _holds(frequent, keys)
        going, hinted = np.zeros(len(going), bool), np.zeros(len(going), bool)
        going[places], hinted[places] = goes_on[ids], hint[ids]
        if frequent is not None and goes_on.any():
            words = [names.take(pa.array(at[first[goes_on] + i])).cast(pa.string()) for i in range(length)]
            yield pc.binary_join_element_wise(*words, " "), n[goes_on]
