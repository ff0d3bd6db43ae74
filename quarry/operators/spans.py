"""Events in time: visits separated by silence, the busiest span of each key, and how many spans overlap.

Events are first counted per key and second, so a key's rows are bounded by the
time that passed and not by its events. Both operators then work on stretches
of time that many tasks share, so one busy key does not fill a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.numbering import sums_before

# Seconds that one task handles at a time for one key.
STRETCH = 6 * 3600


def per_second(events: DataFrame, key: str, time: str) -> DataFrame:
    """Events per ``key`` and ``second`` (since 1970) of the timestamp ``time``, as ``n``."""
    return events.groupBy(key, F.unix_seconds(time).alias("second")).agg(F.count(F.lit(1)).alias("n"))


def _join_close(spans: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Join spans of the same keys that begin at most ``gap`` seconds after the one before ended."""
    order = Window.partitionBy(*keys).orderBy("first")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) > gap, F.lit(True))
    numbered = spans.withColumn("_begins", begins.cast("int")).withColumn("_visit", F.sum("_begins").over(order))
    return numbered.groupBy(*keys, "_visit").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")).drop("_visit")


def visits(events: DataFrame, key: str, time: str, gap: int) -> DataFrame:
    """Runs of events of each key with no silence longer than ``gap`` seconds: ``key, first, last, n``.

    Events are joined within stretches of time, then the few spans that remain
    are joined across them. ``first`` and ``last`` are seconds since 1970.
    """
    points = per_second(events, key, time).select(key, F.col("second").alias("first"), F.col("second").alias("last"), "n")
    within = _join_close(points.withColumn("_stretch", F.floor(F.col("first") / STRETCH)), [key, "_stretch"], gap)
    return _join_close(within.drop("_stretch"), [key], gap)


def busiest_span(events: DataFrame, key: str, time: str, seconds: int) -> DataFrame:
    """Per key, the most events within ``seconds`` from one of them, and where the earliest such span starts.

    Returns ``key, n_peak, start``. An event also goes to the stretch before its
    own if a span that starts there can still reach it.
    """
    length = max(STRETCH, seconds)
    own = F.floor(F.col("second") / length)
    reached_from = F.floor((F.col("second") - (seconds - 1)) / length)
    copies = per_second(events, key, time).withColumn("_stretch", F.explode(F.array_distinct(F.array(own, reached_from))))
    span = Window.partitionBy(key, "_stretch").orderBy("second").rangeBetween(0, seconds - 1)
    counted = copies.withColumn("n_peak", F.sum("n").over(span)).filter(own == F.col("_stretch"))
    best = F.max(F.struct("n_peak", (-F.col("second")).alias("before"))).alias("best")
    per_stretch = counted.groupBy(key, "_stretch").agg(best).select(key, "best.n_peak", (-F.col("best.before")).alias("second"))
    return per_stretch.groupBy(key).agg(best).select(key, "best.n_peak", (-F.col("best.before")).alias("start"))


def count_overlaps(spans: DataFrame, others: DataFrame, name: str) -> DataFrame:
    """Add ``name``: how many of ``others`` are under way at any moment of each span.

    Both have whole numbers ``first`` and ``last``, both included; a span without
    ``last`` never ends. Nothing is matched one by one: the others that have begun
    by the end of the span, less those that ended before it began, remain. Their
    running totals have one row per moment, however many spans share it, and only
    those at the moments asked for are joined to the spans.
    """
    one, none = F.lit(1).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("n")
    given, asked = F.lit(False).alias("asked"), F.lit(True).alias("asked")
    began, ended = F.lit("began").alias("what"), F.lit("ended").alias("what")
    changes = others.select(began, F.col("first").alias("moment"), one, given).unionByName(others.select(ended, (F.col("last") + 1).alias("moment"), one, given))
    questions = spans.select(began, F.col("last").alias("moment"), none, asked).unionByName(spans.select(ended, F.col("first").alias("moment"), none, asked))
    moments = changes.unionByName(questions.filter("moment is not null")).groupBy("what", "moment").agg(F.sum("n").alias("n"), F.max("asked").alias("asked"))
    totals = sums_before(moments, ["moment"], "n", "before", ["what"]).filter("asked").withColumn("total", F.col("before") + F.col("n"))
    gone = totals.filter("what = 'ended'").select(F.col("moment").alias("first"), F.col("total").alias("gone"))
    begun = totals.filter("what = 'began'").select(F.col("moment").alias("last"), F.col("total").alias("begun"))
    found = spans.join(gone, "first").join(begun, "last", "left")
    return found.withColumn(name, F.coalesce("begun", F.lit(others.count())) - F.col("gone")).select(*spans.columns, name)


def most_at_once(spans: DataFrame, seconds: int) -> DataFrame:
    """Per period of ``seconds``, the most spans under way at one moment: ``period, n_most, start``.

    ``spans`` have whole seconds ``first`` and ``last``, both included. Periods are
    counted from 1970, ``start`` is the earliest moment with that many, and periods
    without any span are left out. Spans are added up per moment, so neither long
    nor numerous ones are copied into the periods that they reach.
    """
    begins = spans.groupBy(F.col("first").alias("moment")).agg(F.count(F.lit(1)).alias("change"))
    ends = spans.groupBy((F.col("last") + 1).alias("moment")).agg((-F.count(F.lit(1))).alias("change"))
    # A period may begin while spans are under way, so its first second is a moment too.
    reach = [F.floor(end / seconds) * seconds for end in (F.min("first"), F.max("last"))]
    every = spans.agg(F.sequence(*reach, F.lit(seconds).cast("bigint")).alias("starts"))
    starts = every.select(F.explode("starts").alias("moment"), F.lit(0).cast("bigint").alias("change"))
    moments = begins.unionByName(ends).unionByName(starts).groupBy("moment").agg(F.sum("change").alias("change"))
    running = sums_before(moments, ["moment"], "change", "before").withColumn("n", F.col("before") + F.col("change"))
    best = F.max(F.struct("n", (-F.col("moment")).alias("before"))).alias("best")
    per_period = running.filter("n > 0").groupBy(F.floor(F.col("moment") / seconds).alias("period")).agg(best)
    return per_period.select("period", F.col("best.n").alias("n_most"), (-F.col("best.before")).alias("start"))
