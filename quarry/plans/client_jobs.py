"""Access-log jobs about clients: typed request table, visits, peak rates and bandwidth.

All but the request table normalise lines as :mod:`quarry.plans.log_jobs` does.
Each ``*_SQL`` constant states the job's result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import access_log_fields, split_tokens, strip_control
from quarry.functions.records import access_log_time
from quarry.operators.asof import STRETCH, carry_last
from quarry.operators.quantiles import exact_quantiles
from quarry.operators.ranking import rank_all, top_k_per_group
from quarry.operators.spans import busiest_span, count_overlaps, most_at_once, visits
from quarry.plans.common import access_log, strip_sql, tokens_sql
from quarry.sources import fresh_dir, read_table
from quarry.sources.workspace import materialize

# Client, user, time, method, path, status, bytes and, if given, referrer and agent.
REQUEST_PATTERN = (
    r'^([^ "]+) [^ "]+ ([^ "]+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]'
    r' "([^ "]+) ([^"]+) [^ "]+" ([0-9]{3}) ([0-9]{1,18}|-)(?: ("[^"]*" "[^"]*)")?\z'
)
REQUEST_SCHEMA = (
    "file_name string, line_no int, client string, user string, time timestamp, method string, path string, "
    "status int, bytes bigint, referrer string, agent string"
)
TIME_TOKEN = r"^\[[0-9]{2}/[a-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}\z"

LOAD_ACCESS_LOG_SQL = f"""
SELECT file_name, line_no, r.client, nullif(r."user", '-') AS "user", try_strptime(r.time, '%d/%b/%Y:%H:%M:%S %z') AS time,
       r.method, r.path, CAST(r.status AS INTEGER) AS status, CASE WHEN r.bytes = '-' THEN 0 ELSE CAST(r.bytes AS BIGINT) END AS bytes,
       CASE WHEN r.tail <> '' THEN nullif(string_split(r.tail, '"')[2], '-') END AS referrer,
       CASE WHEN r.tail <> '' THEN nullif(string_split(r.tail, '"')[4], '-') END AS agent
FROM (SELECT DISTINCT file_name, line_no,
             regexp_extract({strip_sql('line')}, '{REQUEST_PATTERN}',
                            ['client', 'user', 'time', 'method', 'path', 'status', 'bytes', 'tail']) AS r
      FROM access_lines)
WHERE r.client <> '' AND try_strptime(r.time, '%d/%b/%Y:%H:%M:%S %z') IS NOT NULL
"""

_REQUESTS_SQL = LOAD_ACCESS_LOG_SQL

TIMED_REQUESTS_SQL = f"""
SELECT client, time FROM (
  SELECT DISTINCT file_name, line_no, t[1] AS client,
         CASE WHEN regexp_matches(t[4], '{TIME_TOKEN}') THEN try_strptime(t[4], '[%d/%b/%Y:%H:%M:%S') END AS time
  FROM (SELECT file_name, line_no, {tokens_sql('line')} AS t
        FROM (SELECT file_name, line_no, lower({strip_sql('line')}) AS line FROM access_lines)))
WHERE time IS NOT NULL
"""

CLIENT_SESSIONS_SQL = f"""
SELECT client, min(time) AS session_start, max(time) AS session_end, count(*) AS n_requests
FROM (SELECT client, time, sum(begins) OVER (PARTITION BY client ORDER BY time) AS visit
      FROM (SELECT client, time,
                   CASE WHEN time - lag(time) OVER (PARTITION BY client ORDER BY time) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
            FROM ({TIMED_REQUESTS_SQL})))
GROUP BY client, visit
"""

PEAK_VISITS_PER_HOUR_SQL = f"""
WITH v AS (SELECT session_start AS first, session_end AS last FROM ({CLIENT_SESSIONS_SQL})),
     h AS (SELECT unnest(generate_series(date_trunc('hour', min(first)), max(last), INTERVAL 1 HOUR)) AS hour FROM v),
     m AS (SELECT DISTINCT moment FROM (SELECT first AS moment FROM v UNION ALL SELECT hour FROM h)),
     n AS (SELECT moment, count(*) AS n FROM m JOIN v ON moment BETWEEN first AND last GROUP BY moment)
SELECT date_trunc('hour', moment) AS hour, max(n) AS n_visits, arg_max(moment, (n, -epoch(moment))) AS peak_start FROM n GROUP BY 1
"""

CLIENT_PEAK_RATE_SQL = f"""
SELECT client, n AS n_peak, time AS peak_start
FROM (SELECT client, time, n, row_number() OVER (PARTITION BY client ORDER BY n DESC, time) AS place
      FROM (SELECT client, time, count(*) OVER (PARTITION BY client ORDER BY time
                   RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECOND FOLLOWING) AS n
            FROM ({TIMED_REQUESTS_SQL})))
WHERE place = 1
"""

BYTES_PER_CLIENT_SQL = f"""
SELECT client, bytes, CAST(row_number() OVER (ORDER BY bytes DESC, client) AS INTEGER) AS rank
FROM (SELECT {tokens_sql('line')}[1] AS client,
             CAST(sum(CASE WHEN regexp_full_match(field, '[0-9]{{1,18}}') THEN CAST(field AS BIGINT) ELSE 0 END) AS DECIMAL(38,0)) AS bytes
      FROM (SELECT line, CASE WHEN contains(line, '" ') THEN string_split(substr(line, strpos(line, '" ') + 2), ' ')[2] END AS field
            FROM (SELECT lower({strip_sql('line')}) AS line FROM access_lines))
      GROUP BY 1)
"""

PAGE_OUTAGES_SQL = f"""
WITH r AS (SELECT time, file_name, line_no, string_split(path, '?')[1] AS page, status BETWEEN 500 AND 599 AS failed FROM ({LOAD_ACCESS_LOG_SQL})),
     g AS (SELECT *, count(*) FILTER (WHERE NOT failed) OVER (PARTITION BY page ORDER BY time, file_name, line_no) - CAST(NOT failed AS INTEGER) AS gap FROM r),
     o AS (SELECT page, min(time) FILTER (WHERE failed) AS outage_start, min(time) FILTER (WHERE NOT failed) AS outage_end,
                  count(*) FILTER (WHERE failed) AS n_failed FROM g GROUP BY page, gap HAVING n_failed > 0),
     v AS (SELECT session_start AT TIME ZONE 'UTC' AS first, session_end AT TIME ZONE 'UTC' AS last FROM ({CLIENT_SESSIONS_SQL}))
SELECT *, (SELECT count(*) FROM v WHERE v.last >= o.outage_start AND (o.outage_end IS NULL OR v.first <= o.outage_end)) AS n_visits FROM o
"""

RESPONSE_SIZE_PERCENTILES_SQL = f"""
WITH r AS (SELECT regexp_extract(string_split(lower(path), '?')[1], '^[^/]*(/[^/]*)?') AS section, bytes FROM ({LOAD_ACCESS_LOG_SQL}))
SELECT section, count(*) AS n_requests, quantile_disc(bytes, 0.5) AS p50, quantile_disc(bytes, 0.95) AS p95, quantile_disc(bytes, 0.99) AS p99
FROM r GROUP BY section
"""

TRAFFIC_CUBE_SQL = f"""
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, upper(method) AS method, status, count(*) AS n_requests,
       count(DISTINCT lower(client)) AS n_clients, CAST(sum(bytes) AS DECIMAL(38,0)) AS bytes
FROM ({LOAD_ACCESS_LOG_SQL}) GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0
"""

CLIENT_RETENTION_SQL = f"""
WITH d AS (SELECT DISTINCT client, CAST(time AS DATE) AS day FROM ({TIMED_REQUESTS_SQL})),
     f AS (SELECT client, day, min(day) OVER (PARTITION BY client) AS first_day FROM d)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS n_clients,
       count(*) / max(count(*)) OVER (PARTITION BY first_day) AS share
FROM f GROUP BY first_day, day
"""

NEXT_PAGES_SQL = f"""
WITH r AS (SELECT lower(client) AS client, string_split(path, '?')[1] AS next_page, time,
                  lag({{'page': string_split(path, '?')[1], 'time': time}}) OVER (PARTITION BY lower(client) ORDER BY time, file_name, line_no) AS last
           FROM ({LOAD_ACCESS_LOG_SQL})),
     n AS (SELECT last.page AS page, next_page, count(*) AS n FROM r WHERE time - last.time <= INTERVAL 30 MINUTE GROUP BY 1, 2)
SELECT * FROM (SELECT page, CAST(row_number() OVER (PARTITION BY page ORDER BY n DESC, next_page) AS INTEGER) AS rank, next_page, n,
                      n / sum(n) OVER (PARTITION BY page) AS share FROM n) WHERE rank <= 5
"""


def _typed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every access line with its request fields; ``time`` is null if the line is no request."""
    text = strip_control("line")
    # No field holds a double quote, so one replacement parts all fields by quotes.
    parts = F.when(text.rlike(REQUEST_PATTERN), F.split(F.regexp_replace(text, REQUEST_PATTERN, '$1"$2"$3"$4"$5"$6"$7$8'), '"', -1))

    def part(i: int) -> Column:
        return F.get("parts", i)

    def given(i: int) -> Column:
        return F.when(part(i) != "-", part(i))

    return read_table(spark, folder, "access_lines").select("file_name", "line_no", "line", parts.alias("parts")).select(
        "file_name",
        "line_no",
        "line",
        part(0).alias("client"),
        given(1).alias("user"),
        F.try_to_timestamp(part(2), F.lit("dd/MMM/yyyy:HH:mm:ss Z")).alias("time"),
        part(3).alias("method"),
        part(4).alias("path"),
        part(5).cast("int").alias("status"),
        F.when(part(6) == "-", 0).otherwise(part(6).try_cast("bigint")).alias("bytes"),
        given(7).alias("referrer"),
        given(9).alias("agent"),
    )


def load_access_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load raw lines into a typed request table, each delivered line once.

    ``out_dir`` receives ``requests``, in one folder per UTC day and ordered by
    time, and ``unreadable``, the lines that are no requests. Returns the requests.
    """
    out = out_dir or fresh_dir(spark, "access_log")
    typed = _typed_requests(spark, folder)
    typed.filter(F.col("time").isNull()).select("file_name", "line_no", "line").distinct().write.parquet(f"{out}/unreadable")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("time") / 86400).cast("int"))
    requests = typed.filter(F.col("time").isNotNull()).drop("line").distinct().withColumn("day", day)
    by_time = requests.repartitionByRange("time", "file_name", "line_no").sortWithinPartitions("day", "time")
    by_time.write.partitionBy("day").parquet(f"{out}/requests")
    return spark.read.schema(f"{REQUEST_SCHEMA}, day date").parquet(f"{out}/requests").drop("day")


def timed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``client`` and ``time`` of every line with a readable time, repeated deliveries once."""
    logs = access_log(spark, folder)
    readable = F.get(split_tokens("line"), 3).rlike(TIME_TOKEN)
    timed = logs.select("file_name", "line_no", "client", F.when(readable, access_log_time("line")).alias("time"))
    return timed.filter(F.col("time").isNotNull()).distinct().select("client", "time")


def client_sessions(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Visits of each client: a silence of more than ``gap`` seconds ends one."""
    found = visits(timed_requests(spark, folder), "client", "time", gap)
    start, end = F.timestamp_seconds("first"), F.timestamp_seconds("last")
    return found.select("client", start.alias("session_start"), end.alias("session_end"), F.col("n").alias("n_requests"))


def client_peak_rate(spark: SparkSession, folder: str, seconds: int = 60) -> DataFrame:
    """Most requests of each client within ``seconds``, and when the first such span starts."""
    found = busiest_span(timed_requests(spark, folder), "client", "time", seconds)
    return found.select("client", "n_peak", F.timestamp_seconds("start").alias("peak_start"))


def peak_visits_per_hour(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """The most client visits under way at one moment of each UTC hour, to plan server capacity.

    ``peak_start`` is the earliest moment with that many. A visit counts from its first request to its last.
    """
    under_way = materialize(visits(timed_requests(spark, folder), "client", "time", gap).select("first", "last"), "visits")
    found = most_at_once(under_way, 3600)
    return found.select(F.timestamp_seconds(F.col("period") * 3600).alias("hour"), F.col("n_most").alias("n_visits"), F.timestamp_seconds("start").alias("peak_start"))


def bytes_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Response bytes per client, most first; a missing or unreadable size counts 0.

    The size is the second field after the request, which ends at the first
    double quote before a space, so spaces in a path do not shift it.
    """
    fields = access_log_fields("line")
    lines = read_table(spark, folder, "access_lines").select(fields["line"].alias("line"), fields["client"].alias("client"))
    end = F.instr("line", '" ')
    size = F.get(F.split(F.substr("line", end + 2), " ", 3), 1)
    sent = F.when((end > 0) & size.rlike(r"^[0-9]{1,18}\z"), size.try_cast("decimal(18,0)")).otherwise(0)
    totals = lines.groupBy("client").agg(F.sum(sent.cast("decimal(18,0)")).cast("decimal(38,0)").alias("bytes"))
    return rank_all(totals, [F.col("bytes").desc(), F.col("client")]).select("client", "bytes", "rank")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    """The typed requests, each delivered line once, without writing them."""
    return _typed_requests(spark, folder).filter(F.col("time").isNotNull()).drop("line").distinct()


def page_outages(spark: SparkSession, folder: str, gap: int = 1800) -> DataFrame:
    """Runs of server errors of each page, until it answered again, with the client visits under way meanwhile.

    A page is a path without its query. ``outage_end`` is null if the page never recovers.
    """
    failed = F.col("status").between(500, 599)
    requests = _requests(spark, folder).select(F.substring_index("path", "?", 1).alias("page"), "time", "file_name", "line_no", failed.alias("failed"))
    order, stretch = ["time", "file_name", "line_no"], F.floor(F.unix_micros("time") / STRETCH)
    # Only failures and the answers right after them belong to outages; most requests are neither.
    followed = carry_last(requests, ["page"], order, stretch, F.col("failed"), "after_failure")
    troubled = materialize(followed.filter("failed or after_failure").drop("after_failure"), "troubled")
    answered = F.when(~F.col("failed"), F.struct(*order))
    # Failures with the same last answer before them are one outage, and the next answer has it too.
    since = carry_last(troubled, ["page"], order, stretch, answered, "since")
    outages = since.groupBy("page", "since").agg(
        F.min(F.when(F.col("failed"), F.unix_seconds("time"))).alias("first"),
        F.min(F.when(~F.col("failed"), F.unix_seconds("time"))).alias("last"),
        F.count_if("failed").alias("n_failed"),
    )
    outages = materialize(outages.drop("since"), "outages")
    under_way = materialize(visits(timed_requests(spark, folder), "client", "time", gap).select("first", "last"), "visits")
    counted = count_overlaps(outages, under_way, "n_visits")
    return counted.select("page", F.timestamp_seconds("first").alias("outage_start"), F.timestamp_seconds("last").alias("outage_end"), "n_failed", "n_visits")


def response_size_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median, 95th and 99th percentile of response sizes in each section, the first part of the path."""
    path = F.substring_index(F.lower("path"), "?", 1)
    sizes = _requests(spark, folder).select(F.substring_index(path, "/", 2).alias("section"), "bytes")
    found = exact_quantiles(sizes, ["section"], "bytes", {"p50": 50, "p95": 95, "p99": 99})
    return found.withColumnRenamed("n", "n_requests")


def traffic_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, distinct clients and bytes by day, method and status with all subtotals.

    Requests are added up per client first, so the subtotals are built from these sums.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("time") / 86400).cast("int"))
    requests = _requests(spark, folder).select(day.alias("day"), F.upper("method").alias("method"), "status", F.lower("client").alias("client"), "bytes")
    per_client = requests.groupBy("day", "method", "status", "client").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("bytes").cast("decimal(18,0)")).alias("bytes"))
    groups = per_client.cube("day", "method", "status").agg(F.sum("n").alias("n_requests"), F.count_distinct("client").alias("n_clients"), F.sum("bytes").cast("decimal(38,0)").alias("bytes"))
    return groups.filter("n_requests > 0")


def client_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many clients of each first day make requests so many days later, and their share of all of that day."""
    days = timed_requests(spark, folder).select("client", F.floor(F.unix_seconds("time") / 86400).cast("int").alias("day")).distinct()
    active = days.groupBy("client").agg(F.min("day").alias("first"), F.collect_set("day").alias("days"))
    counts = active.select("first", F.explode("days").alias("day")).groupBy("first", "day").agg(F.count(F.lit(1)).alias("n_clients"))
    everyone = counts.filter("day = first").select("first", F.col("n_clients").alias("n_all"))
    return counts.join(everyone, "first").select(F.date_from_unix_date("first").alias("first_day"), (F.col("day") - F.col("first")).alias("days_later"), "n_clients", (F.col("n_clients") / F.col("n_all")).alias("share"))


def unique_clients_by_period(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Estimated distinct clients from each day to each later one, from one small stored summary a day.

    ``out_dir`` receives ``day, clients``: a sketch of at most 16 kB a day, whose
    estimates are off by about 1 %. Sketches of later days can be appended to it.
    """
    out = out_dir or fresh_dir(spark, "daily_clients")
    day = F.floor(F.unix_seconds("time") / 86400).cast("int")
    timed_requests(spark, folder).groupBy(day.alias("day")).agg(F.hll_sketch_agg("client", 14).alias("clients")).write.parquet(out)
    stored = spark.read.schema("day int, clients binary").parquet(out)
    days = F.array(*[F.lit(r["day"]) for r in stored.select("day").distinct().collect()]).cast("array<int>")
    periods = stored.withColumn("first", F.explode(F.filter(days, lambda d: d <= F.col("day"))))
    so_far = Window.partitionBy("first").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("clients").over(so_far))
    return periods.select(F.date_from_unix_date("first").alias("first_day"), F.date_from_unix_date("day").alias("last_day"), estimate.alias("n_clients"))


def next_pages(spark: SparkSession, folder: str, k: int = 5, gap: int = 1800) -> DataFrame:
    """The ``k`` pages that clients most often request right after each page, within ``gap`` seconds."""
    requests = _requests(spark, folder).select(F.lower("client").alias("client"), F.substring_index("path", "?", 1).alias("next_page"), "time", "file_name", "line_no")
    # A request is only of use to those within the gap, so at most to the next stretch of time.
    length = max(STRETCH, gap * 1_000_000)
    stretch, until = (F.floor((F.unix_micros("time") + after) / length) for after in (0, gap * 1_000_000))
    followed = carry_last(requests, ["client"], ["time", "file_name", "line_no"], stretch, F.struct(F.col("next_page").alias("page"), "time"), "last", until)
    steps = followed.filter(F.unix_micros("time") - F.unix_micros("last.time") <= gap * 1_000_000).groupBy("last.page", "next_page").agg(F.count(F.lit(1)).alias("n"))
    totals = steps.groupBy("page").agg(F.sum("n").alias("n_all"))
    best = top_k_per_group(steps, ["page"], [F.desc("n"), F.col("next_page")], k)
    return best.join(totals, "page").select("page", "rank", "next_page", "n", (F.col("n") / F.col("n_all")).alias("share"))
