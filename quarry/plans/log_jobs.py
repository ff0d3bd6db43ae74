"""Web-server and application log jobs over ``access_lines`` and ``app_log_lines``.

Access-log lines are normalised (stripped of characters up to U+0020 at
both ends, lower-cased); the client is space-separated token 0 and the
status token 8. Application-log messages are the text between the first
and second tab of lines that start with a level prefix. Each ``*_SQL``
constant states the job's result in DuckDB SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import access_log_fields, access_log_hour, split_tokens, strip_control, tab_message
from quarry.operators import aggregates as A
from quarry.operators.ranking import arg_min, rank_all, top_k
from quarry.operators.sketches import heavy_hitters
from quarry.operators.text import matching_line_counts
from quarry.plans.common import access_log, attach, strip_sql, tokens_sql
from quarry.sources import fresh_dir, read_table

ACCESS_LOG_SQL = f"""
SELECT file_name, line_no, line, t[1] AS client, t[9] AS status
FROM (SELECT file_name, line_no, line, {tokens_sql('line')} AS t
      FROM (SELECT file_name, line_no, lower({strip_sql('line')}) AS line FROM access_lines))
"""

PARSE_ACCESS_LOG_SQL = ACCESS_LOG_SQL

NOT_FOUND_REQUESTS_SQL = f"SELECT file_name, line_no, line, client FROM ({ACCESS_LOG_SQL}) WHERE status = '404'"

REQUESTS_PER_CLIENT_SQL = f"SELECT client, count(*) AS n FROM ({ACCESS_LOG_SQL}) GROUP BY client"

TOP_CLIENT_SQL = f"""
SELECT rank, client, n FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, client) AS INTEGER) AS rank, client, n
  FROM ({REQUESTS_PER_CLIENT_SQL})
) WHERE rank <= 1
"""

LONGEST_LOG_LINE_SQL = f"""
SELECT line, CAST(length(line) AS INTEGER) AS n_chars, file_name, line_no FROM ({ACCESS_LOG_SQL})
ORDER BY length(line) DESC, file_name, line_no LIMIT 1
"""

MAX_LINE_LENGTH_SQL = f"SELECT CAST(max(length(line)) AS INTEGER) AS max_length FROM ({ACCESS_LOG_SQL})"

STATUS_COUNTS_SQL = f"SELECT status, count(*) AS n FROM ({ACCESS_LOG_SQL}) GROUP BY status"

NOT_FOUND_PER_CLIENT_SQL = f"""
SELECT client, n_not_found, n_requests,
       CAST(row_number() OVER (ORDER BY n_not_found DESC, client) AS INTEGER) AS rank
FROM (SELECT client, count(*) FILTER (WHERE status = '404') AS n_not_found, count(*) AS n_requests
      FROM ({ACCESS_LOG_SQL}) GROUP BY client)
WHERE n_not_found > 0
"""

REQUESTS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', try_strptime(regexp_replace(t[4], '^\\[', ''), '%d/%b/%Y:%H:%M:%S')) AS hour, count(*) AS n
FROM (SELECT {tokens_sql('line')} AS t FROM ({ACCESS_LOG_SQL}))
GROUP BY hour
"""

WEB_LOG_REPORT_SQL = f"""
WITH a AS ({ACCESS_LOG_SQL}),
longest AS (SELECT line, length(line) AS len FROM a ORDER BY length(line) DESC, file_name, line_no LIMIT 1),
top AS (SELECT client, count(*) AS n FROM a GROUP BY client ORDER BY n DESC, client LIMIT 1)
SELECT (SELECT count(*) FROM a) AS n_requests,
       (SELECT count(*) FROM a WHERE status = '404') AS n_not_found,
       (SELECT line FROM longest) AS longest_line,
       (SELECT CAST(len AS INTEGER) FROM longest) AS longest_length,
       (SELECT client FROM top) AS top_client,
       (SELECT n FROM top) AS top_client_n
"""

STATUS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', try_strptime(regexp_replace(t[4], '^\\[', ''), '%d/%b/%Y:%H:%M:%S')) AS hour,
       status, count(*) AS n
FROM (SELECT {tokens_sql('line')} AS t, status FROM ({ACCESS_LOG_SQL}))
GROUP BY hour, status
"""

NOT_FOUND_PATHS_SQL = f"""
SELECT path, n, n_clients, CAST(row_number() OVER (ORDER BY n DESC, path) AS INTEGER) AS rank
FROM (SELECT t[7] AS path, count(*) AS n, count(DISTINCT client) AS n_clients
      FROM (SELECT t, lower(t[1]) AS client FROM (SELECT {tokens_sql(strip_sql('line'))} AS t FROM access_lines) WHERE t[9] = '404')
      GROUP BY t[7])
"""

ERRORS_SQL = """
SELECT file_name, line_no,
       CASE WHEN contains(line, chr(9)) THEN string_split(line, chr(9))[2] END AS message
FROM app_log_lines WHERE starts_with(line, 'ERROR')
"""

ERROR_MESSAGES_SQL = ERRORS_SQL

ERROR_MESSAGE_REPORT_SQL = f"""
SELECT k.keyword, count(e.message) AS n
FROM (VALUES ('mysql'), ('php')) k(keyword)
LEFT JOIN ({ERRORS_SQL}) e ON contains(e.message, k.keyword)
GROUP BY k.keyword
"""

ERROR_PATTERNS_SQL = f"""
SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS pattern, count(*) AS n, min(message) AS example
FROM (SELECT {strip_sql('message')} AS message FROM ({ERRORS_SQL})) GROUP BY pattern
"""


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised lines with client and status tokens."""
    return access_log(spark, folder)


def not_found_requests(spark: SparkSession, folder: str, status: str = "404") -> DataFrame:
    """Requests whose status token equals ``status``."""
    return access_log(spark, folder).filter(F.col("status") == status).select("file_name", "line_no", "line", "client")


def requests_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per client, of any status."""
    return A.count_by_key(access_log(spark, folder), "client")


def top_client(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """The k clients with most requests, ties by client."""
    counts = A.count_by_key(access_log(spark, folder), "client")
    return top_k(counts, [F.col("n").desc(), F.col("client")], k).select("rank", "client", "n")


def _longest(logs: DataFrame) -> DataFrame:
    """The longest line, the first in file order on a tie, as one min-by aggregation."""
    sized = logs.select("file_name", "line_no", "line", F.length("line").alias("n_chars"))
    return arg_min(sized, -F.col("n_chars"), ["file_name", "line_no"])


def longest_log_line(spark: SparkSession, folder: str) -> DataFrame:
    """The longest normalised line with its length and position."""
    return _longest(access_log(spark, folder)).select("line", "n_chars", "file_name", "line_no")


def max_line_length(spark: SparkSession, folder: str) -> DataFrame:
    """Length of the longest normalised line."""
    return access_log(spark, folder).agg(F.max(F.length("line")).alias("max_length"))


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per status token, null status as its own group."""
    return A.count_by_key(access_log(spark, folder), "status")


def not_found_per_client(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with 404 requests, ranked by their 404 count (ties by client)."""
    per = access_log(spark, folder).groupBy("client").agg(
        F.count_if(F.col("status") == "404").alias("n_not_found"), F.count(F.lit(1)).alias("n_requests")
    )
    hit = per.filter(F.col("n_not_found") > 0)
    return rank_all(hit, [F.col("n_not_found").desc(), F.col("client")]).select("client", "n_not_found", "n_requests", "rank")


def requests_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per hour of the time written in each line; unreadable times form a null hour."""
    logs = access_log(spark, folder)
    return logs.groupBy(access_log_hour("line").alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def approx_top_clients(spark: SparkSession, folder: str, share: float = 0.0075) -> DataFrame:
    """Clients holding more than ``share`` of all requests, with their request counts."""
    return heavy_hitters(access_log(spark, folder), "client", share=share)


def web_log_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Request count, 404 count, longest line and busiest client, in one row.

    The normalised lines are written once under ``out_dir`` (``normalised``)
    and the 404 lines go to ``not_found``. Requests are counted per client in
    hash tables, and the longest line is one minimum over all lines, so the
    log is never sorted.
    """
    out = out_dir or fresh_dir(spark, "web_log_report")
    access_log(spark, folder).write.parquet(f"{out}/normalised")
    logs = spark.read.parquet(f"{out}/normalised")
    logs.filter(F.col("status") == "404").write.parquet(f"{out}/not_found")
    per_client = logs.groupBy("client").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("status") == "404").alias("n_404"),
    )
    report = per_client.agg(
        F.sum("n").alias("n_requests"),
        F.sum("n_404").alias("n_not_found"),
        F.min_by(F.struct("client", "n"), F.struct((-F.col("n")).alias("neg"), "client")).alias("top"),
    )
    return attach(report, _longest(logs).select(F.col("line").alias("longest_line")), how="left").select(
        F.coalesce("n_requests", F.lit(0)).cast("bigint").alias("n_requests"),
        F.coalesce("n_not_found", F.lit(0)).cast("bigint").alias("n_not_found"),
        "longest_line",
        F.length("longest_line").alias("longest_length"),
        F.col("top.client").alias("top_client"),
        F.col("top.n").alias("top_client_n"),
    )


def status_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per event-time hour and status token, to spot error bursts and outages."""
    logs = access_log(spark, folder)
    return logs.groupBy(access_log_hour("line").alias("hour"), "status").agg(F.count(F.lit(1)).alias("n"))


def not_found_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Requested paths (token 6) of 404 requests: count, distinct clients and rank.

    Ranked by count descending, ties by path. Paths keep their case, which
    servers tell apart; one holding a space is taken up to the space, as the
    tokenising rule gives.
    """
    fields = access_log_fields("line")
    path = F.get(split_tokens(strip_control("line")), 6).alias("path")
    paths = read_table(spark, folder, "access_lines").filter(fields["status"] == "404").select(path, fields["client"].alias("client"))
    per = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("client").alias("n_clients"))
    return rank_all(per, [F.col("n").desc(), F.col("path")]).select("path", "n", "n_clients", "rank")


def _errors(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    lines = read_table(spark, folder, "app_log_lines")
    return lines.filter(F.col("line").startswith(prefix)).select("file_name", "line_no", tab_message("line").alias("message"))


def error_messages(spark: SparkSession, folder: str, prefix: str = "ERROR") -> DataFrame:
    """Messages of lines that start with ``prefix``."""
    return _errors(spark, folder, prefix)


def error_message_report(
    spark: SparkSession, folder: str, keywords: Sequence[str] = ("mysql", "php"), out_dir: str | None = None
) -> DataFrame:
    """Error messages mentioning each keyword; the messages are kept under ``out_dir`` for reuse."""
    out = out_dir or fresh_dir(spark, "error_messages")
    _errors(spark, folder, "ERROR").write.parquet(out)
    messages = spark.read.parquet(out).filter(F.col("message").isNotNull())
    return matching_line_counts(messages, list(keywords), col="message")


def error_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Error messages that differ only in their numbers, counted together with one example.

    Equal messages are counted first, so only distinct ones are compared for
    the example. Lines without a message form one row of nulls.
    """
    messages = _errors(spark, folder, "ERROR").select(strip_control("message").alias("message"))
    counts = messages.groupBy("message").agg(F.count(F.lit(1)).alias("n"))
    pattern = F.regexp_replace("message", "[0-9]+", "#").alias("pattern")
    return counts.groupBy(pattern).agg(F.sum("n").alias("n"), F.min("message").alias("example"))
