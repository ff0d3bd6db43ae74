"""Loaders shared by the jobs: parsed views of the raw line tables.

Each loader is a lazy plan over one parquet table; nothing is read until a
job runs an action, and Catalyst prunes the columns a job does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import (
    access_log_fields,
    name_fields,
    parse_int32,
    purchase_fields,
    student_fields,
)
from quarry.operators.numbering import index_rows
from quarry.operators.text import load_stopwords
from quarry.sources import read_table

# A numbering bucket holds 2**LINE_BITS consecutive line numbers of one file
# and is numbered by a single task.
LINE_BITS = 16

# DuckDB spellings of the shared expressions, used by the expected-result SQL.
TOKENS_SQL = (
    "(CASE WHEN {c} = '' THEN [''] WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({c}, ' '), ' ') END)"
)
STRIP_SQL = "regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def tokens_sql(c: str) -> str:
    """DuckDB expression for the tokens of column ``c``."""
    return TOKENS_SQL.format(c=c)


def strip_sql(c: str) -> str:
    """DuckDB expression stripping characters up to U+0020 from both ends of ``c``."""
    return STRIP_SQL.format(c=c)


def file_order_index(df: DataFrame, name: str = "line_index") -> DataFrame:
    """Add the zero-based, gap-free position of each row in (file_name, line_no) order."""
    return index_rows(
        df,
        [F.col("file_name"), F.col("line_no")],
        {"_file": F.col("file_name"), "_block": F.shiftright(F.col("line_no"), LINE_BITS)},
        name=name,
    )


def file_order() -> list[Column]:
    return [F.col("file_name"), F.col("line_no")]


def stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stop words of the ``common_words`` table."""
    return load_stopwords(read_table(spark, folder, "common_words"))


def purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every purchase line with ``user``, ``product``, ``price`` and ``is_purchase``."""
    lines = read_table(spark, folder, "purchase_lines")
    f = purchase_fields("line")
    return lines.select("file_name", "line_no", "line", *[v.alias(k) for k, v in f.items()])


def purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Valid purchases: ``file_name, line_no, user, product, price``."""
    return purchase_rows(spark, folder).filter("is_purchase").select("file_name", "line_no", "user", "product", "price")


def access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Access-log rows: ``file_name, line_no`` and the normalised ``line``, ``client``, ``status``."""
    lines = read_table(spark, folder, "access_lines")
    f = access_log_fields("line")
    return lines.select("file_name", "line_no", f["line"].alias("line"), f["client"].alias("client"), f["status"].alias("status"))


def number_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every number line with ``value``, null when the line is not a 32-bit integer."""
    lines = read_table(spark, folder, "number_lines")
    return lines.select("file_name", "line_no", "line", parse_int32("line").alias("value"))


def valid_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines holding a valid integer: ``file_name, line_no, value``."""
    return number_rows(spark, folder).filter(F.col("value").isNotNull()).select("file_name", "line_no", "value")


def name_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Name rows: ``file_name, line_no, last_name, first_name`` (header and short lines dropped)."""
    lines = read_table(spark, folder, "name_lines")
    f = name_fields("line")
    return lines.select("file_name", "line_no", *[v.alias(k) for k, v in f.items()]).filter("is_name").drop("is_name")


def student_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every student line with trimmed ``name``, ``score`` and ``is_valid``."""
    lines = read_table(spark, folder, "student_lines")
    f = student_fields("line")
    return lines.select("file_name", "line_no", "line", *[v.alias(k) for k, v in f.items()])


def students(spark: SparkSession, folder: str) -> DataFrame:
    """Valid student records: ``file_name, line_no, name, score``."""
    return student_rows(spark, folder).filter("is_valid").select("file_name", "line_no", "name", "score")


def attach(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Put the columns of two one-row results side by side (a one-row broadcast join)."""
    one = F.lit(1).alias("_one")
    return left.select("*", one).join(F.broadcast(right.select("*", one)), "_one", how).drop("_one")
