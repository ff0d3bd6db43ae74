"""Purchase-history jobs over the ``purchase_lines`` table.

A purchase is a ``user,product,price`` line with exactly three fields and a
price of at most two decimals; other lines (headers, short or long lines,
bad prices) are not purchases. Prices are exact decimals, so sums do not
depend on row order. Each ``*_SQL`` constant states the job's result in
DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import aggregates as A
from quarry.operators.columns import scale
from quarry.operators.ordering import first_n
from quarry.operators.ranking import rank_all, top_k
from quarry.operators.sketches import approx_distinct
from quarry.plans.common import attach, file_order, purchase_rows, purchases, strip_sql
from quarry.sources import fresh_dir, read_table

REVENUE_TYPE = "decimal(38,2)"

_PRICE = "trim(f[3])"
PARSED_PURCHASE_LINES_SQL = f"""
SELECT file_name, line_no, line,
       CASE WHEN len(f) = 3 AND regexp_full_match({_PRICE}, '-?[0-9]+(\\.[0-9]{{1,2}})?')
            THEN TRY_CAST({_PRICE} AS DECIMAL(18,2)) END AS price,
       f
FROM (SELECT file_name, line_no, line, string_split(line, ',') AS f FROM purchase_lines)
"""

PURCHASES_SQL = f"""
SELECT file_name, line_no, f[1] AS "user", f[2] AS product, price
FROM ({PARSED_PURCHASE_LINES_SQL}) WHERE price IS NOT NULL
"""

PURCHASE_COUNT_SQL = f"SELECT count(*) AS n FROM ({PURCHASES_SQL})"

UNIQUE_BUYERS_SQL = f'SELECT DISTINCT "user" FROM ({PURCHASES_SQL})'

UNIQUE_BUYER_COUNT_SQL = f'SELECT count(DISTINCT "user") AS n FROM ({PURCHASES_SQL})'

TOTAL_REVENUE_SQL = f"SELECT CAST(sum(price) AS DECIMAL(38,2)) AS revenue FROM ({PURCHASES_SQL})"

PURCHASES_PER_PRODUCT_SQL = f"SELECT product, count(*) AS n FROM ({PURCHASES_SQL}) GROUP BY product"

TOP_PRODUCT_SQL = f"""
SELECT rank, product, n FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, product) AS INTEGER) AS rank, product, n
  FROM ({PURCHASES_PER_PRODUCT_SQL})
) WHERE rank <= 1
"""

REVENUE_BY_PRODUCT_SQL = f"""
SELECT product, n, revenue,
       CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS rank
FROM (SELECT product, count(*) AS n, CAST(sum(price) AS DECIMAL(38,2)) AS revenue
      FROM ({PURCHASES_SQL}) GROUP BY product)
"""

SPEND_PER_USER_SQL = f"""
SELECT "user", count(*) AS n, count(DISTINCT product) AS n_products, CAST(sum(price) AS DECIMAL(38,2)) AS spend
FROM ({PURCHASES_SQL}) GROUP BY "user"
"""

FIRST_N_PURCHASES_SQL = f"""
SELECT file_name, line_no, "user", product, price FROM ({PURCHASES_SQL})
ORDER BY file_name, line_no LIMIT 5
"""

MIN_MAX_PRICE_PER_PRODUCT_SQL = f"""
SELECT product, min(price) AS min_price, max(price) AS max_price FROM ({PURCHASES_SQL}) GROUP BY product
"""

DISCOUNT_PRICES_SQL = "SELECT item, CAST(price AS DOUBLE) * 0.9 AS discounted FROM price_list"

QUARANTINE_PURCHASE_LINES_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN price IS NOT NULL THEN f[1] END AS "user",
       CASE WHEN price IS NOT NULL THEN f[2] END AS product,
       price,
       CASE WHEN price IS NULL THEN line END AS bad_line
FROM ({PARSED_PURCHASE_LINES_SQL})
"""

PURCHASE_REPORT_SQL = f"""
WITH p AS ({PURCHASES_SQL}),
best AS (SELECT product, count(*) AS n FROM p GROUP BY product ORDER BY n DESC, product LIMIT 1)
SELECT (SELECT count(*) FROM p) AS n_purchases,
       (SELECT count(DISTINCT "user") FROM p) AS n_buyers,
       (SELECT CAST(sum(price) AS DECIMAL(38,2)) FROM p) AS revenue,
       (SELECT product FROM best) AS best_product,
       coalesce((SELECT n FROM best), 0) AS best_product_n
"""


def purchase_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of purchases."""
    return A.row_count(purchases(spark, folder))


def unique_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct user strings among purchases."""
    return A.distinct_values(purchases(spark, folder), "user")


def unique_buyer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct buyers."""
    return A.distinct_count(purchases(spark, folder), "user")


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Exact decimal sum of all prices; null without purchases."""
    return purchases(spark, folder).agg(F.sum("price").cast(REVENUE_TYPE).alias("revenue"))


def purchases_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Number of purchases of each product."""
    return A.count_by_key(purchases(spark, folder), "product")


def top_product(spark: SparkSession, folder: str, k: int = 1) -> DataFrame:
    """The k best sellers by number of purchases, ties by product name."""
    counts = A.count_by_key(purchases(spark, folder), "product")
    return top_k(counts, [F.col("n").desc(), F.col("product")], k).select("rank", "product", "n")


def revenue_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and exact revenue per product, ranked by revenue (ties by product).

    The rank is numbered over the per-product table, one row per product.
    """
    per = purchases(spark, folder).groupBy("product").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").cast(REVENUE_TYPE).alias("revenue")
    )
    return rank_all(per, [F.col("revenue").desc(), F.col("product")]).select("product", "n", "revenue", "rank")


def spend_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per buyer: purchases, distinct products bought and exact spend."""
    return purchases(spark, folder).groupBy("user").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("product").alias("n_products"),
        F.sum("price").cast(REVENUE_TYPE).alias("spend"),
    )


def first_n_purchases(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first n purchases in file order."""
    return first_n(purchases(spark, folder), n, file_order())


def min_max_price_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest price paid for each product."""
    return A.min_max(purchases(spark, folder), "price", by=["product"], names=("min_price", "max_price"))


def discount_prices(spark: SparkSession, folder: str, factor: float = 0.9) -> DataFrame:
    """Catalogue prices times ``factor`` as doubles; a null price stays null."""
    prices = read_table(spark, folder, "price_list")
    return scale(prices, "price", factor, name="discounted").select("item", "discounted")


def _quarantine_view(spark: SparkSession, folder: str) -> DataFrame:
    rows = purchase_rows(spark, folder)
    return rows.select(
        "file_name",
        "line_no",
        "user",
        "product",
        "price",
        F.when(~F.col("is_purchase"), F.col("line")).alias("bad_line"),
    )


def quarantine_purchase_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every line as a typed purchase or as a quarantined raw line.

    Writes ``purchases`` and ``quarantine`` tables under ``out_dir`` from one
    scan (split by a partition column) and returns both read back.
    """
    out = out_dir or fresh_dir(spark, "purchase_quarantine")
    view = _quarantine_view(spark, folder).withColumn(
        "part", F.when(F.col("bad_line").isNull(), F.lit("purchases")).otherwise(F.lit("quarantine"))
    )
    view.write.partitionBy("part").parquet(out)
    return spark.read.schema(view.schema).parquet(out).select("file_name", "line_no", "user", "product", "price", "bad_line")


def parse_purchase_records_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchases, or an error naming the first line in file order that is not one."""
    rows = purchase_rows(spark, folder)
    bad = rows.filter(~F.col("is_purchase")).agg(F.min(F.struct(*file_order())).alias("first")).first()
    if bad is not None and bad["first"] is not None:
        first = bad["first"]
        raise ValueError(f"not a purchase: {first['file_name']} line {first['line_no']}")
    return rows.select("user", "product", "price")


def purchase_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Purchase count, unique buyers, revenue and best seller, in one row.

    Lines are parsed once into ``purchases`` and ``quarantine`` tables under
    ``out_dir``, the unique buyers are written to ``buyers``, and all metrics
    are read from the written purchases.
    """
    out = out_dir or fresh_dir(spark, "purchase_report")
    lines = quarantine_purchase_lines(spark, folder, out_dir=f"{out}/lines")
    parsed = lines.filter(F.col("bad_line").isNull()).select("file_name", "line_no", "user", "product", "price")
    A.distinct_values(parsed, "user").write.parquet(f"{out}/buyers")
    totals = parsed.agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("user").alias("n_buyers"),
        F.sum("price").cast(REVENUE_TYPE).alias("revenue"),
    )
    best = top_k(A.count_by_key(parsed, "product"), [F.col("n").desc(), F.col("product")], 1).select(
        F.col("product").alias("best_product"), F.col("n").alias("best_product_n")
    )
    joined = attach(totals, best, how="left")
    return joined.select(
        "n_purchases", "n_buyers", "revenue", "best_product", F.coalesce("best_product_n", F.lit(0)).alias("best_product_n")
    )


def approx_unique_buyer_count(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct buyers (about 1% standard error)."""
    est = approx_distinct(purchases(spark, folder), "user", rsd=0.01)
    return est.select(F.col("n_estimate").cast("bigint"))



DEDUP_REPEATED_LINES_SQL = "SELECT DISTINCT file_name, line_no, line FROM purchase_lines"


def dedup_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (file_name, line_no): repeated deliveries of a line dropped.

    Copies are equal in every column, so distinct rows are enough; they are
    found by a hash table, before and after the shuffle, without sorting.
    """
    return read_table(spark, folder, "purchase_lines").select("file_name", "line_no", "line").distinct()
