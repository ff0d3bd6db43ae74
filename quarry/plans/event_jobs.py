"""Jobs over user events: what led to a purchase, and how many views end in one.

Rows that are equal in all columns are one event. Each ``*_SQL`` constant states
the job's result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.times import DAY, wall_micros
from quarry.operators.asof import latest_before
from quarry.sources import read_table

PURCHASE_LAST_CLICK_SQL = """
WITH e AS (SELECT DISTINCT * FROM events)
SELECT p.event_id, p.user_id, p.ts, p.value, c.click.event_id AS click_id, c.click.ts AS click_ts
FROM (SELECT *, row_number() OVER () AS place FROM e WHERE event_type = 'purchase') p
LEFT JOIN (SELECT p.place, max({'ts': c.ts, 'event_id': c.event_id}) AS click
           FROM (SELECT *, row_number() OVER () AS place FROM e WHERE event_type = 'purchase') p
           JOIN e c ON c.event_type = 'click' AND c.user_id = p.user_id AND c.ts < p.ts GROUP BY p.place) c ON c.place = p.place
"""

DAILY_CONVERSION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT CAST(v.ts AS DATE) AS day, count(*) AS n_views, count(*) FILTER (WHERE clicked) AS n_clicked, count(*) FILTER (WHERE purchased) AS n_purchased
FROM (SELECT v.ts,
             EXISTS (SELECT 1 FROM e c WHERE c.event_type = 'click' AND c.user_id = v.user_id
                     AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR) AS clicked,
             EXISTS (SELECT 1 FROM e c JOIN e p ON p.user_id = c.user_id AND p.ts > c.ts
                     WHERE c.event_type = 'click' AND p.event_type = 'purchase' AND c.user_id = v.user_id
                     AND c.ts > v.ts AND p.ts <= v.ts + INTERVAL 24 HOUR) AS purchased
      FROM e v WHERE v.event_type = 'view') v
GROUP BY 1
"""


def _events(spark: SparkSession, folder: str) -> DataFrame:
    """All events once, with ``at``, their time in microseconds."""
    return read_table(spark, folder, "events").distinct().withColumn("at", wall_micros(F.col("ts")))


def purchase_last_click(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with its user's latest click before it, to credit the sale to what brought it about.

    Of several clicks at that time the one with the greatest id counts.
    """
    events = _events(spark, folder)
    purchases = events.filter("event_type = 'purchase'").select("event_id", "user_id", "ts", "value", "at")
    clicks = events.filter("event_type = 'click'").select("event_id", "user_id", "ts", "at")
    found = latest_before(purchases, clicks, "user_id", "at", "event_id", "click")
    return found.select("event_id", "user_id", "ts", "value", F.col("click.event_id").alias("click_id"), F.col("click.ts").alias("click_ts"))


def daily_conversion_funnel(spark: SparkSession, folder: str, limit_hours: int = 24) -> DataFrame:
    """Views of each day, how many led to a click, and how many of these to a purchase, within ``limit_hours`` of the view.

    A view's first click is also the one that leaves most time for a purchase, so
    each view needs only the next click, and each click only the next purchase.
    """
    events = _events(spark, folder).filter("at is not null and user_id is not null").withColumn("before", -F.col("at"))
    views, clicks, purchases = (events.filter(F.col("event_type") == kind).select("user_id", "ts", "at", "before") for kind in ("view", "click", "purchase"))
    bought = latest_before(clicks, purchases, "user_id", "before", "at", "purchase").withColumn("purchased_at", F.col("purchase.at"))
    followed = latest_before(views, bought.drop("purchase"), "user_id", "before", "at", "click")
    end = F.col("at") + limit_hours * (DAY // 24)
    clicked = F.col("click.at") <= end
    return followed.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_views"), F.count_if(clicked).alias("n_clicked"), F.count_if(clicked & (F.col("click.purchased_at") <= end)).alias("n_purchased")
    )
