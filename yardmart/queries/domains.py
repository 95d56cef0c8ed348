"""Period mart queries for application event logs and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardmart.analysis import domains
from yardmart.sources.feeds import read_table


def event_log_period_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily totals per event type, with top user, dependency flag, volatility and change."""
    return domains.event_log_mart(read_table(spark, sf_dir, "events"))


EVENT_MART_SQL = """
WITH users AS (
    SELECT event_type, ts::DATE AS day, user_id,
        sum(if(abs(value) < 1e12, trunc(value), 0)::BIGINT)::BIGINT AS amount
    FROM (SELECT DISTINCT * FROM events)
    WHERE ts IS NOT NULL AND event_type IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT event_type, day, sum(amount)::BIGINT AS total,
        first(user_id ORDER BY amount DESC, user_id) FILTER (user_id IS NOT NULL) AS top_user_id,
        max(amount) FILTER (user_id IS NOT NULL) AS top_user_total
    FROM users
    GROUP BY event_type, day
)
SELECT *,
    top_user_total / nullif(total, 0) + 0.0 AS top_user_share,
    coalesce(top_user_share >= 0.45, false) AS high_dependency_flag,
    stddev_samp(total) OVER (same_month ROWS 2 PRECEDING) AS rolling_std,
    total - lag(total) OVER same_month AS change
FROM days
WINDOW same_month AS (PARTITION BY event_type, date_trunc('month', day) ORDER BY day)
"""


def shipment_period_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum monthly quantity per supplier nation, with returned share, top supplier and volatility."""
    line_items = read_table(spark, sf_dir, "lineitem")
    return domains.shipment_mart(line_items, read_table(spark, sf_dir, "supplier"))


SHIPMENT_MART_SQL = """
WITH items AS (
    SELECT *, if(abs(l_quantity) < 1e12, trunc(l_quantity), 0)::BIGINT AS amount
    FROM (SELECT DISTINCT * FROM lineitem)
    WHERE l_shipdate IS NOT NULL
), suppliers AS (
    SELECT s_nationkey AS nation_key, year(l_shipdate)::INT AS ship_year,
        month(l_shipdate)::INT AS ship_month, s_suppkey,
        sum(amount) AS shipped, sum(if(l_returnflag = 'R', amount, 0)) AS returned
    FROM items JOIN supplier ON s_suppkey = l_suppkey
    WHERE s_nationkey IS NOT NULL
    GROUP BY ALL
)
SELECT nation_key, ship_year, ship_month, sum(shipped)::BIGINT AS total,
    sum(returned) / nullif(total, 0) + 0.0 AS returned_share,
    first(s_suppkey ORDER BY shipped DESC, s_suppkey) AS top_supplier_key,
    max(shipped) / nullif(total, 0) + 0.0 AS top_supplier_share,
    stddev_samp(total) OVER (
        PARTITION BY nation_key, ship_year ORDER BY ship_month ROWS 2 PRECEDING
    ) AS rolling_std
FROM suppliers
GROUP BY nation_key, ship_year, ship_month
"""
