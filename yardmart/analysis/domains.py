"""Period marts for non-football domains: application logs and shipments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, to_date, trunc, year

from yardmart.functions.aggregates import sum_if
from yardmart.functions.numbers import safe_divide, whole_amount
from yardmart.operators.periods import build_period_mart
from yardmart.operators.repeats import distinct_rows


def event_log_mart(events: DataFrame) -> DataFrame:
    """Compute the daily total and top user for each event type.

    The rolling standard deviation and period-over-period change reset each month.
    """
    facts = (
        distinct_rows(events.filter("ts IS NOT NULL AND event_type IS NOT NULL"))
        .withColumns({"day": to_date("ts"), "amount": whole_amount(col("value"))})
        .withColumn("month", trunc("day", "month"))
    )
    return build_period_mart(
        facts, ["event_type", "month"], "day", "user_id", "amount"
    ).selectExpr(
        "event_type",
        "day",
        "total",
        "top_contributor AS top_user_id",
        "top_total AS top_user_total",
        "top_share AS top_user_share",
        "high_dependency_flag",
        "rolling_std",
        "change",
    )


def shipment_mart(line_items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute monthly quantity per supplier nation, with the returned share and top supplier.

    Line items are pre-aggregated by supplier and month before the join to suppliers, so the join
    is small and a dominant supplier cannot skew it.
    """
    quantity = whole_amount(col("l_quantity"))
    supplier_months = (
        distinct_rows(line_items.filter("l_shipdate IS NOT NULL"))
        .groupBy(
            col("l_suppkey").alias("supplier"),
            year("l_shipdate").alias("ship_year"),
            month("l_shipdate").alias("ship_month"),
        )
        .agg(
            F.sum(quantity).alias("shipped"),
            sum_if(col("l_returnflag") == "R", quantity).alias("returned"),
        )
    )
    nations = suppliers.selectExpr(
        "s_suppkey AS supplier", "s_nationkey AS nation_key"
    ).dropna()
    mart = build_period_mart(
        supplier_months.join(nations, "supplier"),
        series=["nation_key", "ship_year"],
        period="ship_month",
        contributor="supplier",
        amount="shipped",
        parts=["returned"],
    )
    return mart.select(
        "nation_key",
        "ship_year",
        "ship_month",
        "total",
        safe_divide("returned", "total").alias("returned_share"),
        col("top_contributor").alias("top_supplier_key"),
        col("top_share").alias("top_supplier_share"),
        "rolling_std",
    )
