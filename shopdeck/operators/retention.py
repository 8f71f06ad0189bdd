"""How many of each seller's customers come back, by the month of their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_retention(orders: DataFrame) -> DataFrame:
    """Per seller, cohort (the month of a customer's first order) and months after it: the
    cohort's customers with an order line then, all its customers, and the revenue.

    A customer is a name within one seller, over all platforms. Lines without a name or a
    time are left out. Lines are summed per customer and month before any join, so
    neither a large seller nor a busy customer brings many rows to one task.
    """
    monthly = (orders.filter(F.col("customer_name").isNotNull() & F.col("order_ts").isNotNull())
               .groupBy("user_id", "customer_name", F.trunc("order_ts", "month").alias("month")).agg(F.sum("sale_amount").alias("revenue")))
    first = monthly.groupBy("user_id", "customer_name").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("user_id", "cohort").agg(F.count("*").alias("cohort_size"))
    active = monthly.join(first, ["user_id", "customer_name"]).groupBy(
        "user_id", "cohort", F.months_between("month", "cohort").cast("bigint").alias("months_after")).agg(
        F.count("*").alias("customers"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    return active.join(sizes, ["user_id", "cohort"]).select(
        "user_id", F.date_format("cohort", "yyyy-MM").alias("cohort"), "months_after", "customers", "cohort_size", "revenue")


# Reference SQL (DuckDB) for customer_retention.
CUSTOMER_RETENTION_SQL = """
WITH lines AS (
  SELECT user_id, customer_name, date_trunc('month', order_ts) AS month, sale_amount,
         min(date_trunc('month', order_ts)) OVER (PARTITION BY user_id, customer_name) AS cohort
  FROM union_orders WHERE customer_name IS NOT NULL AND order_ts IS NOT NULL
)
SELECT user_id, strftime(cohort, '%Y-%m') AS cohort, date_diff('month', cohort, month) AS months_after,
       count(DISTINCT customer_name) AS customers,
       (SELECT count(DISTINCT customer_name) FROM lines c WHERE c.user_id = l.user_id AND c.cohort = l.cohort) AS cohort_size,
       CAST(coalesce(sum(sale_amount), 0) AS BIGINT) AS revenue
FROM lines l GROUP BY l.user_id, l.cohort, l.month
"""
