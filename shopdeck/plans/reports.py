"""Report jobs over the stored order table: each reads the tables under a
data folder and returns the report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopdeck.operators import analytics
from shopdeck.operators.retention import customer_retention
from shopdeck.sources.tables import read_table, scan_union_orders

AS_OF = analytics.DEFAULT_AS_OF


def typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order table as the dashboard reads it."""
    return scan_union_orders(read_table(spark, data_dir, "union_orders"))


def scan_union_orders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_orders(spark, data_dir)


def trailing_window_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.trailing_window(typed_orders(spark, data_dir), as_of)


def monthly_revenue_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.monthly_revenue(typed_orders(spark, data_dir), as_of)


def monthly_revenue_by_platform_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.monthly_revenue_by_platform(typed_orders(spark, data_dir), as_of)


def monthly_revenue_filled_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.monthly_revenue_filled(typed_orders(spark, data_dir), as_of)


def revenue_totals_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.revenue_totals(typed_orders(spark, data_dir), as_of)


def order_counts_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.order_counts(typed_orders(spark, data_dir), as_of)


def return_counts_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.return_counts(typed_orders(spark, data_dir), as_of)


def platform_mix_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.platform_mix(typed_orders(spark, data_dir), as_of)


def product_mix_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.product_mix(typed_orders(spark, data_dir), as_of)


def order_detail_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.order_detail(typed_orders(spark, data_dir), as_of)


def filter_orders_report(spark: SparkSession, data_dir: str, user_id: int = 1000000,
                         platform: str = "ABLY", returned: bool = True) -> DataFrame:
    return analytics.filter_orders(read_table(spark, data_dir, "union_orders"), user_id, platform, returned)


def seller_kpis_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.seller_kpis(typed_orders(spark, data_dir), as_of)


def seller_monthly_revenue_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.seller_monthly_revenue(typed_orders(spark, data_dir), as_of)


def future_dated_orders_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.future_dated_orders(typed_orders(spark, data_dir), as_of)


def duplicate_order_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_order_lines(read_table(spark, data_dir, "union_orders"))


def approx_distinct_customers_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.approx_distinct_customers(typed_orders(spark, data_dir), as_of)


def order_amount_quantiles_report(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return analytics.order_amount_quantiles(typed_orders(spark, data_dir), as_of)


def customer_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_retention(typed_orders(spark, data_dir))
