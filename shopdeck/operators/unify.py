"""Conform each platform's order snapshot to the unified order-line table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdeck import schemas
from shopdeck.functions.columns import parse_timestamp, parse_won


def marked_returned(status: Column) -> Column:
    """True when a status says cancelled (취소) or returned (반품); null says neither."""
    return F.coalesce(
        F.exists(F.array(*[F.lit(m) for m in schemas.ABLY_RETURN_MARKERS]), lambda m: F.contains(status, m)),
        F.lit(False),
    )


def ably_order_lines(sales: DataFrame) -> DataFrame:
    """Ably sales snapshot rows as order lines: one unit per line, the
    amount as the line's revenue, returned when the status says cancelled
    (취소) or returned (반품)."""
    status = F.col("order_status")
    return sales.select(
        "user_id",
        F.lit(schemas.ABLY).alias("platform"),
        F.col("order_number").alias("order_no"),
        status.alias("status"),
        F.col("payment_date").alias("order_ts"),
        F.col("order_name").alias("customer_name"),
        "product_name",
        F.lit(1).cast("bigint").alias("quantity"),
        F.col("total").alias("sale_amount"),
        F.lit(None).cast("bigint").alias("profit"),
        marked_returned(status).alias("is_returned"),
    )


def smartstore_order_lines(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    """SmartStore order export rows as order lines of the seller with that exact
    username, plus `errors`: why a row can't be loaded (empty when it can).
    Missing times and amounts are loaded as null, unreadable ones are errors."""
    owners = sellers.select("user_id", F.col("username").alias("user_name"))
    order_ts, amount = parse_timestamp("order_time"), parse_won("amount")
    errors = F.array_compact(F.array(
        F.when(F.col("user_id").isNull(), F.lit("unknown seller")),
        F.when(F.col("order_time").isNotNull() & order_ts.isNull(), F.lit("unreadable order_time")),
        F.when(F.col("amount").isNotNull() & amount.isNull(), F.lit("unreadable amount")),
    ))
    return orders.join(owners, "user_name", "left").select(
        "user_id",
        F.lit(schemas.SMARTSTORE).alias("platform"),
        F.col("order_number").alias("order_no"),
        "status",
        order_ts.alias("order_ts"),
        F.col("buyer_name").alias("customer_name"),
        "product_name",
        "quantity",
        amount.alias("sale_amount"),
        F.lit(None).cast("bigint").alias("profit"),
        marked_returned(F.col("status")).alias("is_returned"),
        "user_name",
        "order_time",
        "amount",
        errors.alias("errors"),
    )


def cafe24_status() -> Column:
    """What the two flags of a Cafe24 order say of it."""
    return F.when(F.col("canceled") == "T", "canceled").when(F.col("paid") == "T", "paid").otherwise("unpaid")


def cafe24_order_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Cafe24 order snapshot rows as order lines, named from the seller's
    product snapshot (same mall and product number). A product listed more
    than once keeps its first row, so the lookup never multiplies orders."""
    lookup = (
        products.filter(F.col("product_no").isNotNull())
        .groupBy("user_id", "mall_id", "product_no")
        .agg(F.min(F.struct("account_id", "run_date", "page_no", "pos", "product_name", "supply_price")).alias("p"))
        .select("user_id", "mall_id", "product_no", "p.product_name", "p.supply_price")
    )
    joined = orders.join(lookup, ["user_id", "mall_id", "product_no"], "left")
    return joined.select(
        "user_id",
        F.lit(schemas.CAFE24).alias("platform"),
        F.col("order_id").alias("order_no"),
        cafe24_status().alias("status"),
        F.col("order_date").cast("timestamp_ntz").alias("order_ts"),
        F.col("billing_name").alias("customer_name"),
        "product_name",
        "quantity",
        F.col("payment_amount").alias("sale_amount"),
        (F.col("payment_amount") - F.col("supply_price") * F.col("quantity")).alias("profit"),
        F.coalesce(F.col("canceled") == "T", F.lit(False)).alias("is_returned"),
    )


def unified_orders(ably_sales: DataFrame, cafe24_orders: DataFrame, cafe24_products: DataFrame,
                   smartstore_orders: DataFrame | None = None) -> DataFrame:
    """All platforms' order lines in the shape the dashboard reads. An
    optional SmartStore order-line input already in that shape is stacked
    as is; SmartStore daily totals are never order lines."""
    lines = ably_order_lines(ably_sales).unionByName(cafe24_order_lines(cafe24_orders, cafe24_products))
    if smartstore_orders is not None:
        lines = lines.unionByName(smartstore_orders.select(*lines.columns))
    return lines
