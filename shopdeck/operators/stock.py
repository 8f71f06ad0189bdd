"""How long a seller's Ably stock lasts at the current sales rate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdeck.functions.columns import parse_stock
from shopdeck.operators.unify import marked_returned

WINDOW_DAYS = 30


def stock_cover(products: DataFrame, sales: DataFrame, as_of: str) -> DataFrame:
    """Per seller and product name of the product snapshot: listed products, pieces in
    stock, units sold in the last 30 days (returns left out) and the days the stock lasts.

    Stock text that is no number is ignored; `stock` is null when no listing can be
    read, `cover_days` also when nothing sold. Both sides are summed before the join,
    so it meets one row per name, however many lines a seller has.
    """
    start = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {WINDOW_DAYS} DAYS")
    listed = products.groupBy("user_id", "product_name").agg(
        F.count("*").alias("products"), F.sum(parse_stock("stock")).alias("stock")
    )
    sold = (
        sales.filter((F.col("payment_date") >= start) & ~marked_returned(F.col("order_status")))
        .groupBy("user_id", "product_name")
        .agg(F.count("*").alias("sold"))
    )
    units = F.coalesce("sold", F.lit(0))
    return listed.join(sold, ["user_id", "product_name"], "left").select(
        "user_id",
        "product_name",
        "products",
        "stock",
        units.alias("sold"),
        F.when(units > 0, F.col("stock").cast("double") * WINDOW_DAYS / units).alias("cover_days"),
    )
