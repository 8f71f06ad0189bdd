"""Order revenue of each Cafe24 shop, rolled up its category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHOP = ("user_id", "mall_id")
NO_SHOP = "\x00"
FIRST = ("account_id", "page_no", "pos")
PATH = ("large_category_no", "mid_category_no", "small_category_no", "sub_category_no")


def category_revenue(categories: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and revenue of every category of a shop, those of the categories below
    it included; one more row per shop, without a category, holds the orders whose
    product or category is unknown.

    Orders are summed per product before any join, so a shop with very many orders
    brings no more rows to the joins than it has products.
    """
    # accounts without a shop id match themselves: a join never matches null, so a name that no shop has stands for it
    categories, products, orders = (df.fillna(NO_SHOP, "mall_id") for df in (categories, products, orders))
    tree = (
        categories.filter(F.col("category_no").isNotNull())
        .groupBy(*SHOP, "category_no")
        .agg(F.min(F.struct(*FIRST, "category_name", *PATH)).alias("c"))
    )
    listed = products.groupBy(*SHOP, "product_no").agg(F.min(F.struct(*FIRST, "category_no")).alias("p")).select(
        *SHOP, "product_no", "p.category_no"
    )
    sums = (F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    by_product = orders.groupBy(*SHOP, "product_no").agg(
        F.count("*").alias("orders"), F.sum("payment_amount").alias("revenue")
    )
    placed = (
        by_product.join(listed, [*SHOP, "product_no"], "left").groupBy(*SHOP, "category_no").agg(*sums)
        .join(tree, [*SHOP, "category_no"], "left")
    )
    path = F.array_distinct(F.array_compact(F.array("category_no", *[f"c.{name}" for name in PATH])))
    rolled = (
        placed.filter(F.col("c").isNotNull())
        .select(*SHOP, F.explode(path).alias("category_no"), "orders", "revenue")
        .groupBy(*SHOP, "category_no").agg(*sums)
    )
    known = tree.join(rolled, [*SHOP, "category_no"], "left").select(
        *SHOP, "category_no", "c.category_name", "orders", "revenue"
    )
    unknown = placed.filter(F.col("c").isNull()).groupBy(*SHOP).agg(*sums).select(
        *SHOP, F.lit(None).cast("bigint").alias("category_no"), F.lit(None).cast("string").alias("category_name"),
        "orders", "revenue",
    )
    return known.unionByName(unknown).select(
        "user_id", F.nullif("mall_id", F.lit(NO_SHOP)).alias("mall_id"), "category_no", "category_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("orders", "revenue")]
    )
