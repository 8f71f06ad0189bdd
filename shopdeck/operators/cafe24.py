"""Cafe24 records -> typed seller tables.

Input is the output of `sources.json_api.parse_responses`; every function
here is a narrow projection over exploded records except the product-category
lookup (one aggregation on the detail documents) and the ancestor-path
rebuild (a bounded series of joins, one per level of the category tree).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdeck.functions import (
    empty_to_null,
    iso_date_prefix,
    route_options,
    strip_label_prefix,
    truncate_amount,
    zero_to_null,
)
from shopdeck.plans.storage import checkpoint_every
from shopdeck.sources.json_api import resource_records, vget

KEYS = ("account_id", "run_date", "page_no", "pos")


def _text(field: str):
    return vget("rec", f"$.{field}", "string").alias(field)


def cafe24_categories(parsed: DataFrame) -> DataFrame:
    """Category records flattened to sixteen typed columns with their
    delivered path: levels '1'..'4' become large, mid, small and sub."""
    recs = resource_records(parsed, "categories")

    def name(level: int):
        return vget("rec", f"$.full_category_name['{level}']", "string")

    def number(level: int):
        return vget("rec", f"$.full_category_no['{level}']", "bigint")

    return recs.select(
        *KEYS,
        vget("rec", "$.category_no", "bigint").alias("category_no"),
        vget("rec", "$.category_depth", "int").alias("category_depth"),
        vget("rec", "$.parent_category_no", "bigint").alias("parent_category_no"),
        strip_label_prefix(vget("rec", "$.category_name", "string")).alias("category_name"),
        _text("display_type"),
        name(1).alias("large_category"),
        name(2).alias("mid_category"),
        strip_label_prefix(name(3)).alias("small_category"),
        strip_label_prefix(name(4)).alias("sub_category"),
        number(1).alias("large_category_no"),
        zero_to_null(number(2)).alias("mid_category_no"),
        zero_to_null(number(3)).alias("small_category_no"),
        zero_to_null(number(4)).alias("sub_category_no"),
        vget("rec", "$.root_category_no", "bigint").alias("root_category_no"),
        _text("use_main"),
        vget("rec", "$.display_order", "int").alias("display_order"),
    )


def product_category_lookup(parsed: DataFrame) -> DataFrame:
    """One row per ok product detail document: its product and the first
    listed category (null when the category array is empty or missing)."""
    recs = resource_records(parsed, "product")
    return recs.select(
        "account_id",
        "run_date",
        "page_no",
        vget("rec", "$.product_no", "bigint").alias("product_no"),
        vget("rec", "$.category[0].category_no", "bigint").alias("category_no"),
    )


def cafe24_products(parsed: DataFrame) -> DataFrame:
    """Product records flattened to thirteen typed columns, with the first
    category of the product's detail document from the same account and run."""
    recs = resource_records(parsed, "products")
    products = recs.select(
        *KEYS,
        vget("rec", "$.product_no", "bigint").alias("product_no"),
        _text("product_code"),
        _text("product_name"),
        truncate_amount(vget("rec", "$.price_excluding_tax", "string")).alias("price_excluding_tax"),
        truncate_amount(vget("rec", "$.price", "string")).alias("price"),
        truncate_amount(vget("rec", "$.retail_price", "string")).alias("retail_price"),
        truncate_amount(vget("rec", "$.supply_price", "string")).alias("supply_price"),
        _text("display"),
        _text("selling"),
        _text("product_condition"),
        iso_date_prefix(vget("rec", "$.created_date", "string")).alias("created_date"),
        _text("sold_out"),
    )
    # A product fetched twice in one run keeps the detail document fetched first.
    lookup = (
        product_category_lookup(parsed)
        .filter(F.col("product_no").isNotNull())
        .groupBy("account_id", "run_date", "product_no")
        .agg(F.min_by("category_no", "page_no").alias("category_no"))
    )
    joined = products.join(lookup, ["account_id", "run_date", "product_no"], "left")
    return joined.select(
        *KEYS,
        "product_no",
        "product_code",
        "category_no",
        "product_name",
        "price_excluding_tax",
        "price",
        "retail_price",
        "supply_price",
        "display",
        "selling",
        "product_condition",
        "created_date",
        "sold_out",
    )


_OPTIONS = "array<struct<option_name string, option_value struct<option_text string>>>"


def cafe24_orders(parsed: DataFrame) -> DataFrame:
    """Order records flattened to one row per order; product, quantity and
    options come from the first item only (an order on two pages gives two rows)."""
    recs = resource_records(parsed, "orders")
    size, color = route_options(vget("rec", "$.items[0].options", _OPTIONS))
    return recs.select(
        *KEYS,
        _text("order_id"),
        vget("rec", "$.items[0].product_no", "bigint").alias("product_no"),
        vget("rec", "$.items[0].product_code", "string").alias("product_code"),
        truncate_amount(vget("rec", "$.actual_order_amount.coupon_discount_price", "string")).alias(
            "benefit_price"
        ),
        empty_to_null(vget("rec", "$.member_id", "string")).alias("member_id"),
        empty_to_null(vget("rec", "$.member_email", "string")).alias("member_email"),
        _text("billing_name"),
        vget("rec", "$.payment_method_name[0]", "string").alias("payment_method_name"),
        _text("paid"),
        _text("canceled"),
        iso_date_prefix(vget("rec", "$.order_date", "string")).alias("order_date"),
        _text("first_order"),
        _text("order_from_mobile"),
        truncate_amount(vget("rec", "$.initial_order_amount.order_price_amount", "string")).alias(
            "initial_order_amount"
        ),
        truncate_amount(vget("rec", "$.actual_order_amount.order_price_amount", "string")).alias(
            "actual_order_amount"
        ),
        truncate_amount(vget("rec", "$.payment_amount", "string")).alias("payment_amount"),
        _text("order_place_name"),
        vget("rec", "$.items[0].quantity", "bigint").alias("quantity"),
        size.alias("option_size"),
        color.alias("option_color"),
    )


def cafe24_coupons(parsed: DataFrame) -> DataFrame:
    """Coupon records flattened to ten typed columns; a benefit price that
    truncates to 0 (or is missing) is null."""
    recs = resource_records(parsed, "coupons")
    return recs.select(
        *KEYS,
        _text("coupon_no"),
        zero_to_null(truncate_amount(vget("rec", "$.benefit_price", "string"))).alias("benefit_price"),
        _text("coupon_type"),
        _text("coupon_name"),
        iso_date_prefix(vget("rec", "$.created_date", "string")).alias("created_date"),
        _text("deleted"),
        _text("benefit_text"),
        _text("benefit_percentage"),
        _text("issue_member_join"),
        vget("rec", "$.issued_count", "bigint").alias("issued_count"),
    )


def orders_by_date_slice(orders: DataFrame, as_of: str, history_start: str) -> DataFrame:
    """Label each order with the slice of order history the collector requests:
    1 for the last 90 days up to as_of, 2 and 3 for the two 90-day blocks
    before, 4 from history_start to 270 days back; null outside all of them."""
    as_of_d = F.lit(as_of).cast("date")
    start_d = F.lit(history_start).cast("date")
    age = F.datediff(as_of_d, F.col("order_date"))
    in_range = F.coalesce((F.col("order_date") >= start_d) & (age >= 0), F.lit(False))
    slice_no = (
        F.when(~in_range, F.lit(None))
        .when(age <= 89, F.lit(1))
        .when(age <= 179, F.lit(2))
        .when(age <= 269, F.lit(3))
        .otherwise(F.lit(4))
    )
    return orders.select(*KEYS, "order_id", "order_date", slice_no.cast("int").alias("slice"))


def category_paths_from_parents(categories: DataFrame) -> DataFrame:
    """Rebuild each category's ancestor path from its parent links.

    Per (account_id, run_date) a repeated category_no is taken once (smallest
    page_no, pos). The parent is the category whose number equals
    parent_category_no; parent 1, or a number not present, ends the chain,
    and a chain stops before revisiting a category. Walks one level per join,
    so the work is the total path length, and no shop is gathered into one task.
    Returns path (top ancestor first), depth and whether the path equals the
    delivered level numbers.
    """
    scope = ["account_id", "run_date"]
    first = F.min(F.struct("page_no", "pos", "parent_category_no", "large_category_no",
                            "mid_category_no", "small_category_no", "sub_category_no"))
    cats = checkpoint_every(
        categories.filter(F.col("category_no").isNotNull())
        .groupBy(*scope, "category_no")
        .agg(first.alias("f"))
        .select(*scope, "category_no", "f.*")
    )
    nodes = cats.select(*scope, "category_no")
    edges = (
        cats.filter(F.col("parent_category_no").isNotNull() & (F.col("parent_category_no") != 1))
        .select(*scope, "category_no", "parent_category_no")
        .join(
            nodes.withColumnRenamed("category_no", "parent_category_no"),
            [*scope, "parent_category_no"],
            "left_semi",
        )
        .select(*scope, F.col("category_no").alias("cur"), F.col("parent_category_no").alias("next"))
    )
    edges = checkpoint_every(edges)
    start = cats.join(
        edges.withColumnRenamed("cur", "category_no"), [*scope, "category_no"], "left"
    ).select(*scope, "category_no", F.array("category_no").alias("path"), F.col("next").alias("cur"))

    done_parts = []
    active = start
    step = 0
    while True:
        stop = F.col("cur").isNull() | F.array_contains("path", F.col("cur"))
        done_parts.append(active.filter(stop).select(*scope, "category_no", "path"))
        active = active.filter(~stop).select(
            *scope, "category_no", F.concat(F.array("cur"), F.col("path")).alias("path"), "cur"
        )
        active = active.join(edges, [*scope, "cur"], "left").select(
            *scope, "category_no", "path", F.col("next").alias("cur")
        )
        step += 1
        # Each level's frontier is stored, so the finished parts and the next
        # join read it instead of recomputing the walk from the start.
        active = checkpoint_every(active)
        if active.isEmpty():
            break
    paths = done_parts[0]
    for part in done_parts[1:]:
        paths = paths.unionByName(part)
    delivered = F.filter(
        F.array("large_category_no", "mid_category_no", "small_category_no", "sub_category_no"),
        lambda x: x.isNotNull(),
    )
    return paths.join(cats, [*scope, "category_no"]).select(
        *scope,
        "category_no",
        F.size("path").cast("int").alias("depth"),
        "path",
        (F.col("path") == delivered).alias("matches"),
    )
