"""Stock cover, category revenue, the order table of all platforms, refreshes on
request and removals, against small built rows and counts made in Python."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shopdeck.operators.category_revenue import category_revenue
from shopdeck.operators.stock import stock_cover
from shopdeck.operators.unify import smartstore_order_lines
from shopdeck.plans import dashboard, extracts, refresh, reports
from shopdeck.sources.tables import read_table
from tests import replays


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_stock_cover(spark):
    products = spark.createDataFrame(
        [(1, "cap", "1,000"), (1, "cap", "품절"), (1, "hat", "soon"), (1, "bag", "5"), (2, "cap", None)],
        "user_id long, product_name string, stock string")
    sales = spark.createDataFrame(
        [(1, "cap", "2026-06-01 00:00:00", None), (1, "cap", "2026-07-02 00:00:00", "paid"), (1, "cap", "2026-05-31 23:59:59", "paid"),
         (1, "cap", "2026-06-02 00:00:00", "반품 완료"), (1, "hat", "2026-06-02 00:00:00", "paid"), (1, "gone", "2026-06-02 00:00:00", "paid")],
        "user_id long, product_name string, payment_date string, order_status string",
    ).withColumn("payment_date", F.col("payment_date").cast("timestamp_ntz"))
    assert rows_of(stock_cover(products, sales, "2026-07-01 00:00:00")) == Counter([
        (1, "cap", 2, 1000, 2, 15000.0), (1, "hat", 1, None, 1, None), (1, "bag", 1, 5, 0, None), (2, "cap", 1, None, 0, None)])


def test_category_revenue_rolls_up_and_keeps_unknown_orders(spark):
    keys = "user_id long, mall_id string, account_id long, page_no int, pos int, "
    categories = spark.createDataFrame(
        [(1, "m", 1, 1, 1, 10, "all", 10, None), (1, "m", 1, 1, 2, 11, "shoes", 10, 11), (1, "m", 1, 2, 1, 11, "repeat", 12, 11),
         (1, "m", 1, 1, 3, 12, "empty", 12, None), (1, "m", 1, 1, 4, None, "none", None, None),
         (3, None, 1, 1, 1, 5, "no shop id", 5, None)],
        keys + "category_no long, category_name string, large_category_no long, mid_category_no long",
    ).withColumns({c: F.lit(None).cast("long") for c in ("small_category_no", "sub_category_no")})
    products = spark.createDataFrame(
        [(1, "m", 1, 1, 1, 100, 11), (1, "m", 1, 1, 2, 100, 12), (1, "m", 1, 1, 3, 101, 10), (1, "m", 1, 1, 4, 102, 99), (3, None, 1, 1, 1, 1, 5)],
        keys + "product_no long, category_no long")
    orders = spark.createDataFrame(
        [(1, "m", 100, 5), (1, "m", 100, None), (1, "m", 101, 7), (1, "m", 102, 1), (1, "m", None, 2), (2, "n", 100, 3), (3, None, 1, 4)],
        "user_id long, mall_id string, product_no long, payment_amount long")
    assert rows_of(category_revenue(categories, products, orders)) == Counter([
        (1, "m", 10, "all", 3, 12), (1, "m", 11, "shoes", 2, 5), (1, "m", 12, "empty", 0, 0),
        (1, "m", None, None, 2, 3), (2, "n", None, None, 1, 3), (3, None, 5, "no shop id", 1, 4)])


def test_smartstore_rows_that_cannot_be_loaded_say_why(spark):
    sellers = spark.createDataFrame([(1, "kim")], "user_id long, username string")
    orders = spark.createDataFrame(
        [("a", "2026.06.01 10:00", "12,900원", "취소", "kim"), ("b", None, None, None, "kim"), ("c", "soon", "-", "paid", "KIM")],
        "order_number string, order_time string, amount string, status string, user_name string",
    ).withColumns({"product_name": F.lit("cap"), "quantity": F.lit(1).cast("long"), "buyer_name": F.lit("lee")})
    got = smartstore_order_lines(orders, sellers).select("order_no", "user_id", "sale_amount", "is_returned", F.concat_ws("|", "errors"))
    assert rows_of(got) == Counter([
        ("a", 1, 12900, True, ""), ("b", 1, None, False, ""),
        ("c", None, None, False, "unknown seller|unreadable order_time|unreadable amount")])


def test_removed_sellers_keep_only_cafe24_rows(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        removed = {r["user_id"] for r in read_table(spark, folder, "seller_removals").collect()}
        tables = refresh.current_snapshots(spark, folder) | {n: read_table(spark, folder, n) for n in ("sellers", "accounts")}
        want = Counter((name, r["user_id"]) for name, table in tables.items() for r in table.select("user_id").collect()
                       if name.startswith("cafe24") or r["user_id"] not in removed)
        assert {(r[0], r[1]): r[2] for r in refresh.remove_sellers_job(spark, folder).collect()} == want


def test_cafe24_refresh_takes_the_first_account_unless_it_failed(spark, small_dir):
    ext = extracts.cafe24_extract(spark, small_dir, materialize=True)
    outcomes = ext.outcomes().collect()
    parsed = {name: table.collect() for name, table in replays.cafe24_rows(ext).items()}
    current = {name: replays.cafe24_snapshots(ext)[name].collect() for name in refresh.CAFE24_KEYS}
    latest = {}
    for o in sorted((o for o in outcomes if o["user_id"] is not None), key=lambda o: (-o["account_id"], o["run_date"])):
        latest[o["user_id"]] = o
    failed = next((u for u, o in latest.items() if o["outcome"] == "failed"), None)
    for user in {refresh.DEFAULT_USER_ID, failed, next(u for u, o in latest.items() if o["outcome"] == "ok")} - {None}:
        chosen = latest.get(user)
        want = Counter()
        for name, (kind, key) in refresh.CAFE24_KEYS.items():
            if chosen and chosen["outcome"] != "failed":
                rows = [r for r in parsed[name] if (r["account_id"], r["run_date"]) == (chosen["account_id"], chosen["run_date"])]
            else:
                rows = [r for r in current[name] if r["user_id"] == user]
            want.update((kind, str(r[key])) for r in rows if r[key] is not None)
        got = refresh.cafe24_refresh_on_demand_job(spark, small_dir, user).collect()
        assert {(r["kind"], r["value"]): r["rows"] for r in got} == want


def test_dashboard_lists_the_lines_of_one_seller_or_all(spark, small_dir):
    orders = reports.typed_orders(spark, small_dir).filter("order_ts >= timestamp_ntz'2026-06-24 00:00:00'")
    columns = ["platform", "order_no", "sale_amount", "status", "order_ts", "customer_name", "product_name", "quantity", "profit"]
    for user in (None, refresh.DEFAULT_USER_ID):
        panels = dashboard.dashboard_job(spark, small_dir, "week", user_id=user).cache()
        lines = orders if user is None else orders.filter(F.col("user_id") == user)
        assert rows_of(panels.filter("panel = 'detail'").drop("panel")) == rows_of(lines.select(columns))
        revenue = panels.filter("panel = 'sales' and platform = 'all'").first()["value"]
        assert revenue == (lines.agg(F.sum("sale_amount")).first()[0] or 0)
