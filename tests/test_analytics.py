"""Dashboard analytics: reference SQL, hand-built cases and plan checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopdeck import schemas
from shopdeck.functions.columns import platform_label
from shopdeck.operators import analytics as A
from shopdeck.sources.tables import read_table, scan_union_orders
from tests.oracle import assert_matches

CASES = [
    ("scan_union_orders", lambda o, raw: o, A.SCAN_UNION_ORDERS_SQL),
    ("trailing_window", lambda o, raw: A.trailing_window(o), A.TRAILING_WINDOW_SQL),
    ("monthly_revenue", lambda o, raw: A.monthly_revenue(o), A.MONTHLY_REVENUE_SQL),
    ("monthly_revenue_by_platform", lambda o, raw: A.monthly_revenue_by_platform(o), A.MONTHLY_REVENUE_BY_PLATFORM_SQL),
    ("monthly_revenue_filled", lambda o, raw: A.monthly_revenue_filled(o), A.MONTHLY_REVENUE_FILLED_SQL),
    ("revenue_totals", lambda o, raw: A.revenue_totals(o), A.REVENUE_TOTALS_SQL),
    ("order_counts", lambda o, raw: A.order_counts(o), A.ORDER_COUNTS_SQL),
    ("return_counts", lambda o, raw: A.return_counts(o), A.RETURN_COUNTS_SQL),
    ("platform_mix", lambda o, raw: A.platform_mix(o), A.PLATFORM_MIX_SQL),
    ("product_mix", lambda o, raw: A.product_mix(o), A.PRODUCT_MIX_SQL),
    ("order_detail", lambda o, raw: A.order_detail(o), A.ORDER_DETAIL_SQL),
    ("filter_orders", lambda o, raw: A.filter_orders(raw, 1000000, "ABLY", True), A.FILTER_ORDERS_SQL),
    ("seller_kpis", lambda o, raw: A.seller_kpis(o), A.SELLER_KPIS_SQL),
    ("seller_monthly_revenue", lambda o, raw: A.seller_monthly_revenue(o), A.SELLER_MONTHLY_REVENUE_SQL),
    ("future_dated_orders", lambda o, raw: A.future_dated_orders(o), A.FUTURE_DATED_ORDERS_SQL),
    ("duplicate_order_lines", lambda o, raw: A.duplicate_order_lines(raw), A.DUPLICATE_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, build, sql):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    raw = read_table(spark, data_dir, "union_orders")
    assert_matches(build(scan_union_orders(raw), raw), data_dir, sql)


def orders_frame(spark, rows):
    """Typed order lines from (platform, ts, amount, status, quantity, flag, product, user) tuples."""
    data = [
        (user, platform, f"o{i}", status, ts, "c", product, qty, amount, None, flag)
        for i, (platform, ts, amount, status, qty, flag, product, user) in enumerate(rows)
    ]
    return scan_union_orders(spark.createDataFrame(data, schemas.UNION_ORDERS))


def test_window_bounds_inclusive_keep_time_and_future(spark):
    as_of = "2023-03-31 08:00:00"
    rows = [
        ("ABLY", dt.datetime(2023, 2, 28, 8, 0), 1, "s", 1, "F", "p", 1),
        ("ABLY", dt.datetime(2023, 2, 28, 7, 59), 2, "s", 1, "F", "p", 1),
        ("ABLY", dt.datetime(2024, 1, 1), 4, "s", 1, "F", "p", 1),
        ("ABLY", None, 8, "s", 1, "F", "p", 1),
    ]
    got = sorted(r["sale_amount"] for r in A.window_orders(orders_frame(spark, rows), "month", as_of).collect())
    assert got == [1, 4]


def test_empty_window_gives_twelve_zero_rows(spark):
    rows = [("ABLY", dt.datetime(2020, 1, 1), 5, "s", 1, "T", "p", 1)]
    kpis = A.kpi_totals(orders_frame(spark, rows)).collect()
    assert len(kpis) == 12
    assert all(r["revenue"] == 0 and r["orders"] == 0 and r["returns"] == 0 for r in kpis)
    assert A.kpi_totals(orders_frame(spark, [])).count() == 12


def test_each_platform_counts_its_own_lines(spark):
    ts = dt.datetime(2026, 6, 30)
    rows = [
        ("ABLY", ts, 10, "a", 1, "T", "p", 1),
        ("Homepage", ts, 20, "b", 1, "t", "p", 1),
        ("Homepage", ts, 30, None, 1, "F", "p", 1),
        ("스마트스토어", ts, None, "c", 1, None, "p", 1),
    ]
    got = {(r["period"], r["platform"]): (r["revenue"], r["orders"], r["returns"])
           for r in A.kpi_totals(orders_frame(spark, rows)).collect()}
    assert got[("week", "all")] == (60, 3, 2)
    assert got[("week", "ABLY")] == (10, 1, 1)
    assert got[("week", "Homepage")] == (50, 1, 1)
    assert got[("week", "스마트스토어")] == (0, 1, 0)


def test_product_mix_counts_lines_per_platform(spark):
    ts = dt.datetime(2026, 6, 30)
    rows = [
        ("ABLY", ts, 1, "s", 5, "F", "shirt", 1),
        ("Homepage", ts, 1, "s", 5, "F", "shirt", 1),
        ("Homepage", ts, 1, "s", None, "F", " shirt ", 1),
    ]
    got = {(r["platform"], r["product_name"]): r["lines"]
           for r in A.product_mix(orders_frame(spark, rows), periods=("week",)).collect()}
    assert got == {("ABLY", "shirt"): 1, ("Homepage", "shirt"): 1, ("Homepage", " shirt "): 0}


def test_filled_months_and_totals_agree(spark):
    rows = [
        ("ABLY", dt.datetime(2026, 1, 5), 10, "s", 1, "F", "p", 1),
        ("Homepage", dt.datetime(2026, 1, 6), 5, "s", 1, "F", "p", 1),
        ("ABLY", dt.datetime(2026, 3, 5), 7, "s", 1, "F", "p", 1),
    ]
    orders = orders_frame(spark, rows)
    filled = {(r["month"], r["platform"]): r["revenue"] for r in A.monthly_revenue_filled(orders).collect()}
    assert filled[("2026-03", "Homepage")] == 0
    assert ("2026-02", "ABLY") not in filled
    totals = {r["month"]: r["revenue"] for r in A.monthly_revenue(orders).collect()}
    for month, total in totals.items():
        assert sum(v for (m, _), v in filled.items() if m == month) == total


def test_order_detail_is_sorted_newest_first(spark):
    rows = [
        ("ABLY", dt.datetime(2026, 6, 30, 1), 1, "s", 1, "F", "b", 1),
        ("ABLY", dt.datetime(2026, 6, 30, 2), 1, "s", 1, "F", "a", 1),
        ("Homepage", dt.datetime(2026, 6, 30, 1), 1, "s", 1, "F", "a", 1),
    ]
    got = [(r["order_ts"].hour, r["platform"]) for r in A.order_detail(orders_frame(spark, rows), periods=("week",)).collect()]
    assert got == [(2, "ABLY"), (1, "ABLY"), (1, "Homepage")]


def test_year_bound_reaches_the_scan_and_no_python(spark, sf_dir):
    plan = A.revenue_totals(scan_union_orders(read_table(spark, sf_dir, "union_orders")))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_ts,2025-07-01T00:00)" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_result_independent_of_partitioning(spark, sf_dir):
    raw = read_table(spark, sf_dir, "union_orders")
    one = sorted(map(tuple, A.seller_kpis(scan_union_orders(raw.coalesce(1))).collect()))
    many = sorted(map(tuple, A.seller_kpis(scan_union_orders(raw.repartition(13))).collect()))
    assert one == many


def test_approx_distinct_within_ten_percent(spark, sf_dir):
    orders = scan_union_orders(read_table(spark, sf_dir, "union_orders"))
    est = A.approx_distinct_customers(orders)
    exact = (
        A.window_orders(orders, "year").groupBy("user_id", "platform")
        .agg(F.count_distinct("customer_name").alias("exact"))
    )
    rows = est.join(exact, ["user_id", "platform"]).collect()
    assert rows and len(rows) == est.count()
    for r in rows:
        assert abs(r["customers"] - r["exact"]) <= 0.1 * r["exact"]


def test_quantiles_rank_within_one_percent(spark, sf_dir):
    orders = scan_union_orders(read_table(spark, sf_dir, "union_orders"))
    q = {r["platform"]: r for r in A.order_amount_quantiles(orders).collect()}
    year = A.window_orders(orders, "year").filter(F.col("sale_amount").isNotNull())
    for platform, row in q.items():
        amounts = sorted(r[0] for r in year.filter(F.col("platform") == platform).select("sale_amount").collect())
        n = len(amounts)
        assert row["lines"] == n
        for value, p in ((row["p50"], 0.5), (row["p90"], 0.9)):
            lo = sum(1 for a in amounts if a < value) + 1
            hi = sum(1 for a in amounts if a <= value)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def _standalone_panels(orders, period):
    """The dashboard's long table assembled from the single-panel functions."""
    none = F.lit(None).cast("string")
    periods = (period,)
    kpis = A.kpi_totals(orders, A.DEFAULT_AS_OF, periods)
    parts = [kpis.select(F.lit(m).alias("panel"), "platform", none.alias("label"), F.col(m).alias("value"))
             for m in ("revenue", "orders", "returns")]
    parts = [p.withColumn("panel", F.when(F.col("panel") == "revenue", "sales").otherwise(F.col("panel")))
             for p in parts]
    parts += [
        A.monthly_revenue_filled(orders).select(F.lit("charts").alias("panel"), "platform",
                                                F.col("month").alias("label"), F.col("revenue").alias("value")),
        A.monthly_revenue(orders).select(F.lit("charts").alias("panel"), F.lit(schemas.ALL_PLATFORMS).alias("platform"),
                                         F.col("month").alias("label"), F.col("revenue").alias("value")),
        A.product_mix(orders, A.DEFAULT_AS_OF, periods).select(F.lit("products").alias("panel"), "platform",
                                                               F.col("product_name").alias("label"),
                                                               F.col("lines").alias("value")),
        A.order_detail(orders, A.DEFAULT_AS_OF, periods).groupBy("platform").count().select(
            F.lit("detail").alias("panel"), "platform", none.alias("label"), F.col("count").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("period", schemas.PERIODS)
def test_one_pass_dashboard_equals_single_panels(spark, folder, period):
    import os

    from tests.conftest import data_root

    orders = scan_union_orders(read_table(spark, os.path.join(data_root(), folder), "union_orders"))
    got = A.cube_panels_long(A.dashboard_cube(orders, A.DEFAULT_AS_OF, (period,))).drop("period")
    shares = {r["platform"]: r["orders"] for r in A.platform_mix(orders, A.DEFAULT_AS_OF, (period,)).collect()}
    counted = {r["platform"]: r["value"] for r in got.filter("panel = 'orders'").select(platform_label("platform").alias("platform"), "value").collect()}
    assert {p: counted[p] for p in shares} == shares
    want = _standalone_panels(orders, period).select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_one_pass_dashboard_on_empty_window(spark):
    rows = [(1, "ABLY", "1", "paid", dt.datetime(2020, 1, 1), "c", "p", 1, 100, None, False)]
    orders = spark.createDataFrame(rows, schemas.UNIFIED_ORDERS)
    got = A.cube_panels_long(A.dashboard_cube(orders, A.DEFAULT_AS_OF, ("week",)))
    assert sorted((r["panel"], r["value"]) for r in got.collect()) == sorted(
        [(p, 0) for p in ("sales", "orders", "returns") for _ in range(4)])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_dashboard_equals_single_panels(spark, folder):
    import os
    import tempfile

    from shopdeck.plans import dashboard as D
    from shopdeck.plans.storage import stored_table
    from tests.conftest import data_root

    orders = scan_union_orders(read_table(spark, os.path.join(data_root(), folder), "union_orders"))
    root = tempfile.mkdtemp(prefix="dash-")
    D.dashboard_materialize(orders, root)
    key = A.DEFAULT_AS_OF.replace(" ", "T").replace(":", "-")
    chart = A.monthly_revenue_filled(orders)
    want = {
        "kpis": A.kpi_totals(orders),
        "order_detail": A.trailing_window(orders).select("period", *A.DETAIL_COLUMNS),
        "platform_mix": A.platform_mix(orders),
        "product_mix": A.product_mix(orders),
        "monthly_revenue_filled": chart.select(
            F.explode(F.array(*[F.lit(p) for p in schemas.PERIODS])).alias("period"), *chart.columns),
    }
    for name, expected in want.items():
        stored = stored_table(spark, os.path.join(root, name, f"as_of_key={key}"))
        assert {r["as_of"] for r in stored.select("as_of").distinct().collect()} <= {
            dt.datetime(2026, 7, 1)}
        stored = stored.select(*expected.columns)
        assert stored.count() == expected.count(), name
        assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0, name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_seller_gets_their_own_dashboard(spark, folder):
    import os

    from shopdeck.plans import dashboard as D
    from tests.conftest import data_root

    data = os.path.join(data_root(), folder)
    stored = D.seller_dashboards_job(spark, data).cache()
    orders = scan_union_orders(read_table(spark, data, "union_orders"))
    sellers = sorted(r[0] for r in orders.select("user_id").distinct().collect())
    kpis = stored.filter("panel in ('sales', 'orders', 'returns')")
    assert {tuple(r) for r in kpis.groupBy("user_id", "period").count().collect()} == {(s, p, 12) for s in sellers for p in schemas.PERIODS}
    for user in (sellers[0], sellers[-1]):
        for period in ("week", "year"):
            want = D.dashboard_job(spark, data, period, user_id=user)
            got = D.seller_dashboard(spark, data, user, period).select(want.columns)
            assert got.count() == want.count() and got.exceptAll(want).count() == 0
    for period in schemas.PERIODS:  # all sellers together
        want = D.dashboard_job(spark, data, period)
        same = ["panel", "platform", "value"]
        totals = kpis.filter(F.col("period") == period).groupBy("panel", "platform").agg(F.sum("value").alias("value")).select(same)
        assert totals.exceptAll(want.select(same)).count() == 0
        assert stored.filter((F.col("period") == period) & (F.col("panel") == "detail")).select(want.columns).exceptAll(want).count() == 0


def test_tasks_for_all_sellers_follow_the_order_lines(spark, sf_dir, monkeypatch):
    from shopdeck.plans import dashboard as D

    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = [spark.conf.get(name) for name in names]
    lines = read_table(spark, sf_dir, "union_orders").count()
    monkeypatch.setattr(D, "TASK_LINES", -(-lines // 40))
    assert len(D.seller_dashboards_job(spark, sf_dir).inputFiles()) > 30
    assert [spark.conf.get(name) for name in names] == before


def test_a_seller_page_reads_few_files(spark, sf_dir):
    import pyarrow.parquet as pq

    from shopdeck.plans import dashboard as D

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with more data, several files
    files = [f.removeprefix("file://") for f in D.seller_dashboards_job(spark, sf_dir).inputFiles()]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = []
    for file in files:
        found = pq.ParquetFile(file).metadata
        column = found.schema.names.index("user_id")
        stats = [found.row_group(k).column(column).statistics for k in range(found.num_row_groups)]
        ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    sellers = [r[0] for r in read_table(spark, sf_dir, "union_orders").select("user_id").distinct().collect()]
    assert len(files) > 4
    assert sum(low <= s <= high for s in sellers for low, high in ranges) < 1.2 * len(sellers)
