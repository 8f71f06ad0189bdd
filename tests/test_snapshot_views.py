"""Views over the current snapshots, each against a brute-force version
computed in Python from the same inputs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from shopdeck.operators import unify
from shopdeck.plans import extracts, refresh, runs
from tests import replays


def _none_first(values):
    return tuple((v is not None, v) for v in values)


def test_order_status_preview_is_first_hundred_per_seller(spark, sf_dir):
    rows = refresh.distinct_order_status_job(spark, sf_dir).collect()
    by_seller = defaultdict(list)
    for r in rows:
        by_seller[r["user_id"]].append((r["product_order_number"], r["product_name"], r["order_status"]))
    want = []
    for user, items in by_seller.items():
        for rank, item in enumerate(sorted(items, key=_none_first)[:100], start=1):
            want.append((user, rank, *item))
    got = [tuple(r) for r in refresh.order_status_preview_job(spark, sf_dir).collect()]
    assert sorted(got, key=_none_first) == sorted(want, key=_none_first)


def test_order_status_preview_caps_a_large_seller(spark):
    items = [(7, f"{i:04d}" if i % 10 else None, f"p{i % 3}", None if i % 7 == 0 else "paid") for i in range(150)]
    items += [(8, "1", "x", "paid")]
    df = spark.createDataFrame(items, "user_id long, product_order_number string, product_name string, "
                                      "order_status string").distinct()
    got = [tuple(r) for r in refresh.order_status_preview(df).collect()]
    distinct = sorted({i[1:] for i in items if i[0] == 7}, key=_none_first)
    want = [(7, rank, *item) for rank, item in enumerate(distinct[:100], start=1)] + [(8, 1, "1", "x", "paid")]
    assert sorted(got, key=_none_first) == sorted(want, key=_none_first)


def test_distinct_keys_brute_force(spark, sf_dir):
    snaps = replays.ably_snapshots(extracts.ably_extract(spark, sf_dir, materialize=True))
    want = {(r["user_id"], "order", r["product_order_number"]) for r in snaps["ably_sales"].collect()
            if r["product_order_number"] is not None}
    want |= {(r["user_id"], "product", r["product_number"]) for r in snaps["ably_products"].collect()
             if r["product_number"] is not None}
    got = [tuple(r) for r in refresh.distinct_keys_job(spark, sf_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_stale_sellers_brute_force(spark, sf_dir):
    outcomes = refresh.isolate_failed_tenants_job(spark, sf_dir).collect()
    runs = defaultdict(lambda: defaultdict(list))
    for o in outcomes:
        if o["user_id"] is not None:
            runs[(o["user_id"], o["platform"])][o["run_date"]].append(o["outcome"])
    want = set()
    for (user, platform), by_run in runs.items():
        latest = max(by_run)
        ok = [run for run, outs in by_run.items() if "failed" not in outs]
        snapshot = max(ok) if ok else None
        failed = sum(outs.count("failed") for outs in by_run.values())
        if snapshot is None or snapshot < latest:
            want.add((user, platform, latest, snapshot, failed))
    got = {tuple(r) for r in refresh.stale_sellers_job(spark, sf_dir).collect()}
    assert got == want
    assert want


def test_unified_mapping_of_hand_built_rows(spark):
    t = dt.datetime(2026, 6, 1, 10, 0)
    sales = spark.createDataFrame(
        [(1, "o1", "결제완료", t, "kim", "tee", 9000), (1, "o2", "반품완료", t, "lee", "cap", 5000),
         (1, "o3", None, None, None, None, None)],
        "user_id long, order_number string, order_status string, payment_date timestamp_ntz, "
        "order_name string, product_name string, total long",
    )
    orders = spark.createDataFrame(
        [(2, "m", "c1", "10", dt.date(2026, 6, 2), "park", 2, 3000, "F", "T"),
         (2, "m", "c2", "11", dt.date(2026, 6, 3), "choi", None, 100, "T", "T"),
         (2, "m", "c3", "99", None, None, 1, None, None, "F")],
        "user_id long, mall_id string, order_id string, product_no string, order_date date, "
        "billing_name string, quantity long, payment_amount long, canceled string, paid string",
    )
    products = spark.createDataFrame(
        [(2, "m", "10", "shirt", 1000, 5, dt.date(2026, 6, 30), 1, 1),
         (2, "m", "10", "shirt again", 1, 5, dt.date(2026, 6, 30), 1, 2),
         (2, "m", "11", "hat", None, 5, dt.date(2026, 6, 30), 1, 3),
         (3, "m", "99", "other seller", 1, 6, dt.date(2026, 6, 30), 1, 1)],
        "user_id long, mall_id string, product_no string, product_name string, supply_price long, "
        "account_id long, run_date date, page_no int, pos int",
    )
    got = sorted(tuple(r) for r in unify.unified_orders(sales, orders, products).collect())
    assert got == sorted([
        (1, "ABLY", "o1", "결제완료", t, "kim", "tee", 1, 9000, None, False),
        (1, "ABLY", "o2", "반품완료", t, "lee", "cap", 1, 5000, None, True),
        (1, "ABLY", "o3", None, None, None, None, 1, None, None, False),
        (2, "Homepage", "c1", "paid", dt.datetime(2026, 6, 2), "park", "shirt", 2, 3000, 1000, False),
        (2, "Homepage", "c2", "canceled", dt.datetime(2026, 6, 3), "choi", "hat", None, 100, None, True),
        (2, "Homepage", "c3", "unpaid", None, None, None, 1, None, None, False),
    ])


def _on_demand_expected(spark, sf_dir, user_id):
    ext = extracts.ably_extract(spark, sf_dir, materialize=True)
    accounts = [r for r in ext.accounts.collect() if r["user_id"] == user_id and r["platform"] == "ably"]
    first = min(a["account_id"] for a in accounts)
    runs = [r["run_date"] for r in ext.pages.filter(F.col("account_id") == first).select("run_date").collect()]
    latest = max(runs)
    outcome = [r["outcome"] for r in ext.outcomes().collect()
               if r["account_id"] == first and r["run_date"] == latest][0]
    if outcome == "failed":
        keys = refresh.distinct_keys_job(spark, sf_dir).filter(F.col("user_id") == user_id)
        return {(r["kind"], r["value"]) for r in keys.collect()}, outcome
    rows = replays.ably_rows(ext)
    want = set()
    for table, kind, col in (("ably_sales", "order", "product_order_number"),
                             ("ably_products", "product", "product_number")):
        picked = rows[table].filter((F.col("account_id") == first) & (F.col("run_date") == latest))
        want |= {(kind, r[col]) for r in picked.collect() if r[col] is not None}
    return want, outcome


def test_on_demand_refresh_of_one_seller(spark, sf_dir):
    outcomes = refresh.isolate_failed_tenants_job(spark, sf_dir).filter(F.col("platform") == "ably").collect()
    failed_users = sorted({o["user_id"] for o in outcomes if o["outcome"] == "failed" and o["user_id"]})
    # the last pass reads the stored snapshot of the full refresh as its base
    for user_id in [refresh.DEFAULT_USER_ID] + failed_users[:1] + ["stored"]:
        if user_id == "stored":
            refresh.ably_refresh_job(spark, sf_dir)
            user_id = refresh.DEFAULT_USER_ID
        want, _ = _on_demand_expected(spark, sf_dir, user_id)
        got = {tuple(r) for r in refresh.seller_refresh_on_demand_job(spark, sf_dir, user_id=user_id).collect()}
        assert got == want
        base = replays.ably_snapshots(extracts.ably_extract(spark, sf_dir, materialize=True))
        for table in ("ably_sales", "ably_products"):  # other sellers keep theirs
            stored = runs.kept(spark, sf_dir, "on_request").table(table).filter(F.col("user_id") != user_id)
            others = base[table].filter(F.col("user_id") != user_id)
            assert stored.count() == others.count()
            assert stored.select(*others.columns).exceptAll(others).count() == 0
