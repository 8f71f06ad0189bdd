"""Tenant isolation: the one-aggregation snapshot choice equals replaying
every run in order, and the incremental daily refresh equals a full replay."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random
import shutil
import tempfile

import pytest

from pyspark.sql import functions as F

from shopdeck.operators import tenants, unify
from shopdeck.plans import orders, refresh, runs
from tests import replays

D = dt.date


def _replay(outcomes, rows):
    """Apply runs in date order: a seller with no failed account in a run
    gets exactly that run's rows; any failure leaves them unchanged."""
    state = {}
    for run in sorted({o[1] for o in outcomes}):
        in_run = [o for o in outcomes if o[1] == run and o[4] is not None]
        sellers = {o[4] for o in in_run}
        for user in sellers:
            if any(o[5] == tenants.FAILED for o in in_run if o[4] == user):
                continue
            state[user] = sorted(r for r in rows if r[0] == user and r[1] == run)
    return sorted(r for rs in state.values() for r in rs)


def _outcomes_df(spark, outcomes):
    return spark.createDataFrame(
        outcomes,
        "account_id long, run_date date, source string, platform string, user_id long, outcome string, reason string",
    )


def test_choice_equals_replay_on_hand_built_runs(spark):
    # account 1 and 2 belong to seller 10; 3 to seller 20; 4 to seller 30; 9 is unknown
    outcomes = [
        (1, D(2026, 6, 29), "ably", "ably", 10, "ok", None),
        (2, D(2026, 6, 29), "ably", "ably", 10, "ok", None),
        (1, D(2026, 6, 30), "ably", "ably", 10, "ok", None),
        (2, D(2026, 6, 30), "ably", "ably", 10, "failed", "bad_row"),
        (3, D(2026, 6, 29), "ably", "ably", 20, "ok", None),
        (3, D(2026, 6, 30), "ably", "ably", 20, "empty", None),
        (4, D(2026, 6, 30), "ably", "ably", 30, "failed", "no_table"),
        (9, D(2026, 6, 30), "ably", None, None, "ok", None),
    ]
    rows = [
        (10, D(2026, 6, 29), "a"), (10, D(2026, 6, 29), "b"), (10, D(2026, 6, 30), "c"),
        (20, D(2026, 6, 29), "d"), (30, D(2026, 6, 30), "e"),
        (10, D(2026, 6, 29), "a"),
    ]
    chosen = tenants.choose_snapshot(_outcomes_df(spark, outcomes), "ably")
    got = tenants.snapshot_rows(spark.createDataFrame(rows, "user_id long, run_date date, v string"), chosen)
    assert sorted(tuple(r) for r in got.collect()) == _replay(outcomes, rows)
    picked = {r["user_id"]: (r["snapshot_run"], r["latest_run"]) for r in chosen.collect()}
    assert picked[10] == (D(2026, 6, 29), D(2026, 6, 30))
    assert picked[20] == (D(2026, 6, 30), D(2026, 6, 30))
    assert picked[30] == (None, D(2026, 6, 30))


def test_choice_equals_replay_on_random_runs(spark):
    rng = random.Random(7)
    runs = [D(2026, 6, d) for d in range(25, 31)]
    outcomes, rows = [], []
    for account in range(1, 41):
        user = 100 + account % 15
        for run in runs:
            if rng.random() < 0.3:
                continue
            outcome = rng.choice(["ok", "ok", "ok", "empty", "failed"])
            outcomes.append((account, run, "ably", "ably", user, outcome, None))
            if outcome != "empty":
                for i in range(rng.randint(1, 3)):
                    rows.append((user, run, f"{account}-{i}"))
    chosen = tenants.choose_snapshot(_outcomes_df(spark, outcomes), "ably")
    got = tenants.snapshot_rows(spark.createDataFrame(rows, "user_id long, run_date date, v string"), chosen)
    assert sorted(tuple(r) for r in got.collect()) == _replay(outcomes, rows)


def test_replace_keeps_others_and_clears_empty(spark):
    previous = spark.createDataFrame([(1, "old1"), (1, "old2"), (2, "old3"), (3, "old4")], "user_id long, v string")
    refreshed = spark.createDataFrame([(1,), (2,), (2,)], "user_id long")
    new_rows = spark.createDataFrame([(1, "new1")], "user_id long, v string")
    got = sorted(tuple(r) for r in tenants.replace_tenant_snapshot(previous, refreshed, new_rows).collect())
    assert got == [(1, "new1"), (3, "old4")]


def _same(got, want):
    got = got.select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_daily_refresh_equals_full_replay(spark, sf_dir):
    from shopdeck.plans import extracts

    ably, cafe24 = extracts.ably_extract(spark, sf_dir, materialize=True), extracts.cafe24_extract(spark, sf_dir, materialize=True)
    replayed = {run_date: {name: rows.cache() for name, rows in {**replays.ably_snapshots(ably, run_date), **replays.cafe24_snapshots(cafe24, run_date)}.items()}
                for run_date in ("2026-06-30", "2026-07-01")}
    # the second run builds on the first; then an earlier day is asked for again
    for run_date in ("2026-06-30", "2026-07-01", "2026-06-30"):
        report = refresh.daily_refresh_job(spark, sf_dir, run_date=run_date)
        assert {r["platform"] for r in report.collect()} == {"ably", "cafe24"}
        stored = runs.kept(spark, sf_dir, "daily")
        want = replayed[run_date]
        for name, rows in want.items():
            _same(stored.table(name), rows)
        _same(orders.unified_orders(spark, sf_dir, stored),
              unify.unified_orders(want["ably_sales"], want["cafe24_orders"], want["cafe24_products"]))
        rejected = runs.kept_table(spark, sf_dir, "daily", "rejected_rows")
        broken = [df.filter(~df["valid"] & (df["run_date"] == dt.date.fromisoformat(run_date))).count()
                  for df in (ably.validated_sales(), ably.validated_products())]
        assert rejected.count() == sum(broken) > 0


def _files(folder):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(folder) for name in names}


def test_refresh_writes_only_new_rows_and_changed_buckets(spark, small_dir):
    """Pages of one more run: no stored row file changes, only the new account-runs are typed,
    and the order lines of sellers that it doesn't concern keep their files."""
    data = tempfile.mkdtemp(prefix="inputs-")
    for name in ("accounts", "sellers"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), data)
    for name in ("ably_pages", "cafe24_responses"):
        table = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        table.filter("run_date < date'2026-07-01'").write.parquet(os.path.join(data, f"{name}.parquet"))
    before = runs.collected(spark, data)
    orders.unified_orders(spark, data, before, 64).count()
    root = runs.storage.dataset_root(spark, data)
    files = _files(root)
    some = [r[0] for r in before.accounts.filter("platform = 'ably'").select("account_id").orderBy("account_id").limit(3).collect()]
    late = spark.read.parquet(os.path.join(small_dir, "ably_pages.parquet")).filter(F.col("account_id").isin(some) & (F.col("run_date") == dt.date(2026, 7, 1)))
    assert late.count() > 0
    late.write.mode("append").parquet(os.path.join(data, "ably_pages.parquet"))
    after = runs.collected(spark, data)
    newest = after.stores["ably"].loads()[-1]
    added = after.stores["ably"].table("facts").filter(F.col("load") == newest)
    assert {(r["account_id"], r["run_date"]) for r in added.collect()} == {(r["account_id"], r["run_date"]) for r in late.collect()}
    lines = orders.unified_orders(spark, data, after, 64)
    tables = after.tables()
    _same(lines, unify.unified_orders(tables["ably_sales"], tables["cafe24_orders"], tables["cafe24_products"]))
    now = _files(root)
    assert {path: now.get(path) for path in files} == files
    assert len({path.split("seller_bucket=")[1].split("/")[0] for path in set(now) - set(files) if "seller_bucket=" in path}) <= len(some)


def test_a_stop_between_two_tables_shows_no_half_loaded_run(spark, small_dir, monkeypatch):
    data = tempfile.mkdtemp(prefix="inputs-")
    for name in ("ably_pages", "cafe24_responses", "accounts", "sellers"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), data)
    whole = runs.storage.mark

    def stopped(session, folder, name):
        if folder.endswith("/loads"):
            raise KeyboardInterrupt
        whole(session, folder, name)

    monkeypatch.setattr(runs.storage, "mark", stopped)
    with pytest.raises(KeyboardInterrupt):
        runs.collected(spark, data)
    monkeypatch.undo()
    assert runs.RunStore(spark, runs.store_root(spark, data), "ably").loads() == []
    _same(refresh.replace_tenant_snapshot_job(spark, data), refresh.replace_tenant_snapshot_job(spark, small_dir))


def _replayed_summary(outcomes, counts, platform, tables):
    """Per seller with an account-run on `platform`: the run a run-by-run
    replay leaves them with, and the row counts of that run."""
    runs = {}
    for o in outcomes:
        if o["platform"] == platform and o["user_id"] is not None:
            runs.setdefault(o["user_id"], {}).setdefault(o["run_date"], []).append(o["outcome"])
    out = set()
    for user, by_run in runs.items():
        snapshot = None
        for run in sorted(by_run):
            if tenants.FAILED not in by_run[run]:
                snapshot = run
        out.add((user, snapshot, *[counts[t].get((user, snapshot), 0) for t in tables]))
    return out


def _counts(frames):
    out = {}
    for name, df in frames.items():
        out[name] = {(r["user_id"], r["run_date"]): r["n"]
                     for r in df.groupBy("user_id", "run_date").agg(F.count("*").alias("n")).collect()}
    return out


def test_refresh_summaries_equal_replay(spark, sf_dir):
    from shopdeck.plans import extracts

    outcomes = refresh.isolate_failed_tenants_job(spark, sf_dir).collect()
    ably = replays.ably_rows(extracts.ably_extract(spark, sf_dir))
    want = _replayed_summary(outcomes, _counts(ably), "ably", ("ably_sales", "ably_products"))
    assert {tuple(r) for r in refresh.ably_refresh_job(spark, sf_dir).collect()} == want
    cafe = replays.cafe24_rows(extracts.cafe24_extract(spark, sf_dir))
    want = _replayed_summary(outcomes, _counts(cafe), "cafe24", runs.TABLES["cafe24"])
    assert {tuple(r) for r in refresh.cafe24_refresh_job(spark, sf_dir).collect()} == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stamp_tenant_matches_sql(spark, folder):
    from shopdeck.plans import extracts
    from tests.conftest import data_root
    from tests.oracle import assert_matches

    path = os.path.join(data_root(), folder)
    assert_matches(extracts.stamp_tenant_job(spark, path), path, tenants.STAMP_TENANT_SQL)


def test_snapshots_follow_the_registered_sellers(spark, small_dir):
    from shopdeck.plans import extracts

    data = tempfile.mkdtemp(prefix="inputs-")
    for name in ("ably_pages", "cafe24_responses", "accounts", "sellers"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), data)

    def check():
        want = {**replays.ably_snapshots(extracts.ably_extract(spark, data, materialize=True)),
                **replays.cafe24_snapshots(extracts.cafe24_extract(spark, data, materialize=True))}
        got = refresh.current_snapshots(spark, data)
        for name, rows in want.items():
            _same(got[name], rows)

    check()
    # one seller fewer: their pages are not typed again, but their rows no longer count
    sellers = spark.read.parquet(os.path.join(data, "sellers.parquet"))
    dropped = refresh.replace_tenant_snapshot_job(spark, data).first()["user_id"]
    staging = tempfile.mkdtemp(prefix="stage-")
    sellers.filter(sellers["user_id"] != dropped).coalesce(1).write.parquet(os.path.join(staging, "s"))
    (part,) = glob.glob(os.path.join(staging, "s", "part-*.parquet"))
    os.remove(os.path.join(data, "sellers.parquet"))
    shutil.copy(part, os.path.join(data, "sellers.parquet"))
    check()
    assert len(runs.collected(spark, data).stores["ably"].loads()) == 1


def test_run_filter_reaches_the_scans(spark, sf_dir):
    from shopdeck.plans import extracts

    for ext in (extracts.ably_extract(spark, sf_dir, run_date="2026-07-01"),
                extracts.cafe24_extract(spark, sf_dir, run_date="2026-07-01")):
        plan = ext.parsed._jdf.queryExecution().executedPlan().toString()
        scan = next(line for line in plan.split("\n") if "FileScan" in line)
        assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date," in scan


def test_hot_seller_is_split_and_result_unchanged(spark):
    """One seller holds a third of all rows; with broadcasts off and a low skew
    threshold, AQE splits that seller's join partition and the snapshot rows
    stay exactly those of each seller's chosen run."""
    from pyspark.sql import functions as F

    n = 60000
    rows = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("user_id"),
        F.when(F.col("id") % 2 == 0, F.lit(dt.date(2026, 6, 30))).otherwise(F.lit(dt.date(2026, 7, 1))).alias("run_date"),
        F.col("id").alias("v"),
    )
    chosen = rows.select("user_id").distinct().select(
        "user_id", F.when(F.col("user_id") % 2 == 0, F.lit(dt.date(2026, 6, 30)))
        .otherwise(F.lit(dt.date(2026, 7, 1))).alias("snapshot_run"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        got = tenants.snapshot_rows(rows, chosen)
        count = len(got.collect())
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    want = rows.join(chosen.withColumnRenamed("snapshot_run", "run_date"), ["user_id", "run_date"]).count()
    assert count == want
    assert "skew=true" in plan
