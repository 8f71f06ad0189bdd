"""Streaming jobs: input arrives as files in two waves; the job is run,
stopped, and resumed on the second wave. The result must equal the batch
computation over all input, with no row lost or repeated."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from shopdeck.plans.extracts import AblyExtract
from shopdeck.sources.tables import read_table
from shopdeck.streaming import jobs
from tests import replays

GROUPS = 3


def _land(spark, df, folder, name, group):
    """Write one group of rows as a single Parquet file into the stream folder."""
    staging = tempfile.mkdtemp(prefix="stage-", dir=os.path.dirname(folder))
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(staging, "out"))
    (part,) = glob.glob(os.path.join(staging, "out", "part-*.parquet"))
    os.makedirs(folder, exist_ok=True)
    os.rename(part, os.path.join(folder, f"{name}-{group}.parquet"))


def _waves(spark, df, key, stream_dir, name):
    folder = os.path.join(stream_dir, f"{name}.parquet")
    grouped = df.withColumn("_g", F.pmod(F.xxhash64(key), F.lit(GROUPS)))
    parts = [grouped.filter(F.col("_g") == g).drop("_g") for g in range(GROUPS)]
    return folder, parts


def _same(a, b):
    cols = sorted(a.columns)
    assert sorted(b.columns) == cols
    a, b = a.select(*cols), b.select(*cols)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cafe24_orders_resume_without_loss_or_repeat(spark, small_dir):
    stream_dir = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    responses = read_table(spark, small_dir, "cafe24_responses")
    accounts = read_table(spark, small_dir, "accounts")
    folder, parts = _waves(spark, responses, "account_id", stream_dir, "cafe24_responses")
    for g in range(GROUPS - 1):
        _land(spark, parts[g], folder, "cafe24_responses", g)
    first = jobs.stream_cafe24_orders(spark, jobs.table_stream(spark, stream_dir, "cafe24_responses"), accounts, out).count()
    _land(spark, parts[GROUPS - 1], folder, "cafe24_responses", GROUPS - 1)
    resumed = jobs.stream_cafe24_orders(spark, jobs.table_stream(spark, stream_dir, "cafe24_responses"), accounts, out)
    batch = jobs.cafe24_order_stream(responses, accounts)
    assert 0 < first < batch.count()
    _same(resumed, batch)


def test_monthly_revenue_resume_matches_batch(spark, small_dir):
    stream_dir = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    orders = read_table(spark, small_dir, "union_orders")
    folder, parts = _waves(spark, orders, "order_no", stream_dir, "union_orders")
    _land(spark, parts[0], folder, "union_orders", 0)
    jobs.stream_monthly_revenue_job(spark, stream_dir, root=out).count()
    for g in range(1, GROUPS):
        _land(spark, parts[g], folder, "union_orders", g)
    resumed = jobs.stream_monthly_revenue_job(spark, stream_dir, root=out)
    batch = jobs.monthly_revenue_stream(orders)
    _same(resumed, batch)
    total = orders.filter(F.col("order_ts").isNotNull()).agg(F.sum("sale_amount")).first()[0]
    assert resumed.agg(F.sum("revenue")).first()[0] == total


def test_ably_snapshot_stream_matches_batch_replay(spark, small_dir):
    stream_dir = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    pages = read_table(spark, small_dir, "ably_pages")
    accounts = read_table(spark, small_dir, "accounts")
    sellers = read_table(spark, small_dir, "sellers")
    # split by account: all pages of one account and run land in one file
    folder, parts = _waves(spark, pages, "account_id", stream_dir, "ably_pages")
    _land(spark, parts[0], folder, "ably_pages", 0)
    jobs.stream_ably_refresh(spark, jobs.table_stream(spark, stream_dir, "ably_pages"), accounts, sellers, out).count()
    for g in range(1, GROUPS):
        _land(spark, parts[g], folder, "ably_pages", g)
    resumed = jobs.stream_ably_refresh(spark, jobs.table_stream(spark, stream_dir, "ably_pages"), accounts, sellers, out)
    batch = replays.ably_snapshots(AblyExtract(pages, accounts, sellers))["ably_sales"]
    _same(resumed, batch.select(*jobs.SNAPSHOT_COLUMNS))


def test_ably_snapshot_stream_with_runs_split_over_batches(spark, small_dir):
    stream_dir = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    pages = read_table(spark, small_dir, "ably_pages")
    accounts = read_table(spark, small_dir, "accounts")
    sellers = read_table(spark, small_dir, "sellers")
    # split by page number: one account's pages of one run land in different batches
    folder, parts = _waves(spark, pages, "page_no", stream_dir, "ably_pages")
    for g in range(GROUPS):
        _land(spark, parts[g], folder, "ably_pages", g)
    source = spark.readStream.schema(pages.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    resumed = jobs.stream_ably_refresh(spark, source, accounts, sellers, out)
    batch = replays.ably_snapshots(AblyExtract(pages, accounts, sellers))["ably_sales"]
    _same(resumed, batch.select(*jobs.SNAPSHOT_COLUMNS))
