"""Structured Streaming versions of the incremental jobs.

Saved pages, responses and order lines are read as file streams; progress
lives in a checkpoint folder next to each job's output, so a stopped job
restarts where it left off. Sinks are either Spark's exactly-once file sink
or `foreachBatch` writes keyed by batch id, which a replayed batch rewrites
with identical content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdeck import schemas
from shopdeck.operators import cafe24
from shopdeck.plans import runs, storage
from shopdeck.plans.extracts import AblyExtract
from shopdeck.sources import html, json_api
from shopdeck.sources.tables import read_table, spread

STREAM_ORDER_COLUMNS = (
    "user_id", "mall_id", "account_id", "run_date", "page_no", "pos", "order_id", "product_no",
    "order_date", "payment_amount", "quantity", "canceled",
)
SNAPSHOT_COLUMNS = ("user_id", "account_id", "run_date", "page_no", "pos", *schemas.ABLY_SALES_COLUMNS)


#: Spark ignores files older than this against the newest one seen; its default is a week.
MAX_FILE_AGE = "36500d"


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table read as a file stream: every Parquet file named for the
    table under `data_dir` (a file of that name, or files inside a folder of
    that name) becomes input once, however old it is when it arrives."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).option("maxFileAge", MAX_FILE_AGE)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = os.path.join(data_dir, f"{name}.parquet")
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _job_root(spark: SparkSession, data_dir: str, name: str, root: str | None) -> str:
    return os.path.join(root or storage.dataset_root(spark, data_dir), "streams", name)


def cafe24_order_stream(responses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Streaming Cafe24 order flattening: stateless per response, stamped
    with the account's seller and shop by a stream-static join."""
    orders = cafe24.cafe24_orders(json_api.parse_responses(responses))
    owners = accounts.select("account_id", "user_id", "mall_id")
    return orders.join(owners, "account_id", "left").select(*STREAM_ORDER_COLUMNS)


def stream_cafe24_orders(spark: SparkSession, source: DataFrame, accounts: DataFrame, root: str) -> DataFrame:
    """Run the order stream to the end of the available input, appending to
    a Parquet table through the exactly-once file sink."""
    out = os.path.join(root, "table")
    query = (
        cafe24_order_stream(source, accounts)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(_order_schema(spark, accounts)).parquet(out)


def _order_schema(spark: SparkSession, accounts: DataFrame):
    empty = spark.createDataFrame([], schemas.CAFE24_RESPONSES)
    return cafe24_order_stream(empty, accounts).schema


def stream_cafe24_orders_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return stream_cafe24_orders(
        spark,
        table_stream(spark, data_dir, "cafe24_responses"),
        read_table(spark, data_dir, "accounts"),
        _job_root(spark, data_dir, "cafe24_orders", root),
    )


def monthly_revenue_stream(orders: DataFrame) -> DataFrame:
    """Revenue and line counts per (month, platform) over every dated line.
    No watermark: the state holds one row per calendar month and platform,
    which does not grow with the data, and late rows update their month."""
    return (
        orders.filter(F.col("order_ts").isNotNull())
        .groupBy(F.date_format("order_ts", "yyyy-MM").alias("month"), "platform")
        .agg(F.coalesce(F.sum("sale_amount"), F.lit(0)).cast("bigint").alias("revenue"),
             F.count("*").alias("lines"))
    )


def stream_monthly_revenue(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Keep the complete per-month table current; each batch rewrites it."""
    out = os.path.join(root, "table")

    def write(batch: DataFrame, batch_id: int) -> None:
        storage.overwrite_table(batch, out)

    query = (
        monthly_revenue_stream(source)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return storage.stored_table(spark, out)


def stream_monthly_revenue_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return stream_monthly_revenue(
        spark, table_stream(spark, data_dir, "union_orders"), _job_root(spark, data_dir, "monthly_revenue", root)
    )


class AblySnapshotSink:
    """foreachBatch sink that keeps every seller's current Ably sales.

    Pages may arrive in any grouping: one account's pages of one run may be split over
    batches, and runs may arrive in any order. Each batch adds its parsed pages, then
    types all pages so far of the account-runs that it touched and adds those rows as a
    load of its own, which counts instead of their earlier ones. Stored rows are never
    written again, and the sales are read through each seller's chosen run.

    A replayed batch adds nothing that is already there.
    """

    def __init__(self, spark: SparkSession, root: str, accounts: DataFrame, sellers: DataFrame):
        self.spark, self.accounts, self.sellers = spark, accounts, sellers
        self.pages = f"{root}/landed_pages"
        self.store = runs.RunStore(spark, root, runs.ABLY)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        storage.append_rows(html.parse_pages(spread(batch)).withColumn("batch", F.lit(batch_id)), self.pages, str(batch_id))
        landed = storage.appended_table(self.spark, self.pages).filter(F.col("batch") <= batch_id)
        touched = landed.filter(F.col("batch") == batch_id).select("account_id", "run_date").distinct()
        dates = [r["run_date"] for r in touched.select("run_date").distinct().collect()]  # one value per day of collection
        pages = landed.filter(F.col("run_date").isin(dates)).join(touched, ["account_id", "run_date"], "left_semi").drop("batch")
        self.store.append(runs.typed_ably(AblyExtract(None, self.accounts, self.sellers, materialize=True, parsed=pages)), batch_id)

    def latest(self) -> DataFrame:
        if not self.store.loads():
            self(self.spark.createDataFrame([], schemas.ABLY_PAGES), 0)
        return runs.of_latest_runs(self.store, self.accounts, self.sellers).table("ably_sales").select(*SNAPSHOT_COLUMNS)


def stream_ably_refresh(spark: SparkSession, source: DataFrame, accounts: DataFrame, sellers: DataFrame,
                        root: str) -> DataFrame:
    """Run the Ably snapshot stream to the end of the available input and
    return the current snapshot."""
    sink = AblySnapshotSink(spark, root, accounts, sellers)
    query = (
        source.writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sink.latest()


def stream_ably_refresh_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return stream_ably_refresh(
        spark,
        table_stream(spark, data_dir, "ably_pages"),
        read_table(spark, data_dir, "accounts"),
        read_table(spark, data_dir, "sellers"),
        _job_root(spark, data_dir, "ably_refresh", root),
    )
