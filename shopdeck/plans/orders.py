"""The order table of the own shops and Ably, kept in buckets of sellers.

A bucket is written again only when the data chosen for one of its sellers has
changed; the files of all other buckets stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdeck import schemas
from shopdeck.operators import unify
from shopdeck.plans import runs, storage

BUCKETS = 8


def unified_orders(spark: SparkSession, data_dir: str, snapshots: runs.Snapshots, buckets: int = BUCKETS) -> DataFrame:
    """Order lines of all sellers' current data, written by seller bucket and order month.
    One row per bucket reaches the Spark driver; use more buckets for more data."""
    root = f"{storage.dataset_root(spark, data_dir)}/order_lines/{buckets}"
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
    content = F.sum(F.xxhash64(*runs.OWNER).cast("decimal(38,0)")).cast("string")
    wanted = {f"{r['bucket']}.{r['content']}" for r in snapshots.chosen.groupBy(bucket.alias("bucket")).agg(content.alias("content")).collect()}
    built = {tuple(name.rsplit(".", 1)) for name in storage.marks(spark, f"{root}/_built")}
    missing = wanted - {state for state, _ in built}
    if missing:
        changed = bucket.isin([int(state.split(".")[0]) for state in missing])
        part = runs.Snapshots(snapshots.stores, snapshots.accounts, snapshots.sellers, snapshots.chosen.filter(changed), snapshots.up_to)
        lines = unify.unified_orders(part.table("ably_sales"), part.table("cafe24_orders"), part.table("cafe24_products"))
        month = F.coalesce(F.date_format("order_ts", "yyyy-MM"), F.lit("none"))
        build = uuid.uuid4().hex
        (lines.withColumns({"seller_bucket": bucket, "order_month": month}).hint("rebalance", "seller_bucket", "order_month")
         .write.partitionBy("seller_bucket", "order_month").parquet(f"{root}/build={build}"))
        for state in missing:
            storage.mark(spark, f"{root}/_built", f"{state}.{build}")
            built.add((state, build))
    folders = {state: f"{root}/build={build}/seller_bucket={state.split('.')[0]}" for state, build in built if state in wanted}
    filled = [folder for folder in folders.values() if storage.folder_exists(spark, folder)]
    if not filled:
        return spark.createDataFrame([], schemas.UNIFIED_ORDERS)
    return spark.read.schema(schemas.UNIFIED_ORDERS).option("basePath", root).parquet(*filled).select(*schemas.UNIFIED_ORDERS.fieldNames())
