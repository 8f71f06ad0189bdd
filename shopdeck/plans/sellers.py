"""Seller, account and SmartStore jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdeck.operators import accounts as acct
from shopdeck.plans import storage
from shopdeck.sources import smartstore as ss
from shopdeck.sources.tables import read_table


def active_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct.active_accounts(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "sellers"))


def first_account_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return acct.first_account_per_user(read_table(spark, data_dir, "accounts"))


def username_taken_job(spark: SparkSession, data_dir: str) -> DataFrame:
    names = read_table(spark, data_dir, "smartstore_products").select("user_name").unionByName(
        read_table(spark, data_dir, "smartstore_daily_sales").select("user_name")
    )
    return acct.username_taken(names, read_table(spark, data_dir, "sellers"))


def account_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested account changes and write the new accounts table
    (new accounts get ids on write). Sales and product tables are not touched."""
    synced = acct.account_sync(read_table(spark, data_dir, "accounts"), read_table(spark, data_dir, "account_changes"))
    path = os.path.join(storage.dataset_root(spark, data_dir), "accounts_synced")
    storage.overwrite_table(acct.assign_account_ids(synced), path)
    return synced


def smartstore_products_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.smartstore_products_typed(
        read_table(spark, data_dir, "smartstore_products"), read_table(spark, data_dir, "sellers")
    )


def smartstore_daily_sales_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.smartstore_daily_sales_typed(
        read_table(spark, data_dir, "smartstore_daily_sales"), read_table(spark, data_dir, "sellers")
    )


def smartstore_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.smartstore_monthly_sales(smartstore_daily_sales_typed_job(spark, data_dir))


def smartstore_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both exports into typed tables and report, per user name,
    loaded product and daily rows and rejected rows of both. A row is
    rejected when a non-null value fails to type or no seller has its name.
    Writes the typed tables and the rejected rows with their reasons."""
    sellers = read_table(spark, data_dir, "sellers")
    products = ss.smartstore_products_typed(read_table(spark, data_dir, "smartstore_products"), sellers, True)
    daily = ss.smartstore_daily_sales_typed(read_table(spark, data_dir, "smartstore_daily_sales"), sellers, True)

    def reasons(df: DataFrame) -> DataFrame:
        unknown = F.when(F.col("user_id").isNull(), F.lit("user_name:unknown"))
        return df.withColumn("errors", F.array_compact(F.concat(F.col("errors"), F.array(unknown))))

    products, daily = reasons(products), reasons(daily)
    root = os.path.join(storage.dataset_root(spark, data_dir), "smartstore")
    ok = F.size("errors") == 0
    storage.overwrite_table(products.filter(ok).drop("errors"), os.path.join(root, "products"))
    storage.overwrite_table(daily.filter(ok).drop("errors"), os.path.join(root, "daily_sales"))
    rejected = products.filter(~ok).select(
        F.lit("smartstore_products").alias("table_name"), "user_name", "errors",
        F.to_json(F.struct(*[c for c in products.columns if c not in ("errors",)])).alias("row"),
    ).unionByName(
        daily.filter(~ok).select(
            F.lit("smartstore_daily_sales").alias("table_name"), "user_name", "errors",
            F.to_json(F.struct(*[c for c in daily.columns if c not in ("errors",)])).alias("row"),
        )
    )
    storage.overwrite_table(rejected, os.path.join(root, "rejected_rows"))
    tagged = products.select("user_name", "user_id", F.lit("p").alias("kind"), ok.alias("ok")).unionByName(
        daily.select("user_name", "user_id", F.lit("d").alias("kind"), ok.alias("ok"))
    )
    return tagged.groupBy("user_name").agg(
        F.first("user_id", ignorenulls=True).alias("user_id"),
        F.count_if((F.col("kind") == "p") & F.col("ok")).alias("product_rows"),
        F.count_if((F.col("kind") == "d") & F.col("ok")).alias("daily_rows"),
        F.count_if(~F.col("ok")).alias("rejected_rows"),
    )
