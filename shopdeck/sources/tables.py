"""Stored tables: typed Parquet reads with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdeck import schemas
from shopdeck.functions import returned_flag


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` under `base_dir` (one Parquet file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema.

    Declaring the schema skips footer inference and pins column types, so
    every job sees the same types whatever the writer produced; Catalyst
    still prunes columns and pushes filters into the Parquet scan.
    """
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a DataFrame over at least `min_partitions` partitions
    (default: the cluster's default parallelism) when its scan yields fewer,
    as one large row group does. Inputs that already split into enough
    partitions, as every large table does, are returned unchanged."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def scan_union_orders(orders: DataFrame) -> DataFrame:
    """The dashboard's order table as every dashboard query sees it.

    Keeps every row (repeats included) and types the text return flag:
    'T'/'t' -> true, 'F'/'f' -> false, anything else -> null.
    """
    return orders.select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.UNION_ORDERS.fields if f.name != "cancel_return"],
        returned_flag("cancel_return").alias("is_returned"),
    )
