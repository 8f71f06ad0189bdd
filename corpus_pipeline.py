"""The training-corpus pipeline: from raw documents to sharded training order.

Each stage takes the Spark session, the documents that the stage before it
kept, and the folder of the other tables. What a stage returns is written as
Parquet in the shared checkpoint folder and read again for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdeck.llm.decontamination import contaminated_documents
from shopdeck.llm.frames import stored, written_order
from shopdeck.llm.jaccard_join import near_duplicate_classes
from shopdeck.llm.language_id import language, train_on
from shopdeck.llm.mixing import training_order
from shopdeck.llm.sharding import sharded


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; those without letters or with a
    score below the calibrated limit go."""
    found = docs.withColumn("_found", language(train_on(docs), spark))
    return found.where("_found.accepted").drop("_found")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate class."""
    classes = near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = contaminated_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def in_training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return training_order(docs)


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document of the mix a shard and a slot in it. A shard's slots follow
    the training order, in which the mix was written."""
    return sharded(written_order(docs, "_order"), order=F.col("_order"))


STAGES = [
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", in_training_order),
    ("sharding", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "pipeline-documents")
    return stored(STAGES[-1][1](spark, docs, data_dir), "pipeline-result")
