"""Benchmark decontamination by greedy string tiling.

Running Karp-Rabin hashes of five words find where a document and a benchmark
item share a seed. For every such pair the longest common run of words is
marked, then the longest among what is left, and so on; no word is marked
twice. A document is contaminated when the marked runs cover enough of the
item, in whatever order its parts appear.

Benchmark seeds first pass a flag table of fixed size, so only documents that
may share one take part in the exact join on seeds.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdeck.llm.frames import filter_cells, membership
from shopdeck.llm.words import shingle_hashes, word_hashes


def tiles(left: np.ndarray, right: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences, given where seeds of `size` words
    start in both: (left start, right start, words), longest first."""
    order = np.lexsort((left, left - right))
    left, right = left[order], right[order]
    new = np.ones(len(left), bool)
    new[1:] = (np.diff(left) != 1) | (np.diff(right) != 1)
    starts = np.flatnonzero(new)
    runs = [(-(int(n) + size - 1), int(left[s]), int(right[s])) for s, n in zip(starts, np.diff(np.append(starts, len(left))))]
    heapq.heapify(runs)
    used_left, used_right, found = set(), set(), []
    while runs:
        n, a, b = heapq.heappop(runs)
        free = [k for k in range(-n) if a + k not in used_left and b + k not in used_right]
        if len(free) == -n:
            used_left.update(range(a, a - n))
            used_right.update(range(b, b - n))
            found.append((a, b, -n))
            continue
        for part in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1) if free else []:
            if len(part) >= size:
                heapq.heappush(runs, (-len(part), a + int(part[0]), b + int(part[0])))
    return found


def _seeds(column: pa.Array, size: int, flags: np.ndarray | None = None) -> pa.Array:
    """Per text, its seeds as (hash, word number); with `flags`, only those flagged."""
    words, firsts = word_hashes(column)
    hashes, at = shingle_hashes(words, firsts, size, short_whole=False)
    number = np.arange(len(hashes)) - np.repeat(at[:-1], np.diff(at))
    hashes = hashes.view(np.int64)
    if flags is not None:
        keep = flags[filter_cells(hashes)]
        at = np.concatenate(([0], np.cumsum(keep)))[at]
        hashes, number = hashes[keep], number[keep]
    pairs = pa.StructArray.from_arrays([pa.array(hashes), pa.array(number.astype(np.int32))], ["seed", "at"])
    return pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pairs)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, size: int = 5, coverage: float = 0.5) -> DataFrame:
    """Pairs (doc_id, item_id, covered_words, item_words, coverage, tiles) where tiles of
    at least `size` words cover at least the share `coverage` of a benchmark item.

    `tiles` lists (doc_word, item_word, words), the longest first. Null, empty and
    shorter texts match nothing on either side, nor do rows without an id.
    Repeated rows give one pair; other columns are ignored.
    """
    spark = documents.sparkSession
    kind = "array<struct<seed:long,at:int>>"

    @F.arrow_udf(kind)
    def item_seeds(text: pa.Array) -> pa.Array:
        return _seeds(text, size)

    items = (benchmark.where("item_id is not null and text is not null")
             .select("item_id", F.explode(item_seeds("text")).alias("s"), F.xxhash64("text").alias("item_text"))
             .select("item_id", "item_text", F.col("s.seed").alias("seed"), F.col("s.at").alias("item_at")))
    lengths = items.groupBy("item_id", "item_text").agg((F.max("item_at") + size).alias("item_words"))
    flags = spark.sparkContext.broadcast(np.packbits(membership(items, "seed")))

    @F.arrow_udf(kind)
    def flagged_seeds(text: pa.Array) -> pa.Array:
        return _seeds(text, size, np.unpackbits(flags.value).astype(bool))

    @F.arrow_udf("array<struct<doc_word:int,item_word:int,words:int>>")
    def tiled(matches: pa.Array) -> pa.Array:
        found = []
        for pairs in matches:
            both = pairs.values
            found.append([dict(zip(("doc_word", "item_word", "words"), t)) for t in tiles(
                both.field("at").to_numpy().astype(np.int64), both.field("item_at").to_numpy().astype(np.int64), size)])
        return pa.array(found, pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())])))

    shared = (documents.where("doc_id is not null and text is not null")
              .select("doc_id", F.explode(flagged_seeds("text")).alias("s"))
              .select("doc_id", F.col("s.seed").alias("seed"), F.col("s.at").alias("at")).join(items, "seed"))
    found = (shared.groupBy("doc_id", "item_id", "item_text").agg(F.collect_set(F.struct("at", "item_at")).alias("matches"))
             .withColumn("tiles", tiled("matches")).join(lengths, ["item_id", "item_text"]))
    covered = F.aggregate("tiles", F.lit(0), lambda total, t: total + t["words"])
    return (found.withColumn("covered_words", covered).withColumn("coverage", F.col("covered_words") / F.col("item_words"))
            .where(F.col("coverage") >= coverage)
            .select("doc_id", "item_id", "covered_words", "item_words", "coverage", "tiles")
            .dropDuplicates(["doc_id", "item_id"]))


def decontamination_job(spark, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the item."""
    return contaminated_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                  spark.read.parquet(f"{data_dir}/benchmark.parquet"))
