"""Sharding by balanced label propagation.

Documents with equal texts are linked. Every document starts with a random
label; each group of linked ones votes as a whole for the shard whose label most of
them have, among the shards with room for all of it. Shards take the groups that ask
for them while room is left, and the others vote again. Documents without links fill
the shards up to equal row counts.

Groups that fill a good part of a shard choose first, one after the other, so that
small ones don't take their room. Only a group for which no shard has room is
split, into as few shards as it needs. Groups take part by their row counts per
label, so no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdeck.llm.frames import constant_array, running_total, stored

#: Groups of more than this part of a shard choose first; there are at most as many for each shard.
LARGE_PART = 64
#: So few groups are placed one by one.
FEW = 4096


def _lookup(values: list[int], index: Column) -> Column:
    """values[index], for a list whose length only the number of shards decides."""
    return F.element_at(constant_array(values), (index + 1).cast("int"))


def homes(groups: list[tuple[int, int, dict[int, int]]], free: list[int]) -> list[tuple[int, list[int], list[int]]]:
    """Place groups (group, rows, rows per label), the largest first, and take their rows
    from `free`. Returns (group, shards, ends): rows up to the first end go to the first shard."""
    found = []
    for group, rows, votes in sorted(groups, key=lambda g: (-g[1], g[0])):
        shards, ends, left = [], [], rows
        while left:
            fitting = [k for k, room in enumerate(free) if room >= left]
            best = max(fitting or range(len(free)), key=lambda k: (votes.get(k, 0) if fitting else 0, free[k]))
            taken = min(left, free[best])
            free[best] -= taken
            left -= taken
            shards.append(best)
            ends.append(rows - left)
        found.append((group, shards, ends))
    return found


def _group_homes(rows: DataFrame, free: list[int]) -> DataFrame:
    """The shards (group, shards, ends) of all groups of two rows or more; `free` keeps what room is left."""
    spark, shards, kind = rows.sparkSession, len(free), "group long, shards array<int>, ends array<long>"
    label = F.pmod(F.xxhash64("place"), F.lit(shards)).cast("int").alias("label")
    waiting = stored(rows.groupBy("group", label).count().groupBy("group").agg(
        F.sum("count").alias("rows"), F.map_from_entries(F.collect_list(F.struct("label", "count"))).alias("votes")).where("rows > 1"), "shard-groups")
    large = F.col("rows") * LARGE_PART > min(free)
    found = spark.createDataFrame(homes([tuple(r) for r in waiting.where(large).collect()], free), kind)
    waiting = waiting.where(~large)
    while waiting.count() > FEW:
        fitting = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda k: _lookup(free, k) >= F.col("rows"))
        votes = F.transform(fitting, lambda k: F.struct(
            F.coalesce(F.try_element_at("votes", k), F.lit(0)).alias("count"), F.xxhash64("group", k).alias("draw"), k.alias("shard")))
        asked = running_total(waiting.withColumn("to", F.array_max(votes)["shard"]), ["to"], F.xxhash64("group"), F.col("rows"), "before")
        asked = stored(asked.withColumn("granted", F.coalesce(F.col("before") + F.col("rows") <= _lookup(free, F.col("to")), F.lit(False))), "shard-groups")
        granted = asked.where("granted")
        for r in granted.groupBy("to").agg(F.sum("rows").alias("rows")).collect():
            free[r["to"]] -= r["rows"]
        found = found.union(granted.select("group", F.array("to"), F.array("rows")))
        waiting = asked.where("not granted").select("group", "rows", "votes")
    return found.union(spark.createDataFrame(homes([tuple(r) for r in waiting.collect()], free), kind))


def sharded(documents: DataFrame, shards: int = 24, order: Column | None = None) -> DataFrame:
    """Put every row of `documents` (doc_id, text, ...) into one of `shards` shards
    whose row counts differ by at most one, keeping equal texts together.

    Returns (doc_id, size, text_crc32, shard, slot); `size` is the text's UTF-8
    bytes plus 8, `slot` counts a shard's rows from 0 without gaps, in the order of
    `order`, longs spread evenly over their whole range, or else a random one. Null texts
    count as empty ones. Repeated ids are told apart by their text; rows equal in
    both are interchangeable. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    place = F.xxhash64("doc_id", F.xxhash64(text))
    rows = stored(documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                                   F.xxhash64(text).alias("group"), place.alias("place"),
                                   (F.xxhash64(place) if order is None else order).alias("order")), "shard-rows")
    total = rows.count()
    free = [total // shards + (k < total % shards) for k in range(shards)]
    placed = stored(rows.join(_group_homes(rows, free), "group", "left"), "shard-labels")
    columns = ["doc_id", "size", "text_crc32", "order", "shard"]
    whole = placed.where(F.size("ends") == 1).withColumn("shard", F.get("shards", F.lit(0)))
    split = running_total(placed.where(F.size("ends") > 1), ["group"], F.xxhash64("place"), F.lit(1), "rank")
    split = split.withColumn("shard", F.get("shards", F.size(F.filter("ends", lambda end: end <= F.col("rank")))))
    alone = running_total(placed.where("ends is null"), [], F.xxhash64("place"), F.lit(1), "rank")
    limits = constant_array([sum(free[:k + 1]) for k in range(shards)])
    alone = alone.withColumn("shard", F.size(F.filter(limits, lambda end: end <= F.col("rank"))))
    every = whole.select(columns).union(split.select(columns)).union(alone.select(columns))
    return running_total(every, ["shard"], F.col("order"), F.lit(1), "slot").drop("order").select("doc_id", "size", "text_crc32", "shard", "slot")


def sharding_job(spark, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, equal texts kept together."""
    found = sharded(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
