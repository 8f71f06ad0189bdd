"""Steps that several operators share: tables written to the shared folder,
fixed-size sketches summed over all rows, connected components and running
totals over groups of any size."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shopdeck.llm.words import mix
from shopdeck.plans.storage import checkpoint_dir

FILTER_BITS = 23


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new, unused path below the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of `df`, written once to the shared folder and read from there,
    so that later steps neither repeat the work nor depend on one executor."""
    spark, path = df.sparkSession, shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def summed_counts(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], cells: int,
                  dtype: str = "int64") -> np.ndarray:
    """Add up one array of `cells` counts per task. `cells` is fixed, so what
    travels and what reaches the Spark driver never grows with the rows."""
    slices = 64
    width = -(-cells // slices)

    def partial(batches):
        total = count(batches).astype(dtype)
        parts = [(k, total[k * width:(k + 1) * width]) for k in range(slices)]
        parts = [(k, x) for k, x in parts if x.any()]
        yield pa.RecordBatch.from_pydict({"slice": pa.array([k for k, _ in parts], pa.int32()),
                                          "counts": pa.array([x.tobytes() for _, x in parts], pa.binary())})

    def total(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, x in zip(batch["slice"].to_pylist(), batch["counts"]):
                x = np.frombuffer(x.as_buffer(), dtype)
                sums[k] = sums[k] + x if k in sums else x
        yield pa.RecordBatch.from_pydict({"slice": pa.array(list(sums), pa.int32()),
                                          "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    schema = "slice int, counts binary"
    found = df.mapInArrow(partial, schema).repartition(slices // 4, "slice").mapInArrow(total, schema).collect()
    result = np.zeros(cells, dtype)
    for row in found:
        x = np.frombuffer(row["counts"], dtype)
        result[row["slice"] * width:row["slice"] * width + len(x)] = x
    return result


def filter_cells(values: np.ndarray) -> np.ndarray:
    return (mix(values.astype(np.int64).view(np.uint64)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def membership(df: DataFrame, column: str) -> np.ndarray:
    """A fixed-size table of flags that holds true for every value of an integer
    column (and for some others): a cheap first sieve before an exact join."""

    def count(batches):
        seen = np.zeros(1 << FILTER_BITS, dtype=np.uint8)
        for batch in batches:
            seen[filter_cells(batch[0].drop_null().to_numpy(zero_copy_only=False))] = 1
        return np.packbits(seen)

    def merged(batches):
        return count(batches)

    packed = (df.select(F.col(column).cast("long")).distinct().coalesce(8))
    bits = summed_bits(packed, merged, (1 << FILTER_BITS) // 8)
    return np.unpackbits(bits).astype(bool)


def possible_members(packed: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Like `possible_member`, for rows that a task holds already: `packed` are the flags
    as bits, which are looked up where they lie."""
    cells = filter_cells(values)
    return (packed[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)


def possible_member(spark: SparkSession, flags: np.ndarray, value: Column) -> Column:
    """False only where an integer value is surely not among those that `flags` holds."""
    shared = spark.sparkContext.broadcast(np.packbits(flags))

    @F.arrow_udf("boolean")
    def flagged(values: pa.Array) -> pa.Array:
        return pa.array(possible_members(shared.value, values.fill_null(0).to_numpy(zero_copy_only=False)))

    return flagged(value)


def summed_bits(df: DataFrame, count: Callable, size: int) -> np.ndarray:
    """The bitwise union of one fixed-size bit table per task."""

    def partial(batches):
        yield pa.RecordBatch.from_pydict({"bits": pa.array([count(batches).tobytes()], pa.binary())})

    result = np.zeros(size, np.uint8)
    for row in df.mapInArrow(partial, "bits binary").toLocalIterator():
        result |= np.frombuffer(row["bits"], np.uint8)
    return result


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b) between long ids: one row (id, component)
    per linked id, `component` being the smallest id that it reaches.

    Each round points every id at the smallest id next to it, first from the
    larger and then from the smaller side, which keeps the number of links and
    shortens paths, until nothing changes. Minima are combined before each
    shuffle, so an id with very many links is no burden on one task.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (edges.join(smallest.withColumnRenamed("a", "b"), "b").select("a", "m")
                 .union(smallest.select("a", "m")).where("a <> m").distinct())
        least = large.groupBy("a").agg(F.min("m").alias("low"))
        small = (large.join(least, "a").select(F.col("m").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def running_total(df: DataFrame, group: list[str], order: Column, value: Column, name: str,
                  cells: int = 256) -> DataFrame:
    """Add `name`: the total of `value` over the group's rows before this one, in
    order of the long `order`, which must be spread evenly (a hash).

    A group is cut into `cells` ranges of the order; their totals are added up
    first, so the rows of one large group are spread over many tasks.
    """
    width = (1 << 63) // cells * 2
    df = (df.withColumn("_order", order).withColumn("_value", value.cast("long"))
          .withColumn("_cell", F.floor(F.col("_order") / F.lit(float(width))).cast("int")))
    keys = [F.col(c) for c in group]
    totals = df.groupBy(*group, "_cell").agg(F.sum("_value").alias("_sum"))
    ahead = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_start", F.coalesce(F.sum("_sum").over(ahead), F.lit(0))).drop("_sum")
    within = Window.partitionBy(*keys, "_cell").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*group, "_cell"]]
    joined = df.alias("l").join(totals.alias("r"), same)
    return joined.select("l.*", (F.col("l._within") + F.col("r._start")).alias(name)).drop(
        "_order", "_value", "_cell", "_within")


def written_order(df: DataFrame, name: str) -> DataFrame:
    """Add `name` to rows read from Parquet files: longs that rise in the order in which
    Spark wrote the rows, spread evenly over their whole range. One row per file
    reaches the Spark driver."""
    df = df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = sorted(map(tuple, df.groupBy("_file").count().collect()), key=lambda f: (len(f[0]), f[0]))
    ends = list(accumulate(n for _, n in counts))
    total = ends[-1] if ends else 0
    files = df.sparkSession.createDataFrame([(file, end - n) for (file, n), end in zip(counts, ends)], "_file string, _start long")
    step = ((1 << 63) - 1) // (total // 2 + 1)
    rank = F.col("_start") + F.col("_row") - total // 2
    return df.join(F.broadcast(files), "_file").withColumn(name, rank * F.lit(step)).drop("_file", "_row", "_start")


def constant_array(values: list[int]) -> Column:
    """A list of longs as one constant, worked out once when the query is planned."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def range_number(rows: DataFrame, key: Column, ranges: int) -> tuple[Column, int]:
    """Number the rows by ranges of a long key, the highest keys first, so that ranges
    hold about equally many rows; also how many ranges there are at most."""
    shares = [k / ranges for k in range(1, ranges)] or [0.5]
    bounds = rows.agg(F.percentile_approx(key, shares, 100 * ranges).alias("b")).first()["b"] or [0]
    bounds = sorted(set(bounds), reverse=True)
    limits, steps = constant_array(bounds), [1 << k for k in reversed(range(len(bounds).bit_length()))]
    number = F.aggregate(constant_array(steps), F.lit(0).cast("long"), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(limits, (at + step - 1).cast("int")) > key), at + step).otherwise(at))
    return number.cast("int"), len(bounds) + 1


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """The rows of `df`, stored in `order` (ascending, nulls first), with their number
    from 0 on as `row`. No group meets in one task. One row per file reaches the
    Spark driver."""
    rows = stored(df.orderBy(*[F.col(c).asc_nulls_first() for c in order]), name)
    rows = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    counts = sorted(map(tuple, rows.groupBy("_file").count().collect()), key=lambda f: (len(f[0]), f[0]))
    starts = accumulate((n for _, n in counts), initial=0)
    files = df.sparkSession.createDataFrame([(file, start) for (file, _), start in zip(counts, starts)], "_file string, _start long")
    return rows.join(F.broadcast(files), "_file").select(*df.columns, (F.col("_start") + F.col("_row")).alias("row"))


def joined_sha256(df: DataFrame, key: str, order: str, text: str, separator: str = "") -> DataFrame:
    """One row (`key`, sha256) per key: the digest of its texts, joined in order. The texts
    stream through sorted, so memory doesn't grow with a key's rows. Null keys are one key."""

    def digests(batches):
        key_now, digest = None, None
        for batch in batches:
            keys, values = [], []
            for k, piece in zip(batch[0].to_pylist(), batch[1]):
                if digest is None or k != key_now:
                    if digest is not None:
                        keys.append(key_now)
                        values.append(digest.hexdigest())
                    key_now, digest = k, hashlib.sha256()
                else:
                    digest.update(separator.encode())
                digest.update(piece.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch[0].type), pa.array(values, pa.string())], [key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key_now], batch[0].type), pa.array([digest.hexdigest()])], [key, "sha256"])

    sorted_texts = df.select(key, order, text).repartition(key).sortWithinPartitions(key, order).select(key, text)
    return sorted_texts.mapInArrow(digests, f"{key} {df.schema[key].dataType.simpleString()}, sha256 string")
