"""Near-duplicate documents by exact n-gram Jaccard similarity.

Every text becomes its set of distinct word shingles; two texts are linked
when 100 * intersection >= percent * union. The join is exact:

1. Shingles are ordered by how common they are (a fixed-size count over all
   texts), then by hash. Two linked sets must share a shingle among the first
   few of each, so only those are indexed.
2. Every set also has a short signature: the least shingle in each of a few equal
   ranges of the hash. Among the sets with an equal part of it, one member of
   every class found so far (at first, every set) is compared with a few leaders, if
   they share enough parts. Some rounds with other leaders join almost all
   copies, at a cost in proportion to their number.
3. In each index list, sets are laid out in blocks by the class that step 2
   gave them. A block never looks at itself: what its members answer follows
   from the leader's answer. Between blocks, pairs whose sizes or positions in
   the list rule out a link are skipped, and shared shingles are counted for the
   others; only pairs that could reach the threshold are compared in full. The
   likeliest links between two classes come first; where one holds, the classes
   are one and their other pairs need no comparison.

Texts with the same set are one entry throughout, known by a 64-bit
fingerprint of the set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdeck.llm.frames import components, membership, partitions, possible_members, stored, summed_counts
from shopdeck.llm.words import mix, shingle_hashes, slices, word_hashes

COUNT_BITS = 20
#: With how many leaders of a list the others are compared, round by round. Later rounds
#: have fewer classes left, so they can afford more leaders.
LEADERS = (1, 4)
#: So many pairs of each two classes, the likeliest links, are compared before all others.
FIRST_PAIRS = 8
HOMES = 4
#: Parts of a signature; sets that share half of them are compared.
PARTS = 8
PAIRS_AT_ONCE = 1 << 20


def _cell(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _sets(batch: pa.RecordBatch, column: str, size: int):
    """The sorted distinct shingles of every text of a column."""
    for texts in slices(batch, [column]):
        words, firsts = word_hashes(texts[column])
        shingles, at = shingle_hashes(words, firsts, size)
        for i in range(len(at) - 1):
            part = np.sort(shingles[at[i]:at[i + 1]])
            yield part[np.concatenate(([True], part[1:] != part[:-1]))] if len(part) else part


def _fingerprint(shingles: np.ndarray) -> int:
    return int(mix(np.array([np.sum(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))]))[0])


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The least of the sorted shingles in each of `PARTS` equal ranges, where there is one."""
    ranges = np.arange(PARTS, dtype=np.uint64) * np.uint64((1 << 64) // PARTS)
    at = np.unique(np.searchsorted(shingles, ranges))
    return shingles[at[at < len(shingles)]]


def _least(n, percent: int):
    """The fewest shingles that a set of n shares with any set it is linked to."""
    return -(-n * percent // 100)


def shingle_commonness(texts: DataFrame, size: int) -> np.ndarray:
    """A rank per hash cell: 0 for usual shingles, more the commoner they are."""

    def count(batches):
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in (part for batch in batches for part in slices(batch, ["text"])):
            words, firsts = word_hashes(batch["text"])
            counts += np.bincount(_cell(shingle_hashes(words, firsts, size)[0]), minlength=1 << COUNT_BITS)
        return counts

    counts = summed_counts(texts.select("text"), count, 1 << COUNT_BITS, "int32")
    usual = counts.mean() + 3 * counts.mean() ** 0.5 + 1
    return np.floor(4 * np.log2(np.maximum(counts / usual, 1))).astype(np.uint8)


def _index(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Rows of three kinds: 0 a document (key: its id), 1 a list entry and 2 a part of a
    signature (key: shingle) that at least two sets share. `at` is the shingle's
    position in its set. `home` is equal for most lists that the same similar sets
    share, so that their pairs can be counted together."""
    common = texts.sparkSession.sparkContext.broadcast(shingle_commonness(texts, size))
    buckets = 4 * partitions(texts.sparkSession)
    document = np.dtype([("key", "i8"), ("set", "u8"), ("n", "u4")])
    entry = np.dtype([("key", "u4"), ("set", "u8"), ("n", "u4"), ("at", "u4")])

    def dealt(kind: int, rows: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        bucket = (mix(keys) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        rows, bucket = rows[order], bucket[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array(bucket[cuts[:-1]], pa.int32()), "kind": pa.array(np.full(len(cuts) - 1, kind), pa.int32()),
            "entries": pa.array([rows[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})

    def postings(batches):
        rank = common.value
        for batch in (part for batch in batches for part in slices(batch, ["text"])):
            rows = np.zeros(len(batch), document)
            rows["key"] = batch["doc_id"].to_numpy(zero_copy_only=False)
            seen, keys, parts = set(), {1: [], 2: []}, {1: [], 2: []}
            for i, s in enumerate(_sets(batch, "text", size)):
                if not len(s):
                    continue
                print_ = _fingerprint(s)
                rows["set"][i], rows["n"][i] = print_, len(s)
                if print_ in seen:
                    continue
                seen.add(print_)
                weight = rank[_cell(s)]
                prefix = (s[np.argsort(weight, kind="stable")] if weight.any() else s)[:len(s) - _least(len(s), percent) + 1]
                for kind, chosen in ((1, prefix), (2, _signature(s))):
                    part = np.zeros(len(chosen), entry)
                    part["key"], part["set"], part["n"], part["at"] = chosen & np.uint64(0xFFFFFFFF), print_, len(s), np.arange(len(chosen))
                    keys[kind].append(chosen)
                    parts[kind].append(part)
            yield dealt(0, rows, rows["key"].view(np.uint64))
            for kind in parts:
                if parts[kind]:
                    yield dealt(kind, np.concatenate(parts[kind]), np.concatenate(keys[kind]))

    def lists(batches):
        found: dict[int, list] = {1: [], 2: []}
        for batch in batches:
            for bucket, kind, x in zip(batch["bucket"].to_pylist(), batch["kind"].to_pylist(), batch["entries"]):
                if kind:
                    found[kind].append((bucket, np.frombuffer(x.as_buffer(), entry)))
                else:
                    x = np.frombuffer(x.as_buffer(), document)
                    yield from _rows(0, x["key"], x["set"], x["n"], np.zeros(len(x), np.uint32), x["set"])
        for kind, parts in found.items():
            if not parts:
                continue
            rows = np.concatenate([x for _, x in parts])
            key = np.repeat(np.array([b for b, _ in parts], np.uint64) << np.uint64(32), [len(x) for _, x in parts]) | rows["key"]
            order = np.lexsort((rows["set"], key))
            rows, key = rows[order], key[order]
            new = np.ones(len(rows), bool)
            new[1:] = (key[1:] != key[:-1]) | (rows["set"][1:] != rows["set"][:-1])
            rows, key = rows[new], key[new]
            shared = _shared(key)
            rows, key = rows[shared], key[shared]
            start = np.flatnonzero(np.diff(key, prepend=~key[:1]))
            least = np.repeat(rows["set"][start], np.diff(np.append(start, len(rows))))
            yield from _rows(kind, key, rows["set"], rows["n"], rows["at"], mix(least + key % np.uint64(HOMES)))

    table = (texts.select("doc_id", "text").mapInArrow(postings, "bucket int, kind int, entries binary")
             .repartition(partitions(texts.sparkSession), "bucket")
             .mapInArrow(lists, "kind int, key long, set long, n int, at int, home long"))
    return stored(table, "shingle-index")


def _rows(kind: int, key, set_, n, at, home):
    for k in range(0, len(key), 1 << 16):
        to = k + (1 << 16)
        yield pa.RecordBatch.from_pydict({
            "kind": pa.array(np.full(len(key[k:to]), kind), pa.int32()),
            "key": pa.array(key[k:to].astype(np.int64)), "set": pa.array(set_[k:to].astype(np.int64)),
            "n": pa.array(n[k:to].astype(np.int32)), "at": pa.array(at[k:to].astype(np.int32)), "home": pa.array(home[k:to].astype(np.int64))})


def _shared(keys: np.ndarray) -> np.ndarray:
    """Which entries of sorted keys have a neighbour with the same key."""
    same = keys[1:] == keys[:-1]
    return np.append(same, False) | np.insert(same, 0, False) if len(keys) else np.zeros(0, bool)


def _similar(texts: DataFrame, owners: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets that reach the threshold, by comparing them in full.
    `owners` names one document for each set; only those texts are shuffled."""
    owned = owners.select(F.col("set").alias("a"), F.col("doc_id").alias("da")), owners.select(F.col("set").alias("b"), F.col("doc_id").alias("db"))
    pairs = stored(pairs.join(owned[0], "a").join(owned[1], "b"), "pairs-to-compare")
    wanted = texts.sparkSession.sparkContext.broadcast(np.packbits(membership(pairs.select("da").union(pairs.select("db")), "da")))

    def known(batches):
        for batch in (part for batch in batches for part in slices(batch, ["text"])):
            batch = batch.filter(pa.array(possible_members(wanted.value, batch["doc_id"].to_numpy(zero_copy_only=False))))
            prints = [_fingerprint(s) if len(s) else 0 for s in _sets(batch, "text", size)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "set": pa.array(np.array(prints, np.uint64).view(np.int64)),
                                              "text": batch["text"]})

    def compared(batches):
        for batch in batches:
            keep = []
            for part in slices(batch, ["x", "y"]):
                for x, y in zip(_sets(part, "x", size), _sets(part, "y", size)):
                    both = np.sort(np.concatenate((x, y)))
                    shared = int(np.count_nonzero(both[1:] == both[:-1]))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sides = (texts.select("doc_id", "text")
             .mapInArrow(known, "doc_id long, set long, text string").groupBy("doc_id", "set").agg(F.first("text").alias("text")))
    return (pairs.join(sides.select(F.col("doc_id").alias("db"), F.col("set").alias("b"), F.col("text").alias("y")), ["db", "b"])
            .join(sides.select(F.col("doc_id").alias("da"), F.col("set").alias("a"), F.col("text").alias("x")), ["da", "a"])
            .select("a", "b", "x", "y").mapInArrow(compared, "a long, b long"))


def _joined(batches) -> list[np.ndarray] | None:
    """Index entries (key, class, set, n, at) of one task, by key, class and set."""
    parts = [[b[c].to_numpy() for c in ("key", "class", "set", "n", "at")] for b in batches]
    if not parts:
        return None
    columns = [np.concatenate(x) for x in zip(*parts)]
    order = np.lexsort((columns[2], columns[1], columns[0]))
    return [x[order] for x in columns]


def _fitting(n: np.ndarray, at: np.ndarray | None, left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of entries whose sizes and positions in the list allow a link: two
    sets share at most what lies before the shingle in both and from it on in both."""
    fits = np.minimum(n[left], n[right]) * 100 >= np.maximum(n[left], n[right]) * percent
    if at is not None:
        most = np.minimum(at[left], at[right]) + np.minimum(n[left] - at[left], n[right] - at[right])
        fits &= most * (100 + percent) >= (n[left] + n[right]) * percent
    return left[fits].astype(np.int32), right[fits].astype(np.int32)


def _counted_pairs(class_: np.ndarray, set_: np.ndarray, n: np.ndarray, left: np.ndarray, right: np.ndarray):
    """How often each two sets are a pair (`left` and `right` are places of entries)."""
    swap = set_[left] > set_[right]
    left, right = np.where(swap, right, left), np.where(swap, left, right)
    order = np.lexsort((set_[right], set_[left]))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate(([len(left) > 0], (set_[left][1:] != set_[left][:-1]) | (set_[right][1:] != set_[right][:-1]))))
    counts = np.diff(np.append(first, len(left)))
    left, right = left[first], right[first]
    for k in range(0, len(left), 1 << 16):
        l, r = left[k:k + (1 << 16)], right[k:k + (1 << 16)]
        yield pa.RecordBatch.from_pydict({
            "a": pa.array(set_[l]), "b": pa.array(set_[r]), "ca": pa.array(class_[l]), "cb": pa.array(class_[r]), "na": pa.array(n[l].astype(np.int32)),
            "nb": pa.array(n[r].astype(np.int32)), "shared": pa.array(counts[k:k + (1 << 16)].astype(np.int64))})


def _with_leaders(leaders: int, percent: int):
    def pairs(batches):
        columns = _joined(batches)
        if columns is None:
            return
        key, class_, set_, n, _ = columns
        first = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (class_[1:] != class_[:-1]))))
        key, class_, set_, n = key[first], class_[first], set_[first], n[first].astype(np.int64)
        draw = mix(class_.view(np.uint64) + np.uint64(leaders))
        order = np.lexsort((draw, key))
        start = np.flatnonzero(np.concatenate(([True], key[order][1:] != key[order][:-1])))
        end = np.append(start[1:], len(order))
        for k in range(leaders):
            start, end = start[start + k < end], end[start + k < end]
            many = end - start - k - 1
            other = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(start + k + 1, many)
            yield from _counted_pairs(class_, set_, n, *_fitting(n, None, np.repeat(order[start + k], many), order[other], percent))
    return pairs


def _between_blocks(percent: int):
    def pairs(batches):
        columns = _joined(batches)
        if columns is None:
            return
        key, class_, set_, n, place = columns
        n = n.astype(np.int64)
        end = np.searchsorted(key, key, side="right")
        block = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (class_[1:] != class_[:-1]))))
        block_end = np.repeat(np.append(block[1:], len(key)), np.diff(np.append(block, len(key))))
        many = end - block_end
        sums = np.concatenate(([0], np.cumsum(many)))
        at, found = 0, []
        while at < len(key):
            to = max(int(np.searchsorted(sums, sums[at] + PAIRS_AT_ONCE // 8, side="right")) - 1, at + 1)
            left = np.repeat(np.arange(at, to), many[at:to])
            right = np.arange(len(left)) - np.repeat(sums[at:to] - sums[at], many[at:to]) + block_end[left]
            at = to
            found.append(_fitting(n, place, left, right, percent))
            if at == len(key) or sum(len(left) for left, _ in found) >= PAIRS_AT_ONCE:
                yield from _counted_pairs(class_, set_, n, *(np.concatenate(side) for side in zip(*found)))
                found = []
    return pairs


def _shared_counts(entries: DataFrame, classes: DataFrame | None, find) -> DataFrame:
    """How many lists each pair of sets that `find` gives shares: a, b, their
    classes ca, cb and sizes na, nb, shared."""
    entries = entries.withColumn("class", F.col("set"))
    if classes is not None:
        entries = entries.join(classes, F.col("set") == F.col("id"), "left").withColumn("class", F.coalesce("component", "set"))
    return (entries.select("key", "class", "set", "n", "at", "home").repartition(partitions(entries.sparkSession), "home")
            .mapInArrow(find, "a long, b long, ca long, cb long, na int, nb int, shared long")
            .groupBy("a", "b", "ca", "cb", "na", "nb").agg(F.sum("shared").alias("shared")))


def _leader_pairs(index: DataFrame, classes: DataFrame | None, leaders: int, percent: int) -> DataFrame:
    pairs = _shared_counts(index.where("kind = 2"), classes, _with_leaders(leaders, percent))
    return pairs.where(2 * F.col("shared") >= F.least("na", "nb", F.lit(PARTS))).select("a", "b")


def _block_pairs(index: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different classes that share enough of their first shingles to be
    able to reach the threshold."""
    pairs = _shared_counts(index.where("kind = 1"), classes, _between_blocks(percent))
    rest = F.ceil(F.greatest("na", "nb") * percent / 100) - 1
    return pairs.where(F.col("shared") + rest >= F.ceil((F.col("na") + F.col("nb")) * percent / (100 + percent)))


def _likeliest(pairs: DataFrame) -> DataFrame:
    """Of all pairs between two classes, a few that share most of their first shingles."""
    classes = F.least("ca", "cb").alias("low"), F.greatest("ca", "cb").alias("high")
    part = F.pmod(F.xxhash64("a", "b"), F.lit(FIRST_PAIRS)).alias("part")
    return pairs.groupBy(*classes, part).agg(F.max(F.struct(F.col("shared") / F.greatest("na", "nb"), "a", "b")).alias("p")).select("p.a", "p.b")


def near_duplicate_classes(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Classes of documents connected by n-gram Jaccard links.

    Takes (doc_id, text, ...); returns (doc_id, n_shingles, component_id), one
    row per input row. `component_id` is the smallest doc_id that links reach.
    Null, empty and blank texts have no shingles and are linked with nothing;
    a text shorter than `size` words is one shingle. A row without doc_id is
    returned with its count and no component. Rows that repeat a doc_id are
    returned as often as they came; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    unnamed = texts.where("doc_id is null")
    texts = texts.where("doc_id is not null")
    index = _index(texts, size, percent)
    rows = index.where("kind = 0").select(F.col("key").alias("doc_id"), "set", "n")
    owners = stored(rows.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id")), "set-owners")

    links, classes = None, None
    for leaders in (*LEADERS, None):
        pairs = _leader_pairs(index, classes, leaders, percent) if leaders else _likeliest(_block_pairs(index, classes, percent))
        found = stored(_similar(texts, owners, pairs, size, percent), "first-links")
        links = found if links is None else links.union(found)
        classes = stored(components(links), "set-classes")
    pairs = _block_pairs(index, classes, percent).select("a", "b")
    links = classes.select(F.col("id").alias("a"), F.col("component").alias("b")).union(_similar(texts, owners, pairs, size, percent))

    named = owners.withColumnRenamed("doc_id", "owner")
    links = (links.join(named.withColumnRenamed("set", "a"), "a").withColumnRenamed("owner", "oa")
             .join(named.withColumnRenamed("set", "b"), "b").select(F.col("oa").alias("a"), F.col("owner").alias("b")))
    classes = owners.join(components(links), F.col("doc_id") == F.col("id"), "left").select(
        "set", F.coalesce("component", "doc_id").alias("component_id"))
    named_rows = rows.join(classes, "set", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    counted = unnamed.select("doc_id", "text").mapInArrow(_counted(size), "doc_id long, n_shingles long")
    return named_rows.union(counted.withColumn("component_id", F.lit(None).cast("long")))


def _counted(size: int):
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_shingles": pa.array([len(s) for s in _sets(batch, "text", size)], pa.int64())})
    return count


def jaccard_join_job(spark, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, similarity 0.75."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
