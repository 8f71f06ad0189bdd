"""Exact removal of long repeated substrings with a logarithmic index family.

A byte goes when it lies in a string of `length` bytes that also starts
earlier in the corpus. Suffixes are sampled so that every such string holds
one, at the same place in every copy: the least fingerprint among the short
strings inside it. The sampled suffixes of each batch are sorted and scanned
against the levels of the family, sorted arrays whose sizes grow
geometrically; what is new becomes a level of its own, and levels of like size
merge.

First whole neighbourhoods of sampled suffixes are compared: where one came
before, all strings around it did. Only where the same suffix has different
neighbours, at the edges of repeated passages, is every string looked up by
itself. Work is dealt out by suffix, after each batch has settled its own
repeats, so a passage that very many documents share stays small; the strings
around a suffix with very many different neighbourhoods are dealt out one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdeck.llm.frames import partitions, stored
from shopdeck.llm.words import mix, powers, text_buffer

SAMPLED = 32
CHUNK = 1 << 20
CROWDED = 4096
#: A key's top 24 bits are the suffix's own, `more` holds 32 further ones: with 56 bits, different
#: suffixes stay apart however many there are.
SUFFIX = np.uint64(0xFFFFFF0000000000)
ENTRY = np.dtype([("key", "u8"), ("more", "u4"), ("doc", "i8"), ("start", "u4"), ("strings", "u1")])


_EXACT_VALUES = mix(np.arange(1000, 1256, dtype=np.uint64))


class IndexFamily:
    """Sorted levels of keys, each with the first place where it occurs.

    Batches must come in corpus order. `add` tells which rows of a batch repeat
    a key of an earlier row, in the batch or in any level."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, rows: np.ndarray) -> np.ndarray:
        order = np.argsort(rows["key"], kind="stable")
        level = rows[order]
        repeat = np.zeros(len(rows), bool)
        repeat[1:] = level["key"][1:] == level["key"][:-1]
        for other in self.levels:
            at = np.minimum(np.searchsorted(other["key"], level["key"]), len(other) - 1)
            repeat |= other["key"][at] == level["key"]
        level = level[~repeat]
        while self.levels and len(self.levels[-1]) <= 2 * len(level):
            level = self._merged(self.levels.pop(), level)
        if len(level):
            self.levels.append(level)
        found = np.empty(len(rows), bool)
        found[order] = repeat
        return found

    @staticmethod
    def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.insert(a, np.searchsorted(a["key"], b["key"]), b)

    def all(self) -> np.ndarray:
        return np.concatenate([np.zeros(0, ENTRY), *self.levels])


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers(max(len(data), CHUNK) + 256)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_EXACT_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums, down


def sampled_suffixes(data: np.ndarray, length: int, base: int = 0) -> np.ndarray:
    """For a piece of text: its sampled suffixes, with the strings of `length` bytes
    around each (first start and number) and a key for that whole neighbourhood."""
    strings = len(data) - length + 1
    if strings <= 0:
        return np.zeros(0, ENTRY)
    sums, down = _sums(data)
    grams = mix((sums[SAMPLED:] - sums[:-SAMPLED]) * down[:len(data) - SAMPLED + 1])
    least = (grams & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - SAMPLED + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:strings], least[width - span:width - span + strings])
    at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    end = np.append(first[1:], strings)
    at = at[first]
    rows = np.zeros(len(first), ENTRY)
    around = mix((sums[end + length - 1] - sums[first]) * down[first])
    around = mix(around + (at - first).astype(np.uint64) * np.uint64(1 << 32) + (end - first).astype(np.uint64))
    own = mix(grams[at])
    rows["key"], rows["more"] = (own & SUFFIX) | (around & ~SUFFIX), own & np.uint64(0xFFFFFFFF)
    rows["start"], rows["strings"] = first + base, end - first
    return rows


def suffixes(rows: np.ndarray) -> np.ndarray:
    """Which suffix each neighbourhood lies around."""
    return (rows["key"] & SUFFIX) | (rows["more"].astype(np.uint64) << np.uint64(8))


def string_keys(data: np.ndarray, length: int) -> np.ndarray:
    """A key for every string of `length` bytes of a piece of text."""
    sums, down = _sums(data)
    return mix((sums[length:] - sums[:-length]) * down[:max(len(data) - length + 1, 0)])


def _packed(rows: np.ndarray, kind: int, by: np.ndarray, buckets: int, data: list[bytes] | None = None) -> pa.RecordBatch:
    """Rows as one binary per bucket, with the bytes that belong to them, if any."""
    bucket = (mix(by) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    rows, bucket = rows[order], bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
    blobs = [b"".join(data[k] for k in order[a:b]) if data else None for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(bucket[cuts[:-1]], pa.int32()), "kind": pa.array(np.full(len(cuts) - 1, kind, np.int32)),
        "rows": pa.array([rows[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()), "bytes": pa.array(blobs, pa.binary())})


def _in_order(rows: np.ndarray) -> np.ndarray:
    return rows[np.lexsort((rows["start"], rows["doc"]))]


def _ends(rows: np.ndarray, length: int) -> np.ndarray:
    return rows["start"].astype(np.int64) + rows["strings"] + (length - 1)


def _batch(kind: int, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "kind": pa.array(np.full(len(rows), kind, np.int32)), "doc_id": pa.array(rows["doc"]), "start": pa.array(start.astype(np.int64)),
        "end": pa.array(end), "suffix": pa.array(suffixes(rows).view(np.int64))})


def _removed(rows: np.ndarray, length: int) -> pa.RecordBatch:
    """Repeated strings as byte spans, overlapping neighbours joined."""
    rows = _in_order(rows)
    ends = _ends(rows, length)
    new = np.ones(len(rows), bool)
    new[1:] = (rows["doc"][1:] != rows["doc"][:-1]) | (rows["start"][1:] > ends[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(rows))[:len(first)] - 1
    return _batch(REMOVED, rows[first], rows["start"][first], ends[last])


def _strings_of(rows: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Every string of the neighbourhoods whose bytes lie end to end in `data`."""
    keys, strings = string_keys(data, length), rows["strings"].astype(np.int64)
    row = np.repeat(np.arange(len(rows)), strings)
    number = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    sizes = strings + length - 1
    found = np.zeros(len(row), ENTRY)
    found["key"] = keys[(np.cumsum(sizes) - sizes)[row] + number]
    found["doc"], found["start"], found["strings"] = rows["doc"][row], rows["start"][row] + number, 1
    return found


REMOVED, EDGE, CROWDED_EDGE = 0, 1, 2


def _repeats(dealt: DataFrame, length: int, edges: bool) -> DataFrame:
    """Spans of what came before; with `edges`, also the first neighbourhoods of every
    suffix that has several."""

    def looked_up(batches):
        rows, local = [np.zeros(0, ENTRY)], [np.zeros(0, ENTRY)]
        for batch in batches:
            for kind, x, data in zip(batch["kind"].to_pylist(), batch["rows"], batch["bytes"]):
                x = np.frombuffer(x.as_buffer(), ENTRY)
                if data.is_valid:
                    x = _strings_of(x, np.frombuffer(data.as_buffer(), np.uint8), length)
                (rows if kind else local).append(x)
        rows, family = _in_order(np.concatenate(rows)), IndexFamily()
        repeat = np.concatenate([np.zeros(0, bool), *(family.add(rows[k:k + (1 << 16)]) for k in range(0, len(rows), 1 << 16))])
        yield _removed(np.concatenate((*local, rows[repeat])), length)
        if edges:
            rows = family.all()
            rows = rows[np.argsort(suffixes(rows))]
            suffix = suffixes(rows)
            first = np.flatnonzero(np.diff(suffix, prepend=~suffix[:1]))
            many = np.diff(np.append(first, len(rows)))
            many = np.repeat(many, many)
            for kind, chosen in ((EDGE, (many > 1) & (many <= CROWDED)), (CROWDED_EDGE, many > CROWDED)):
                yield _batch(kind, rows[chosen], rows["start"][chosen], _ends(rows[chosen], length))

    spark = dealt.sparkSession
    return dealt.repartition(partitions(spark), "bucket").mapInArrow(
        looked_up, "kind int, doc_id long, start long, end long, suffix long")


def _settled(rows: np.ndarray, mask: np.uint64, buckets: int):
    """Settle a batch's own repeats, so that only first places travel for comparison."""
    rows = _in_order(rows)
    repeat = IndexFamily().add(rows)
    yield _packed(rows[~repeat], 1, rows["key"][~repeat] & mask, buckets)
    yield _packed(rows[repeat], 0, rows["key"][repeat], buckets)


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Byte spans (doc_id, start, end) of strings of `length` bytes that start earlier too."""
    spark = texts.sparkSession
    buckets, packed = 4 * partitions(spark), "bucket int, kind int, rows binary, bytes binary"

    def neighbourhoods(batches):
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            parts = [np.zeros(0, ENTRY)]
            for doc, a, b in zip(batch["doc_id"].to_pylist(), offsets[:-1], offsets[1:]):
                for at in range(0, max(b - a - length + 1, 0), CHUNK):
                    parts.append(sampled_suffixes(data[a + at:min(a + at + CHUNK + length - 1, b)], length, at))
                    parts[-1]["doc"] = doc
            yield from _settled(np.concatenate(parts), SUFFIX, buckets)

    found = stored(_repeats(texts.mapInArrow(neighbourhoods, packed), length, True), "repeated-neighbourhoods")
    edges = found.where(F.col("kind") != REMOVED).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end", "suffix", "kind")).alias("edges"))

    def strings(batches):
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            many = np.diff(batch["edges"].offsets.to_numpy())
            flat = batch["edges"].flatten()
            start, end, suffix, kind = (flat.field(k).to_numpy() for k in ("start", "end", "suffix", "kind"))
            rows = np.zeros(len(flat), ENTRY)
            rows["doc"], rows["start"] = np.repeat(batch["doc_id"].to_numpy(), many), start
            rows["strings"] = end - start - (length - 1)
            low = np.repeat(offsets[:-1], many)
            pieces = [data[a:b].tobytes() for a, b in zip(low + start, low + end)]
            plain = np.flatnonzero(kind == EDGE)
            yield _packed(rows[plain], 1, suffix[plain].view(np.uint64), buckets, [pieces[k] for k in plain] or None)
            crowded = np.flatnonzero(kind == CROWDED_EDGE)
            if len(crowded):
                joined = np.frombuffer(b"".join(pieces[k] for k in crowded), np.uint8)
                yield from _settled(_strings_of(rows[crowded], joined, length), ~np.uint64(0), buckets)

    single = _repeats(texts.join(edges, "doc_id").select("doc_id", "text", "edges").mapInArrow(strings, packed), length, False)
    return found.where(F.col("kind") == REMOVED).union(single).select("doc_id", "start", "end")


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Every row of `documents` (doc_id, text) without the bytes that an earlier string
    of `length` bytes covers: doc_id, n_bytes, n_removed, n_spans and `kept` (binary, as
    a cut may fall inside a character).

    Earlier means a smaller doc_id, or the same document and an earlier start; all
    strings are judged on the input. Null texts count as empty and keep nothing.
    Rows without doc_id are returned whole and take part in no comparison; rows that
    repeat a doc_id count as one document. Other columns are ignored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spans = (repeated_spans(rows.where("doc_id is not null"), length).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "end")).alias("spans")))

    def cut(batches):
        for batch in batches:
            data, offsets = text_buffer(batch["text"])
            counts, kept = [], []
            for a, b, spans_ in zip(offsets[:-1], offsets[1:], batch["spans"]):
                steps = np.zeros(b - a + 1, np.int32)
                if spans_.is_valid:
                    np.add.at(steps, spans_.values.field("start").to_numpy(), 1)
                    np.add.at(steps, spans_.values.field("end").to_numpy(), -1)
                gone = np.cumsum(steps)[:-1] > 0
                counts.append((b - a, int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())))
                kept.append(data[a:b][~gone].tobytes())
            sizes = list(zip(*counts)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in sizes), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def substring_index_job(spark, data_dir: str) -> DataFrame:
    """What repeated strings of 100 bytes take from every document."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
