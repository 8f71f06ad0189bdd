"""Language-model scores from a weighted backoff automaton.

All words, pairs and triples of the training texts are counted and become arcs of
an automaton, however rare they are. A context's counts are smoothed by its shorter suffix,
whose share is that of `PRIOR` further occurrences; n-grams that never follow a
context are reached over its failure arc.

The whole automaton is as large as the corpus and is never put together. Texts are dealt
into batches of a few megabytes. Each batch asks for the corpus counts of its own
n-grams, which tasks add up by ranges of their hashes. The answers say which arc every word
of the batch takes and what it weighs, so all words are scored at once. The most
frequent words, up to 2**20, are known to all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdeck.llm.frames import partitions, stored
from shopdeck.llm.language_id import held_out
from shopdeck.llm.words import mix, shingle_hashes, word_hashes

STATE_BITS = 20
DISCOUNT = 0.75
#: How many occurrences the shorter suffix counts for after one word and after two.
PRIOR = (500.0, 20.0)
BATCH_BYTES = 1 << 22
END = np.uint64(0x7E57AB1E0FE11D0F)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's words and of the end that follows them, and text offsets."""
    words, firsts = word_hashes(column)
    return np.insert(words, firsts[1:], END), firsts + np.arange(len(firsts))


class Lexicon:
    """Numbers of kept words. The words are evenly spread hashes, so their leading bits
    tell almost exactly where each one stands among the sorted ones."""

    def __init__(self, words: np.ndarray):
        self.words = np.append(words, np.uint64(2**64 - 1))
        self.slots = np.searchsorted(words, np.arange(1 << STATE_BITS, dtype=np.uint64) << np.uint64(64 - STATE_BITS)).astype(np.int32)

    def __len__(self) -> int:
        return len(self.words) - 1

    def __iter__(self):
        return iter(self.words[:-1])

    def numbers(self, stream: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for those not kept."""
        at = self.slots[stream >> np.uint64(64 - STATE_BITS)]
        behind = np.flatnonzero(self.words[at] < stream)
        while len(behind):
            at[behind] += 1
            behind = behind[self.words[at[behind]] < stream[behind]]
        return np.where((self.words[at] == stream) & (at < len(self)), at, -1).astype(np.int64)


@dataclass(frozen=True)
class Ngrams:
    """The n-grams of a batch of texts. `number` is each word's number among the most frequent
    ones, or -1. `keys` are the sorted 56-bit hashes of rare words, pairs and triples; `rare`,
    `pairs` and `triples` say where each occurrence's key stands there."""

    firsts: np.ndarray
    number: np.ndarray
    keys: np.ndarray
    rare: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray

    def ends(self) -> tuple[np.ndarray, np.ndarray]:
        """At which words the pairs and the triples end."""
        leads = np.zeros(len(self.number) + 1, bool)
        leads[self.firsts] = True
        second = np.insert(leads[:-1], 0, True)[:-1]
        return np.flatnonzero(~leads[:-1]), np.flatnonzero(~leads[:-1] & ~second)

    def occurrences(self, chosen: np.ndarray) -> np.ndarray:
        """How often each key occurs in the chosen texts."""
        chosen = np.repeat(chosen, np.diff(self.firsts))
        pairs, triples = self.ends()
        return sum(np.bincount(at[of], minlength=len(self.keys)) for at, of in (
            (self.rare, chosen[self.number < 0]), (self.pairs, chosen[pairs]), (self.triples, chosen[triples])))


@dataclass(frozen=True)
class Automaton:
    """The root, with an arc for each of the most frequent words, and the rules by which counts
    weigh all other arcs. `ones` are the words' counts."""

    words: Lexicon
    ones: np.ndarray
    total: int
    distinct: int

    def ngrams(self, stream: np.ndarray, firsts: np.ndarray) -> Ngrams:
        number = self.words.numbers(stream)
        parts = [stream[number < 0], *(shingle_hashes(stream, firsts, size, False)[0] for size in (2, 3))]
        keys, at = np.unique(np.concatenate(parts) >> np.uint64(8), return_inverse=True)
        return Ngrams(firsts, number, keys, *np.split(at, np.cumsum([len(x) for x in parts[:2]])))

    def word_counts(self, found: Ngrams, counts: np.ndarray) -> np.ndarray:
        """The corpus count of every word, given those of the batch's keys."""
        ones = np.append(self.ones, 0)[found.number]
        ones[found.number < 0] = counts[found.rare]
        return ones

    def walk(self, found: Ngrams, counts: np.ndarray) -> np.ndarray:
        """The log10 probability of each text, given the corpus counts of the batch's keys."""
        ones = self.word_counts(found, counts)
        chance = np.where(ones > 0, ones - DISCOUNT, DISCOUNT * self.distinct) / self.total
        pairs, triples = found.ends()
        twos = np.zeros(len(ones), np.int64)
        twos[pairs] = counts[found.pairs]
        chance[pairs] = (twos[pairs] + PRIOR[0] * chance[pairs]) / (ones[pairs - 1] + PRIOR[0])
        chance[triples] = (counts[found.triples] + PRIOR[1] * chance[triples]) / (twos[triples - 1] + PRIOR[1])
        return np.add.reduceat(np.log10(chance), found.firsts[:-1])

    def score(self, stream: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The log10 probability of each text where nothing but the root's arcs is known."""
        found = self.ngrams(stream, firsts)
        return self.walk(found, np.zeros(len(found.keys), np.int64))


def _packed_counts(keys: np.ndarray, counts: np.ndarray, buckets: int):
    bucket = (mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    keys, counts, bucket = keys[order], counts[order].astype(np.int64), bucket[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array(bucket[cuts[:-1]], pa.int32()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        "counts": pa.array([counts[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})


def _unique(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([len(keys) > 0], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts[:0]


def counted(texts: DataFrame, keys_of) -> DataFrame:
    """Corpus counts (key, count) of the long keys that `keys_of` finds in a text column.
    Each batch is added up before the shuffle, and travels as packed arrays."""
    buckets = 4 * partitions(texts.sparkSession)

    def partial(batches):
        for batch in batches:
            keys = keys_of(batch["text"])
            yield _packed_counts(*_unique(keys, np.ones(len(keys), np.int64)), buckets)

    def total(batches):
        parts = [(np.frombuffer(k.as_buffer(), np.int64), np.frombuffer(c.as_buffer(), np.int64))
                 for batch in batches for k, c in zip(batch["keys"], batch["counts"])]
        if parts:
            keys, counts = _unique(*(np.concatenate(x) for x in zip(*parts)))
            for at in range(0, len(keys), 1 << 18):
                yield pa.RecordBatch.from_pydict({"key": keys[at:at + (1 << 18)], "count": counts[at:at + (1 << 18)]})

    return (texts.select("text").mapInArrow(partial, "bucket int, keys binary, counts binary")
            .repartition(partitions(texts.sparkSession), "bucket").mapInArrow(total, "key long, count long"))


def _kept(counts: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys that reach a share of the corpus, at most 2**20 of them by that share, sorted."""
    table = counts.where(F.col("count") >= least).toArrow()
    keys, found = table["key"].to_numpy(), table["count"].to_numpy()
    order = np.argsort(keys.view(np.uint64))
    return keys[order], found[order].astype(float)


def _least_count(words: DataFrame, least: float) -> float:
    """The lowest count, in steps of a quarter power of two, that at most 2**20 - 2 words reach."""
    steps = [least * 2 ** (-k / 4) for k in range(1 + int(4 * np.log2(least)))] + [1.0]
    reached = words.agg(*[F.count_if(F.col("count") >= step) for step in steps]).first()
    return min(step for step, n in zip(steps, reached) if n <= (1 << STATE_BITS) - 2)


def build(training: DataFrame, words: DataFrame, total: int, distinct: int) -> Automaton:
    """The automaton's root, with arcs for the most frequent of the training texts' words."""
    keys, ones = _kept(words, _least_count(words, max(total / ((1 << STATE_BITS) - 2), 1)))
    return Automaton(Lexicon(keys.view(np.uint64)), ones.astype(np.int64), total, distinct)


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers in few bytes, if most are small: all first bytes lie together, then all second ones."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray, sizes: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(pa.decompress(x.as_buffer(), 8 * n, "zstd"), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
            for x, n in zip(column, sizes.to_pylist())]


def scored(documents: DataFrame, training: DataFrame | Column) -> DataFrame:
    """Score every row of `documents` (doc_id, text) by a model of `training`: other rows
    (doc_id, text), or a condition that tells from which of the documents to learn.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one word
    probabilities) and score (the automaton's), both log10 sums over a text's words
    and its end. A word outside the training texts counts as the one unknown word.
    Null and blank texts are an end alone. Repeated rows get equal scores; other
    columns are ignored. Without training texts every score is 0.
    """
    spark = documents.sparkSession
    if isinstance(training, DataFrame):
        rows = documents.select("doc_id", "text", F.lit(False).alias("learned"), F.lit(True).alias("wanted")).union(
            training.select("doc_id", "text", F.lit(True), F.lit(False)))
    else:
        rows = documents.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("learned"), F.lit(True).alias("wanted"))
    learned = rows.where("learned").select("text")
    words = stored(counted(learned, lambda column: tokens(column)[0].view(np.int64)), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    if not total:
        empty = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")) + 1
        return rows.select("doc_id", empty.cast("long").alias("n_tokens"), F.lit(0).cast("long").alias("n_known"),
                           F.lit(0).cast("long").alias("train_tokens"), F.lit(0.0).alias("base_score"), F.lit(0.0).alias("score"))
    model = spark.sparkContext.broadcast(build(learned, words, total, distinct))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 4 * partitions(spark)
    batches = rows.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 + size // BATCH_BYTES))).groupBy("batch")

    def asked(texts: pa.Table) -> pa.Table:
        found = model.value.ngrams(*tokens(texts["text"]))
        counts = found.occurrences(texts["learned"].to_numpy())
        bucket = ((found.keys >> np.uint64(24)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
        parts = list(zip(cuts[:-1], cuts[1:]))
        return pa.table({"batch": pa.array([texts["batch"][0].as_py()] * len(parts), pa.int64()), "bucket": bucket[cuts[:-1]],
                         "size": np.diff(cuts), "steps": pa.array([_packed(np.diff(found.keys[a:b], prepend=np.uint64(0))) for a, b in parts], pa.binary()),
                         "counts": pa.array([_packed(counts[a:b]) for a, b in parts], pa.binary())})

    def answered(asks: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(steps) for steps in _unpacked(asks["steps"], asks["size"])])
        _, at = np.unique(keys, return_inverse=True)
        sums = np.bincount(at, np.concatenate(_unpacked(asks["counts"], asks["size"]))).astype(np.int64)
        ends = np.cumsum(asks["size"].to_numpy())
        return asks.select(["batch", "bucket", "size"]).append_column(
            "counts", pa.array([_packed(sums[at[a:b]]) for a, b in zip(np.insert(ends, 0, 0), ends)], pa.binary()))

    def walked(texts: pa.Table, answers: pa.Table) -> pa.Table:
        found = model.value.ngrams(*tokens(texts["text"]))
        answers = answers.sort_by("bucket")
        counts = np.concatenate([np.zeros(0, np.int64), *_unpacked(answers["counts"], answers["size"])])
        ones, starts = model.value.word_counts(found, counts), found.firsts[:-1]
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": np.diff(found.firsts), "n_known": np.add.reduceat((ones > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(texts), total), "base_score": np.add.reduceat(np.log10((ones + 1) / (total + distinct + 1)), starts),
            "score": model.value.walk(found, counts)}).filter(texts["wanted"])

    answers = (batches.applyInArrow(asked, "batch long, bucket int, size long, steps binary, counts binary")
               .groupBy("bucket").applyInArrow(answered, "batch long, bucket int, size long, counts binary"))
    return batches.cogroup(answers.groupBy("batch")).applyInArrow(
        walked, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def language_model_job(spark, data_dir: str) -> DataFrame:
    """Scores of all documents by a model learned from six sevenths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = held_out(F.col("doc_id"), 7)
    found = scored(documents, ~out)
    return found.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
