"""Language identification with averaged hashed subword embeddings.

Every text is the average of the embeddings of its byte 2-, 3- and 4-grams,
hashed into a fixed table; a linear softmax on top names the language. The
embeddings and the softmax are trained together by stochastic gradient
descent in numpy, on a bounded sample of labelled texts and on fragments of
them, so that short texts are known too. A part of the sample is kept back to
scale the probabilities and to set the score under which a text is rejected.

Both layers are linear, so prediction adds up one small table row per subword
of the whole text, whatever its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopdeck.llm.words import text_buffer

BUCKETS = 1 << 16
SIZES = (2, 3, 4)
PIECE_BYTES = 1 << 18
UNKNOWN = "und"

_PLAIN = np.arange(256, dtype=np.int64)
_PLAIN[65:91] += 32
_PLAIN[:65] = _PLAIN[91:97] = _PLAIN[123:128] = 32


@dataclass(frozen=True)
class LanguageModel:
    """`weights` holds each subword's share of every language's logit."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_score: float


def _subwords(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all subwords (one row per size) of texts that lie end to
    end, each set off by blanks, and the texts' offsets in them."""
    at = np.cumsum(lengths + 4) - (lengths + 4)
    plain = np.full(int(np.sum(lengths + 4)) + 4, 32, dtype=np.int64)
    plain[np.arange(len(data)) + np.repeat(at + 1 - (np.cumsum(lengths) - lengths), lengths)] = _PLAIN[data]
    total = len(plain) - 4
    found, value = [], plain[:total].copy()
    for k in range(1, max(SIZES)):
        value = value * 0x01000193 + plain[k:k + total]
        if k + 1 in SIZES:
            found.append(((value * 0x9E3779B1) >> 15) & (BUCKETS - 1))
    return np.stack(found), at


def _logits(model: LanguageModel, column: pa.Array) -> np.ndarray:
    data, offsets = text_buffer(column)
    lengths = np.diff(offsets)
    pieces = np.maximum(-(-lengths // PIECE_BYTES), 1)
    text = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[text] + number * PIECE_BYTES
    end = np.minimum(start + PIECE_BYTES, offsets[text + 1])
    sums = np.zeros((len(lengths), len(model.languages)))
    counts = np.zeros(len(lengths))
    at = 0
    while at < len(text):
        to = max(int(np.searchsorted(end, start[at] + 2 * PIECE_BYTES, side="right")), at + 1)
        buckets, firsts = _subwords(data[start[at]:end[to - 1]], (end - start)[at:to])
        added = np.zeros((buckets.shape[1], len(model.languages)), np.float32)
        for row in buckets:
            added += model.weights[row]
        np.add.at(sums, text[at:to], np.add.reduceat(added, firsts, axis=0, dtype=np.float64))
        np.add.at(counts, text[at:to], np.diff(np.append(firsts, buckets.shape[1])) * len(SIZES))
        at = to
    return sums / np.maximum(counts, 1)[:, None] + model.bias


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def _fragments(text: bytes, rng: np.random.Generator) -> list[bytes]:
    """The whole text and pieces of it, down to a word or two."""
    found = [text]
    for size in (400, 100, 40, 15):
        if len(text) > size:
            at = int(rng.integers(0, len(text) - size))
            found.append(text[at:at + size])
    return found


def train(texts: list[str], languages: list[str], dimensions: int = 16, epochs: int = 6,
          rate: float = 0.5, precision: float = 0.99, seed: int = 7) -> LanguageModel:
    """Fit a model to labelled texts. A fifth of them only calibrates it: the
    sharpness that makes probabilities honest, and the lowest score at which
    accepted texts are right at least `precision` of the time (at most 0.5)."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 1.0)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    kept_back = set(order[: len(texts) // 5].tolist())
    examples = []
    for i in order:
        if i not in kept_back:
            for part in _fragments(texts[i].encode(), rng):
                buckets = _subwords(np.frombuffer(part, np.uint8), np.array([len(part)]))[0].ravel()
                ids, counts = np.unique(buckets, return_counts=True)
                examples.append((ids, (counts / counts.sum()).astype(np.float32), names.index(languages[i])))
    embeddings = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    output = rng.normal(0, 0.1, (len(names), dimensions)).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for k in rng.permutation(len(examples)):
            ids, share, label = examples[k]
            step = np.float32(rate * (1 - done / steps))
            done += 1
            hidden = share @ embeddings[ids]
            error = _softmax((output @ hidden + bias)[None])[0]
            error[label] -= 1
            back = error @ output
            output -= step * np.outer(error, hidden)
            bias -= step * 0.1 * error
            embeddings[ids] -= step * len(SIZES) * 10 * share[:, None] * back
    model = LanguageModel(names, (embeddings @ output.T).astype(np.float32), bias, 1.0, 0.5)
    if not kept_back:
        return model
    parts = [(p, names.index(languages[i])) for i in kept_back for p in _fragments(texts[i].encode(), rng)]
    logits = _logits(model, pa.array([p.decode(errors="replace") for p, _ in parts]))
    truth = np.array([label for _, label in parts])
    loss = {s: -np.mean(np.log(_softmax(logits * s)[np.arange(len(truth)), truth] + 1e-9)) for s in 2.0 ** np.arange(-3, 4, 0.25)}
    sharpness = float(min(loss, key=loss.get))
    chances = _softmax(logits * sharpness)
    score, right = chances.max(axis=1), chances.argmax(axis=1) == truth
    least = next((t for t in np.arange(0, 0.5, 0.02) if right[score >= t].mean() >= precision), 0.5)
    return LanguageModel(names, model.weights, bias, sharpness, float(least))


def train_on(labelled: DataFrame, texts_per_language: int = 400) -> LanguageModel:
    """Fit a model to about `texts_per_language` texts of each language (that
    bound is what reaches the Spark driver, with one count per language), picked
    by a hash of the id.
    Rows without text or lang teach nothing."""
    rows = labelled.where("text is not null and lang is not null")
    shares = {r["lang"]: texts_per_language / r["count"] * 1e6 for r in rows.groupBy("lang").count().collect()}
    if not shares:
        return train([], [])
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    picked = (rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
              .select("doc_id", "lang", "text").collect())
    picked = sorted(picked, key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["lang"], r["text"]))
    return train([r["text"] for r in picked], [r["lang"] for r in picked])


def language(model: LanguageModel, spark, text: str = "text") -> Column:
    """A struct (lang, score, accepted) for a text column.

    Texts that are null or have no letter are `und` with score 0 and not
    accepted. All else gets a learned language; `accepted` says whether the
    score reaches the calibrated limit.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def predicted(column: pa.Array) -> pa.Array:
        known = shared.value
        if not known.languages:
            return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(column)), pa.array(np.zeros(len(column)))], ["lang", "score"])
        chances = _softmax(_logits(known, column) * known.sharpness)
        names = pa.array(known.languages, pa.string()).take(pa.array(chances.argmax(axis=1)))
        return pa.StructArray.from_arrays([names, pa.array(chances.max(axis=1))], ["lang", "score"])

    found = predicted(F.col(text))
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    score = F.when(lettered, found["score"]).otherwise(0.0)
    return F.struct(F.when(lettered, found["lang"]).otherwise(UNKNOWN).alias("lang"), score.alias("score"),
                    (lettered & (found["score"] >= model.least_score)).alias("accepted"))


def identified_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Every row of `documents` (doc_id, lang_pred, score, accepted), predicted from
    its text alone by a model that learns from `labelled` (doc_id, text, lang)."""
    found = documents.select("doc_id", language(train_on(labelled), documents.sparkSession).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the rows kept out of training: crc32 of the id's text, modulo `folds`, is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 2, F.lit(False))


def language_id_job(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identified_languages(documents, documents.where(~held_out(F.col("doc_id"), 4)))
    return found.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score", "accepted")
