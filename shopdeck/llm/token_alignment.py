"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the
same byte, a group closes; tokens whose bytes overlap are linked.

A very long text is cut into byte ranges that separate tasks work on. A range's
fragment has an open head (tokens up to the first common end, as their group may
have begun earlier), its closed groups, and an open tail. Two neighbouring fragments
join into one by closing what the left tail and the right head make together. The
joining is associative, so a document's fragments are merged as a tree.

Tokens never reach over a space that follows another character, in either
tokenizer. So words are encoded once each, and a range needs only the words at
its edges in full.
"""

from __future__ import annotations

import os
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopdeck.llm.frames import stored

RANGE_BYTES = 1 << 18
FAN = 16
LEVELS = 4  # FAN ** LEVELS ranges are more than one row's text can have
WORDS_FROM = 3 << 21  # characters whose distinct words are encoded together
ROWS_FROM = 1 << 20  # characters whose groups are returned together
WORDS_PER_CALL = 64
PAIR_BITS = 16  # a pair of ids is left << PAIR_BITS | right

WORD_START = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
SPARE_SPACE = re.compile(r"\s | \Z")


def words_of(text: str) -> list[str]:
    """The words of a text that begins with a space, each without the space before it."""
    return [w[1:] for w in WORD_START.split(text)] if SPARE_SPACE.search(text) else text[1:].split(" ")


def either(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distinct values of two rising arrays, rising."""
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    return both[np.diff(both, prepend=-1) > 0]


class Tokens(NamedTuple):
    """Tokens of both tokenizers: ids, first bytes and ends, by position in the text."""

    a: np.ndarray
    a_start: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_start: np.ndarray
    b_end: np.ndarray

    def part(self, first: int, last: int) -> Tokens:
        """The tokens that end after `first` and not after `last`."""
        i, j = np.searchsorted(self.a_end, (first, last), side="right")
        k, m = np.searchsorted(self.b_end, (first, last), side="right")
        return Tokens(*[x[i:j] for x in self[:3]], *[x[k:m] for x in self[3:]])

    def beginning_in(self, start: int, end: int) -> Tokens:
        i, j = np.searchsorted(self.a_start, (start, end))
        k, m = np.searchsorted(self.b_start, (start, end))
        return Tokens(*[x[i:j] for x in self[:3]], *[x[k:m] for x in self[3:]])

    def moved(self, offset: int) -> Tokens:
        return Tokens(self.a, self.a_start + offset, self.a_end + offset, self.b, self.b_start + offset, self.b_end + offset)

    def then(self, other: Tokens) -> Tokens:
        return Tokens(*map(np.concatenate, zip(self, other)))


class Groups(NamedTuple):
    """Closed groups: token counts, linked id pairs, and the groups as text, each
    `a1,a2|b1;` with decimal ids."""

    n_a: int
    n_b: int
    n_groups: int
    links: np.ndarray
    text: str

    def then(self, other: Groups) -> Groups:
        return Groups(self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups,
                      np.concatenate((self.links, other.links)), self.text + other.text)


NONE = Groups(0, 0, 0, np.zeros(0, np.int64), "")


class Fragment(NamedTuple):
    """What is known of a byte range alone. Without a common end, `groups` is None and
    all tokens are in the head."""

    head: Tokens
    groups: Groups | None
    tail: Tokens

    def then(self, other: Fragment) -> Fragment:
        """The fragment of this range and the next one together."""
        between = fragment((self.head if self.groups is None else self.tail).then(other.head))
        if self.groups is None and other.groups is None:
            return between
        if between.groups is None:  # the right range has no common end either
            return Fragment(self.head, self.groups, between.head)
        if self.groups is None:
            return Fragment(between.head, between.groups.then(other.groups), other.tail)
        closed = self.groups.then(closed_groups(between.head)).then(between.groups)
        return Fragment(self.head, closed if other.groups is None else closed.then(other.groups),
                        between.tail if other.groups is None else other.tail)


@lru_cache(maxsize=1)
def _decimals() -> np.ndarray:
    return np.array([str(k) for k in range(1 << 17)], dtype=object)


def closed_groups(tokens: Tokens) -> Groups:
    """Groups and links of tokens that begin and end at common ends."""
    if not len(tokens.a):
        return NONE
    ends = np.intersect1d(tokens.a_end, tokens.b_end, assume_unique=True)
    shared = either(tokens.a_end, tokens.b_end)  # each stretch between two ends lies in one token of either side
    links = (tokens.a[np.searchsorted(tokens.a_end, shared)] << PAIR_BITS) | tokens.b[np.searchsorted(tokens.b_end, shared)]
    a_group, b_group = np.searchsorted(ends, tokens.a_end), np.searchsorted(ends, tokens.b_end)
    order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
    last = np.concatenate((np.where(tokens.a_end == ends[a_group], "|", ","), np.where(tokens.b_end == ends[b_group], ";", ",")))
    ids = _decimals()[np.concatenate((tokens.a, tokens.b))]
    text = "".join((ids + last.astype(object))[order])
    return Groups(len(tokens.a), len(tokens.b), len(ends), links, text)


def fragment(tokens: Tokens) -> Fragment:
    """The fragment of the tokens that begin in one byte range."""
    ends = np.intersect1d(tokens.a_end, tokens.b_end, assume_unique=True)
    nothing = tokens.part(-1, -1)
    if not len(ends):
        return Fragment(tokens, None, nothing)
    end = max(tokens.a_end[-1], tokens.b_end[-1])
    return Fragment(tokens.part(-1, ends[0]), closed_groups(tokens.part(ends[0], ends[-1])), tokens.part(ends[-1], end))


def whole(found: Fragment) -> Groups:
    """The groups of a whole text, whose start and end are common ends."""
    return closed_groups(found.head).then(found.groups or NONE)


class Encoder:
    """Both tokenizers over words that begin with a space."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.left = Tokenizer.from_file(byte_level)
        self.left.encode_special_tokens = True
        self.right = SentencePieceProcessor(model_file=pieces)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in set(printable)]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        names = (self.left.id_to_token(k) for k in range(self.left.get_vocab_size()))
        self.left_bytes = [bytes(byte_of.get(c, 0) for c in name) for name in names]
        names = (self.right.id_to_piece(k) for k in range(self.right.get_piece_size()))
        self.right_bytes = [bytes([int(name[3:5], 16)]) if self.right.is_byte(k) else name.replace("▁", " ").encode()
                            for k, name in enumerate(names)]
        self.sizes = [np.array([len(b) for b in table]) for table in (self.left_bytes, self.right_bytes)]

    def encode(self, words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Ids of the words taken together, in as few calls as give their bytes back; a word
        that none gives back has no ids."""
        text = " " + " ".join(words)
        left = self.left.encode_batch_fast([text], add_special_tokens=False)[0].ids
        right = self.right.encode(text[1:])
        if b"".join([self.left_bytes[k] for k in left]) == text.encode() == b"".join([self.right_bytes[k] for k in right]):
            yield words, np.array(left), np.array(right)
        elif len(words) == 1:
            yield words, np.zeros(0, np.int64), np.zeros(0, np.int64)
        else:
            yield from self.encode(words[:len(words) // 2])
            yield from self.encode(words[len(words) // 2:])


class Words:
    """The distinct words of some texts that begin with a space, each encoded once."""

    def __init__(self, encoder: Encoder, texts: list[str]):
        number: defaultdict[str, int] = defaultdict(count().__next__)
        self.texts = [np.fromiter(map(number.__getitem__, words), np.int32, len(words)) for words in map(words_of, texts)]
        plain = [w for w in number if not w[-1:].isspace()]
        calls = [plain[k:k + WORDS_PER_CALL] for k in range(0, len(plain), WORDS_PER_CALL)]
        found = [part for call in [*calls, *([w] for w in number if w[-1:].isspace())] for part in encoder.encode(call)]
        order = np.fromiter((number[w] for part in found for w in part[0]), np.int64, len(number))
        size = np.fromiter((len(w.encode()) + 1 if len(part[1]) else 0 for part in found for w in part[0]), np.int64, len(number))
        end = np.cumsum(size)
        columns = []
        for side, sizes in enumerate(encoder.sizes):
            ids = np.concatenate([np.zeros(0, np.int64), *[part[1 + side] for part in found]])
            ends = np.cumsum(sizes[ids])
            columns += [ids, ends - sizes[ids], ends]
        del found
        self.tokens = Tokens(*columns)
        groups = closed_groups(self.tokens)

        def spans(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """First item and number of items of each word, given where the items end."""
            last = np.searchsorted(ends, end, side="right")
            first, count = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
            count[order] = np.diff(last, prepend=0)
            first[order] = last - count[order]
            return first, count

        self.exact = np.empty(len(order), bool)
        self.exact[order] = size > 0
        self.a, self.b = spans(self.tokens.a_end), spans(self.tokens.b_end)
        self.links = spans(either(self.tokens.a_end, self.tokens.b_end))
        closed = np.intersect1d(self.tokens.a_end, self.tokens.b_end, assume_unique=True)
        self.n_groups = spans(closed)
        texts_of_groups = groups.text.split(";")
        self.text = [";".join(texts_of_groups[i:i + n]) for i, n in zip(*self.n_groups)]
        self.linked = groups.links

    def groups_of(self, text: np.ndarray) -> Groups:
        """The groups of a whole text, given the numbers of its words."""
        if not self.exact[text].all():
            return NONE
        return Groups(self.a[1][text].sum(), self.b[1][text].sum(), self.n_groups[1][text].sum(),
                      self.linked[_items(*self.links, text)], ";".join([self.text[k] for k in text]) + ";")

    def tokens_of(self, text: np.ndarray) -> Tokens | None:
        """The tokens of a whole text, given the numbers of its words."""
        if not self.exact[text].all():
            return None
        columns = []
        for spans, side in ((self.a, self.tokens[:3]), (self.b, self.tokens[3:])):
            ids, start, end = (x[_items(*spans, text)] for x in side)
            ends = np.cumsum(end - start)
            columns += [ids, ends - (end - start), ends]
        return Tokens(*columns)


def _items(first: np.ndarray, count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The numbers of all items of a sequence of words."""
    n = count[words]
    return np.arange(n.sum()) + np.repeat(first[words] - (np.cumsum(n) - n), n)


@lru_cache(maxsize=1)
def _encoder(byte_level: str, pieces: str) -> Encoder:
    return Encoder(byte_level, pieces)


def byte_ranges(text: str, size: int) -> Iterator[tuple[int, int, int, str]]:
    """Cut a text into ranges of `size` bytes: (start, end, window start, window), where the
    window holds the range and is cut between words. Ranges that need the same window,
    as in one endless word, are taken together."""
    cuts = [0, *(m.start() for m in WORD_START.finditer(text)), len(text)]
    at = np.concatenate(([0], np.cumsum([len(text[i:j].encode()) for i, j in zip(cuts, cuts[1:])])))
    total, start = int(at[-1]), 0
    while start < total:
        end = min(start + size, total)
        first = int(np.searchsorted(at, start, side="right")) - 1
        last = int(np.searchsorted(at, end))
        if last == first + 1:
            end = int(at[last])
        yield start, end, int(at[first]), text[cuts[first]:cuts[last]]
        start = end


def _slices(texts: list[str], most: int) -> Iterator[slice]:
    """Consecutive texts, cut as soon as they have more than `most` characters."""
    first, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size > most:
            yield slice(first, k + 1)
            first, size = k + 1, 0
    yield slice(first, len(texts))


GROUPS = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def _rows(found: list[Groups]) -> dict[str, pa.Array]:
    unique = [np.unique(g.links, return_counts=True) for g in found]
    offsets = pa.array(np.concatenate(([0], np.cumsum([len(p) for p, _ in unique]))).astype(np.int32))
    flat = lambda k, dtype: np.concatenate([np.zeros(0, dtype), *[u[k] for u in unique]]).astype(dtype)
    return {**{name: pa.array([int(getattr(g, name)) for g in found], pa.int64()) for name in ("n_a", "n_b", "n_groups")},
            "n_links": pa.array([len(g.links) for g in found], pa.int64()), "groups": pa.array([g.text[:-1] for g in found], pa.string()),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(flat(0, np.int64))),
            "times": pa.ListArray.from_arrays(offsets, pa.array(flat(1, np.int32)))}


def aligned(documents: DataFrame, byte_level: str, pieces: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every row of `documents` (doc_id, text) with how the tokens of two tokenizers line up:
    how many there are (n_a, n_b), n_groups, n_links, the `groups` as text
    (`a1,a2|b1;a3|b2`), the distinct linked `pairs` (left id << 16 | right id) and how
    often each occurs (`times`).

    `byte_level` is the file of a byte-level BPE tokenizer, `pieces` that of a
    sentencepiece model; both lie where every executor finds them. The left one
    gets a space before the text, as the right one adds it itself. Null and empty texts,
    and texts that the tokens' bytes don't give back, have no tokens. Repeated rows and
    rows without doc_id are kept; other columns are ignored.
    """
    texts = documents.select("doc_id", F.monotonically_increasing_id().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.octet_length("text") > range_bytes

    def short(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            for part in _slices(texts, WORDS_FROM):
                words = Words(_encoder(byte_level, pieces), [" " + text for text in texts[part]])
                for some in _slices(texts[part], ROWS_FROM):
                    found = [words.groups_of(numbers) if text else NONE for text, numbers in zip(texts[part][some], words.texts[some])]
                    rows = batch.slice(part.start + some.start, len(found))
                    yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "key": rows["key"], **_rows(found)})
                del words, found  # before the next words are encoded

    def cut(batches):
        for batch in batches:
            for doc, key, text in zip(*[batch[c].to_pylist() for c in ("doc_id", "key", "text")]):
                for k, (start, end, offset, window) in enumerate(byte_ranges(" " + text, range_bytes)):
                    yield pa.RecordBatch.from_pylist([dict(zip(ranges.names, (doc, key, k, start - offset, end - offset, offset, window)))],
                                                     schema=ranges)

    def parts(batches):
        for batch in batches:
            for k, window in enumerate(batch["text"]):
                start, end, offset = (batch[c][k].as_py() for c in ("start", "end", "offset"))
                words = Words(_encoder(byte_level, pieces), [window.as_py()])
                found = words.tokens_of(words.texts[0])
                packed = pickle.dumps(None if found is None else fragment(found.beginning_in(start, end).moved(offset)))
                yield pa.RecordBatch.from_pydict({**{c: batch[c].slice(k, 1) for c in ("doc_id", "key", "part")}, "fragment": pa.array([packed], pa.binary())})

    def merged(neighbours: pa.Array) -> pa.Array:
        results = []
        for group in neighbours:
            found = [pickle.loads(f) for f in group.values.field("fragment").to_pylist()]
            result = found[0]
            for other in found[1:]:
                result = None if result is None or other is None else result.then(other)
            results.append(pickle.dumps(result))
        return pa.array(results, pa.binary())

    def finished(batches):
        for batch in batches:
            found = [pickle.loads(f) for f in batch["fragment"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "key": batch["key"], **_rows([NONE if f is None else whole(f) for f in found])})

    kind = documents.schema["doc_id"].dataType.simpleString()
    ranges = pa.schema([("doc_id", pa.int64() if kind == "bigint" else pa.string()), ("key", pa.int64()), ("part", pa.int64()), ("start", pa.int64()),
                        ("end", pa.int64()), ("offset", pa.int64()), ("text", pa.string())])
    of_row = f"doc_id {kind}, key long, "
    pieces_of = (texts.where(long).mapInArrow(cut, of_row + "part long, start long, end long, offset long, text string")
                 .repartition("key", "part").mapInArrow(parts, of_row + "part long, fragment binary"))
    for _ in range(LEVELS):
        pieces_of = (pieces_of.groupBy("doc_id", "key", F.expr(f"part div {FAN}").alias("part"))
                     .agg(F.array_sort(F.collect_list(F.struct(F.col("part").alias("at"), "fragment"))).alias("all"))
                     .select("doc_id", "key", "part", F.arrow_udf(merged, "binary")("all").alias("fragment")))
    schema = of_row + GROUPS
    return texts.where(~long).mapInArrow(short, schema).union(pieces_of.select("doc_id", "key", "fragment").mapInArrow(finished, schema))


FREQUENT_PAIRS = 1 << 20


def with_pair_counts(rows: DataFrame, most_known: int = FREQUENT_PAIRS) -> DataFrame:
    """Add to rows of `aligned` (with `key`) how common their links are: a pair's count is
    how many texts link it. `count_sum` adds up the counts of all links, `n_best`
    counts the links whose count is the highest that their left id has.

    The most frequent pairs, at most `most_known`, are looked up where the rows
    are; all others through a join.
    """
    spark = rows.sparkSession
    left = F.shiftright("pair", PAIR_BITS)
    counts = stored(rows.select(F.explode("pairs").alias("pair")).groupBy("pair").count(), "pair-counts")
    highest = counts.groupBy(left.alias("left")).agg(F.max("count").alias("highest"))
    scored = stored(counts.withColumn("left", left).join(highest, "left")
                    .select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair-scores")
    level = F.floor(F.log2("count")).cast("int")
    room, lowest = most_known, 64
    for found in sorted(scored.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect(), reverse=True):
        if found["n"] > room:
            break
        room, lowest = room - found["n"], found["level"]
    table = scored.where(level >= lowest).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "count", "best")))

    def looked_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        pair, count, best = known.value
        at = pairs.offsets.to_numpy() - pairs.offsets[0].as_py()
        ids, n = pairs.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        where = np.minimum(np.searchsorted(pair, ids), max(len(pair) - 1, 0))
        common = pair[where] == ids if len(pair) else np.zeros(len(ids), bool)
        values = np.zeros((2, len(ids) + 1), np.int64)
        values[:, 1:][:, common] = n[common] * np.stack((count[where[common]], best[where[common]]))
        total = np.diff(np.cumsum(values, axis=1)[:, at], axis=1)
        rare_at = np.concatenate(([0], np.cumsum(~common)))[at].astype(np.int32)
        rare = pa.StructArray.from_arrays([pa.array(ids[~common]), pa.array(n[~common])], ["pair", "n"])
        return pa.StructArray.from_arrays([pa.array(total[0]), pa.array(total[1]), pa.ListArray.from_arrays(pa.array(rare_at), rare)],
                                          ["count_sum", "n_best", "rare"])

    lookup = F.arrow_udf(looked_up, "struct<count_sum:long,n_best:long,rare:array<struct<pair:long,n:long>>>")
    found = stored(rows.withColumn("found", lookup("pairs", "times")).drop("pairs", "times"), "link-counts")
    rare = (found.select("key", F.inline("found.rare")).join(scored, "pair").groupBy("key")
            .agg(F.sum(F.col("n") * F.col("count")).alias("more"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("more_best")))
    add = lambda name, more: (F.col(f"found.{name}") + F.coalesce(more, F.lit(0))).alias(name)
    kept = [c for c in found.columns if c != "found"]
    return found.join(rare, "key", "left").select(*kept, add("count_sum", "more"), add("n_best", "more_best"))


def token_alignment_job(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document. `tokenizers` is
    the folder of their files, by default that named by TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    rows = aligned(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = stored(rows.select("doc_id", "key", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times"), "aligned")
    return with_pair_counts(rows).drop("key")
