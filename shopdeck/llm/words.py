"""Words and word shingles of whole Arrow text columns, as 64-bit hashes.

A word is a longest run of bytes other than space and \\t \\n \\v \\f \\r, with A-Z
lower-cased. Texts are hashed where they lie in the Arrow buffer, block by
block, so memory stays proportional to the words of one batch plus one
block, however long a single text is. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 1 << 22
_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_SHINGLE_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
    values[65:91] = values[97:123]
    return values


_BYTE_VALUES = _byte_values()
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash factor and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
        for name, factor in (("up", _FACTOR), ("down", inverse)):
            steps = np.full(n, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def slices(batch: pa.RecordBatch, columns: list[str]) -> Iterator[pa.RecordBatch]:
    """Parts of a batch that hold a few megabytes of text in `columns`, or one row, so that
    what is worked out for a part stays small however large a batch is."""
    sizes = sum(pc.fill_null(pc.binary_length(batch[c]), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    ends, at = np.cumsum(sizes), 0
    while at < len(batch):
        to = max(int(np.searchsorted(ends, ends[at] - sizes[at] + SLICE_BYTES, side="right")), at + 1)
        yield batch.slice(at, to - at)
        at = to


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and each text's offsets in them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the first word's number of each text."""
    space = _IS_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    edge[offsets] = True
    before = edge.copy()
    before[1:] |= space
    after = edge
    after[:-1] |= space
    starts = np.flatnonzero(before[:-1] & ~space)
    ends = np.flatnonzero(after[1:] & ~space) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column in order, and each text's word offsets."""
    data, offsets = text_buffer(column)
    starts, ends, firsts = word_spans(data, offsets)
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")), at + 1)
        high = ends[to - 1]
        up, down = powers(max(BLOCK_BYTES, int(high - low)) + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[:high - low], out=sums[1:])
        begin = starts[at:to] - low
        hashes[at:to] = mix((sums[ends[at:to] - low] - sums[begin]) * down[begin])
        at = to
    return hashes, firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int,
                   short_whole: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words inside one text, and each text's offsets.

    With `short_whole`, a text with fewer words (but at least one) gives its
    whole sequence as one shingle; otherwise it gives none.
    """
    counts = np.diff(firsts)
    n = max(len(words) - size + 1, 0)
    sums = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        sums = sums * _SHINGLE_FACTOR + words[k:k + n]
    per_text = np.maximum(counts - size + 1, 0)
    outs = np.concatenate(([0], np.cumsum(np.where((counts > 0) & (per_text == 0) & short_whole, 1, per_text))))
    keep = np.arange(outs[-1]) - np.repeat(outs[:-1], np.diff(outs)) + np.repeat(firsts[:-1], np.diff(outs))
    result = np.empty(len(keep), dtype=np.uint64)
    whole = np.repeat(per_text > 0, np.diff(outs))
    result[whole] = mix(sums[keep[whole]])
    if short_whole:
        for i in np.flatnonzero((counts > 0) & (per_text == 0)):
            value = np.uint64(counts[i])
            with np.errstate(over="ignore"):
                for w in words[firsts[i]:firsts[i + 1]]:
                    value = value * _SHINGLE_FACTOR + w
            result[outs[i]] = mix(np.array([value ^ np.uint64(0xA5A5A5A5)]))[0]
    return result, outs
