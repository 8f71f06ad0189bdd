"""Token alignment against a token-by-token comparison of whole encodings."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from shopdeck.llm import token_alignment as alignment

TEXTS = ["Plain words, plain words.", "a  b", " ", "foo ", "\n a\n b \n", "it's  we'll", "▁x y", None, "", "한국어 텍스트 🎉 é", "x" * 300,
         "<s> </s> <|endoftext|>", "a\tb   c  d", "One long text. " * 40 + "y" * 90 + " the end"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def compared(encoder, text):
    """(n_a, n_b, groups text, Counter of linked id pairs) by looking at every two tokens of a group."""
    a = encoder.left.encode(" " + (text or ""), add_special_tokens=False).ids
    b = encoder.right.encode(text or "")
    joined = [b"".join(table[k] for k in ids) for table, ids in ((encoder.left_bytes, a), (encoder.right_bytes, b))]
    if not text or joined != [(" " + text).encode()] * 2:
        return 0, 0, "", Counter()
    ends = [np.cumsum([len(table[k]) for k in ids]).tolist() for table, ids in ((encoder.left_bytes, a), (encoder.right_bytes, b))]
    starts = [[0, *e[:-1]] for e in ends]
    links = Counter((a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i])
    groups, low = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append("|".join(",".join(str(k) for k, e in zip(ids, side) if low < e <= end) for ids, side in zip((a, b), ends)))
        low = end
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("range_bytes, most_known", [(1 << 18, 1 << 20), (7, 20), (64, 0)])
def test_against_whole_encodings(spark, files, range_bytes, most_known):
    docs = spark.createDataFrame([(k % 11, text, 1) for k, text in enumerate(TEXTS)], "doc_id long, text string, key int")
    rows = alignment.aligned(docs, *files, range_bytes=range_bytes)
    expected = [(k % 11, *compared(alignment.Encoder(*files), text)) for k, text in enumerate(TEXTS)]
    holders = Counter(pair for *_, links in expected for pair in links)
    highest = Counter()
    for (left, _), n in holders.items():
        highest[left] = max(highest[left], n)
    expected = [(doc, a, b, groups, sum(links.values()), sum(n * holders[p] for p, n in links.items()),
                 sum(n for p, n in links.items() if holders[p] == highest[p[0]])) for doc, a, b, groups, links in expected]
    got = [(r["doc_id"], r["n_a"], r["n_b"], r["groups"], r["n_links"], r["count_sum"], r["n_best"])
           for r in alignment.with_pair_counts(rows, most_known).collect()]
    assert sorted(got) == sorted(expected)


def test_joining_is_associative(files):
    text = " several wordpieces, antidisestablishmentarianism; 한국어"
    words = alignment.Words(alignment.Encoder(*files), [text])
    tokens = words.tokens_of(words.texts[0])
    cuts = [0, 5, 11, 20, 31, 44, 70]
    parts = []
    for start, end in zip(cuts, cuts[1:]):
        parts.append(alignment.fragment(tokens.beginning_in(start, end)))
    left = parts[0]
    for part in parts[1:]:
        left = left.then(part)
    right = parts[-1]
    for part in reversed(parts[:-1]):
        right = part.then(right)
    assert alignment.whole(left).text == alignment.whole(right).text == words.groups_of(words.texts[0]).text


def test_empty_table(spark, files):
    rows = alignment.aligned(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.with_pair_counts(rows).count() == 0
