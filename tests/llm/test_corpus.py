"""The corpus operators against brute force, exact round trips and held-out
accuracy, over small made-up rows with nulls, empty and repeated texts, repeated
rows and columns whose names clash with the operators' own."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopdeck.llm import (decontamination, imatch, jaccard_join, language_id, language_model,
                          sharding, substring_index, warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXTRA = {"set": "x", "key": 1, "id": None, "component": 0, "count": 2, "place": "p"}


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, a passage that many share, and odd ones."""
    rng = random.Random(5)
    base, passage = words(rng, 120).split(), words(rng, 60)
    made: list[str | None] = [words(rng, rng.randint(1, 150)) for _ in range(25)]
    for k in range(12):
        changed = list(base)
        for _ in range(k // 3):
            changed[rng.randrange(120)] = "new" + str(k)
        made.append(" ".join(changed))
        made.append(words(rng, 30) + " " + passage + " " + words(rng, 30))
    made += [None, "", " \n\t", "Word", "word", "one two", "ab " * 200, made[0].upper(), "é ü ñ 漢字 " * 30, words(rng, 6000)]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", None) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).withColumns({name: F.lit(value) for name, value in EXTRA.items()})


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_jaccard_classes_equal_all_pairs(documents, texts):
    sets = {}
    for k, t in texts.items():
        w = split(t)
        sets[k] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    label = {k: k for k in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = jaccard_join.near_duplicate_classes(documents).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(sets[k]), label[k]) for k in texts}


def test_long_lists_are_paired_in_little_memory():
    """2,400 sets of twelve sizes share a shingle; only those of equal size can be alike."""
    sets = np.arange(2400)
    columns = {"key": sets * 0, "class": sets, "set": sets, "n": (10 << sets % 12).astype(np.int32), "at": (sets * 0).astype(np.int32)}
    tracemalloc.start()
    pairs = sum(len(batch) for batch in jaccard_join._between_blocks(75)([pa.RecordBatch.from_pydict(columns)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == 12 * 200 * 199 // 2
    assert peak < 50e6


def test_repeated_strings_equal_a_scan_of_all_strings(documents, texts):
    seen, want = set(), {}
    for k, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            part = data[i:i + 100]
            if part in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(part)
        want[k] = (len(data), sum(gone), bytes(c for c, g in zip(data, gone) if not g))
    got = substring_index.without_repeats(documents).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in got} == want


def test_archive_gives_back_every_page(spark, tmp_path):
    rows = [(k, f"http://x.y/{k}\r\nWARC-Type: a b", "same" if k % 3 else f"<p>é{k}</p>" * 50) for k in range(40)]
    rows += [(90, None, None), (91, "u", ""), (None, "v", "same"), (92, "http://z", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("shard", F.lit("x"))
    warc.write_archive(pages, str(tmp_path / "a"), roll_bytes=600, shards=3)
    got = warc.read_archive(spark, str(tmp_path / "a")).collect()
    payloads = {r["page_id"]: bytes(r["payload"]) for r in got if r["record_type"] == "response"}
    assert len(got) == len(rows)
    assert sorted((r["page_id"] or -1, bytes(payloads[r["refers_to"]] if r["refers_to"] is not None else r["payload"])) for r in got) == \
        sorted((k or -1, (h or "").encode()) for k, _, h in rows)
    assert {r["refers_to"] for r in got} == {None, 91, 92}
    warc.write_archive(pages.repartition(5), str(tmp_path / "b"), roll_bytes=600, shards=3)
    files = [{p.name: p.read_bytes() for p in (tmp_path / d).glob("pages-*")} for d in "ab"]
    assert files[0] == files[1] and len(files[0]) > 3


def test_base_scores_are_exact_and_known_texts_score_higher(documents, texts):
    got = {r["doc_id"]: r for r in language_model.scored(documents, documents.where("doc_id % 4 <> 1")).collect()}
    counts = Counter(w for k, t in texts.items() if k % 4 != 1 for w in [*split(t), None])
    total, distinct = sum(counts.values()), len(counts)
    for k, t in texts.items():
        w = [*split(t), None]
        assert got[k]["n_tokens"] == len(w) and got[k]["n_known"] == sum(x in counts for x in w) and got[k]["train_tokens"] == total
        assert got[k]["base_score"] == pytest.approx(sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in w))
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())


def test_automaton_probabilities_add_up_to_one(spark, documents):
    training = documents.select("text")
    counts = language_model.stored(language_model.counted(training, lambda c: language_model.tokens(c)[0].view(np.int64)), "t")
    total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
    a = language_model.build(training, counts, total, distinct)
    unknown = language_model.DISCOUNT * distinct / total
    for state in (0, 1, 5, len(a.words) + 3):
        mass = sum(10 ** a.score(np.array([w], np.uint64), np.array([0, 1]))[0] for w in a.words) + unknown if state == 0 else None
        if mass is not None:
            assert mass == pytest.approx(1)


def test_scores_equal_a_model_of_all_ngrams(documents, texts, monkeypatch):
    monkeypatch.setattr(language_model, "BATCH_BYTES", 5000)
    monkeypatch.setattr(language_model, "_least_count", lambda words, least: 3)
    streams = {k: [*split(t), None] for k, t in texts.items()}
    counts = Counter(tuple(w[i:i + n]) for k, w in streams.items() if k % 4 != 1 for n in (1, 2, 3) for i in range(len(w) - n + 1))
    total, distinct = sum(c for g, c in counts.items() if len(g) == 1), sum(len(g) == 1 for g in counts)

    def chance(gram):
        if len(gram) == 1:
            return (counts[gram] - language_model.DISCOUNT if counts[gram] else language_model.DISCOUNT * distinct) / total
        prior = language_model.PRIOR[len(gram) - 2]
        return (counts[gram] + prior * chance(gram[1:])) / (counts[gram[:-1]] + prior)

    for training in (F.col("doc_id") % 4 != 1, documents.where("doc_id % 4 <> 1")):
        got = {r["doc_id"]: r["score"] for r in language_model.scored(documents, training).collect()}
        assert got == {k: pytest.approx(sum(math.log10(chance(tuple(w[max(i - 2, 0):i + 1]))) for i in range(len(w))))
                       for k, w in streams.items()}


def test_repeated_rows_get_the_scores_of_single_ones(documents, monkeypatch):
    monkeypatch.setattr(language_model, "_least_count", lambda words, least: 3)
    training = documents.where("doc_id % 4 <> 1")
    once, twice = ([(r["doc_id"], r["n_known"], round(r["base_score"], 6), round(r["score"], 6)) for r in language_model.scored(rows, training).collect()]
                   for rows in (documents, documents.union(documents)))
    assert sorted(2 * once) == sorted(twice)


def test_rare_pairs_count_in_a_large_corpus(spark):
    """Made-up texts: a pair seen twice among over three million words still raises a text's score."""
    rows = spark.range(1100).selectExpr("id AS doc_id", "concat(repeat('a b c ', 1000), if(id < 2, 'rare word', 'word b rare')) AS text")
    asked = spark.createDataFrame([(1, "rare word"), (2, "word rare")], "doc_id long, text string")
    score = {r["doc_id"]: r["score"] - r["base_score"] for r in language_model.scored(asked, rows).collect()}
    assert score[1] > score[2] + 0.01


def test_languages_of_held_out_texts(spark):
    rng = random.Random(1)
    made = [(k, words(rng, rng.randint(3, 60), "abcdé" if k % 2 else "mnopß"), "xx" if k % 2 else "yy", None, None) for k in range(300)]
    labelled = spark.createDataFrame(made[:200] + [(900, None, "xx", None, None), (901, "abc", None, None, None)], SCHEMA)
    odd = [(901, None, None, None, None), (902, "12 !?", None, None, None), (903, "", None, None, None)]
    got = {r["doc_id"]: r for r in language_id.identified_languages(spark.createDataFrame(made[200:] + odd, SCHEMA), labelled).collect()}
    assert [got[k]["lang_pred"] for k in (901, 902, 903)] == ["und"] * 3
    assert sum(got[k]["lang_pred"] == lang for k, _, lang, *_ in made[200:]) >= 98


def test_shards_are_even_gapless_and_keep_copies_together(spark):
    rows = [(k, f"t{k}" if k % 3 else f"copy{k % 4}", None, None, None) for k in range(400)] + [(None, None, None, None, None)] * 2
    got = sharding.sharded(spark.createDataFrame(rows, SCHEMA), shards=5).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(map(len, slots.values())) == [80, 80, 80, 81, 81] and all(sorted(s) == list(range(len(s))) for s in slots.values())
    held = Counter((r["text_crc32"], r["shard"]) for r in got if r["doc_id"] is not None and r["doc_id"] % 3 == 0)
    assert sum(sorted(held.values())[-8:]) > 0.6 * 134


def test_only_groups_larger_than_a_shard_are_split(spark):
    copies = {"a": 100, "b": 40, "c": 30, "d": 30, **{f"few{k}": 2 + k % 5 for k in range(60)}}
    made = [t for t, n in copies.items() for _ in range(n)]
    made += [f"t{k}" for k in range(1000 - len(made))]
    got = sharding.sharded(spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(made)], SCHEMA)).collect()
    shards = {}
    for r in got:
        shards.setdefault(made[r["doc_id"]], set()).add(r["shard"])
    assert {t: len(s) for t, s in shards.items() if len(s) > 1} == {"a": 3}
    assert set(Counter(r["shard"] for r in got).values()) == {41, 42}


def test_many_small_groups_stay_whole(spark):
    rows = spark.range(30000).selectExpr("id as doc_id", "concat('t', id div 3) as text")
    got = sharding.sharded(rows, shards=4).groupBy("text_crc32").agg(F.count_distinct("shard").alias("n"))
    assert got.where("n > 1").count() <= 4


def test_slots_follow_the_training_order(spark, tmp_path):
    spark.range(3000).selectExpr("(id * 7) % 3000 as doc_id", "concat('t', id div 2) as text").repartitionByRange(7, "doc_id").sortWithinPartitions(
        "doc_id").write.parquet(str(tmp_path / "mix"))
    got = corpus_pipeline.in_shards(spark, spark.read.parquet(str(tmp_path / "mix")), "").orderBy("shard", "slot").collect()
    by_shard = {}
    for r in got:
        by_shard.setdefault(r["shard"], []).append(r["doc_id"])
    assert len(got) == 3000 and len(by_shard) == 24 and all(ids == sorted(ids) for ids in by_shard.values())


def test_reordered_benchmark_passages_are_caught(spark):
    rng = random.Random(3)
    item = words(rng, 40).split()
    docs = {1: item, 2: item[20:] + ["x"] * 9 + item[:20], 3: item[:10], 4: words(rng, 300).split()}
    documents = spark.createDataFrame([(k, "a b " + " ".join(w).upper() + " c", None, None, None) for k, w in docs.items()] + [(5, None, None, None, None)], SCHEMA)
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = decontamination.contaminated_documents(documents, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["covered_words"]) for r in got} == {(1, 7, 40), (2, 7, 40)}


def test_tiles_never_overlap():
    left, right = np.array([0, 1, 2, 9, 10, 11]), np.array([5, 6, 7, 5, 6, 7])
    assert decontamination.tiles(left, right, 3) == [(0, 5, 5)]


def test_fingerprints_follow_the_text(documents, texts):
    got = {r["doc_id"]: r["hashes"] for r in imatch.fingerprinted(documents).collect()}
    same = lambda a, b: sum(x == y for x, y in zip(got[a], got[b])) / len(got[a])
    assert same(25, 27) == 1 and same(0, 1) < 0.3 and got[49] == got[50] == got[51] == [0] * imatch.LEXICONS


def test_next_rows_wrap_around(spark):
    rows = spark.createDataFrame([(k * 3, f"t{k}") for k in range(1300)], "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["next_text"] for r in imatch.beside_next(rows, ["text"]).collect()}
    assert got == {k * 3: f"t{(k - 1) % 1300}" for k in range(1300)}
