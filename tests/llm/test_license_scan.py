"""License statements against plain set comparison and phrase search."""

from __future__ import annotations

import math
import re

from shopdeck.llm import license_scan

ROWS = [
    (1, "Released under the MIT License. Under the mit license!", 5),
    (2, "word " * 70 + "under the mit" + " license apache license, version 2.0", 5),
    (3, "license mit the under", 5),
    (4, None, 5), (5, "", 5), (None, "CC BY-NC and cc by nc", 5), (1, "Released under the MIT License. Under the mit license!", 5),
    (6, "Permission is hereby granted, free of charge, to any person getting a copy of this software and associated documentation "
        "files, to deal in the Software without restriction", 5),
    (7, "é" * 9 + " under\nthe\tmit license under the mit license " + "x " * 500, 5),
]


def plain_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrases_and_notices(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, word int")
    found = license_scan.license_statements(docs).collect()
    assert len(found) == len(ROWS)
    length = license_scan.BLOCK + max(len(t.split()) for _, t in license_scan.PHRASES + license_scan.NOTICES) - 1
    expected = []
    for doc, text, _ in ROWS:
        words = plain_words(text)
        places = sorted((label, at) for label, phrase in license_scan.PHRASES for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        notices = sorted((label, start) for label, notice in license_scan.NOTICES for start in range(0, len(words), license_scan.BLOCK)
                         if len(set(notice.split()) & set(words[start:start + length])) >= math.ceil(0.8 * len(set(notice.split()))))
        expected.append((doc, len(words), places, notices))
    got = [(r["doc_id"], r["n_words"], sorted((m["label"], at) for m in r["found"] if m["phrase"] for at in m["places"]),
            sorted((m["label"], m["block"]) for m in r["found"] if not m["phrase"])) for r in found]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(notices for *_, notices in expected)


def test_empty_table(spark):
    assert license_scan.license_statements(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_no_python_in_the_plan(spark):
    plan = license_scan.license_statements(spark.createDataFrame(ROWS, "doc_id long, text string, word int"))
    assert "Python" not in plan._jdf.queryExecution().optimizedPlan().toString()
