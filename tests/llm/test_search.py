"""The best documents of every query equal those found by scoring all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from fleetpulse.llm import search
from tests.llm.rows import SCHEMA, documents, odd_texts, prose


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(texts, items, wanted):
    counts = [Counter(_terms(text)) for text in texts]
    held = Counter(term for own in counts for term in own)
    n_docs, n_terms = sum(map(bool, counts)), sum(own.total() for own in counts)
    rows = defaultdict(list)
    for number, (item, text) in enumerate(items):
        for i, own in enumerate(counts):
            length = 50 + 50 * own.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                        * (10**9 * own[term] // (1000 * own[term] + 20 * length)) for term in set(_terms(text)))
            if score > 0:
                rows[number, item].append((-score, i))
    return sorted((item, rank, i, -score) for (_, item), found in rows.items()
                  for rank, (score, i) in enumerate(sorted(found)[:wanted], 1))


@pytest.mark.parametrize(("block", "short", "at_once"), [(5000, 16, 128), (70, 1, 1), (300, 4, 9)])
def test_best_documents_equal_a_full_scan(spark, monkeypatch, block, short, at_once):
    monkeypatch.setattr(search, "BLOCK_TEXTS", block)
    monkeypatch.setattr(search, "SHORT", short)
    monkeypatch.setattr(search, "AT_ONCE", at_once)
    draw = random.Random(2)
    texts = odd_texts() + ["Été-漢字_x2 x2", "the " * 400] + [prose(draw.randrange(150), draw.randrange(1, 90)) for _ in range(400)]
    items = [(i, prose(1000 + i, 3 * i)) for i in range(12)] + [(3, "The stone"), (90, "été"), (91, "-- nosuchword"), (92, "THE")]
    queries = spark.createDataFrame([*items, (None, "the"), (93, None)], "item_id long, text string")
    got = search.best_documents(documents(spark, texts), queries, 10)
    assert sorted(map(tuple, got.collect())) == _expected(texts, items, 10)


def test_no_documents_no_queries_and_rows_without_id(spark):
    queries = spark.createDataFrame([(1, "stone")], "item_id long, text string")
    row = lambda i: (i, "stone", None, None, None, None, None)
    assert search.best_documents(documents(spark, []), queries).count() == 0
    assert search.best_documents(documents(spark, ["stone"]), queries.limit(0)).count() == 0
    found = search.best_documents(spark.createDataFrame([row(4), row(4), row(None), row(2)], SCHEMA), queries).collect()
    assert sorted((r.rank, r.doc_id) for r in found) == [(1, 2), (2, 4), (3, 4)]
