"""Removed passages equal those found by looking at every window in turn."""

from __future__ import annotations

import random

import pytest

from fleetpulse.llm import passages
from tests.llm.rows import SCHEMA, documents, odd_texts, prose


def _expected(texts, width):
    seen, rows = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start:start + width])
            if window in seen:
                covered.update(range(start, start + width))
            seen.add(window)
        rows[i] = (b" ".join(w for k, w in enumerate(words) if k not in covered).decode(), len(words), len(covered))
    return rows


@pytest.mark.parametrize(("width", "counters"), [(20, 1 << 28), (20, 64), (7, 1 << 16)])
def test_removed_words_equal_a_look_at_every_window(spark, monkeypatch, width, counters):
    monkeypatch.setattr(passages, "COUNTERS", counters)
    monkeypatch.setattr(passages, "WORDS_AT_ONCE", 777)
    monkeypatch.setattr(passages, "TEXTS_AT_ONCE", 9)
    draw = random.Random(1)
    shared = [prose(500 + i, draw.choice([6, 7, 19, 20, 21, 55])) for i in range(12)]
    texts = odd_texts() + ["a b " * 40, "one two three " * 30, "A " * 50, "a " * 50, " ".join("xyz") * 30]
    texts += [" ".join(draw.choice([prose(draw.randrange(10**6), 9), draw.choice(shared)]) for _ in range(12)) for _ in range(150)]
    table = documents(spark, texts)
    got = passages.remove_repeated_passages(table, width).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == _expected(texts, width)
    assert len(got) == len(texts)


def test_repeated_rows_keep_their_words_and_rows_without_id_are_left(spark):
    text = prose(1, 40)
    rows = [(i, text, None, None, None, None, None) for i in (3, 3, None, None, 5)]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_removed) for r in got) == [("3", 0), ("3", 0), ("5", 40), ("None", 0), ("None", 0)]
    assert passages.remove_repeated_passages(documents(spark, [])).count() == 0
