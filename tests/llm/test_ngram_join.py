"""Groups of similar documents equal those of comparing all pairs."""

from __future__ import annotations

import random

import pytest

from fleetpulse.llm import ngram_join
from tests.llm.rows import documents, odd_texts, prose


def _sets(texts, width):
    found = []
    for text in texts:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}
        found.append(runs or ({tuple(words)} if words else set()))
    return found


def _components(sets, percent):
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def _edited(text, seed, edits):
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent", "block"), [(4, 85, 1 << 20), (5, 80, 2_000)])
def test_matches_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
    base, passage = prose(2, 120), prose(3, 40)
    texts = odd_texts() + [_edited(base, i, 1 + i % 5) for i in range(70)] + [base]
    texts += [f"{prose(100 + i, 15)} {passage} {prose(200 + i, i % 9)}" for i in range(40)]
    texts += [passage.upper(), passage] + [base[:len(base) * k // 40] for k in range(20, 40)]
    rows = ngram_join.near_duplicate_components(documents(spark, texts), width, percent).collect()
    sets = _sets(texts, width)
    expected = _components(sets, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(sets[i]), expected[i]) for i in range(len(texts))}


def test_empty_table(spark):
    assert ngram_join.near_duplicate_components(documents(spark, [])).count() == 0
