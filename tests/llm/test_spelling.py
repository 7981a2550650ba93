"""Spelling variants agree with a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from fleetpulse.llm.spelling import count_words, spelling_variants
from tests.llm.rows import documents, odd_texts


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def _expected(texts):
    words = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    rows = {}
    for word, n in words.items():
        near = [w for w in words if _one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        rows[word] = (best if best and words[best] >= 10 * n else None, n, len(near))
    def root(word):
        return root(rows[word][0]) if rows[word][0] else word
    return {(w, form, root(w), n, near, words.get(form)) for w, (form, n, near) in rows.items()}


def _mistyped(word, draw):
    at, letter = draw.randrange(len(word)), draw.choice("aeÀé")
    return draw.choice([word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:]])


def test_variants_equal_a_comparison_of_all_words(spark):
    # Made-up spellings: every word also stands with one and with two errors, and less often.
    draw = random.Random(3)
    texts = odd_texts() + ["Été×parfois étéxparfois", "banana's bananas; BANANAS bananaS", "z" * 70_000 + " " + "z" * 70_001] * 2
    for word in ("harmonic", "Straße-Überführung", "aaaaaaaa", "mississippi", "abababab", "reading", "threading"):
        once = [_mistyped(word, draw) for _ in range(25)]
        twice = [_mistyped(w, draw) for w in once]
        texts += [" ".join([word] * 60), " ".join([word] * 150), " ".join(once * 3 + once[:4] * 9), " ".join(twice * 2)]
    got = spelling_variants(documents(spark, texts)).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == _expected(texts)
    assert any(r.form and r.root != r.form for r in got)


def test_words_are_counted_in_whole_texts_and_empty_tables(spark):
    table = documents(spark, [None, "", "abcdefg " * 90_000, "ABCDEFG,abcdefgh"])
    assert set(map(tuple, count_words(table).collect())) == {("abcdefg", 90_001), ("abcdefgh", 1)}
    assert spelling_variants(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(table, min_letters=3)
