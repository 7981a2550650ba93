"""Small document tables for tests, with the odd rows that every operator must take."""

from __future__ import annotations

import random

WORDS = "the of and to in river stone cloud Amber walk seven lamp orbit maple quiet über naïve 漢字 b2b".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, part int"


def prose(seed: int, n_words: int) -> str:
    """Invented text of a given length."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(200)) * (draw.random() < 0.6) for _ in range(n_words))


def english(seed: int, n_words: int) -> str:
    """Invented sentences with the most common English words about as frequent as in real ones."""
    draw = random.Random(seed)
    common = "the of and to in is that it for on was with".split()
    rare = ["".join(draw.choices("aeinorstldmh", k=draw.randrange(3, 9))) for _ in range(n_words)]
    words = [draw.choices(common, [1 / k for k in range(1, 13)])[0] if draw.random() < 0.19 else word for word in rare]
    return " ".join(w.capitalize() if i % 11 == 0 else f"{w}." if i % 11 == 10 else w for i, w in enumerate(words))


def documents(spark, texts):
    """Documents with these texts; ``size`` and ``part`` clash with names that operators use inside."""
    rows = [(i, text, ("en", None, "xx")[i % 3], None, None, 7, None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty, blank, tiny, repeated and very long texts."""
    long = prose(5, 30_000)
    return [None, "", " \n\t", "one", "one", "a b c", prose(1, 60), prose(1, 60), long, long + " end", "x" * 20_000]
