"""Spelling variants: words that differ from a far more frequent word by one letter.

To compare no more words than needed, a word of a pair's shorter length is cut into two
disjoint chunks. One edit can touch only one of them, so the other stands unchanged
in the longer word, at its place or one further. The touched chunk is cut in two again,
and of its parts, too, one is unchanged. So a word is looked up by three of its four
quarters, and the other word by the letters that lie where those quarters can be.
Words that meet are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import checkpoint_root

WORDS_HELD = 500_000
"""A task sends its counts on when it holds this many distinct words."""


def _counted(min_letters: int):
    word = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % min_letters)

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array([w.decode("latin-1") for w in counts], pa.string()),
                                pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # All letters of words are in Latin-1; every other character ends a word, as "?" does.
                counts.update(word.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(counts) > WORDS_HELD:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)
    return run


def count_words(documents: DataFrame, min_letters: int = 7) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of at least ``min_letters`` letters.

    A word is a longest run of A-Z, a-z and the characters from U+00C0 to U+00FF;
    A-Z count as a-z. Null texts have no words.
    """
    return (documents.select("text").mapInArrow(_counted(min_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _quarters(length: Column, longer: int) -> list[tuple[Column, Column, Column, Column]]:
    """Start and length of the two runs of letters that stay when one quarter is edited.

    Quarters are those of a word of ``length`` letters. With ``longer`` 1, places are
    those in a word with one letter more, inserted in the edited quarter.
    """
    half = F.floor(length / 2).cast("int")
    first, third = F.floor(half / 2).cast("int"), half + F.floor((length - half) / 2).cast("int")
    bounds = [F.lit(0), first, half, third, length]
    return [(F.lit(0), bounds[i], bounds[i + 1] + longer, length - bounds[i + 1]) for i in range(4)]


def _keys(length: Column, longer: int) -> Column:
    piece = lambda start, size: F.substring(F.col("word"), start + 1, size)
    return F.array(*(F.xxhash64(length, F.lit(i), piece(a, n), piece(b, m))
                     for i, (a, n, b, m) in enumerate(_quarters(length, longer))))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced character turns into each other.

    ``words`` has distinct ``word`` of four characters or more and ``n``. Returns
    ``word``, ``near`` and ``near_n``, each pair in both directions.
    """
    length = F.length("word")
    chunks = words.select(F.explode(_keys(length, 0)).alias("key"), F.col("word").alias("short"), F.col("n").alias("short_n"))
    same = chunks.select("key", F.col("short").alias("long"), F.col("short_n").alias("long_n"), F.lit(True).alias("same"))
    grams = words.select(F.explode(_keys(length - 1, 1)).alias("key"), F.col("word").alias("long"), F.col("n").alias("long_n"),
                         F.lit(False).alias("same"))
    pairs = (chunks.join(same.unionByName(grams), "key").where("not same or short < long")
             .where(F.levenshtein("short", "long", 1) == 1).select("short", "short_n", "long", "long_n").distinct())
    side = lambda word, near, n: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(n).alias("near_n"))
    return pairs.select(F.explode(F.array(side("short", "long", "long_n"), side("long", "short", "short_n"))).alias("pair")
                        ).select("pair.*")


def _roots(forms: DataFrame, most: int, factor: int) -> DataFrame:
    """Follow forms to the last one. Each is ``factor`` times as frequent, which bounds the length of a chain."""
    steps, reach = 1, 1
    while factor ** steps <= most:
        steps += 1
    roots = forms.select("word", F.col("form").alias("root"))
    while reach < steps:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(after, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
        reach *= 2
    return roots


def spelling_variants(documents: DataFrame, min_letters: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """Group the spellings of every word of a corpus under its frequent form.

    ``documents`` has ``text``; other columns are ignored. Returns one row per word
    of ``min_letters`` letters or more (see ``count_words``) that occurs ``min_count``
    times or more: ``word``, ``form`` (the most frequent word one edit away, the first in
    code-point order among equals, if it occurs at least ``factor`` times as often; else
    null), ``root`` (the form of the form, and so on; the word itself without a form),
    ``n``, ``n_near`` (words one edit away) and ``form_n`` (occurrences of the form).
    Null and empty texts have no words; repeated rows count each. An empty table
    gives an empty result.
    """
    if min_letters < 4 or factor < 2:
        raise ValueError("words need four letters or more, and forms must be more frequent")
    checkpoint_root(documents.sparkSession)
    words = count_words(documents, min_letters).where(F.col("n") >= min_count).checkpoint()
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best"))
    found = (words.join(near, "word", "left").withColumn("form_n", -F.col("best.rank"))
             .withColumn("form_n", F.when(F.col("form_n") >= factor * F.col("n"), F.col("form_n")))
             .select("word", F.when(F.col("form_n").isNotNull(), F.col("best.form")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n").checkpoint())
    most = found.agg(F.max("n")).first()[0] or 0
    roots = _roots(found.where("form is not null"), most, factor)
    return (found.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
