"""Quality rules: does a text look like its language?

Two histograms describe a document: the classes of its characters, and its use of
the most common words of its language. Both are compared with what is usual in that
language by Jensen-Shannon distance (0: alike, 1: nothing in common). The references
are general figures, not learned from the documents, so a corpus full of junk can't
set them. Short texts vary by chance, so each comparison has a least length. Plain
counts come first and reject what is too short or repeats itself.

Everything here is built-in column functions; a document is one row throughout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW = 20, 30, 8
MIN_CHARS_COMPARED, MAX_CHAR_DISTANCE = 200, 0.3
MIN_WORDS_COMPARED, MAX_WORD_DISTANCE, CHANCE = 100, 0.15, 1.5
"""Word use may differ by ``MAX_WORD_DISTANCE`` and, by chance, ``CHANCE / sqrt(words)``."""

# The most common words of each language, from general frequency lists.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it", "for", "on", "was", "with"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "des", "auf"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un"],
}
N_COMMON = 12
WORD_SHARES = [0.06 / rank for rank in range(1, N_COMMON + 1)]
"""Shares of a language's most common words: by Zipf's law the second has half the first's, and so on."""

# Usual shares of characters in prose: capitals, digits, sentence marks, other marks, white space.
CHARACTER_SHARES = {
    "en": [0.03, 0.005, 0.025, 0.002, 0.17],
    "fr": [0.03, 0.005, 0.035, 0.002, 0.17],
    "de": [0.05, 0.005, 0.025, 0.002, 0.15],
    "es": [0.03, 0.005, 0.025, 0.002, 0.17],
}
OTHER_SHARES = [0.03, 0.01, 0.05, 0.002, 0.0]
"""For all other languages. Some write without spaces, so spaces count as letters."""


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def repeated_words(words: Column, width: int = WINDOW) -> Column:
    """How many words lie in a run of ``width`` words that occurs twice or more in the array.

    ``width`` is a power of two: hashes of runs are made from those of their halves.
    """
    def covered(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        same = lambda rows, row, i: F.coalesce(F.get(rows, i).run == row.run, F.lit(False))
        places = _once(ordered, lambda rows: F.sort_array(F.transform(
            F.filter(rows, lambda row, i: same(rows, row, i - 1) | same(rows, row, i + 1)), lambda row: row.at)))
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("upto"))
        return F.aggregate(places, start, lambda state, at: F.struct(
            (state.total + at + width - F.greatest(state.upto, at)).alias("total"), (at + width).alias("upto")),
            lambda state: state.total)

    def doubled(hashes: Column, span: int) -> Column:
        """From hashes of ``span`` words each to whether and where runs of ``width`` words repeat."""
        if span < width:
            longer = F.transform(hashes, lambda run, i: F.xxhash64(run, F.get(hashes, i + span)))
            return _once(longer, lambda runs: doubled(runs, 2 * span))
        whole = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - width + 1, F.lit(0)))
        return _once(whole, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))

    return _once(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: doubled(hashes, 1))


def _char_classes(rest: Column, length: Column, word_chars: Column) -> Column:
    """Characters of each class, given those that are neither small letters nor white space."""
    count = lambda kind: (F.length(rest) - F.length(F.regexp_replace(rest, kind, ""))).cast("long")
    counted = [count(kind) for kind in (r"\p{Lu}+", r"\p{Nd}+", r"[.,;:!?'\"()-]+", r"[\p{S}\p{P}&&[^.,;:!?'\"()-]]+")]
    return _once(F.array(*counted), lambda c: F.concat(c, F.array(
        length - word_chars, word_chars - F.aggregate(c, F.lit(0).cast("long"), lambda a, b: a + b))))


def text_measures(documents: DataFrame) -> DataFrame:
    """Add ``measures`` to each row: the counts of the plain rules and both histograms.

    ``char_classes`` counts capitals, digits, sentence marks, other marks, white
    space and everything else; ``common`` counts each of the language's common
    words and, last, all other words.
    """
    text = F.coalesce("text", F.lit(""))
    # The same words follow as they stand at the beginning of a sentence.
    lists = F.create_map(*(x for lang, words in COMMON_WORDS.items()
                           for x in (F.lit(lang), F.array(*map(F.lit, [*words, *map(str.capitalize, words)])))))
    common = F.coalesce(lists[F.coalesce("lang", F.lit(""))], F.expr("cast(array() as array<string>)"))
    rows = documents.withColumn("measures", F.struct(text.alias("text"), common.alias("common")))

    def measured(words: Column, rest: Column) -> Column:
        text, length = F.col("measures.text"), F.length("measures.text").cast("long")
        word_chars = F.length(F.array_join(words, "")).cast("long")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        known = F.filter(F.transform(words, lambda w: F.array_position(F.col("measures.common"), w)), lambda at: at > 0)
        hits = _once(known, lambda found: F.transform(F.sequence(F.lit(1), F.lit(N_COMMON)), lambda i: F.size(
            F.filter(found, lambda at: (at - 1) % N_COMMON == i - 1)).cast("long")))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), word_chars.alias("word_chars"),
            (F.length(rest) - F.length(F.regexp_replace(rest, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
            _once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
            _char_classes(rest, length, word_chars).alias("char_classes"),
            _once(hits, lambda h: F.concat(h, F.array(F.size(words) - F.aggregate(
                h, F.lit(0).cast("long"), lambda a, b: a + b)))).alias("common"))
    # Most characters are small letters and white space; marks are counted in what is left.
    rest = F.regexp_replace("measures.text", r"[\p{Ll}\s]+", "")
    return rows.withColumn("measures", _once(F.struct(_words(F.col("measures.text")).alias("words"), rest.alias("rest")),
                                             lambda found: measured(found.words, found.rest)))


def _shares(counts: Column) -> Column:
    return _once(F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b),
                 lambda total: F.transform(counts, lambda n: F.when(total > 0, n / total).otherwise(0.0)))


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Distance of two histograms given as arrays of shares, between 0 and 1."""
    part = lambda a, m: F.when(a > 0, a * F.log2(a / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, (a + b) / 2) + part(b, (a + b) / 2))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda x, y: x + y) / 2, F.lit(0.0)))


def _whole(shares: list[float]) -> list[float]:
    """The shares and, last, what they leave."""
    return [*shares, 1 - sum(shares)]


def judged(measured: DataFrame) -> DataFrame:
    """Add ``verdict``: ``base_failed``, both distances (null: too short to compare) and ``kept``."""
    lang = F.coalesce("lang", F.lit(""))
    array = lambda shares: F.array(*map(F.lit, shares))
    usual = F.create_map(*(x for name, shares in CHARACTER_SHARES.items() for x in (F.lit(name), array(_whole(shares)))))
    listed = lang.isin(*CHARACTER_SHARES)
    spaces_as_letters = lambda c: F.array(c[0], c[1], c[2], c[3], F.lit(0).cast("long"), c[4] + c[5])

    def distances(m: Column) -> Column:
        chars = F.when(listed, jensen_shannon_distance(_shares(m.char_classes), usual[lang])).otherwise(
            jensen_shannon_distance(_shares(spaces_as_letters(m.char_classes)), array(_whole(OTHER_SHARES))))
        words = jensen_shannon_distance(_shares(m.common), array(_whole(WORD_SHARES)))
        failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEATED_PERCENT * m.n_words)
        return F.struct(failed.alias("base_failed"), F.when(m.word_chars >= MIN_CHARS_COMPARED, chars).alias("char_distance"),
                        F.when(listed & (m.n_words >= MIN_WORDS_COMPARED), words).alias("word_distance"),
                        (MAX_WORD_DISTANCE + CHANCE / F.sqrt(F.greatest(m.n_words, F.lit(1)))).alias("limit"))

    def kept(d: Column) -> Column:
        return F.struct(d.base_failed, d.char_distance, d.word_distance, (
            ~d.base_failed & (F.coalesce(d.char_distance, F.lit(0.0)) <= MAX_CHAR_DISTANCE)
            & (F.coalesce(d.word_distance, F.lit(0.0)) <= d.limit)).alias("kept"))
    return measured.withColumn("verdict", _once(_once(F.col("measures"), distances), kept))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """Judge every document: one row of counts, distances and ``kept`` per input row.

    ``documents`` has ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    A null text counts as empty and fails for having too few words. Languages
    without a word list are compared by characters only. Repeated rows are judged
    each. An empty table gives an empty result.
    """
    measured = text_measures(documents.select("doc_id", "lang", "text")).select("doc_id", "lang", "measures")
    return judged(measured).select(
        "doc_id", *(F.col(f"measures.{name}") for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        *(F.col(f"verdict.{name}") for name in ("base_failed", "kept", "char_distance", "word_distance")))


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the rules keep, with their columns unchanged.

    Every row is judged by itself, as in ``quality_verdicts``, and nothing is shuffled.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns)).alias("row")
    kept = judged(text_measures(documents.select("lang", "text", row))).where("verdict.kept")
    return kept.select(*(F.col(f"row.`{name}`").alias(name) for name in documents.columns))
