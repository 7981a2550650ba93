"""Removal of passages that already stand earlier in the corpus.

A passage is repeated where a window of so many words equals an earlier one. Most
windows are unique, so a first reading only estimates how often each occurs. Every
task counts its windows in a sketch with a fixed number of counters, the sketches are
added up, and a counter shared by several windows can only make the estimate too
high. A second reading groups the windows that may be repeated, exactly, and
loses none.

Neighbouring windows share a counter: that of the five words with the smallest hash in
them, their anchor. Equal windows have equal anchors, each at a place of its own, so
counting anchors instead of windows is still an overestimate, with an eighth of the work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.words import combine, hash_words, mix

ANCHOR_WORDS = 5
COUNTERS = 1 << 28
"""Counters of the sketch. Tasks get one bit for each (32 MB); in a full sketch the second reading groups more."""
TEXTS_AT_ONCE, WORDS_AT_ONCE = 1000, 1 << 19
_PLACE = np.uint64(0xFFFFFFFF)


def _window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, put together from shorter runs."""
    runs, size = words, 1
    join = lambda left, right: mix(left[:len(right)] * np.uint64(0x9E3779B97F4A7C15) + right)
    for bit in f"{width:b}"[1:]:
        runs, size = join(runs, runs[size:]), 2 * size
        if bit == "1":
            runs, size = join(runs, words[size:]), size + 1
    return runs


def _anchor_places(grams: np.ndarray, reach: int) -> np.ndarray:
    """Per window of ``reach`` neighbouring anchor candidates, the place of the first smallest."""
    low, span = grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), 1
    while span < reach:
        step = min(span, reach - span)
        low, span = np.minimum(low[:-step], low[step:]), span + step
    return (low & _PLACE).astype(np.int64)


def _windows(texts: list[str | None], width: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Words of the texts a part at a time, with the windows that begin in each part.

    Yields the words, anchor candidates and, per window, its first word there, text, first
    word in the text and anchor.
    """
    words, bounds = hash_words(texts, fold_case=False)
    for first in range(0, len(words) - width + 1, WORDS_AT_ONCE):
        near = words[first:first + WORDS_AT_ONCE + width - 1]
        begins = np.arange(len(near) - width + 1)
        text = np.searchsorted(bounds, begins + first, "right") - 1
        whole = begins + first + width <= bounds[text + 1]
        grams = combine(near, ANCHOR_WORDS)
        anchors = _anchor_places(grams, width - ANCHOR_WORDS + 1)
        yield near, grams, begins[whole], text[whole], (begins + first - bounds[text])[whole], anchors[whole]


def _sketched(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for _, grams, *_, anchors in _windows(batch.column("text").slice(at, TEXTS_AT_ONCE).to_pylist(), width):
                    # Anchors of neighbouring windows come in order of place.
                    distinct = anchors[np.diff(anchors, prepend=-1) != 0]
                    counters, n = np.unique(grams[distinct] % np.uint64(COUNTERS), return_counts=True)
                    yield pa.record_batch([pa.array(counters.astype(np.int64)), pa.array(n.astype(np.int64))], ["counter", "n"])
    return run


def _repeated_counters(documents: DataFrame, width: int) -> np.ndarray:
    """One bit per counter of the merged sketch: whether it reached two."""
    sums = (documents.select("text").mapInArrow(_sketched(width), "counter long, n long")
            .groupBy("counter").agg(F.sum("n").alias("n")).where("n > 1"))
    packed = (sums.groupBy(F.expr("counter div 64").alias("place"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(counter % 64 as int))")).alias("bits")).toArrow())
    bits = np.zeros(-(-COUNTERS // 64), np.uint64)
    bits[packed.column("place").to_numpy()] = packed.column("bits").to_numpy().view(np.uint64)
    return bits


def _maybe_repeated(repeated: np.ndarray, width: int):
    """Windows whose counter reached two.

    The first of each in its part is to be compared with other parts, ``run`` 0. All later ones are
    known to be repeated; neighbouring ones are one row, with their number in ``run``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE).sort_by("doc_id")
                ids = part.column("doc_id").to_numpy()
                for near, grams, begins, text, start, anchors in _windows(part.column("text").to_pylist(), width):
                    counters = grams[anchors] % np.uint64(COUNTERS)
                    likely = repeated[counters >> np.uint64(6)] >> (counters & np.uint64(63)) & np.uint64(1) == 1
                    hashes = _window_hashes(near, width)[begins[likely]].view(np.int64)
                    ids_of, start, check = ids[text[likely]], start[likely], grams[anchors[likely]].astype(np.uint32).view(np.int32)
                    order = np.lexsort((start, ids_of, check, hashes))
                    new = (np.diff(hashes[order], prepend=~hashes[order[:1]]) != 0) | (np.diff(check[order], prepend=check[order[:1]]) != 0)
                    leader = order[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
                    later = np.empty(len(order), bool)
                    later[order] = (ids_of[order] != ids_of[leader]) | (start[order] != start[leader])
                    follows = later[1:] & later[:-1] & (np.diff(start) == 1) & (np.diff(ids_of) == 0)
                    shown = np.flatnonzero(np.append(True, ~follows)[:len(later)])
                    size = np.diff(shown, append=len(later)) * later[shown]
                    yield pa.record_batch([pa.array(x[shown]) for x in (hashes, check, ids_of, start.astype(np.int32))]
                                          + [pa.array(size.astype(np.int32))], ["window", "check", "doc_id", "start", "run"])
    return run


def _without(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                texts, sizes, removed = [], [], []
                for text, runs in zip(part.column("text"), part.column("runs"), strict=True):
                    words = (text.as_py() or "").encode().split()
                    sizes.append(len(words))
                    removed.append(0)
                    if runs.is_valid:
                        found = runs.values.to_numpy()
                        begins, ends = found >> 32, (found >> 32) + (found & 0xFFFFFFFF) + width - 1
                        edges = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edges, np.minimum(begins, len(words)), 1)
                        np.add.at(edges, np.minimum(ends, len(words)), -1)
                        kept = np.cumsum(edges)[:-1] == 0
                        removed[-1] = len(words) - int(np.count_nonzero(kept))
                        words = compress(words, kept.tolist())
                    texts.append(b" ".join(words).decode())
                yield pa.record_batch([part.column("doc_id"), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()),
                                       pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])
    return run


def remove_repeated_passages(documents: DataFrame, width: int = 20) -> DataFrame:
    """Remove every word that lies in a repeated window of ``width`` words.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of characters other than white space, compared as they are. A window is
    repeated if its words also begin earlier: in a document with a smaller id, or
    further up in the same one. What is earlier is judged on the input, not on what
    is left. Returns ``doc_id``, ``text`` (the words kept, one space between them),
    ``n_words`` and ``n_removed``. Null, empty and shorter texts lose nothing. Rows with
    the same id count as one document, so equal ones keep their words; rows without
    an id are not compared. An empty table gives an empty result.
    """
    if width < ANCHOR_WORDS:
        raise ValueError(f"passages have {ANCHOR_WORDS} words or more")
    texts = documents.select("doc_id", "text")
    known = texts.where("doc_id is not null and text is not null")
    repeated = _repeated_counters(known, width)
    windows = known.mapInArrow(_maybe_repeated(repeated, width), "window long, check int, doc_id long, start int, run int")
    place = F.rank().over(Window.partitionBy("window", "check").orderBy("doc_id", "start"))
    runs = (windows.withColumn("place", place).where("run > 0 or place > 1")
            .select("doc_id", F.expr("shiftleft(cast(start as long), 32) | greatest(run, 1)").alias("run"))
            .groupBy("doc_id").agg(F.collect_list("run").alias("runs")))
    return (texts.join(runs, "doc_id", "left").select("doc_id", "text", "runs")
            .mapInArrow(_without(width), "doc_id long, text string, n_words long, n_removed long"))
