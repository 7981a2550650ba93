"""Finding benchmark items inside training documents.

A window as long as an item slides over every document. The window's SimHash, a
64-bit fingerprint whose bits are votes of its word pairs, is looked up among the
items' fingerprints. To find all within ``RADIUS`` bits, fingerprints are indexed by
four blocks of 16 bits: of at most 11 differing bits, some block holds at most two,
and the index lists every item under each block value up to two bits away. Edits can
move a fingerprint further, so each item is also looked for by its rarest shingles:
as many as a document cannot all lack and still reach the threshold. What is
found is verified on the words themselves: the share of the item's weighted
five-word shingles that the document has at that place.

Windows have the largest power of two of words that fits an item, and an item is
looked for by its first and its last such window, which together cover it. So a few
window lengths serve items of all lengths. Items of fewer than ``MIN_ITEM_WORDS``
words are looked for by their exact word sequence.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import combine, hash_words

SHINGLE_WORDS, RADIUS, BLOCKS = 5, 11, 4
MIN_ITEM_WORDS = 8
ITEMS_AT_ONCE = 5_000
"""Tasks get this many items at most; a larger benchmark takes several passes."""
WORDS_AT_ONCE = 1 << 15


def _votes(words: np.ndarray) -> np.ndarray:
    """Running totals of the 64 votes of each neighbouring pair of words; they may wrap."""
    pairs = combine(words, 2)
    bits = np.unpackbits(pairs.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8)
    totals = np.zeros((len(pairs) + 1, 64), np.int16)
    np.cumsum(bits * np.int8(2) - np.int8(1), axis=0, dtype=np.int16, out=totals[1:])
    return totals


def _fingerprints(totals: np.ndarray, width: int) -> np.ndarray:
    """SimHash of every window of ``width`` words."""
    votes = totals[width - 1:] - totals[:len(totals) - width + 1]
    return np.packbits(votes > 0, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Benchmark items by window length and fingerprint block, short ones by their word sequence.

    ``shared`` are shingles of several items of the whole benchmark, ascending, and ``holders`` how many hold each.
    """

    def __init__(self, item_ids: list[int], texts: list[str], threshold: float, min_words: int,
                 shared: np.ndarray, holders: np.ndarray):
        words, bounds = hash_words(texts)
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in range(max(min_words, 1), MIN_ITEM_WORDS):
            items = np.flatnonzero(np.diff(bounds) == size)
            if len(items):
                values = combine(words, size)[bounds[items]]
                order = np.argsort(values, kind="stable")
                self.short[size] = values[order], np.array(item_ids, np.int64)[items[order]]
        known = [(i, words[a:b]) for i, a, b in zip(item_ids, bounds[:-1], bounds[1:], strict=True)
                 if b - a >= max(min_words, MIN_ITEM_WORDS)]
        self.ids = np.array([i for i, _ in known], np.int64)
        self.sizes = np.array([len(w) for _, w in known], np.int64)
        shingles = [np.unique(combine(w, SHINGLE_WORDS)) for _, w in known]
        # A shingle that many items share says less about each of them.
        shared, holders = np.append(shared, np.uint64(0)), np.append(holders, 1)
        places = [np.searchsorted(shared[:-1], s) for s in shingles]
        self.shingles = [(s, 1 / np.where(shared[at] == s, holders[at], 1)) for s, at in zip(shingles, places, strict=True)]
        self._set_seeds([w for _, w in known], threshold)
        self.by_width: dict[int, tuple] = {}
        widths = 1 << (np.frexp(self.sizes)[1] - 1)
        for width in np.unique(widths).tolist():
            items = np.flatnonzero(widths == width)
            prints, owners, places = [], [], []
            for i in items.tolist():
                own = _fingerprints(_votes(known[i][1]), width)
                for place in {0, len(own) - 1}:
                    prints.append(own[place])
                    owners.append(i)
                    places.append(place)
            prints = np.array(prints, np.uint64)
            self.by_width[width] = (prints, np.array(owners), np.array(places), self._blocks(prints))

    def _set_seeds(self, items: list[np.ndarray], threshold: float) -> None:
        """Keep the heaviest shingles of each item that together weigh more than a leak may lack."""
        seeds = []
        for i, (words, (shingles, weights)) in enumerate(zip(items, self.shingles, strict=True)):
            order = np.argsort(-weights, kind="stable")
            enough = np.searchsorted(np.cumsum(weights[order]), (1 - threshold) * weights.sum() + 1e-9, "right") + 1
            runs = combine(words, SHINGLE_WORDS)
            places = np.flatnonzero(np.isin(runs, shingles[order[:enough]]))
            seeds.append((runs[places], np.full(len(places), i), places))
        values, owners, places = map(np.concatenate, zip(*seeds, strict=True)) if seeds else (np.empty(0, np.uint64),) * 3
        order = np.argsort(values, kind="stable")
        self.seeds = values[order], owners[order], places[order]
        self.seed_ends = np.zeros(65536, bool)
        self.seed_ends[values.astype(np.uint16)] = True

    def _seeded(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        values, owners, places = self.seeds
        runs = combine(words, SHINGLE_WORDS)
        at = np.flatnonzero(self.seed_ends[runs.astype(np.uint16)])
        first, last = (np.searchsorted(values, runs[at], side) for side in ("left", "right"))
        for i in np.flatnonzero(last > first).tolist():
            for seed in range(first[i], last[i]):
                yield int(at[i]) - int(places[seed]), int(owners[seed])

    @staticmethod
    def _blocks(prints: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per block, where each of its 65,536 values begins in a list of fingerprint numbers."""
        one = np.append(np.uint64(0), np.uint64(1) << np.arange(16, dtype=np.uint64))
        near = np.unique(one[:, None] ^ one)
        blocks = []
        for block in range(BLOCKS):
            values = ((prints >> np.uint64(16 * block) & np.uint64(0xFFFF))[:, None] ^ near).ravel().astype(np.uint16)
            order = np.argsort(values, kind="stable")
            starts = np.append(0, np.cumsum(np.bincount(values, minlength=65536)))
            blocks.append((starts, (order // len(near)).astype(np.int32)))
        return blocks

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int]]:
        """Places (first word) where an item may begin, from fingerprints within the radius and rare shingles."""
        yield from self._seeded(words)
        totals = _votes(words)
        for width, (prints, owners, places, blocks) in self.by_width.items():
            if len(totals) < width:
                continue
            found = _fingerprints(totals, width)
            for block, (starts, numbers) in enumerate(blocks):
                values = (found >> np.uint64(16 * block)).astype(np.uint16)
                listed = np.flatnonzero((starts[1:] > starts[:-1])[values])
                first = starts[values[listed]]
                counts = starts[values[listed].astype(np.int64) + 1] - first
                at = np.repeat(listed, counts)
                number = numbers[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
                near = np.bitwise_count(found[at] ^ prints[number]) <= RADIUS
                yield from zip((at[near] - places[number[near]]).tolist(), owners[number[near]].tolist(), strict=True)

    def short_items(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text number, item id and first word of every short item in a text, once per text."""
        for size, (values, ids) in self.short.items():
            runs = combine(words, size)
            at = np.flatnonzero(np.isin(runs, values))
            docs = np.searchsorted(bounds, at, "right") - 1
            inside = at + size <= bounds[docs + 1]
            at, docs = at[inside], docs[inside]
            _, first = np.unique(np.stack([docs.astype(np.uint64), runs[at]]), axis=1, return_index=True)
            for doc, place in zip(docs[first].tolist(), at[first].tolist(), strict=True):
                for item in ids[slice(*(np.searchsorted(values, runs[place], side) for side in ("left", "right")))].tolist():
                    yield doc, item, place - int(bounds[doc])

    def similarity(self, words: np.ndarray, item: int, start: int) -> float:
        """Weighted share of the item's shingles in the document around ``start``."""
        slack = int(self.sizes[item]) // 8
        there = combine(words[max(0, start - slack):max(0, start + int(self.sizes[item]) + slack)], SHINGLE_WORDS)
        shingles, weights = self.shingles[item]
        return float(weights[np.isin(shingles, there)].sum() / weights.sum())


def _found(index: ItemIndex, threshold: float):
    longest = 1 << max(index.sizes.max(initial=1).item().bit_length() - 1, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                words, bounds = hash_words(part.column("text").to_pylist())
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for first in range(0, len(words), WORDS_AT_ONCE):
                    near = words[first:first + WORDS_AT_ONCE + longest]
                    for place, item in sorted(set(index.candidates(near))):
                        # Windows may run over the end of a text; the words are compared within one text.
                        at = first + place
                        inside = min(max(at + int(index.sizes[item]) // 2, 0), len(words) - 1)
                        doc = int(np.searchsorted(bounds, inside, "right")) - 1
                        if best.get((doc, item), (0.0, 0))[0] < 1:
                            likeness = index.similarity(words[bounds[doc]:bounds[doc + 1]], item, at - int(bounds[doc]))
                            if likeness >= max(threshold, best.get((doc, item), (0.0, 0))[0]):
                                best[doc, item] = likeness, max(0, at - int(bounds[doc]))
                ids = part.column("doc_id").to_pylist()
                rows += [(ids[doc], int(index.ids[item]), *what) for (doc, item), what in best.items()]
                rows += [(ids[doc], item, 1.0, place) for doc, item, place in index.short_items(words, bounds)]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.int64()), strict=True)],
                    ["doc_id", "item_id", "similarity", "first_word"])
    return run


def _shingles_of_items(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = hash_words(batch.column("text").to_pylist())
            own = [np.unique(combine(words[a:b], SHINGLE_WORDS)) for a, b in itertools.pairwise(bounds)
                   if b - a >= max(min_words, MIN_ITEM_WORDS)]
            yield pa.record_batch([pa.array(np.concatenate([*own, words[:0]]).view(np.int64))], ["shingle"])
    return run


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                    min_item_words: int = 1) -> DataFrame:
    """Every benchmark item that a document holds, in full or nearly.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Returns ``doc_id``, ``item_id``,
    ``similarity`` (weighted share of the item's five-word shingles, at least
    ``threshold``) and ``first_word`` (where the item begins, counted in words).
    Items of fewer than ``MIN_ITEM_WORDS`` words are reported where they stand word
    for word; as such phrases also occur by chance, ``min_item_words`` can leave them
    out. So are items with a null id. Equal items are each reported. Null and empty
    texts hold nothing; without documents or items the result is empty.
    """
    schema = "doc_id long, item_id long, similarity double, first_word long"
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    shingles = lambda rows: rows.select("text").mapInArrow(_shingles_of_items(min_item_words), "shingle long")
    # Counted over the whole benchmark, so an item weighs the same however the benchmark is dealt out.
    shared = shingles(items).groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    passes = items.count() // ITEMS_AT_ONCE + 1
    found = documents.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        known = shared.join(shingles(part), "shingle", "left_semi").toArrow()
        values = known.column("shingle").to_numpy().view(np.uint64)
        order, rows = np.argsort(values), part.toArrow()
        index = ItemIndex(rows.column("item_id").to_pylist(), rows.column("text").to_pylist(), threshold, min_item_words,
                          values[order], known.column("holders").to_numpy()[order])
        if len(index.ids) or index.short:
            found = found.unionByName(documents.select("doc_id", "text").mapInArrow(_found(index, threshold), schema))
    return found


def without_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                  min_item_words: int = MIN_ITEM_WORDS) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, with their columns unchanged.

    Items of fewer than ``min_item_words`` words do not count, as they occur by chance.
    Null and empty texts stay. Every row is judged by its own text, also where ids are
    null or repeated.
    """
    row = F.xxhash64("doc_id", "text")
    leaks = benchmark_leaks(documents.select(row.alias("doc_id"), "text"), benchmark, threshold, min_item_words)
    found = leaks.select(F.col("doc_id").alias("__row")).distinct()
    return documents.join(found, row == F.col("__row"), "left_anti")
