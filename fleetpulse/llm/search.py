"""Ranked search: the best documents for each of a set of queries, by the words they share.

Documents are indexed in blocks. Each word has a posting list there: the documents that
hold it, in order, with its impact on their scores. Over every list lies a sparse table
that gives the highest impact in any stretch of documents at once. Summed over a query's
words this bounds the score of all documents in a stretch, so the search takes the most
promising stretch first, scores the document with its highest impact, and goes on with
the stretches to both sides, until none can hold a better document than those found.

Only words of the queries are indexed. Impacts are integers and depend on counts over
all documents, so a score is the same in every block.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import shared_work_dir

QUERIES_AT_ONCE = 5_000
"""Tasks get this many queries at most; a larger set takes several readings of the documents."""
BLOCK_TEXTS = 5_000
SHORT, AT_ONCE = 16, 128
"""Stretches of ``SHORT`` documents are scored as a whole; ``AT_ONCE`` stretches are looked at together."""
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Longest runs of letters, digits and all characters beyond ASCII; A-Z count as a-z."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _indexed(number_of: dict[bytes, int]):
    """One row per block: its documents and their lengths, and the postings of each query word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_TEXTS):
                part = batch.slice(at, BLOCK_TEXTS)
                lengths, known = [], []
                for i, text in enumerate(part.column("text")):
                    terms = terms_of(text.as_py())
                    lengths.append(len(terms))
                    known.append(np.array([number_of[t] for t in terms if t in number_of], np.int64) * BLOCK_TEXTS + i)
                places, counts = np.unique(np.concatenate(known), return_counts=True)
                per_term = np.bincount(places // BLOCK_TEXTS, minlength=len(number_of))
                columns = (part.column("doc_id").to_numpy(), np.array(lengths, np.int64), per_term.astype(np.int32),
                           (places % BLOCK_TEXTS).astype(np.uint16), counts.astype(np.int32))
                yield pa.record_batch([pa.array([c.tobytes()], pa.binary()) for c in columns],
                                      ["ids", "lengths", "per_term", "docs", "counts"])
    return run


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per query word; number -1 is all documents with words and -2 all their words."""
    for batch in batches:
        for lengths, per_term in zip(batch.column("lengths"), batch.column("per_term"), strict=True):
            lengths, held = np.frombuffer(lengths.as_buffer(), np.int64), np.frombuffer(per_term.as_buffer(), np.int32)
            terms = np.flatnonzero(held)
            yield pa.record_batch([pa.array(np.append(terms, [-1, -2])),
                                   pa.array(np.append(held[terms].astype(np.int64), [np.count_nonzero(lengths), lengths.sum()]))],
                                  ["term", "n"])


class Postings:
    """The posting lists of one block, one after the other, under a sparse table of range maxima."""

    def __init__(self, per_term: np.ndarray, docs: np.ndarray, impacts: np.ndarray, n_docs: int):
        self.docs, self.impacts, self.n_docs = docs.astype(np.int64), impacts, n_docs
        self.bounds = np.append(0, np.cumsum(per_term, dtype=np.int64))
        self.keys = np.repeat(np.arange(len(per_term)), per_term) * n_docs + self.docs
        # Row k holds, for each posting, the place of the highest impact among it and the 2^k - 1 after it.
        self.highest = [np.arange(len(docs), dtype=np.int32)]
        while 2 << (len(self.highest) - 1) <= per_term.max(initial=0):
            last, step = self.highest[-1], 1 << (len(self.highest) - 1)
            right = np.append(last[step:], last[-step:])
            self.highest.append(np.where(impacts[right] > impacts[last], right, last))
        self.highest = np.stack(self.highest)

    def peaks(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per stretch (row) the sum of its lists' highest impacts, and the document with the highest of all."""
        size = end - first
        level = np.frexp(np.maximum(size, 1))[1] - 1
        at = np.minimum(first, len(self.docs) - 1)
        left, right = self.highest[level, at], self.highest[level, np.maximum(end - (1 << level), 0)]
        high = np.where(self.impacts[right] > self.impacts[left], right, left)
        impact = np.where(size > 0, self.impacts[high], 0)
        return impact.sum(axis=1), self.docs[high[np.arange(len(high)), impact.argmax(axis=1)]]

    def best(self, terms: np.ndarray, wanted: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that include all of the ``wanted`` best with a score of ``floor`` or more."""
        terms = terms[self.bounds[terms + 1] > self.bounds[terms]]
        docs, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(terms):
            return docs, scores
        low, high = np.array([0]), np.array([self.n_docs])
        first, end = self.bounds[terms][None], self.bounds[terms + 1][None]
        bound, split = self.peaks(first, end)
        while len(bound):
            order = np.argsort(-bound, kind="stable")
            now, later = order[:AT_ONCE], order[AT_ONCE:]
            short = high[now] - low[now] <= SHORT
            whole, cut = now[short], now[~short]
            # Short stretches: add up all their postings.
            begins, sizes = first[whole].ravel(), (end[whole] - first[whole]).ravel()
            places = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            sums = np.bincount(self.docs[places], self.impacts[places], self.n_docs).astype(np.int64)
            # The others: score the document that splits them.
            at = np.searchsorted(self.keys, terms * self.n_docs + split[cut][:, None])
            held = at < end[cut]
            held[held] = self.keys[at[held]] == (terms * self.n_docs + split[cut][:, None])[held]
            sums[split[cut]] = np.where(held, self.impacts[np.minimum(at, len(self.docs) - 1)], 0).sum(axis=1)
            new = np.flatnonzero(sums >= floor)
            docs, scores = np.append(docs, new), np.append(scores, sums[new])
            if len(scores) > wanted:
                floor = max(floor, int(np.partition(scores, -wanted)[-wanted]))
                docs, scores = docs[scores >= floor], scores[scores >= floor]
            sides = [(low[cut], split[cut], first[cut], at), (split[cut] + 1, high[cut], at + held, end[cut])]
            sides = [np.concatenate(x) for x in zip(*sides, strict=True)]
            new_bound, new_split = self.peaks(*sides[2:])
            low, high, first, end, bound, split = (
                np.concatenate([old[later], new]) for old, new in
                zip((low, high, first, end, bound, split), (*sides, new_bound, new_split), strict=True))
            hopeful = (bound >= floor) & (high > low)
            low, high, first, end, bound, split = (x[hopeful] for x in (low, high, first, end, bound, split))
        return docs, scores


def _searched(item_ids: np.ndarray, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, wanted: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = (np.frombuffer(row[name], np.int64) for name in ("ids", "lengths"))
                docs, counts = np.frombuffer(row["docs"], np.uint16), np.frombuffer(row["counts"], np.int32).astype(np.int64)
                per_term = np.frombuffer(row["per_term"], np.int32)
                if not len(docs):
                    continue
                length = 50 + 50 * lengths[docs] * n_docs // n_terms
                impacts = np.repeat(weights, per_term) * (1_000_000_000 * counts // (1000 * counts + 20 * length))
                postings = Postings(per_term, docs, impacts, len(ids))
                for number, terms in enumerate(queries):
                    old_ids, old_scores = found[number]
                    floor = int(old_scores[-1]) if len(old_scores) == wanted else 1
                    places, scores = postings.best(terms, wanted, floor)
                    if len(places):
                        all_ids, all_scores = np.append(old_ids, ids[places]), np.append(old_scores, scores)
                        best = np.lexsort((all_ids, -all_scores))[:wanted]
                        found[number] = all_ids[best], all_scores[best]
        for number, (ids, scores) in enumerate(found):
            if len(ids):
                yield pa.record_batch([pa.array(np.full(len(ids), number)), pa.array(np.full(len(ids), item_ids[number])),
                                       pa.array(ids), pa.array(scores)], ["query", "item_id", "doc_id", "score"])
    return run


def _search_part(documents: DataFrame, item_ids: list[int], texts: list[str | None], wanted: int) -> DataFrame:
    spark = documents.sparkSession
    words = [sorted(set(terms_of(text))) for text in texts]
    number_of = {term: i for i, term in enumerate(sorted(set().union(*words)))}
    folder = shared_work_dir(spark, "search_index", uuid.uuid4().hex)
    (documents.select("doc_id", "text").where("doc_id is not null")
     .mapInArrow(_indexed(number_of), "ids binary, lengths binary, per_term binary, docs binary, counts binary")
     .write.option("compression", "zstd").parquet(folder))
    index = spark.read.parquet(folder)
    counted = (index.select("lengths", "per_term").mapInArrow(_holders, "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).toArrow())
    holders = dict(zip(counted.column("term").to_pylist(), counted.column("n").to_pylist(), strict=True))
    n_docs, n_terms = holders.get(-1, 0), holders.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(i, 0) + 1)))
                        for i in range(len(number_of))], np.int64)
    queries = [np.array([number_of[term] for term in terms], np.int64) for terms in words]
    found = index.mapInArrow(_searched(np.array(item_ids, np.int64), queries, weights, n_docs, n_terms, wanted),
                             "query long, item_id long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= wanted)
            .select("item_id", "rank", "doc_id", "score"))


def best_documents(documents: DataFrame, queries: DataFrame, wanted: int = 50) -> DataFrame:
    """The ``wanted`` documents with the highest scores for every query.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``;
    other columns are ignored. A word that few documents hold weighs more, and counts more
    the more often it stands in a document, less so in a long one. Returns ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``; equal scores stand by ascending ``doc_id``.
    Only scores above 0 are listed, so null and empty texts are never found and find
    nothing. Repeated rows are ranked each; rows without an id are left out. Without
    documents or queries the result is empty.
    """
    known = queries.where("item_id is not null and text is not null").select("item_id", "text")
    result = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    parts = known.count() // QUERIES_AT_ONCE + 1
    for number in range(parts):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).toArrow()
        if part.num_rows:
            result = result.unionByName(_search_part(documents, part.column("item_id").to_pylist(),
                                                     part.column("text").to_pylist(), wanted))
    return result
