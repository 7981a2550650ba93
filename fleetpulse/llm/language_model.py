"""A word-pair language model with deleted interpolation, learned from and applied to a corpus.

The probability of a word after another mixes three estimates: how often it
followed that word, how often it occurs at all, and an equal share for every
word. How much each counts depends on how often the earlier word was seen;
those weights are learned by expectation-maximisation on documents whose counts
were held back.

The tables of counts grow with the corpus, so no task ever holds them. Documents
are dealt into chunks. A chunk lists its distinct words and word pairs, sorted, and
sends each part of the hash range to the task that adds up this part over all
chunks. That task answers with the totals in the order of the list, which the chunk
can build again from its texts.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.words import combine, hash_words
from fleetpulse.session import shared_work_dir

FOLDS, HELD_OUT, TUNING = 5, 1, 0
"""Of five folds by the id's checksum, one is never learned from and one tunes the mixture."""
CHUNK_BYTES, PART_BYTES = 6 << 20, 24 << 20
END = np.array([0x9E6C63D0876A9A47], np.uint64)
CONTEXT_BUCKETS, CELLS_PER_DOUBLING = 24, 4
KEY_BYTES = {1: 6, 2: 4}
"""Bytes of a hash that are sent besides its part. Parts have a bounded size, so the
chance that two words (about 1 in 10^8) or word pairs (1 in 1000) meet does not grow."""


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and each text's bounds."""
    words, bounds = hash_words(texts)
    return np.insert(words, bounds[1:], END[0]), bounds + np.arange(len(bounds))


def _keys(tokens: np.ndarray, order: int) -> np.ndarray:
    """Per token, the hash of itself (order 1) or of the token before it and itself (order 2).

    Before the first token of a text stands the end of the one before.
    """
    return tokens if order == 1 else combine(np.concatenate([END, tokens]), 2)


def _lists(keys: np.ndarray, parts: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order of part, and where each key is in that list."""
    # The low bytes are sent, so the part comes from the high ones.
    part = (keys >> np.uint64(40)) % np.uint64(parts)
    short = keys & np.uint64((1 << 8 * KEY_BYTES[order]) - 1)
    ranked = part << np.uint64(8 * KEY_BYTES[order]) | short
    return np.unique(ranked, return_inverse=True)


def _send(parts: int):
    def run(table: pa.Table) -> pa.Table:
        tokens, bounds = _tokens(table.column("text").to_pylist())
        fold = np.repeat(table.column("fold").to_numpy(), np.diff(bounds))
        rows = []
        for order, width in KEY_BYTES.items():
            distinct, place = _lists(_keys(tokens, order), parts, order)
            part_of = distinct >> np.uint64(8 * width)
            starts = np.flatnonzero(np.diff(part_of, prepend=~part_of[:1]))
            fit, tune = (np.bincount(place[chosen], minlength=len(distinct)).astype(np.uint32)
                         for chosen in ((fold != HELD_OUT) & (fold != TUNING), fold == TUNING))
            short = distinct.view(np.uint8).reshape(-1, 8)[:, :width]
            rows += [(table.column("chunk")[0].as_py(), order, part, short[a:b].tobytes(), fit[a:b].tobytes(), tune[a:b].tobytes())
                     for part, a, b in zip(part_of[starts].tolist(), starts, [*starts[1:], len(distinct)], strict=True)]
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                        ["chunk", "gram", "part", "keys", "fit", "tune"])
    return run


def _add_up(table: pa.Table) -> pa.Table:
    width = KEY_BYTES[table.column("gram")[0].as_py()]
    sizes = [len(k.as_buffer()) // width for k in table.column("keys")]
    keys = np.zeros((sum(sizes), 8), np.uint8)
    keys[:, :width] = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint8).reshape(-1, width)
    distinct, place = np.unique(keys.view(np.uint64).ravel(), return_inverse=True)
    totals = [np.bincount(place, np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint32), len(distinct))
              .astype(np.int64) for name in ("fit", "tune")]
    cuts = np.cumsum(sizes)[:-1]
    # Totals are sent with four bytes each, or eight where one of them needs more.
    bytes_each = 4 if max(total.max() for total in totals) < 1 << 32 else 8
    answers = [[x.tobytes() for x in np.split(total.astype(f"<u{bytes_each}")[place], cuts)] for total in totals]
    first = np.arange(len(sizes)) == 0
    return pa.table({"chunk": table.column("chunk"), "gram": table.column("gram"), "part": table.column("part"),
                     "bytes_each": pa.array(np.full(len(sizes), bytes_each), pa.int32()),
                     "fit": pa.array(answers[0], pa.binary()), "tune": pa.array(answers[1], pa.binary()),
                     "types": pa.array(first * int(np.count_nonzero(totals[0] + totals[1])), pa.int64()),
                     "fit_types": pa.array(first * int(np.count_nonzero(totals[0])), pa.int64()),
                     "fit_tokens": pa.array(first * int(totals[0].sum()), pa.int64()),
                     "tokens": pa.array(first * int(totals[0].sum() + totals[1].sum()), pa.int64())})


def _received(documents: pa.Table, counts: pa.Table, parts: int, names: tuple[str, ...]):
    """Per token of a chunk: its count, its context's and the pair's; and the texts' bounds."""
    tokens, bounds = _tokens(documents.column("text").to_pylist())
    found = []
    counts = counts.sort_by([("gram", "ascending"), ("part", "ascending")])
    for order in KEY_BYTES:
        _, place = _lists(_keys(tokens, order), parts, order)
        own = counts.filter(pa.compute.equal(counts.column("gram"), order))
        total = sum(np.concatenate([np.frombuffer(values, f"<u{size}").astype(np.int64) for values, size in zip(
            own.column(name).to_pylist(), own.column("bytes_each").to_pylist(), strict=True)]) for name in names)
        found.append(total[place])
    words, pairs = found
    ends = words[bounds[1:] - 1][:1]
    return words, np.concatenate([ends, words[:-1]]), pairs, bounds


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts seen 0, 1, 2-3, 4-7, ... times."""
    return np.minimum(np.frexp(context.astype(np.float64))[1], CONTEXT_BUCKETS - 1)


def _tuning_cells(parts: int, tokens: int, types: int):
    """How often held-back tokens have which estimates, on a logarithmic grid, per context bucket."""
    def run(documents: pa.Table, counts: pa.Table) -> pa.Table:
        cells = np.empty((0, 3), np.int64)
        if documents.num_rows:
            words, contexts, pairs, _ = _received(documents, counts, parts, ("fit",))
            with np.errstate(divide="ignore", invalid="ignore"):
                ratios = [np.where(pairs > 0, pairs / np.maximum(contexts, 1), 0) * (types + 1), words / tokens * (types + 1)]
                grid = [np.where(r > 0, np.rint(np.log2(r) * CELLS_PER_DOUBLING), -10_000) for r in ratios]
            cells = np.stack([_bucket(contexts), *grid], axis=1).astype(np.int64)
        cells, n = np.unique(cells, axis=0, return_counts=True)
        return pa.table({"bucket": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": n.astype(np.int64)})
    return run


def learn_weights(cells: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights per context bucket by expectation-maximisation.

    ``cells`` has rows of bucket, grid place of the pair's and of the word's
    estimate (relative to an equal share), and number of tokens.
    """
    weights = np.tile([0.3, 0.6, 0.1], (CONTEXT_BUCKETS, 1))
    bucket, n = cells[:, 0].astype(int), cells[:, 3]
    estimates = np.column_stack([np.exp2(cells[:, 1:3] / CELLS_PER_DOUBLING), np.ones(len(cells))])
    estimates[:, :2][cells[:, 1:3] <= -10_000] = 0
    for _ in range(rounds):
        shares = weights[bucket] * estimates
        shares *= (n / shares.sum(axis=1))[:, None]
        # One token more for each estimate keeps every weight above zero.
        sums = np.column_stack([np.bincount(bucket, s, CONTEXT_BUCKETS) for s in shares.T]) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def _scores(parts: int, tokens: int, types: int, weights: np.ndarray):
    def run(documents: pa.Table, counts: pa.Table) -> pa.Table:
        empty = not documents.num_rows
        words, contexts, pairs, bounds = ([np.empty(0, np.int64)] * 3 + [np.zeros(1, np.int64)] if empty else
                                          _received(documents, counts, parts, ("fit", "tune")))
        mix = weights[_bucket(contexts)]
        chance = (mix[:, 0] * pairs / np.maximum(contexts, 1) + mix[:, 1] * words / max(tokens, 1) + mix[:, 2] / (types + 1))
        base = np.log10((words + 0.5) / (tokens + 0.5 * (types + 1)))
        total = lambda values: np.add.reduceat(values, bounds[:-1]) if len(values) else values
        return pa.table({"doc_id": documents.column("doc_id"),
                         "held_out": pa.array(documents.column("fold").to_numpy() == HELD_OUT, pa.bool_()),
                         "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                         "n_known": pa.array(total((words > 0).astype(np.int64)), pa.int64()),
                         "train_tokens": pa.array(np.full(documents.num_rows, tokens), pa.int64()),
                         "base_score": pa.array(total(base), pa.float64()),
                         "score": pa.array(total(np.log10(chance)), pa.float64())})
    return run


def score_documents(documents: DataFrame) -> DataFrame:
    """Learn from four fifths of the documents and score all of them.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    A document is held out if the CRC-32 of its id leaves remainder 1 by 5.
    Tokens are its words and one end. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by single words, half a count added to
    each) and ``score`` (log10 probability by the mixture). A null text counts as
    empty: one end. Repeated rows count and are scored each. An empty table
    gives an empty result.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    n_bytes = documents.select(size.alias("n")).agg(F.sum("n")).first()[0] or 0
    chunks, parts = n_bytes // CHUNK_BYTES + 1, int(n_bytes // PART_BYTES + 1)
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(FOLDS)).cast("int")
    # Tuning documents have chunks of their own (odd numbers), which can be read without the others.
    chunk = F.pmod(F.xxhash64("doc_id"), F.lit(chunks)) * 2 + (fold == TUNING).cast("long")
    dealt = documents.select("doc_id", "text", chunk.alias("chunk"), fold.alias("fold"))
    folder = shared_work_dir(spark, "language_model", uuid.uuid4().hex)
    (dealt.groupBy("chunk").applyInArrow(_send(parts), "chunk long, gram int, part int, keys binary, fit binary, tune binary")
     .groupBy("gram", "part").applyInArrow(_add_up, "chunk long, gram int, part int, bytes_each int, fit binary, tune binary, "
                                                    "types long, fit_types long, fit_tokens long, tokens long")
     .write.option("compression", "zstd").parquet(folder))
    counts = spark.read.parquet(folder)
    row = counts.where("gram = 1").agg(F.sum("tokens"), F.sum("types"), F.sum("fit_tokens"), F.sum("fit_types")).first()
    tokens, types, fit_tokens, fit_types = (n or 0 for n in row)
    cells = (dealt.where("chunk % 2 = 1").groupBy("chunk")
             .cogroup(counts.where("chunk % 2 = 1").select("chunk", "gram", "part", "bytes_each", "fit").groupBy("chunk"))
             .applyInArrow(_tuning_cells(parts, max(fit_tokens, 1), fit_types), "bucket long, pair long, word long, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(cells.to_numpy(np.float64))
    return (dealt.groupBy("chunk").cogroup(counts.select("chunk", "gram", "part", "bytes_each", "fit", "tune").groupBy("chunk"))
            .applyInArrow(_scores(parts, tokens, types, weights),
                          "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                          "base_score double, score double"))
