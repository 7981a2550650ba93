"""Packing of tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; everything else stays whole. The
pieces are dealt into blocks of bounded size, and every block is packed by
itself: best fit first, then a local search that exchanges or moves pieces
between sequences with room left. Each step makes a fuller sequence still fuller
at the expense of an emptier one, so the sum of squared fills rises until the
emptier ones are empty and can be dropped.
"""

from __future__ import annotations

import itertools
import json
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.session import checkpoint_root

# The split of byte-level BPE into words, as published with the vocabulary.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_PIECES = 100_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _encoding(tokenizer_json: str) -> dict:
    """A byte-level BPE of the tokenizers library as the parts of a tiktoken encoding.

    tiktoken gives the same ids several times faster. The file writes each byte
    as one printable character: printable Latin-1 bytes as themselves, the others,
    in order, as the characters from 256 on.
    """
    model = json.loads(tokenizer_json)
    splitter = model["pre_tokenizer"] or {}
    if splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or model["normalizer"]:
        raise ValueError("only byte-level BPE without normalization is supported")
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in shown]
    byte_of = {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in model["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, token)): number for token, number in model["model"]["vocab"].items()
             if token not in special}
    return {"name": "byte_level", "pat_str": WORD_PATTERN, "mergeable_ranks": ranks, "special_tokens": special}


def _cut_into_pieces(tokenizer_json: str, capacity: int, end_id: int):
    encoding = _encoding(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tiktoken.Encoding(**encoding)

        def encode(text: str) -> np.ndarray:
            try:
                return model.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # tiktoken gives up on runs of about a million white-space characters
                return np.array(Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids, np.uint32)

        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part, rows = batch.slice(at, 250), []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    ids = np.append(encode(text or ""), np.uint32(end_id))
                    # The remainder comes first, so that all later pieces fill a sequence.
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    rows += [(doc_id, i, a, b - a, ids[a:b].astype("<u4").tobytes()) for i, (a, b) in enumerate(itertools.pairwise(cuts))]
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    ["doc_id", "piece", "start", "length", "ids"])
    return run


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity`` tokens.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. The
    tokenizer file is read where the job is started; it must be a byte-level BPE
    of the tokenizers library. Every document ends with ``end_id``; a null or
    empty text is that one token. Returns per piece ``doc_id``, ``piece`` (from
    0), ``start`` (tokens of the document before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit). Of a document that is cut, only the first
    piece can be shorter than ``capacity``.
    """
    return (documents.select("doc_id", "text")
            .mapInArrow(_cut_into_pieces(Path(tokenizer_file).read_text(encoding="utf-8"), capacity, end_id), PIECE_SCHEMA))


class _Bins:
    """Sequences being filled: which pieces each holds, by piece number, and its room."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.held: list[set[int]] = []
        self.of = np.full(len(lengths), -1, np.int64)
        self.room = np.zeros(0, np.int64)

    def best_fit(self) -> None:
        """Put pieces, longest first, where they leave the least room."""
        by_room, rooms = defaultdict(list), 0
        for piece in np.argsort(-self.lengths, kind="stable").tolist():
            length = int(self.lengths[piece])
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                number = by_room[room].pop()
                if not by_room[room]:
                    rooms &= ~(1 << room)
            else:
                room, number = self.capacity, len(self.held)
                self.held.append(set())
            self.held[number].add(piece)
            self.of[piece] = number
            by_room[room - length].append(number)
            rooms |= 1 << (room - length)
        self.room = np.array([self.capacity - sum(int(self.lengths[p]) for p in held) for held in self.held], np.int64)

    def shift(self, pieces: list[int], source: int, target: int) -> None:
        for piece in pieces:
            self.held[source].remove(piece)
            self.held[target].add(piece)
            self.of[piece] = target
            self.room[source] += self.lengths[piece]
            self.room[target] -= self.lengths[piece]

    def offers(self, sequence: int) -> tuple[np.ndarray, list[list[int]]]:
        """All tokens that one or two pieces of a sequence come to, ascending, and such pieces for each."""
        own = defaultdict(list)
        for piece in sorted(self.held[sequence]):
            own[int(self.lengths[piece])].append(piece)
        found = {a + b: [own[a][0], own[b][-1]] for a, b in itertools.combinations_with_replacement(sorted(own), 2)
                 if a != b or len(own[a]) > 1}
        found |= {length: pieces[:1] for length, pieces in own.items()}
        totals = sorted(found)
        return np.array(totals), [found[total] for total in totals]

    def step(self, poor: int, movable: np.ndarray) -> bool:
        """Shift weight from an emptier sequence into a fuller one: the largest move or else the best exchange."""
        totals, offers = self.offers(poor)
        richer = self.room < self.room[poor]
        richer[poor] = False
        most = int(np.searchsorted(totals, self.room[richer].max(initial=0), "right")) - 1
        if most >= 0:
            fits = np.flatnonzero(richer & (self.room >= totals[most]))
            self.shift(offers[most], poor, int(fits[np.argmin(self.room[fits])]))
            return True
        rich = movable[richer[self.of[movable]]]
        if not len(rich):
            return False
        # What can take a piece's place: at most its own tokens and the room beside it.
        best = np.searchsorted(totals, self.lengths[rich] + self.room[self.of[rich]], "right") - 1
        gain = np.where(best >= 0, totals[best] - self.lengths[rich], 0)
        at = int(np.argmax(gain))
        if gain[at] <= 0:
            return False
        target = int(self.of[rich[at]])
        self.shift([int(rich[at])], target, poor)
        self.shift(offers[best[at]], poor, target)
        return True

    def search(self) -> None:
        """Empty sequences one by one, emptiest first, as far as steps can.

        Two pieces of over half a sequence never share one, so a sequence that
        holds such a piece need not be emptied: without others, none can be saved.
        """
        half = self.lengths > self.capacity // 2
        large = np.zeros(len(self.held), bool)
        large[self.of[half]] = True
        for poor in np.argsort(-self.room, kind="stable").tolist():
            used = self.room < self.capacity
            if large[poor] or self.room[used].sum() < self.capacity:
                continue
            movable = np.flatnonzero((self.room[self.of] > 0) & ~half)
            while self.held[poor] and self.step(poor, movable):
                pass


def _packed(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held).sort_by([("doc_id", "ascending"), ("piece", "ascending"), ("length", "ascending")])
        bins = _Bins(rows.column("length").to_numpy(), capacity)
        bins.best_fit()
        bins.search()
        order = np.lexsort((np.arange(len(bins.of)), bins.of))
        lengths, numbers = bins.lengths[order], bins.of[order]
        before = np.cumsum(lengths) - lengths
        starts = np.flatnonzero(np.diff(numbers, prepend=-1))
        offsets = before - np.repeat(before[starts], np.diff(starts, append=len(numbers)))
        rows = rows.take(pa.array(order)).append_column(
            "sequence_id", pa.array(numbers + (TaskContext.get().partitionId() << 32))).append_column(
            "offset", pa.array(offsets))
        yield from rows.to_batches(max_chunksize=10_000)
    return run


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Place pieces into as few sequences of ``capacity`` tokens as the search finds.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other
    columns are carried along, so leave the token ids out and join them later.
    Adds (or replaces) ``sequence_id`` (any distinct numbers) and ``offset`` (tokens before the
    piece in its sequence; no gaps). Repeated rows are placed each; an empty
    table gives an empty result. A block of ``BLOCK_PIECES`` pieces is packed in
    one task, and leaves at most one sequence more than needed for being apart.
    """
    checkpoint_root(pieces.sparkSession)
    saved = pieces.drop("sequence_id", "offset").checkpoint()
    blocks = saved.count() // BLOCK_PIECES + 1
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in saved.schema)
    return saved.repartition(blocks).mapInArrow(_packed(capacity), f"{schema}, sequence_id long, offset long")


def fill_sequences(pieces: DataFrame, places: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``doc_ids`` and ``ids`` (binary), in order."""
    placed = pieces.select("doc_id", "piece", "ids").join(places.select("doc_id", "piece", "sequence_id", "offset"),
                                                          ["doc_id", "piece"])
    held = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("held"))
    return held.select("sequence_id", F.col("held.doc_id").alias("doc_ids"),
                       F.aggregate("held.ids", F.lit(b""), lambda all_ids, ids: F.concat(all_ids, ids)).alias("ids"))
