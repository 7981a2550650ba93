"""Token counts of texts under a sentencepiece BPE model with byte fallback.

Texts fall into pre-tokens, each a run of spaces with the word after it, which
no piece of the vocabulary crosses. The distinct pre-tokens of a batch are held
together as one ragged numpy array of symbols. In each step every pre-token
joins its pair of lowest rank, all of them at once, until no pair is left; the
symbols that survive are its tokens. Only counts are kept.

Text without spaces, such as encoded data, is one long pre-token. It is cut between
characters that are neighbours in no piece, as no join can cross there. What is still
very long, such as a row of equal signs, is joined pair by pair from a queue.
"""

from __future__ import annotations

import heapq
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NONE = np.iinfo(np.int32).max
REMEMBERED = 400_000
"""Counts of this many pre-tokens are remembered between batches."""
TEXTS_AT_ONCE = 1000
LONG = 1000
"""Parts of more characters than this are joined pair by pair."""


class PieceRanks:
    """The merges of a sentencepiece BPE vocabulary as sorted arrays.

    Supports what the model needs for exact counts: byte fallback, no
    normalization, a space put before the text and no piece with a space after
    another character. Other models raise ValueError.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        if not any(map(model.is_byte, every)) or any(map(model.is_unused, every)):
            raise ValueError(f"{model_file}: only models with byte fallback and without unused pieces are supported")
        if model.encode("a  ﬁ", out_type=str)[0] != "▁a" or model.decode(model.encode("a  ﬁ")) != "a  ﬁ":
            raise ValueError(f"{model_file}: only models that leave the text as it is are supported")
        pieces = {model.id_to_piece(i).replace("▁", " "): model.get_score(i) for i in every
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if any(re.search("[^ ] ", piece) for piece in pieces):
            raise ValueError(f"{model_file}: a piece has a space after another character")
        symbols = dict.fromkeys([*pieces, *sorted(set("".join(pieces)))])
        number = {symbol: i + 1 for i, symbol in enumerate(symbols)}
        rank = {score: i for i, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        merges = sorted((number[piece[:i]] << 32 | number[piece[i:]], rank[score], number[piece])
                        for piece, score in pieces.items() for i in range(1, len(piece))
                        if piece[:i] in number and piece[i:] in number)
        self.pairs, ranks, joined = (np.array(column, np.int64) for column in zip(*merges, strict=True))
        self.ranks, self.joined = ranks.astype(np.int32), joined.astype(np.int32)
        letters = sorted(s for s in symbols if len(s) == 1)
        self.characters = np.array([ord(s) for s in letters], np.uint32)
        self.numbers = np.array([number[s] for s in letters], np.int32)
        pairs = {ord(a) << 32 | ord(b) for piece in pieces for a, b in itertools.pairwise(piece)}
        self.merges: dict[int, tuple[int, int]] = {}
        self.neighbours = np.array(sorted(pairs), np.int64)
        # Tokens of a symbol that no merge takes up: one for a piece, else one for each of its bytes.
        self.tokens = np.array([0] + [1 if s in pieces else len(s.encode()) for s in symbols], np.int64)
        # A merge can be applied everywhere at once if what it makes has no merge of the same or a lower rank.
        own = np.full(len(number) + 1, NONE, np.int64)
        own[self.joined] = self.ranks
        hasty = (self.ranks <= own[self.pairs >> 32]) | (self.ranks <= own[self.pairs & 0xFFFFFFFF])
        hasty_parts = np.concatenate([(self.pairs >> 32)[hasty], (self.pairs & 0xFFFFFFFF)[hasty]])
        self.one_by_one = np.zeros(len(rank) + 1, bool)
        self.one_by_one[own[hasty_parts][own[hasty_parts] != NONE]] = True

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        known = self.pairs[at] == key
        return np.where(known, self.ranks[at], NONE), np.where(known, self.joined[at], 0)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each pre-token; none may be empty."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
        starts = np.zeros(len(codes) + 1, bool)
        ends = np.cumsum([len(w) for w in words])
        starts[0] = starts[ends] = True
        pairs = codes[:-1].astype(np.int64) << 32 | codes[1:]
        at = np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)
        starts[1:-1] |= self.neighbours[at] != pairs
        parts = np.flatnonzero(starts)
        counts = self._count_parts(codes, np.diff(parts))
        return np.add.reduceat(counts, np.searchsorted(parts, ends - [len(w) for w in words]))

    def _joined_in_turn(self, symbols: list[int]) -> list[int]:
        """The symbols that survive when the pair of lowest rank, the first of equals, is joined until none is left."""
        if not self.merges:
            self.merges = dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.joined.tolist(), strict=True), strict=True))
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        # A joined symbol stays at the place of its first part; the place of the second holds 0.
        queue = [(found[0], at, found[1]) for at, (a, b) in enumerate(itertools.pairwise(symbols))
                 if (found := self.merges.get(a << 32 | b))]
        heapq.heapify(queue)
        while queue:
            rank, at, joined = heapq.heappop(queue)
            right = after[at]
            if right == len(symbols) or self.merges.get(symbols[at] << 32 | symbols[right]) != (rank, joined):
                continue
            symbols[at], symbols[right], after[at] = joined, 0, after[right]
            if after[at] < len(symbols):
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < len(symbols):
                    found = self.merges.get(symbols[left] << 32 | symbols[after[left]])
                    if found:
                        heapq.heappush(queue, (found[0], left, found[1]))
        return symbols

    def _count_parts(self, codes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of each of the parts, of ``sizes`` characters, that follow each other in ``codes``."""
        at = np.minimum(np.searchsorted(self.characters, codes), len(self.characters) - 1)
        known = self.characters[at] == codes
        width = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        symbols = np.where(known, self.numbers[at], 0)
        word = np.repeat(np.arange(len(sizes)), sizes)
        counts = np.bincount(word, np.where(known, 0, width), len(sizes)).astype(np.int64)
        ends = np.cumsum(sizes)
        for part in np.flatnonzero(sizes > LONG):
            counts[part] += self.tokens[self._joined_in_turn(symbols[ends[part] - sizes[part]:ends[part]].tolist())].sum()
        short = sizes[word] <= LONG
        word, symbols = word[short], symbols[short]
        ranks, joined = self._pair_ranks(symbols[:-1], symbols[1:])
        ranks[word[:-1] != word[1:]] = NONE
        ranks, joined = np.append(ranks, NONE), np.append(joined, 0)
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            spans = np.diff(starts, append=len(word))
            done = lowest == NONE
            if done.any():
                ended = np.repeat(done, spans)
                counts += np.bincount(word[ended], self.tokens[symbols[ended]], len(sizes)).astype(np.int64)
                word, symbols, ranks, joined = (x[~ended] for x in (word, symbols, ranks, joined))
                lowest, spans = lowest[~done], spans[~done]
                if not len(word):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, spans))
            first = np.diff(word[at], prepend=-1) != 0
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            odd = (np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 1
            at = at[first | ~odd & ~self.one_by_one[ranks[at]]]
            symbols[at] = joined[at]
            keep = np.ones(len(word), bool)
            keep[at + 1] = False
            at = at - np.searchsorted(at, at)
            word, symbols, ranks, joined = (x[keep] for x in (word, symbols, ranks, joined))
            touched = np.zeros(len(word) + 1, bool)
            touched[at] = touched[at - 1] = True
            changed = np.flatnonzero(touched[:-1])
            after = np.minimum(changed + 1, len(word) - 1)
            new_ranks, joined[changed] = self._pair_ranks(symbols[changed], symbols[after])
            ranks[changed] = np.where((word[changed] == word[after]) & (changed != after), new_ranks, NONE)
        return counts


def _counted(ranks: PieceRanks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered: dict[str, int] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                # Without a text there is no leading space either.
                texts = [re.findall(" +[^ ]*", " " + text.replace("▁", " ")) if text else []
                         for text in part.column("text").to_pylist()]
                if len(remembered) > REMEMBERED:
                    remembered.clear()
                new = list(set().union(*texts).difference(remembered))
                if new:
                    remembered.update(zip(new, ranks.count(new).tolist(), strict=True))
                counts = [sum(map(remembered.__getitem__, words)) for words in texts]
                yield pa.record_batch([part.column("doc_id"), part.column("n_bytes"), pa.array(counts, pa.int64())],
                                      ["doc_id", "n_bytes", "n_tokens"])
    return run


def token_counts(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every text exactly as the sentencepiece library does.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    ``model_file`` is read where the job is started. No begin, end or other
    special token is added, and their strings inside a text are plain text.
    Returns per row ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens). Null and empty texts have 0
    bytes and tokens; repeated rows are counted each; an empty table gives an
    empty result.
    """
    rows = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (rows.mapInArrow(_counted(PieceRanks(model_file)), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
