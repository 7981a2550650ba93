"""Token counts and packed pieces agree with the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.llm.packing import _Bins, fill_sequences, pack_pieces, token_pieces
from fleetpulse.llm.token_counts import token_counts
from tests.llm.rows import documents, odd_texts, prose


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


# Made-up texts with marks and white space that tokenizers treat in special ways.
TRICKY = ["<s>a</s> <|endoftext|> b", "  two  spaces ", "tab\t\ttab \n\n x", "▁a ▁▁b", "don't we'll", "🙂é́　ﬁ",
          "return  self.x(   )\n        def", "aaaaaaaaaa" * 30]


def test_counts_equal_the_library(spark):
    draw = random.Random(4)
    # Made-up text without spaces: encoded data and long rows of one character.
    unbroken = [base64.b64encode(draw.randbytes(300_000)).decode(), "=" * 100_000, "ab" * 20_000, " " * 5_000 + "x", "漢字" * 3_000,
                *("".join(draw.choices("aabe=", k=draw.randrange(900, 1200))) for _ in range(40))]
    texts = odd_texts() + TRICKY + unbroken
    model = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit)
           for r in token_counts(documents(spark, texts), _file("piece_bpe_32k.model"), limit=50).collect()}
    counts = [len(model.encode(text or "")) for text in texts]
    assert got == {i: (len((t or "").encode()), n, n > 50) for i, (t, n) in enumerate(zip(texts, counts, strict=True))}


def test_pieces_fill_sequences_without_gaps(spark):
    texts = odd_texts() + TRICKY + [prose(i, 5 + 7 * i % 300) for i in range(150)]
    pieces = token_pieces(documents(spark, texts), _file("byte_bpe_50k.json"), capacity=256).checkpoint()
    placed = pack_pieces(pieces.withColumn("crc", F.crc32("ids")).drop("ids"), capacity=256)
    rows = placed.collect()
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 2], 0
        own = sorted(by_doc[i], key=lambda r: r.piece)
        assert len(own) == -(-len(ids) // 256)
        for r in own:
            assert r.start == at
            at += r.length
            assert r.crc == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    for held in by_sequence.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == [sum(x.length for x in held[:k]) for k in range(len(held))]
        assert sum(r.length for r in held) <= 256
    least = -(-sum(r.length for r in rows) // 256)
    assert len(by_sequence) <= 1.02 * least + 1
    filled = {r.sequence_id: len(r.ids) // 4 for r in fill_sequences(pieces, placed).collect()}
    assert filled == {k: sum(r.length for r in held) for k, held in by_sequence.items()}


def test_a_very_long_run_of_white_space_is_packed(spark):
    text = "a" + " " * 1_200_000 + "b"
    pieces = token_pieces(documents(spark, [text]), _file("byte_bpe_50k.json")).orderBy("piece").collect()
    ids = [*Tokenizer.from_file(_file("byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids, 2]
    assert b"".join(bytes(r.ids) for r in pieces) == np.array(ids, "<u4").tobytes()


def test_two_pieces_are_exchanged_for_one_wherever_they_are():
    # Only the 90 and a 10 together can take the 95's place; the first sequence has many shorter pieces.
    lengths = np.array([90, 10, *[9 - i % 3 for i in range(12)], 95, 900], np.int64)
    bins = _Bins(lengths, 1000)
    bins.held, bins.of = [set(range(14)), {14, 15}], np.array([0] * 14 + [1, 1])
    bins.room = np.array([1000 - lengths[:14].sum(), 5])
    assert bins.step(0, np.arange(16)) and bins.room[1] == 0


def test_empty_tables(spark):
    none = documents(spark, [])
    assert token_counts(none, _file("piece_bpe_32k.model")).count() == 0
    assert pack_pieces(token_pieces(none, _file("byte_bpe_50k.json")).drop("ids")).count() == 0
