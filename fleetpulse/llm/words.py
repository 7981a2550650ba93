"""Word and shingle hashes of whole texts, computed for many texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; the letters A-Z count as a-z unless told otherwise. Hashes have 64
bits and are the same on every machine, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PIECE_BYTES = 1 << 18
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))


_TABLES: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the base and of its inverse, kept for the next call."""
    if "powers" not in _TABLES or len(_TABLES["powers"][0]) < size:
        up, down = np.full(size, _BASE, _U), np.full(size, _UNBASE, _U)
        up[0] = down[0] = 1
        _TABLES["powers"] = np.cumprod(up), np.cumprod(down)
    return _TABLES["powers"]


def _piece_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of ``data``, which is already lower case."""
    codes = np.frombuffer(data, np.uint8)
    up, down = _powers(max(PIECE_BYTES * 2, 1 << len(data).bit_length()))
    outside = np.ones(len(codes) + 2, np.int8)
    outside[1:-1] = _SPACE[codes]
    edge = np.diff(outside)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    sums = np.zeros(len(codes) + 1, _U)
    np.cumsum(_BYTE[codes] * up[:len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts


def _cut(data: bytes) -> Iterator[bytes]:
    """A long text in pieces that end between words; one huge word stays whole."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        end = at + PIECE_BYTES
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield data[at:end]
        at = end
    yield data[at:]


def hash_words(texts: list[str | None], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text's words begin and end.

    The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``. A null text
    has no words. Texts are worked through in pieces of ``PIECE_BYTES``, so the
    memory beyond the result does not grow with the texts.
    """
    hashes, counts, waiting, size = [], np.zeros(len(texts) + 1, np.int64), [], 0

    def flush() -> None:
        if waiting:
            found, starts = _piece_hashes(b"\n".join(data for _, data in waiting))
            ends = np.cumsum([len(data) + 1 for _, data in waiting])
            upto = np.searchsorted(starts, ends)
            counts[[i + 1 for i, _ in waiting]] = np.diff(upto, prepend=0)
            hashes.append(found)
            waiting.clear()

    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        data = data.lower() if fold_case else data
        if len(data) > PIECE_BYTES:
            flush()
            size = 0
            for piece in _cut(data):
                found, _ = _piece_hashes(piece)
                hashes.append(found)
                counts[i + 1] += len(found)
        else:
            waiting.append((i, data))
            size += len(data)
            if size > PIECE_BYTES:
                flush()
                size = 0
    flush()
    return np.concatenate(hashes) if hashes else np.empty(0, _U), np.cumsum(counts)


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbours; shorter by ``width - 1`` than the input."""
    count = len(hashes) - width + 1
    total = np.full(max(0, count), width, _U)
    for i in range(width if count > 0 else 0):
        total = mix(total * _U(_BASE) + hashes[i:i + count])
    return total


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as sorted hashes.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words, bounds = hash_words(texts)
    runs = combine(words, width)
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= width:
            ordered = np.sort(runs[start:end - width + 1])
            sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            sets.append(combine(words[start:end], end - start) if end > start else words[:0])
    return sets
