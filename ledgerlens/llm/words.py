"""Words and word shingles of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run of bytes other than space and the control characters tab to
carriage return. A-Z count as a-z. Texts are UTF-8, where those bytes never occur
inside another character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def odd_constants(n: int, seed: int = 1) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


@dataclass
class Words:
    """Words of a run of texts, in order: hash, first byte and text of each word."""

    hashes: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    n_texts: int
    data: np.ndarray


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of about ``max_bytes`` (one text at least).

    Yields first row, end row, the bytes, and where each text starts in them (with the end).
    Nulls count as empty texts.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def in_word(data: np.ndarray) -> np.ndarray:
    """True for bytes that belong to words."""
    return (data != 0x20) & (data - np.uint8(9) > 4)


def hash_pieces(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start to the next, counting only bytes marked ``inside``."""
    first = starts[0]
    data, inside, starts = data[first:], inside[first:], starts - first
    lengths = np.diff(starts, append=len(data))
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    # 1 more than the byte, which is never 255 in UTF-8, so that only bytes outside words are 0
    value = (data + (data - np.uint8(65) < 26) * np.uint8(32) + np.uint8(1)) * inside
    total = np.cumsum(value * powers[place], dtype=np.uint64)
    ends = total[np.append(starts[1:], len(data)) - 1]
    return mix(np.diff(ends, prepend=np.uint64(0)))


def scan_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of the texts that lie one after another in ``data``."""
    inside = in_word(data)
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begin[firsts] = inside[firsts]
    starts = np.flatnonzero(begin)
    n = len(offsets) - 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), starts, starts, n, data)
    text = np.searchsorted(offsets, starts, "right") - 1
    return Words(hash_pieces(data, starts, inside), starts, text, n, data)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of ``size`` words per text, and the bounds of each text's set.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    counts = np.bincount(words.text, minlength=words.n_texts)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    multipliers = odd_constants(size, seed=7)
    rolled = words.hashes * multipliers[0]
    whole = np.zeros(words.n_texts, np.uint64)
    for k in range(1, size):
        short = counts == k
        whole[short] = mix(rolled[firsts[:-1][short]] + np.uint64(k))
        rolled = mix(rolled[:-1]) + words.hashes[k:] * multipliers[k] if len(rolled) > 1 else rolled[:0]
    rolled = mix(rolled + np.uint64(size))
    sizes = np.where(counts >= size, counts - size + 1, counts > 0)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(bounds[-1], np.uint64)
    for i in np.flatnonzero(counts):
        piece = out[bounds[i] : bounds[i + 1]]
        piece[:] = rolled[firsts[i] : firsts[i] + len(piece)] if counts[i] >= size else whole[i]
        piece.sort()
    fresh = np.ones(len(out), bool)
    fresh[1:] = out[1:] != out[:-1]
    fresh[bounds[:-1][sizes > 0]] = True
    return out[fresh], np.concatenate([[0], np.cumsum(fresh)])[bounds]
