"""Byte-pair encoding as a tree reduction: encode halves, then join what touches.

The encodings of byte strings form a monoid: from the tokens of x and the tokens of y
alone one can tell the tokens of xy. A piece of text is halved down to single bytes, and
neighbours are joined on the way up. Joining merges a window around the border anew, first the
last token on the left with the first one on the right. If the window's outer tokens fit the
tokens beside them, everything outside stays as it is; otherwise the window grows.

Two tokens fit if merging their joined bytes gives back just these two. That is proof enough:
merges go by rank and then from left to right, so the first merge across a border between two
tokens would also happen in their joined bytes alone. Hence a sequence in which all neighbours
fit is the one that merging the whole string gives.

Halves that are short come up again and again, as do pairs of tokens; both are remembered, and
so are words. Decoding joins the bytes of neighbouring tokens up the tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ledgerlens.llm import bpe
from ledgerlens.llm.words import text_chunks

SHORT = 12
REMEMBERED = 250_000
FAN_IN = 64
STEP_ROWS = 500

Tokens = tuple[str, ...]


def read_ranks(text: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from lines of a base64 token and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, text.splitlines()) if token}


class TreeEncoder(bpe.Encoder):
    """Encodes texts by token ranks. Strings of bytes are held with one character per byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ids = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.split = regex.compile(bpe.PATTERN)
        self.special, self.specials = {}, regex.compile(r"(?!)")
        self.known, self.earlier = {}, {}
        self.pairs: dict[tuple[str, str], Tokens] = {}
        self.halves: dict[str, Tokens] = {}

    def merge(self, window: str) -> Tokens:
        """The tokens of a short string: the neighbours of lowest rank are merged until none is left."""
        ids, end = self.ids, len(window)
        parts, after, before = list(window), list(range(1, end + 1)), list(range(-1, end - 1))
        waiting = [(rank, i) for i in range(end - 1) if (rank := ids.get(window[i : i + 2])) is not None]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            j = after[i]
            if not parts[i] or j == end or ids.get(parts[i] + parts[j]) != rank:
                continue  # one of the two has been merged in the meantime
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
                if (rank := ids.get(parts[i] + parts[after[i]])) is not None:
                    heappush(waiting, (rank, i))
            if before[i] >= 0 and (rank := ids.get(parts[before[i]] + parts[i])) is not None:
                heappush(waiting, (rank, before[i]))
        return tuple(filter(None, parts))

    def pair(self, left: str, right: str) -> Tokens:
        """The tokens of two tokens' joined bytes."""
        found = self.pairs.get((left, right))
        if found is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            found = self.pairs[left, right] = self.merge(left + right)
        return found

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """The tokens of two neighbouring strings, given the tokens of each."""
        a = b = 1
        window = self.pair(left[-1], right[0])
        while True:
            grow_left = a < len(left) and self.pair(left[-a - 1], window[0]) != (left[-a - 1], window[0])
            grow_right = b < len(right) and self.pair(window[-1], right[b]) != (window[-1], right[b])
            if not (grow_left or grow_right):
                return left[:-a] + window + right[b:]
            a, b = min(len(left), a << grow_left), min(len(right), b << grow_right)
            window = self.merge("".join(left[-a:] + right[:b]))

    def tree(self, piece: str) -> Tokens:
        """The tokens of a string, from those of its halves."""
        if len(piece) == 1:
            return (piece,)
        found = self.halves.get(piece)
        if found is None:
            middle = len(piece) // 2
            found = self.join(self.tree(piece[:middle]), self.tree(piece[middle:]))
            if len(piece) <= SHORT:
                if len(self.halves) >= REMEMBERED:
                    self.halves.clear()
                self.halves[piece] = found
        return found

    def encode_piece(self, piece: str) -> list[int]:
        whole = self.ids.get(piece)  # a piece that is a token needs no merging
        return [self.ids[token] for token in self.tree(piece)] if whole is None else [whole]


@lru_cache(2)
def encoder_of(ranks_text: str) -> TreeEncoder:
    """The encoder of a rank file, shared by the tasks that run one after another in a process."""
    return TreeEncoder(read_ranks(ranks_text))


def join_tokens(tokens: list[bytes]) -> bytes:
    """The bytes of all tokens: neighbours are joined, then the results, up to the whole."""
    while len(tokens) > 1:
        tokens = [b"".join(tokens[i : i + FAN_IN]) for i in range(0, len(tokens), FAN_IN)]
    return tokens[0] if tokens else b""


def encode_texts(table: DataFrame, ranks_text: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Replace ``text_column`` by its token ids in ``ids_column``: binary, 4 bytes an id, little-endian.

    ``ranks_text`` is the content of a rank file. There are no special tokens; strings that name them
    elsewhere are ordinary text. Null texts count as empty and give no ids. Other columns stay as they
    are; a column that already has the name ``ids_column`` is replaced.
    """
    kept = [c for c in table.columns if c not in (text_column, ids_column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks_text)
        for batch in batches:
            for row, end, _, _ in text_chunks(batch[text_column]):
                part = batch.slice(row, end - row)
                ids = [encoder.encode(text or "") for text in part[text_column].to_pylist()]
                yield pa.record_batch([*(part[c] for c in kept), pa.array(ids, pa.binary())], [*kept, ids_column])

    schema = table.select(*kept).schema.add(ids_column, "binary")
    return table.select(*kept, text_column).mapInArrow(run, schema)


def decode_ids(table: DataFrame, ranks_text: str, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """Add ``bytes_column``, the bytes of the ids that :func:`encode_texts` gives. Null ids give no bytes."""
    kept = [c for c in table.columns if c != bytes_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_text)
        tokens = dict(zip(ranks.values(), ranks))
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                part = batch.slice(at, STEP_ROWS)
                decoded = [join_tokens([*map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())])
                           for ids in part[ids_column].to_pylist()]
                yield pa.record_batch([*(part[c] for c in kept), pa.array(decoded, pa.binary())], [*kept, bytes_column])

    schema = table.select(*kept).schema.add(bytes_column, "binary")
    return table.select(*kept).mapInArrow(run, schema)
