"""Byte-pair encoding by backtracking, and decoding with an offset table.

Merging pairs one after another takes a pass over the text per merge. This encoder
goes from left to right instead. An Aho-Corasick automaton gives the longest token
at every position, and a table of compatible pairs says whether two tokens may
stand side by side, which is so if merging their joined text gives back just these
two. A sequence in which all neighbours are compatible is the one that merging
produces. The encoder takes the longest token that fits the one before, tries
shorter ones if none does, and steps back when no token is left; positions already
found to be dead ends are not entered again, so the work stays linear.

Texts are cut into words before encoding, as the tokenizer's pattern asks, and the
ids of words seen before are kept. Decoding gathers the bytes of all tokens by their
offsets in one array.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# the split pattern of byte-level BPE tokenizers
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 300_000
REMEMBERED_PAIRS = 1_000_000
REMEMBERED_LENGTH = 64
CHUNK_BYTES = 1 << 21


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable characters of Latin-1 stand for themselves, other bytes for letters from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level BPE tokenizer file (its JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        as_text = lambda token: "".join(chr(letters[c]) for c in token)  # one character per byte
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_text(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(as_text(a), as_text(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = [b""] * (max([*self.ids.values(), *self.special.values()]) + 1)
        for token, i in self.ids.items():
            self.tokens[i] = token.encode("latin-1")
        for token, i in self.special.items():
            self.tokens[i] = token.encode()


class Encoder:
    """Encodes texts with a :class:`Vocabulary`, keeping what it finds out for later texts."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids, self.ranks = vocabulary.ids, vocabulary.ranks
        self.halves = {a + b: (rank, (a, b)) for (a, b), rank in reversed(self.ranks.items())}
        self.matcher = ahocorasick.Automaton()
        for token in self.ids:
            self.matcher.add_word(token, len(token))
        self.matcher.make_automaton()
        # the next shorter token that each token starts with
        self.shorter = {t: p for t in self.ids if (p := next((t[:n] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ids), None))}
        self.split = regex.compile(PATTERN)
        self.special = vocabulary.special
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.compatible: dict[tuple[str, str], bool] = {}
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts of ``token`` that touch its left (0) or right (1) end while it is merged.

        Each comes with the rank of the merge that takes it up.
        """
        parts, taken = [(token, len(self.ranks))], token
        while taken in self.halves:
            rank, halves = self.halves[taken]
            taken = halves[side]
            parts.append((taken, rank))
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two tokens gives these tokens.

        It does unless a merge across the border comes before the merges that take up the parts on
        either side of it. Of equal merges, the one further left comes first.
        """
        pair = left, right
        if pair not in self.compatible:
            if len(self.compatible) >= REMEMBERED_PAIRS:
                self.compatible.clear()
            after = self.edge(right, 0)
            self.compatible[pair] = not any(
                (rank := self.ranks.get((a, b))) is not None and rank < end_a and rank <= end_b
                for a, end_a in self.edge(left, 1) for b, end_b in after)
        return self.compatible[pair]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece between splits, given with one character per byte."""
        longest = [1] * len(piece)
        for end, length in self.matcher.iter(piece):
            longest[end - length + 1] = length  # later matches from the same start are longer
        compatible, dead = self.compatible, set()
        tokens: list[str] = []
        at, token = 0, piece[: longest[0]]
        while True:
            end = at + len(token)
            fits = end not in dead
            if fits and tokens:
                fits = compatible.get((tokens[-1], token))
                if fits is None:
                    fits = self.fits(tokens[-1], token)
            if fits:
                tokens.append(token)
                at = end
                if at == len(piece):
                    return [self.ids[t] for t in tokens]
                token = piece[at : at + longest[at]]
                continue
            token = self.shorter.get(token)
            while token is None:
                dead.add(at)
                last = tokens.pop()
                at -= len(last)
                token = self.shorter.get(last)

    def remember(self, word: str, ids: bytes) -> bytes:
        """Keep the ids of a space and ``word``; words not asked for lately are given up."""
        if len(word) <= REMEMBERED_LENGTH:
            if len(self.known) >= REMEMBERED_WORDS:
                self.earlier, self.known = self.known, {}
            self.known[word] = ids
        return ids

    def encode_words(self, text: str) -> bytes:
        """Ids, 4 bytes each, of a text without special tokens."""
        return b"".join([
            self.encode_after_space(p[1:]) if len(p) > 1 and p[0] == " " and len(p) < len(text) else
            array("I", self.encode_piece(p.encode().decode("latin-1"))).tobytes()
            for p in self.split.findall(text)])

    def encode_after_space(self, word: str) -> bytes:
        """Ids of a space and the word after it."""
        ids = self.known.get(word)
        if ids is None:
            ids = self.earlier.get(word)
            if ids is None and word.isalpha():  # one piece
                ids = array("I", self.encode_piece(" " + word.encode().decode("latin-1"))).tobytes()
            ids = self.remember(word, self.encode_words(" " + word) if ids is None else ids)
        return ids

    def encode_plain(self, text: str) -> bytes:
        # a space before anything but white space always starts a new piece, so that what lies
        # between such spaces can be encoded on its own
        first, *words = text.split(" ")
        found = list(map(self.known.get, words))
        for at in [i for i, ids in enumerate(found) if ids is None]:
            if not words[at] or words[at][0].isspace():
                return self.encode_runs(first, words)
            found[at] = self.encode_after_space(words[at])
        return self.encode_words(first) + b"".join(found)

    def encode_runs(self, first: str, words: list[str]) -> bytes:
        """As :meth:`encode_plain`, for texts with longer runs of white space."""
        units = [first]
        for word in words:
            if word and not word[0].isspace():
                units.append(word)
            else:
                units[-1] += " " + word
        return self.encode_words(units[0]) + b"".join(map(self.encode_after_space, units[1:]))

    def encode(self, text: str) -> bytes:
        """Ids of a text, as little-endian unsigned integers of 4 bytes."""
        out, at = [], 0
        for special in self.specials.finditer(text):
            out += [self.encode_plain(text[at : special.start()]), self.special[special[0]].to_bytes(4, "little")]
            at = special.end()
        return b"".join([*out, self.encode_plain(text[at:])]) if out else self.encode_plain(text)


@lru_cache(2)
def encoder_of(tokenizer_json: str) -> Encoder:
    """The encoder of a tokenizer, shared by the tasks that run one after another in a process."""
    return Encoder(Vocabulary(tokenizer_json))


class Decoder:
    """Turns ids back into text."""

    def __init__(self, tokens: list[bytes]):
        self.offsets = np.cumsum([0, *map(len, tokens)])
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        starts, lengths = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
        return self.data[place].tobytes().decode("utf-8", "replace")


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of about ``most`` bytes, one row at least."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
        yield at, end
        at = end


def encode_texts(table: DataFrame, tokenizer_json: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Replace ``text_column`` by its token ids in ``ids_column``: binary, 4 bytes an id, little-endian.

    ``tokenizer_json`` is the content of a byte-level BPE tokenizer file. Special tokens that occur
    in a text get their own id; none are added. Null texts count as empty and give no ids. Other
    columns stay as they are.
    """
    kept = [c for c in table.columns if c not in (text_column, ids_column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_json)
        for batch in batches:
            texts = batch[text_column]
            for row, end in _runs(np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts]), CHUNK_BYTES):
                ids = [encoder.encode(t or "") for t in texts.slice(row, end - row).to_pylist()]
                part = batch.slice(row, end - row)
                yield pa.record_batch([*(part[c] for c in kept), pa.array(ids, pa.binary())], [*kept, ids_column])

    schema = table.select(*kept).schema.add(ids_column, "binary")
    return table.select(*kept, text_column).mapInArrow(run, schema)


def decode_ids(table: DataFrame, tokenizer_json: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """Add ``text_column``, the text of the ids that :func:`encode_texts` gives. Null ids give empty texts."""
    kept = [c for c in table.columns if c != text_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(Vocabulary(tokenizer_json).tokens)
        for batch in batches:
            every = batch[ids_column]
            for row, end in _runs(np.array([len(t.as_buffer()) if t.is_valid else 0 for t in every]), CHUNK_BYTES):
                part = batch.slice(row, end - row)
                texts = [decoder.decode(np.frombuffer(i or b"", "<u4")) for i in part[ids_column].to_pylist()]
                yield pa.record_batch([*(part[c] for c in kept), pa.array(texts, pa.string())], [*kept, text_column])

    schema = table.select(*kept).schema.add(text_column, "string")
    return table.select(*kept).mapInArrow(run, schema)
