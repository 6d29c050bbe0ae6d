"""Allow and block rules for URLs, matched with a bit-parallel wildcard automaton.

Rules are globs over the canonical URL: host, then path. ``*`` stands for any text
without a slash and ``**`` for any text. All globs are packed into one row of bits,
one bit for each character, in as many 64-bit words as needed. A step of the
automaton shifts the row by one, keeps the bits whose character is the next one of
the URL, and lets bits before a wildcard stay. So all rules advance at once, for
thousands of URLs per step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Rule:
    """``verdict`` for all URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    @property
    def globs(self) -> tuple[str, str]:
        return f"{self.text}**", f"*.{self.text}**"


class GlobAutomaton:
    """Matches byte strings against many globs at once."""

    def __init__(self, globs: Sequence[str]):
        cells: list[int] = []  # a byte for each bit; -1 marks the bit before a glob's first byte
        loops: dict[int, bool] = {}  # bits that stay set, and whether a slash ends that
        self.ends = []
        for glob in globs:
            cells.append(-1)
            text = glob.encode()
            at = 0
            while at < len(text):
                if text[at] == 0x2A:
                    deep = text[at : at + 2] == b"**"
                    loops[len(cells) - 1] = not deep
                    at += 1 + deep
                else:
                    cells.append(text[at])
                    at += 1
            self.ends.append(len(cells) - 1)
        self.words = len(cells) // 64 + 1
        self.start = self._mask([i for i, c in enumerate(cells) if c < 0])
        self.step = np.stack([self._mask([i for i, c in enumerate(cells) if c == byte]) for byte in range(256)])
        self.stay = np.stack([
            self._mask([i for i, ends in loops.items() if not (ends and byte == 0x2F)]) for byte in range(256)])

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for bit in bits:
            out[bit // 64] |= np.uint64(1) << np.uint64(bit % 64)
        return out

    def match(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether each text in ``data`` matches each glob, as a matrix."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        firsts, sorted_lengths = offsets[:-1][order], -lengths[order]
        state = np.tile(self.start, (len(order), 1))
        for at in range(lengths.max(initial=0)):
            n = np.searchsorted(sorted_lengths, -at, "left")  # texts longer than this come first
            byte, own = data[firsts[:n] + at], state[:n]
            moved = own << np.uint64(1)
            moved[:, 1:] |= own[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.step[byte] | own & self.stay[byte]
        out = np.empty((len(order), len(self.ends)), bool)
        for i, end in enumerate(self.ends):
            out[order, i] = state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1)
        return out


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow", url_column: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``; columns of these names are replaced.

    The longest rule that fits decides; of equally long ones, the first given. Without one, ``rule``
    is null and the verdict is ``otherwise``. Null URLs and those without ``://`` have an empty host
    and path, which no rule fits.
    """
    automaton = GlobAutomaton([g for rule in rules for g in rule.globs])
    order = sorted(range(len(rules)), key=lambda i: -len(rules[i].text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = pc.binary_join_element_wise(batch["host"], batch["path"], "").cast(pa.large_string())
            offsets = np.frombuffer(urls.buffers()[1], np.int64)[urls.offset : urls.offset + len(urls) + 1]
            data = np.frombuffer(urls.buffers()[2] or b"", np.uint8)
            hits = automaton.match(data, offsets).reshape(len(urls), len(rules), 2).any(2)
            chosen = np.full(len(urls), -1)
            for i in reversed(order):
                chosen[hits[:, i]] = i
            none = chosen < 0
            pick = lambda values: pa.array(values, pa.string()).take(pa.array(chosen, mask=none))
            added = {"rule": pick([r.text for r in rules]), "verdict": pick([r.verdict for r in rules]).fill_null(otherwise)}
            yield pa.record_batch([*batch.columns, *added.values()], [*batch.schema.names, *added])

    parts = pages.drop("rule", "verdict").withColumns({"host": url_host(F.col(url_column)), "path": url_path(F.col(url_column))})
    return parts.mapInArrow(run, StructType([*parts.schema]).add("rule", "string").add("verdict", "string"))
