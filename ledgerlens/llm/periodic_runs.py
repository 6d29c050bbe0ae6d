"""Find stretches of text that repeat one sequence of words over and over, and collapse them.

A run is a stretch of consecutive words that repeats with a period q, is long enough
for its period, and can't be extended. If w is the run without its last period, then w
also occurs q words further on; the words before the two occurrences differ, and so do
those behind them. Such a pair of occurrences is called maximal. The other way round,
a maximal pair of occurrences at distance q whose common length l makes l + q long
enough for q is a run exactly as it stands, with nothing left to extend.

Maximal pairs come from the suffixes of a text in sorted order. Suffixes that share
their first l words form an interval, and intervals form a tree. It is built bottom-up:
where two intervals meet at depth l, the occurrences of one are placed among those of
the other in text order. Each occurrence belongs to the class of the word to its left,
and a pair is maximal if its classes differ. Only neighbours in text order can be a
period apart, so a merge looks at two neighbours per occurrence of the smaller interval.

Suffixes are sorted by prefix doubling, for many texts at once. Only word positions
whose next few words occur again in the same text get that far.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.words import text_chunks

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "period", "length")]))


def repeated_suffixes(codes: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose suffixes share their first ``shared`` codes with another one, sorted by suffix.

    Comes with the number of codes that each one shares with the one before it, 0 if below
    ``shared``. The last code must occur only once.
    """
    order = np.argsort(codes, kind="stable")
    fresh = np.diff(codes[order], prepend=-1) != 0
    rank = np.empty(len(codes), np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(codes)), 0))
    single = fresh & np.append(fresh[1:], True)
    tied, levels, some = order[~single], [rank], order[:0]
    while len(tied):
        step = 1 << (len(levels) - 1)  # ranks tell suffixes apart by their first ``step`` codes
        if step <= shared:
            some = tied
        rank = levels[-1]
        key = rank[tied].astype(np.int64) << 32 | rank[tied + step]
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        fresh = np.diff(key, prepend=-1) != 0
        group = np.diff(key >> 32, prepend=-1) != 0
        at = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(group, at, 0))
        rank = rank.copy()
        rank[tied] = (key >> 32) + np.maximum.accumulate(np.where(fresh, at, 0)) - first
        levels.append(rank)
        tied = tied[~(fresh & np.append(fresh[1:], True))]
    places = some[np.argsort(levels[-1][some])]
    one, other = places[:-1].copy(), places[1:].copy()
    common = np.zeros(len(one), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = np.flatnonzero(levels[level][one] == levels[level][other])
        for x in (one, other, common):
            x[same] += 1 << level
    common = np.concatenate([[0], np.where(common >= shared, common, 0)]) if len(places) else common
    kept = (common > 0) | np.append(common[1:] > 0, False) if len(places) else common > 0
    return places[kept], common[kept]


class RunFinder:
    """Collects the runs of at least ``min_length`` words and ``min_repeats`` periods."""

    def __init__(self, min_length: int, min_repeats: int):
        if min_repeats < 2:
            raise ValueError("a run repeats its period at least twice")
        self.min_length, self.min_repeats = min_length, min_repeats
        self.shared = min(max(min_length - q, (min_repeats - 1) * q) for q in range(1, max(min_length, 1) + 1))

    def find(self, codes: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, period, length) of all runs in ``codes``, whose first and last code occur only once."""
        places, common = repeated_suffixes(codes, self.shared)
        self.left = dict(zip(places.tolist(), codes[places - 1].tolist()))
        self.runs: list[tuple[int, int, int]] = []
        # intervals still open, each with the depth at which it meets the one before it
        depths: list[int] = []
        intervals: list[list[int]] = []
        for place, depth in zip(places.tolist(), common.tolist()):
            while depths and depths[-1] > depth:
                last = intervals.pop()
                intervals[-1] = self.merge(intervals[-1], last, depths.pop())
            if depth == 0:
                depths, intervals = [], []
            depths.append(depth)
            intervals.append([place])
        while len(intervals) > 1:
            last = intervals.pop()
            intervals[-1] = self.merge(intervals[-1], last, depths.pop())
        return sorted(self.runs)

    def merge(self, large: list[int], small: list[int], depth: int) -> list[int]:
        """Join two intervals, given as occurrences in text order, that share ``depth`` codes."""
        if len(large) < len(small):
            large, small = small, large
        before = -1
        for i, place in enumerate(small):
            at = bisect_left(large, place)
            if at and large[at - 1] > before:
                self.check(large[at - 1], place, depth)
            if at < len(large) and (i + 1 == len(small) or large[at] < small[i + 1]):
                self.check(place, large[at], depth)
            before = place
        if small[0] > large[-1]:
            large += small
        else:
            for place in small:
                large.insert(bisect_left(large, place), place)
        return large

    def check(self, first: int, second: int, depth: int) -> None:
        period = second - first
        length = period + depth
        if length >= self.min_length and length >= self.min_repeats * period and self.left[first] != self.left[second]:
            self.runs.append((first, period, length))


def text_runs(texts: list[list[bytes]], finder: RunFinder) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    number: dict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(words) for words in texts], np.int64)
    words = np.fromiter((number[w] for words in texts for w in words), np.int64, sizes.sum())
    # one code for each word of each text, and codes of their own before, between and behind texts
    text = np.repeat(np.arange(len(texts)), sizes)
    codes = np.full(len(words) + len(texts) + 1, -1, np.int64)
    codes[np.arange(len(words)) + text + 1] = text * (len(number) + 1) + words
    ends = codes < 0
    codes[ends] = len(texts) * (len(number) + 1) + np.arange(len(texts) + 1)
    starts = np.flatnonzero(ends) + 1
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = finder.find(codes)
    owner = np.searchsorted(starts, [r[0] for r in runs], "right") - 1
    for (start, period, length), of in zip(runs, owner.tolist()):
        found[of].append((start - int(starts[of]), period, length))
    return found


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text without the words that a run holds after its first period, joined by single spaces."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, period, length in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def collapse_runs(
    table: DataFrame, min_length: int = 6, min_repeats: int = 4, text_column: str = "text",
    runs_column: str = "runs", collapsed_column: str = "collapsed",
) -> DataFrame:
    """Add the runs of every text and the text without their repeats.

    Words are stretches of characters other than space and tab to carriage return, compared
    exactly. ``runs_column`` lists start (word number from 0), period and length of each run of at
    least ``min_length`` words and ``min_repeats`` periods, by start and then period; the period is
    the smallest one. ``collapsed_column`` has the words that no run holds after its first period,
    joined by single spaces. Texts that are null or hold no words have no runs and an empty
    collapsed text. Other columns stay as they are, but for the text; columns with the names of the
    new ones are replaced.
    """
    new = (runs_column, collapsed_column)
    kept = [c for c in table.columns if c not in (text_column, *new)]
    finder = RunFinder(min_length, min_repeats)
    run_type = pa.list_(pa.struct({"start": pa.int64(), "period": pa.int64(), "length": pa.int64()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch[text_column]):
                raw = data.tobytes()
                texts = [raw[a:b].split() for a, b in zip(offsets, offsets[1:])]
                found = text_runs(texts, finder)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                every = np.array([r for runs in found for r in runs], np.int64).reshape(-1, 3)
                runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(map(pa.array, every.T)), fields=list(run_type.value_type)))
                collapsed = pa.array([without_repeats(w, r) for w, r in zip(texts, found)], pa.binary()).cast(pa.string())
                part = batch.slice(row, end - row)
                yield pa.record_batch([*(part[c] for c in kept), runs, collapsed], [*kept, *new])

    schema = table.select(*kept).schema.add(runs_column, RUNS).add(collapsed_column, "string")
    return table.select(*kept, text_column).mapInArrow(run, schema)
