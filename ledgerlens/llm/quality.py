"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every word a sparse random vector of +1 and -1. The vector of
a word's use is the sum of the random vectors of the words next to it, over the whole
corpus. A document is described by the mean vector of its words. A network with one
hidden layer learns from labelled documents how likely a document is of good quality;
dividing its output by a fitted temperature makes the probabilities match the
observed shares.

Words are runs of letters, of digits or of symbols. They are hashed into ``WORDS``
rows, so that the vectors have a fixed size of 4 MB whatever the vocabulary. Every
word comes with a mark: letters, digits or symbols, in upper case or not, and whether
it repeats the word before. Marks have random vectors of their own, which are pooled
with those of the words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged
from ledgerlens.llm.words import hash_pieces, in_word, mix, text_chunks

WORDS = 1 << 14
WIDTH = 64
MARKS = 16
TRAIN_ROWS = 20_000
HIDDEN = 32
_PART = 256


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """The four dimensions of each random vector that are not 0, and their signs: word rows, then marks."""
    bits = mix(np.arange(1, 4 * (WORDS + MARKS) + 1, dtype=np.uint64)).reshape(-1, 4)
    return (bits % np.uint64(WIDTH)).astype(np.int64), np.where(bits >> np.uint64(63), 1, -1).astype(np.int32)


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word row, mark and text of each word in ``data``.

    The mark tells letters, digits and symbols apart, and whether the word is in upper case or
    equals the word before.
    """
    upper = data - np.uint8(65) < 26
    digit = data - np.uint8(48) < 10
    letter = upper | (data - np.uint8(97) < 26) | (data >= 128)
    inside = in_word(data)
    kind = inside * (np.uint8(3) - np.uint8(2) * letter - digit)
    begin = inside.copy()
    begin[1:] &= kind[1:] != kind[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begin[firsts] = inside[firsts]
    starts = np.flatnonzero(begin)
    if not len(starts):
        return starts, starts, starts
    hashes = hash_pieces(data, starts, inside)
    text = np.searchsorted(offsets, starts, "right") - 1
    again = np.zeros(len(starts), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    follows = np.minimum(starts + 1, len(data) - 1)
    shouted = upper[starts] & upper[follows]
    return (hashes % np.uint64(WORDS)).astype(np.int64), kind[starts] * 4 + shouted * 2 + again, text


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    place, sign = _index_vectors()
    total = np.zeros(WORDS * WIDTH, np.int64)
    for batch in batches:
        for _, _, data, offsets in text_chunks(batch["text"]):
            word, _, text = pieces(data, offsets)
            near = np.flatnonzero(text[1:] == text[:-1])
            for own, other in ((word[near], word[near + 1]), (word[near + 1], word[near])):
                for k in range(4):
                    np.add.at(total, own * WIDTH + place[other, k], sign[other, k])
    yield pa.record_batch({
        "part": np.arange(WORDS // _PART, dtype=np.int64),
        "sums": pa.array([x.tobytes() for x in total.reshape(-1, _PART * WIDTH)], pa.binary()),
    })


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the rows of each part as they arrive."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, raw in zip(batch["part"].to_pylist(), batch["sums"]):
            row = np.frombuffer(raw.as_buffer(), np.int64)
            sums[part] = sums[part] + row if part in sums else row
    if sums:
        yield pa.record_batch({
            "part": np.array(list(sums), np.int64), "sums": pa.array([x.tobytes() for x in sums.values()], pa.binary())})


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all word rows, from the neighbours of every word in ``docs``, and of all marks."""
    summed = (
        docs.select("text").mapInArrow(_count_contexts, "part long, sums binary")
        .repartition(F.col("part")).mapInArrow(_add_up, "part long, sums binary").toArrow()
    )
    use = np.zeros((WORDS // _PART, _PART * WIDTH))
    for part, raw in zip(summed["part"].to_pylist(), summed["sums"].to_pylist()):
        use[part] = np.frombuffer(raw, np.int64)
    use = np.concatenate([use.reshape(WORDS, WIDTH), np.zeros((MARKS, WIDTH))])
    place, sign = _index_vectors()
    own = np.zeros_like(use)
    np.add.at(own, (np.arange(len(own))[:, None], place), sign)
    unit = lambda x: x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)
    return (unit(use) + unit(own)).astype(np.float32)


def _pool(vectors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch["text"], 1 << 19):
                word, mark, text = pieces(data, offsets)
                n = end - row
                out = np.zeros((n, WIDTH), np.float32)
                counts = np.bincount(text, minlength=n)
                full = np.flatnonzero(counts)
                if len(full):
                    out[full] = np.add.reduceat(vectors[word], np.searchsorted(text, full), axis=0)
                    out += np.bincount(text * MARKS + mark, minlength=n * MARKS).reshape(n, MARKS) @ vectors[WORDS:]
                    out[full] /= counts[full, None]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, n),
                    "features": pa.array([x.tobytes() for x in out], pa.binary())})

    return run


@dataclass
class Network:
    """Two layers and a temperature; ``probability`` gives the chance of label 1."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, label: np.ndarray, steps: int = 600, seed: int = 0) -> Network:
    """Fit the layers on four fifths of the rows and the temperature on the rest."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(x))
    rest, own = order[: len(x) // 5], order[len(x) // 5 :]
    net = Network(x.mean(0), x.std(0) + 1e-6, [
        rng.standard_normal((x.shape[1], HIDDEN)) / np.sqrt(x.shape[1]), np.zeros(HIDDEN),
        rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)])
    inputs, wanted = (x[own] - net.centre) / net.scale, label[own]
    first, second = [np.zeros_like(w) for w in net.layers], [np.zeros_like(w) for w in net.layers]
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = net.layers
        hidden = np.tanh(inputs @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -50, 50))) - wanted) / len(wanted)
        back = np.outer(error, w2) * (1 - hidden**2)
        slopes = [inputs.T @ back + 1e-4 * w1, back.sum(0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):  # Adam
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            net.layers[i] = net.layers[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (
                np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(rest):
        logits, wanted = net.logits(x[rest]), label[rest]
        choices = np.geomspace(0.25, 8, 61)
        loss = [np.mean(np.logaddexp(0, np.where(wanted == 1, -1, 1) * logits / t)) for t in choices]
        net.temperature = float(choices[int(np.argmin(loss))])
    return net


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every document for quality after learning from ``labels``.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other
    values are ignored). The network is fitted on at most about ``TRAIN_ROWS`` labelled documents,
    chosen by a hash of the id; word vectors come from all documents. Returns one row per row of
    ``docs``: doc_id, score (the probability of label 1) and predicted (1 if score >= ``threshold``).
    Null and empty texts get the score of a text without words. Without labels of both kinds the
    score is the share of label 1, or 0.5 without any label.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    vectors = word_vectors(docs)
    features = staged(docs.mapInArrow(_pool(vectors), "doc_id long, features binary"), "document-vectors")
    known = labels.where("quality in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").cast("double").alias("quality"))
    rows = known.count()
    share = min(1.0, TRAIN_ROWS / max(rows, 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = features.join(chosen, "doc_id").toArrow().sort_by("doc_id")
    read = lambda column: np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, WIDTH)
    wanted = sample["quality"].to_numpy()
    net = fit_network(read(sample["features"]).astype(float), wanted) if len(np.unique(wanted)) == 2 else None
    usual = float(wanted.mean()) if len(wanted) else 0.5

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = read(batch["features"])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "score": net.probability(x) if net else np.full(len(x), usual)})

    return features.mapInArrow(score, "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
