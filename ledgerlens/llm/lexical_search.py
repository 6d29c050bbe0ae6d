"""Ranked lexical search: the best documents for each of many short items.

Only terms of the items can score, so a document is reduced to its bag: how often each of
those terms occurs, and a number that stands for its length. Documents with the same bag have
the same score for every item. They form a class, found by the hash of the bag and verified
by the bag itself, and a class is scored once, whatever the number of its members. The best
classes of each item are then expanded to their documents in ascending order of doc_id. A class
outside an item's best k can't hold one of its best k documents, as its first member is already
behind k others.

Items are taken in blocks, and each block is searched over all documents, so that no task holds
more than one block of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import staged
from ledgerlens.llm.words import text_chunks

BLOCK_BYTES = 1 << 20
STEP_ROWS = 4096
# A-Z count as a-z; other ASCII characters than letters and digits part terms
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a text: ASCII letters and digits and all characters beyond ASCII."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(TERM_BYTES).split()


def _bags(known: dict[bytes, int]):
    """Reduce each text to its number of terms and its bag: pairs of term number and count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch["text"]):
                sizes, bags, raw = [], [], data.tobytes()
                for a, b in zip(offsets, offsets[1:]):
                    words = terms(raw[a:b])
                    found = np.array([n for n in map(known.get, words) if n is not None], np.uint32)
                    sizes.append(len(words))
                    bags.append(np.stack(np.unique(found, return_counts=True), 1).astype("<u4").tobytes())
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, end - row), "n_terms": pa.array(sizes, pa.int64()),
                    "bag": pa.array(bags, pa.binary())})

    return run


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of all pairs in a column of bags."""
    held = [x.as_buffer() for x in bags]
    pairs = np.frombuffer(b"".join(held), "<u4").reshape(-1, 2).astype(np.int64)
    return np.repeat(np.arange(len(held)), [x.size // 8 for x in held]), pairs[:, 0], pairs[:, 1]


def _document_counts(n_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(_entries(batch["bag"])[1], minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.record_batch({"term": held, "documents": total[held]})

    return run


def _best_first(item: np.ndarray, score: np.ndarray, first: np.ndarray, k: int) -> np.ndarray:
    """Rows of each item's ``k`` best scores, equal scores by ``first``."""
    order = np.lexsort((first, -score, item))
    place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    return order[place < k]


def _score_classes(items_of: list[np.ndarray], weights: np.ndarray, n_items: int, k: int):
    """Score classes against all items and keep each item's best ``k`` of the task."""

    def score(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        row, term, tf = _entries(batch["bag"])
        length = batch["length"].to_numpy()[row]
        points = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length))
        scores = np.zeros((n_items, batch.num_rows), np.int64)
        order = np.argsort(term, kind="stable")
        found, starts = np.unique(term[order], return_index=True)
        for t, rows in zip(found.tolist(), np.split(order, starts[1:])):
            scores[items_of[t][:, None], row[rows]] += points[rows]
        # rows below an item's k-th score of this batch are out
        least = np.partition(scores, -k, 1)[:, -k, None] if k < batch.num_rows else 0
        item, at = np.nonzero((scores > 0) & (scores >= least))
        return item, scores[item, at], batch["first_doc"].to_numpy()[at], batch["mark"].to_numpy()[at]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for at in range(0, batch.num_rows, STEP_ROWS):
                new = score(batch.slice(at, STEP_ROWS))
                every = new if best is None else tuple(map(np.concatenate, zip(best, new)))
                kept = _best_first(*every[:3], k)
                best = tuple(x[kept] for x in every)
        if best is not None:
            yield pa.record_batch(dict(zip(("item", "score", "first_doc", "mark"), best)))

    return run


def _top(rows: DataFrame, by: list[str], order: list[str | Column], k: int, name: str) -> DataFrame:
    return rows.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(name) <= k)


def _search_block(docs: DataFrame, items: list[tuple[object, list[bytes]]], k: int) -> DataFrame:
    """(item, rank, doc_id, score) for a block of items, each numbered by its place in ``items``."""
    known: dict[bytes, int] = {}
    numbers = [[known.setdefault(t, len(known)) for t in sorted(own)] for _, own in items]
    bags = staged(docs.mapInArrow(_bags(known), "doc_id long, n_terms long, bag binary").where("n_terms > 0"), "bags")
    n_docs, n_terms = bags.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    holding = np.zeros(len(known), np.int64)
    counts = bags.select("bag").mapInArrow(_document_counts(len(known)), "term long, documents long")
    for term, documents in counts.groupBy("term").sum("documents").collect():  # a row per term of the block at most
        holding[term] = documents
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    items_of = [[] for _ in known]
    for item, own in enumerate(numbers):
        for term in own:
            items_of[term].append(item)

    keyed = bags.where("doc_id is not null and length(bag) > 0").select(
        "doc_id", F.expr(f"50 + (50 * n_terms * {n_docs}L) div {n_terms}L").alias("length"), "bag"
    ).withColumn("mark", F.xxhash64("length", "bag"))
    # equal marks, verified by the bags; only a class's first k documents can be among an item's best k
    of_class = Window.partitionBy("mark", "length", "bag").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    members = staged(
        keyed.withColumn("place", F.row_number().over(of_class)).withColumn("first_doc", F.first("doc_id").over(of_class))
        .where(F.col("place") <= k)
        .select("first_doc", "mark", "doc_id", "length", F.when(F.col("place") == 1, F.col("bag")).alias("bag")), "members")
    scored = members.where("bag is not null").select("first_doc", "mark", "length", "bag").mapInArrow(
        _score_classes([np.array(x) for x in items_of], weights, len(items), k),
        "item long, score long, first_doc long, mark long")
    best = _top(scored, ["item"], [F.desc("score"), "first_doc", "mark"], k, "place").drop("place")
    found = best.join(members.select("first_doc", "mark", "doc_id"), ["first_doc", "mark"])
    return _top(found, ["item"], [F.desc("score"), "doc_id"], k, "rank").select("item", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    ``docs`` has doc_id (long) and text, ``items`` item_id and text; other columns are ignored. Returns
    item_id, rank (from 1), doc_id and score (long); equal scores go by ascending doc_id.

    N documents have a term, L is their number of terms with repeats, and df of them hold a given term.
    The term weighs floor(1000 * ln((2N + 2) / (2df + 1))). In a document of n terms it scores its weight
    times 10^9 tf div (1000 tf + 20 m), where tf counts its occurrences and m = 50 + 50 n N div L.

    Rows with one item_id make up one item, whose terms count once each. Repeated rows of ``docs`` count as
    documents of their own. Documents without a doc_id count for the statistics but are never returned.
    Texts that are null or hold no term find nothing and are not found.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    items = items.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    result = items.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    for block in range(blocks):
        texts: dict[object, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            texts.setdefault(item_id, set()).update(terms(text))
        if own := [(item_id, found) for item_id, found in texts.items() if found]:
            found = _search_block(docs, own, k)
            names = items.sparkSession.createDataFrame([(n, i) for n, (i, _) in enumerate(own)], f"item long, item_id {id_type}")
            result = result.unionByName(found.join(F.broadcast(names), "item").drop("item"))
    return result
