"""Near-duplicate vectors by cosine similarity, found with balls and random-projection trees.

Where many vectors lie close together, any cut would part links. Such places are covered
with balls as wide as a link. A vector belongs to the first ball that holds it. By the
triangle inequality, all its links lead to vectors within twice the radius, and so each
ball is compared with those, and no link of its vectors is missed.

The vectors outside all balls go through trees. Each tree splits the vectors again and again at the median of their projection on a
random direction. Vectors close to a cut go to both sides, so that close pairs are
seldom parted, and trees with other directions find the pairs that one tree misses.
Trees are added until pairs at the lowest cosine of a link meet as often as asked.
Vectors are compared only within leaves; a link needs the exact cosine.

Balls and trees are fitted on a bounded sample of the vectors (``SAMPLE_ROWS``) and then
applied to all. Leaves and balls that are larger than a block are compared block by block.
Equal vectors are represented by one of them throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components, local_components
from ledgerlens.llm.storage import staged
from ledgerlens.llm.vectors import matrix, usable_vectors

RECALL = 0.999
LEAF_ROWS = 1024
BLOCK_ROWS = 2048
BLOCKS = 32
BLOCK_BYTES = 1 << 24
SAMPLE_ROWS = 20_000
SPILL = 0.05


def dense_balls(sample: np.ndarray, least: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres of balls that hold ``least`` or more vectors each, and which vectors are in none.

    No vector outside the balls is linked to ``least`` or more others outside.
    """
    outside = np.ones(len(sample), bool)
    counts = np.zeros(len(sample), np.int64)
    for at in range(0, len(sample), 256):
        counts[at : at + 256] = (sample[at : at + 256] @ sample.T >= cosine).sum(1)
    centres = []
    while len(sample) and counts[at := counts.argmax()] >= least:
        centre, own = sample[at], outside & (sample @ sample[at] >= cosine)
        counts[at] = own.sum() if outside[at] else 0
        if counts[at] < least:
            continue
        while True:  # towards the middle of the group, as long as the ball then holds more of it
            middle = sample[own].sum(0)
            middle /= np.linalg.norm(middle) or 1.0
            more = outside & (sample @ middle >= cosine)
            if more.sum() <= own.sum():
                break
            centre, own = middle, more
        centres.append(centre)
        outside &= ~own
    return np.array(centres).reshape(len(centres), sample.shape[1]), outside


def grow_tree(sample: np.ndarray, least: int, rng: np.random.Generator) -> list[tuple]:
    """Splits (direction, low, high, left, right) from the root on; None stands for a leaf.

    Vectors up to ``high`` go left and those from ``low`` on go right.
    """
    tree: list = []

    def grow(rows: np.ndarray) -> int:
        at = len(tree)
        tree.append(None)
        if len(rows) > least:
            direction = rng.standard_normal(sample.shape[1])
            along = sample[rows] @ direction
            low, middle, high = np.quantile(along, [0.5 - SPILL, 0.5, 0.5 + SPILL])
            left, right = along <= middle, along > middle
            if right.any():
                tree[at] = (direction, low, high, grow(rows[left]), grow(rows[right]))
        return at

    grow(np.arange(len(sample)))
    return tree


def leaves_of(tree: list[tuple], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row and leaf for all leaves that each row falls into."""
    rows, leaves, open_ = [], [], [(0, np.arange(len(vectors)))]
    while open_:
        at, own = open_.pop()
        if tree[at] is None:
            rows.append(own)
            leaves.append(np.full(len(own), at))
        elif len(own):
            direction, low, high, left, right = tree[at]
            along = vectors[own] @ direction
            open_ += [(left, own[along <= high]), (right, own[along >= low])]
    return np.concatenate(rows), np.concatenate(leaves)


def grow_forest(sample: np.ndarray, least: int, cosine: float, recall: float) -> list[list[tuple]]:
    """Trees in which a share ``recall`` of pairs at just ``cosine`` meet in a leaf.

    The share is measured on pairs of a sampled vector and a made one at that cosine from it.
    """
    side = np.random.default_rng(0).standard_normal(sample.shape)
    side -= (side * sample).sum(1, keepdims=True) * sample
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-300)
    partners = cosine * sample + np.sqrt(max(0.0, 1 - cosine**2)) * side
    forest: list[list[tuple]] = []
    parted = np.ones(len(sample), bool)
    while not forest or parted.sum() > (1 - recall) * len(sample):
        tree = grow_tree(sample, least, np.random.default_rng(len(forest)))
        forest.append(tree)
        (rows, leaves), (others, met) = leaves_of(tree, sample), leaves_of(tree, partners)
        parted[rows[np.isin(rows * len(tree) + leaves, others * len(tree) + met)]] = False
    return forest


def _route(centres: np.ndarray, forest: list[list[tuple]], width: int, cosine: float):
    """Add the leaves of each vector, or its ball, and the earlier balls that it may have links to."""
    firsts = len(centres) + np.cumsum([0, *map(len, forest)])
    reach = np.cos(min(np.pi, 2 * np.arccos(np.clip(cosine, -1, 1)))) - 1e-9

    def lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.ListArray:
        order = np.lexsort([values, rows])
        ends = np.searchsorted(rows[order], np.arange(n + 1))
        return pa.ListArray.from_arrays(ends.astype(np.int32), values[order].astype(np.int32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"], width)
            along = vectors @ centres.T
            # the last column stands for no ball
            ball = np.column_stack([along >= cosine, np.ones(len(along), bool)]).argmax(1)
            held, rest = np.flatnonzero(ball < len(centres)), np.flatnonzero(ball == len(centres))
            found = [leaves_of(tree, vectors[rest]) for tree in forest]
            rows = np.concatenate([held, *(rest[r] for r, _ in found)])
            leaves = np.concatenate([ball[held], *(leaf + first for (_, leaf), first in zip(found, firsts))])
            near = np.nonzero((along >= reach) & (np.arange(len(centres)) < ball[:, None]))
            yield pa.record_batch({
                **{n: batch[n] for n in ("id", "copies", "vector")},
                "leaves": lists(rows, leaves, len(vectors)), "beside": lists(*near, len(vectors))})

    return run


def _compare(width: int, cosine: float):
    """Compare the rows of a leaf, or of two blocks of a large leaf."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        leaf, block = table["leaf"][0].as_py(), table["block"].to_numpy()
        first, second = table["first"][0].as_py(), table["second"][0].as_py()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        vectors = matrix(table["vector"].chunk(0), width)
        lists = table["leaves"].chunk(0)
        lengths = lists.value_lengths().to_numpy()
        leaves = np.full((len(ids), lengths.max()), -1)
        leaves[np.arange(leaves.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
        links = np.zeros(len(ids), np.int64)
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        low = every = np.arange(len(ids))
        step = max(1, (1 << 20) // max(1, len(right)))
        for at in range(0, len(left), step):
            some = left[at : at + step]
            near = vectors[some] @ vectors[right].T >= cosine
            if first == second:
                near &= some[:, None] < right
            # links within what is joined already add nothing to the components
            a, b = np.nonzero(near & (low[some][:, None] != low[right]))
            if len(a):
                low = local_components(len(ids), np.concatenate([every, some[a]]), np.concatenate([low, right[b]]))
            # a pair that meets in several leaves counts in the smallest of them
            if leaves.shape[1] > 1:
                a, b = np.nonzero(near)
                for i in range(leaves.shape[1]):
                    mine = leaves[some[a], i]
                    earlier = np.flatnonzero((mine >= 0) & (mine < leaf))
                    again = earlier[(leaves[right[b[earlier]]] == mine[earlier, None]).any(1)]
                    near[a[again], b[again]] = False
            counted = near.astype(np.float64)
            links[some] += (counted @ copies[right]).astype(np.int64)
            links[right] += (copies[some] @ counted).astype(np.int64)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, low, ids)
        keep = (links > 0) | (least[low] != ids)
        return pa.table({"id": ids[keep], "links": links[keep], "low": least[low][keep]})

    return run


def near_duplicates(
    vectors: DataFrame, cosine: float = 0.9, recall: float = RECALL,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more and group them.

    Returns one row per row of ``vectors``: the id, n_links (other vectors linked directly),
    component_id (the smallest id reachable by links) and kept (true for that vector). No pair
    below ``cosine`` is linked. All links of vectors in dense places are found; of the other pairs at
    just ``cosine``, a share of about ``recall`` is, and more of the closer ones.
    Vectors that are null, zero, or hold a null, NaN or infinite component are linked with nothing.
    """
    clean, _, width = usable_vectors(vectors, id_column, vector_column)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    units = staged(
        clean.withColumn("length", length).where("length > 0")
        .select("id", F.expr("transform(vector, x -> x / length)").alias("vector")), "unit-vectors")
    # equal vectors share one row from here on
    distinct = staged(units.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    rows = distinct.count()
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20))).select("id", "vector")
    sample = sample.toArrow().sort_by("id").combine_chunks()
    points = matrix(sample["vector"].chunk(0), width) if sample.num_rows else np.zeros((0, width))
    least = max(16, int(LEAF_ROWS * share))
    # a group that fills half a leaf would be cut by most further splits
    centres, outside = dense_balls(points, least // 2, cosine)
    forest = grow_forest(points[outside], least, cosine, recall)

    placed = staged(distinct.select("id", "copies", "vector").mapInArrow(
        _route(centres, forest, width, cosine),
        "id long, copies long, vector array<double>, leaves array<int>, beside array<int>"), "leaves")
    inside = placed.withColumns({"leaf": F.explode("leaves"), "inside": F.lit(True)})
    spread = inside.unionByName(placed.withColumns({"leaf": F.explode("beside"), "inside": F.lit(False)})).drop("beside")

    def blocks_of(rows: Column) -> Column:
        """Up to ``BLOCKS`` blocks of ``BLOCK_ROWS`` rows; then blocks grow, up to ``BLOCK_BYTES``."""
        return F.ceil(F.greatest(F.least(rows / BLOCK_ROWS, F.lit(BLOCKS)), rows * (8 * width / BLOCK_BYTES)))

    blocks = spread.groupBy("leaf").agg(
        blocks_of(F.count_if("inside")).alias("blocks"), blocks_of(F.count_if(~F.col("inside"))).alias("outer")
    ).where("blocks > 0")
    # rows inside meet all blocks, those beside only the blocks inside
    place = F.xxhash64("id")
    block = F.when(F.col("inside"), F.pmod(place, "blocks")).otherwise(F.col("blocks") + F.pmod(place, F.greatest("outer", F.lit(1))))
    last = F.col("blocks") + F.when(F.col("inside"), F.col("outer")).otherwise(F.lit(0)) - 1
    pairs = (
        spread.join(F.broadcast(blocks), "leaf")  # at most two rows for each row of the sample and tree
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})
        .drop("blocks", "outer", "inside", "other")
    )
    found = staged(pairs.groupBy("leaf", "first", "second").applyInArrow(
        _compare(width, cosine), "id long, links long, low long"), "vector-links")
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(counts, "id", "left")
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
    )
    known = units.join(classes, "vector").select("id", "n_links", "component_id")
    every = vectors.select(F.col(id_column).cast("long").alias(id_column))
    return every.join(known, every[id_column] == known.id, "left").select(
        id_column,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", id_column).alias("component_id"),
        (F.coalesce("component_id", id_column) == F.col(id_column)).alias("kept"),
    )
