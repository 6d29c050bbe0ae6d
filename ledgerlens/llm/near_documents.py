"""Near-duplicate documents by Jaccard similarity of word shingles.

The candidate search is a chosen-path join. Every document is a set of shingles,
described by the smallest hash of the set under each of ``COORDINATES`` hash
functions. A tree starts with all documents; at each node a few coordinates are
chosen at random, and documents that agree in a chosen coordinate move on
together. Nodes with few documents are compared exhaustively, larger ones branch
again. A pair at the threshold expects ``BRANCHING`` common children at each node;
as that is more than one, its paths do not die out with depth. There are as many
trees as it takes to find such pairs with the asked recall at the deepest level.

Large groups of near-copies would go through many nodes, so every large node is also compared
with one of its documents, its leader. Those that agree with the leader in enough coordinates
are its candidates and leave the node. What remains could only pair with them if it agrees with
the leader in some of these coordinates as well; if few documents do, they are compared with all
that leave, and if many do, the node is left as it is. Documents that still share a large
node at the last level agree in so many coordinates that all are candidates of each other.

Candidates only decide which documents are compared: a link needs the full
shingle sets to be similar enough. Within a group of candidates every document
is first compared with the group's smallest id. Those that are linked to it are in
one component already, so only the others are compared with the whole group, in
blocks of bounded size. No group is ever held by one task, no list of pairs grows
with the square of a group, and no comparison that could join two components is
left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components, local_components
from ledgerlens.llm.storage import staged
from ledgerlens.llm.words import mix, odd_constants, scan_words, shingle_sets, text_chunks

COORDINATES = 64
BRANCHING = 1.5
RECALL = 0.999
SMALL_NODE = 48
PART_ROWS = 20_000
MAX_DEPTH = 6
BLOCK_BYTES = 1 << 21
FILTER_BITS = 23
SHORT = ("short_a", "short_b", "short_c", "short_d")


def _sketches(shingle_words: int):
    factors = odd_constants(COORDINATES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch["text"]):
                sets, bounds = shingle_sets(scan_words(data, offsets), shingle_words)
                sizes = np.diff(bounds)
                full = sizes > 0
                least = np.zeros((end - row, COORDINATES), np.uint32)
                prints = np.zeros((end - row, 2), np.uint64)
                if full.any():
                    firsts = bounds[:-1][full]
                    for i, factor in enumerate(factors):
                        least[full, i] = np.minimum.reduceat(sets * factor, firsts) >> np.uint64(32)
                    prints[full, 0] = np.add.reduceat(sets, firsts)
                    prints[full, 1] = np.add.reduceat(mix(sets), firsts)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, end - row),
                    "n_shingles": sizes.astype(np.int64),
                    "print_a": prints[:, 0].view(np.int64),
                    "print_b": prints[:, 1].view(np.int64),
                    "least": pa.array([x.tobytes() for x in least], pa.binary()),
                })

    return run


def _chance(threshold: float) -> float:
    """The chance of a coordinate to be chosen at a node."""
    return min(1.0, BRANCHING / (threshold * COORDINATES))


def _needed(threshold: float) -> float:
    """Coordinates in which candidates agree: so few that hardly any pair at the threshold has less."""
    return COORDINATES * threshold - 4 * np.sqrt(COORDINATES * threshold * (1 - threshold))


def trees_for(threshold: float, recall: float) -> int:
    """Trees in which a share ``recall`` of pairs at ``threshold`` share a node of the deepest level."""
    agree = np.arange(COORDINATES + 1)
    share = np.array([math.comb(COORDINATES, k) * threshold**k * (1 - threshold) ** (COORDINATES - k) for k in agree.tolist()])
    share[agree < max(1, _needed(threshold))] = 0
    parted = np.zeros(len(agree))
    for _ in range(MAX_DEPTH):
        parted = (1 - _chance(threshold) * (1 - parted)) ** agree
    trees = 1
    while (share * parted**trees).sum() > (1 - recall) * share.sum():
        trees += 1
    return trees


def _branch(trees: int, threshold: float):
    """Move documents from their node, or from the roots, to the nodes one level below."""
    chance = np.uint64(min(_chance(threshold) * 2.0**64, 2**64 - 1))
    coordinate = odd_constants(COORDINATES, seed=3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                ids = part["doc_id"].to_numpy()
                least = np.frombuffer(b"".join(part["least"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
                if "node" in part.schema.names:
                    starts = [part["node"].to_numpy().view(np.uint64)]
                else:
                    starts = [np.full(len(ids), x) for x in odd_constants(trees, seed=5)]
                short = ((least & 15).astype(np.int64).reshape(-1, len(SHORT), 16) << np.arange(0, 64, 4)).sum(2)
                for node in starts:
                    rows, chosen = np.nonzero(mix(node[:, None] ^ coordinate) <= chance)
                    below = mix(mix(node[rows] ^ coordinate[chosen]) + least[rows, chosen])
                    yield pa.record_batch(
                        {"node": below.view(np.int64), "doc_id": ids[rows]} | dict(zip(SHORT, short[rows].T.copy())))

    return run


def _agreeing() -> Column:
    """In how many coordinates a document agrees with its node's leader, by 4 bits of each, or a few more."""
    differ = F.lit(0)
    for name in SHORT:
        x = F.col(name).bitwiseXOR(F.col(f"leader_{name}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        differ += F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return COORDINATES - differ


def _compare_nodes(threshold: float):
    """Compare the documents of each node by their sketches; rows arrive sorted by node.

    Yields a link from every document to the smallest one that it is joined to within the node.
    """
    needed = _needed(threshold)

    def links(node: np.ndarray, ids: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
        found_a, found_b, step = [], [], 1
        while (rows := np.flatnonzero(node[step:] == node[:-step])).size:
            for at in range(0, len(rows), 1 << 14):
                part = rows[at : at + (1 << 14)]
                near = part[(least[part] == least[part + step]).sum(1) >= needed]
                found_a.append(near)
                found_b.append(near + step)
            step += 1
        if not found_a:
            return pa.record_batch({"a": np.zeros(0, np.int64), "b": np.zeros(0, np.int64)})
        low = local_components(len(ids), np.concatenate(found_a), np.concatenate(found_b))
        moved = low != np.arange(len(ids))
        return pa.record_batch({"a": ids[moved], "b": ids[low[moved]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                part = batch.slice(at, 20_000)
                least = np.frombuffer(b"".join(part["least"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
                new = part["node"].to_numpy(), part["doc_id"].to_numpy(), least
                node, ids, least = new if rest is None else (np.concatenate(x) for x in zip(rest, new))
                cut = np.searchsorted(node, node[-1])  # the last node may go on in the next rows
                rest = node[cut:], ids[cut:], least[cut:]
                if cut:
                    yield links(node[:cut], ids[:cut], least[:cut])
        if rest is not None:
            yield links(*rest)

    return run


def _compare_beside(threshold: float):
    """Compare the documents that leave a node with the few beside them; those come first in each part of a node.

    Yields a link for each pair whose sketches agree enough.
    """
    needed = _needed(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, few, few_ids = None, [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                node, part, ids = (rows[c].to_numpy() for c in ("node", "part", "doc_id"))
                near = rows["near"].to_numpy(zero_copy_only=False)
                least = np.frombuffer(b"".join(rows["least"].to_pylist()), np.uint32).reshape(-1, COORDINATES)
                found_a, found_b = [], []
                starts = np.flatnonzero(np.r_[True, (node[1:] != node[:-1]) | (part[1:] != part[:-1])])
                for start, end in zip(starts, [*starts[1:], len(ids)]):
                    if here != (node[start], part[start]):
                        here, few, few_ids = (node[start], part[start]), [], []
                    first = start + int((~near[start:end]).sum())
                    few.extend(least[start:first])
                    few_ids.extend(ids[start:first])
                    for other, other_id in zip(few, few_ids):
                        close = ids[first:end][(least[first:end] == other).sum(1) >= needed]
                        found_a.append(close)
                        found_b.append(np.full(len(close), other_id))
                if found_a:
                    yield pa.record_batch({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})

    return run


def _without_detours(links: DataFrame) -> DataFrame:
    """Join the same documents by fewer links: (a, b) with few different b for each a.

    A document has a link to the leader of each of its nodes. It keeps the one to the smallest,
    and the other leaders are linked to that one, once for all documents they have in common.
    """
    low = links.where("a != b").groupBy("a").agg(F.min("b").alias("low"), F.collect_set("b").alias("others"))
    return low.select(F.explode(F.array_append("others", F.col("a"))).alias("a"), F.col("low").alias("b")).distinct()


def _candidate_groups(sketches: DataFrame, threshold: float, trees: int) -> DataFrame:
    """(node, component): groups of documents outside which no document has a candidate."""
    sketches = sketches.select("doc_id", "least")
    below = "node long, doc_id long, " + ", ".join(f"{name} long" for name in SHORT)
    needed = _needed(threshold)
    at_random = F.xxhash64("doc_id", "node")
    nodes = sketches.mapInArrow(_branch(trees, threshold), below)
    small, beside, links = [], [], []
    for depth in range(1, MAX_DEPTH + 1):
        nodes = staged(nodes, "nodes")
        sizes = nodes.groupBy("node").agg(
            F.count("*").alias("size"), F.min_by("doc_id", at_random).alias("leader"),
            *(F.min_by(name, at_random).alias(f"leader_{name}") for name in SHORT)).where("size > 1")
        few = nodes.join(sizes.where(F.col("size") <= SMALL_NODE).select("node"), "node").select("node", "doc_id")
        many = nodes.join(sizes.where(F.col("size") > SMALL_NODE), "node")
        if depth == MAX_DEPTH:
            small.append(few)
            links.append(many.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
            break
        many = staged(many.select("node", "size", "doc_id", "leader", _agreeing().alias("agreeing")), "large-nodes")
        # candidates of the leader's candidates agree with the leader in at least this many
        related = F.col("agreeing") >= 2 * needed - COORDINATES
        near = F.col("agreeing") >= needed
        others = staged(many.where(related & ~near).groupBy("node").count(), "related")
        crowded = others.where(F.col("count") > SMALL_NODE).select("node")
        leaving = many.where(near).join(crowded, "node", "left_anti")
        links.append(leaving.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
        parts = F.ceil(F.col("size") / PART_ROWS)
        part = F.when(near, F.array(F.pmod(F.xxhash64("doc_id"), parts))).otherwise(F.sequence(F.lit(0).cast("long"), parts - 1))
        beside.append(many.where(related).join(others.where(F.col("count") <= SMALL_NODE).select("node"), "node").select(
            "node", F.explode(part).alias("part"), "doc_id", near.alias("near")))
        rest = many.where(~near).unionByName(many.where(near).join(crowded, "node", "left_semi")).select("node", "doc_id")
        if depth == 1:
            rest = rest.unionByName(few)
        else:
            small.append(few)
        nodes = rest.join(sketches, "doc_id").mapInArrow(_branch(trees, threshold), below)
    compared = (
        reduce(DataFrame.unionByName, small).join(sketches, "doc_id")
        .repartition("node")
        .sortWithinPartitions("node", "doc_id")
        .mapInArrow(_compare_nodes(threshold), "a long, b long")
    )
    compared_beside = (
        reduce(DataFrame.unionByName, beside).join(sketches, "doc_id")
        .repartition("node", "part")
        .sortWithinPartitions("node", "part", "near")
        .mapInArrow(_compare_beside(threshold), "a long, b long")
    )
    return connected_components(_without_detours(reduce(DataFrame.unionByName, links, compared.unionByName(compared_beside))))


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, joined to the columns of ``ids``.

    A bit map of the ids' hashes, at most 2^23 bits and so 131,072 rows, is sent to all tasks
    first, so that the texts of most other documents are never shuffled.
    """
    place = F.xxhash64("doc_id").bitwiseAND((1 << FILTER_BITS) - 1)
    cell, bit = F.shiftright(place, 6), F.expr("shiftleft(1L, cast(xxhash64(doc_id) & 63 as int))")
    bits = ids.select(cell.alias("cell"), bit.alias("bit")).groupBy("cell").agg(F.bit_or("bit").alias("bits"))
    hit = docs.join(F.broadcast(bits), (cell == bits.cell) & (bit.bitwiseAND(bits.bits) != 0)).select(docs["*"])
    return hit.join(ids, "doc_id")


def _full_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch["text"]):
                sets, bounds = shingle_sets(scan_words(data, offsets), shingle_words)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(row, end - row),
                    "component": batch["component"].slice(row, end - row),
                    "shingles": pa.array([sets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                })

    return run


def _similar(common, size_a, size_b, percent: int):
    """The exact rule for a link: integers only."""
    return 100 * common >= percent * (size_a + size_b - common)


def _compare_to_first(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                own = np.frombuffer(batch["shingles"][i].as_buffer(), np.uint64)
                first = np.frombuffer(batch["first_shingles"][i].as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(first, own), len(first) - 1)
                near[i] = _similar(int((first[at] == own).sum()), len(own), len(first), percent)
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "component": batch["component"], "near": pa.array(near)})

    return run


def _compare_blocks(percent: int):
    """Compare each document of a block of unlinked ones with each document of a block of the group."""

    def sets(block: pa.StructScalar):
        rows = block.values
        shingles = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.field("shingles")]
        return rows.field("doc_id").to_numpy(), shingles, np.array([len(x) for x in shingles])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, members, sizes = sets(batch["members"][i])
                others, queries, _ = sets(batch["others"][i])
                known, codes = np.unique(np.concatenate(members), return_inverse=True)
                firsts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                a, b = [], []
                for k, query in enumerate(queries):
                    mark = np.zeros(len(known), np.int64)
                    at = np.minimum(np.searchsorted(known, query), len(known) - 1)
                    mark[at[known[at] == query]] = 1
                    common = np.add.reduceat(mark[codes], firsts)
                    near = np.flatnonzero(_similar(common, sizes, len(query), percent))
                    a.append(np.full(len(near), len(ids) + k))
                    b.append(near)
                every = np.concatenate([ids, others])
                low = local_components(len(every), np.concatenate(a), np.concatenate(b))
                yield pa.record_batch({"a": every, "b": every[low]})

    return run


def _confirmed_links(docs: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between documents of a group whose full shingle sets are similar enough.

    Not all links are returned, but enough to join all documents that links join.
    """
    texts = _only(docs, groups.withColumnRenamed("node", "doc_id"))
    sets = staged(texts.select("doc_id", "component", "text").mapInArrow(
        _full_sets(shingle_words), "doc_id long, component long, shingles binary"), "shingle-sets")
    first = sets.where("doc_id = component").select("component", F.col("shingles").alias("first_shingles"))
    to_first = staged(sets.where("doc_id != component").join(first, "component").mapInArrow(
        _compare_to_first(percent), "doc_id long, component long, near boolean"), "links-to-first")

    # those not linked to the first meet every document of their group
    others = to_first.where("not near").select("doc_id")
    open_groups = to_first.where("not near").select("component").distinct()
    members = sets.join(open_groups, "component")
    sized = members.join(
        members.groupBy("component").agg(F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES).alias("blocks")), "component"
    ).withColumn("blocks", F.greatest("blocks", F.lit(1))).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    blocks = F.collect_list(F.struct("doc_id", "shingles"))
    held = staged(sized.groupBy("component", "block").agg(blocks.alias("members")), "blocks")
    asked = staged(sized.join(others, "doc_id").groupBy("component", "blocks", "block").agg(blocks.alias("others")), "blocks")
    # each pair of blocks is a row of its own, so that the pairs of a large group are dealt over many tasks
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    crossed = asked.select("component", every_block, "others").join(held, ["component", "block"])
    found = crossed.select("members", "others").mapInArrow(_compare_blocks(percent), "a long, b long")
    return found.unionByName(to_first.where("near").select(F.col("doc_id").alias("a"), F.col("component").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, recall: float = RECALL) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per
    document: doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and kept
    (true for that document). Texts that are null or hold no word have an empty set, which is
    linked with nothing; a text with fewer words than a shingle has its whole sequence as its only
    shingle. Repeated rows of one doc_id give repeated rows of the result. Of lone pairs at just
    ``percent``, a share of about ``recall`` is found, and more of the closer ones.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = staged(docs.mapInArrow(
        _sketches(shingle_words), "doc_id long, n_shingles long, print_a long, print_b long, least binary"), "sketches")
    # documents with equal sets are linked; the smallest id stands for all of them from here on
    key = ["n_shingles", "print_a", "print_b"]
    equal = sketches.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("class_id"))
    single = sketches.join(equal.select(F.col("class_id").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    groups = _candidate_groups(staged(single.select("doc_id", "least"), "classes"), percent / 100, trees_for(percent / 100, recall))
    joined = connected_components(_confirmed_links(docs, groups, shingle_words, percent))
    classes = equal.join(joined, equal.class_id == joined.node, "left").select(
        *key, F.coalesce("component", "class_id").alias("component_id"))
    return (
        sketches.select("doc_id", *key)
        .join(classes, key, "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
