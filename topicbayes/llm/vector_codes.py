"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

A codebook is refined by Lloyd's rounds: assign every part to its nearest entry, then move each
entry to the mean of its parts.  A round compares two trees instead of all parts with all
entries.  One tree holds the parts of a block of vectors, the other a codebook's entries.  The
distance bounds of two nodes tell which entries can't be nearest to any part of a node.  A node
with one entry left is assigned whole, through the sum kept with it.  Where several entries are
left at a leaf, its parts are compared with them one by one.  All numbers are integers, so the
result is exact and does not depend on how vectors are split over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from topicbayes.llm.texts import bound_batches
from topicbayes.session import reliable

#: Integer steps in a component's unit, and the largest component in steps (either way).
SCALE, LARGEST = 4096, 1 << 27
#: Parts in a leaf of their tree, at least, and vectors in a tree.
LEAF, BLOCK = 16, 1024


class Tree:
    """A balanced tree over points; each level halves the nodes of the one above along their widest side.

    ``points`` are in tree order, ``order`` gives their original places.  Node j of level l holds
    the points between edges j and j + 1 of that level.  ``nodes`` holds each node's lower corner,
    upper corner and sum, level by level.
    """

    def __init__(self, points: np.ndarray, nodes: np.ndarray, order: np.ndarray | None = None):
        self.points, self.nodes, self.order = points, nodes, order
        self.depth = (len(nodes) + 1).bit_length() - 2

    def edges(self, level: int) -> np.ndarray:
        return len(self.points) * np.arange((1 << level) + 1) >> level

    @classmethod
    def over(cls, points: np.ndarray, leaf: int) -> Tree:
        n, order, levels = len(points), np.arange(len(points)), []
        depth = max(0, (n // leaf).bit_length() - 1)
        for level in range(depth + 1):
            edges = n * np.arange((1 << level) + 1) >> level
            placed = points[order]
            low, high = (f.reduceat(placed, edges[:-1]) for f in (np.minimum, np.maximum))
            if level < depth:
                node = np.repeat(np.arange(1 << level), np.diff(edges))
                order = order[np.lexsort((placed[np.arange(n), (high - low).argmax(1)[node]], node))]
            levels.append(np.stack([low, high, np.add.reduceat(placed, edges[:-1])], 1))
        return cls(points[order], np.concatenate(levels), order)


def entry_tree(entries: np.ndarray) -> Tree:
    """A tree with one entry a leaf.  The last entry fills up to a power of two; its repeats lose every tie."""
    size = 1 << (len(entries) - 1).bit_length()
    return Tree.over(np.concatenate([entries, np.repeat(entries[-1:], size - len(entries), 0)]), 1)


def assign(parts: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every part, in tree order, and the sum and number of each entry's parts.

    Equally near entries go by the lower index.
    """
    nearest = np.empty(len(parts.points), np.int64)
    sums, counts = np.zeros_like(entries.points), np.zeros(len(entries.points), np.int64)
    node = entry = np.zeros(1, np.int64)
    level = entry_level = 0
    while len(node):
        low, high, _ = parts.nodes[(1 << level) - 1 + node].swapaxes(0, 1)
        entry_low, entry_high, _ = entries.nodes[(1 << entry_level) - 1 + entry].swapaxes(0, 1)
        at_least = (np.maximum(0, np.maximum(entry_low - high, low - entry_high)) ** 2).sum(1)
        at_most = (np.maximum(entry_high - low, high - entry_low) ** 2).sum(1)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        pairs = np.diff(np.append(first, len(node)))
        possible = at_least <= np.repeat(np.minimum.reduceat(at_most, first), pairs)
        node, entry = node[possible], entry[possible]
        if entry_level == entries.depth:
            edges = parts.edges(level)
            alone = np.bincount(node)[node] == 1
            for j, e in zip(node[alone].tolist(), entries.order[entry[alone]].tolist(), strict=True):
                nearest[edges[j] : edges[j + 1]] = e
                sums[e] += parts.nodes[(1 << level) - 1 + j, 2]
                counts[e] += edges[j + 1] - edges[j]
            node, entry = node[~alone], entry[~alone]
            if level == parts.depth:
                break
        if level < parts.depth:
            node, entry, level = np.concatenate([2 * node, 2 * node + 1]), np.tile(entry, 2), level + 1
        if entry_level < entries.depth:
            node, entry, entry_level = np.tile(node, 2), np.concatenate([2 * entry, 2 * entry + 1]), entry_level + 1
        in_order = np.argsort(node, kind="stable")
        node, entry = node[in_order], entry[in_order]
    if len(node):
        originals = entries.points[np.argsort(entries.order)]
        sizes = np.diff(edges)[node]
        point = np.repeat(edges[node] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        entry = np.repeat(entries.order[entry], sizes)
        distance = np.full((len(parts.points), len(entries.points)), np.iinfo(np.int64).max)
        distance[point, entry] = ((parts.points[point] - originals[entry]) ** 2).sum(1)
        unsure = np.unique(point)
        nearest[unsure] = distance[unsure].argmin(1)
        np.add.at(sums, nearest[unsure], parts.points[unsure])
        np.add.at(counts, nearest[unsure], 1)
    return nearest, sums, counts


def is_usable(vector: Column) -> Column:
    """Whether a vector has components, and all are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def integer_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Each part of each vector in integer steps, rounded down: part, vector, component."""
    steps = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return np.clip(steps, -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), parts, len(steps) // max(1, len(vectors) * parts)).swapaxes(0, 1)


def part_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """The trees over each part of the vectors, block by block: part, points and nodes."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                trees = [Tree.over(points, LEAF) for points in integer_parts(batch["embedding"].slice(at, BLOCK), parts)]
                columns = [pa.array(range(parts), pa.int32()), *(pa.array([a.tobytes() for a in arrays], pa.binary()) for arrays in (
                    [tree.points.astype(np.int32) for tree in trees], [tree.nodes for tree in trees]))]
                yield pa.record_batch(columns, names=["part", "points", "nodes"])

    return vectors.select("embedding").mapInArrow(grow, "part int, points binary, nodes binary")


def refine(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One of Lloyd's rounds: every entry moves to the mean of its parts, rounded down; entries without parts stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, own = np.zeros((parts, entries, width + 1), np.int64), [entry_tree(codebook) for codebook in codebooks]
        for batch in batches:
            for part, points, nodes in zip(*(batch[c].to_pylist() for c in ("part", "points", "nodes")), strict=True):
                tree = Tree(np.frombuffer(points, np.int32).reshape(-1, width).astype(np.int64), np.frombuffer(nodes, np.int64).reshape(-1, 3, width))
                _, sums, counts = assign(tree, own[part])
                totals[part] += np.column_stack([sums, counts])[:entries]
        part, entry = np.divmod(np.arange(parts * entries), entries)
        yield pa.record_batch([pa.array(part), pa.array(entry), *map(pa.array, totals.reshape(-1, width + 1).T)], names=["part", "entry", *columns])

    columns = [f"c{k}" for k in range(width)] + ["n"]
    totals = trees.mapInArrow(add_up, ", ".join(f"{c} long" for c in ("part", "entry", *columns)))
    moved = codebooks.copy()
    for row in totals.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in columns]).where("n > 0").collect():
        moved[row["part"], row["entry"]] = [row[c] // row["n"] for c in columns[:-1]]
    return moved


def usable_vectors(vectors: DataFrame, parts: int, entries: int) -> tuple[DataFrame, np.ndarray]:
    """The vectors that can be coded, and the first codebooks: the parts of those with the smallest vec_ids."""
    kept = vectors.where(is_usable(F.col("embedding")))
    first = kept.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    size = len(first[0]["embedding"]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    same = [row["embedding"] for row in first if len(row["embedding"]) == size]
    return kept.where(F.size("embedding") == size), integer_parts(pa.array(same, pa.list_(pa.float64())), parts)


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks in integer steps: part, entry, component.

    A codebook starts with that part of the ``entries`` vectors with the smallest vec_ids (fewer
    if there are fewer) and is refined ``rounds`` times over all vectors.
    """
    bound_batches(vectors.sparkSession)
    kept, codebooks = usable_vectors(vectors, parts, entries)
    if codebooks.shape[1]:
        trees = reliable(part_trees(kept, parts), "part-trees")
        for _ in range(rounds):
            codebooks = refine(trees, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """The code of every vector: vec_id, label, code (one byte a part) and error (squared distance in steps, summed over parts).

    Vectors that are null, hold a null or non-finite component, or differ in length from the
    codebooks' are left out.  Components beyond 32768 either way count as 32768.  Repeated rows
    and null vec_ids are coded like others; further columns are not read.
    """
    parts, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError("a code has one byte a part, so a codebook can't have more than 256 entries")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [entry_tree(codebook) for codebook in codebooks]
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                codes, error = np.empty((block.num_rows, parts), np.uint8), np.zeros(block.num_rows, np.int64)
                for part, points in enumerate(integer_parts(block["embedding"], parts)):
                    tree = Tree.over(points, LEAF)
                    nearest, _, _ = assign(tree, own[part])
                    codes[tree.order, part] = nearest
                    error[tree.order] += ((tree.points - codebooks[part][nearest]) ** 2).sum(1)
                yield pa.record_batch([block["vec_id"], block["label"], pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(error)], names=["vec_id", "label", "code", "error"])

    bound_batches(vectors.sparkSession)
    kept = vectors.where(is_usable(F.col("embedding")) & (F.size("embedding") == parts * width) & F.lit(entries > 0)).select("vec_id", "label", "embedding")
    return kept.mapInArrow(code, StructType([kept.schema["vec_id"], kept.schema["label"], StructField("code", BinaryType()), StructField("error", LongType())]))


def add_label_error(coded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the error summed over all vectors with the same label; those without a label count together."""
    totals = coded.groupBy(F.col("label").alias("\0label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("\0label"))).drop("\0label")
