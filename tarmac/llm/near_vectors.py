"""Near-duplicate embeddings, found by counting collisions of one-dimensional projections.

1. Equal vectors become one *node* with a weight.
2. Each node goes to the cells of the few directions, out of many random ones, that it points along most. Two vectors
   at the least cosine asked for share a cell with the probability CELL_RECALL or more.
3. Within a cell, vectors are sorted by each of PROJECTIONS random projections. A window around every vector on each
   list collects its neighbours there, and pairs that collide often enough are verified by their cosine.

How many cells a vector needs and how many collisions count is calibrated on random pairs at the least cosine. Directions are
drawn evenly from the sphere, so the recall found for these pairs holds for any data; closer pairs are found more surely.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.near_duplicates import grouped
from tarmac.llm.vectors import is_finite, matrix, widened

CELL_RECALL = 0.98
COUNT_RECALL = 0.98
PROJECTIONS = 32

#: Vectors that are compared at once. Larger cells are split into blocks, each pair of them a task's work of its own.
BLOCK = 8192

#: Bounds of the number of cells, which grows with the square root of the vectors' number so that the work of all cells does not grow with its square.
CELLS = (16, 1 << 15)

_PAIRS = 1 << 16


def _pairs_at(cosine: float, width: int, random: np.random.Generator, count: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Random unit vectors a and b at the given cosine."""
    a, c = random.standard_normal((2, count, width))
    a /= np.linalg.norm(a, axis=1)[:, None]
    c -= (a * c).sum(axis=1)[:, None] * a
    c /= np.maximum(np.linalg.norm(c, axis=1), 1e-12)[:, None]
    return a, cosine * a + math.sqrt(1 - cosine * cosine) * c


def _most_along(units: np.ndarray, directions: np.ndarray, count: int) -> np.ndarray:
    """For each vector, the numbers of the `count` directions (or opposite ones) that it points along most, best first."""
    along = units @ directions.T
    along = np.concatenate([along, -along], axis=1)
    best = np.argpartition(-along, count - 1, axis=1)[:, :count]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(along, best, axis=1), axis=1), axis=1).astype(np.int32)


class Sketch:
    """Random directions for cells and projections, with the thresholds that reach the recall."""

    def __init__(self, width: int, cells: int, cosine: float):
        random = np.random.default_rng(11)
        self.cosine = cosine
        self.directions = random.standard_normal((cells // 2, width)).astype(np.float32)
        self.projections = random.standard_normal((width, PROJECTIONS))
        self.window = math.sqrt(2 - 2 * cosine)
        a, b = _pairs_at(cosine, width, random)
        # Place in both rankings from which on a pair shares a cell: the least, over all cells, of the worse of its two places.
        most = min(cells, 64)
        shared = []
        for i in range(0, len(a), 100):
            x, y = (_most_along(v[i : i + 100], self.directions, most) for v in (a, b))
            at = np.maximum(np.arange(most)[:, None], np.arange(most)[None])
            shared.append(np.where(x[:, :, None] == y[:, None], at, most - 1).min(axis=(1, 2)) + 1)
        self.cells_each = int(np.quantile(np.concatenate(shared), CELL_RECALL, method="higher"))
        collisions = (np.abs((a - b) @ self.projections) <= self.window).sum(axis=1)
        self.enough = int(np.quantile(collisions, 1 - COUNT_RECALL, method="lower"))

    def cells(self, units: np.ndarray) -> np.ndarray:
        return _most_along(units.astype(np.float32), self.directions, self.cells_each)

    def candidates(self, one: np.ndarray, other: np.ndarray, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of rows that collide often enough, a slice of `one` at a time. If both sides are the same, each pair comes once."""
        own, values = one @ self.projections, other @ self.projections
        order = np.argsort(values, axis=0)
        ranks = np.empty(order.shape, np.uint16)
        np.put_along_axis(ranks, order, np.arange(len(order), dtype=np.uint16)[:, None], axis=0)
        values, ranks = np.take_along_axis(values, order, axis=0), np.ascontiguousarray(ranks.T)
        low, high = (
            np.stack([np.searchsorted(values[:, k], own[:, k] + shift, side) for k in range(PROJECTIONS)])
            for shift, side in ((-self.window, "left"), (self.window, "right")))
        low, reach = low.astype(np.uint16), (high - low).astype(np.uint16)
        for start in range(0, len(one), 256):
            some, first = slice(start, start + 256), start if same else 0
            count = np.zeros((len(one[some]), len(other) - first), np.uint8)
            for k in range(PROJECTIONS):
                # Ranks before the window wrap around to large numbers.
                count += (ranks[k, first:] - low[k, some, None]) < reach[k, some, None]
            i, j = np.nonzero(count >= self.enough)
            i, j = i + start, j + first
            if same:
                i, j = i[j > i], j[j > i]
            for at in range(0, len(i), _PAIRS):
                yield i[at : at + _PAIRS], j[at : at + _PAIRS]


def _units(rows: np.ndarray) -> np.ndarray:
    """Vectors of length one; zero vectors stay."""
    rows = rows / np.maximum(np.abs(rows).max(axis=1, initial=0), np.finfo(float).tiny)[:, None]
    return rows / np.maximum(np.linalg.norm(rows, axis=1), 0.5)[:, None]


def link_near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is `cosine` or more. Few pairs are missed, see above, and none is linked below it.

    `vectors` has vec_id and embedding; other columns are ignored. Returns a row per row: vec_id, n_links (other rows linked
    directly, copies included), component_id (the least vec_id that links reach, the row's own included) and kept (whether that
    is the row's own). Vectors that are null, empty or zero, or hold a null or a component that isn't finite, link with nothing.
    Shorter vectors count as filled up with zeros. Rows with the same vec_id count one by one; a null vec_id is only a
    component_id if no row of the component has another, and such a row is kept then.
    """
    usable = F.when(is_finite(F.col("embedding")), F.col("embedding"))
    width = vectors.agg(F.max(F.size(usable))).first()[0] or 0
    named = vectors.select("vec_id", usable.alias("embedding")).mapInArrow(_name(width), "vec_id long, node binary, unit binary").checkpoint()
    nodes = named.where("node is not null").groupBy("node").agg(F.count("*").alias("weight"), F.first("unit").alias("unit")).checkpoint()
    found = _neighbours(nodes, width, cosine).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "head"))
    described = (
        nodes.select("node", "weight").join(links, "node", "left").join(components, "node", "left")
        .select("node", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    rows = named.select("vec_id", "node").join(described, "node", "left").checkpoint()
    least = rows.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least")).checkpoint()  # so that the join below can be split
    component = F.coalesce("least", "vec_id")
    return rows.join(least, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def _name(width: int):
    """Give equal vectors the same name, 128 bits of a hash; zero vectors and unusable ones get none."""

    def run(batches):
        for batch in batches:
            there = np.flatnonzero(batch.column("embedding").is_valid().to_numpy(zero_copy_only=False))
            rows = widened(matrix(batch.column("embedding").drop_null()), width)
            nodes: list[bytes | None] = [None] * batch.num_rows
            units: list[bytes | None] = [None] * batch.num_rows
            for i, row, unit in zip(there.tolist(), rows + 0.0, _units(rows), strict=True):
                if row.any():
                    nodes[i], units[i] = hashlib.blake2b(row.tobytes(), digest_size=16).digest(), unit.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").cast(pa.int64()), pa.array(nodes, pa.binary()), pa.array(units, pa.binary())], ["vec_id", "node", "unit"])
    return run


def _matrix_of(units: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float64).reshape(len(units), width)


def _neighbours(nodes: DataFrame, width: int, cosine: float) -> DataFrame:
    """(node, links, head) for each node and cell where it has a link: the weight of its partners, and one node that links lead to.

    Pairs that share several cells count in the first one only.
    """
    spark = nodes.sparkSession
    cells = min(CELLS[1], max(CELLS[0], 1 << math.ceil(math.log2(max(1, nodes.count())) / 2)))
    sketch = spark.sparkContext.broadcast(Sketch(max(1, width), cells, cosine))

    def sizes(batches):
        total = np.zeros(cells, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(sketch.value.cells(_matrix_of(batch.column(0), width)).ravel(), minlength=cells)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), pa.array(total)], ["cell", "size"])

    blocks = np.ones(cells, np.int64)
    for r in nodes.select("unit").mapInArrow(sizes, "cell long, size long").groupBy("cell").agg(F.sum("size").alias("size")).collect():
        blocks[r["cell"]] = max(1, -(-r["size"] // BLOCK))

    def place(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch.slice(start, 1000)
                own = sketch.value.cells(_matrix_of(some.column("unit"), width))
                names = np.array([int.from_bytes(n[:7]) for n in some.column("node").to_pylist()])
                # A vector of block b in a cell of n blocks meets all of them: it goes to n pairs of blocks.
                row = np.repeat(np.arange(len(own)), own.shape[1])
                cell = own.ravel()
                count = blocks[cell]
                block = names[row] % count
                other = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                row, cell, block = (np.repeat(x, count) for x in (row, cell, block))
                packed = pa.array([x.tobytes() for x in own], pa.binary())
                low, high = np.minimum(block, other), np.maximum(block, other)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), pa.array(low), pa.array(high), pa.array(block == low), *(x.take(pa.array(row)) for x in (some.column("node"), some.column("weight"), packed, some.column("unit")))],
                    ["cell", "low", "high", "is_low", "node", "weight", "cells", "unit"])

    def compare(batches):
        for (cell, low, high), group in grouped(batches, 3):
            units = _matrix_of(group.column("unit").combine_chunks(), width)
            own = np.frombuffer(b"".join(group.column("cells").to_pylist()), np.int32).reshape(len(units), -1)
            weight, is_low = group.column("weight").to_numpy(), group.column("is_low").to_numpy()
            sides = [np.arange(len(units))] * 2 if low == high else [np.flatnonzero(is_low), np.flatnonzero(~is_low)]
            links, head = np.zeros(len(units), np.int64), np.arange(len(units))
            for i, j in sketch.value.candidates(units[sides[0]], units[sides[1]], low == high):
                i, j = sides[0][i], sides[1][j]
                near = np.einsum("ij,ij->i", units[i], units[j]) >= cosine
                i, j = i[near], j[near]
                both = np.where(own[i][:, :, None] == own[j][:, None], own[i][:, :, None], cells).min(axis=(1, 2))
                i, j = i[both == cell], j[both == cell]
                links += np.bincount(i, weight[j], len(links)).astype(np.int64) + np.bincount(j, weight[i], len(links)).astype(np.int64)
                join(head, i, j)
            linked = np.flatnonzero(links)
            names = group.column("node").combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(linked)), pa.array(links[linked]), names.take(pa.array(head[linked]))], ["node", "links", "head"])

    return (
        nodes.mapInArrow(place, "cell int, low long, high long, is_low boolean, node binary, weight long, cells binary, unit binary")
        .repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high")
        .mapInArrow(compare, "node binary, links long, head binary")
    )


def join(head: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Merge the components of i[k] and j[k] for all k; `head` holds the first member of each one's component."""
    while len(i):
        a, b = head[i], head[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(head, np.maximum(a, b), np.minimum(a, b))
        while (head[head] != head).any():
            head[:] = head[head]


def near_vectors(spark, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return link_near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 0.9)
