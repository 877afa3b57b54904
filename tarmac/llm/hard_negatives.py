"""Hard negatives for contrastive training: rows of another label that score almost like a positive.

Rows are searched with Fagin's threshold algorithm. Each block of rows is sorted by every component. For an
anchor, the lists are read from the end that its component's sign favours; rows met there are scored in full. The
components reached bound the score of all rows not met yet, and once that bound is below the worst row
kept for every range of scores that is asked for, the rest of the block can't matter.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.vectors import is_finite, matrix, widened

#: Components are multiplied by this and rounded down, so that scores are integers and compare exactly.
SCALE = 256

#: Anchors that one pass over the rows serves, on average. They are sent to all executors.
ANCHORS_AT_ONCE = 8192

#: Rows read from each sorted list before the bound is looked at for the first time. Later steps double it.
FIRST_DEPTH = 16

_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class Search(NamedTuple):
    """What one anchor looks for: the best rows of its label, or of others, in each range of scores."""

    anchor_id: int
    label: int
    vector: np.ndarray
    same_label: bool
    ranges: list[tuple[int, int]]


class SortedBlock:
    """Rows with one list for each component, sorted by it."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray):
        self.ids, self.labels, self.rows = ids, labels, rows
        self.order = np.argsort(rows, axis=0, kind="stable")
        self.values = np.take_along_axis(rows, self.order, axis=0)

    def improve(self, search: Search, best: list[tuple[np.ndarray, np.ndarray]], keep: int) -> None:
        """Merge this block's rows into `best`, the (scores, ids) kept for each range."""
        vector = widened(search.vector[None], self.rows.shape[1])[0]
        up, down = np.flatnonzero(vector > 0), np.flatnonzero(vector < 0)
        wanted = ((self.labels == search.label) == search.same_label) & (self.ids != search.anchor_id)
        count, depth, step = len(self.ids), 0, FIRST_DEPTH
        seen = np.zeros(count, dtype=bool)
        while depth < count:
            end = min(count, depth + step)
            met = np.zeros(count, dtype=bool)
            if len(up) + len(down):
                met[self.order[count - end : count - depth, up]] = True
                met[self.order[depth:end, down]] = True
            else:
                met[depth:end] = True
            new = np.flatnonzero(met & ~seen & wanted)
            seen |= met
            self._merge(new, self.rows[new] @ vector, search.ranges, best, keep)
            bound = int(self.values[count - end, up] @ vector[up]) + int(self.values[end - 1, down] @ vector[down])
            if all(bound < low or len(scores) == keep and bound < scores[-1]
                   for (low, _), (scores, _) in zip(search.ranges, best, strict=True)):
                return
            depth, step = end, 2 * step

    def _merge(self, new: np.ndarray, scores: np.ndarray, ranges: list[tuple[int, int]], best: list[tuple[np.ndarray, np.ndarray]], keep: int) -> None:
        for k, (low, high) in enumerate(ranges):
            kept, ids = best[k]
            least = max(low, kept[-1]) if len(kept) == keep else low
            fits = np.flatnonzero((scores >= least) & (scores <= high))
            if len(fits):
                kept, ids = np.append(kept, scores[fits]), np.append(ids, self.ids[new[fits]])
                order = np.lexsort((ids, -kept))[:keep]
                best[k] = kept[order], ids[order]


def _integers(rows: np.ndarray) -> np.ndarray:
    return np.floor(rows * SCALE).astype(np.int64)


def _search(rows: DataFrame, searches: list[Search], keep: int) -> DataFrame:
    """The best rows of each search and range: (search, range, place, vec_id, score), place from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(searches)

    def run(batches):
        best = [[(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in s.ranges] for s in shared.value]
        for batch in batches:
            if batch.num_rows:
                block = SortedBlock(*(batch.column(c).to_numpy() for c in ("vec_id", "label")), _integers(matrix(batch.column("embedding"))))
                for search, own in zip(shared.value, best, strict=True):
                    block.improve(search, own, keep)
        found = [(s, k, ids, scores) for s, own in enumerate(best) for k, (scores, ids) in enumerate(own)]
        sizes = [len(ids) for _, _, ids, _ in found]
        column = lambda values: pa.array(np.concatenate([np.zeros(0, np.int64), *values]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([x[k] for x in found], sizes).astype(np.int64)) for k in (0, 1)] + [column(x[k] for x in found) for k in (2, 3)],
            ["search", "range", "vec_id", "score"])

    place = F.row_number().over(Window.partitionBy("search", "range").orderBy(F.desc("score"), "vec_id"))
    return rows.mapInArrow(run, "search long, range long, vec_id long, score long").withColumn("place", place).where(F.col("place") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels that score no higher than the positive.

    `vectors` has vec_id, embedding and an integer label; other columns are ignored. A row's score is its inner product with the
    anchor, in integers (see SCALE); higher scores come first, then smaller vec_ids. An anchor's positives are its first rows
    of the same label. Negatives score from `least_percent` of the positive's score up to all of it, so a positive with a
    negative score has none.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score. Rows take no part if
    vec_id, label, embedding or a component is null, or if a component isn't finite. Shorter vectors count as filled up with
    zeros. Rows with the same vec_id count one by one, but none is a positive of itself or of its copies. Scores have to fit
    64 bits.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
    anchors = rows.where(is_anchor).select("vec_id", "label", "embedding")
    rows = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    passes = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    found = [
        _mine(rows, anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == k), positives, negatives, least_percent).checkpoint()
        for k in range(passes)]
    while len(found) > 1:
        found = [a.union(b) for a, b in zip(found[::2], found[1::2])] + found[len(found) & ~1 :]
    return found[0]


def _mine(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    chosen = anchors.toArrow().combine_chunks()
    vectors = _integers(matrix(chosen.column("embedding").combine_chunks())) if len(chosen) else np.zeros((0, 0), np.int64)
    ids, labels = (chosen.column(c).to_pylist() for c in ("vec_id", "label"))
    searches = [Search(i, label, v, True, [(_LEAST, _MOST)]) for i, label, v in zip(ids, labels, vectors, strict=True)]
    near: list[list[tuple[int, int]]] = [[] for _ in searches]
    for r in sorted(_search(rows, searches, positives).collect(), key=lambda r: r.place):
        near[r.search].append((r.vec_id, r.score))
    searches = [s._replace(same_label=False, ranges=[(-(-least_percent * p // 100), p) for _, p in own]) for s, own in zip(searches, near, strict=True)]
    pairs = [(s, k, ids[s], *p) for s, own in enumerate(near) for k, p in enumerate(own)]
    pairs = rows.sparkSession.createDataFrame(pairs, "search long, range long, anchor_id long, positive_id long, positive_score long")
    return _search(rows, searches, negatives).join(pairs, ["search", "range"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
