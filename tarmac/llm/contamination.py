"""Benchmark passages in documents: a prefix-filtered set join that is checked word by word.

Every benchmark item is a set of windows. A window can only occur where all of its shingles do, so one
shingle is enough of a prefix to look for: the rarest in the documents. Where a document has it, the
window's length and the shingle's place in it say where the window would begin and end, and all of its
words are compared there.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.hashing import ALPHANUMERIC, U64, hashed_words, lookup, windows

SHINGLE = 3

#: Benchmark windows that one pass over the documents looks for; a larger benchmark takes more passes.
WINDOWS_AT_ONCE = 200_000


class Windows(NamedTuple):
    """Windows in the order of the shingle to look for; `items` holds numbers into `names`."""

    anchors: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    items: np.ndarray
    names: np.ndarray


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of `size` words of each item (item_id, words); an item with fewer words is one window."""

    def cut(batches):
        for batch in batches:
            items, found = batch.column("item_id").cast(pa.string()).to_pylist(), {}
            for part in hashed_words(batch.column("text"), ALPHANUMERIC):
                for i in range(part.first, part.last):
                    words = part.words[part.offsets[i - part.first] : part.offsets[i - part.first + 1]]
                    for start in range(max(1, len(words) - size + 1) if len(words) else 0):
                        found[items[i], words[start : start + size].tobytes()] = None
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[j] for k in found], kind) for j, kind in enumerate((pa.string(), pa.binary()))],
                ["item_id", "words"])

    return benchmark.select("item_id", "text").where("item_id is not null").mapInArrow(
        cut, "item_id string, words binary").distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Mark the words of `docs` that lie in benchmark passages of `size` words.

    `docs` needs a text column, `benchmark` item_id and text. Words are runs of letters, digits and
    non-ASCII characters; A-Z count as a-z. A benchmark item with fewer words is looked for as a whole.

    Returns all columns of `docs` and, replacing columns of these names: n_words, n_hit (words inside any
    passage), n_items (benchmark items found) and items_sha256 (of the sorted item ids, joined by commas;
    of the empty text if there are none). Null texts have no words. Benchmark items without an id, text
    or words are ignored, and repeated items count once.
    """
    table = benchmark_windows(benchmark, size).withColumn("at", F.xxhash64("words")).checkpoint()
    passes = max(1, -(-table.count() // WINDOWS_AT_ONCE))
    added = {"n_words": F.lit(0), "n_hit": F.lit(0), "n_items": F.lit(0), "items_sha256": F.lit("")}
    docs = docs.drop(*added)
    result = docs.withColumns({k: v if k == "items_sha256" else v.cast("long") for k, v in added.items()}).schema
    marked = docs.withColumns({"__hits": F.lit(None).cast("binary"), "__items": F.array().cast("array<string>")})
    for k in range(passes):
        some = table.where(F.pmod("at", F.lit(passes)) == k).select("item_id", "words").toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(_by_rarest_shingle(docs, some) if some.num_rows else None)
        last = k == passes - 1
        marked = marked.mapInArrow(_mark(shared, last), result if last else marked.schema)
    return marked


def _by_rarest_shingle(docs: DataFrame, some: pa.Table) -> Windows:
    """Choose for each window the shingle that the fewest words of all documents begin."""
    names, items = np.unique(np.array(some.column("item_id").to_pylist(), dtype=object), return_inverse=True)
    words = [np.frombuffer(w, U64) for w in some.column("words").to_pylist()]
    lengths = np.array([len(w) for w in words])
    padded = np.zeros((len(words), lengths.max()), U64)
    for row, w in zip(padded, words, strict=True):
        row[: len(w)] = w
    shingles = [windows(w, min(SHINGLE, len(w))) for w in words]
    known = np.unique(np.concatenate(shingles))
    sizes = sorted({min(SHINGLE, int(n)) for n in set(lengths.tolist())})
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for part in hashed_words(batch.column("text"), ALPHANUMERIC):
                for size in sizes:
                    at, there = lookup(shared.value, windows(part.words, size))
                    total += np.bincount(at[there], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["shingle", "times"])

    counted = docs.select("text").mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times")).toArrow()
    times = np.zeros(len(known), np.int64)
    times[counted.column("shingle").to_numpy()] = counted.column("times").to_numpy()
    places = np.array([int(np.argmin(times[np.searchsorted(known, s)])) for s in shingles])
    anchors = np.array([s[p] for s, p in zip(shingles, places, strict=True)], dtype=U64)
    order = np.argsort(anchors, kind="stable")
    return Windows(anchors[order], places[order], lengths[order], padded[order], items[order], names)


def occurrences(words: np.ndarray, offsets: np.ndarray, table: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(start, window) of every place where a window occurs within one text."""
    anchors, first, many = np.unique(table.anchors, return_index=True, return_counts=True)
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size in sorted({min(SHINGLE, int(n)) for n in set(table.lengths.tolist())}):
        at, there = lookup(anchors, windows(words, size))
        place = np.flatnonzero(there)
        at = at[place]
        repeats = many[at]
        window = np.repeat(first[at], repeats) + np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
        place = np.repeat(place, repeats)
        start = place - table.places[window]
        text = np.searchsorted(offsets, place, side="right") - 1
        fits = (np.minimum(SHINGLE, table.lengths[window]) == size) & (start >= offsets[text]) & (
            start + table.lengths[window] <= offsets[text + 1])
        start, window = start[fits], window[fits]
        same = np.ones(len(start), dtype=bool)
        for i in range(table.words.shape[1]):
            more = i < table.lengths[window]
            same &= ~more | (words[np.minimum(start + i, len(words) - 1)] == table.words[window, i])
        starts.append(start[same])
        found.append(window[same])
    return np.concatenate(starts), np.concatenate(found)


def _mark(shared, last: bool):
    """Add the hit words (a bitmap) and the items found to those of earlier passes; the last pass sums them up."""

    def run(batches):
        for batch in batches:
            hits, items = batch.column("__hits").to_pylist(), batch.column("__items").to_pylist()
            table, sizes = shared.value, [np.zeros(0, np.int64)]
            for part in hashed_words(batch.column("text"), ALPHANUMERIC):
                sizes.append(np.diff(part.offsets))
                if table is None:
                    continue
                start, window = occurrences(part.words, part.offsets, table)
                edge = np.zeros(len(part.words) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.add.at(edge, start + table.lengths[window], -1)
                hit = np.cumsum(edge[:-1]) > 0
                text = np.searchsorted(part.offsets, start, side="right") - 1
                for i in np.unique(text):
                    own, row = np.packbits(hit[part.offsets[i] : part.offsets[i + 1]]), part.first + i
                    hits[row] = (own | np.frombuffer(hits[row], np.uint8) if hits[row] else own).tobytes()
                    items[row] = sorted({*items[row], *table.names[table.items[window[text == i]]]})
            if last:
                yield _summary(batch, np.concatenate(sizes), hits, items)
                continue
            columns = {"__hits": pa.array(hits, pa.binary()), "__items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([columns.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)

    return run


def _summary(batch: pa.RecordBatch, sizes: np.ndarray, hits: list[bytes | None], items: list[list[str]]) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n not in ("__hits", "__items")]
    n_hit = [int(np.bitwise_count(np.frombuffer(h or b"", np.uint8)).sum()) for h in hits]
    digests = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]
    return pa.RecordBatch.from_arrays(
        [*(batch.column(n) for n in names), pa.array(sizes), pa.array(n_hit, pa.int64()),
         pa.array([len(x) for x in items], pa.int64()), pa.array(digests, pa.string())],
        [*names, "n_words", "n_hit", "n_items", "items_sha256"])


def contaminated_documents(spark, sf_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.drop("text").withColumn("contaminated", F.col("n_hit") > 0)
