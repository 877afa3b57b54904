"""Passages that several documents share, found as chunks of lines and cut out of all but one.

A chunk begins at any line and ends where it has LEAST_WORDS words, or the other way round. Its bounds depend on its own lines
alone, so a shared passage has the same chunks in every document, whatever surrounds it, and each of its lines is in one.
A rolling hash over the lines' hashes names each chunk in constant time; a digest of the chunk's bytes confirms that two are equal.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.rows import row_key

#: Words from which on a passage is removed.
LEAST_WORDS = 40

_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79A8C6E421

_CHUNK = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("hash", pa.int64()), ("digest", pa.binary())])


def chunk_bounds(words: list[int]) -> list[tuple[int, int]]:
    """First and last place of every run with LEAST_WORDS words that would have fewer without its first place, or without its last."""
    before = [0, *accumulate(words)]
    ending = {(bisect_right(before, before[k + 1] - LEAST_WORDS) - 1, k) for k in range(len(words)) if before[k + 1] >= LEAST_WORDS}
    beginning = {(k, bisect_left(before, before[k] + LEAST_WORDS) - 1) for k in range(len(words)) if before[-1] - before[k] >= LEAST_WORDS}
    return sorted(ending | beginning)


def line_chunks(text: str) -> Iterator[tuple[int, int, int, bytes]]:
    """(first line, last line, rolling hash, digest) of each chunk; blank lines don't count."""
    lines = [(k, line, len(line.split())) for k, line in enumerate(text.split("\n")) if line.strip()]
    rolled, power = [0], [1]
    for _, line, _ in lines:
        own = int.from_bytes(hashlib.blake2b(line.encode("utf-8", "surrogatepass"), digest_size=8).digest())
        rolled.append((rolled[-1] * _BASE + own) % _PRIME)
        power.append(power[-1] * _BASE % _PRIME)
    for start, end in chunk_bounds([words for _, _, words in lines]):
        body = "\n".join(line for _, line, _ in lines[start : end + 1]).encode("utf-8", "surrogatepass")
        yield (lines[start][0], lines[end][0], (rolled[end + 1] - rolled[start] * power[end + 1 - start]) % _PRIME,
               hashlib.blake2b(body, digest_size=16).digest())


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut passages that an earlier document has too out of the text column of `docs`.

    A passage is one line or several in a row, of LEAST_WORDS words or more together. It goes if a document with a lesser doc_id (null
    comes last, then a hash of the text decides) has the same lines in a row. Blank lines never count, and go with the passage that they
    stand in or after. Rows with equal doc_id and text are one document. Null texts stay null, and a text that is repeated as a whole becomes empty.

    Returns all columns of `docs` and n_lines and n_removed_lines, replacing columns of these names.
    """
    keyed = docs.drop("n_lines", "n_removed_lines").withColumn("__row", row_key())
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col("__row").alias("row"))
    placed = keyed.where(F.length("text") >= 2 * LEAST_WORDS - 1).select(place.alias("place"), "text")
    chunks = placed.mapInArrow(_chunks, placed.select("place").withColumn("chunks", F.lit(None).cast(
        "array<struct<first: int, last: int, hash: long, digest: binary>>")).schema).select("place", F.explode("chunks").alias("chunk")).select("place", "chunk.*")
    shared = (
        chunks.groupBy("hash", "digest").agg(F.min("place").alias("keeper"), F.max("place").alias("final"))
        .where("keeper <> final").select("hash", "digest", "keeper").checkpoint()
    )
    repeated = (
        chunks.join(shared, ["hash", "digest"]).where("place <> keeper")
        .groupBy(F.col("place.row").alias("__row")).agg(F.collect_set(F.struct("first", "last")).alias("__repeated")).checkpoint()
    )
    marked = keyed.join(repeated, "__row", "left").drop("__row")
    schema = marked.drop("__repeated").withColumns({"n_lines": F.lit(0), "n_removed_lines": F.lit(0)}).schema
    return marked.mapInArrow(_cut, schema)


def _chunks(batches):
    for batch in batches:
        for first in range(0, batch.num_rows, 500):
            some = batch.slice(first, 500)
            found = [[dict(zip(("first", "last", "hash", "digest"), c, strict=True)) for c in line_chunks(t)] for t in some.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([some.column("place"), pa.array(found, pa.list_(_CHUNK))], ["place", "chunks"])


def without_lines(text: str, repeated: set[int]) -> str:
    """The text without these lines and the blank lines after them."""
    kept, cutting = [], False
    for number, line in enumerate(text.split("\n")):
        cutting = number in repeated or cutting and not line.strip()
        if not cutting:
            kept.append(line)
    return "\n".join(kept)


def _cut(batches):
    for batch in batches:
        before = batch.column("text").to_pylist()
        passages = batch.column("__repeated").to_pylist()
        after = [without_lines(t, {k for p in r for k in range(p["first"], p["last"] + 1)}) if t and r else t for t, r in zip(before, passages, strict=True)]
        count = lambda t: len(t.split("\n")) if t else 0
        names = [n for n in batch.schema.names if n != "__repeated"]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(after, pa.string()) if n == "text" else batch.column(n) for n in names),
             pa.array([count(t) for t in before], pa.int32()),
             pa.array([count(a) - count(b) for a, b in zip(before, after, strict=True)], pa.int32())],
            [*names, "n_lines", "n_removed_lines"])


def documents_without_repeated_passages(spark, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    return remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
