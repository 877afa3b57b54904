"""Token files: the ids of all documents in doc_id order, entropy-coded in blocks that decode on their own.

A token folder holds three Parquet tables, so any store that Spark writes to can keep it and a lost
task leaves nothing behind:

* `blocks`: part, block, doc_ids, lengths (ids of each document), ids_crc32 and payload, an encoded block
  as tarmac.llm.ans lays it out. A block holds whole documents, about BLOCK ids; parts and blocks are in doc_id order.
* `frequencies`: id and frequency, the table that all blocks share.
* `starts`: part, block and start, the number of ids before the block.
"""

from __future__ import annotations

import os
import zlib
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.ans import Coder, scaled_frequencies
from tarmac.llm.tokens import SLICE_BYTES, text_encoder
from tarmac.session import fresh_location, python_batches

BLOCK = 1 << 20

#: Frequencies add up to 2 to this power, or to more for vocabularies of over 65,536 ids.
FREQUENCY_BITS = 20


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode the text of `docs` and write a new token folder.

    `docs` has doc_id and text; other columns are ignored. `tokenizer` is the path of a tokenizers file that all
    executors can read, `end_id` is appended to each document. Null texts count as empty. Rows with a
    null doc_id come first; rows with the same doc_id are all kept, in the order of a hash of their text.
    """

    def encode(batches):
        encoder = text_encoder(tokenizer)
        for batch in batches:
            ids = encoder.encode(batch.column("text"))
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                own = [np.append(i, np.uint32(end_id)) for i in islice(ids, some.num_rows)]
                small = [i.astype("<u2") if i.max() < 1 << 16 else i.astype("<u4") for i in own]
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), some.column("tie"), pa.array([len(i) for i in own], pa.int32()),
                     pa.array([i.tobytes() for i in small], pa.binary())], ["doc_id", "tie", "n_tokens", "ids"])

    spark = docs.sparkSession
    with python_batches(spark, SLICE_BYTES):
        encoded = docs.select("doc_id", F.xxhash64("text").alias("tie"), "text").mapInArrow(
            encode, "doc_id long, tie long, n_tokens int, ids binary").checkpoint()
        frequencies = _count(encoded)
        frequencies.write.parquet(f"{folder}/frequencies")
        shared = spark.sparkContext.broadcast(_table(frequencies))
        (
            encoded.repartitionByRange(F.col("doc_id").asc_nulls_first())
            .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "tie")
            .mapInArrow(_pack(shared), "part int, block int, doc_ids array<long>, lengths array<int>, ids_crc32 long, n_tokens long, payload binary")
            .write.parquet(f"{folder}/blocks")
        )
    _block_starts(spark.read.parquet(f"{folder}/blocks")).write.parquet(f"{folder}/starts")


def _ids(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(packed, "<u2" if len(packed) == 2 * count else "<u4")


def _count(encoded: DataFrame) -> DataFrame:
    """Scaled frequency of every id that occurs. The vocabulary bounds the rows."""

    def count(batches):
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            packed = batch.column("ids").to_pylist()
            sizes = batch.column("n_tokens").to_pylist()
            for first in range(0, len(packed), 500):
                own = np.bincount(np.concatenate([_ids(p, n) for p, n in zip(packed[first : first + 500], sizes[first : first + 500], strict=True)]))
                total = np.pad(total, (0, max(0, len(own) - len(total))))
                total[: len(own)] += own
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "times"])

    counts = encoded.select("ids", "n_tokens").mapInArrow(count, "id long, times long").groupBy("id").agg(
        F.sum("times").alias("times")).toArrow()
    ids, times = counts.column("id").to_numpy(), counts.column("times").to_numpy()
    every = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
    every[ids] = times
    scaled = scaled_frequencies(every, max(FREQUENCY_BITS, (16 * len(every) - 1).bit_length()))
    ids = np.flatnonzero(scaled)
    return encoded.sparkSession.createDataFrame(
        pa.table({"id": pa.array(ids), "frequency": pa.array(scaled[ids].astype(np.int64))})).coalesce(1)


def _table(frequencies: DataFrame) -> np.ndarray:
    found = frequencies.toArrow()
    table = np.zeros(int(found.column("id").to_numpy().max(initial=0)) + 1, np.uint32)
    table[found.column("id").to_numpy()] = found.column("frequency").to_numpy()
    return table


def _pack(shared):
    def pack(batches):
        coder, part, block = Coder(shared.value), TaskContext.get().partitionId(), 0
        held: list[tuple[int | None, np.ndarray]] = []
        size = 0

        def full():
            ids = np.concatenate([i for _, i in held]).astype("<u4")
            values = [part, block, [d for d, _ in held], [len(i) for _, i in held], zlib.crc32(ids), len(ids), coder.encode(ids)]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.binary()]
            names = ["part", "block", "doc_ids", "lengths", "ids_crc32", "n_tokens", "payload"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

        for batch in batches:
            for doc, count, packed in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "ids")), strict=True):
                if held and size + count > BLOCK:
                    yield full()
                    held, size, block = [], 0, block + 1
                held.append((doc, _ids(packed, count)))
                size += count
        if held:
            yield full()
    return pack


def _block_starts(blocks: DataFrame) -> DataFrame:
    """Ids before each block. Only the parts' sums meet in one task."""
    blocks = blocks.select("part", "block", "n_tokens")
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return blocks.withColumn("inside", inside).join(parts, "part").select(
        "part", "block", (F.col("before") + F.col("inside")).alias("start")).coalesce(1)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: doc_id, start (ids before it), n_tokens and ids, little-endian 32-bit integers.

    Each block is checked against its checksums; a damaged one fails the read.
    """
    shared = spark.sparkContext.broadcast(_table(spark.read.parquet(f"{folder}/frequencies")))

    def unpack(batches):
        coder = Coder(shared.value)
        for batch in batches:
            for block in batch.to_pylist():
                ids = coder.decode(block["payload"]).astype("<u4")
                if zlib.crc32(ids) != block["ids_crc32"]:
                    raise ValueError(f"token block {block['part']}/{block['block']} doesn't decode to the ids it was made from")
                lengths = np.array(block["lengths"], np.int64)
                ends = np.cumsum(lengths)
                for k in range(0, len(lengths), 1000):
                    of = slice(k, k + 1000)
                    own = [ids[end - n : end].tobytes() for end, n in zip(ends[of], lengths[of], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block["doc_ids"][of], pa.int64()), pa.array(block["start"] + ends[of] - lengths[of]),
                         pa.array(lengths[of]), pa.array(own, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{folder}/blocks").drop("n_tokens")
    return blocks.join(spark.read.parquet(f"{folder}/starts"), ["part", "block"]).mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write `docs` to a new token folder and read it back: doc_id, start, n_tokens and the CRC-32 of the ids."""
    folder = fresh_location(docs.sparkSession, "tokens")
    write_tokens(docs, folder, tokenizer, end_id)
    return read_tokens(docs.sparkSession, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark, sf_dir: str) -> DataFrame:
    """Token digests of every document, with id 2 at the end of each."""
    return token_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer(), 2)
