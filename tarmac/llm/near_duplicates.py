"""Join of documents by the Jaccard similarity of their word n-grams, exact and without all pairs.

1. Each text becomes the set of its distinct n-gram hashes. Equal sets are one *node* from then on.
2. Similar sets differ in few hashes. Cut into more parts than that, by hash value, they agree in a
   whole part, and mostly in several. Sets that share as many parts as similar ones must form candidate
   groups, joined through connected components.
3. Signature trees find the similar pairs of each group, and an exact comparison confirms them. Groups
   are dealt out in blocks; what may link across blocks is compared in a second round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.hashing import U64, distinct_sets, hashed_words, lookup, mix, shingles
from tarmac.llm.rows import ROW_KEY, row_key
from tarmac.llm.scratch import ScratchTables
from tarmac.llm.signature_tree import SignatureTree, bitmap_bits, possible_pairs, similar
from tarmac.operators.joins import with_possible_match

#: Sets that one block of a candidate group compares among each other.
BLOCK = 1024

#: Ratio of the bounds of a class of set sizes, at least. It grows where sets of less similar sizes can be linked.
CLASS_RATIO = 1.6

#: Documents from which on an n-gram is common, and how many common ones a task keeps in mind, the most frequent first.
COMMON = 25
MOST_COMMON = 2_000_000

#: Most sets with the same part that are paired with each other.
PAIRED = 16

#: Texts whose signatures are packed together.
SIGNED_AT_ONCE = 2500

#: Most bits (a power of two) of the filter that spares texts without a candidate the way to a join.
FILTER_BITS = 28


def ngram_jaccard_join(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of `words`-grams have a Jaccard similarity of `percent` or more.

    `docs` has doc_id and text; other columns are ignored. Words are separated by ASCII blanks, and A-Z
    count as a-z. A text with fewer words is a single n-gram.

    Returns a row per row of `docs`: doc_id, n_shingles (size of the set) and component_id (the least
    doc_id that links reach, the row's own included). Null, empty and blank texts have an empty set and
    link with nothing, so their component is their doc_id. Rows with the same doc_id count one by one;
    a null doc_id is only a component_id if no row of the component has another.
    """
    named = _with_components(docs, words, percent)
    least = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least")).checkpoint()
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Rows of `docs` without near duplicates: of each component, see ngram_jaccard_join(), the one with the least doc_id.

    Texts without words are all kept, but of rows with equal doc_id and text only one.
    """
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    named = _with_components(docs, words, percent)
    first = named.where("component is not null").groupBy("component").agg(F.min(order).alias("first")).select("first.row_key")
    keep = first.union(named.where("component is null").select("row_key")).distinct().toDF("__name").checkpoint()
    # Most rows stay and come once. Only the others, and the few that a filter can't tell from them, are sent to a join.
    doubtful = (
        named.groupBy(F.col("row_key").alias("__name")).count()
        .join(keep.withColumn("kept", F.lit(True)), "__name", "left").where("kept is null or count > 1").select("__name").checkpoint()
    )
    rows = with_possible_match(docs.withColumn("__name", row_key()), "__name", doubtful, "__maybe")
    checked = rows.where("__maybe").join(keep, "__name", "left_semi").dropDuplicates(["__name"])
    return rows.where("not __maybe").union(checked.select(*(F.col(f"`{c}`") for c in rows.columns))).drop("__name", "__maybe")


def _with_components(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, node, component) of each row; the last two are null for empty sets."""
    rows = docs.select("doc_id", "text", row_key().alias("row_key"))
    sets = rows.mapInArrow(_describe(words), f"doc_id long, row_key {ROW_KEY}, n_shingles long, node long").checkpoint()
    candidates = connected_components(_sharing_a_part(rows, words, percent))
    components = connected_components(_links_within(rows, sets, candidates, words, percent))
    return sets.join(components, "node", "left").withColumn("component", F.coalesce("component", "node")).checkpoint()


def _text_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for part in hashed_words(texts):
        hashes, owners = shingles(part.words, part.offsets, words)
        yield part.first, part.last, *distinct_sets(hashes, owners, part.last - part.first)


def _nodes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Identity of each set: equal for equal sets, zero for empty ones."""
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(mix(hashes ^ U64(0x5851F42D4C957F2D)), dtype=U64)])
    sizes = np.diff(offsets)
    return np.where(sizes > 0, mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(U64)), U64(0))


def _describe(words: int):
    def run(batches):
        for batch in batches:
            sizes, nodes = [np.zeros(0, np.int64)], [np.zeros(0, U64)]
            for _, _, hashes, offsets in _text_sets(batch.column("text"), words):
                sizes.append(np.diff(offsets))
                nodes.append(_nodes(hashes, offsets))
            size, node = np.concatenate(sizes), np.concatenate(nodes).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(size), pa.array(node, mask=size == 0)],
                ["doc_id", "row_key", "n_shingles", "node"])
    return run


def _size_classes(percent: int) -> list[tuple[int, int, int]]:
    """(least size, most differing hashes, parts) of ranges of set sizes.

    Parts outnumber the differences that two similar sets of the range can have, with some to spare
    for parts that stay empty. Similar sets are of the same range or of neighbouring ones.
    """
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(max(bounds[-1] + 1, math.ceil(bounds[-1] * CLASS_RATIO), -(-100 * bounds[-1] // percent)))
    classes = []
    for low, above in pairwise(bounds):
        differ = 2 * (above - 1) * (100 - percent) // (100 + percent)
        empty = (differ + 1) * math.exp(-low * percent / 100 / (differ + 1))
        classes.append((low, differ, differ + 2 + math.ceil(empty + 6 * math.sqrt(empty))))
    return classes


def _common_ngrams(rows: DataFrame, words: int) -> np.ndarray:
    """Sorted n-grams that about COMMON documents or more share, found by counting within batches first.

    Only the work depends on how well they are found: their parts say little about similarity.
    """

    def count(batches):
        for batch in batches:
            hashes = np.concatenate([np.zeros(0, U64), *(h for _, _, h, _ in _text_sets(batch.column("text"), words))])
            hashes.sort()
            later = hashes[1:]
            often = np.unique(later[later == hashes[: len(later)]])
            times = np.searchsorted(hashes, often, side="right") - np.searchsorted(hashes, often)
            yield pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(times)], ["ngram", "times"])

    found = rows.select("text").mapInArrow(count, "ngram long, times long").groupBy("ngram").agg(
        F.sum("times").alias("times")).where(F.col("times") >= COMMON).orderBy(F.desc("times")).limit(MOST_COMMON).select("ngram").toArrow()
    return np.sort(found.column("ngram").to_numpy().view(U64))


def part_signatures(hashes: np.ndarray, offsets: np.ndarray, percent: int, common: np.ndarray = np.zeros(0, U64)
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of the parts of each set, with the set's number and its spare parts.

    Similar sets that aren't equal share one signature at least, and as many as either set has spare parts.

    A set signs the parts of its own size class, and of the next if a similar set can be in it. It leaves out parts
    of `common` hashes alone, and empty ones, unless they are so many that a similar set might agree in no others.
    """
    classes = _size_classes(percent)
    low, differ, parts = (np.array(x) for x in zip(*classes, strict=True))
    sizes = np.diff(offsets)
    own = np.searchsorted(low, sizes, side="right") - 1
    content = mix(hashes + U64(1))
    telling = ~lookup(common, hashes)[1]
    place = lambda classes, parts: mix((classes.astype(U64) << U64(44)) + parts.astype(U64))
    signatures, owners, spares = [], [], []
    for step in (0, 1):
        at = np.minimum(own + step, len(classes) - 1)
        signs = (sizes > 0) & (differ[at] > 0) & ((step == 0) | (100 * sizes >= percent * low[at]))
        members = np.repeat(signs, sizes)
        if not members.any():
            continue
        owner = np.repeat(np.arange(len(sizes)), sizes)[members]
        part = ((hashes[members] >> U64(32)) * parts[at][owner].astype(U64)) >> U64(32)
        starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])]))
        part, owner, tells = part[starts], owner[starts], np.logical_or.reduceat(telling[members], starts)
        spare = np.clip(np.bincount(owner[tells], minlength=len(sizes)) - differ[at], 0, 255)
        few = spare == 0
        signed = tells | few[owner]
        signatures.append(mix(np.add.reduceat(content[members], starts) + place(at[owner], part))[signed])
        owners.append(owner[signed])
        spares.append(spare[owner[signed]])
        bare = np.bincount(owner, minlength=len(sizes)) <= differ[at]
        for i in np.flatnonzero(signs & bare):
            empty = np.setdiff1d(np.arange(parts[at[i]], dtype=U64), part[owner == i])
            signatures.append(mix(place(np.full(len(empty), at[i]), empty)))
            owners.append(np.full(len(empty), i))
            spares.append(np.zeros(len(empty), np.int64))
    if not signatures:
        return np.zeros(0, U64), np.zeros(0, np.int64), np.zeros(0, np.uint8)
    return np.concatenate(signatures), np.concatenate(owners), np.concatenate(spares).astype(np.uint8)


def _sharing_a_part(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges between sets that share as many parts as similar sets do.

    Sets with a part that few have are paired, and their common parts counted. A frequent part is not: each of its sets has
    one spare part less. Only sets that have none left are linked by frequent parts, each with the least such node.
    So texts that have a passage in common, but little else, don't chain up to ever larger groups.

    Signatures travel in packed bundles, one for each bucket and batch. A frequent part fills no bucket:
    every set has many parts, and they fall into as many buckets.
    """
    common = rows.sparkSession.sparkContext.broadcast(_common_ngrams(rows, words))
    buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sign(batches):
        # A text has hundreds of signatures, so few texts are held at a time.
        for batch in (b.slice(first, SIGNED_AT_ONCE) for b in batches for first in range(0, b.num_rows, SIGNED_AT_ONCE)):
            signatures, nodes, spares = [np.zeros(0, U64)], [np.zeros(0, U64)], [np.zeros(0, np.uint8)]
            for _, _, hashes, offsets in _text_sets(batch.column("text"), words):
                found, owners, spare = part_signatures(hashes, offsets, percent, common.value)
                signatures.append(found)
                nodes.append(_nodes(hashes, offsets)[owners])
                spares.append(spare)
            signature, node, spare = np.concatenate(signatures), np.concatenate(nodes), np.concatenate(spares)
            bucket = (signature >> U64(32)) % U64(buckets)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=U64))
            full = np.flatnonzero(np.diff(ends))
            pack = lambda values: pa.array([values[order[ends[k] : ends[k + 1]]].tobytes() for k in full], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32()), pack(signature), pack(node), pack(spare)], ["bucket", "signatures", "nodes", "spares"])

    def meet(batches):
        for _, bundle in grouped(batches, 1):
            signature, node, spare = (np.frombuffer(b"".join(bundle.column(k).to_pylist()), t) for k, t in ((1, U64), (2, U64), (3, np.uint8)))
            order = np.lexsort((node, signature))
            signature, node, spare = signature[order], node[order], spare[order]
            new = np.concatenate([[True], (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])])
            signature, node, spare = signature[new], node[new].view(np.int64), spare[new]
            starts = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
            sizes = np.diff(np.append(starts, len(node)))
            frequent = np.repeat(sizes > PAIRED, sizes)
            many = np.flatnonzero(frequent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[many]), pa.nulls(len(many), pa.int64()), pa.array(signature[many].view(np.int64)),
                 pa.array(spare[many], pa.int32()), pa.nulls(len(many), pa.int32())], names)
            for apart in range(1, min(PAIRED, len(node))):
                at = np.flatnonzero((signature[apart:] == signature[:-apart]) & ~frequent[apart:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[at]), pa.array(node[at + apart]), pa.nulls(len(at), pa.int64()),
                     pa.array(spare[at], pa.int32()), pa.array(spare[at + apart], pa.int32())], names)

    names = ["a", "b", "frequent", "a_spare", "b_spare"]
    scratch = ScratchTables(rows.sparkSession, "parts")
    met = scratch.keep(
        rows.select("text")
        .mapInArrow(sign, "bucket int, signatures binary, nodes binary, spares binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(meet, "a long, b long, frequent long, a_spare int, b_spare int")
        .groupBy("a", "b", "frequent")
        .agg(F.count("*").alias("shared"), F.max("a_spare").alias("a_spare"), F.max("b_spare").alias("b_spare"))
    )
    frequent = met.where("frequent is not null").select("frequent", "a", "a_spare")
    lost = scratch.keep(frequent.groupBy("a").agg(F.count("*").alias("lost")))
    pairs = (
        met.where("b is not null")
        .join(lost.withColumnRenamed("lost", "a_lost"), "a", "left").join(lost.toDF("b", "b_lost"), "b", "left")
        .where("shared >= a_spare - coalesce(a_lost, 0) and shared >= b_spare - coalesce(b_lost, 0)")
    )
    poor = frequent.join(lost, "a").where("a_spare <= lost").select("frequent", "a")
    first = poor.groupBy("frequent").agg(F.min("a").alias("b"))
    edges = pairs.select("a", "b").union(poor.join(first, "frequent").where("a <> b").select("a", "b").distinct()).checkpoint()
    scratch.remove()
    return edges


def grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, pa.Table]]:
    """Runs of rows with equal values in the first `keys` columns, also across batches."""
    held: list[pa.RecordBatch] = []
    now: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in range(keys)]
        values = list(zip(*columns, strict=True))
        cuts = [0, *(i for i in range(1, len(values)) if values[i] != values[i - 1]), len(values)]
        for start, end in pairwise(cuts):
            if held and values[start] != now:
                yield now, pa.Table.from_batches(held).combine_chunks()
                held = []
            now = values[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield now, pa.Table.from_batches(held).combine_chunks()


def _links_within(rows: DataFrame, sets: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between nodes of the same candidate group, enough of them to connect all that are linked."""
    members = (
        sets.join(candidates, "node").groupBy("node", "component")
        .agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("size"))
    )
    # Similar sets are of similar size: of the same step on a logarithmic scale, or of the next. So each group falls into
    # smaller ones by step, and each set is in its own and the next.
    step = F.floor(F.log(F.col("size")) / math.log(100.001 / percent))
    members = members.withColumn("step", F.explode(F.array(step, step + 1))).select(
        "node", "row_key", F.xxhash64("component", "step").alias("candidate")).checkpoint()
    groups = members.groupBy("candidate").count().where("count > 1")
    blocks = groups.select("candidate", F.ceil(F.col("count") / BLOCK).alias("blocks")).checkpoint()
    placed = members.join(blocks, "candidate").withColumn("block", F.pmod(F.xxhash64("node"), "blocks")).checkpoint()
    rows = _likely(rows.select("row_key", "text"), placed)
    texts = (
        rows.join(placed, "row_key")
        .select("candidate", "block", F.lit(0).alias("against"), F.lit(0).alias("side"), "node", "text", "blocks")
    )
    within = _compare(texts.drop("blocks"), words, percent).checkpoint()

    wide = placed.where("blocks > 1").checkpoint()
    if wide.isEmpty():
        return within

    def with_component(links: DataFrame) -> DataFrame:
        return wide.join(connected_components(links), "node", "left").withColumn(
            "component", F.coalesce("component", "node")).checkpoint()

    # In groups of several blocks, one set of each component found in a block meets those of the other blocks first.
    heads = with_component(within).groupBy("candidate", "block", "component").agg(
        F.min(F.struct("node", "row_key")).alias("head")).select("candidate", "head.*")
    count = heads.groupBy("candidate").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    heads = heads.join(count, "candidate").select(
        "candidate", F.pmod(F.xxhash64("node"), "blocks").alias("block"), F.lit(0).alias("against"), F.lit(0).alias("side"), "node", "row_key")
    text_of = lambda chosen: rows.join(chosen, "row_key").select("candidate", "block", "against", "side", "node", "text")
    within = within.union(_compare(text_of(heads), words, percent)).checkpoint()

    # Then whatever isn't in the group's largest component meets all the others.
    found = with_component(within)
    largest = (
        found.groupBy("candidate", "component").count()
        .groupBy("candidate").agg(F.max(F.struct("count", "component")).alias("most"))
        .select("candidate", F.col("most.component").alias("largest"))
    )
    found = found.join(largest, "candidate").checkpoint()
    outside = found.where("component <> largest")
    fronts = outside.select("candidate", F.col("block").alias("against")).distinct()
    meeting = (
        outside.select("candidate", "row_key", "node", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                       F.col("block").alias("against"), F.lit(0).alias("side"))
        .unionByName(found.join(fronts, "candidate").select("candidate", "row_key", "node", "block", "against", F.lit(1).alias("side")))
        .where("block <> against")
    )
    return within.union(_compare(text_of(meeting), words, percent))


def _likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose row_key may be in `wanted`, told by a bitmap of the keys' last bits.

    The bitmap has some 16 bits for each wanted key, up to a fixed size; beyond it more rows pass that a join then drops.
    """
    bits = min(FILTER_BITS, max(15, (16 * wanted.count()).bit_length()))
    place = F.col("row_key.a").bitwiseAND(F.lit((1 << bits) - 1))
    marks = wanted.groupBy(F.shiftright(place, 15).alias("at")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("marks")).toArrow()
    table = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for at, marked in zip(marks.column("at").to_pylist(), marks.column("marks").to_pylist(), strict=True):
        table[at] = np.frombuffer(marked, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(table.ravel())

    def choose(batches):
        for batch in batches:
            at = batch.column("row_key").field("a").to_numpy() & ((1 << bits) - 1)
            yield batch.filter(pa.array((shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))

    return rows.mapInArrow(choose, rows.schema)


def _compare(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each block: among all its sets, or between its two sides if it has two."""

    def compare(batches):
        for _, block in grouped(batches, 3):
            sets: dict[int, dict[int, np.ndarray]] = {0: {}, 1: {}}
            node, side = block.column("node").to_pylist(), block.column("side").to_pylist()
            for first, last, hashes, offsets in _text_sets(block.column("text").combine_chunks(), words):
                for i in range(first, last):
                    sets[side[i]][node[i]] = hashes[offsets[i - first] : offsets[i - first + 1]]
            links = list(_block_links(sets[0], sets[1], percent))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    keys = ["candidate", "block", "against"]
    return texts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")


def _block_links(one: dict[int, np.ndarray], other: dict[int, np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links from the least node of each component to its others, by confirmed pairs.

    A pair that earlier ones connect already isn't compared.
    """
    if len(one) + len(other) < 2:
        return
    bits = bitmap_bits(max(len(s) for side in (one, other) for s in side.values()))
    nodes, sets = list(one), list(one.values())
    left = SignatureTree(sets, bits)
    right, right_nodes, right_sets = left, nodes, sets
    if other:
        right_nodes, right_sets = list(other), list(other.values())
        right = SignatureTree(right_sets, bits)
    root = {n: n for n in (*nodes, *right_nodes)}

    def find(n: int) -> int:
        while root[n] != n:
            root[n] = n = root[root[n]]
        return n

    for a, b in possible_pairs(left, right, percent):
        for i, j in zip(a.tolist(), b.tolist(), strict=True):
            x, y = find(nodes[i]), find(right_nodes[j])
            if x != y and similar(sets[i], right_sets[j], percent):
                root[max(x, y)] = min(x, y)
    yield from ((find(n), n) for n in root if find(n) != n)


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by nine tenths, over the whole table."""
    return ngram_jaccard_join(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90)
