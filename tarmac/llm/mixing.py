"""Mixing sources to target sizes by entropy balancing.

Of all ways to reach the targets, the mix takes the one that departs least, in relative entropy, from
one copy of each document. In it a document's rate is exponential in its size, tilted by one multiplier
for its source and never above the most copies allowed. The multipliers solve the convex dual problem.

Rates become whole copies from the largest documents to the smallest, so that short ones make up for what long ones leave.
All of this happens on the few distinct sizes of a source; a hash then tells which documents of a size get a copy more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.scratch import ScratchTables

#: Ways to round a source's rates that compete to come nearest to its target: ROUNDINGS, and more for sources with few distinct
#: sizes, which are harder to meet, up to so many rows in all.
ROUNDINGS = 16
ROUNDED_ROWS = 20_000
MOST_ROUNDINGS = 2_000

#: Times that what is left of a target is given to the largest documents that fit in it. Each leaves less than a document's size.
FILLS = 16

#: Share of its target by which a source's expected size may miss it, and rounds of the search at most.
TOLERANCE = 1e-6
ROUNDS = 60


#: Rows up to which a table about sources and sizes is sent to all executors; with more, Spark joins by shuffling.
FEW_ROWS = 100_000


def if_few(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def word_count(text: Column) -> Column:
    """Words separated by ASCII blanks; 0 for a null text."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def weighted_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add each source's target to (source, source_size).

    The sources, by code point and null last, take the weights in turn and divide `share` times all sizes.
    None gets more than `most` times its size; what is above goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    by_need = Window.orderBy(limit / F.col("weight"), "turn")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # What a unit of weight gets if all sources that fill up sooner are full.
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    return (
        sizes.withColumns({"weight": weight, "turn": turn}).withColumn("level", level)
        .withColumn("level", F.max(F.when(limit > F.col("level") * F.col("weight"), F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit))
        .select("source", "source_size", "target")
    )


def document_rate(size: Column, tilt: Column, unit: Column, most: float) -> Column:
    """Expected copies of a document; a null tilt stands for as many as allowed."""
    return F.coalesce(F.least(F.lit(most), F.exp(F.least(F.lit(50.0), tilt * size / unit))), F.lit(most))


def balance(sizes: DataFrame, targets: DataFrame, most: float = 2.0) -> DataFrame:
    """Solve for each source's tilt: (source, target, source_size, unit, tilt).

    `sizes` has a row for each source and document size with their number (source, size, documents). Each
    round is one distributed aggregate over it, which gives every source its gap and slope for a Newton step; steps that leave the
    interval known to hold the solution halve it instead.
    """
    mean = F.sum(F.col("size") * F.col("documents")) / F.sum("documents")
    least = F.min(F.when(F.col("size") > 0, F.col("size")))
    units = sizes.groupBy("source").agg(F.greatest(mean, F.lit(1.0)).alias("unit"), least.alias("least"))
    state = (
        targets.join(units, targets["source"].eqNullSafe(units["source"])).drop(units["source"])
        .withColumns({
            "full": F.col("target") >= F.col("source_size") * most * (1 - TOLERANCE),
            "low": F.lit(-1e6), "high": F.coalesce(F.lit(most), F.lit(0)) * F.col("unit") / F.coalesce("least", F.lit(1)),
            "tilt": F.lit(0.0), "gap": F.lit(None).cast("double")})
    )
    scratch = ScratchTables(sizes.sparkSession, "balance")
    state = scratch.keep(state)
    rate = document_rate(F.col("size"), F.col("tilt"), F.col("unit"), most)
    words = F.col("size") * F.col("documents")
    for _ in range(ROUNDS):
        sums = (
            sizes.join(state.select(F.col("source").alias("of"), "tilt", "unit"), F.col("of").eqNullSafe(F.col("source")))
            .groupBy("of").agg(
                F.sum(words * rate).alias("reached"),
                F.sum(F.when(rate < most, words * rate * F.col("size") / F.col("unit")).otherwise(0.0)).alias("slope"))
        )
        moved = state.join(sums, F.col("of").eqNullSafe(F.col("source"))).withColumn("gap", F.col("reached") - F.col("target"))
        low = F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.when(F.col("slope") > 0, F.col("tilt") - F.col("gap") / F.col("slope"))
        done = F.col("full") | (F.abs("gap") <= F.col("target") * TOLERANCE)
        step = F.when(done, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = scratch.keep(moved.withColumns({"low": low, "high": high, "tilt": step, "done": done}).select(
            *state.columns[: state.columns.index("gap") + 1], "done"))
        if not state.where("not done").take(1):
            break
    solved = state.select("source", "target", "source_size", "unit", F.when(~F.col("full"), F.col("tilt")).alias("tilt")).checkpoint()
    scratch.remove()
    return solved


def whole_copies(sizes: DataFrame, solved: DataFrame, most: float = 2.0) -> DataFrame:
    """Copies that all documents of one source and size get together: (source, size, documents, copies)."""
    rate = document_rate(F.col("size"), F.col("tilt"), F.col("unit"), most)
    ways = F.greatest(F.lit(ROUNDINGS), F.least(F.lit(MOST_ROUNDINGS), F.floor(ROUNDED_ROWS / F.col("distinct_sizes")))).cast("int")
    counts = sizes.groupBy(F.col("source").alias("in")).agg(F.count("*").alias("distinct_sizes"))
    own = solved.join(counts, F.col("in").eqNullSafe(F.col("source"))).select(F.col("source").alias("of"), "tilt", "unit", "target", ways.alias("ways"))
    # All roundings but the first begin with a copy less of some sizes, and leave some sizes a copy short of the most.
    fewer, short = (F.when(F.col("rounding") > 0, F.pmod(F.xxhash64("source", "size", "rounding", F.lit(k)), F.lit(2))).otherwise(0) for k in range(2))
    rows = (
        sizes.join(own, F.col("of").eqNullSafe(F.col("source"))).withColumn("rounding", F.explode(F.sequence(F.lit(0), F.col("ways") - 1)))
        .select("source", "size", "documents", "target", "rounding", F.greatest(F.floor(F.col("documents") * rate) - fewer, F.lit(0)).alias("copies"),
                (F.floor(F.col("documents") * most) - short).alias("most"))
    )
    together = Window.partitionBy("source", "rounding")
    larger = together.orderBy(F.desc("size")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("target") - F.sum(F.col("size") * F.col("copies")).over(together)
    for _ in range(FILLS):
        fits = (F.col("size") > 0) & (F.col("size") <= F.col("left"))
        before = F.coalesce(F.sum(F.col("size") * F.col("room")).over(larger), F.lit(0))
        more = F.greatest(F.lit(0), F.least(F.col("room"), F.floor((F.col("left") - F.col("before")) / F.col("size"))))
        rows = (
            rows.withColumn("left", left).withColumn("room", F.when(fits, F.greatest(F.lit(0), F.col("most") - F.col("copies"))).otherwise(0))
            .withColumn("before", before).withColumn("copies", F.col("copies") + F.when(F.col("room") > 0, more).otherwise(0))
        )
    rows = rows.withColumn("left", F.abs(left)).select("source", "size", "documents", "copies", "rounding", "left").checkpoint()
    best = rows.groupBy("source").agg(F.min(F.struct("left", "rounding")).alias("best")).select(F.col("source").alias("of"), "best.rounding")
    chosen = F.col("of").eqNullSafe(F.col("source")) & (best["rounding"] == rows["rounding"])
    return rows.join(best, chosen).select("source", "size", "documents", "copies")


def _last_with_more(narrow: DataFrame, plan: DataFrame) -> DataFrame:
    """Add to `plan` the row hash (`last`) up to which documents of a source and size get a copy more than the others; null if none does.

    Documents are ranked by hash, in ranges of hashes, so that no task ranks all documents of a frequent size.
    """
    some = plan.where("copies % documents > 0").select(F.col("source").alias("of"), F.col("size").alias("size_of"), (F.col("copies") % F.col("documents")).alias("more"))
    same = F.col("of").eqNullSafe(F.col("source")) & (F.col("size_of") == F.col("size"))
    rows = narrow.join(if_few(some), same).select("source", "size", "more", "row", F.shiftright("row", 56).alias("range"))
    earlier = Window.partitionBy("source", "size").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("source", "size", "more", "range").agg(F.count("*").alias("rows")).withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    # Only the range in which the last such document lies has to be ranked.
    ranges = ranges.where("before < more and more <= before + rows").select(
        F.col("source").alias("of"), F.col("size").alias("size_of"), F.col("range").alias("range_of"), (F.col("more") - F.col("before")).alias("place"))
    ranked = rows.join(ranges, same & (F.col("range") == F.col("range_of"))).withColumn(
        "rank", F.row_number().over(Window.partitionBy("source", "size").orderBy("row"))).where("rank = place")
    last = ranked.select(F.col("source").alias("of"), F.col("size").alias("size_of"), F.col("row").alias("last"))
    return plan.join(last, same, "left").drop("of", "size_of")


def with_copies(docs: DataFrame, targets: DataFrame, most: float = 2.0) -> DataFrame:
    """Add to `docs` how many copies of each row the mix takes, and its size, source_size and target.

    `docs` has doc_id, text and source, `targets` (source, source_size, target) in words. Columns of the added
    names are replaced, all others stay. Sizes are words. Which documents of a size get more copies is told by a hash of
    doc_id and text, so reruns agree and equal rows fare alike. Null and empty texts have size 0 and are taken once at most.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", word_count(F.col("text")))
    row = F.xxhash64("doc_id", "text")
    narrow = docs.select("source", "size", row.alias("row")).checkpoint()
    sizes = narrow.groupBy("source", "size").agg(F.count("*").alias("documents")).checkpoint()
    solved = balance(sizes, targets, most)
    plan = _last_with_more(narrow, whole_copies(sizes, solved, most).checkpoint())
    plan = plan.join(solved.select(F.col("source").alias("of"), "source_size", "target"), F.col("of").eqNullSafe(F.col("source"))).select(
        F.struct("source", "size").alias("__of"), F.floor(F.col("copies") / F.col("documents")).cast("int").alias("__each"),
        F.col("last").alias("__last"), "source_size", "target").checkpoint()
    more = F.coalesce((row <= F.col("__last")).cast("int"), F.lit(0))
    same = F.col("__of.source").eqNullSafe(F.col("source")) & (F.col("__of.size") == F.col("size"))
    return docs.join(if_few(plan), same).withColumn("copies", F.col("__each") + more).drop("__of", "__each", "__last")


def source_sizes(docs: DataFrame) -> DataFrame:
    return docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size")).checkpoint()


def mix_documents(docs: DataFrame, most: float = 2.0) -> DataFrame:
    """Mix `docs` to the default weights of its sources, see weighted_targets() and with_copies()."""
    return with_copies(docs, weighted_targets(source_sizes(docs), most=most), most)


def document_mix(spark, sf_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with its source's size and target."""
    mixed = mix_documents(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
