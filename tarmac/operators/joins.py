"""Joins that keep NULL keys from piling into one task, and rows without a match from being shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                              spread: str) -> DataFrame:
    """``left LEFT JOIN right ON left.left_key = right.right_key``.

    Rows whose left key is NULL can never match, but a plain hash join sends
    them all to one partition. Here they are hashed on ``spread`` (a well
    distributed left column) instead and kept unmatched by an extra condition,
    so the result equals the plain left join. All columns of both sides are
    kept, so the caller renames right columns that clash with left ones.
    """
    lk = F.col(f"__l.{left_key}")
    routed = F.coalesce(lk, F.col(f"__l.{spread}").cast("string"))
    cond = (routed == F.col(f"__r.{right_key}")) & lk.isNotNull()
    joined = left.alias("__l").join(right.alias("__r"), cond, "left")
    return joined.select("__l.*", "__r.*")


# A key filter is a bitmap of 2**26 bits in rows of 64 words: 8 MB at most, however many keys there are.
FILTER_ROWS, FILTER_WORDS = 1 << 14, 64


def possible_matches(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose ``column`` may be among ``keys`` (a table of one column), found without shuffling them.

    The keys' hashes are marked in a bitmap that is sent to all executors. With very many keys the bitmap fills and more
    other rows pass, so a join has to follow. Rows with a NULL key are left out.
    """
    flagged = _with_possible_match(rows.where(F.col(column).isNotNull()), column, keys, "__marked", "inner")
    return flagged.where("__marked").select(*(F.col(f"`{c}`") for c in rows.columns))


def with_possible_match(rows: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add to each row whether its ``column`` may be among ``keys``, see :func:`possible_matches`. False is always right."""
    return _with_possible_match(rows, column, keys, flag, "left")


def _with_possible_match(rows: DataFrame, column: str, keys: DataFrame, flag: str, how: str) -> DataFrame:
    def places(key: Column) -> tuple[Column, Column, Column]:
        hashed = F.xxhash64(key)
        return (F.pmod(hashed, F.lit(FILTER_ROWS)), F.shiftrightunsigned(hashed, 14).bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int"),
                F.shiftrightunsigned(hashed, 20).bitwiseAND(F.lit(63)).cast("int"))

    row, word, bit = places(F.col(keys.columns[0]))
    marks = (
        keys.where(F.col(keys.columns[0]).isNotNull())
        .groupBy(row.alias("__row"), word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
        .groupBy("__row").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("marked"))
        .select("__row", F.transform(F.sequence(F.lit(0), F.lit(FILTER_WORDS - 1)), lambda k: F.coalesce(F.try_element_at("marked", k), F.lit(0))).alias("__words"))
    )
    row, word, bit = places(F.col(column))
    marked = F.call_function("shiftright", F.get("__words", word), bit).bitwiseAND(F.lit(1)) == 1
    found = F.coalesce(F.col(column).isNotNull() & marked, F.lit(False))
    return rows.join(F.broadcast(marks), row == F.col("__row"), how).select(*(F.col(f"`{c}`") for c in rows.columns), found.alias(flag))


def matching(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Left semi join of ``rows`` with ``keys`` (a table of one column) that only shuffles rows which may match.

    The keys are read twice, so they should be stored or cheap to compute.
    """
    return possible_matches(rows, column, keys).join(keys.toDF(column), column, "left_semi").select(*rows.columns)


def not_matching(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Left anti join of ``rows`` with ``keys`` (a table of one column) that only shuffles rows which may match.

    Rows and keys are read twice, so both should be stored or cheap to compute.
    """
    flagged = with_possible_match(rows, column, keys, "__maybe")
    rest = flagged.where("__maybe").join(keys.toDF(column), column, "left_anti").select(*flagged.columns)
    return flagged.where("not __maybe").union(rest).drop("__maybe")
