"""Per-key counts attached to rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_distinct_count(df: DataFrame, value: str, keys: Sequence[str], name: str) -> DataFrame:
    """Each row with the number of distinct non-NULL ``value`` among rows sharing
    its ``keys`` (NULL keys forming one group), as ``count(distinct) over`` would.

    Counted by a two-phase aggregate (deduplicated per key and value before the
    per-key shuffle) and joined back, so no key's rows are ever collected into
    one buffer; rows whose key is NULL are matched null-safely.
    """
    counts = df.groupBy(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)]).agg(
        F.count_distinct(F.col(value)).cast("long").alias(name))
    cond = None
    for i, k in enumerate(keys):
        e = F.col(k).eqNullSafe(F.col(f"__k{i}"))
        cond = e if cond is None else cond & e
    joined = df.join(counts, cond, "left")
    return joined.drop(*[f"__k{i}" for i in range(len(keys))])
