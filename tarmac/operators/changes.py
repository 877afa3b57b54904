"""Operators for change-captured rows: soft deletes, cutoffs and newest versions.

A change-captured row carries a soft-delete flag and a capture (sync) time;
when the sync time is missing the load time stands in for it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETED = "_fivetran_deleted"
SYNCED = "_fivetran_synced"
LOADED = "_dbt_loaded_at"


def effective_sync(synced: str = SYNCED, loaded: str = LOADED) -> Column:
    """Capture time, or the load time when the capture time is NULL."""
    return F.coalesce(F.col(synced), F.col(loaded))


def drop_soft_deleted(df: DataFrame, flag: str = DELETED) -> DataFrame:
    """Keep rows whose delete flag is false; a NULL flag is dropped as well."""
    return df.where(~F.col(flag))


def changed_since(df: DataFrame, cutoff: dt.datetime | Column, synced: str = SYNCED, loaded: str = LOADED) -> DataFrame:
    """Rows captured strictly after ``cutoff`` (load time standing in for a NULL
    capture time). Written as an OR so the capture-time test reaches the Parquet scan."""
    c = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return df.where((F.col(synced) > c) | (F.col(synced).isNull() & (F.col(loaded) > c)))


def sync_cutoff(df: DataFrame, lookback_minutes: int = 30, synced: str = SYNCED, loaded: str = LOADED,
                name: str = "last_source_sync") -> DataFrame:
    """One row: the newest effective capture time minus the lookback."""
    newest = F.max(effective_sync(synced, loaded))
    return df.agg((newest - F.make_dt_interval(mins=F.lit(lookback_minutes))).alias(name))


def _tie_break(df: DataFrame, order: Column, columns: Sequence[str] | None) -> list[Column]:
    cols = list(columns) if columns is not None else df.columns
    return [order.desc()] + [F.col(c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | None = None,
                   tie_columns: Sequence[str] | None = None) -> DataFrame:
    """Newest row per key by ``order`` (default: effective sync time).

    Ties go to the row that is greatest when its columns are compared in order,
    NULL lowest, so the choice never depends on partitioning. The filter on
    ``row_number() = 1`` lets Spark insert a partial per-key limit before the
    shuffle.
    """
    order = effective_sync() if order is None else order
    w = Window.partitionBy(*keys).orderBy(*_tie_break(df, order, tie_columns))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def current_per_key(df: DataFrame, keys: Sequence[str], flag: str = DELETED, order: Column | None = None) -> DataFrame:
    """Newest row per key among all rows, then dropped if that row is a delete."""
    return drop_soft_deleted(latest_per_key(df, keys, order), flag)


def latest_live_per_key(df: DataFrame, keys: Sequence[str], flag: str = DELETED, order: Column | None = None) -> DataFrame:
    """Soft deletes removed first, then the newest remaining row per key: a key
    whose newest row is a delete falls back to its newest live row."""
    return latest_per_key(drop_soft_deleted(df, flag), keys, order)
