"""Type-2 (slowly changing dimension) history of change-captured rows.

A version holds a source row's columns and the metadata columns
``_dbt_scd_id``, ``_dbt_updated_at``, ``_dbt_valid_from`` and
``_dbt_valid_to``; the open version of a key ends at ``OPEN_END``.

Three ways to advance history are offered:

* :func:`snapshot_run` -- one scheduled run against stored history, comparing
  each key's newest source row with its open version (timestamp strategy, a
  vanished or deleted key closed at the run time);
* :func:`replay_runs` -- the result of a whole series of such runs over a change
  log, computed in one pass with window functions instead of one job per run;
* :func:`history_from_changes` -- history where only delete flags close a key
  and every capture time splits history, as a change stream implies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import OPEN_END
from tarmac.functions.keys import version_id
from tarmac.operators.changes import DELETED, LOADED, SYNCED, latest_per_key

SCD_ID, UPDATED_AT, VALID_FROM, VALID_TO = "_dbt_scd_id", "_dbt_updated_at", "_dbt_valid_from", "_dbt_valid_to"
META_COLUMNS = [SCD_ID, UPDATED_AT, VALID_FROM, VALID_TO]


def open_end() -> Column:
    return F.lit(OPEN_END).cast("timestamp_ntz")


def _with_meta(rows: DataFrame, key: str, updated: Column, valid_to: Column, columns: Sequence[str]) -> DataFrame:
    return rows.select(
        *columns,
        version_id(F.col(key), updated).alias(SCD_ID),
        updated.alias(UPDATED_AT),
        updated.alias(VALID_FROM),
        valid_to.alias(VALID_TO),
    )


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def snapshot_run(history: DataFrame | None, source: DataFrame, key: str, run_ts: dt.datetime,
                 updated_at: str = SYNCED, deleted: str = DELETED, null_updated_as_run: bool = True) -> DataFrame:
    """History after one snapshot run.

    Per key the newest source row is chosen (a NULL capture time counting as
    the run time when ``null_updated_as_run``; ties to the greatest row in
    column order) and the key is present when that row is not deleted. For a key
    with an open version a NULL capture time says nothing new: there the newest row
    with a capture time decides, unless it is older than the version.

    * present, no open version: open one from its capture time, but never
      before the key's last close, so a returning key cannot overlap itself;
    * present, open version older: close it at the new capture time, open anew;
    * present, open version as new or newer: nothing changes;
    * absent with an open version: close it at the run time.
    """
    columns = source.columns
    run = _ts(run_ts)
    order = F.coalesce(F.col(updated_at), run) if null_updated_as_run else F.col(updated_at)
    rows = source if null_updated_as_run else source.where(F.col(updated_at).isNotNull())

    if history is None:
        newest = latest_per_key(rows, [key], order=order).withColumn("__upd", order)
        return _with_meta(newest.where(~F.col(deleted)), key, F.col("__upd"), open_end(), columns)

    is_open = F.col(VALID_TO) == open_end()
    opened = history.where(is_open)
    closed = history.where(~is_open)
    last_close = closed.groupBy(F.col(key).alias("__k")).agg(F.max(VALID_TO).alias("__last_close"))

    # One ranking finds each key's newest row with and without a capture time; the newest of all is one of these two.
    is_timed = F.col(updated_at).isNotNull()
    kinds = latest_per_key(rows.withColumn("__is_timed", is_timed), [key, "__is_timed"], order=order, tie_columns=columns)
    src = (
        kinds.groupBy(F.col(key).alias("__k")).agg(
            F.max(F.struct(order.alias("upd"), F.struct(*columns).alias("row"))).alias("__newest"),
            F.max(F.when(F.col("__is_timed"), F.struct(*columns))).alias("__timed"))
        .select("__k", F.col("__newest.row").alias("__row"), F.col("__newest.upd").alias("__upd"),
                (~F.col(f"__newest.row.{deleted}")).alias("__present"), "__timed")
    )
    cur = opened.select(F.col(key).alias("__k"), F.struct(*history.columns).alias("__ver"),
                        F.col(UPDATED_AT).alias("__ver_upd"))
    both = cur.join(src, "__k", "full").join(last_close, "__k", "left")
    has_open = F.col("__ver").isNotNull()
    timed_upd, untimed = F.col(f"__timed.{updated_at}"), F.col(f"__row.{updated_at}").isNull()
    stale = has_open & untimed & F.col("__row").isNotNull() & (timed_upd.isNull() | (timed_upd <= F.col("__ver_upd")))
    swap = has_open & untimed & ~stale
    both = both.withColumns({
        "__upd": F.when(stale, F.col("__ver_upd")).when(swap, timed_upd).otherwise(F.col("__upd")),
        "__present": F.when(stale, ~F.col(f"__row.{deleted}")).when(swap, ~F.col(f"__timed.{deleted}")).otherwise(F.col("__present")),
        "__row": F.when(swap, F.col("__timed")).otherwise(F.col("__row"))})
    present_now = F.coalesce(F.col("__present"), F.lit(False))
    newer = present_now & (F.col("__upd") > F.col("__ver_upd"))

    # Open versions: kept, or closed by a newer row (at its time) or by absence (at the run time).
    close_at = F.when(newer, F.col("__upd")).when(~present_now, run)
    old_versions = both.where(has_open).select(
        *[F.col(f"__ver.{c}").alias(c) for c in history.columns if c != VALID_TO],
        F.coalesce(close_at, F.col(f"__ver.{VALID_TO}")).alias(VALID_TO),
    ).select(*history.columns)

    # New versions: a newer row on an open key, or a present key without one.
    starts = both.where((has_open & newer) | (~has_open & present_now))
    start = F.when(F.col("__last_close").isNotNull() & (F.col("__last_close") > F.col("__upd")),
                   F.col("__last_close")).otherwise(F.col("__upd"))
    new_versions = starts.select(*[F.col(f"__row.{c}").alias(c) for c in columns], start.alias("__start"))
    new_versions = new_versions.select(
        *columns,
        version_id(F.col(key), F.col("__start")).alias(SCD_ID),
        F.col("__start").alias(UPDATED_AT),
        F.col("__start").alias(VALID_FROM),
        open_end().alias(VALID_TO),
    )
    return closed.unionByName(old_versions).unionByName(new_versions)


def replay_runs(changes: DataFrame, key: str, run_times: Sequence[dt.datetime], updated_at: str = SYNCED,
                deleted: str = DELETED, loaded: str = LOADED) -> DataFrame:
    """History after running :func:`snapshot_run` at each of ``run_times`` in
    order, starting empty, where a run at time R sees rows captured at or
    before R (rows without a capture time never).

    Each row becomes visible at the first run at or after its capture time.
    Between runs nothing changes for a key unless new rows arrive, and rows
    arriving at a later run are strictly newer, so per key only the newest row
    of each arrival run matters: a live one opens a version (closing the one
    before at its capture time), a deleted one closes the open version at that
    run's time. All of it is one per-key window over arrival runs; versions
    take ``loaded`` as the run that opened them.
    """
    runs = sorted(run_times)
    columns = changes.columns
    run_array = F.array(*[_ts(r) for r in runs])
    upd = F.col(updated_at)
    arrival = F.try_element_at(F.filter(run_array, lambda r: r >= upd), F.lit(1))
    rows = changes.where(upd.isNotNull()).withColumn("__run", arrival).where(F.col("__run").isNotNull())
    per_run = latest_per_key(rows, [key, "__run"], order=upd, tie_columns=columns)
    w = Window.partitionBy(key).orderBy("__run")
    live = ~F.col(deleted)
    nxt_live, nxt_upd, nxt_run = (F.lead(live).over(w), F.lead(upd).over(w), F.lead("__run").over(w))
    ends = per_run.select(
        "*",
        F.when(nxt_run.isNull(), open_end()).when(nxt_live, nxt_upd).otherwise(nxt_run).alias("__to"),
        live.alias("__live"),
    )
    versions = ends.where(F.col("__live")).withColumn(loaded, F.col("__run"))
    return _with_meta(versions, key, upd, F.col("__to"), columns)


def history_from_changes(changes: DataFrame, key: str, updated_at: str = SYNCED, deleted: str = DELETED) -> DataFrame:
    """History where each capture time is a change: per key, rows in capture
    order (only the greatest row per capture time counts; rows without a
    capture time or flag are ignored). A live row opens a version and closes
    the previous one at its time; a deleted row only closes."""
    upd = F.col(updated_at)
    rows = changes.where(upd.isNotNull() & F.col(deleted).isNotNull())
    per_time = latest_per_key(rows, [key, updated_at], order=upd, tie_columns=changes.columns)
    w = Window.partitionBy(key).orderBy(updated_at)
    ends = per_time.withColumn("__to", F.coalesce(F.lead(upd).over(w), open_end()))
    return _with_meta(ends.where(~F.col(deleted)), key, upd, F.col("__to"), changes.columns)


def history_violations(history: DataFrame, key: str) -> DataFrame:
    """(key, rule, violations) for overlapping, several open or empty versions.

    Overlaps are found without pairing versions: ordered by start, a non-empty
    version overlaps an earlier one when it starts before the running maximum
    end, and a later one when the next start comes before its own end.
    """
    frm, to = F.col(VALID_FROM), F.col(VALID_TO)
    nonempty = history.where(to > frm)
    w = Window.partitionBy(key).orderBy(VALID_FROM, VALID_TO)
    prior_end = F.max(to).over(w.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.lead(frm).over(w)
    overlapping = nonempty.select(key, ((frm < prior_end) | (next_start < to)).alias("hit")).where("hit")
    parts = [
        overlapping.groupBy(key).agg(F.lit("overlap").alias("rule"), F.count(F.lit(1)).alias("violations")),
        history.where(to == open_end()).groupBy(key).agg(F.lit("several_open").alias("rule"),
                                                         F.count(F.lit(1)).alias("violations"))
        .where(F.col("violations") > 1),
        history.where(~(to > frm)).groupBy(key).agg(F.lit("empty_interval").alias("rule"),
                                                   F.count(F.lit(1)).alias("violations")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def closed_by_absence(history: DataFrame, key: str) -> DataFrame:
    """Closed versions not replaced by a version starting at their end (the key
    was deleted or vanished), with ``reopened`` when a later version exists."""
    starts = history.select(F.col(key).alias("__k"), F.col(VALID_FROM).alias("__start"))
    latest_start = history.groupBy(F.col(key).alias("__k")).agg(F.max(VALID_FROM).alias("__last_start"))
    closed = history.where(F.col(VALID_TO) != open_end()).select(key, VALID_FROM, VALID_TO)
    unreplaced = closed.join(starts, (F.col(key) == F.col("__k")) & (F.col(VALID_TO) == F.col("__start")), "left_anti")
    return unreplaced.join(latest_start, F.col(key) == F.col("__k"), "left").select(
        key, VALID_FROM, VALID_TO, F.coalesce(F.col("__last_start") > F.col(VALID_TO), F.lit(False)).alias("reopened"))
