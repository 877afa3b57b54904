"""Profiles and link checks over the raw change-captured tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.operators.changes import DELETED, SYNCED
from tarmac.operators.quality import orphan_values
from tarmac.sources.raw import RAW_TABLES, read_raw

# Links between raw tables: (child table, column, parent table, key). None is enforced.
RAW_LINKS = [
    ("booking", "customer_id", "passenger", "passenger_id"),
    ("passenger", "booking_id", "booking", "booking_id"),
    ("segment", "booking_id", "booking", "booking_id"),
    ("ticket", "booking_id", "booking", "booking_id"),
    ("ticket_segment", "ticket_id", "ticket", "ticket_id"),
    ("ticket_segment", "segment_id", "segment", "segment_id"),
    ("ticket_passenger", "ticket_id", "ticket", "ticket_id"),
    ("ticket_passenger", "passenger_id", "passenger", "passenger_id"),
]


def profile_table(raw: DataFrame, table: str) -> DataFrame:
    """Volume, delete flags, missing capture times, distinct keys and newest capture."""
    key = raw.columns[0]
    flag = F.col(DELETED)
    return raw.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~flag).alias("live_rows"),
        F.count_if(flag).alias("deleted_rows"),
        F.count_if(flag.isNull()).alias("null_flag_rows"),
        F.count_if(F.col(SYNCED).isNull()).alias("null_synced_rows"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.max(SYNCED).alias("max_synced"),
    )


def source_freshness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One profile row per raw table."""
    parts = [profile_table(read_raw(spark, data_dir, t), t) for t in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link, child rows and distinct values naming no parent row (all raw rows)."""
    parts = []
    for child, column, parent, key in RAW_LINKS:
        orphans = orphan_values(read_raw(spark, data_dir, child), column, read_raw(spark, data_dir, parent), key)
        parts.append(orphans.agg(
            F.lit(f"{child}.{column}->{parent}.{key}").alias("link"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_values"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Days that a day's volume is compared with, and deviations from their mean that make it an anomaly.
TRAILING_DAYS, MOST_DEVIATIONS = 14, 3


def volume_anomalies(captured: DataFrame) -> DataFrame:
    """Rows per table and day, silent days included, against the two weeks before.

    `captured` has table_name and capture_date, a row for each captured row. Only the counts of each day,
    a row per table and day, are compared.
    """
    counts = captured.where(F.col("capture_date").isNotNull()).groupBy("table_name", "capture_date").agg(F.count("*").alias("rows"))
    calendar = counts.groupBy("table_name").agg(F.explode(F.sequence(F.min("capture_date"), F.max("capture_date"))).alias("capture_date"))
    daily = calendar.join(counts, ["table_name", "capture_date"], "left").select("table_name", "capture_date", F.coalesce("rows", F.lit(0)).alias("row_count"))
    days = Window.partitionBy("table_name").orderBy("capture_date")
    before = days.rowsBetween(-TRAILING_DAYS, -1)
    # Sums of counts and of their squares are exact, and so is the comparison at the very edge of an anomaly.
    count, days_before = F.col("row_count").cast("decimal(12,0)"), F.lit(TRAILING_DAYS)
    sums = daily.withColumns({"__full": F.row_number().over(days) > TRAILING_DAYS, "__sum": F.sum(count).over(before), "__squares": F.sum(count * count).over(before)})
    spread = (days_before * F.col("__squares") - F.col("__sum") * F.col("__sum")).cast("decimal(38,0)")
    off = (days_before * count - F.col("__sum")).cast("decimal(17,0)")
    in_full = lambda value: F.when(F.col("__full"), value)
    return sums.select(
        "table_name", "capture_date", "row_count", in_full(F.col("__sum").cast("double") / TRAILING_DAYS).alias("expected_rows"),
        in_full(F.sqrt(spread.cast("double") / (TRAILING_DAYS * (TRAILING_DAYS - 1)))).alias("deviation"),
        in_full((TRAILING_DAYS - 1) * (off * off) > MOST_DEVIATIONS**2 * TRAILING_DAYS * spread).alias("is_anomaly"))


def source_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture volume of the six feeds per day, with days that deviate strongly from the two weeks before."""
    return volume_anomalies(reduce(DataFrame.unionByName, (
        read_raw(spark, data_dir, t).select(F.lit(t).alias("table_name"), F.to_date(SYNCED).alias("capture_date")) for t in RAW_TABLES)))


# ---- independent SQL (DuckDB) that tests compare with -----------------------------------

SOURCE_FRESHNESS_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE _fivetran_deleted = false) AS live_rows, "
    f"count(*) FILTER (WHERE _fivetran_deleted) AS deleted_rows, count(*) FILTER (WHERE _fivetran_deleted IS NULL) "
    f"AS null_flag_rows, count(*) FILTER (WHERE _fivetran_synced IS NULL) AS null_synced_rows, "
    f"count(DISTINCT {k}) AS distinct_keys, max(_fivetran_synced) AS max_synced FROM {t}"
    for t, k in [("booking", "booking_id"), ("passenger", "passenger_id"), ("segment", "segment_id"),
                 ("ticket", "ticket_id"), ("ticket_segment", "ticket_id"), ("ticket_passenger", "ticket_id")])
SOURCE_ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{col}->{p}.{k}' AS link, count(*) AS orphan_rows, count(DISTINCT {col}) AS orphan_values "
    f"FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)"
    for c, col, p, k in RAW_LINKS)

SOURCE_VOLUME_ANOMALIES_SQL = (
    "WITH r AS (" + " UNION ALL ".join(f"SELECT '{t}' AS t, CAST(_fivetran_synced AS DATE) AS d FROM {t} WHERE _fivetran_synced IS NOT NULL" for t in RAW_TABLES)
    + "), c AS (SELECT t, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM r GROUP BY t), "
    "n AS (SELECT c.t, c.d, (SELECT count(*) FROM r WHERE r.t = c.t AND r.d = c.d) AS n FROM c), "
    "s AS (SELECT a.t, a.d, a.n, avg(b.n) AS m, stddev_samp(b.n) AS v, count(b.n) AS k FROM n a LEFT JOIN n b ON a.t = b.t AND b.d BETWEEN a.d - 14 AND a.d - 1 GROUP BY ALL) "
    "SELECT t, d, n, CASE WHEN k = 14 THEN m END, CASE WHEN k = 14 THEN v END, CASE WHEN k = 14 THEN abs(n - m) > 3 * v END FROM s")
