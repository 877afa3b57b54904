"""Staging: type each raw change-captured table leniently.

One staged row per raw row (repeats and deleted rows kept). Text passes
through unchanged; dates, amounts, integers and times of day are parsed, a bad
value becoming NULL. The capture columns pass through and the run time is
stamped as ``_dbt_loaded_at``. Staging is a single projection, so Spark fuses
it into the scan of every job that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.functions import parsing
from tarmac.operators.changes import DELETED, LOADED, SYNCED, drop_soft_deleted
from tarmac.session import fresh_location
from tarmac.sources.raw import RAW_COLUMNS, read_raw
from tarmac.sources.sinks import read_table, write_table

PARSERS = {
    "string": parsing.passthrough_text,
    "date": parsing.lenient_date,
    "decimal(18,3)": parsing.lenient_decimal,
    "int": parsing.lenient_int,
    "time": parsing.lenient_time_of_day,
    "boolean": parsing.lenient_boolean,
    "timestamp_ntz": parsing.lenient_timestamp,
}


def staged_columns(raw: DataFrame, table: str) -> list[Column]:
    """Typed business columns of one raw table, in staged order."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    return [PARSERS[t](F.col(r), types.get(r)).alias(s) for r, s, t in RAW_COLUMNS[table]]


def stage_columns(raw: DataFrame, table: str, run: RunContext = DEFAULT_RUN) -> list[Column]:
    """Typed business columns, change columns and the load time of one raw table."""
    return [
        *staged_columns(raw, table),
        F.col(DELETED).cast("boolean").alias(DELETED),
        F.col(SYNCED).cast("timestamp_ntz").alias(SYNCED),
        F.lit(run.run_ts.isoformat(" ")).cast("timestamp_ntz").alias(LOADED),
    ]


def stage(raw: DataFrame, table: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Typed projection of one raw table, change columns kept, load time stamped."""
    return raw.select(*stage_columns(raw, table, run))


def staged(spark: SparkSession, data_dir: str, table: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    return stage(read_raw(spark, data_dir, table), table, run)


def live(spark: SparkSession, data_dir: str, table: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Staged rows whose delete flag is false."""
    return drop_soft_deleted(staged(spark, data_dir, table, run))


def stage_booking(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Staged booking change log; ``customer_id`` becomes ``passenger_id``."""
    return staged(spark, data_dir, "booking", run)


def stage_passenger(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Staged passenger profile change log with a typed birth date."""
    return staged(spark, data_dir, "passenger", run)


def stage_segment(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Staged flight legs with typed dates and ``HH:MM:SS`` times of day."""
    return staged(spark, data_dir, "segment", run)


def stage_ticket(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Staged tickets with three-decimal amounts and typed dates."""
    return staged(spark, data_dir, "ticket", run)


def stage_ticket_segment(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Staged ticket-to-leg bridge with an integer boarding group."""
    return staged(spark, data_dir, "ticket_segment", run)


def stage_ticket_passenger(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Staged ticket-to-traveller bridge; request text kept byte for byte."""
    return staged(spark, data_dir, "ticket_passenger", run)


def live_segments(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Staged legs whose delete flag is false (repeats kept, decided per row)."""
    return live(spark, data_dir, "segment", run)


# Staged columns parsed from text, whose failures the quarantine report lists.
PARSED_COLUMNS = {
    "booking": ["booking_date", "total_amount"],
    "passenger": ["date_of_birth"],
    "segment": ["departure_date", "arrival_date", "departure_time", "arrival_time"],
    "ticket": ["issue_date", "valid_until"],
    "ticket_segment": ["boarding_group"],
}


def cast_failures(raw: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """(table, column, raw value, rows) for non-NULL raw values that stage to NULL.

    The table is scanned once: each row yields an array of its failing
    (column, value) pairs, which is exploded and counted with a map-side
    partial aggregate.
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    spec = {s: (r, t) for r, s, t in RAW_COLUMNS[table]}
    fails = []
    for col in columns:
        raw_name, staged_type = spec[col]
        parsed = PARSERS[staged_type](F.col(raw_name), types.get(raw_name))
        fails.append(F.when(F.col(raw_name).isNotNull() & parsed.isNull(),
                            F.struct(F.lit(col).alias("column_name"), F.col(raw_name).cast("string").alias("raw_value"))))
    return (
        raw.select(F.explode(F.filter(F.array(*fails), lambda x: x.isNotNull())).alias("f"))
        .groupBy(F.lit(table).alias("table_name"), F.col("f.column_name").alias("column_name"), F.col("f.raw_value").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw values staging could not type, per table, column and value, with row counts."""
    parts = [cast_failures(read_raw(spark, data_dir, t), t, cols) for t, cols in PARSED_COLUMNS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staging_cast_failures(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine report: the failing raw values are written to ``quarantine``
    (default: a new folder under the session's storage root) and read back."""
    report = cast_failure_report(spark, data_dir)
    path = quarantine or fresh_location(spark, "staging_quarantine")
    write_table(report, path)
    return read_table(spark, path, report.schema)



# ---- independent SQL (DuckDB) that tests compare with over the raw tables, used to test staging --------------------

_SQL_DATE = ("CASE WHEN regexp_full_match(CAST({c} AS VARCHAR), '[0-9]{{4}}(-[0-9]{{2}}-[0-9]{{2}}|/[0-9]{{2}}/[0-9]{{2}})') "
             "THEN CAST(try_strptime(replace(CAST({c} AS VARCHAR), '/', '-'), '%Y-%m-%d') AS DATE) END")
_SQL_MONEY_TEXT = ("CASE WHEN regexp_full_match({c}, '\\s*-?[0-9]+(\\.[0-9]+)?\\s*') "
                   "THEN CAST(round(CAST(trim({c}) AS DECIMAL(38,10)), 3) AS DECIMAL(18,3)) END")
_SQL_MONEY_NUMBER = "CAST(round(CAST({c} AS DECIMAL(38,10)), 3) AS DECIMAL(18,3))"
_SQL_INT_TEXT = ("CASE WHEN regexp_full_match({c}, '\\s*[-+]?[0-9]+(\\.[0-9]+)?\\s*') "
                 "THEN CAST(round(CAST(trim({c}) AS DECIMAL(38,10)), 0) AS INTEGER) END")
_SQL_TIME = ("CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?') "
             "AND CAST(split_part({c}, ':', 1) AS INTEGER) <= 23 AND CAST(split_part({c}, ':', 2) AS INTEGER) <= 59 "
             "AND CAST(coalesce(nullif(split_part({c}, ':', 3), ''), '0') AS INTEGER) <= 59 "
             "THEN lpad(split_part({c}, ':', 1), 2, '0') || ':' || split_part({c}, ':', 2) || ':' "
             "|| coalesce(nullif(split_part({c}, ':', 3), ''), '00') END")
_SQL_LOADED = "TIMESTAMP '2026-07-01 00:00:00'"


def _sql_column(raw: str, staged_name: str, staged_type: str, table: str) -> str:
    if staged_type == "date":
        expr = _SQL_DATE.format(c=raw)
    elif staged_type == "decimal(18,3)":
        expr = (_SQL_MONEY_NUMBER if table == "ticket" else _SQL_MONEY_TEXT).format(c=raw)
    elif staged_type == "int" and (table, raw) == ("ticket_segment", "boarding_group"):
        expr = _SQL_INT_TEXT.format(c=raw)
    elif staged_type == "time":
        expr = _SQL_TIME.format(c=raw)
    else:
        expr = raw
    return f"{expr} AS {staged_name}"


def staged_table_sql(table: str) -> str:
    """DuckDB SELECT that stages one raw table as the staging jobs do."""
    cols = [_sql_column(r, s, t, table) for r, s, t in RAW_COLUMNS[table]]
    cols += ["_fivetran_deleted", "_fivetran_synced", f"{_SQL_LOADED} AS _dbt_loaded_at"]
    return f"SELECT {', '.join(cols)} FROM {table}"


STAGED_TABLE_SQL = {t: staged_table_sql(t) for t in RAW_COLUMNS}
LIVE_SEGMENTS_SQL = f"SELECT * FROM ({STAGED_TABLE_SQL['segment']}) WHERE NOT _fivetran_deleted"


def _cast_failures_sql() -> str:
    parts = []
    for table, cols in PARSED_COLUMNS.items():
        spec = {s: (r, t) for r, s, t in RAW_COLUMNS[table]}
        for col in cols:
            raw, staged_type = spec[col]
            expr = _sql_column(raw, col, staged_type, table).rsplit(" AS ", 1)[0]
            parts.append(f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST({raw} AS VARCHAR) AS raw_value, "
                         f"count(*) AS row_count FROM {table} WHERE {raw} IS NOT NULL AND ({expr}) IS NULL GROUP BY 3")
    return " UNION ALL ".join(parts)


STAGING_CAST_FAILURES_SQL = _cast_failures_sql()
