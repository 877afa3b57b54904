"""The fact's declared data tests and contract, and their reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tarmac.config import DEFAULT_RUN, RunContext
from tarmac.operators import quality
from tarmac.operators.joins import left_join_spreading_nulls, with_possible_match
from tarmac.plans.fact import FactInputs, build_fact, fact_mart_columns
from tarmac.plans.staging import STAGED_TABLE_SQL, staged
from tarmac.session import fresh_location, storage_root
from tarmac.sources.catalog import publish_table, publish_view
from tarmac.sources.sinks import read_table, write_table

NOT_NULL = ["passenger_id", "issue_date", "base_price"]
RELATIONSHIPS = {"booking_id": "booking", "ticket_id": "ticket", "segment_id": "segment"}
BOOLEAN_TEXT = ["true", "false"]
ACCEPTED_VALUES = {
    "fare_class": ["Economy", "Premium Economy", "Business", "First"],
    "booking_window_category": ["Last Minute", "Short Notice", "Standard", "Advance"],
    "is_refundable": BOOLEAN_TEXT,
    "is_changeable": BOOLEAN_TEXT,
    "is_primary": BOOLEAN_TEXT,
    "has_special_requests": BOOLEAN_TEXT,
}
ACCEPTED_RANGES = {
    "duration_minutes": (0, None),
    "pax_per_booking": (1, None),
    "tickets_per_booking": (1, None),
    "segments_per_ticket": (1, None),
    "booking_to_departure_days": (-1, 365),
}

# Declared (unenforced) contract of the fact: column types, required columns, unique key.
CONTRACT_TYPES = {
    **{c: "string" for c in ["dw_booking_id", "booking_id", "passenger_id", "ticket_id", "segment_id",
                             "ticket_number", "flight_number", "departure_city", "arrival_city", "airline",
                             "aircraft", "fare_class", "booking_window_category"]},
    **{c: "date" for c in ["booking_date", "issue_date", "departure_date"]},
    **{c: "decimal(18,3)" for c in ["base_price", "taxes", "fees", "total_price"]},
    "duration_minutes": "int",
    **{c: "boolean" for c in ["is_refundable", "is_changeable", "is_primary", "has_special_requests"]},
    **{c: "bigint" for c in ["pax_per_booking", "tickets_per_booking", "segments_per_ticket",
                             "booking_to_departure_days"]},
}
CONTRACT_REQUIRED = ["dw_booking_id", "booking_id", "ticket_id", "segment_id", "booking_date", "total_price"]
CONTRACT_UNIQUE = "dw_booking_id"

REPORT_SCHEMA = StructType([StructField("test_name", StringType()), StructField("failures", LongType()),
                            StructField("passed", BooleanType())])


def _fact(spark: SparkSession, data_dir: str, run: RunContext) -> DataFrame:
    return build_fact(FactInputs.read(spark, data_dir, run), run)


def row_rules() -> dict[str, Column]:
    """Whether a fact row fails each test that one row alone decides."""
    rules = {f"not_null__{c}": F.col(c).isNull() for c in NOT_NULL}
    for c, (low, high) in ACCEPTED_RANGES.items():
        outside = [F.col(c) < low] * (low is not None) + [F.col(c) > high] * (high is not None)
        rules[f"accepted_range__{c}"] = F.coalesce(reduce(Column.__or__, outside), F.lit(False))
    return rules


def quality_report_of(fact: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """All seventeen tests, with the fact built once.

    Rules on single rows are counted while the keys and the values outside the accepted lists are stored. These few
    columns then serve the relationship tests, as anti joins on pre-aggregated keys, and the counts of distinct values.
    """
    spark, counts = fact.sparkSession, Observation("row rules")
    stored = (
        fact.observe(counts, *(F.count_if(failed).alias(name) for name, failed in row_rules().items()))
        .select(*RELATIONSHIPS, quality.unaccepted_values(ACCEPTED_VALUES).alias("unaccepted")).checkpoint()
    )
    by_row = spark.createDataFrame(sorted(counts.get.items()), "test_name string, failures long")
    values = stored.select(F.explode("unaccepted").alias("v")).select("v.*").distinct().groupBy("column_name").agg(F.count("*").alias("failures"))
    by_value = spark.createDataFrame([(c,) for c in ACCEPTED_VALUES], "column_name string").join(values, "column_name", "left").select(
        F.concat(F.lit("accepted_values__"), "column_name").alias("test_name"), F.coalesce("failures", F.lit(0)).alias("failures"))
    by_link = _orphans(stored, parents).groupBy("column_name").agg(F.sum("orphan_rows").alias("failures"))
    by_link = spark.createDataFrame([(c,) for c in RELATIONSHIPS], "column_name string").join(by_link, "column_name", "left").select(
        F.concat(F.lit("relationships__"), "column_name").alias("test_name"), F.coalesce("failures", F.lit(0)).alias("failures"))
    return by_row.unionByName(by_value).unionByName(by_link).withColumn("passed", F.col("failures") == 0)


def _orphans(keys: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, (
        quality.orphan_values(keys, c, parents[t], c).select(F.lit(c).alias("column_name"), "value", F.col("rows").alias("orphan_rows"))
        for c, t in RELATIONSHIPS.items()))


def with_failed_tests(fact: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Add to each fact row the names of the tests it breaks (failed_tests, in order) and whether it breaks none (is_published).

    The fact is read once per relationship and twice for the result, so it should be stored. Only rows that may have a key without
    a parent are joined with those keys.
    """
    rules, rows = row_rules(), fact
    for c, values in ACCEPTED_VALUES.items():
        rules[f"accepted_values__{c}"] = F.coalesce(~F.col(c).cast("string").isin(values), F.lit(False))
    orphans: dict[str, DataFrame] = {}
    for c, table in RELATIONSHIPS.items():
        orphans[c] = quality.orphan_values(fact, c, parents[table], c).select(F.col("value").alias(f"__orphan_{c}")).checkpoint()
        rows = with_possible_match(rows, c, orphans[c], f"__maybe_{c}")
        rules[f"relationships__{c}"] = F.col(f"__orphan_{c}").isNotNull()
    doubtful = reduce(Column.__or__, (F.col(f"__maybe_{c}") for c in orphans))
    sound, rows = rows.where(~doubtful), rows.where(doubtful)
    for c, values in orphans.items():
        rows = left_join_spreading_nulls(rows, values, c, f"__orphan_{c}", spread="booking_id")
    rows = rows.unionByName(sound, allowMissingColumns=True)
    broken = F.filter(F.array(*(F.when(rules[name], F.lit(name)) for name in sorted(rules))), lambda name: name.isNotNull())
    return rows.select(*fact.columns, broken.alias("failed_tests")).withColumn("is_published", F.size("failed_tests") == 0)


def _parents(spark: SparkSession, data_dir: str, run: RunContext) -> dict[str, DataFrame]:
    return {t: staged(spark, data_dir, t, run) for t in set(RELATIONSHIPS.values())}


def quality_report(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Failures per declared data test of the curated fact."""
    storage_root(spark)
    return quality_report_of(_fact(spark, data_dir, run), _parents(spark, data_dir, run))


def fact_not_null_violations(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Fact rows NULL in a not-null tested column, one row per row and column."""
    return quality.not_null_violations(_fact(spark, data_dir, run), NOT_NULL, ["dw_booking_id", "booking_id"])


def fact_orphan_keys(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Fact key values naming no staged booking, ticket or segment (deleted rows count)."""
    storage_root(spark)
    keys = _fact(spark, data_dir, run).select(*RELATIONSHIPS).checkpoint()
    return _orphans(keys, _parents(spark, data_dir, run))


def fact_accepted_values_violations(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Values outside the accepted lists with the number of fact rows holding them."""
    return quality.accepted_values_violations(_fact(spark, data_dir, run), ACCEPTED_VALUES)


def fact_range_violations(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Fact rows with a value outside an accepted range, one row per row and column."""
    return quality.range_violations(_fact(spark, data_dir, run), ACCEPTED_RANGES, ["dw_booking_id", "booking_id"])


def fact_key_duplicates(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """Surrogate keys on more than one fact row."""
    return quality.duplicate_keys(_fact(spark, data_dir, run), ["dw_booking_id"])


def fact_quarantine_release(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN, root: str | None = None) -> DataFrame:
    """Give consumers the fact without its faulty rows, and hold those back with the reasons.

    The tested fact is stored under ``root`` with the passing rows apart from the others. The view ``mart.fct_booking_released`` has the
    former in the columns of the fact mart, ``quarantine.fct_booking`` the latter. Returns the verdict on each row.
    """
    root = root or fresh_location(spark, "released-fact")
    built = _fact(spark, data_dir, run)
    write_table(built, f"{root}/built")
    fact = read_table(spark, f"{root}/built", built.schema)
    tested = with_failed_tests(fact, _parents(spark, data_dir, run))
    write_table(tested, f"{root}/tested", "is_published")
    publish_table(spark, "curation.tested_fact", f"{root}/tested", tested.schema)
    publish_view(spark, "mart.fct_booking_released", fact_mart_columns(), "curation.tested_fact WHERE is_published")
    publish_view(spark, "quarantine.fct_booking", [*fact.columns, "failed_tests"], "curation.tested_fact WHERE NOT is_published")
    return read_table(spark, f"{root}/tested", tested.schema).select("dw_booking_id", "booking_id", "ticket_id", "segment_id", "failed_tests", "is_published")


CONTRACT_SCHEMA = StructType([StructField("rule", StringType()), StructField("column_name", StringType()),
                              StructField("failing_rows", LongType()), StructField("passed", BooleanType())])


def contract_check_of(spark: SparkSession, fact: DataFrame) -> DataFrame:
    """Declared types (from the schema), required columns and the unique key, all row counts from one pass over the fact."""
    types = spark.createDataFrame(
        [("type", c, 0, ok) for c, _, ok in quality.type_findings(fact, CONTRACT_TYPES)], CONTRACT_SCHEMA)
    per_key = fact.groupBy(CONTRACT_UNIQUE).agg(
        F.count("*").alias("n_rows"), *(F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in CONTRACT_REQUIRED))
    rule = lambda name, column, failing: F.struct(
        F.lit(name).alias("rule"), F.lit(column).alias("column_name"), F.coalesce(failing, F.lit(0)).cast("long").alias("failing_rows"))
    rules = F.array(*(rule("not_null", c, F.sum(f"null_{c}")) for c in CONTRACT_REQUIRED),
                    rule("unique", CONTRACT_UNIQUE, F.sum(F.when(F.col("n_rows") > 1, F.col("n_rows")))))
    rows = per_key.agg(rules.alias("rules")).select(F.explode("rules").alias("r")).select("r.*")
    return types.unionByName(rows.withColumn("passed", F.col("failing_rows") == 0))


def fact_contract_check(spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN) -> DataFrame:
    """The fact checked against its declared contract."""
    return contract_check_of(spark, _fact(spark, data_dir, run))


# ---- independent SQL (DuckDB) that tests compare with; the view f holds the fact ---------

def _quality_sql() -> dict[str, str]:
    parents = {c: f"SELECT {c} FROM ({STAGED_TABLE_SQL[t]})" for c, t in RELATIONSHIPS.items()}
    tests = [f"SELECT 'not_null__{c}' AS test_name, count(*) FILTER (WHERE {c} IS NULL) AS failures FROM f" for c in NOT_NULL]
    tests += [f"SELECT 'relationships__{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({parents[c]})) FROM f"
              for c in RELATIONSHIPS]
    for c, values in ACCEPTED_VALUES.items():
        listed = ", ".join(f"'{v}'" for v in values)
        tests.append(f"SELECT 'accepted_values__{c}', count(DISTINCT CAST({c} AS VARCHAR)) FILTER "
                     f"(WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) NOT IN ({listed})) FROM f")
    ranges = {c: " OR ".join(x for x in [f"{c} < {lo}" if lo is not None else "", f"{c} > {hi}" if hi is not None else ""] if x)
              for c, (lo, hi) in ACCEPTED_RANGES.items()}
    tests += [f"SELECT 'accepted_range__{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND ({cond})) FROM f"
              for c, cond in ranges.items()]
    union = " UNION ALL ".join(tests)
    values = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_records FROM f WHERE {c} IS NOT NULL "
        f"AND CAST({c} AS VARCHAR) NOT IN ({', '.join(repr(v) for v in vs)}) GROUP BY 2" for c, vs in ACCEPTED_VALUES.items())
    range_rows = " UNION ALL ".join(
        f"SELECT dw_booking_id, booking_id, '{c}' AS column_name, CAST({c} AS BIGINT) AS value FROM f "
        f"WHERE {c} IS NOT NULL AND ({cond})" for c, cond in ranges.items())
    not_null_rows = " UNION ALL ".join(
        f"SELECT dw_booking_id, booking_id, '{c}' AS column_name FROM f WHERE {c} IS NULL" for c in NOT_NULL)
    orphans = " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS orphan_rows FROM f WHERE {c} IS NOT NULL "
        f"AND {c} NOT IN ({parents[c]}) GROUP BY {c}" for c in RELATIONSHIPS)
    return {
        "quality_report": f"SELECT test_name, failures, failures = 0 AS passed FROM ({union})",
        "fact_accepted_values_violations": values,
        "fact_range_violations": range_rows,
        "fact_not_null_violations": not_null_rows,
        "fact_orphan_keys": orphans,
        "fact_key_duplicates": "SELECT dw_booking_id, count(*) AS n_rows FROM f GROUP BY 1 HAVING count(*) > 1",
    }


QUALITY_SQL = _quality_sql()
QUALITY_REPORT_SQL = QUALITY_SQL["quality_report"]
FACT_ACCEPTED_VALUES_VIOLATIONS_SQL = QUALITY_SQL["fact_accepted_values_violations"]
FACT_RANGE_VIOLATIONS_SQL = QUALITY_SQL["fact_range_violations"]
FACT_NOT_NULL_VIOLATIONS_SQL = QUALITY_SQL["fact_not_null_violations"]
FACT_ORPHAN_KEYS_SQL = QUALITY_SQL["fact_orphan_keys"]
FACT_KEY_DUPLICATES_SQL = QUALITY_SQL["fact_key_duplicates"]
