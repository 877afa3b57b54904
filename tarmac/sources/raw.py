"""Raw change-captured tables: names, expected columns and reading.

Each raw table carries a soft-delete flag and a capture time besides its
business columns. ``RAW_COLUMNS`` lists, per table, the raw column name, its
staged name and its staged type; staging and the schema check both read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tarmac.session import configure

DELETED = "_fivetran_deleted"
SYNCED = "_fivetran_synced"
LOADED = "_dbt_loaded_at"
CHANGE_COLUMNS = [DELETED, SYNCED]

# (raw column, staged column, staged type) per raw table, in staged order.
RAW_COLUMNS: dict[str, list[tuple[str, str, str]]] = {
    "booking": [
        ("booking_id", "booking_id", "string"),
        ("customer_id", "passenger_id", "string"),
        ("booking_date", "booking_date", "date"),
        ("booking_status", "booking_status", "string"),
        ("total_amount", "total_amount", "decimal(18,3)"),
        ("currency", "currency", "string"),
        ("booking_channel", "booking_channel", "string"),
        ("created_at", "created_at", "timestamp_ntz"),
    ],
    "passenger": [
        ("passenger_id", "passenger_id", "string"),
        ("booking_id", "booking_id", "string"),
        ("first_name", "first_name", "string"),
        ("last_name", "last_name", "string"),
        ("email", "email", "string"),
        ("phone", "phone", "string"),
        ("date_of_birth", "date_of_birth", "date"),
        ("gender", "gender", "string"),
        ("nationality", "nationality", "string"),
        ("passenger_type", "passenger_type", "string"),
        ("frequent_flyer_number", "frequent_flyer_number", "string"),
    ],
    "segment": [
        ("segment_id", "segment_id", "string"),
        ("booking_id", "booking_id", "string"),
        ("segment_number", "segment_number", "int"),
        ("departure_city", "departure_city", "string"),
        ("arrival_city", "arrival_city", "string"),
        ("departure_date", "departure_date", "date"),
        ("departure_time", "departure_time", "time"),
        ("arrival_date", "arrival_date", "date"),
        ("arrival_time", "arrival_time", "time"),
        ("airline", "airline", "string"),
        ("flight_number", "flight_number", "string"),
        ("aircraft", "aircraft", "string"),
        ("duration_minutes", "duration_minutes", "int"),
    ],
    "ticket": [
        ("ticket_id", "ticket_id", "string"),
        ("booking_id", "booking_id", "string"),
        ("ticket_number", "ticket_number", "string"),
        ("fare_class", "fare_class", "string"),
        ("ticket_type", "ticket_type", "string"),
        ("base_price", "base_price", "decimal(18,3)"),
        ("taxes", "taxes", "decimal(18,3)"),
        ("fees", "fees", "decimal(18,3)"),
        ("total_price", "total_price", "decimal(18,3)"),
        ("currency", "currency", "string"),
        ("issue_date", "issue_date", "date"),
        ("valid_until", "valid_until", "date"),
        ("is_refundable", "is_refundable", "boolean"),
        ("is_changeable", "is_changeable", "boolean"),
    ],
    "ticket_segment": [
        ("ticket_id", "ticket_id", "string"),
        ("segment_id", "segment_id", "string"),
        ("seat_number", "seat_number", "string"),
        ("boarding_group", "boarding_group", "int"),
        ("checkin_status", "checkin_status", "string"),
    ],
    "ticket_passenger": [
        ("ticket_id", "ticket_id", "string"),
        ("passenger_id", "passenger_id", "string"),
        ("is_primary", "is_primary", "boolean"),
        ("special_requests", "special_requests", "string"),
        ("loyalty_points", "loyalty_points", "int"),
        ("miles_earned", "miles_earned", "int"),
    ],
}
RAW_TABLES = list(RAW_COLUMNS)

# Raw types accepted besides text and the staged type.
EXTRA_ACCEPTED_TYPES = {("ticket", c): {"double"} for c in ("base_price", "taxes", "fees", "total_price")}
CHANGE_COLUMN_TYPES = {DELETED: {"boolean"}, SYNCED: {"timestamp_ntz", "timestamp"}}


def raw_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one raw table as landed (Parquet)."""
    configure(spark, wide_tables=True)
    return spark.read.parquet(raw_path(data_dir, table))


def accepted_types(table: str, column: str, staged_type: str) -> set[str]:
    if column in CHANGE_COLUMN_TYPES:
        return CHANGE_COLUMN_TYPES[column]
    allowed = {"string"}
    if staged_type != "time":
        allowed.add(staged_type)
    return allowed | EXTRA_ACCEPTED_TYPES.get((table, column), set())


def schema_findings(schemas: dict[str, StructType]) -> list[tuple[str, str, str | None, bool]]:
    """(table, column, found type, passed) for every column staging reads."""
    rows = []
    for table, spec in RAW_COLUMNS.items():
        fields = {f.name: f.dataType.simpleString() for f in schemas[table].fields}
        expected = [(raw, staged_type) for raw, _, staged_type in spec]
        expected += [(c, "change") for c in CHANGE_COLUMNS]
        for column, staged_type in expected:
            found = fields.get(column)
            rows.append((table, column, found, found is not None and found in accepted_types(table, column, staged_type)))
    return rows


RAW_SCHEMA_CHECK_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("column_name", StringType()),
        StructField("found_type", StringType()),
        StructField("passed", BooleanType()),
    ]
)


class RawSchemaError(ValueError):
    """Raised before staging when a raw table lacks a column or has an unusable type."""


def raw_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw table and expected column with the type found on read.

    Only file footers are read, so the check costs no scan of the data.
    """
    schemas = {t: read_raw(spark, data_dir, t).schema for t in RAW_TABLES}
    return spark.createDataFrame(schema_findings(schemas), RAW_SCHEMA_CHECK_SCHEMA)


def assert_raw_schema(spark: SparkSession, data_dir: str) -> None:
    """Stop a run before staging when any raw column is missing or unusable."""
    schemas = {t: read_raw(spark, data_dir, t).schema for t in RAW_TABLES}
    failed = [r for r in schema_findings(schemas) if not r[3]]
    if failed:
        raise RawSchemaError("raw schema check failed: " + ", ".join(f"{t}.{c} ({f})" for t, c, f, _ in failed))
