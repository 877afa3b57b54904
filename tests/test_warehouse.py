import datetime as dt

import pytest
from pyspark.sql import functions as F
from tarmac.sources.raw import RawSchemaError, assert_raw_schema, raw_schema_check, read_raw
from tarmac.sources.sinks import read_table


def test_raw_schema_check_stops_before_staging(spark, small_dir, tmp_path):
    assert raw_schema_check(spark, small_dir).where("not passed").count() == 0
    bad = str(tmp_path / "bad")
    for t in ["booking", "passenger", "segment", "ticket", "ticket_segment", "ticket_passenger"]:
        df = spark.read.parquet(f"{small_dir}/{t}.parquet")
        if t == "segment":
            df = df.drop("departure_date").withColumn("_fivetran_deleted", F.lit("no"))
        df.write.parquet(f"{bad}/{t}.parquet")
    failing = {(r.table_name, r.column_name) for r in raw_schema_check(spark, bad).where("not passed").collect()}
    assert failing == {("segment", "departure_date"), ("segment", "_fivetran_deleted")}
    with pytest.raises(RawSchemaError):
        assert_raw_schema(spark, bad)


def test_raw_tables_set_up_the_session_for_wide_tables(spark, small_dir):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    read_raw(spark, small_dir, "booking")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) == 8000
