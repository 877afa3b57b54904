import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.functions import parsing


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_dates_accept_dash_and_slash_real_days_only(spark):
    df = one_column(spark, ["2024-03-05", "2024/03/05", "2024-02-30", "2024", "31/12/2024", "", "N/A",
                            "2024-1-01", " 2024-01-01", "0000-00-00", "2024-13-01", None, "2024-03/05"])
    got = [r[0] for r in df.select(parsing.lenient_date(F.col("v"))).collect()]
    assert got == [dt.date(2024, 3, 5), dt.date(2024, 3, 5)] + [None] * 11


def test_amounts_round_half_away_from_zero_to_three_places(spark):
    df = one_column(spark, ["12.3456", " 99.90 ", "-1.0005", "1,234.50", "n/a", "", "12.3.4", "7", "+5", "0.0004999"])
    got = [r[0] for r in df.select(parsing.lenient_decimal(F.col("v"))).collect()]
    assert got == [Decimal("12.346"), Decimal("99.900"), Decimal("-1.001"), None, None, None, None,
                   Decimal("7.000"), None, Decimal("0.000")]


def test_numeric_amounts_are_rounded_too(spark):
    df = one_column(spark, [102.73, -3.0, None], "double")
    got = [r[0] for r in df.select(parsing.lenient_decimal(F.col("v"), df.schema["v"].dataType)).collect()]
    assert got == [Decimal("102.730"), Decimal("-3.000"), None]


def test_boarding_group_integers(spark):
    df = one_column(spark, ["3", " 3", "2.0", "-1", "0", "A", "PRE", "", "2.5", "-2.5", "+4", None])
    got = [r[0] for r in df.select(parsing.lenient_int(F.col("v"))).collect()]
    assert got == [3, 3, 2, -1, 0, None, None, None, 3, -3, 4, None]


def test_times_of_day(spark):
    df = one_column(spark, ["08:05", "8:05", "08:05:09", "23:59:59", "25:00", "24:61", "7:5", "noon", "", None, "12:60"])
    got = [r[0] for r in df.select(parsing.lenient_time_of_day(F.col("v"))).collect()]
    assert got == ["08:05:00", "08:05:00", "08:05:09", "23:59:59"] + [None] * 7
