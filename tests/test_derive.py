import datetime as dt

from pyspark.sql import functions as F

from tarmac.functions import derive
from tarmac.functions.keys import surrogate_key, version_id


def test_full_name_and_email_domain(spark):
    df = spark.createDataFrame([("Ana", None, "abc"), (None, "Lee", "x@Mail.COM"), ("A", "B", "a@b@c"),
                                ("A", "B", None)], "f string, l string, e string")
    got = df.select(derive.full_name("f", "l"), derive.email_domain("e")).collect()
    assert [tuple(r) for r in got] == [("Ana ", ""), (" Lee", "Mail.COM"), ("A B", "b"), ("A B", None)]


def test_ages_and_bands(spark):
    df = spark.createDataFrame([(dt.date(1990, 6, 1),), (dt.date(1990, 7, 2),), (dt.date(2026, 7, 1),),
                                (dt.date(2030, 1, 1),), (None,)], "b date")
    as_of = F.lit(dt.date(2026, 7, 1))
    rows = df.select(derive.age_completed_years("b", as_of).alias("a"),
                     derive.age_reversed_year_difference("b", as_of).alias("r")).collect()
    assert [(r.a, r.r) for r in rows] == [(36, -36), (35, -36), (0, 0), (-4, 4), (None, None)]
    ages = spark.createDataFrame([(a,) for a in [-3, 0, 1, 2, 11, 12, 17, 18, 24, 25, 34, 35, 54, 55, None]], "a long")
    bands = [r[0] for r in ages.select(derive.age_group("a")).collect()]
    assert bands == ["Infant", "Infant", "Infant", "Child", "Child", "Minor", "Minor", "Young Adult", "Young Adult",
                     "Adult", "Adult", "Middle Age", "Middle Age", "Senior", "Unknown"]


def test_booking_window_haul_and_region(spark):
    days = spark.createDataFrame([(d,) for d in [-5, -1, 1, 2, 7, 8, 30, 31, None]], "d long")
    got = [r[0] for r in days.select(derive.booking_window_category("d")).collect()]
    assert got == ["Last Minute"] * 3 + ["Short Notice"] * 2 + ["Standard"] * 2 + ["Advance"] * 2
    mins = spark.createDataFrame([(m,) for m in [180.0, 180.5, 420.0, 421.0, None]], "m double")
    assert [r[0] for r in mins.select(derive.haul_category("m")).collect()] == [
        "Short Haul", "Medium Haul", "Medium Haul", "Long Haul", "Long Haul"]
    cities = spark.createDataFrame([("London", "Paris"), ("Lima", "Quito"), ("Miami", "Mexico City"),
                                    ("london", "London"), ("São Paulo", "São Paulo"), (None, None)], "a string, b string")
    rows = cities.select(derive.route_type(derive.city_region("a"), derive.city_region("b")),
                         derive.city_region("b")).collect()
    assert [tuple(r) for r in rows] == [("Domestic", "Europe"), ("Domestic", "Other"), ("International", "Americas"),
                                        ("International", "Europe"), ("International", "Other"), ("Domestic", "Other")]


def test_seasonality(spark):
    df = spark.createDataFrame([(2, 1, 1, 1, 5), (0, 3, 3, 0, 6), (0, 0, 0, 0, 4), (2, 0, 0, 3, 5)],
                               "w long, sp long, su long, a long, t long")
    counts = [F.col(c) for c in ["w", "sp", "su", "a"]]
    rows = df.select(derive.is_seasonal(counts, F.col("t")), derive.peak_season(counts)).collect()
    assert [tuple(r) for r in rows] == [(False, "Winter"), (True, "Spring"), (False, "Winter"), (True, "Autumn")]


def test_keys(spark):
    df = spark.createDataFrame([("a", "b"), (None, None), ("a-b", "c")], "x string, y string")
    rows = df.select(surrogate_key("x", "y")).collect()
    import hashlib
    expect = [hashlib.md5(s.encode()).hexdigest() for s in
              ["a-b", "_dbt_utils_surrogate_key_null_-_dbt_utils_surrogate_key_null_", "a-b-c"]]
    assert [r[0] for r in rows] == expect
    ts = spark.createDataFrame([("P1", dt.datetime(2024, 1, 2, 3, 4, 5, 6))], "k string, t timestamp_ntz")
    assert ts.select(version_id("k", "t")).first()[0] == hashlib.md5(b"P1|2024-01-02 03:04:05.000006").hexdigest()
