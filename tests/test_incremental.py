import datetime as dt

from tarmac.config import RunContext
from tarmac.operators.joins import matching, not_matching

R1 = RunContext(dt.datetime(2025, 7, 1), "run-1")
R2 = RunContext(dt.datetime(2026, 7, 1), "run-2")


def test_matching_keeps_repeats_and_drops_nulls(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", 3), ("", 4)], "k string, v int")
    keys = spark.createDataFrame([("a",), ("a",), (None,), ("",)], "id string")
    assert sorted(map(tuple, matching(rows, "k", keys).collect())) == [("", 4), ("a", 1), ("a", 1)]
    assert matching(rows, "k", keys.limit(0)).count() == 0


def test_rows_without_a_key_stay_unshuffled_and_whole(spark):
    rows = spark.createDataFrame([(i % 50 if i % 7 else None, i) for i in range(300)], "k int, n int")
    keys = spark.createDataFrame([(3,), (9,), (None,), (77,)], "key int").checkpoint()
    expected = rows.join(keys.toDF("k"), "k", "left_anti").select("k", "n")
    got = not_matching(rows, "k", keys)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
