import pytest
from pyspark.sql import functions as F

from barforge.functions import finite_double, integer_long, interval_seconds, ms_to_seconds, time_bucket


def test_finite_numbers(spark):
    texts = ["1", "-2.5", "+3e2", "1.5E-3", "", "NaN", "Infinity", "abc", "1e999", ".5", "1.", None, " 1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(finite_double(F.col("t"))).collect()]
    assert got == [1.0, -2.5, 300.0, 0.0015, None, None, None, None, None, None, None, None, None]


def test_integers(spark):
    df = spark.createDataFrame([("1772413200000",), ("1.5",), ("",), ("99999999999999999999",), (None,)], "t string")
    got = [r[0] for r in df.select(integer_long(F.col("t"))).collect()]
    assert got == [1772413200000, None, None, None, None]


def test_time_bucket_floors_toward_minus_infinity(spark):
    df = spark.createDataFrame([(0,), (299,), (300,), (-1,), (3599,), (3600,)], "t long")
    got = [r[0] for r in df.select(time_bucket(F.col("t"), 300)).collect()]
    assert got == [0, 0, 300, -300, 3300, 3600]
    ms = spark.createDataFrame([(1999,), (-1,)], "t long")
    assert [r[0] for r in ms.select(ms_to_seconds(F.col("t"))).collect()] == [1, -1]


def test_interval_names():
    assert interval_seconds("5m") == 300 and interval_seconds("1h") == 3600 and interval_seconds("1d") == 86400
    with pytest.raises(ValueError):
        interval_seconds("7x")
