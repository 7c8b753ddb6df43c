import pytest
from pyspark.sql import functions as F

from quaylake.functions import convert
from quaylake.operators import conversions as cv

from .compare import assert_same, duck

CASES = [
    (cv.cast_int, cv.CAST_INT_SQL),
    (cv.cast_double, cv.CAST_DOUBLE_SQL),
    (cv.parse_timestamp, cv.PARSE_TIMESTAMP_SQL),
    (cv.cast_failure_report, cv.CAST_FAILURE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    f = f"{data_root}/{folder}"
    assert_same(job(spark, f), duck(f), sql)


def test_on_error_fail_stops_on_bad_text(spark):
    from pyspark.sql import functions as F

    from quaylake.functions.convert import convert
    df = spark.createDataFrame([("12",), (None,), ("1,5",)], "raw string")
    assert [r[0] for r in df.select(convert(F.col("raw"), "int")).collect()] == [12, None, None]
    with pytest.raises(Exception, match="cannot convert to int"):
        df.select(convert(F.col("raw"), "int", on_error="fail")).collect()


def test_decimal_comma_and_odd_numbers(spark):
    from pyspark.sql import functions as F

    from quaylake.functions.convert import cast_double, cast_int, parse_timestamp
    df = spark.createDataFrame([(" 1.9 ", "1.234,56", "05/03/2022 08:09:10"), ("-2.5", "12,5", "5/3/2022 08:09:10"),
                                ("7.", "1e2", "31/02/2022 00:00:00"), ("1e2", "12.5", "05/03/2022 08:09:60"),
                                ("2147483648", "abc", " 05/03/2022 08:09:10")], "i string, d string, t string")
    got = df.select(cast_int(F.col("i")).alias("i"), cast_double(F.col("d")).alias("d"),
                    cast_double(F.col("d"), ",").alias("dc"), parse_timestamp(F.col("t")).alias("t")).collect()
    assert [r["i"] for r in got] == [1, -2, 7, None, None]
    assert [r["d"] for r in got] == [None, None, 100.0, 12.5, None]
    assert [r["dc"] for r in got] == [1234.56, 12.5, 100.0, 125.0, None]
    import datetime as dt
    assert [r["t"] for r in got] == [dt.datetime(2022, 3, 5, 8, 9, 10), None, None, None, None]


def test_times_are_matched_once(spark):
    """A pattern for every part of a time took most of the conversion of landed text."""
    one = spark.createDataFrame([("24/06/2021 19:48:59",)], "t string").select(convert.parse_timestamp(F.col("t")).alias("t"))
    assert str(one.first()["t"]) == "2021-06-24 19:48:59"
    plan = one._jdf.queryExecution().analyzed().toString()
    assert "regexp_extract" not in plan and plan.count("RLIKE") == 1
