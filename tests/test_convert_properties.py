import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaylake.functions.convert import cast_double, cast_int, parse_timestamp


def int_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", t)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def double_rule(text, mark="."):
    if text is None:
        return None
    t = text.strip(" ")
    if mark == ",":
        t = t.replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def time_rule(text):
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y %H:%M:%S")
    except ValueError:
        return None


numbers = st.one_of(st.none(), st.text(alphabet="0123456789+-., e", max_size=12),
                    st.integers(-2**33, 2**33).map(str))
times = st.one_of(st.none(), st.text(alphabet="0123456789/: ", max_size=20),
                  st.datetimes(min_value=dt.datetime(1000, 1, 1)).map(lambda d: d.strftime("%d/%m/%Y %H:%M:%S")),
                  st.tuples(st.integers(0, 40), st.integers(0, 14), st.integers(1990, 2030), st.integers(0, 25),
                            st.integers(0, 61), st.integers(0, 61))
                  .map(lambda p: "%02d/%02d/%04d %02d:%02d:%02d" % p))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(numbers, min_size=1, max_size=60))
def test_numbers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    got = {r["i"]: r for r in df.select("i", cast_int(F.col("raw")).alias("n"), cast_double(F.col("raw")).alias("d"),
                                       cast_double(F.col("raw"), ",").alias("c")).collect()}
    for i, v in enumerate(values):
        assert got[i]["n"] == int_rule(v), v
        assert got[i]["d"] == double_rule(v), v
        assert got[i]["c"] == double_rule(v, ","), v


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(times, min_size=1, max_size=60))
def test_times_follow_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    got = {r["i"]: r["t"] for r in df.select("i", parse_timestamp(F.col("raw")).alias("t")).collect()}
    for i, v in enumerate(values):
        assert got[i] == time_rule(v), v
