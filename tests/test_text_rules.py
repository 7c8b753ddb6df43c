import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaylake.functions import text, timeparts


@pytest.mark.parametrize("line,fields", [
    (";B;C", [None, "B", "C"]),
    ('";";B;"x""y"', [";", "B", 'x"y']),
    ('"";;"a;b";', [None, None, "a;b", None]),
    ("a;b;", ["a", "b", None]),
    (' a ;"b" ;c', [" a ", '"b" ', "c"]),
    ('x;"unclosed;y', ["x", '"unclosed', "y"]),
    ("", [None]),
])
def test_split_fields(spark, line, fields):
    got = spark.createDataFrame([(line,)], "line string").select(text.split_fields(F.col("line"))).first()[0]
    assert got == fields


def test_header_names_strip_bom_and_cr(spark):
    df = spark.createDataFrame([("\ufeffA;\"B\";C\r",)], "line string")
    assert df.select(text.header_names(F.col("line"))).first()[0] == ["A", "B", "C"]


def test_strip_cr_removes_only_one(spark):
    df = spark.createDataFrame([("a\r\r",), ("b\r",), ("c",)], "line string")
    assert [r[0] for r in df.select(text.strip_cr(F.col("line"))).collect()] == ["a\r", "b", "c"]


def _encode(field: str) -> str:
    if ";" in field or '"' in field:
        return '"' + field.replace('"', '""') + '"'
    return field


records = st.lists(st.lists(st.text(alphabet='ab ;"\r', max_size=6), min_size=1, max_size=6),
                   min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records)
def test_fields_round_trip(spark, rows):
    lines = [(i, ";".join(_encode(f) for f in fields)) for i, fields in enumerate(rows)]
    df = spark.createDataFrame(lines, "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", text.split_fields(F.col("line")).alias("f")).collect()}
    for i, fields in enumerate(rows):
        assert got[i] == [f if f != "" else None for f in fields], (lines[i], got[i])


def test_a_very_long_quoted_field_is_one_value(spark):
    long = "x;" * 100_000
    got = spark.createDataFrame([(f'a;"{long}";b',)], "line string").select(text.split_fields(F.col("line"))).first()[0]
    assert got == ["a", long, "b"]


def test_a_mistyped_year_gives_a_long_stay(spark):
    row = spark.sql("SELECT timestamp_ntz'0202-01-01 00:00:00' a, timestamp_ntz'2022-01-01 06:00:00' b")
    got = row.select(timeparts.hours_between(F.col("a"), F.col("b"))).first()[0]
    assert got == ((dt.datetime(2022, 1, 1, 6) - dt.datetime(202, 1, 1)).total_seconds()) / 3600
