import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quaylake.operators import joins, prefix


@pytest.fixture()
def sides(spark):
    # One hot key (1) on most rows, a NULL key and a key missing on the small side.
    big = spark.createDataFrame([(i, 1 if i % 4 else (2 if i % 3 else None)) for i in range(400)] + [(999, 7)],
                                "row long, k int")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (5, "e")], "k int, v string")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_fallback_equals_broadcast(sides, how):
    big, small = sides
    direct = sorted(joins.lookup_join(big, small, "k", how=how, small_rows=3).collect(), key=str)
    salted = sorted(joins.lookup_join(big, small, "k", how=how, small_rows=10**9, salt_source="row").collect(),
                    key=str)
    assert salted == direct and len(direct) > 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_repeated_small_side_is_not_broadcast(sides, how):
    plan = joins.lookup_join(*sides, "k", how=how, small_rows=10**9, salt_source="row")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_running_total_equals_window(spark):
    rows = [(g, t, (t * 7 + len(g)) % 5 - 2) for g in ("hot", "b", "c") for t in range(0, 300 if g == "hot" else 20)]
    df = spark.createDataFrame(rows, "g string, t int, d long")
    got = sorted(prefix.running_total(df, "g", "t", "d", "run", n_slices=6).select("g", "t", "run").collect())
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = sorted(df.withColumn("run", F.sum("d").over(w)).select("g", "t", "run").collect())
    assert got == want
