from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quaylake.operators import upsert as up
from quaylake.specs import Column, Dataset

TOY = Dataset(name="toy", fact_table="toy_fact", key="k", archive_marker="Toy",
              columns=(Column("K", "k", "int"), Column("V", "v", "string", 10)))

rows = st.lists(st.tuples(st.integers(0, 20), st.one_of(st.none(), st.text("ab", max_size=3))),
                max_size=12)


def _df(spark, pairs):
    return spark.createDataFrame(pairs, "k int, v string")


def _as_dict(df):
    return {r["k"]: r["v"] for r in df.collect()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=rows, source=rows)
def test_upsert_is_a_dictionary_update(spark, target, source):
    target = list({k: v for k, v in target}.items())
    t = _df(spark, target)
    s = _df(spark, source)
    result = up.upsert(t, s, TOY)
    keys = [k for k, _ in source]
    if len(keys) != len(set(keys)):
        assert sorted(_as_dict(result).items()) == sorted(dict(target).items())
        return
    expected = dict(target)
    expected.update(dict(source))
    got = result.collect()
    assert len(got) == len(expected)
    assert _as_dict(result) == expected
    again = up.upsert(result, s, TOY)
    assert _as_dict(again) == expected


def test_null_source_key_leaves_target(spark):
    t = _df(spark, [(1, "a")])
    s = _df(spark, [(None, "x"), (2, "b")])
    assert _as_dict(up.upsert(t, s, TOY)) == {1: "a"}


def test_empty_sides(spark):
    t = _df(spark, [(1, "a")])
    empty = _df(spark, [])
    assert _as_dict(up.upsert(t, empty, TOY)) == {1: "a"}
    assert _as_dict(up.upsert(empty, t, TOY)) == {1: "a"}


def test_null_overwrites_value(spark):
    t = _df(spark, [(1, "a"), (2, "b")])
    s = _df(spark, [(2, None), (3, "c")])
    assert _as_dict(up.upsert(t, s, TOY)) == {1: "a", 2: None, 3: "c"}
