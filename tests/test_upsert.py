import pytest

from quaylake.operators import joins
from quaylake.operators import upsert as up
from quaylake.session import stored

from .compare import assert_same, duck

CASES = [
    (up.merge_matched, up.MERGE_MATCHED_SQL),
    (up.merge_unmatched, up.MERGE_UNMATCHED_SQL),
    (up.berthing_upsert, up.BERTHING_UPSERT_SQL),
    (up.cargo_upsert, up.CARGO_UPSERT_SQL),
    (up.load_change_log, up.LOAD_CHANGE_LOG_SQL),
    (up.berthing_version_history, up.BERTHING_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    f = f"{data_root}/{folder}"
    assert_same(job(spark, f), duck(f), sql)


@pytest.mark.parametrize("branch", [up.matched_rows, up.unmatched_rows])
def test_many_keys_are_not_repeated(spark, monkeypatch, branch):
    """Key 1 is on most rows of the batch, and there are more keys than may be broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 5)
    monkeypatch.setattr(joins, "HOT_GROUPS", 10)
    source = stored(spark.range(200).selectExpr("CASE WHEN id < 120 THEN 1 WHEN id < 190 THEN id END AS k", "id AS v"), "rows")
    target = spark.range(150).selectExpr("id AS k")
    out = branch(target, source, "k")
    matched = branch is up.matched_rows
    assert sorted(r["v"] for r in out.collect()) == (list(range(150)) if matched else list(range(150, 200)))
    assert "Generate" not in out._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("branch", [up.matched_rows, up.unmatched_rows])
def test_keys_are_not_broadcast(spark, monkeypatch, branch):
    """Even tables that Spark takes for small: no broadcast but that of keys on many rows."""
    written = []
    monkeypatch.setattr(up, "stored", lambda df, label: written.append(df) or stored(df, label))
    source = stored(spark.range(200).selectExpr("id AS k"), "rows")
    out = branch(spark.range(150).selectExpr("id AS k"), source, "k")
    keys, rows = (df._jdf.queryExecution().executedPlan().toString() for df in (*written, out))
    assert "SortMergeJoin" in keys and "Broadcast" not in keys
    assert "SortMergeJoin" in rows
    assert sorted(r["k"] for r in out.collect()) == (list(range(150)) if branch is up.matched_rows else list(range(150, 200)))
