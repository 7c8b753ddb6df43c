import pytest
from pyspark.sql import functions as F

from quaylake.operators import normalize as nz
from quaylake.operators.upsert import as_fact
from quaylake.plans import loads
from quaylake.session import stored
from quaylake.specs import BERTHING, CARGO

from .compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_berthing_year_load(spark, data_root, folder):
    f = f"{data_root}/{folder}"
    assert_same(loads.berthing_year_load(spark, f), duck(f), loads.BERTHING_YEAR_LOAD_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cargo_year_load(spark, data_root, folder):
    f = f"{data_root}/{folder}"
    assert_same(loads.cargo_year_load(spark, f), duck(f), loads.CARGO_YEAR_LOAD_SQL)


def test_fact_create_keeps_rows(spark, sf_mid):
    assert_same(loads.fact_create(spark, sf_mid), duck(sf_mid), loads.FACT_CREATE_SQL)


def test_fact_create_on_empty_location(spark):
    store = loads.new_store(spark, "facts")
    store.create()
    for ds, n in ((BERTHING, 20), (CARGO, 11)):
        t = store.table(ds)
        assert t.count() == 0
        assert t.columns == ds.names


def test_year_to_silver_equals_normalize(spark, sf_mid):
    assert_same(loads.berthing_year_to_silver(spark, sf_mid), duck(sf_mid), nz.BERTHING_NORMALIZE_SQL)
    assert_same(loads.cargo_year_to_silver(spark, sf_mid), duck(sf_mid), nz.CARGO_NORMALIZE_SQL)


def test_silver_scan_reads_one_year(spark, sf_mid):
    df = loads.silver_scan(spark, sf_mid)
    assert_same(df, duck(sf_mid), loads.SILVER_SCAN_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_year" in plan and "= 2023" in plan


def test_staging_view_holds_last_batch(spark, sf_mid):
    df = loads.staging_view(spark, sf_mid)
    assert df.columns == CARGO.names
    assert_same(df, duck(sf_mid), loads.STAGING_VIEW_SQL)


def test_a_load_writes_only_the_blocks_of_its_keys(spark):
    """Ten blocks of ten keys; one block changes, one is new, and a broken write changes nothing."""
    name = loads.new_store(spark, "blocks")
    store = loads.FactStore(spark, name.root, name.db, block_keys=10)

    def cargo(ids, teu):
        rows = spark.range(1).select(F.explode(F.array([F.lit(i) for i in ids])).alias("id_carga"))
        return as_fact(rows.select("id_carga", *[F.lit(teu if c == "teu" else None).alias(c) for c in CARGO.names[1:]]), CARGO)

    def content():
        return {r["id_carga"]: r["teu"] for r in store.table(CARGO).collect()}

    store.create({CARGO.name: cargo(range(-10, 90), 1)})
    before, earlier = set(store.table(CARGO).inputFiles()), store.table(CARGO)
    want = {i: 1 for i in range(-10, 90)}
    assert len(before) == 10 and content() == want
    store.upsert(CARGO, stored(cargo([33, 38, 95], 2), "rows"))
    after = set(store.table(CARGO).inputFiles())
    assert len(before & after) == 9 and len(after - before) == 2
    assert content() == want | {33: 2, 38: 2, 95: 2}
    assert earlier.count() == 100  # a query planned before the load still reads the old rows
    first = store.first_rows(CARGO, [3, 9, -1])
    assert {r["id_carga"]: r["teu"] for r in first.collect()} == {i: 1 for i in [*range(-10, 0), *range(30, 40)]}
    assert "PartitionFilters: [block" in first._jdf.queryExecution().executedPlan().toString()

    broken = cargo([1, 2], 3).withColumn("origem", F.when(F.col("id_carga") == 2, F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception, match="stop"):
        store.publish(CARGO, broken)
    assert content() == want | {33: 2, 38: 2, 95: 2}
    # As in a new session, the catalog forgets the table but the lake keeps it.
    spark.sql(f"DROP VIEW {store.db}.{CARGO.fact_table}")
    store.create()
    assert set(store.table(CARGO).inputFiles()) == after
