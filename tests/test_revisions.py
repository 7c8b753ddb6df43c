import io
import zipfile

import pytest

from quaylake.plans import archive_load, loads, revisions
from quaylake.sources import lake
from quaylake.specs import BERTHING, CARGO

from .compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tonnage_revisions(spark, data_root, folder):
    f = f"{data_root}/{folder}"
    assert_same(revisions.tonnage_revisions(spark, f), duck(f), revisions.TONNAGE_REVISIONS_SQL)


def test_comma_weights(spark):
    header = ";".join(CARGO.raw_headers)
    # Cargo lines made up for the test: key and weight, in two yearly files.
    weights = {2021: {1: "12,5", 2: " 1.234,56 ", 3: "1,234.56", 4: "1,2,3", 5: "7.5", 6: "8,5"}, 2022: {6: "9", 7: ",5"}}
    lines = [(f"f{y}", y, i, text) for y, rows in weights.items()
             for i, text in enumerate([header] + [f"{k};;;;;;;;;;{w}" for k, w in rows.items()], 1)]
    got = revisions.comma_weights(
        spark.createDataFrame(lines, "file_path string, batch_year int, line_no long, line string"), [2021, 2022])
    assert sorted(map(tuple, got.collect())) == [
        (1, 2021, "12,5", 12.5), (2, 2021, " 1.234,56 ", 1234.56), (7, 2022, ",5", 0.5)]


def cargo(spark, rows):
    """Silver cargo rows from (batch_year, id_carga, teu)."""
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "batch_year int, id_carga int, teu int")
    return df.select("batch_year", *[F.col(c.name) if c.name in df.columns
                                     else F.lit(None).cast("double" if c.kind == "double" else c.kind).alias(c.name)
                                     for c in CARGO.columns])


def test_an_older_year_arriving_last_keeps_newer_rows(spark):
    store = loads.new_store(spark, "redelivery")
    stored = cargo(spark, [(0, 1, 100), (0, 2, 100), (0, 3, 100), (0, 4, 100)]).drop("batch_year")
    store.create({CARGO.name: stored})
    lake.write_silver(cargo(spark, [(2022, 2, 22), (2022, 5, 22)]), store.root, CARGO, [2022])
    passed = lake.read_silver(spark, store.root, CARGO)
    store.upsert(CARGO, loads.winning_rows(passed, CARGO))
    for _ in range(2):
        revisions.load_redelivery(store, cargo(spark, [(2021, 2, 21), (2021, 3, 21), (2021, 6, 21)]), CARGO, [2021], [2022])
        got = {r["id_carga"]: r["teu"] for r in store.table(CARGO).collect()}
        assert got == {1: 100, 2: 22, 3: 21, 4: 100, 5: 22, 6: 21}


def test_chosen_years_from_a_folder_in_a_lasting_lake(spark, tmp_path):
    def zipped(name, rows, member="a.txt"):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as z:
            z.writestr(member, "\n".join([";".join(BERTHING.raw_headers)] + [f"{k};{v}" for k, v in rows]))
        (tmp_path / "zips" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "zips" / name).write_bytes(data.getvalue())

    # Archives made up for the test; the last one is cut short on purpose.
    zipped("north/2023Atracacao.zip", [(1, "old"), (2, "old")])
    zipped("south/2024Atracacao.zip", [(2, "new"), (3, "new")])
    (tmp_path / "zips" / "2024Carga.zip").write_bytes(b"PK")
    root = f"{tmp_path}/lake"

    def load(year):
        return archive_load.load_archive_years(spark, f"{tmp_path}/zips", root, [year])

    load(2023)
    # As in a new session, the catalog forgets the tables but the lake keeps them.
    store = loads.open_store(spark, root)
    spark.sql(f"DROP VIEW {store.db}.{BERTHING.fact_table}")
    for _ in range(2):
        load(2024)
        got = {r["id_atracacao"]: r["cd_tup"] for r in store.table(BERTHING).collect()}
        assert got == {1: "old", 2: "new", 3: "new"}
    assert spark.read.parquet(f"{root}/landing_errors").count() == 2
    assert spark.read.parquet(f"{root}/year_outcomes").where("applied").count() == 3

    # The archive comes again, its only member under another name and with other values.
    zipped("south/2024Atracacao.zip", [(2, "newer"), (4, "newer")], "b.txt")
    for _ in range(2):
        outcomes, report = archive_load.refresh_years(spark, f"{tmp_path}/zips", root, [2024, 2022])
        got = {r["id_atracacao"]: r["cd_tup"] for r in store.table(BERTHING).collect()}
        assert got == {1: "old", 2: "newer", 3: "new", 4: "newer"}
    rows = {(r["dataset"], r["batch_year"], r["stage"]): (r["status"], r["n_rows"]) for r in report.collect()}
    left_out = {"silver": ("skipped", 0), "check": ("skipped", 0), "apply": ("skipped", 0)}
    want = {("atracacao", 2022): {"fetch": ("missing", 0), **left_out}, ("carga", 2022): {"fetch": ("missing", 0), **left_out},
            ("carga", 2024): {"fetch": ("failed", 0), **left_out},
            ("atracacao", 2024): {"fetch": ("ok", 1), "silver": ("ok", 2), "check": ("ok", 0), "apply": ("ok", 2)}}
    assert rows == {(*key, stage): value for key, stages in want.items() for stage, value in stages.items()}
    assert spark.read.parquet(f"{root}/load_report").count() == 3 * 8 + 2 * 16


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_delivered_tonne_has_a_fate(spark, data_root, folder):
    f = f"{data_root}/{folder}"
    assert_same(revisions.cargo_weight_reconciliation(spark, f), duck(f), revisions.CARGO_WEIGHT_RECONCILIATION_SQL)


def test_undo_of_a_year_in_the_middle(spark):
    store = loads.new_store(spark, "undo")
    store.create({CARGO.name: cargo(spark, [(0, 1, 100), (0, 2, 100), (0, 3, 100)]).drop("batch_year")})

    def content():
        return {r["id_carga"]: r["teu"] for r in store.table(CARGO).collect()}

    def load(year, keys, loaded):
        revisions.load_redelivery(store, cargo(spark, [(year, k, year) for k in keys]), CARGO, [year], loaded)

    load(2021, [2, 5], [])
    load(2023, [3, 6], [2021])
    without = content()
    load(2022, [1, 2, 3, 5, 7], [2021, 2023])
    complete = content()
    assert complete == {1: 2022, 2: 2022, 3: 2023, 5: 2022, 6: 2023, 7: 2022}
    for _ in range(2):
        revisions.undo_cargo_year(store, 2022)
        assert content() == without
    load(2022, [1, 2, 3, 5, 7], [2021, 2023])
    assert content() == complete
