import io
import zipfile

import pandas as pd
import pytest

from quaylake.plans import all_years, loads


from .compare import assert_same, duck


def _archive_lines(con):
    """Lines of every readable archive member, unzipped in plain Python."""
    rows = []
    for path, content in con.execute("SELECT path, content FROM port_archives").fetchall():
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            texts = [(i.filename, zf.read(i).decode("utf-8")) for i in zf.infolist() if not i.is_dir()]
        except Exception:
            continue
        name = path.rsplit("/", 1)[-1]
        dataset = "atracacao" if "Atracacao" in name else "carga"
        for member, text in texts:
            lines = text.split("\n")
            if text.endswith("\n"):
                lines.pop()
            for i, ln in enumerate(lines, 1):
                rows.append((dataset, f"{path}!{member}", int(name[:4]), i, ln[:-1] if ln.endswith("\r") else ln))
    return pd.DataFrame(rows, columns=["dataset", "file_path", "batch_year", "line_no", "line"])


def _with_archive_text(folder):
    con = duck(folder)
    arch = _archive_lines(con)
    con.register("arch", arch)
    for ds, table in (("atracacao", "berthing_lines"), ("carga", "cargo_lines")):
        con.execute(f"""CREATE OR REPLACE VIEW all_{table} AS
            SELECT file_path, batch_year, line_no, line FROM {table}
            WHERE batch_year NOT IN (SELECT batch_year FROM arch WHERE dataset = '{ds}')
            UNION ALL SELECT file_path, batch_year, line_no, line FROM arch WHERE dataset = '{ds}'""")
    return con


def _sql(sql):
    return sql.replace("berthing_lines", "all_berthing_lines").replace("cargo_lines", "all_cargo_lines")


@pytest.fixture(scope="module")
def run_mid(spark, sf_mid):
    return all_years.run(spark, sf_mid)


def test_multi_year_load_berthings(run_mid, sf_mid):
    store, _ = run_mid
    assert_same(store.table(all_years.BERTHING), _with_archive_text(sf_mid), _sql(loads.BERTHING_YEAR_LOAD_SQL))


def test_multi_year_load_cargo(run_mid, sf_mid):
    store, _ = run_mid
    assert_same(store.table(all_years.CARGO), _with_archive_text(sf_mid), _sql(loads.CARGO_YEAR_LOAD_SQL))


def test_report_stages(run_mid):
    _, rep = run_mid
    rows = {(r["dataset"], r["batch_year"], r["stage"]): r for r in rep.collect()}
    assert rows[("atracacao", 2020, "fetch")]["status"] == "failed"
    assert rows[("carga", 2020, "fetch")]["status"] == "failed"
    assert rows[("atracacao", 2024, "fetch")]["status"] == "ok"
    for (ds, year, stage), r in rows.items():
        assert (r["error"] is None) == (r["status"] == "ok")
        if stage == "apply":
            check = rows[(ds, year, "check")]
            assert (r["status"] == "ok") == (check["n_rows"] == 0)
            assert r["n_rows"] == (rows[(ds, year, "silver")]["n_rows"] if r["status"] == "ok" else 0)


def test_second_run_changes_nothing(spark, run_mid, sf_mid):
    store, _ = run_mid
    before_b = sorted(store.table(all_years.BERTHING).collect())
    before_c = store.table(all_years.CARGO).count()
    all_years.load_all_years(spark, all_years.RunInputs.from_folder(spark, sf_mid), store)
    assert sorted(store.table(all_years.BERTHING).collect()) == before_b
    assert store.table(all_years.CARGO).count() == before_c


def test_missing_archive_keeps_earlier_bronze(spark, run_mid, sf_mid):
    from pyspark.sql import functions as F
    store, _ = run_mid
    before = sorted(store.table(all_years.BERTHING).collect())
    inputs = all_years.RunInputs.from_folder(spark, sf_mid)
    # The same run again, now with every archive missing from the store.
    inputs.store = inputs.store.where(F.lit(False))
    out = all_years.load_all_years(spark, inputs, store)
    statuses = {r["status"] for r in out["landing"].collect()}
    assert statuses == {"missing"}
    assert sorted(store.table(all_years.BERTHING).collect()) == before
    assert any(o.batch_year == 2024 and o.applied for o in out["outcomes"] if o.dataset == "atracacao")
