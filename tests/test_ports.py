import datetime as dt

import pytest

from quaylake.operators import ports

from .compare import assert_same, duck

CASES = [
    (ports.port_dimension, ports.PORT_DIMENSION_SQL),
    (ports.port_handling_rate, ports.PORT_HANDLING_RATE_SQL),
    (ports.withdrawn_berthings, ports.WITHDRAWN_BERTHINGS_SQL),
    (ports.port_code_directory, ports.PORT_CODE_DIRECTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, job, sql, folder):
    f = f"{data_root}/{folder}"
    assert_same(job(spark, f), duck(f), sql)


def test_spellings_of_one_port(spark):
    rows = [("Belém", "Belém", "PA", "Norte"), ("Belém ", "Belém", None, "Norte"), ("BELÉM", "", "PA", None),
            ("Belem", None, None, None), (" ", "X", "X", "X"), (None, "X", "X", "X")]
    got = ports.port_dimension_df(spark.createDataFrame(
        rows, "porto_atracacao string, municipio string, sigla_uf string, regiao_geografica string")).collect()
    assert sorted(map(tuple, got)) == [
        ("Belem", ["Belem"], 1, None, None, None),
        ("Belém", ["BELÉM", "Belém ", "Belém"], 3, "Belém", "PA", "Norte")]


def test_a_call_counts_once_in_each_class(spark):
    start = dt.datetime(2022, 1, 1)
    calls = spark.createDataFrame(
        [(1, "A", start, start + dt.timedelta(hours=10)), (2, "A", start, start), (3, "A", start, None)],
        "id_atracacao long, porto_atracacao string, data_atracacao timestamp_ntz, data_desatracacao timestamp_ntz")
    cargo = spark.createDataFrame(
        [(1, "bulk", 30.0, 1), (1, "bulk", 20.0, 1), (1, None, 5.0, 1), (1, "box", None, 1), (2, "bulk", 9.0, 1),
         (None, "bulk", 9.0, 1)], "id_atracacao long, natureza_carga string, vl_peso_carga_bruta double, teu int")
    got = ports.port_handling_rate_df(cargo, calls).collect()
    assert sorted(map(tuple, got), key=str) == [("A", "bulk", 1, 50.0, 10.0, 5.0), ("A", None, 1, 5.0, 10.0, 0.5)]
