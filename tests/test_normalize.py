import pytest

from quaylake.operators import normalize as nz

from .compare import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_berthing_normalize_matches_sql(spark, data_root, folder):
    f = f"{data_root}/{folder}"
    assert_same(nz.berthing_normalize(spark, f), duck(f), nz.BERTHING_NORMALIZE_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cargo_normalize_matches_sql(spark, data_root, folder):
    f = f"{data_root}/{folder}"
    assert_same(nz.cargo_normalize(spark, f), duck(f), nz.CARGO_NORMALIZE_SQL)
