import pytest

from quaylake.operators import constraints as cs
from quaylake.operators import landed_quality as lq
from quaylake.specs import CARGO

from .compare import assert_same, duck

CASES = [
    (cs.check_primary_key, cs.CHECK_PRIMARY_KEY_SQL),
    (cs.check_foreign_key, cs.CHECK_FOREIGN_KEY_SQL),
    (cs.check_length, cs.CHECK_LENGTH_SQL),
    (cs.berthing_batch_validate, cs.BERTHING_BATCH_VALIDATE_SQL),
    (cs.cargo_batch_validate, cs.CARGO_BATCH_VALIDATE_SQL),
    (lq.late_berthings, lq.LATE_BERTHINGS_SQL),
    (lq.duplicate_lines, lq.DUPLICATE_LINES_SQL),
    (lq.cross_year_keys, lq.CROSS_YEAR_KEYS_SQL),
    (lq.header_check, lq.HEADER_CHECK_SQL),
    (lq.cargo_without_berthing, lq.CARGO_WITHOUT_BERTHING_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    f = f"{data_root}/{folder}"
    assert_same(job(spark, f), duck(f), sql)


def test_a_clean_batch_has_an_empty_quarantine(spark, tmp_path):
    # Made up: one file with one valid row.
    header = ";".join(c.raw for c in CARGO.columns)
    lines = spark.createDataFrame([("f", 2021, 1, header), ("f", 2021, 2, "1" + ";" * (len(CARGO.columns) - 1))],
                                  "file_path string, batch_year int, line_no long, line string")
    parents = spark.createDataFrame([], "id_atracacao int")
    assert cs.validate_and_store(lines, CARGO, str(tmp_path), parents).count() == 0
