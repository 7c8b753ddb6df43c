import datetime as dt

import pytest
from pyspark.sql import functions as F

from quaylake.operators import stays

from .compare import assert_same, duck

CASES = [
    (stays.berth_occupancy_daily, stays.BERTH_OCCUPANCY_DAILY_SQL),
    (stays.concurrent_berthings_peak, stays.CONCURRENT_BERTHINGS_PEAK_SQL),
    (stays.berth_overlap_conflicts, stays.BERTH_OVERLAP_CONFLICTS_SQL),
    (stays.berth_congestion_wait, stays.BERTH_CONGESTION_WAIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    f = f"{data_root}/{folder}"
    assert_same(job(spark, f), duck(f), sql)


def _fact(spark, rows):
    cols = "id_atracacao bigint, id_berco string, porto_atracacao string, data_atracacao timestamp_ntz, data_desatracacao timestamp_ntz"
    return spark.createDataFrame(rows, cols)


def test_peak_touching_stays_do_not_overlap(spark):
    t = dt.datetime
    df = _fact(spark, [(1, "B", "P", t(2024, 1, 1, 0), t(2024, 1, 1, 5)),
                       (2, "B", "P", t(2024, 1, 1, 5), t(2024, 1, 1, 9)),
                       (3, "C", "P", t(2024, 1, 1, 6), t(2024, 1, 1, 7)),
                       (4, "C", None, t(2024, 1, 1, 6), t(2024, 1, 1, 7))])
    got = {r["porto_atracacao"]: (r["peak"], r["first_at"]) for r in stays.concurrent_berthings_peak_df(df).collect()}
    assert got == {"P": (2, t(2024, 1, 1, 6)), None: (1, t(2024, 1, 1, 6))}
    pairs = [(p["id_berco"], p["id_a"], p["id_b"], p["overlap_hours"])
             for p in stays.berth_overlap_conflicts_df(df).collect()]
    assert pairs == [("C", 3, 4, 1.0)]


def test_occupancy_splits_midnight(spark):
    t = dt.datetime
    df = _fact(spark, [(1, "B", "P", t(2024, 1, 1, 22), t(2024, 1, 3, 0)),
                       (2, "B", "P", t(2024, 1, 1, 23), t(2024, 1, 2, 1))])
    got = {(r["day"].isoformat()): (r["occupied_hours"], r["n_stays"])
           for r in stays.berth_occupancy_daily_df(df).collect()}
    assert got == {"2024-01-01": (3.0, 2), "2024-01-02": (25.0, 2)}
    pairs = stays.berth_overlap_conflicts_df(df).collect()
    assert [(p["id_a"], p["id_b"], p["overlap_hours"]) for p in pairs] == [(1, 2, 2.0)]


def test_overlaps_of_very_long_stays(spark):
    t = dt.datetime
    # Stay 1 has a mistyped year; 2 and 3 lie inside it, 4 starts when it ends.
    df = _fact(spark, [(1, "B", "P", t(202, 1, 1), t(2024, 1, 10)),
                       (2, "B", "P", t(2023, 12, 31), t(2024, 1, 3)),
                       (3, "B", "P", t(1969, 12, 31, 12), t(1970, 1, 1, 12)),
                       (4, "B", "P", t(2024, 1, 10), t(2024, 1, 11))])
    pairs = [(p["id_a"], p["id_b"], p["overlap_hours"]) for p in stays.berth_overlap_conflicts_df(df).collect()]
    assert sorted(pairs) == [(1, 2, 72.0), (1, 3, 24.0)]


def test_no_stay_has_no_overlaps(spark):
    assert stays.berth_overlap_conflicts_df(_fact(spark, [])).isEmpty()


def test_waits_for_an_occupied_berth(spark):
    """Two overlapping stays block hours 2 to 8; a wait from 0 to 10 is blocked for six of its ten hours."""
    def at(hour):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour)

    rows = [("B", "P", None, at(2), at(6)), ("B", "P", None, at(4), at(8)), ("B", "P", at(0), at(10), None),
            ("B", None, at(8), at(9), None), ("C", "P", at(0), at(5), at(7)), (None, "P", at(0), at(5), at(7)), ("B", "P", at(5), at(5), None)]
    df = spark.createDataFrame(rows, "id_berco string, porto_atracacao string, data_chegada timestamp_ntz, "
                                     "data_atracacao timestamp_ntz, data_desatracacao timestamp_ntz")
    got = stays.berth_congestion_wait_df(df.withColumn("id_atracacao", F.monotonically_increasing_id())).collect()
    assert sorted(map(tuple, got), key=str) == [("P", 2, 1, 15.0, 6.0, 0.4), (None, 1, 0, 1.0, 0.0, 0.0)]
