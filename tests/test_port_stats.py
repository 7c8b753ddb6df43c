import pytest

from quaylake.operators import port_stats as ps

from .compare import assert_same, duck

CASES = [
    (ps.port_monthly_berthings, ps.PORT_MONTHLY_BERTHINGS_SQL),
    (ps.berth_dwell_stats, ps.BERTH_DWELL_STATS_SQL),
    (ps.waiting_time_stats, ps.WAITING_TIME_STATS_SQL),
    (ps.open_berthings, ps.OPEN_BERTHINGS_SQL),
    (ps.berthing_time_anomalies, ps.BERTHING_TIME_ANOMALIES_SQL),
    (ps.cargo_tonnage_by_port_month, ps.CARGO_TONNAGE_BY_PORT_MONTH_SQL),
    (ps.cargo_by_nature_direction, ps.CARGO_BY_NATURE_DIRECTION_SQL),
    (ps.teu_by_port_year, ps.TEU_BY_PORT_YEAR_SQL),
    (ps.top_commodities_by_weight, ps.TOP_COMMODITIES_BY_WEIGHT_SQL),
    (ps.origin_destination_flows, ps.ORIGIN_DESTINATION_FLOWS_SQL),
    (ps.navigation_type_share, ps.NAVIGATION_TYPE_SHARE_SQL),
    (ps.port_growth_yoy, ps.PORT_GROWTH_YOY_SQL),
    (ps.port_rank_in_region, ps.PORT_RANK_IN_REGION_SQL),
    (ps.cargo_per_berthing, ps.CARGO_PER_BERTHING_SQL),
    (ps.nature_port_pivot, ps.NATURE_PORT_PIVOT_SQL),
    (ps.tonnage_rollup, ps.TONNAGE_ROLLUP_SQL),
    (ps.tonnage_ytd, ps.TONNAGE_YTD_SQL),
    (ps.cargo_weight_outliers, ps.CARGO_WEIGHT_OUTLIERS_SQL),
    (ps.approx_distinct_commodities, ps.APPROX_DISTINCT_COMMODITIES_SQL),
    (ps.approx_top_commodities, ps.APPROX_TOP_COMMODITIES_SQL),
    (ps.port_call_turnaround, ps.PORT_CALL_TURNAROUND_SQL),
    (ps.commodity_mix_shift, ps.COMMODITY_MIX_SHIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_sql_on_odd_rows(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    assert_same(job(spark, folder), duck(folder), sql)


def test_distinct_commodities_sketch_within_five_percent(spark, sf_mid):
    exact = {r[0]: r[1] for r in duck(sf_mid).execute(ps.APPROX_DISTINCT_COMMODITIES_SQL).fetchall()}
    from quaylake.sources import tables
    est = ps.approx_distinct_commodities_df(tables.cargo_fact(spark, sf_mid),
                                            tables.berthing_fact(spark, sf_mid), sketch=True)
    got = {r[0]: r[1] for r in est.collect()}
    assert got.keys() == exact.keys()
    for port, n in exact.items():
        assert abs(got[port] - n) <= 0.05 * n


def test_dwell_percentiles_within_rank_error(spark, sf_mid):
    import math
    con = duck(sf_mid)
    dwells = {}
    for port, d in con.execute(
            "SELECT porto_atracacao, (epoch(data_desatracacao) - epoch(data_atracacao)) / 3600.0 "
            "FROM berthing_fact WHERE data_atracacao IS NOT NULL AND data_desatracacao IS NOT NULL").fetchall():
        dwells.setdefault(port, []).append(d)
    rows = ps.approx_dwell_percentiles(spark, sf_mid).collect()
    assert len(rows) == len(dwells)
    for r in rows:
        values = sorted(dwells[r["porto_atracacao"]])
        n = len(values)
        assert r["n"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = max(1, math.floor((p - 0.01) * n))
            hi = min(n, math.ceil((p + 0.01) * n))
            allowed = values[lo - 1:hi]
            assert any(math.isclose(v, a, abs_tol=1e-9) for a in allowed), (r, p)
