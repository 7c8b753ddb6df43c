from quaylake.operators import network

from .compare import duck


def _pairs(con):
    return con.execute("SELECT origem, destino, vl_peso_carga_bruta FROM cargo_fact").fetchall()


def test_components_match_union_find(spark, sf_mid):
    rows = _pairs(duck(sf_mid))
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, _ in rows:
        for c in (a, b):
            if c is not None:
                parent.setdefault(c, c)
        if a is not None and b is not None and a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {c: find(c) for c in parent}
    members = {}
    for c, r in comp.items():
        members.setdefault(r, []).append(c)
    want = {c: (min(members[r]), len(members[r])) for c, r in comp.items()}
    got = {r["code"]: (r["component"], r["component_size"])
           for r in network.port_network_components(spark, sf_mid).collect()}
    assert got == want


def test_rank_matches_power_iteration(spark, sf_mid):
    w = {}
    for a, b, x in _pairs(duck(sf_mid)):
        if a is not None and b is not None and a != b and x is not None and x > 0:
            w[(a, b)] = w.get((a, b), 0.0) + x
    nodes = sorted({a for a, _ in w} | {b for _, b in w})
    n = len(nodes)
    out = {}
    for (a, b), x in w.items():
        out[a] = out.get(a, 0.0) + x
    r = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(r[v] for v in nodes if v not in out)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for (a, b), x in w.items():
            new[b] += 0.85 * r[a] * x / out[a]
        r = new
    got = {row["code"]: row["rank"] for row in network.port_network_rank(spark, sf_mid).collect()}
    assert set(got) == set(r)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[v]) < 1e-9


def test_a_long_chain_is_one_component(spark):
    codes = [f"P{i:04d}" for i in range(225)]
    nodes = spark.createDataFrame([(c,) for c in codes + ["LONE"]], "code string")
    chain = [(a, b) for a, b in zip(codes, codes[1:])]
    edges = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src string, dst string")
    got = {(r["component"], r["component_size"]) for r in network.components(nodes, edges).collect()}
    assert got == {("P0000", 225), ("LONE", 1)}
