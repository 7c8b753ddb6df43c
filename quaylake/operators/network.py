"""The cargo flow network between port codes: connected components and a
weighted random-walk ranking, computed by iterating DataFrame joins and
aggregations until they converge. Every round's result is checkpointed in
the shared folder, so the plan of a round never grows with the round count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Workspace, checkpointed
from ..sources import tables



def undirected_edges(cargo: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs in both directions for rows whose two codes
    are set and differ. Distinct pairs are formed map-side first, so a code
    on many rows does not weigh on one task."""
    pairs = (cargo.where(F.col("origem").isNotNull() & F.col("destino").isNotNull()
                         & (F.col("origem") != F.col("destino")))
             .select(F.col("origem").alias("a"), F.col("destino").alias("b")).distinct())
    return (pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
            .unionByName(pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))).distinct())


def nodes(cargo: DataFrame) -> DataFrame:
    return (cargo.select(F.col("origem").alias("code")).unionByName(cargo.select(F.col("destino").alias("code")))
            .where(F.col("code").isNotNull()).distinct())


def roots(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """node, root: every node that occurs in `edges`, with the smallest node
    of its connected component.

    Alternates two steps on the edge list until it stops changing. First each
    node hands the smallest node of its neighbourhood to its larger
    neighbours, then to its smaller ones. Both keep components intact and
    shorten paths by a factor each round, so a chain of n nodes takes about
    log n rounds. There is no limit on rounds."""
    space = Workspace(edges.sparkSession, "components")
    now = space.store(edges.where(F.col(a) != F.col(b))
                      .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "round-0")
    mark, i = _edge_mark(now), 0
    while True:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = space.store(both.where(F.col("v") > F.col("u")).join(least, "u")
                            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), f"half-{i}")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        nxt = space.store(large.join(least, "u").where(F.col("v") != F.col("m"))
                          .select(F.col("v").alias("u"), F.col("m").alias("v"))
                          .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), f"round-{i + 1}")
        new_mark = _edge_mark(nxt)
        space.drop(f"half-{i}")
        space.drop(f"round-{i}")
        now, i = nxt, i + 1
        if new_mark == mark:
            break
        mark = new_mark
    found = now.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return found.unionByName(now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _edge_mark(edges: DataFrame) -> tuple:
    """Number of edges and a hash of the whole set, to tell two sets apart."""
    h = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.cast("decimal(20,0)"))).first())


def components(node_df: DataFrame, edges: DataFrame) -> DataFrame:
    """code, component (smallest code of its component) and component_size;
    codes without edges are components of their own."""
    labels = (node_df.join(roots(edges).withColumnRenamed("node", "code"), "code", "left")
              .select("code", F.coalesce("root", "code").alias("component")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("code", "component", "component_size")


def port_network_components_df(cargo: DataFrame) -> DataFrame:
    return components(nodes(cargo), undirected_edges(cargo))


def port_network_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the network of cargo origins and destinations."""
    return port_network_components_df(tables.cargo_fact(spark, folder))


def weighted_edges(cargo: DataFrame) -> DataFrame:
    """src, dst, w: positive gross weight summed per directed pair of distinct codes."""
    return (cargo.where(F.col("origem").isNotNull() & F.col("destino").isNotNull()
                        & (F.col("origem") != F.col("destino")) & (F.col("vl_peso_carga_bruta") > 0))
            .groupBy(F.col("origem").alias("src"), F.col("destino").alias("dst"))
            .agg(F.sum("vl_peso_carga_bruta").alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_rounds: int = 200) -> DataFrame:
    """code, rank: the stationary weighted random walk with teleport
    (1 - damping) / N and dangling nodes spreading their rank evenly. Raises
    when the ranks have not settled after `max_rounds`."""
    edges = edges.transform(checkpointed)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_total"))
    share = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_total")).alias("p"))
             .transform(checkpointed))
    node_df = (edges.select(F.col("src").alias("code")).unionByName(edges.select(F.col("dst").alias("code")))
               .distinct())
    node_df = node_df.join(out_w.select(F.col("src").alias("code"), F.lit(True).alias("has_out")), "code", "left") \
        .transform(checkpointed)
    n = node_df.count()
    if n == 0:
        return node_df.select("code", F.lit(0.0).alias("rank"))
    ranks = node_df.select("code", "has_out", F.lit(1.0 / n).alias("rank")).transform(checkpointed)
    dangling = ranks.where(F.col("has_out").isNull()).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        inflow = (share.join(ranks.select(F.col("code").alias("src"), "rank"), "src")
                  .groupBy(F.col("dst").alias("code")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = (ranks.select("code", "has_out", F.col("rank").alias("old")).join(inflow, "code", "left")
               .select("code", "has_out", "old",
                       (F.lit((1 - damping) / n) + F.lit(damping)
                        * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"))
               .transform(checkpointed))
        # One job gives both the change of this round and the next round's
        # rank mass on nodes without outgoing edges.
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(F.col("has_out").isNull(), F.col("rank"))).alias("dangling")).first()
        ranks, dangling = new.drop("old"), stats["dangling"] or 0.0
        if stats["delta"] < tol:
            return ranks.select("code", "rank")
    raise RuntimeError(f"ranks still changed by {stats['delta']:.3g} after {max_rounds} rounds")


def port_network_rank_df(cargo: DataFrame) -> DataFrame:
    return pagerank(weighted_edges(cargo))


def port_network_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted random-walk importance of port codes in the cargo flow network."""
    return port_network_rank_df(tables.cargo_fact(spark, folder))
