"""Analytics over the berthing and cargo fact tables.

Ports, berths and codes are grouped exactly as stored (case, spaces and
Unicode form distinguish them; NULL is a group of its own). Time parts come
from the berthing's data_atracacao.

Scale notes. Cargo queries that need berthing columns first aggregate the
cargo per berthing (a partial aggregate, so a berthing with very many cargo
rows is combined map-side) and then join one row per berthing to the
berthing fact: the join is 1:1 on a unique key and cannot skew. Group-bys on
ports use Spark's partial aggregation, so a port holding a large share of
rows is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timeparts import hours_between
from ..sources import tables
from .joins import lookup_join, stored_small

PORT = "porto_atracacao"


def _berthing_times(berthing: DataFrame, *extra: str) -> DataFrame:
    """One row per berthing with a berthing time: id, year, month and extras."""
    return (berthing.where(F.col("data_atracacao").isNotNull())
            .select("id_atracacao", F.year("data_atracacao").alias("year"),
                    F.month("data_atracacao").alias("month"), *extra))


def cargo_per_berthing_totals(cargo: DataFrame, *by: str) -> DataFrame:
    """Cargo with a berthing id aggregated per (id_atracacao, *by): n (rows),
    weight (sum, NULL when all NULL) and teu (sum, NULL when all NULL)."""
    return (cargo.where(F.col("id_atracacao").isNotNull())
            .groupBy("id_atracacao", *by)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("vl_peso_carga_bruta").alias("weight"),
                 F.sum("teu").alias("teu")))


# ---------------------------------------------------------------- berthings

def port_monthly_berthings_df(berthing: DataFrame) -> DataFrame:
    b = berthing.where(F.col("data_atracacao").isNotNull())
    return (b.groupBy(PORT, F.year("data_atracacao").alias("year"),
                      F.month("data_atracacao").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_berthings"),
                 F.countDistinct("id_berco").alias("n_berths"),
                 F.count(F.when(F.col("data_desatracacao").isNull(), 1)).alias("n_open")))


def port_monthly_berthings(spark: SparkSession, folder: str) -> DataFrame:
    """Berthings, distinct berths used and still-open berthings per port and month."""
    return port_monthly_berthings_df(tables.berthing_fact(spark, folder))


PORT_MONTHLY_BERTHINGS_SQL = """
SELECT porto_atracacao, CAST(year(data_atracacao) AS INTEGER) AS year,
       CAST(month(data_atracacao) AS INTEGER) AS month,
       count(*) AS n_berthings, count(DISTINCT id_berco) AS n_berths,
       count(*) FILTER (WHERE data_desatracacao IS NULL) AS n_open
FROM berthing_fact WHERE data_atracacao IS NOT NULL
GROUP BY ALL
"""


def _dwell(berthing: DataFrame) -> DataFrame:
    return (berthing.where(F.col("data_atracacao").isNotNull() & F.col("data_desatracacao").isNotNull())
            .select(PORT, hours_between(F.col("data_atracacao"), F.col("data_desatracacao")).alias("dwell")))


def berth_dwell_stats_df(berthing: DataFrame) -> DataFrame:
    # The exact median is taken over (value, frequency) pairs: the state per
    # port is bounded by its number of distinct dwell values, not its rows.
    per_value = _dwell(berthing).groupBy(PORT, "dwell").agg(F.count(F.lit(1)).alias("k"))
    return (per_value.groupBy(PORT)
            .agg(F.sum("k").alias("n"),
                 (F.sum(F.col("dwell") * F.col("k")) / F.sum("k")).alias("avg_dwell_hours"),
                 F.percentile(F.col("dwell"), F.lit(0.5), F.col("k")).alias("median_dwell_hours"),
                 F.max("dwell").alias("max_dwell_hours")))


def berth_dwell_stats(spark: SparkSession, folder: str) -> DataFrame:
    """How long vessels stay berthed, per port: count, mean, median, maximum."""
    return berth_dwell_stats_df(tables.berthing_fact(spark, folder))


BERTH_DWELL_STATS_SQL = """
WITH d AS (
  SELECT porto_atracacao,
         (epoch(data_desatracacao) - epoch(data_atracacao)) / 3600.0 AS dwell
  FROM berthing_fact
  WHERE data_atracacao IS NOT NULL AND data_desatracacao IS NOT NULL)
SELECT porto_atracacao, count(*) AS n, avg(dwell) AS avg_dwell_hours,
       median(dwell) AS median_dwell_hours, max(dwell) AS max_dwell_hours
FROM d GROUP BY ALL
"""


def waiting_time_stats_df(berthing: DataFrame) -> DataFrame:
    w = (berthing.where(F.col("data_atracacao").isNotNull() & F.col("data_chegada").isNotNull())
         .select(PORT, F.year("data_atracacao").alias("year"),
                 hours_between(F.col("data_chegada"), F.col("data_atracacao")).alias("wait")))
    return (w.groupBy(PORT, "year")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("wait").alias("avg_wait_hours"),
                 F.avg(F.when(F.col("wait") > 24, 1.0).otherwise(0.0)).alias("share_over_24h")))


def waiting_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting between arrival and berthing, per port and year."""
    return waiting_time_stats_df(tables.berthing_fact(spark, folder))


WAITING_TIME_STATS_SQL = """
WITH w AS (
  SELECT porto_atracacao, CAST(year(data_atracacao) AS INTEGER) AS year,
         (epoch(data_atracacao) - epoch(data_chegada)) / 3600.0 AS wait
  FROM berthing_fact WHERE data_atracacao IS NOT NULL AND data_chegada IS NOT NULL)
SELECT porto_atracacao, year, count(*) AS n, avg(wait) AS avg_wait_hours,
       avg(CASE WHEN wait > 24 THEN 1.0 ELSE 0.0 END) AS share_over_24h
FROM w GROUP BY ALL
"""


def open_berthings_df(berthing: DataFrame, as_of: str = "2024-11-01 00:00:00") -> DataFrame:
    cut = F.lit(as_of).cast("timestamp_ntz")
    return (berthing.where(F.col("data_desatracacao").isNull() & F.col("data_atracacao").isNotNull())
            .select("id_atracacao", PORT, "data_atracacao",
                    hours_between(F.col("data_atracacao"), cut).alias("hours_open")))


def open_berthings(spark: SparkSession, folder: str) -> DataFrame:
    """Berthings without an unberthing time and their hours open at 2024-11-01."""
    return open_berthings_df(tables.berthing_fact(spark, folder))


OPEN_BERTHINGS_SQL = """
SELECT id_atracacao, porto_atracacao, data_atracacao,
       (epoch(TIMESTAMP '2024-11-01 00:00:00') - epoch(data_atracacao)) / 3600.0 AS hours_open
FROM berthing_fact WHERE data_desatracacao IS NULL AND data_atracacao IS NOT NULL
"""


def berthing_time_anomalies_df(berthing: DataFrame) -> DataFrame:
    problems = F.array_compact(F.array(
        F.when(F.col("data_atracacao") < F.col("data_chegada"), F.lit("berthed_before_arrival")),
        F.when(F.col("data_desatracacao") < F.col("data_atracacao"), F.lit("unberthed_before_berthed")),
        F.when(F.col("ano").isNotNull() & (F.col("ano") != F.year("data_atracacao")), F.lit("year_mismatch")),
    ))
    return (berthing.select("id_atracacao", F.array_sort(problems).alias("problems"))
            .where(F.size("problems") > 0))


def berthing_time_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Berthings whose arrival, berthing and unberthing times or year disagree."""
    return berthing_time_anomalies_df(tables.berthing_fact(spark, folder))


BERTHING_TIME_ANOMALIES_SQL = """
WITH p AS (
  SELECT id_atracacao, list_sort(list_filter([
      CASE WHEN data_atracacao < data_chegada THEN 'berthed_before_arrival' END,
      CASE WHEN data_desatracacao < data_atracacao THEN 'unberthed_before_berthed' END,
      CASE WHEN ano IS NOT NULL AND ano <> year(data_atracacao) THEN 'year_mismatch' END],
      lambda x: x IS NOT NULL)) AS problems
  FROM berthing_fact)
SELECT * FROM p WHERE len(problems) > 0
"""


def approx_dwell_percentiles_df(berthing: DataFrame) -> DataFrame:
    # percentile_approx keeps a bounded quantile summary per port and task
    # (accuracy 1000 gives rank error well within 1%).
    return (_dwell(berthing).groupBy(PORT)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("dwell", [0.5, 0.9, 0.99], 1000).alias("q"))
            .select(PORT, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def approx_dwell_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of dwell hours per port."""
    return approx_dwell_percentiles_df(tables.berthing_fact(spark, folder))


# -------------------------------------------------------------------- cargo

def cargo_tonnage_by_port_month_df(cargo: DataFrame, berthing: DataFrame) -> DataFrame:
    per = cargo_per_berthing_totals(cargo)
    joined = per.join(_berthing_times(berthing, PORT), "id_atracacao")
    return (joined.groupBy(PORT, "year", "month")
            .agg(F.sum("n").alias("n_cargo_rows"), F.sum("weight").alias("total_weight"),
                 F.sum("teu").cast("bigint").alias("total_teu")))


def cargo_tonnage_by_port_month(spark: SparkSession, folder: str) -> DataFrame:
    """Cargo weight, rows and TEU per port of berthing and month."""
    return cargo_tonnage_by_port_month_df(tables.cargo_fact(spark, folder),
                                          tables.berthing_fact(spark, folder))


_CARGO_AT_BERTHING = """
  SELECT c.*, b.porto_atracacao, b.regiao_geografica, b.uf, b.tipo_navegacao,
         b.data_atracacao,
         CAST(year(b.data_atracacao) AS INTEGER) AS year,
         CAST(month(b.data_atracacao) AS INTEGER) AS month
  FROM cargo_fact c JOIN berthing_fact b ON c.id_atracacao = b.id_atracacao
"""

CARGO_TONNAGE_BY_PORT_MONTH_SQL = f"""
WITH cb AS ({_CARGO_AT_BERTHING})
SELECT porto_atracacao, year, month, count(*) AS n_cargo_rows,
       sum(vl_peso_carga_bruta) AS total_weight, CAST(sum(teu) AS BIGINT) AS total_teu
FROM cb WHERE data_atracacao IS NOT NULL GROUP BY ALL
"""


def cargo_by_nature_direction_df(cargo: DataFrame) -> DataFrame:
    return (cargo.groupBy("natureza_carga", "sentido")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("vl_peso_carga_bruta").alias("total_weight"),
                 F.avg("vl_peso_carga_bruta").alias("avg_weight")))


def cargo_by_nature_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Cargo rows and weight per cargo class and direction."""
    return cargo_by_nature_direction_df(tables.cargo_fact(spark, folder))


CARGO_BY_NATURE_DIRECTION_SQL = """
SELECT natureza_carga, sentido, count(*) AS n_rows,
       sum(vl_peso_carga_bruta) AS total_weight, avg(vl_peso_carga_bruta) AS avg_weight
FROM cargo_fact GROUP BY ALL
"""


def teu_by_port_year_df(cargo: DataFrame, berthing: DataFrame) -> DataFrame:
    per = (cargo.where(F.col("id_atracacao").isNotNull())
           .groupBy("id_atracacao")
           .agg(F.sum("teu").alias("teu"), F.max(F.when(F.col("teu") > 0, 1).otherwise(0)).alias("boxes")))
    joined = per.join(_berthing_times(berthing, PORT), "id_atracacao")
    return (joined.groupBy(PORT, "year")
            .agg(F.sum("teu").cast("bigint").alias("total_teu"),
                 F.sum("boxes").cast("bigint").alias("n_container_berthings")))


def teu_by_port_year(spark: SparkSession, folder: str) -> DataFrame:
    """Container TEU per port and year with the berthings that moved containers."""
    return teu_by_port_year_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


TEU_BY_PORT_YEAR_SQL = f"""
WITH cb AS ({_CARGO_AT_BERTHING})
SELECT porto_atracacao, year, CAST(sum(teu) AS BIGINT) AS total_teu,
       count(DISTINCT id_atracacao) FILTER (WHERE teu > 0) AS n_container_berthings
FROM cb WHERE data_atracacao IS NOT NULL GROUP BY ALL
"""


def top_commodities_by_weight_df(cargo: DataFrame, berthing: DataFrame, k: int = 10) -> DataFrame:
    per = cargo_per_berthing_totals(cargo.where(F.col("cd_mercadoria").isNotNull()), "cd_mercadoria")
    joined = per.join(_berthing_times(berthing), "id_atracacao")
    totals = (joined.groupBy("year", "cd_mercadoria").agg(F.sum("weight").alias("total_weight"))
              .where(F.col("total_weight").isNotNull()))
    w = Window.partitionBy("year").orderBy(F.col("total_weight").desc(), F.col("cd_mercadoria").asc())
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int"), "cd_mercadoria", "total_weight"))


def top_commodities_by_weight(spark: SparkSession, folder: str) -> DataFrame:
    """The ten commodities with the highest cargo weight in each year."""
    return top_commodities_by_weight_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


TOP_COMMODITIES_BY_WEIGHT_SQL = f"""
WITH cb AS ({_CARGO_AT_BERTHING}),
t AS (SELECT year, cd_mercadoria, sum(vl_peso_carga_bruta) AS total_weight
      FROM cb WHERE data_atracacao IS NOT NULL AND cd_mercadoria IS NOT NULL
      GROUP BY ALL HAVING sum(vl_peso_carga_bruta) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_weight DESC,
                                          cd_mercadoria ASC) AS INTEGER) AS rank FROM t)
SELECT year, rank, cd_mercadoria, total_weight FROM r WHERE rank <= 10
"""


def origin_destination_flows_df(cargo: DataFrame) -> DataFrame:
    return (cargo.groupBy("origem", "destino")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("vl_peso_carga_bruta").alias("total_weight"),
                 F.sum("teu").cast("bigint").alias("total_teu")))


def origin_destination_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Cargo rows, weight and TEU per (origin, destination) pair."""
    return origin_destination_flows_df(tables.cargo_fact(spark, folder))


ORIGIN_DESTINATION_FLOWS_SQL = """
SELECT origem, destino, count(*) AS n_rows, sum(vl_peso_carga_bruta) AS total_weight,
       CAST(sum(teu) AS BIGINT) AS total_teu
FROM cargo_fact GROUP BY ALL
"""


def navigation_type_share_df(cargo: DataFrame, berthing: DataFrame) -> DataFrame:
    per = cargo_per_berthing_totals(cargo)
    joined = per.join(_berthing_times(berthing, "tipo_navegacao"), "id_atracacao")
    totals = joined.groupBy("year", "tipo_navegacao").agg(F.sum("weight").alias("total_weight"))
    year_sum = F.sum("total_weight").over(Window.partitionBy("year"))
    return totals.withColumn(
        "share", F.when(year_sum != 0, F.col("total_weight") / year_sum))


def navigation_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each navigation type's share of the year's cargo weight."""
    return navigation_type_share_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


NAVIGATION_TYPE_SHARE_SQL = f"""
WITH cb AS ({_CARGO_AT_BERTHING}),
t AS (SELECT year, tipo_navegacao, sum(vl_peso_carga_bruta) AS total_weight
      FROM cb WHERE data_atracacao IS NOT NULL GROUP BY ALL)
SELECT year, tipo_navegacao, total_weight,
       CASE WHEN sum(total_weight) OVER (PARTITION BY year) <> 0
            THEN total_weight / sum(total_weight) OVER (PARTITION BY year) END AS share
FROM t
"""


def _port_year_weight(cargo: DataFrame, berthing: DataFrame, *extra: str) -> DataFrame:
    per = cargo_per_berthing_totals(cargo)
    joined = per.join(_berthing_times(berthing, PORT, *extra), "id_atracacao")
    return joined.groupBy(*extra, PORT, "year").agg(F.sum("weight").alias("total_weight"))


def port_growth_yoy_df(cargo: DataFrame, berthing: DataFrame) -> DataFrame:
    cur = _port_year_weight(cargo, berthing)
    # After aggregation a port has one row per year, so this window holds a
    # handful of rows per port.
    w = Window.partitionBy(PORT).orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total_weight").over(w))
    out = cur.withColumn("prev_weight", prev)
    return out.withColumn("growth", F.when(F.col("prev_weight") != 0,
                                           F.col("total_weight") / F.col("prev_weight") - 1))


def port_growth_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of each port's cargo weight."""
    return port_growth_yoy_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


PORT_GROWTH_YOY_SQL = f"""
WITH cb AS ({_CARGO_AT_BERTHING}),
t AS (SELECT porto_atracacao, year, sum(vl_peso_carga_bruta) AS total_weight
      FROM cb WHERE data_atracacao IS NOT NULL GROUP BY ALL)
SELECT t.porto_atracacao, t.year, t.total_weight, p.total_weight AS prev_weight,
       CASE WHEN p.total_weight <> 0 THEN t.total_weight / p.total_weight - 1 END AS growth
FROM t LEFT JOIN t p ON t.porto_atracacao IS NOT DISTINCT FROM p.porto_atracacao
                     AND p.year = t.year - 1
"""


def port_rank_in_region_df(cargo: DataFrame, berthing: DataFrame) -> DataFrame:
    totals = (_port_year_weight(cargo, berthing, "regiao_geografica")
              .where(F.col("total_weight").isNotNull()))
    w = Window.partitionBy("year", "regiao_geografica").orderBy(F.col("total_weight").desc())
    return totals.select("year", "regiao_geografica", PORT, "total_weight",
                         F.dense_rank().over(w).cast("int").alias("rank"))


def port_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rank of ports by cargo weight within their region and year."""
    return port_rank_in_region_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


PORT_RANK_IN_REGION_SQL = f"""
WITH cb AS ({_CARGO_AT_BERTHING}),
t AS (SELECT year, regiao_geografica, porto_atracacao, sum(vl_peso_carga_bruta) AS total_weight
      FROM cb WHERE data_atracacao IS NOT NULL GROUP BY ALL
      HAVING sum(vl_peso_carga_bruta) IS NOT NULL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year, regiao_geografica
                                  ORDER BY total_weight DESC) AS INTEGER) AS rank
FROM t
"""


def cargo_per_berthing_df(cargo: DataFrame, berthing: DataFrame) -> DataFrame:
    per = cargo_per_berthing_totals(cargo)
    return (berthing.select("id_atracacao").join(per, "id_atracacao", "left")
            .select("id_atracacao", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_cargo"),
                    F.col("weight").alias("total_weight"), F.col("teu").cast("bigint").alias("total_teu")))


def cargo_per_berthing(spark: SparkSession, folder: str) -> DataFrame:
    """Cargo rows, weight and TEU of every berthing, berthings without cargo included."""
    return cargo_per_berthing_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


CARGO_PER_BERTHING_SQL = """
SELECT b.id_atracacao, count(c.id_carga) AS n_cargo,
       sum(c.vl_peso_carga_bruta) AS total_weight, CAST(sum(c.teu) AS BIGINT) AS total_teu
FROM berthing_fact b LEFT JOIN cargo_fact c ON c.id_atracacao = b.id_atracacao
GROUP BY b.id_atracacao
"""

# Cargo classes that get their own column in nature_port_pivot, with the
# column names; every other value (NULL included) goes to `outra`.
PIVOT_CLASSES = (
    ("Granel Sólido", "granel_solido"),
    ("Granel Líquido e Gasoso", "granel_liquido"),
    ("Carga Geral", "carga_geral"),
    ("Carga Conteinerizada", "conteinerizada"),
)


def nature_port_pivot_df(cargo: DataFrame, berthing: DataFrame) -> DataFrame:
    known = [v for v, _ in PIVOT_CLASSES]
    klass = F.when(F.col("natureza_carga").isin(known), F.col("natureza_carga")).otherwise(F.lit("__other"))
    per = cargo_per_berthing_totals(cargo.withColumn("klass", klass), "klass")
    joined = per.join(berthing.select("id_atracacao", PORT), "id_atracacao")
    values = known + ["__other"]
    wide = joined.groupBy(PORT).pivot("klass", values).agg(F.sum("weight"))
    return wide.select(PORT, *[F.col(f"`{v}`").alias(n) for v, n in PIVOT_CLASSES],
                       F.col("__other").alias("outra"))


def nature_port_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Cargo weight per port, one column per cargo class."""
    return nature_port_pivot_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


NATURE_PORT_PIVOT_SQL = f"""
WITH cb AS ({_CARGO_AT_BERTHING})
SELECT porto_atracacao,
  sum(vl_peso_carga_bruta) FILTER (WHERE natureza_carga = 'Granel Sólido') AS granel_solido,
  sum(vl_peso_carga_bruta) FILTER (WHERE natureza_carga = 'Granel Líquido e Gasoso') AS granel_liquido,
  sum(vl_peso_carga_bruta) FILTER (WHERE natureza_carga = 'Carga Geral') AS carga_geral,
  sum(vl_peso_carga_bruta) FILTER (WHERE natureza_carga = 'Carga Conteinerizada') AS conteinerizada,
  sum(vl_peso_carga_bruta) FILTER (WHERE natureza_carga IS NULL OR natureza_carga NOT IN
      ('Granel Sólido', 'Granel Líquido e Gasoso', 'Carga Geral', 'Carga Conteinerizada')) AS outra
FROM cb GROUP BY ALL
"""


def tonnage_rollup_df(cargo: DataFrame, berthing: DataFrame) -> DataFrame:
    per = cargo_per_berthing_totals(cargo)
    joined = per.join(berthing.select("id_atracacao", "regiao_geografica", "uf", PORT), "id_atracacao")
    rolled = (joined.rollup("regiao_geografica", "uf", PORT)
              .agg(F.sum("n").alias("n_rows"), F.sum("weight").alias("total_weight"),
                   F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2)
             .when(F.col("gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "regiao_geografica", "uf", PORT,
                         F.col("n_rows").cast("bigint"), "total_weight")


def tonnage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Cargo weight by region, state and port with subtotals and a grand total."""
    return tonnage_rollup_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


TONNAGE_ROLLUP_SQL = f"""
WITH cb AS ({_CARGO_AT_BERTHING})
SELECT CAST(3 - grouping(regiao_geografica) - grouping(uf) - grouping(porto_atracacao) AS INTEGER) AS level,
       regiao_geografica, uf, porto_atracacao, count(*) AS n_rows,
       sum(vl_peso_carga_bruta) AS total_weight
FROM cb GROUP BY ROLLUP (regiao_geografica, uf, porto_atracacao)
"""


def tonnage_ytd_df(cargo: DataFrame, berthing: DataFrame) -> DataFrame:
    per = cargo_per_berthing_totals(cargo)
    joined = per.join(_berthing_times(berthing, PORT), "id_atracacao")
    monthly = (joined.groupBy(PORT, "year", "month")
               .agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("month_weight")))
    w = (Window.partitionBy(PORT, "year").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("ytd_weight", F.sum("month_weight").over(w))


def tonnage_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cargo weight per port with the running total since January."""
    return tonnage_ytd_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


TONNAGE_YTD_SQL = f"""
WITH cb AS ({_CARGO_AT_BERTHING}),
m AS (SELECT porto_atracacao, year, month,
             coalesce(sum(vl_peso_carga_bruta), 0.0) AS month_weight
      FROM cb WHERE data_atracacao IS NOT NULL GROUP BY ALL)
SELECT *, sum(month_weight) OVER (PARTITION BY porto_atracacao, year ORDER BY month
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_weight
FROM m
"""


def cargo_weight_outliers_df(cargo: DataFrame, min_rows: int = 30, z_limit: float = 4.0) -> DataFrame:
    rows = cargo.where(F.col("cd_mercadoria").isNotNull() & F.col("vl_peso_carga_bruta").isNotNull())
    stats = (rows.groupBy("cd_mercadoria")
             .agg(F.count(F.lit(1)).alias("k"), F.avg("vl_peso_carga_bruta").alias("mu"),
                  F.stddev_pop("vl_peso_carga_bruta").alias("sd"))
             .where((F.col("k") >= min_rows) & (F.col("sd") > 0)))
    z = (F.col("vl_peso_carga_bruta") - F.col("mu")) / F.col("sd")
    # One stats row per commodity, joined back with a size-checked broadcast
    # (salted beyond the limit), so a commodity on many rows stays spread out.
    stats, n = stored_small(stats)
    return (lookup_join(rows, stats, "cd_mercadoria", small_rows=n, salt_source="id_carga")
            .select("id_carga", "cd_mercadoria", "vl_peso_carga_bruta", z.alias("z"))
            .where(F.abs("z") > z_limit))


def cargo_weight_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cargo rows whose weight lies more than 4 standard deviations from their commodity's mean."""
    return cargo_weight_outliers_df(tables.cargo_fact(spark, folder))


CARGO_WEIGHT_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM cargo_fact
           WHERE cd_mercadoria IS NOT NULL AND vl_peso_carga_bruta IS NOT NULL),
s AS (SELECT cd_mercadoria, avg(vl_peso_carga_bruta) AS mu, stddev_pop(vl_peso_carga_bruta) AS sd
      FROM r GROUP BY ALL HAVING count(*) >= 30 AND stddev_pop(vl_peso_carga_bruta) > 0),
z AS (SELECT r.id_carga, r.cd_mercadoria, r.vl_peso_carga_bruta,
             (r.vl_peso_carga_bruta - s.mu) / s.sd AS z
      FROM r JOIN s USING (cd_mercadoria))
SELECT * FROM z WHERE abs(z) > 4
"""


def approx_distinct_commodities_df(cargo: DataFrame, berthing: DataFrame,
                                   sketch: bool = False) -> DataFrame:
    """Distinct non-NULL commodity codes per port of berthing.

    Distinct (berthing, code) pairs are formed before the join, so the join
    carries at most one row per code per berthing. The default then counts
    distinct (port, code) pairs exactly: commodity codes have four digits, so
    that set is bounded by ports x 10^4 and costs no more than a sketch. With
    `sketch`, each port gets a HyperLogLog++ estimate (1% relative standard
    deviation) instead, for code spaces without such a bound."""
    pairs = (cargo.where(F.col("id_atracacao").isNotNull())
             .select("id_atracacao", "cd_mercadoria").distinct())
    joined = pairs.join(berthing.select("id_atracacao", PORT), "id_atracacao")
    if sketch:
        return (joined.groupBy(PORT)
                .agg(F.approx_count_distinct("cd_mercadoria", 0.01).alias("approx_commodities")))
    port_codes = joined.select(PORT, "cd_mercadoria").distinct()
    return (port_codes.groupBy(PORT)
            .agg(F.count("cd_mercadoria").alias("approx_commodities")))


def approx_distinct_commodities(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct commodities handled at each port."""
    return approx_distinct_commodities_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


APPROX_DISTINCT_COMMODITIES_SQL = f"""
WITH cb AS ({_CARGO_AT_BERTHING})
SELECT porto_atracacao, count(DISTINCT cd_mercadoria) AS approx_commodities
FROM cb GROUP BY ALL
"""


def approx_top_commodities_df(cargo: DataFrame, support: float = 0.01) -> DataFrame:
    """Frequent codes: a code qualifies when its count reaches `support` of the
    rows with a code. Counting per code is a partial aggregate (one row per
    code and task before the shuffle), so the counts are exact; the total is
    one scalar brought to the driver."""
    rows = cargo.where(F.col("cd_mercadoria").isNotNull())
    total = rows.count()
    counts = rows.groupBy("cd_mercadoria").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(support * total))


APPROX_TOP_COMMODITIES_SQL = """
WITH r AS (SELECT cd_mercadoria FROM cargo_fact WHERE cd_mercadoria IS NOT NULL)
SELECT cd_mercadoria, count(*) AS approx_count FROM r GROUP BY ALL
HAVING count(*) >= 0.01 * (SELECT count(*) FROM r)
"""


def approx_top_commodities(spark: SparkSession, folder: str) -> DataFrame:
    """Commodities in at least one percent of cargo rows, with their counts."""
    return approx_top_commodities_df(tables.cargo_fact(spark, folder))


# ------------------------------------------------------------ further views

def port_call_turnaround_df(berthing: DataFrame) -> DataFrame:
    """Per port and month of arrival: calls with arrival, berthing and
    unberthing times in order, mean waiting, berthed and total hours, and the
    share of calls that waited more than a day."""
    ok = (berthing.where(F.col("data_chegada").isNotNull() & F.col("data_atracacao").isNotNull()
                         & F.col("data_desatracacao").isNotNull()
                         & (F.col("data_chegada") <= F.col("data_atracacao"))
                         & (F.col("data_atracacao") <= F.col("data_desatracacao"))))
    wait = hours_between(F.col("data_chegada"), F.col("data_atracacao"))
    berthed = hours_between(F.col("data_atracacao"), F.col("data_desatracacao"))
    return (ok.select(PORT, F.year("data_chegada").alias("year"), F.month("data_chegada").alias("month"),
                      wait.alias("wait"), berthed.alias("berthed"))
            .groupBy(PORT, "year", "month")
            .agg(F.count(F.lit(1)).alias("n_calls"), F.avg("wait").alias("avg_wait_hours"),
                 F.avg("berthed").alias("avg_berthed_hours"),
                 F.avg(F.col("wait") + F.col("berthed")).alias("avg_turnaround_hours"),
                 F.avg(F.when(F.col("wait") > 24, 1.0).otherwise(0.0)).alias("share_wait_over_24h")))


def port_call_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Waiting, berthed and total hours of port calls per port and month of arrival."""
    return port_call_turnaround_df(tables.berthing_fact(spark, folder))


PORT_CALL_TURNAROUND_SQL = """
WITH c AS (
  SELECT porto_atracacao, CAST(year(data_chegada) AS INTEGER) AS year,
         CAST(month(data_chegada) AS INTEGER) AS month,
         (epoch(data_atracacao) - epoch(data_chegada)) / 3600.0 AS wait,
         (epoch(data_desatracacao) - epoch(data_atracacao)) / 3600.0 AS berthed
  FROM berthing_fact
  WHERE data_chegada IS NOT NULL AND data_atracacao IS NOT NULL AND data_desatracacao IS NOT NULL
    AND data_chegada <= data_atracacao AND data_atracacao <= data_desatracacao)
SELECT porto_atracacao, year, month, count(*) AS n_calls, avg(wait) AS avg_wait_hours,
       avg(berthed) AS avg_berthed_hours, avg(wait + berthed) AS avg_turnaround_hours,
       avg(CASE WHEN wait > 24 THEN 1.0 ELSE 0.0 END) AS share_wait_over_24h
FROM c GROUP BY ALL
"""


def commodity_mix_shift_df(cargo: DataFrame, berthing: DataFrame) -> DataFrame:
    """Per port, year and commodity: its share of the port's cargo weight in
    the year, the share in the previous calendar year (NULL when the port
    moved none of it then) and the change in share points."""
    per = cargo_per_berthing_totals(cargo.where(F.col("cd_mercadoria").isNotNull()), "cd_mercadoria")
    joined = per.join(_berthing_times(berthing, PORT), "id_atracacao")
    totals = (joined.groupBy(PORT, "year", "cd_mercadoria").agg(F.sum("weight").alias("weight"))
              .where(F.col("weight").isNotNull()))
    port_year = Window.partitionBy(PORT, "year")
    shares = totals.withColumn("share", F.when(F.sum("weight").over(port_year) != 0,
                                               F.col("weight") / F.sum("weight").over(port_year)))
    # After aggregation a (port, commodity) pair has one row per year.
    w = Window.partitionBy(PORT, "cd_mercadoria").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("share").over(w))
    return (shares.withColumn("prev_share", prev)
            .select(PORT, "year", "cd_mercadoria", "weight", "share", "prev_share",
                    (F.col("share") - F.col("prev_share")).alias("share_change")))


def commodity_mix_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of each commodity's share in each port's cargo weight."""
    return commodity_mix_shift_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


COMMODITY_MIX_SHIFT_SQL = f"""
WITH cb AS ({_CARGO_AT_BERTHING}),
t AS (SELECT porto_atracacao, year, cd_mercadoria, sum(vl_peso_carga_bruta) AS weight
      FROM cb WHERE data_atracacao IS NOT NULL AND cd_mercadoria IS NOT NULL
      GROUP BY ALL HAVING sum(vl_peso_carga_bruta) IS NOT NULL),
s AS (SELECT *, CASE WHEN sum(weight) OVER (PARTITION BY porto_atracacao, year) <> 0
                     THEN weight / sum(weight) OVER (PARTITION BY porto_atracacao, year) END AS share FROM t)
SELECT s.porto_atracacao, s.year, s.cd_mercadoria, s.weight, s.share, p.share AS prev_share,
       s.share - p.share AS share_change
FROM s LEFT JOIN s p ON s.porto_atracacao IS NOT DISTINCT FROM p.porto_atracacao
                     AND s.cd_mercadoria = p.cd_mercadoria AND p.year = s.year - 1
"""
