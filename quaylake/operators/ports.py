"""Jobs about the ports themselves: one clean row per port, how fast ports
handle cargo, and stored berthings that their publisher no longer delivers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import hours_between
from ..session import stored
from ..sources import tables
from ..specs import BERTHING
from .joins import lookup_join
from .normalize import bind_fields, stored_headers, typed, typed_sql
from .port_stats import PORT, cargo_per_berthing_totals

PLACE = ["municipio", "sigla_uf", "regiao_geografica"]


def composed(text: Column) -> Column:
    """The text in composed Unicode form (NFC), for which Spark has no function."""
    def nfc(values: pd.Series) -> pd.Series:
        return values.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")

    return F.pandas_udf(nfc, "string")(text)


def port_dimension_df(berthings: DataFrame) -> DataFrame:
    """One row per port; names that differ only in case, outer spaces or Unicode
    composition are one port. Each text is the most frequent clean one among the port's
    berthings, the first by code point on ties.

    Berthings are counted per distinct combination of names first, so Python
    sees each combination once and a busy port is combined in every task."""
    counts = stored(berthings.where(F.col(PORT).isNotNull()).groupBy(PORT, *PLACE)
                    .agg(F.count(F.lit(1)).alias("n")), "port-names")
    clean = counts.select(F.col(PORT).alias("stored"), "n",
                          *[F.trim(composed(F.col(c))).alias(c) for c in (PORT, *PLACE)])
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value"))
                      for kind, c in (("stored", "stored"), *((c, c) for c in (PORT, *PLACE)))])
    values = (clean.where(F.col(PORT) != "")
              .select(F.lower(PORT).alias("port"), "n", F.inline(kinds))
              .groupBy("port", "kind", "value").agg(F.sum("n").alias("n")))

    def of(kind: str, what: Column) -> Column:
        return F.when(F.col("kind") == kind, what)

    def usual(c: str) -> Column:
        ranked = F.when(F.col("value") != "", F.struct((-F.col("n")).alias("less"), "value"))
        return F.min(of(c, ranked))["value"]

    return (values.groupBy("port")
            .agg(usual(PORT).alias("porto"),
                 F.array_sort(F.collect_list(of("stored", F.col("value")))).alias("spellings"),
                 F.sum(of("stored", F.col("n"))).alias("n_berthings"), *[usual(c).alias(c) for c in PLACE])
            .drop("port"))


def port_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per port with every stored spelling of its name."""
    return port_dimension_df(tables.berthing_fact(spark, folder))


def _usual_sql(c: str) -> str:
    return (f"(SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM c WHERE c.k = p.k AND {c} <> '' GROUP BY v) "
            f"ORDER BY n DESC, v LIMIT 1)")


PORT_DIMENSION_SQL = f"""
WITH c AS (
  SELECT porto_atracacao AS stored, lower(trim(nfc_normalize(porto_atracacao), ' ')) AS k,
         {', '.join(f"trim(nfc_normalize({c}), ' ') AS {c}" for c in (PORT, *PLACE))}
  FROM berthing_fact WHERE trim(porto_atracacao, ' ') <> ''),
p AS (SELECT k, list_sort(list(DISTINCT stored)) AS spellings, count(*) AS n_berthings FROM c GROUP BY k)
SELECT {_usual_sql(PORT)} AS porto, spellings, n_berthings, {', '.join(f"{_usual_sql(c)} AS {c}" for c in PLACE)}
FROM p
"""


# ------------------------------------------------------------- handling rate

def port_handling_rate_df(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """Tonnes per berthed hour for each port and cargo class. A call counts with all
    its hours in each class that it handled, however many cargo rows it has."""
    calls = (berthings.where(F.col("data_desatracacao") > F.col("data_atracacao"))
             .select("id_atracacao", PORT, hours_between(F.col("data_atracacao"), F.col("data_desatracacao"))
                     .alias("hours")))
    handled = cargo_per_berthing_totals(cargo.where(F.col("vl_peso_carga_bruta").isNotNull()), "natureza_carga")
    return (handled.join(calls, "id_atracacao").groupBy(PORT, "natureza_carga")
            .agg(F.count(F.lit(1)).alias("n_calls"), F.sum("weight").alias("total_weight"),
                 F.sum("hours").alias("berthed_hours"))
            .withColumn("tonnes_per_hour", F.col("total_weight") / F.col("berthed_hours")))


def port_handling_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Tonnes handled per berthed hour for each port and cargo class."""
    return port_handling_rate_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


PORT_HANDLING_RATE_SQL = """
WITH calls AS (
  SELECT id_atracacao, porto_atracacao, (epoch(data_desatracacao) - epoch(data_atracacao)) / 3600.0 AS hours
  FROM berthing_fact WHERE data_desatracacao > data_atracacao),
handled AS (
  SELECT id_atracacao, natureza_carga, sum(vl_peso_carga_bruta) AS weight
  FROM cargo_fact WHERE vl_peso_carga_bruta IS NOT NULL GROUP BY ALL)
SELECT porto_atracacao, natureza_carga, count(*) AS n_calls, sum(weight) AS total_weight,
       sum(hours) AS berthed_hours, sum(weight) / sum(hours) AS tonnes_per_hour
FROM handled JOIN calls USING (id_atracacao) GROUP BY ALL
"""


# ------------------------------------------------------ withdrawn berthings

def withdrawn_berthings_df(berthings: DataFrame, lines: DataFrame, cargo: DataFrame) -> DataFrame:
    """Stored berthings of delivered years that no delivery holds, with their cargo.

    A berthing that arrived in a year not delivered is left out, because that
    year's file may hold it."""
    files = stored_headers(lines, BERTHING)
    delivered = typed(bind_fields(lines, BERTHING, files), BERTHING).select(
        F.col("id_atracacao").cast("bigint").alias("id_atracacao")).where(F.col("id_atracacao").isNotNull()).distinct()
    years = list(files.years)
    arrived = F.year("data_chegada")
    expected = berthings.where(F.col("ano").isin(years) & (arrived.isNull() | arrived.isin(years)))
    gone = expected.select("id_atracacao", "ano", PORT).join(delivered, "id_atracacao", "left_anti")
    return (gone.join(cargo_per_berthing_totals(cargo), "id_atracacao", "left")
            .select("id_atracacao", "ano", PORT, F.coalesce("n", F.lit(0)).cast("bigint").alias("n_cargo"),
                    F.col("weight").alias("total_weight")))


def withdrawn_berthings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored berthings of delivered years that no delivery holds any more, and their cargo."""
    return withdrawn_berthings_df(tables.berthing_fact(spark, folder), tables.berthing_lines(spark, folder),
                                  tables.cargo_fact(spark, folder))


WITHDRAWN_BERTHINGS_SQL = f"""
WITH y AS (SELECT DISTINCT batch_year FROM berthing_lines),
d AS (SELECT DISTINCT id_atracacao FROM ({typed_sql(BERTHING, 'berthing_lines')}) WHERE id_atracacao IS NOT NULL)
SELECT b.id_atracacao, b.ano, b.porto_atracacao, count(c.id_carga) AS n_cargo, sum(c.vl_peso_carga_bruta) AS total_weight
FROM berthing_fact b LEFT JOIN cargo_fact c ON c.id_atracacao = b.id_atracacao
WHERE b.ano IN (SELECT batch_year FROM y)
  AND (b.data_chegada IS NULL OR year(b.data_chegada) IN (SELECT batch_year FROM y))
  AND b.id_atracacao NOT IN (SELECT id_atracacao FROM d)
GROUP BY ALL
"""


# ----------------------------------------------------------- port directory

def port_code_directory_df(cargo: DataFrame, berthings: DataFrame) -> DataFrame:
    """The port behind each port code of the cargo flows.

    Loaded cargo shows the code of the port where it was handled as its origin, unloaded
    cargo as its destination; the berthing tells the port. A code belongs to the port with
    most of its rows, on ties to the first by code point. Cargo is counted per
    berthing and code first, so a busy port or code is combined in every task."""
    code = F.when(F.col("sentido") == "Embarcados", F.col("origem")).when(F.col("sentido") == "Desembarcados", F.col("destino"))
    handled = (cargo.select("id_atracacao", code.alias("code")).where("id_atracacao is not null and code is not null")
               .groupBy("id_atracacao", "code").agg(F.count(F.lit(1)).alias("n")))
    names = port_dimension_df(berthings).select("porto", F.explode("spellings").alias(PORT))
    per_name = (handled.join(berthings.select("id_atracacao", PORT), "id_atracacao")
                .groupBy("code", PORT).agg(F.sum("n").alias("n")))
    return (lookup_join(per_name, names.transform(lambda df: stored(df, "spellings")), PORT)
            .groupBy("code", "porto").agg(F.sum("n").alias("n"))
            .groupBy("code").agg(F.min(F.struct((-F.col("n")).alias("less"), "porto")).alias("most"), F.sum("n").alias("n_rows"))
            .select("code", "most.porto", "n_rows", (-F.col("most.less") / F.col("n_rows")).alias("share")))


def port_code_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The port behind each port code of the cargo flows, with the share of rows that agree."""
    return port_code_directory_df(tables.cargo_fact(spark, folder), tables.berthing_fact(spark, folder))


PORT_CODE_DIRECTORY_SQL = f"""
WITH names AS (SELECT porto, unnest(spellings) AS porto_atracacao FROM ({PORT_DIMENSION_SQL})),
c AS (SELECT id_atracacao, CASE sentido WHEN 'Embarcados' THEN origem WHEN 'Desembarcados' THEN destino END AS code FROM cargo_fact),
n AS (SELECT code, porto, count(*) AS n FROM c JOIN berthing_fact USING (id_atracacao) JOIN names USING (porto_atracacao)
      WHERE code IS NOT NULL GROUP BY ALL)
SELECT code, porto, CAST(sum(n) OVER (PARTITION BY code) AS BIGINT) AS n_rows, n / sum(n) OVER (PARTITION BY code) AS share
FROM n QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, porto) = 1
"""
