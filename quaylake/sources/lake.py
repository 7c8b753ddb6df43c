"""The lake: bronze text and silver Parquet, partitioned by batch year, and
the fact tables in the session catalog.

Layout under a lake root:
  bronze/{dataset}/batch_year={Y}/member=.../part-*.txt
  silver/{dataset}/batch_year={Y}/part-*.parquet
  facts/{table}/{version}/rows/block=.../part-*.parquet   (the blocks that the version changed)
  facts/{table}/{version}/blocks/part-*.parquet           (the version that holds each block)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import folder_names
from ..specs import Dataset, fact_ddl, silver_ddl


def silver_path(lake_root: str, ds: Dataset) -> str:
    return f"{lake_root.rstrip('/')}/silver/{ds.name}"


def write_silver(rows: DataFrame, lake_root: str, ds: Dataset, years: list[int]) -> set[int]:
    """Replace the batch years `years` of silver with `rows` and leave every
    other year alone; returns the years that received rows.

    Years with rows are replaced in one job with dynamic partition overwrite;
    the job also observes which years it wrote. A listed year that received
    no rows is then replaced by an empty Parquet file in its own folder, so an
    empty delivery clears the year instead of leaving the old rows."""
    root = silver_path(lake_root, ds)
    spark = rows.sparkSession
    seen = Observation("silver_years")
    ordered = (rows.select("batch_year", *ds.names).where(F.col("batch_year").isin(list(years)))
               .observe(seen, F.collect_set("batch_year").alias("years")))
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_year").parquet(root))
    written = set(seen.get.get("years") or [])
    for year in sorted(set(years) - written):
        (spark.createDataFrame([], silver_ddl(ds, with_batch_year=False))
         .write.mode("overwrite").parquet(f"{root}/batch_year={year}"))
    return written


def read_silver(spark: SparkSession, lake_root: str, ds: Dataset, year: int | None = None) -> DataFrame:
    """Silver rows of a dataset, all years or one (pruned to its folder)."""
    df = (spark.read.schema(silver_ddl(ds)).option("basePath", silver_path(lake_root, ds))
          .parquet(silver_path(lake_root, ds)))
    if year is not None:
        df = df.where(F.col("batch_year") == F.lit(year))
    return df.select("batch_year", *ds.names)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet at a new path and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_database(spark: SparkSession, db: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")


def write_blocks(rows: DataFrame, ds: Dataset, location: str, block_keys: int) -> list[int]:
    """Write fact rows to a new folder with a subfolder for each block of `block_keys`
    neighbouring keys; returns the blocks with rows. Keys are unique, so a block, which
    one task writes as one file, has at most `block_keys` rows."""
    (rows.select(*ds.names, key_block(ds, block_keys).alias("block")).repartition("block")
     .write.mode("errorifexists").partitionBy("block").parquet(location))
    names = folder_names(rows.sparkSession, location)
    return [int(name.split("=")[1]) for name in names if name.startswith("block=")]


def key_block(ds: Dataset, block_keys: int) -> Column:
    return F.floor(F.col(ds.key) / block_keys).cast("int")


def show_version(spark: SparkSession, ds: Dataset, db: str, version: str, folders: dict[int, str], root: str) -> None:
    """Register a version of the fact, whose blocks lie in `folders`, as a catalog table
    of its own and then let the fact's view read it. Replacing the view is the one change that
    readers see: all blocks are the old ones before it and the new ones after it."""
    table = version_table(ds, db, version)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({fact_ddl(ds)}, block INT) USING parquet "
              f"PARTITIONED BY (block) LOCATION '{root}'")
    if folders:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(
            f"PARTITION (block={block}) LOCATION '{folder}'" for block, folder in sorted(folders.items())))
    spark.sql(f"CREATE OR REPLACE VIEW {db}.{ds.fact_table} COMMENT '{version}' AS SELECT {', '.join(ds.names)} FROM {table}")


def version_table(ds: Dataset, db: str, version: str) -> str:
    return f"{db}.{ds.fact_table}_{version}"


def shown_version(spark: SparkSession, ds: Dataset, db: str) -> str:
    """The version that the fact's view reads."""
    return spark.catalog.getTable(f"{db}.{ds.fact_table}").description
