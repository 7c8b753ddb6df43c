"""Reading the input tables of a folder: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` stored as `{folder}/{name}.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def berthing_fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "berthing_fact")


def cargo_fact(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cargo_fact")


def berthing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "berthing_lines")


def cargo_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cargo_lines")


def port_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "port_archives")


def fetch_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_manifest")
