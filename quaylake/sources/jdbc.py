"""Publishing a fact table to a relational database over JDBC.

The rows are written in parallel by the executors into a fresh staging table
(Spark's JDBC writer, one connection per partition), then one `MERGE`
statement, run on the database, applies the staging table to the target on
the key: matched keys take every column, new keys are inserted, other rows
are kept. Repeating a publish changes nothing. The target is created with
the fact's columns, text limits and key when absent.

Staging columns keep Spark's default JDBC types and are cast inside the
MERGE, so NULL text is carried through unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..specs import Dataset, fact_type

SQL_TYPES = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE PRECISION",
             "timestamp_ntz": "TIMESTAMP"}


def _q(name: str) -> str:
    return f'"{name}"'


def column_type(ds: Dataset, c) -> str:
    if c.kind == "string":
        return f"VARCHAR({c.max_length})"
    return SQL_TYPES[fact_type(ds, c)]


def create_table_sql(ds: Dataset, table: str) -> str:
    cols = ", ".join(f"{_q(c.name)} {column_type(ds, c)}" + (" NOT NULL" if c.name == ds.key else "")
                     for c in ds.columns)
    return f"CREATE TABLE {_q(table)} ({cols}, PRIMARY KEY ({_q(ds.key)}))"


def merge_sql(ds: Dataset, table: str, staging: str) -> str:
    def src(c) -> str:
        return f"CAST(s.{_q(c.name)} AS {column_type(ds, c)})"
    updates = ", ".join(f"{_q(c.name)} = {src(c)}" for c in ds.columns if c.name != ds.key)
    names = ", ".join(_q(c.name) for c in ds.columns)
    values = ", ".join(src(c) for c in ds.columns)
    return (f"MERGE INTO {_q(table)} t USING {_q(staging)} s ON t.{_q(ds.key)} = s.{_q(ds.key)} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})")


def _connection(spark: SparkSession, url: str, properties: dict[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _table_exists(conn, table: str) -> bool:
    rs = conn.getMetaData().getTables(None, None, table, None)
    try:
        return bool(rs.next())
    finally:
        rs.close()


def publish(df: DataFrame, ds: Dataset, url: str, table: str, properties: dict[str, str]) -> None:
    """Upsert the fact rows `df` into the database table `table` on the key."""
    spark = df.sparkSession
    staging = f"{table}_staging_{uuid.uuid4().hex[:8]}"
    conn = _connection(spark, url, properties)
    try:
        stmt = conn.createStatement()
        if not _table_exists(conn, table):
            stmt.execute(create_table_sql(ds, table))
        df.select(*ds.names).write.jdbc(url, _q(staging), mode="errorifexists", properties=properties)
        stmt.execute(merge_sql(ds, table, staging))
        stmt.execute(f"DROP TABLE {_q(staging)}")
        stmt.close()
    finally:
        conn.close()


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """The database table read back, times as wall-clock timestamps."""
    return (spark.read.option("preferTimestampNTZ", "true")
            .jdbc(url, _q(table), properties=properties))
