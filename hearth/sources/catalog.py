"""Catalog tables over job outputs.

A job writes each output to a folder of its own run and then declares the
table over it: the old definition is dropped (an external table, so no files
are removed) and declared again with its typed schema.  Readers of the table
see the previous run or the new one, never a mix, and a run stopped while it
writes leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION {_literal(location)}")


def schema_ddl(schema: T.StructType) -> str:
    """Column list of a CREATE TABLE statement."""
    return ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def create_table(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    location: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Drop ``table`` if it exists and declare it again, typed, over what ``location`` holds."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    partitioned = f" PARTITIONED BY ({', '.join(_quote(c) for c in partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {_quote(table)} ({schema_ddl(schema)}) USING {fmt}{partitioned} LOCATION {_literal(location)}"
    )
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_quote(table)}")


def move_partition(spark: SparkSession, table: str, partition: dict[str, int], location: str) -> DataFrame:
    """Point one partition of ``table`` at the files in ``location``, adding it if need be; returns the table."""
    spec = ", ".join(f"{_quote(name)} = {value}" for name, value in partition.items())
    spark.sql(f"ALTER TABLE {_quote(table)} ADD IF NOT EXISTS PARTITION ({spec})")
    spark.sql(f"ALTER TABLE {_quote(table)} PARTITION ({spec}) SET LOCATION {_literal(location)}")
    spark.catalog.refreshTable(table)
    return spark.table(table)
