"""Profiles of raw and cleaned data: line counts, text sizes, value ranges, schemas.

Each profile is one aggregate per input, reshaped into rows, so a table is
scanned once however many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def line_counts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """``dataset``, ``lines``: the row count of each input (0 for an empty one)."""
    return _union_all(
        [df.agg(F.count(F.lit(1)).alias("lines")).select(F.lit(name).alias("dataset"), "lines")
         for name, df in datasets.items()]
    )


def _reshape(aggregated: DataFrame, names: Sequence[str], fields: Sequence[str], out: Sequence[str]) -> DataFrame:
    """Turn one wide row of per-column statistics into one row per column."""
    structs = [
        F.struct(F.lit(n).alias("column_name"), *[F.col(f"{n}__{f}").alias(o) for f, o in zip(fields, out)])
        for n in names
    ]
    return aggregated.select(F.inline(F.array(*structs)))


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column_name``, ``min_value``, ``max_value`` of numeric columns, as doubles."""
    aggs: list[Column] = []
    for c in columns:
        value = F.col(c).cast("double")
        aggs += [F.min(value).alias(f"{c}__min"), F.max(value).alias(f"{c}__max")]
    return _reshape(df.agg(*aggs), columns, ["min", "max"], ["min_value", "max_value"])


def approx_quartiles(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """``column_name``, ``p25``, ``p50``, ``p75`` from Spark's mergeable quantile sketch.

    The rank error is at most ``1 / accuracy`` of the non-null count.
    """
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q") for c in columns
    ]
    wide = df.agg(*aggs)
    split = wide.select(
        *[F.col(f"{c}__q")[i].alias(f"{c}__{p}") for c in columns for i, p in enumerate(["p25", "p50", "p75"])]
    )
    return _reshape(split, columns, ["p25", "p50", "p75"], ["p25", "p50", "p75"])


def approx_distinct_per_group(
    df: DataFrame, group: str, column: str, alias: str, relative_error: float = 0.01
) -> DataFrame:
    """Per group, a HyperLogLog++ estimate of distinct values of ``column``, as a double."""
    return df.groupBy(group).agg(F.approx_count_distinct(column, relative_error).cast("double").alias(alias))


_SQL_TYPE_NAMES = {
    T.StringType: "string",
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.DoubleType: "double",
    T.BooleanType: "boolean",
}


def _type_name(data_type: T.DataType) -> str:
    for cls, name in _SQL_TYPE_NAMES.items():
        if isinstance(data_type, cls):
            return name
    return data_type.simpleString()


def describe_schemas(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``position``, ``column_name``, ``data_type`` of each frame's columns.

    Only the analysed schemas are read; no data is scanned.
    """
    rows = [
        (name, i, field.name, _type_name(field.dataType))
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields, start=1)
    ]
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)
