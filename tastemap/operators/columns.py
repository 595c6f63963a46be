"""Helpers to create, project and cast DataFrames to the schemas that operators expect."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemap.functions.numbers import finite_number, is_finite, whole_number

_NUMERIC_TYPES = ("int", "bigint", "double")


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan, so reading it starts no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )


def project_columns(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select `columns`, a mapping from output name to source column name or expression."""
    return df.select(*columns.values()).toDF(*columns)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to int, bigint or double. Values that cannot be converted become null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: _try_cast_numeric(F.col(name), dtypes[name], target)
            for name, target in types.items()
        }
    )


def _try_cast_numeric(value: Column, source_type: str, target_type: str) -> Column:
    """Cast a value without rounding; return null if it is malformed, non-finite or out of range."""
    if target_type not in _NUMERIC_TYPES:
        raise ValueError(
            f"Cannot convert to {target_type}; choose from {_NUMERIC_TYPES}."
        )
    if source_type in ("tinyint", "smallint", "int", "bigint"):
        return value.try_cast(target_type)
    if source_type in ("float", "double") or source_type.startswith("decimal"):
        is_castable = is_finite(value) if target_type == "double" else value % 1 == 0
        return F.when(is_castable, value.try_cast(target_type))
    text = value.cast("string")
    if target_type == "double":
        return finite_number(text)
    return whole_number(text).try_cast(target_type)
