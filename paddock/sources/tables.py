"""Schema-checked Parquet scans of the stored tables and request logs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from paddock.db import Db
from paddock.schema import LOGS, TABLES


class SchemaMismatch(ValueError):
    """A stored file lacks a declared column or holds it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, path: str) -> None:
    types = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in types:
            raise SchemaMismatch(f"{path}: column {field.name} is missing")
        if types[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{path}: column {field.name} is {types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with the declared schema, never inferred.

    The file footers are checked first, so a missing column or a column of
    another type fails the job instead of silently reading as nulls.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


# What a scan gives for a column that a part file lacks; no stored row holds these values.
_ABSENT = {T.LongType(): "-9223372036854775807L", T.IntegerType(): "-2147483647", T.StringType(): "'\\u0000column is missing\\u0000'",
           T.DateType(): "date'0001-01-01'", T.TimestampNTZType(): "timestamp_ntz'0001-01-01 00:00:00.000001'"}


def scan_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """:func:`read_table` for reading every row, which also fails where a single part file lacks a column.

    Parquet scans fill such a column with its default value, here one that
    stands for nothing else, and each value is checked as it is read.  Filters on
    the result don't reach the files, so jobs that read parts of a table use
    :func:`read_table`.  A boolean column has no value to spare and isn't checked.
    """
    read_table(spark, path, schema)
    guarded = T.StructType([T.StructField(f.name, f.dataType, True, {"CURRENT_DEFAULT": d, "EXISTS_DEFAULT": d})
                            if (d := _ABSENT.get(f.dataType)) else f for f in schema.fields])

    def checked(f: T.StructField) -> Column:
        if f.dataType not in _ABSENT:
            return F.col(f.name)
        missing = F.raise_error(F.lit(f"{path}: column {f.name} is missing in a part file")).cast(f.dataType)
        return F.when(F.col(f.name) == F.expr(_ABSENT[f.dataType]), missing).otherwise(F.col(f.name)).alias(f.name)

    return spark.read.schema(guarded).parquet(path).select(*map(checked, schema.fields))


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name), TABLES[name])


def load_log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name), LOGS[name])


def load_db(spark: SparkSession, tables_dir: str, next_rider_id: int | None = None) -> Db:
    """The four stored tables of one folder as a :class:`Db`."""
    return Db(**{name: load_table(spark, tables_dir, name) for name in TABLES},
              next_rider_id=next_rider_id)
