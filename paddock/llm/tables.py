"""Reading corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.sources.store import fresh_dir, write_table


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (one file or a folder of part files) in ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


class Work:
    """A fresh folder under ``spark.checkpoint.dir`` for the tables of one run.

    ``keep`` writes a table once and returns it read back, so a lost executor
    costs only the tasks it held, never the steps before.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.path = fresh_dir(spark, job)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, os.path.join(self.path, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often and in whatever lambda it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)
