"""Tables that change in place, at the cost of what a change touches.

A table is a Parquet folder partitioned by the batch that added a row and,
where rows have a date, by its month.  New rows become partitions of their own.
Changing or deleting rows writes only the partitions that hold some of them
again, once, as a new version that stands in for the older ones.  A partition is
always written as a whole, so doing it again does no harm.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

PLACE = ["month", "batch"]
NO_MONTH = "none"


def gathered(rows: DataFrame) -> DataFrame:
    """``rows`` brought together by partition, so that scattered rows make few files."""
    return rows.hint("rebalance", *PLACE)


class PartitionedTable:
    """A table under ``path`` with the columns of ``schema``; ``dated`` names the column that tells a row's month.

    A partition's ``version`` is the batch that wrote it.  One that lost all its
    rows still has to be written, so each changed one also gets a row that
    isn't ``live``; readers skip it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, dated: str | None = None):
        self.spark, self.path, self.schema, self.dated = spark, path, schema, dated

    def _folders(self, fits: Callable[[int], bool]) -> dict[tuple[str, int], str]:
        """The folder of each partition's newest version among those that fit, by month and batch."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "version=*", "month=*", "batch=*"))
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        parts = [[p.split("=", 1)[1] for p in f.getPath().toString().split("/")[-3:]] for f in found]
        newest: dict[tuple[str, int], int] = {}
        for version, month, batch in parts:
            if fits(int(version)):
                newest[month, int(batch)] = max(int(version), newest.get((month, int(batch)), -1))
        return {(month, batch): os.path.join(self.path, f"version={v}", f"month={month}", f"batch={batch}") for (month, batch), v in newest.items()}

    def _open(self, folders: list[str]) -> DataFrame:
        stored = T.StructType([*self.schema.fields, T.StructField("live", T.BooleanType()), T.StructField("version", T.LongType()),
                               T.StructField("month", T.StringType()), T.StructField("batch", T.LongType())])
        rows = self.spark.read.schema(stored).option("basePath", self.path).parquet(*folders) if folders else self.spark.createDataFrame([], stored)
        return rows.drop("version")

    def read(self, batch: int) -> DataFrame:
        """All rows as number ``batch`` left them, with ``month`` and ``batch``."""
        return self._open(list(self._folders(lambda version: version <= batch).values())).where("live").drop("live")

    def rows(self, batch: int) -> DataFrame:
        return self.read(batch).select(*self.schema.names)

    def written(self, batch: int) -> DataFrame:
        """``month``, ``batch`` and live ``rows`` of the partitions that number ``batch`` wrote."""
        return self._open(list(self._folders(lambda version: version == batch).values())).groupBy(*PLACE).agg(F.count_if("live").alias("rows"))

    def added(self, rows: DataFrame, batch: int) -> DataFrame:
        """``rows`` as partitions of ``batch``."""
        month = F.lit(None) if self.dated is None else F.substring(F.col(self.dated).cast("string"), 1, 7)
        placed = rows.select(*self.schema.names, F.coalesce(month, F.lit(NO_MONTH)).alias("month"), F.lit(batch).cast("long").alias("batch"))
        return gathered(placed).withColumns({"live": F.lit(True), "version": F.lit(batch)})

    def changed(self, batch: int, touched: Callable[[DataFrame], DataFrame], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """``change`` applied by number ``batch`` to the partitions that hold rows which ``touched`` picks.

        Only the partitions' names come to the driver, and only their files are
        read.  Rows are written from where they are read, so ``change`` has to
        bring those together that it moves (:func:`gathered`).
        """
        found = touched(self.read(batch - 1)).select(*PLACE).distinct().collect()
        folders = self._folders(lambda version: version < batch)
        rows = change(self._open([folders[r["month"], r["batch"]] for r in found]).where("live").drop("live"))
        marks = self.spark.createDataFrame([(r["month"], r["batch"], False) for r in found], "month string, batch long, live boolean")
        return (rows.withColumn("live", F.lit(True)).unionByName(marks, allowMissingColumns=True)
                .select(*self.schema.names, "live", *PLACE).withColumn("version", F.lit(batch)))

    def replace(self, partitions: DataFrame) -> None:
        """Write ``partitions`` as the version that stands in for those with the same month and batch; all others stay."""
        (partitions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("version", *PLACE).parquet(self.path))
