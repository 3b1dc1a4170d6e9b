"""Reading request logs as streams, and per-batch state kept as Parquet folders.

Every stream here runs through ``foreachBatch``.  Each micro-batch writes what
it adds under ``<state>/<name>/batch=<id>``, overwriting that one folder, so a
batch that Spark replays after a failure replaces its own earlier output
instead of adding to it; the checkpoint folder tracks which input files were
taken.  Readers resolve the per-batch folders: for keyed results the row of
the highest batch wins (an upsert resolved on read), and mergeable partial
figures are merged.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

BATCH = "batch"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet stream of ``path``: a folder of part files, or one file.

    The file system tells which it is; a table's folder may well be named
    ``<table>.parquet``.  A path that doesn't exist yet is a folder to come.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


class BatchState:
    """Per-batch Parquet folders under one state folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path

    def exists(self, name: str) -> bool:
        p = self._path(os.path.join(self.root, name))
        return p.getFileSystem(self._conf).exists(p)

    def write(self, name: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, name, f"{BATCH}={batch_id}"))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Every batch written so far, with its ``batch`` number; empty before the first."""
        full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
        if not self.exists(name):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(os.path.join(self.root, name))

    def put_once(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` the first time only; later calls read the first value back."""
        path = os.path.join(self.root, name)
        if not self.exists(name):
            df.write.parquet(path)
        return self.spark.read.parquet(path)


def latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the highest batch (the batch column dropped)."""
    cols = [c for c in df.columns if c not in keys and c != BATCH]
    top = df.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH), *[F.col(c) for c in cols])).alias("_top"))
    return top.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in cols])


def null_safe_semi(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``df`` whose key columns equal a row of ``keys``, nulls matching nulls."""
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        e = df[c].eqNullSafe(k[f"_k_{c}"])
        cond = e if cond is None else cond & e
    return df.join(k, cond, "left_semi")


def run(stream: DataFrame, state_dir: str, handle: Callable[[DataFrame, int], None],
        output_mode: str = "append", available_now: bool = True):
    """Start ``stream`` into ``handle`` with its checkpoint under ``state_dir``.

    With ``available_now`` the query takes every file present, in as many
    micro-batches as its source options allow, and stops; started again with
    the same folder it resumes after the last committed batch.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
              .foreachBatch(handle))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
