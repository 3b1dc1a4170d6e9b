"""Job output folders, and saving or loading a whole :class:`Db`.

Outputs go to a fresh folder under the shared checkpoint folder the cluster
names in ``spark.checkpoint.dir``; a job never writes over a path it reads.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from paddock.db import Db
from paddock.schema import FIRST_RIDER_ID, TABLES
from paddock.sources.tables import read_table

NEXT_RIDER_ID = T.StructType([T.StructField("next_rider_id", T.LongType())])


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root


def fresh_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new, unused output folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(root or shared_root(spark), "paddock", f"{job}-{stamp}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and return the written table read back.

    Reading back cuts the lineage: later steps and retries of lost executors
    start from the written files instead of recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cluster_sessions(sessions: DataFrame) -> DataFrame:
    """Order sessions so one rider's rows, and within it one bike's, sit together.

    Range partitioning on (rider_id, bike_id, session_date) keeps a rider's
    rows contiguous across consecutive files while still splitting a rider who
    holds a large share of all sessions over several tasks; Parquet row-group
    statistics then let per-rider reads skip most of the table.
    """
    return (sessions.repartitionByRange("rider_id", "bike_id", "session_date")
            .sortWithinPartitions("rider_id", "bike_id", "session_date"))


def save_db(db: Db, path: str) -> Db:
    """Write the four tables and the rider id counter under a new folder."""
    spark = db.sessions.sparkSession
    out = {}
    for name in TABLES:
        df = getattr(db, name)
        if name == "sessions":
            df = cluster_sessions(df)
        out[name] = write_table(df, os.path.join(path, name))
    next_id = db.resolved_next_rider_id()
    spark.createDataFrame([(next_id,)], NEXT_RIDER_ID).coalesce(1).write.parquet(
        os.path.join(path, "next_rider_id"))
    return Db(**out, next_rider_id=next_id)


def empty_db(spark: SparkSession) -> Db:
    """A database without rows, whose first rider will get the first id."""
    return Db(**{name: spark.createDataFrame([], schema) for name, schema in TABLES.items()}, next_rider_id=FIRST_RIDER_ID)


def load_saved_db(spark: SparkSession, path: str) -> Db:
    """Read back a folder written by :func:`save_db`."""
    tables = {name: read_table(spark, os.path.join(path, name), schema)
              for name, schema in TABLES.items()}
    counter = spark.read.schema(NEXT_RIDER_ID).parquet(os.path.join(path, "next_rider_id"))
    next_id = counter.agg(F.max("next_rider_id")).first()[0]
    return Db(**tables, next_rider_id=None if next_id is None else int(next_id))
