"""A database that is kept in one folder and changed by numbered batches of requests.

Each batch goes through three steps: its requests are judged, the partitions
that it changes are written as new versions beside the old ones, and then the
batch is marked as applied, which shows all its changes at once.  The judgement is
kept, and a batch that was stopped writes the same partitions when it is applied
again, so no batch can take effect twice.  One process may change a database at
a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from paddock.db import Db
from paddock.functions.joins import broadcast_if_small, join_ids, mark_asked, only_asked
from paddock.functions.keys import stored_key
from paddock.operators import ingest, removal
from paddock.operators.command_log import Steps
from paddock.operators.outcomes import outcome_columns
from paddock.schema import TABLES
from paddock.sources.partitioned import PartitionedTable, gathered
from paddock.sources.store import NEXT_RIDER_ID

OUTCOME = ["seq", "status", "reason", "message"]


class BatchOrder(ValueError):
    """A batch was applied before the one ahead of it was finished."""


class MaintainedDb:
    """The database under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.tables = {name: PartitionedTable(spark, os.path.join(path, "tables", name), schema, "session_date" if name == "sessions" else None)
                       for name, schema in TABLES.items()}

    def _steps(self, batch: int) -> Steps:
        return Steps(self.spark, os.path.join(self.path, "batches", f"{batch:08d}"))

    def _applied(self) -> int:
        """The number of the last batch that was applied."""
        pattern = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(self.path, "batches", "*", "applied", "_SUCCESS"))
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return max(int(f.getPath().getParent().getParent().getName()) for f in found)

    def create(self, db: Db) -> None:
        """Fill the folder with the tables of ``db``, as batch 0."""
        steps = self._steps(0)
        if not steps.done("applied"):
            steps.step("next_rider_id", lambda: self._counter(db.resolved_next_rider_id()))
            for name, table in self.tables.items():
                table.replace(table.added(getattr(db, name), 0))
            self._finish(steps)

    def load(self) -> Db:
        """The tables as they are now."""
        counters = self.spark.read.schema(NEXT_RIDER_ID).parquet(os.path.join(self.path, "batches", "*", "next_rider_id"))
        batch = self._applied()
        return Db(**{name: table.rows(batch) for name, table in self.tables.items()},
                  next_rider_id=counters.agg(F.max("next_rider_id")).first()[0])

    def apply(self, batch: int, kind: str, requests: DataFrame) -> DataFrame:
        """Apply ``requests`` of one ``kind`` (a request log's name) as number ``batch``; returns their outcomes.

        Batches count from 1 and go in order.  A batch that was applied before
        changes nothing and returns the outcomes that it had.
        """
        steps = self._steps(batch)
        if not steps.done("applied"):
            if not self._steps(batch - 1).done("applied"):
                raise BatchOrder(f"batch {batch - 1} has to be applied before batch {batch}")
            for name, partitions in _CHANGES[kind](self, steps, batch, requests).items():
                self.tables[name].replace(partitions)
            self._finish(steps)
        return self.spark.read.parquet(steps.path("judged")).select(*OUTCOME)

    def written(self, batch: int) -> DataFrame:
        """``table_name``, ``month``, ``batch`` and ``rows`` of every partition that ``batch`` wrote."""
        out = self.spark.createDataFrame([], "table_name string, month string, batch long, rows long")
        for name, table in self.tables.items():
            out = out.unionByName(table.written(batch).withColumn("table_name", F.lit(name)))
        return out

    def _counter(self, next_id: int) -> DataFrame:
        return self.spark.createDataFrame([(next_id,)], NEXT_RIDER_ID).coalesce(1)

    def _finish(self, steps: Steps) -> None:
        steps.step("applied", lambda: self.spark.range(1))

    # What each kind of request changes: the new partitions by table name.  Everything derives from the written judgement.

    def _class_requests(self, steps: Steps, batch: int, requests: DataFrame) -> dict[str, DataFrame]:
        judged = steps.step("judged", lambda: ingest.judge_class_requests(self.load(), requests))
        return {"classes": self.tables["classes"].added(ingest.registered_classes(judged), batch)}

    def _rider_requests(self, steps: Steps, batch: int, requests: DataFrame) -> dict[str, DataFrame]:
        db = self.load()
        judged = steps.step("judged", lambda: ingest.number_rider_requests(db, requests, db.next_rider_id))
        riders = ingest.registered_riders(judged)
        steps.step("next_rider_id", lambda: self._counter(db.next_rider_id + riders.count()))
        return {"riders": self.tables["riders"].added(riders, batch)}

    def _session_requests(self, steps: Steps, batch: int, requests: DataFrame) -> dict[str, DataFrame]:
        judged = steps.step("judged", lambda: ingest.judge_bookings(self.load(), requests))
        return {"sessions": self.tables["sessions"].added(ingest.booked_sessions(judged), batch)}

    def _lap_requests(self, steps: Steps, batch: int, requests: DataFrame) -> dict[str, DataFrame]:
        sessions = self.tables["sessions"]
        cols = [*outcome_columns("update_laps", ingest.UPDATE_LAPS_CODES), *ingest.SESSION_KEY, "laps", "_reason"]
        judged = steps.step("judged", lambda: ingest.judge_lap_reports(
            requests, ingest.stored_session_keys(sessions.rows(batch - 1), requests)).select(*cols))
        accepted = judged.where("status = 0").select(*ingest.SESSION_KEY).distinct()
        marked = lambda rows: mark_asked(rows.withColumn("_bike", stored_key("bike_id")), accepted, ingest.SESSION_KEY, "_asked")

        def merged(rows: DataFrame) -> DataFrame:
            """Only sessions with a report are joined with the reports."""
            rows = marked(rows).drop("_bike")
            reported = ingest.merge_laps(rows.where("_asked"), judged)
            return gathered(reported).unionByName(rows.where("not _asked")).drop("_asked")

        return {"sessions": sessions.changed(batch, lambda rows: marked(rows).where("_asked"), merged)}

    def _rider_removals(self, steps: Steps, batch: int, requests: DataFrame) -> dict[str, DataFrame]:
        codes = outcome_columns("remove_riders", removal.REMOVE_RIDERS_CODES)
        judged = steps.step("judged", lambda: removal.judge_rider_removals(self.load(), requests).select(*codes, "rider_id"))
        return self._without_riders(judged.where("status = 0").select("rider_id").distinct(), batch)

    def _class_removals(self, steps: Steps, batch: int, requests: DataFrame) -> dict[str, DataFrame]:
        judged = steps.step("judged", lambda: removal.judge_class_removals(self.load(), requests))
        gone = broadcast_if_small(judged.where("status = 0").select("_cid").distinct())
        own = lambda how: lambda rows: rows.withColumn("_cid", stored_key("class_id")).join(gone, "_cid", how).drop("_cid")
        classes, riders = self.tables["classes"], self.tables["riders"]
        # An id may be shared with a rider of another class, whose row stays.
        ids = own("left_semi")(riders.read(batch - 1)).select("rider_id").distinct()
        return {"classes": classes.changed(batch, own("left_semi"), own("left_anti")), "riders": riders.changed(batch, own("left_semi"), own("left_anti")),
                "sessions": self._without_riders(ids, batch, ["sessions"])["sessions"]}

    def _without_riders(self, ids: DataFrame, batch: int, tables: list[str] = ["riders", "sessions"]) -> dict[str, DataFrame]:
        small = broadcast_if_small(ids)

        def rest(rows: DataFrame) -> DataFrame:
            if small is not ids:
                return rows.join(small, "rider_id", "left_anti")
            # Too many ids for every task: only rows that may have one of them are moved.
            rows = mark_asked(rows, ids, ["rider_id"], "_asked")
            kept = join_ids(rows.where("_asked"), ids, "rider_id", "left_anti")
            return gathered(kept).unionByName(rows.where("not _asked")).drop("_asked")

        return {name: self.tables[name].changed(batch, lambda rows: only_asked(rows, ids, ["rider_id"]), rest) for name in tables}


_CHANGES = {"class_requests": MaintainedDb._class_requests, "rider_requests": MaintainedDb._rider_requests,
            "session_requests": MaintainedDb._session_requests, "lap_requests": MaintainedDb._lap_requests,
            "rider_removals": MaintainedDb._rider_removals, "class_removals": MaintainedDb._class_removals}
