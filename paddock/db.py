"""The four stored tables held together as one immutable value."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, functions as F

from paddock.schema import FIRST_RIDER_ID


@dataclass(frozen=True)
class Db:
    """Classes, riders, bikes and sessions, plus the rider id counter.

    ``next_rider_id`` is the next id to issue.  It is kept beside the tables
    because ``max(rider_id) + 1`` would hand out ids of deleted riders again.
    ``None`` means "not known yet": it is then derived from the riders table.
    """

    classes: DataFrame
    riders: DataFrame
    bikes: DataFrame
    sessions: DataFrame
    next_rider_id: int | None = None

    def with_(self, **changes) -> "Db":
        return replace(self, **changes)

    def resolved_next_rider_id(self) -> int:
        """The stored counter, or one past the largest rider id (10 when empty)."""
        if self.next_rider_id is not None:
            return int(self.next_rider_id)
        top = self.riders.agg(F.max("rider_id").alias("m")).first()["m"]
        return FIRST_RIDER_ID if top is None else int(top) + 1
