"""Human-readable outcome messages.

A message names the job and the request's seq, then says what happened.  It is
never null, whatever the request holds.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def outcome_message(job: str, seq: str | Column = "seq",
                    reason: str | Column = "reason") -> Column:
    s = F.col(seq) if isinstance(seq, str) else seq
    r = F.col(reason) if isinstance(reason, str) else reason
    return F.concat(F.lit(f"{job} request "), s.cast("string"), F.lit(": "),
                    F.coalesce(r, F.lit("accepted")))


def outcome_message_sql(job: str, seq: str = "seq", reason: str = "reason") -> str:
    """The same message as a DuckDB expression, for reference queries."""
    return f"'{job} request ' || cast({seq} as varchar) || ': ' || coalesce({reason}, 'accepted')"
