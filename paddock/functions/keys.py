"""Key comparison rules.

Stored ids are compared with trailing spaces removed and their case kept, as a
fixed-width character column would compare them.  Ids that arrive in requests
or as arguments are normalised once on entry: trailing spaces removed, class
ids lower-cased, bike ids upper-cased.  Over-long ids are never cut; they
simply match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from paddock.schema import BIKE_CODE_PATTERN


def stored_key(col: str | Column) -> Column:
    """A stored id as it compares: trailing spaces removed, case as stored."""
    return F.rtrim(F.col(col) if isinstance(col, str) else col)


def request_class_id(col: str | Column) -> Column:
    return F.lower(stored_key(col))


def request_bike_id(col: str | Column) -> Column:
    return F.upper(stored_key(col))


def class_argument(class_id: str | None) -> str | None:
    """Normalise a class id given as a job argument."""
    return None if class_id is None else class_id.rstrip(" ").lower()


def is_bike_code(col: str | Column) -> Column:
    """True when the value, exactly as stored, is a well-formed bike code."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(BIKE_CODE_PATTERN)


def code_points(col: str | Column) -> Column:
    """Length in Unicode code points, every character counted."""
    return F.length(F.col(col) if isinstance(col, str) else col)
