"""Booking requests delivered as text files.

A record is one line of four fields separated by tabs: ``seq``, ``rider_id``,
``bike_id`` and ``session_date``.  ``\\N`` stands for a missing value; a backslash,
tab, line feed or carriage return inside a field is written ``\\\\``, ``\\t``, ``\\n`` or
``\\r``.  So a line is always a whole record, and large files can be split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.schema import SESSION_REQUESTS

NULL = r"\N"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
FIELDS = ["seq", "rider_id", "bike_id", "session_date"]


def escaped(text: Column) -> Column:
    """A field as a record holds it."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for plain, code in ESCAPES.items():
        out = F.replace(out, F.lit(plain), F.lit(code))
    return F.coalesce(out, F.lit(NULL))


def _plain(field: Column) -> Column:
    """The text of a field; pieces between escaped backslashes are decoded on their own."""

    def decoded(piece: Column) -> Column:
        for plain, code in ESCAPES.items():
            piece = F.replace(piece, F.lit(code), F.lit(plain))
        return piece

    return F.when(field != NULL, F.array_join(F.transform(F.split(field, r"\\\\"), decoded), "\\"))


def read_bookings(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(bookings, unreadable records as ``record``) of the text files under ``path``.

    Dates may lack leading zeros and the time (``2018-10-1``, ``2018-10-1 9:05:00``).
    A record is unreadable if it hasn't four fields, its ``seq`` is missing, or a
    number or date makes no sense.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("record"), F.split("value", "\t").alias("parts"))
    texts = {name: _plain(F.get("parts", F.lit(i))) for i, name in enumerate(FIELDS)}
    types = {f.name: f.dataType for f in SESSION_REQUESTS.fields}
    rows = lines.select("record", F.size("parts").alias("n"), *[t.alias(f"_{c}") for c, t in texts.items()])
    rows = rows.withColumns({c: F.col(f"_{c}").try_cast(types[c]) for c in FIELDS})
    sound = (F.col("n") == len(FIELDS)) & F.col("seq").isNotNull()
    for c in FIELDS:
        sound = sound & (F.col(c).isNotNull() | F.col(f"_{c}").isNull())
    return rows.where(sound).select(*FIELDS), rows.where(~sound).select("record")
