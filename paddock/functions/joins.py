"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Largest row count a dimension side may have to be broadcast without a shuffle.
BROADCAST_ROW_LIMIT = 1_000_000
# Size of the filter for more keys than that: 16 MB, one key in seventy passing by chance for two million keys.
FILTER_BITS = 1 << 27
# Rows of one key that a single join task may take, and the number of shares that a busier key is dealt over.
BUSY_KEY_ROWS = 1_000_000
SHARES = 64


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after checking the side really is small.

    The check reads at most ``max_rows + 1`` rows.  Beyond the limit the plain
    DataFrame is returned and Spark plans a shuffle join (which adaptive
    execution may still turn into a broadcast from runtime statistics).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_ids(df: DataFrame, ids: DataFrame, key: str, how: str, counted: DataFrame | None = None,
             max_rows: int = BROADCAST_ROW_LIMIT, busy_rows: int = BUSY_KEY_ROWS) -> DataFrame:
    """``df`` joined with ``ids``, one row per ``key``, so that no task gets all rows of a busy key.

    Up to ``max_rows`` ids are broadcast.  Beyond that, rows whose key is null or
    held by more than ``busy_rows`` rows are dealt over ``SHARES`` shares, and each
    share gets its own copy of the id.  Keys are counted in ``counted``, by default
    ``df``; give the table that ``df`` was made from where that is cheaper to read.
    """
    small = broadcast_if_small(ids, max_rows)
    if small is not ids:
        return df.join(small, key, how)
    rows = df if counted is None else counted
    busy = [r[0] for r in rows.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > busy_rows).select(key).collect()]
    share = F.pmod(F.xxhash64(*df.columns), F.lit(SHARES)).cast("int")
    dealt = df.withColumn("_share", F.when(F.col(key).isNull() | F.col(key).isin(busy), share).otherwise(0))
    shares = F.when(F.col(key).isin(busy), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(ids.withColumn("_share", F.explode(shares)), [key, "_share"], how).drop("_share")


def in_even_tasks(df: DataFrame) -> DataFrame:
    """The rows of ``df`` dealt over tasks by their whole content.

    A task that reads a well packed file gets tens of millions of rows, and
    counting them by a key that hardly repeats holds as many keys in memory.
    Dealt out first, each task has a small share of them.
    """
    return df.repartition(*df.columns)


def mark_asked(df: DataFrame, asked: DataFrame, keys: list[str], name: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``name`` to ``df``: whether ``asked`` may hold the row's ``keys``; where it is false, it doesn't.

    Nothing of ``df`` is shuffled.  Up to ``max_rows`` rows of ``asked`` are compared
    exactly.  Beyond that a bit for the hash of each key goes to every task,
    ``FILTER_BITS`` in all, which marks a few other rows too.
    """
    wanted = asked.select(*keys)
    small = broadcast_if_small(wanted, max_rows)
    if small is not wanted:
        found = F.broadcast(wanted.distinct().withColumn(name, F.lit(True)))
        return df.join(found, keys, "left").select(*df.columns, F.coalesce(name, F.lit(False)).alias(name))
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    # Words of 32 bits, made once per bucket, so that a row only looks up one of them; a word's first byte is its highest.
    word = lambda i: F.conv(F.hex(F.substring("_bits", (i * 4 + 1).cast("int"), F.lit(4))), 16, 10).cast("long")
    words = bits.select("_bucket", F.transform(F.sequence(F.lit(0), F.lit(1023)), word).alias("_words"))
    position = F.bitmap_bit_position(place).cast("int")
    marked = F.getbit(F.get("_words", F.shiftright(position, 5)), position.bitwiseAND(31).bitwiseXOR(24)) == 1
    return (df.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(words), "_bucket", "left")
            .select(*df.columns, F.coalesce(marked, F.lit(False)).alias(name)))


def only_asked(df: DataFrame, asked: DataFrame, keys: list[str], max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` cut to about the ``keys`` found in ``asked`` before anything is shuffled.

    A few other rows may pass (see :func:`mark_asked`), so use it ahead of a join on the same keys.
    """
    return mark_asked(df, asked, keys, "_asked", max_rows).where("_asked").drop("_asked")
