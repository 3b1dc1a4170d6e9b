from pyspark.sql import functions as F

from paddock.operators.outcomes import dense_positions


def test_positions_are_dense_without_exchange_reuse(spark):
    """Enough rows that range bounds are sampled, with nothing shared between the plans."""
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_500_000).select((F.col("id") * 7 % 1_500_007).alias("seq"))
        got = dense_positions(rows, "seq", "place", 40).agg(
            F.countDistinct("place").alias("n"), F.min("place").alias("low"), F.max("place").alias("high")).first()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
    assert (got.n, got.low, got.high) == (1_500_000, 0, 1_499_999)
