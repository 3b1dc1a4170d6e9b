import random

import pytest
from pyspark.sql import Window, functions as F

from paddock.functions.scans import Running, running


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows for the test: one key holds most rows, some keys and values are null.
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        k = "hot" if i % 3 else rnd.choice(["a", "b", None, "c"])
        k2 = rnd.choice([1, 2])
        v = None if rnd.random() < 0.2 else rnd.randint(-5, 50)
        rows.append((k, k2, i, v))
    return spark.createDataFrame(rows, "k string, k2 int, seq int, v int")


@pytest.mark.parametrize("parts", [1, 7, 40])
def test_running_equals_window(spark, skewed, parts):
    specs = [Running("s_inc", "sum", F.col("v")), Running("s_exc", "sum", F.col("v"), exclusive=True),
             Running("m_inc", "max", F.col("v")), Running("m_exc", "max", F.col("v"), exclusive=True)]
    got = running(skewed, ["k", "k2"], ["seq"], specs, partitions=parts, spread=True)
    w = Window.partitionBy("k", "k2").orderBy("seq")
    inc, exc = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    want = skewed.select("k", "k2", "seq", "v", F.sum("v").over(inc).alias("s_inc"),
                         F.sum("v").over(exc).alias("s_exc"), F.max("v").over(inc).alias("m_inc"),
                         F.max("v").over(exc).alias("m_exc"))
    cols = ["k", "k2", "seq", "v", "s_inc", "s_exc", "m_inc", "m_exc"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == \
        sorted(map(tuple, want.select(*cols).collect()), key=str)
    if parts > 1:
        hot_tasks = (running(skewed, ["k", "k2"], ["seq"], specs[:1], partitions=parts, spread=True)
                     .where("k = 'hot'").select(F.spark_partition_id()).distinct().count())
        assert hot_tasks > 1


def test_small_keys_use_a_plain_window(spark, skewed):
    specs = [Running("s", "sum", F.col("v"))]
    plain = running(skewed, ["k"], ["seq"], specs)
    assert "RepartitionByRange" not in plain._jdf.queryExecution().logical().toString()
    spread = running(skewed, ["k"], ["seq"], specs, partitions=5, spread=True)
    assert sorted(map(tuple, plain.select("k", "seq", "s").collect()), key=str) == \
        sorted(map(tuple, spread.select("k", "seq", "s").collect()), key=str)


def test_lap_rule_spread_equals_plain(spark, odd_dir, monkeypatch):
    from paddock.operators import ingest
    from paddock.plans import jobs
    from tests.compare import rows
    plain = jobs.run_update_laps(spark, odd_dir)
    monkeypatch.setattr(ingest, "HOT_KEY_ROWS", 0)
    spread = jobs.run_update_laps(spark, odd_dir)
    assert rows(spread["outcomes"]) == rows(plain["outcomes"])
    assert rows(spread["sessions"]) == rows(plain["sessions"])


@pytest.mark.parametrize("parts", [3, 41, 97])
def test_running_totals_with_tied_negative_events(spark, parts):
    # Made-up events for the test: pairs of -1 share one place in the order.
    rows = [(k, i // 2, -1 if i % 6 in (2, 3) else 1) for k in range(40) for i in range(60)]
    events = spark.createDataFrame(rows, "k int, seq int, v int")
    specs = [Running("s", "sum", F.col("v"))]
    order = Window.partitionBy("k", "seq")
    last_of_ties = lambda df: {(r.k, r.seq): r.s for r in df.select(
        "k", "seq", F.when(F.max("v").over(order) > 0, F.max("s").over(order)).otherwise(F.min("s").over(order)).alias("s")).collect()}
    assert last_of_ties(running(events, ["k"], ["seq"], specs, partitions=parts, spread=True)) == \
        last_of_ties(running(events, ["k"], ["seq"], specs, spread=False))
