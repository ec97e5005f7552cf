import datetime as dt
import random

from pyspark.sql import functions as F

from tidelake.operators.ordering import global_index, running_max_before
from tidelake.plans.messages import late_trades

# Rows here are random, made up for the test.


def test_global_index_is_dense_and_ordered(spark):
    rnd = random.Random(3)
    data = [(rnd.randint(0, 3), i, rnd.random()) for i in range(500)]
    df = spark.createDataFrame(data, "p int, o long, x double")
    got = sorted((r.ordinal, r.p, r.o) for r in global_index(df, ["p", "o"], partitions=5).collect())
    expected = sorted((p, o) for p, o, _ in data)
    assert [i for i, _, _ in got] == list(range(len(data)))
    assert [(p, o) for _, p, o in got] == expected


def test_running_max_before_matches_brute_force(spark):
    rnd = random.Random(5)
    data = [(i, rnd.choice([None, rnd.randint(0, 1000)])) for i in range(400)]
    df = spark.createDataFrame(data, "t long, v long")
    got = {r.t: r.m for r in running_max_before(df, ["t"], "v", "m", partitions=6).collect()}
    best = None
    for t, v in data:
        assert got[t] == best, t
        if v is not None and (best is None or v > best):
            best = v


def test_running_max_with_one_hot_key(spark):
    data = [(1, i, i % 97) for i in range(300)] + [(2, i, 1000) for i in range(5)]
    df = spark.createDataFrame(data, "k int, t long, v long")
    got = running_max_before(df, ["k", "t"], "v", "m", partitions=4).where("k = 2 AND t = 0").first()
    assert got.m == 96
    assert running_max_before(df, ["k", "t"], "v", "m").where(F.col("m").isNull()).count() == 1


def test_late_trades_of_any_year(spark):
    at = lambda year, second=0: dt.datetime(year, 12, 31, 23, 59, second)
    times = [at(2025, 30), at(2025, 25), at(2025, 24), at(9999, 7), None, at(2025, 40), at(1, 1)]
    data = [(dt.datetime(2026, 1, 1, 0, i), 0, i, f"t{i}", "INFY", t) for i, t in enumerate(times)]
    trades = spark.createDataFrame(data, "timestamp timestamp, partition int, offset long, trade_id string, "
                                         "symbol string, trade_time timestamp_ntz")
    got = {r.offset: (r.trade_time, r.watermark, r.lateness_ms) for r in late_trades(trades).collect()}
    assert got[2] == (at(2025, 24), at(2025, 25), 1000)
    assert set(got) == {2, 5, 6}
    assert got[5][:2] == (at(2025, 40), at(9999, 2)) and got[6][0] == at(1, 1)
