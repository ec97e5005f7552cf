import datetime as dt

from tidelake.operators.quality import field_types, price_outliers

# Messages and trades here are made up for the test.


def test_repeated_names_count_once_per_type(spark):
    at = lambda s: dt.datetime(2026, 1, 20, 10, 0, s)
    messages = [b'{"a":1,"a":"x","a":2,"A":null,"":true}', b'{"a":2.5,"\\u0061":{"b":1},"a b":[1]}', b'{"a":1', b'[{"a":1}]', None]
    log = spark.createDataFrame([(at(i), m and bytearray(m)) for i, m in enumerate(messages)], "timestamp timestamp, value binary")
    got = {(r.field, r.json_type): (r.records, r.first_seen.second, r.last_seen.second) for r in field_types(log).collect()}
    assert got == {("a", "number"): (2, 0, 1), ("a", "string"): (1, 0, 0), ("A", "null"): (1, 0, 0), ("", "boolean"): (1, 0, 0),
                   ("a", "object"): (1, 1, 1), ("a b", "array"): (1, 1, 1)}


def test_outliers_beyond_the_lower_median(spark):
    day = dt.datetime(2026, 1, 20, 10)
    prices = {"a": 1.0, "b": 2.0, "c": 4.0, "d": 4.1, "e": 0.0, "f": 0.99}  # median of those above 0: 2
    data = [(k, "TCS", p, day) for k, p in prices.items()] + [("alone", "INFY", 9.0, day), ("bad", "X", -1.0, day), ("none", None, 0.0, day)]
    trades = spark.createDataFrame(data, "trade_id string, symbol string, price double, trade_time timestamp_ntz")
    got = {r.trade_id: r.median_price for r in price_outliers(trades, 2.0).collect()}
    assert got == {"d": 2.0, "e": 2.0, "f": 2.0, "bad": None}
