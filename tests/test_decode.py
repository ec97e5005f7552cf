import datetime as dt

from pyspark.sql import functions as F

from tidelake.functions.decode import decode_trades, with_decode_state
from tidelake.functions.encode import trade_json

# Wire messages made up for the test: good, partly bad and undecodable values.
MESSAGES = [
    b'{"trade_id":"a","symbol":"INFY","price":1500.25,"volume":10,"trade_time":"2026-01-20T10:00:00.123987"}',
    b'{"trade_id":"b","symbol":"TCS","price":1000.0,"volume":1000,"trade_time":"2026-01-20T10:00:00"}',
    b'{"trade_id":"c","price":"abc","volume":2}',
    b'{"trade_id":"d","price":"12.5","volume":"7"}',
    b'{"trade_id":"e","volume":3000000000,"trade_time":"nope","x":1}',
    b"{}",
    b'{"trade_id":"g"',
    b"junk",
    b'[{"trade_id":"h"}]',
    b'{"trade_id":"i"} trailing',
    b'{"trade_id":"j"}}',
    b'{"trade_id":"k"}]',
    b"\xff\xfe{}",
    b"",
    None,
    b"42",
    b'{"trade_id":7,"symbol":" ABC ","price":"N/A","volume":10.0,"trade_time":"2026-01-20 10:00:00"}',
    b'{"trade_id":"l","trade_time":"2026-02-30T10:00:00","price":0.0}',
    b'{"trade_id":"m","trade_time":"2026-01-20T10:00:00Z","volume":null}',
]


def _log(spark):
    rows = [(bytes(m) if m is not None else None, i) for i, m in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "value binary, offset long")


def test_decoded_rows(spark):
    got = {r.offset: r for r in decode_trades(_log(spark), keep=["offset"]).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 5, 16, 17, 18}
    a = got[0]
    assert (a.trade_id, a.symbol, a.price, a.volume) == ("a", "INFY", 1500.25, 10)
    assert a.trade_time == dt.datetime(2026, 1, 20, 10, 0, 0, 123000)
    assert got[1].trade_time == dt.datetime(2026, 1, 20, 10, 0, 0)
    assert (got[2].price, got[2].volume, got[2].symbol) == (None, 2, None)
    assert (got[3].price, got[3].volume) == (12.5, 7)
    assert (got[4].volume, got[4].trade_time) == (None, None)
    assert all(getattr(got[5], f) is None for f in ("trade_id", "symbol", "price", "volume", "trade_time"))
    odd = got[16]
    assert (odd.trade_id, odd.symbol, odd.price, odd.volume, odd.trade_time) == (None, " ABC ", None, 10, None)
    assert (got[17].trade_time, got[17].price) == (None, 0.0)
    assert (got[18].trade_time, got[18].volume) == (None, None)


def test_reject_reasons(spark):
    got = {r.offset: r._reason for r in with_decode_state(_log(spark)).collect()}
    assert got[6] == got[7] == got[9] == got[10] == got[11] == got[12] == "not_json"
    assert got[8] == got[15] == "not_object"
    assert got[13] == "empty"
    assert got[14] == "null_value"
    assert got[0] is None and got[5] is None


def test_encode_round_trip(spark):
    decoded = decode_trades(_log(spark), keep=["offset"])
    encoded = decoded.select("offset", F.encode(trade_json(), "UTF-8").alias("value"))
    again = decode_trades(encoded, keep=["offset"])
    assert sorted(decoded.collect()) == sorted(again.collect())
    sample = encoded.where("offset = 0").first().value.decode()
    assert '"trade_time":"2026-01-20T10:00:00.123000"' in sample


def test_repeated_field_names_keep_the_last_value(spark):
    log = spark.createDataFrame([(bytearray(b'{"trade_id":"a","trade_id":"b","price":1}'), 0)], "value binary, offset long")
    assert [(r.trade_id, r.price) for r in decode_trades(log, keep=["offset"]).collect()] == [("b", 1.0)]


def test_reasons_depend_on_the_whole_text(spark):
    # Messages made up for the test; the last three hold more than one JSON text.
    texts = {' \t\r\n{"a": 1}': None, '{}': None, '[{}]': "not_object", ' "{"': "not_object", "null": "not_object", "\f{}": "not_json",
             '{"a": 1}} x': "not_json", '{},{}': "not_json", '1,"k":{}': "not_json"}
    rows = spark.createDataFrame([(t.encode(),) for t in texts], "value binary")
    assert {bytes(r.value).decode(): r._reason for r in with_decode_state(rows).select("value", "_reason").collect()} == texts
