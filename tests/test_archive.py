"""Avro files and the archive load.  Files written here are made up for the tests."""

import datetime as dt
import json
import os
import struct
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tidelake.functions.decode import TRADE_FIELDS
from tidelake.operators.backfill import load_archive
from tidelake.plans import archive, common
from tidelake.session import fresh_dir
from tidelake.sources.avro import avro_file_report, decode_avro, read_avro_files
from tidelake.streaming.ingest import create_append_table, create_keyed_table

LOCAL_TIME = {"type": "long", "logicalType": "local-timestamp-millis"}
TYPES = {"trade_id": "string", "symbol": "string", "price": "double", "volume": "int", "trade_time": LOCAL_TIME,
         "exchange": "string", "note": "bytes", "big": "long", "ok": "boolean"}


def number(n):
    n, out = (n << 1) ^ (n >> 63), bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes(out + bytes([n]))


def value(v):
    if v is None:
        return number(0)
    if isinstance(v, dt.datetime):
        v = round((v - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
    body = (bytes([v]) if isinstance(v, bool) else number(v) if isinstance(v, int) else struct.pack("<d", v) if isinstance(v, float)
            else number(len(v.encode())) + v.encode() if isinstance(v, str) else number(len(v)) + v)
    return number(1) + body


def avro_file(names, blocks, codec="deflate"):
    schema = {"type": "record", "name": "Trade", "fields": [{"name": n, "type": ["null", TYPES[n]]} for n in names]}
    meta = {"avro.schema": json.dumps(schema).encode(), "avro.codec": codec.encode()}
    out = b"Obj\x01" + number(2) + b"".join(number(len(k)) + k.encode() + number(len(v)) + v for k, v in meta.items()) + b"\0" + b"m" * 16
    for rows in blocks:
        data = b"".join(value(v) for row in rows for v in row)
        if codec == "deflate":
            data = zlib.compress(data)[2:-4]
        out += number(len(rows)) + number(len(data)) + data + b"m" * 16
    return out


def test_files_of_several_schemas_are_read_together(spark, tmp_path):
    noon = dt.datetime(2026, 2, 1, 12, 0, 0, 5000)
    old = avro_file(["trade_id", "price"], [[("a", 1.5), (None, None)], [("ü", -2.0)]])
    new = avro_file(["exchange", "trade_id", "trade_time", "big", "ok", "note"], [[("X", "b", noon, -2**60, True, b"\0\xff")]], codec="null")
    cut = avro_file(["trade_id", "price"], [[("c", 3.0)], [("lost", 4.0)]])[:-20]
    files = {"old": old, "new": new, "cut": cut, "empty": avro_file(["trade_id"], []), "junk": b"no avro", "none": b""}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_avro_files(spark, str(tmp_path / "*")).collect()
    found = {(os.path.basename(r.path), r.position): r for r in rows}
    assert set(found) == {("old", 0), ("old", 1), ("old", 2), ("new", 0), ("cut", 0)}
    assert (found["old", 2].trade_id, found["old", 2].price, found["old", 2].exchange) == ("ü", -2.0, None)
    row = found["new", 0]
    assert (row.trade_id, row.price, row.trade_time, row.big, row.ok, bytes(row.note)) == ("b", None, noon, -2**60, True, b"\0\xff")
    table = spark.createDataFrame(list(files.items()) + [("null", None)], "path string, content binary")
    report = {r.path: (r.records, r.damage) for r in avro_file_report(table).collect()}
    assert report == {"old": (3, None), "new": (1, None), "cut": (1, "cut short"), "empty": (0, None),
                      "junk": (0, "not an Avro file"), "none": (0, "cut short"), "null": (0, "cut short")}
    assert decode_avro(table.where("path = 'old'"), "price double, later string").where("later IS NULL").count() == 3
    assert decode_avro(table.where("false")).collect() == []


def test_archive_table_is_read_in_full(spark, small_dir):
    for folder in (small_dir, small_dir.replace("sf0.001", "sf0.01")):
        files = common.read_raw(spark, folder, "trade_archive")
        rows, report = archive.archived_trades(spark, folder), avro_file_report(files)
        assert rows.count() == report.agg(F.sum("records")).first()[0] > 0
        assert rows.where("trade_time >= '2026-03-02' OR trade_time < '2026-02-01'").count() == 0
        assert rows.where("exchange IS NOT NULL").count() > 0 and rows.where("volume IS NULL").count() > 0


def test_repeated_and_interrupted_loads_change_nothing(spark):
    noon = dt.datetime(2026, 2, 1, 12)
    rows = [("f1", 0, "a", "S", 1.0, 1, noon), ("f1", 1, "a", "T", 2.0, 1, None), ("f1", 2, "a", "S", 1.0, 1, noon), ("f2", 0, "a", "U", 3.0, 1, noon),
            ("f2", 1, None, "S", 1.0, 1, noon), ("f2", 2, "live", "old", 0.5, 1, noon), ("f2", 3, "n", None, None, None, None)]
    records = spark.createDataFrame(rows, "path string, position long, trade_id string, symbol string, price double, volume int, trade_time timestamp_ntz")
    live = spark.createDataFrame([("live", "L", 9.0, 2, noon, dt.datetime(2026, 3, 3), 0, 7)],
                                 "trade_id string, symbol string, price double, volume int, trade_time timestamp_ntz, "
                                 "seq_timestamp timestamp, seq_partition int, seq_offset long")
    results = []
    for order in ("log first", "archive first"):
        append, keyed = create_append_table(spark, fresh_dir(spark, "fill-a")), create_keyed_table(spark, fresh_dir(spark, "fill-k"))
        if order == "log first":
            keyed.append(live, operation="upsert")
            load_archive(append, keyed, records.where("path = 'f0'"))
        load_archive(append, keyed, records)
        load_archive(append, keyed, records)
        if order == "archive first":
            keyed.append(live, operation="upsert")
        assert Counter(tuple(r) for r in append.read().collect()) == Counter(r[2:] for r in rows)
        results.append({r.trade_id: r.symbol for r in keyed.read().collect()})
    assert results == [{"a": "U", "live": "L", "n": None}] * 2


def test_live_tables_gain_the_archive(spark, small_dir):
    after = archive.backfill_archive(spark, small_dir)
    records = archive.archived_trades(spark, small_dir)
    before = common.append_table(spark, small_dir).read()
    assert after.where("target = 'append'").count() == before.count() + records.count()
    lacking = records.join(common.keyed_table(spark, small_dir).read(), "trade_id", "left_anti").where("trade_id IS NOT NULL")
    added = after.where("target = 'keyed'").select(*TRADE_FIELDS).exceptAll(common.keyed_table(spark, small_dir).read())
    assert added.count() == lacking.select("trade_id").distinct().count() > 0
