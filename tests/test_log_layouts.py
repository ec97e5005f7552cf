"""The trade log as one file or a folder of files, and times in sessions of other zones."""

import datetime as dt
import json
import os

from tidelake.functions.decode import decode_trades
from tidelake.operators.keyed import compact_keyed
from tidelake.operators.maintenance import expire
from tidelake.plans import common, messages
from tidelake.session import fresh_dir
from tidelake.sources.log import LOG_SCHEMA
from tidelake.streaming.ingest import create_keyed_table


def test_a_folder_of_log_files_is_read_whole_and_again_when_it_grows(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "trade_log.parquet")).where("offset % 20 = 0")
    folder = fresh_dir(spark, "log-folder")
    log.repartition(3).write.parquet(f"{folder}/trade_log.parquet")
    wanted = decode_trades(common.records(spark, folder)).count()
    assert wanted and common.append_table(spark, folder).read().count() == wanted
    # A made-up trade that arrives later.
    value = json.dumps({"trade_id": "late", "symbol": "ZQX", "price": 1, "volume": 1, "trade_time": None}).encode()
    later = spark.createDataFrame([(b"late", value, "equity-trades", 0, 1 << 40, dt.datetime(2026, 3, 28), 1)], LOG_SCHEMA)
    later.write.mode("append").parquet(f"{folder}/trade_log.parquet")
    assert common.append_table(spark, folder).read().count() == wanted + 1


def test_fields_with_line_ends_or_hidden_fractions_are_bad(spark):
    # Made-up messages.
    values = ['{"price": "12.5\\n"}', '{"volume": "7\\n"}', '{"volume": 10.00000000000000001}',
              '{"trade_time": "2026-03-02T10:00:00\\n"}', '{"volume": 10.0, "price": "12.5"}']
    rows = decode_trades(spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i int, value binary"),
                         keep=["i"]).orderBy("i").collect()
    assert [(r.price, r.volume, r.trade_time) for r in rows] == [(None,) * 3] * 4 + [(12.5, 10, None)]


def test_lateness_does_not_depend_on_the_session_zone(spark, small_dir):
    def late():
        return {(r.partition, r.offset): (r.lateness_ms, r.watermark - r.trade_time)
                for r in messages.late_arrivals(spark, small_dir).collect()}

    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = late()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows and all(ms == gap // dt.timedelta(milliseconds=1) for ms, gap in rows.values())


def test_compaction_after_the_previous_one_expired(spark):
    table = create_keyed_table(spark, fresh_dir(spark, "keyed"))
    for n in (1, 2, 3):  # made-up trades
        table.append(spark.createDataFrame(
            [(f"t{n}", "ZQX", float(n), n, None, dt.datetime(2026, 3, n), 0, n)],
            "trade_id string, symbol string, price double, volume int, trade_time timestamp_ntz, "
            "seq_timestamp timestamp, seq_partition int, seq_offset bigint"))
        if n < 3:
            compacted, _ = compact_keyed(table)
    expire(table, [compacted])
    _, changes = compact_keyed(table)
    assert table.read().count() == 3
    assert {r.trade_id for r in changes.collect()} >= {"t3"}
