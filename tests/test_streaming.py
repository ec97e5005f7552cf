from collections import Counter
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidelake.functions.decode import TRADE_FIELDS, decode_trades
from tidelake.operators.maintenance import compact_files, live_files
from tidelake.operators.table import Table
from tidelake.session import fresh_dir
from tidelake.sources.log import distinct_records, read_log, stream_log_files
from tidelake.streaming.ingest import (append_batch, create_append_table, create_keyed_table, decoded_stream, fan_out,
                                       keyed_rows, run_until_caught_up, start_append_ingest,
                                       start_keyed_ingest, writes_overlapping)


def _segments(spark, small_dir, folder, parts=4, records=None):
    """Split the raw log (or its first ``records``) into offset-ordered segment files, like a topic's log segments."""
    log = pq.read_table(os.path.join(small_dir, "trade_log.parquet")).sort_by([("partition", "ascending"),
                                                                               ("offset", "ascending")]).slice(0, records)
    os.makedirs(folder, exist_ok=True)
    step = (log.num_rows + parts - 1) // parts
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"segment-{i:03d}.parquet")
        pq.write_table(log.slice(i * step, step), name)
        names.append(name)
    return names


def _expected(spark, log):
    return Counter(decode_trades(distinct_records(read_log(spark, log)))
                   .select(*TRADE_FIELDS).collect())


def test_restart_resumes_without_loss_or_duplicates(spark, small_dir, tmp_path):
    all_segments = _segments(spark, small_dir, str(tmp_path / "all"))
    live = tmp_path / "live"
    live.mkdir()
    table = create_append_table(spark, fresh_dir(spark, "stream-append"))
    ckpt = fresh_dir(spark, "stream-ckpt")
    for name in all_segments[:2]:
        os.link(name, live / os.path.basename(name))
    q = start_append_ingest(stream_log_files(spark, str(live), max_files_per_trigger=1), table, ckpt,
                            {"availableNow": True})
    run_until_caught_up(q)
    first = len(table.versions())
    for name in all_segments[2:]:
        os.link(name, live / os.path.basename(name))
    q = start_append_ingest(stream_log_files(spark, str(live), max_files_per_trigger=1),
                            Table(spark, table.root), ckpt, {"availableNow": True})
    run_until_caught_up(q)
    reopened = Table(spark, table.root)
    assert first == 2 and len(reopened.versions()) == 4
    assert Counter(reopened.read().collect()) == _expected(spark, os.path.join(small_dir, "trade_log.parquet"))


def test_replayed_batch_commits_once(spark, small_dir):
    table = create_append_table(spark, fresh_dir(spark, "replay"))
    batch = decode_trades(read_log(spark, os.path.join(small_dir, "trade_log.parquet")),
                          keep=["topic", "partition", "offset", "timestamp"])
    assert append_batch(table, batch, 7) is not None
    assert append_batch(table, batch, 7) is None
    assert len(table.versions()) == 1
    assert Counter(table.read().collect()) == _expected(spark, os.path.join(small_dir, "trade_log.parquet"))


def test_new_checkpoint_and_copies_across_batches_add_each_record_once(spark, small_dir, tmp_path):
    segments = _segments(spark, small_dir, str(tmp_path / "all"), parts=2, records=60)
    live = tmp_path / "live"
    live.mkdir()
    append, keyed = create_append_table(spark, fresh_dir(spark, "again")), create_keyed_table(spark, fresh_dir(spark, "again-k"))
    # The first segment comes twice under two names, so its records are copied across batches;
    # the second run has a new checkpoint and reads everything again, with one new segment.
    for names in (["0", "0-copy"], ["1"]):
        for name in names:
            os.link(segments[int(name[0])], live / f"{name}.parquet")
        for start, table in ((start_append_ingest, append), (start_keyed_ingest, keyed)):
            run_until_caught_up(start(stream_log_files(spark, str(live), max_files_per_trigger=1), table,
                                      fresh_dir(spark, "again-ckpt"), {"availableNow": True}))
    expected = _expected(spark, str(tmp_path / "all"))
    assert Counter(Table(spark, append.root).read().collect()) == expected
    assert {r.trade_id for r in Table(spark, keyed.root).read().collect()} == {r.trade_id for r in expected} - {None}


def test_keyed_stream_equals_latest_per_key(spark, small_dir, tmp_path):
    segments = _segments(spark, small_dir, str(tmp_path / "seg"), parts=3)
    table = create_keyed_table(spark, fresh_dir(spark, "stream-keyed"))
    q = start_keyed_ingest(stream_log_files(spark, str(tmp_path / "seg"), max_files_per_trigger=1), table,
                           fresh_dir(spark, "ckpt"), {"availableNow": True})
    run_until_caught_up(q)
    assert len(segments) == 3
    whole = decode_trades(distinct_records(read_log(spark, os.path.join(small_dir, "trade_log.parquet"))),
                          keep=["topic", "partition", "offset", "timestamp"])
    expected = Counter(keyed_rows(whole).select(*TRADE_FIELDS).collect())
    assert Counter(Table(spark, table.root).read().collect()) == expected


def test_fan_out_jobs_are_independent(spark, small_dir, tmp_path):
    _segments(spark, small_dir, str(tmp_path / "seg"), parts=2)
    factory = lambda: stream_log_files(spark, str(tmp_path / "seg"), max_files_per_trigger=1)
    append, keyed, jobs = fan_out(spark, factory, fresh_dir(spark, "fa"), fresh_dir(spark, "fk"),
                                  fresh_dir(spark, "fc"), {"availableNow": True})
    for job in jobs:
        run_until_caught_up(job)
    assert Counter(Table(spark, append.root).read().collect()) == _expected(spark, os.path.join(small_dir, "trade_log.parquet"))
    keyed_rows_now = Table(spark, keyed.root).read()
    assert keyed_rows_now.count() == keyed_rows_now.select("trade_id").distinct().count()
    assert keyed_rows_now.where(F.col("trade_id").isNull()).count() == 0


def test_only_writes_of_the_same_offsets_are_checked_for_repeats(spark):
    # Records made up for the test, in two log partitions whose offsets lie far apart.
    def batch(*places):
        rows = [("trades", p, o, f"{p}-{o}") for p, o in places]
        return spark.createDataFrame(rows, "topic string, partition int, offset long, trade_id string") \
            .selectExpr("*", "'TCS' AS symbol", "1D AS price", "1 AS volume", "CAST(NULL AS TIMESTAMP_NTZ) AS trade_time")
    table = create_append_table(spark, fresh_dir(spark, "ranges"))
    append_batch(table, batch((0, 1), (1, 1_000_000)), 0)
    append_batch(table, batch((0, 2), (1, 1_000_001)), 1)
    [_, second] = [w for _, w, _ in table.live_writes()]
    assert writes_overlapping(table, {"trades/0": [3, 9], "trades/1": [1_000_002, 1_000_009]}) == []
    assert writes_overlapping(table, {"trades/0": [2, 9], "trades/2": [0, 9]}) == [second]
    compact_files(table)
    assert writes_overlapping(table, {"trades/0": [3, 9]}) == []
    append_batch(table, batch((0, 2), (0, 3)), 2)
    assert sorted(r.trade_id for r in table.read().collect()) == ["0-1", "0-2", "0-3", "1-1000000", "1-1000001"]


def test_bulk_writes_take_more_tasks_for_more_rows(spark):
    table = create_append_table(spark, fresh_dir(spark, "sized"))
    rows = spark.range(400).selectExpr("CAST(id AS STRING) AS trade_id", "'TCS' AS symbol", "1D AS price", "1 AS volume",
                                       "CAST(NULL AS TIMESTAMP_NTZ) AS trade_time")
    table.commit_writes("append", added=table.stage(rows, rows_per_task=10))
    assert live_files(table).count() > 30


def test_messages_are_decoded_before_any_shuffle(spark, small_dir):
    trades = decoded_stream(read_log(spark, os.path.join(small_dir, "trade_log.parquet")))
    assert "Exchange" not in trades._jdf.queryExecution().executedPlan().toString()


def test_copies_in_a_write_are_dropped_after_its_only_shuffle(spark):
    # Records made up for the test; each stands in the batch three times.
    batch = spark.range(300).selectExpr("'trades' AS topic", "0 AS partition", "id % 100 AS offset", "CAST(id % 100 AS STRING) AS trade_id",
                                        "IF(id % 2 = 0, 'TCS', NULL) AS symbol", "1D AS price", "1 AS volume",
                                        "CAST(NULL AS TIMESTAMP_NTZ) AS trade_time")
    table = create_append_table(spark, fresh_dir(spark, "copies"))
    status = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("copies", "append a batch with copies")
    try:
        append_batch(table, batch, 0)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(int(r.trade_id) for r in table.read().collect()) == list(range(100))
    most = max(len(status.getJobInfo(j).stageIds) for j in status.getJobIdsForGroup("copies"))
    assert most == 2  # what is read, then what is written
