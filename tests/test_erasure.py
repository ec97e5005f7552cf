"""Erasing trades for good, and finding a key's partition without reading others."""

from collections import Counter
import datetime as dt

import pytest

from tidelake.functions.bucket import bucket_of_value
from tidelake.functions.decode import TRADE_DDL
from tidelake.operators.erasure import erase
from tidelake.operators.keyed import changes_since_compaction, rewrite_current
from tidelake.operators.maintenance import live_files
from tidelake.operators.places import create_places, lookup, refresh_places
from tidelake.operators.table import Table, VersionNotFound
from tidelake.plans import tables
from tidelake.session import fresh_dir
from tidelake.streaming.ingest import create_append_table, create_keyed_table

# Trades here are made up for the test.
ORDER = ", seq_timestamp timestamp, seq_partition int, seq_offset bigint"


def trades(spark, *rows):
    return spark.createDataFrame([(i, s, p, 1, None) for i, s, p in rows], TRADE_DDL)


def upserts(spark, minute, *rows):
    at = dt.datetime(2026, 1, 20, 10, minute)
    return spark.createDataFrame([(i, s, p, 1, None, at, 0, n) for n, (i, s, p) in enumerate(rows)], TRADE_DDL + ORDER)


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "trade_id string")


def held(spark, table):
    """All trade_ids in the Parquet files under the table's folder, read without the table's own code."""
    found = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(table.data_dir)
    return {r[0] for r in found.select("f1").collect()}


def test_erased_rows_leave_versions_and_files(spark):
    table = create_append_table(spark, fresh_dir(spark, "erase"))
    v1 = table.append(trades(spark, ("a", "TCS", 1.0), ("b", "TCS", 2.0), (None, "TCS", 3.0), ("A", "\u0001 %", 4.0), ("c", "\u0001 %", 4.0)))
    v2 = table.append(trades(spark, ("d", "INFY", 5.0), ("d", "INFY", 5.0)))
    before, untouched = Counter(table.read().collect()), {r.file_path for r in live_files(table).where("records = 2").collect()}
    assert erase(table, ids(spark, "a", "A", "zz", None)) == []
    assert Counter(table.read().collect()) == Counter({r: n for r, n in before.items() if r.trade_id not in ("a", "A")})
    assert held(spark, table) == {"b", "c", "d", None}
    assert table.head()["operation"] == "erase"
    assert any("INFY" in f for f in untouched & {r.file_path for r in live_files(table).collect()})
    for version in (v1, v2):
        with pytest.raises(VersionNotFound):
            table.read(version)
    again = table.head()["commit_id"]
    assert erase(table, ids(spark, "a", "A")) == erase(table, ids(spark).limit(0)) == []
    assert table.head()["commit_id"] == again
    erase(table, ids(spark, "b", "c", "d"))
    assert [r.trade_id for r in Table(spark, table.root).read().collect()] == [None]
    table.append(trades(spark, ("e", "TCS", 1.0)))
    assert table.read().count() == 2


def test_files_of_earlier_runs_are_named_not_deleted(spark):
    made = create_append_table(spark, fresh_dir(spark, "erase"))
    v1 = made.append(trades(spark, ("a", "TCS", 1.0)))
    made.append(trades(spark, ("b", "TCS", 1.0), ("c", "TCS", 1.0)))
    table = Table(spark, made.root)
    left = erase(table, ids(spark, "b"))
    assert len(left) >= 1 and "b" in held(spark, table)
    assert sorted(r.trade_id for r in Table(spark, made.root).read().collect()) == ["a", "c"]
    assert erase(table, ids(spark, "b")) == []
    assert table.read(v1).count() == 1  # never showed the trade


def test_keyed_table_loses_superseded_versions_and_keeps_its_changes_right(spark):
    table = create_keyed_table(spark, fresh_dir(spark, "erase"))
    table.append(upserts(spark, 0, ("a", "TCS", 1.0), ("b", "TCS", 1.0), ("c", "TCS", 1.0)), operation="upsert")
    rewrite_current(table)
    table.append(upserts(spark, 1, ("a", "INFY", 2.0), ("b", "INFY", 2.0)), operation="upsert")
    erase(table, ids(spark, "a"))
    assert held(spark, table) == {"b", "c"}
    assert sorted((r.trade_id, r.price) for r in table.read().collect()) == [("b", 2.0), ("c", 1.0)]
    changes = {(r.change_type, r.trade_id, r.price) for r in changes_since_compaction(table).collect()}
    assert changes == {("update_before", "b", 1.0), ("update_after", "b", 2.0)}


def test_erasing_from_ingested_tables(spark, small_dir):
    before = Counter(tuple(r) for r in tables.ingest_fan_out(spark, small_dir).collect())
    after = Counter(tuple(r) for r in tables.erase_trades(spark, small_dir).collect())
    assert after == Counter({r: n for r, n in before.items() if bucket_of_value(r[1], 16) != 0})
    assert after != before


def test_lookup_reads_one_bucket_of_one_partition(spark):
    table = create_keyed_table(spark, fresh_dir(spark, "places"))
    places = create_places(table, fresh_dir(spark, "index"), "symbol", 8)
    find = lambda symbol, key: [r.price for r in lookup(table, places, 8, symbol, key).collect()]
    assert find("TCS", "a") == []
    names = [f"k{i}" for i in range(40)]
    v1 = table.append(upserts(spark, 0, ("a", "TCS", 1.0), ("n", None, 7.0), *[(k, s, 0.0) for k in names for s in ("TCS",)]))
    assert find("TCS", "a") == [1.0] and find(None, "n") == [7.0]
    table.append(upserts(spark, 1, ("a", "INFY", 2.0), *[(k, "INFY", 1.0) for k in names[:20]]))
    assert find("TCS", "a") == [] and find("INFY", "a") == [2.0]
    table.append(upserts(spark, 2, ("a", "INFY", 3.0)))
    assert find("INFY", "a") == [3.0] and find("INFY", "none") == []
    folders = {f.split("/", 1)[1].rsplit("/", 1)[0] for f in _files_read(lookup(table, places, 8, "INFY", "a"))}
    assert folders == {f"symbol=INFY/trade_id_bucket={bucket_of_value('a', 8)}"}
    assert refresh_places(table, places) == table.head()["commit_id"]
    rewrite_current(table)
    assert find("INFY", "a") == [3.0]
    table.rollback_to(v1)
    assert find("TCS", "a") == [1.0] and find("INFY", "a") == []


def _files_read(df):
    """``write/<folders>/<file>`` of all files that the scan selects after pruning."""
    df.collect()
    out, todo = [], [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif node.getClass().getSimpleName().endswith("QueryStageExec"):
            todo.append(node.plan())
        elif node.getClass().getSimpleName() == "FileSourceScanExec":
            for p in node.inputRDD().partitions():
                out += [f.filePath().toString().split("/write=", 1)[1] for f in p.files()]
        else:
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return out
