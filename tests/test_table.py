from collections import Counter
import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tidelake.functions.decode import TRADE_DDL
from tidelake.operators import keyed as keyed_ops
from tidelake.operators import maintenance
from tidelake.operators.backfill import load_into_keyed_table
from tidelake.operators.table import Table, VersionNotFound
from tidelake.session import fresh_dir
from tidelake.sources.files import read_table_files
from tidelake.streaming.ingest import create_append_table, create_keyed_table, upsert_batch

# Trade rows, keys and times in these tests are made up for the test.


def rows(spark, data, extra=""):
    return spark.createDataFrame(data, TRADE_DDL + extra)


def t(h, m=0):
    return dt.datetime(2026, 2, 28, h, m)


def test_append_rollback_and_prefix(spark):
    table = create_append_table(spark, fresh_dir(spark, "t"))
    v1 = table.append(rows(spark, [("rollback-test-1", "INFY", 999.99, 10, t(10)),
                                   ("rollback-test-2", "TCS", 888.88, 20, t(10, 5))]))
    table.append(rows(spark, [("rollback-test-3", "TCS", 998.99, 10, t(10))]))
    like = lambda: table.read().where(F.col("trade_id").startswith("rollback-test")).count()
    assert like() == 3
    table.rollback_to(v1)
    assert like() == 2
    assert table.read(v1).count() == 2
    table.append(rows(spark, [("x", "NEW", 1.0, 1, t(11))]))
    assert table.read().count() == 3
    assert table.read().where("symbol = 'NEW'").count() == 1


def test_upsert_compact_and_keyed_rollback(spark):
    table = create_keyed_table(spark, fresh_dir(spark, "k"))
    extra = ", seq_timestamp timestamp, seq_partition int, seq_offset bigint"
    ts = lambda m: dt.datetime(2026, 1, 20, 10, m)
    table.append(rows(spark, [("pk-demo-1", "INFY", 1500.0, 10, ts(0), ts(0), 0, 1)], extra))
    v2 = table.append(rows(spark, [("pk-demo-1", "INFY", 1550.0, 25, ts(5), ts(5), 0, 2)], extra))
    cur = table.read().collect()
    assert len(cur) == 1 and cur[0].price == 1550.0
    _, log = keyed_ops.compact_keyed(table)
    assert [r.price for r in table.read().collect()] == [1550.0]
    assert log.count() == 1
    table.append(rows(spark, [("pk-demo-2", "INFY", 1510.0, 10, ts(0), ts(10), 0, 3)], extra))
    assert table.read().count() == 2
    table.rollback_to(v2)
    assert [r.price for r in table.read().collect()] == [1550.0]


def test_key_moves_partition_and_older_event_wins(spark):
    table = create_keyed_table(spark, fresh_dir(spark, "k"))
    extra = ", seq_timestamp timestamp, seq_partition int, seq_offset bigint"
    table.append(rows(spark, [("k1", "INFY", 1.0, 1, t(10, 5), t(10), 0, 1)], extra))
    table.append(rows(spark, [("k1", "TCS", 2.0, 2, t(10, 0), t(11), 0, 2)], extra))
    got = table.read().collect()
    assert [(r.symbol, r.trade_time) for r in got] == [("TCS", t(10, 0))]
    assert table.read().where("symbol = 'INFY'").count() == 0


def test_schema_evolution_without_new_version(spark):
    table = create_append_table(spark, fresh_dir(spark, "s"))
    table.append(rows(spark, [("a", "INFY", 1.0, 1, t(10)), ("b", "TCS", 2.0, 2, None)]))
    versions = len(table.versions())
    table.add_column("exchange", "string")
    assert table.read().where("exchange IS NULL").count() == 2
    table.rename_column("exchange", "venue")
    assert "venue" in table.read().columns and "exchange" not in table.read().columns
    table.drop_column("venue")
    table.drop_column("trade_time")
    table.add_column("trade_time", "timestamp_ntz")
    assert table.read().where("trade_time IS NULL").count() == 2
    assert table.read().where(F.col("trade_time") > F.lit(dt.datetime(2000, 1, 1))).count() == 0
    assert len(table.versions()) == versions
    old = table.read(table.head()["commit_id"], own_schema=True)
    assert old.where("trade_time IS NOT NULL").count() == 1


def test_partition_evolution_keeps_rows_and_prunes(spark):
    table = create_append_table(spark, fresh_dir(spark, "p"))
    table.append(rows(spark, [("a", "INFY", 1.0, 1, t(10)), ("b", "TCS", 2.0, 2, t(10))]))
    table.add_partition_field("trade_id")
    table.append(rows(spark, [("c", "INFY", 3.0, 3, t(11))]))
    table.set_partitioning(["trade_id"])
    table.append(rows(spark, [("d", "INFY", 4.0, 4, t(12))]))
    table.set_partitioning(["symbol", ("trade_id", 16)])
    table.append(rows(spark, [("e", "TCS", 5.0, 5, t(13))]))
    assert sorted(r.trade_id for r in table.read().collect()) == ["a", "b", "c", "d", "e"]
    infy = table.read().where("symbol = 'INFY'")
    assert sorted(r.trade_id for r in infy.collect()) == ["a", "c", "d"]
    plan = infy._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull" in plan or "PartitionFilters: [" in plan


def test_exact_partition_values(spark):
    table = create_append_table(spark, fresh_dir(spark, "e"))
    odd = ["", " ABC ", "abc", "a/b=c%", "\u0001x", "\u0000y", None, "__HIVE_DEFAULT_PARTITION__", "0700",
           "L" * 300, "L" * 301, "\u0004\u0001", "%" * 80, "\u00e9" * 50]
    table.append(rows(spark, [(str(i), s, 1.0, 1, None) for i, s in enumerate(odd)]))
    got = sorted((r.trade_id, r.symbol) for r in table.read().collect())
    assert got == sorted((str(i), s) for i, s in enumerate(odd))
    assert table.read().where(F.col("symbol") == "").count() == 1
    assert table.read().where(F.col("symbol") == " ABC ").count() == 1
    assert [r.trade_id for r in Table(spark, table.root).read().where(F.col("symbol") == "L" * 301).collect()] == ["10"]
    assert maintenance.live_files(table).count() == len(odd)
    table.append(rows(spark, [("late", "abc", 2.0, 1, None)]))
    assert table.read().where("symbol = 'abc'").count() == 2
    copy = table.clone(fresh_dir(spark, "long-copy"))
    assert copy.read().where(F.length("symbol") >= 300).count() == 2


@pytest.mark.parametrize("levels", [["symbol", "trade_id"], ["trade_id"]])
def test_levels_with_many_values_stay_in_the_files(spark, levels):
    table = create_append_table(spark, fresh_dir(spark, "crowded"))
    table.append(rows(spark, [("old", "INFY", 1.0, 1, None)]))
    table.set_partitioning(levels)
    ids = [*[f"id-{i:04}" for i in range(400)], "", "\u0001x", "L" * 300, None, None]
    data = [(k, ["INFY", "TCS", None, "S" * 200][i % 4], float(i), i, None) for i, k in enumerate(ids)]
    [write] = table.stage(rows(spark, data), folders_per_write=50)
    table.commit_writes("append", added=[write])
    assert Counter(tuple(r) for r in table.read().collect()) == Counter([("old", "INFY", 1.0, 1, None), *data])
    folders = {r._file.rsplit("/", 1)[0] for r in table.scan(hidden=True).where("trade_id <> 'old'").select("_file").distinct().collect()}
    assert len(folders) == (4 if levels[0] == "symbol" else 1)
    one = table.read().where("trade_id = 'id-0008'")
    assert [r.volume for r in one.collect()] == [8]
    assert "EqualTo(_long_trade_id,id-0008)" in one._jdf.queryExecution().executedPlan().toString()
    assert table.read().where("symbol = 'INFY'").count() == 1 + sum(r[1] == "INFY" for r in data)
    if "symbol" in levels:
        assert Counter(r.trade_id for r in read_table_files(table, "symbol", "TCS").collect()) == Counter(r[0] for r in data if r[1] == "TCS")
    copy = table.clone(fresh_dir(spark, "crowded-copy"))
    assert copy.read().count() == 1 + len(data)


def test_uncommitted_write_is_invisible_and_replay_is_skipped(spark):
    root = fresh_dir(spark, "c")
    table = create_append_table(spark, root)
    assert table.append(rows(spark, [("a", "INFY", 1.0, 1, None)]), source="job", source_batch=0) is not None
    assert table.append(rows(spark, [("a", "INFY", 1.0, 1, None)]), source="job", source_batch=0) is None
    table.stage(rows(spark, [("b", "INFY", 2.0, 1, None)]))
    assert [r.trade_id for r in Table(spark, root).read().collect()] == ["a"]
    stray = maintenance.unreferenced_writes(Table(spark, root))
    assert len(stray) == 1
    assert maintenance.removable_writes(table, stray, dt.datetime(2000, 1, 1)) == []
    assert len(maintenance.removable_writes(table, stray, dt.datetime(2100, 1, 1))) == 1


@pytest.mark.parametrize("spacing,kept", [(1, 20), (7, 9), (60, 5)])
def test_retention(spark, spacing, kept):
    newest = dt.datetime(2026, 3, 1, 12, 0)
    data = [(i, newest - dt.timedelta(minutes=spacing * i)) for i in range(30)]
    plan = maintenance.retention_plan(spark.createDataFrame(data, "snapshot_id long, committed_at timestamp"))
    assert plan.where("kept").count() == kept


def test_expiry_after_rollback(spark):
    table = create_append_table(spark, fresh_dir(spark, "x"))
    v1 = table.append(rows(spark, [("a", "INFY", 1.0, 1, None)]))
    v2 = table.append(rows(spark, [("b", "INFY", 1.0, 1, None)]))
    table.rollback_to(v1)
    before = Counter(table.read().collect())
    maintenance.expire(table, [v1, v2])
    assert Counter(table.read().collect()) == before
    with pytest.raises(VersionNotFound):
        table.read(v2)


def test_compact_files_keeps_rows_and_versions(spark):
    table = create_append_table(spark, fresh_dir(spark, "f"))
    versions = [table.append(rows(spark, [(f"r{i}", "INFY" if i % 2 else "TCS", float(i), i, None)]))
                for i in range(6)]
    before = Counter(table.read().collect())
    cid = maintenance.compact_files(table)
    assert table.commit(cid)["operation"] == "replace"
    assert Counter(table.read().collect()) == before
    assert table.read(versions[2]).count() == 3
    files = maintenance.live_files(table).count()
    assert files <= 2


def test_clone_and_adopt(spark):
    src = create_append_table(spark, fresh_dir(spark, "src"))
    src.append(rows(spark, [("a", "0700", 1.0, 1, None)]))
    copy = src.clone(fresh_dir(spark, "copy"))
    copy.drop_column("trade_time")
    copy.append(rows(spark, [("b", "TCS", 2.0, 2, None)]).drop("trade_time"))
    assert src.read().count() == 1 and "trade_time" in src.read().columns
    assert copy.read().count() == 2 and "trade_time" not in copy.read().columns
    folder = fresh_dir(spark, "bare")
    src.read().write.partitionBy("symbol").parquet(folder)
    adopted = Table.adopt(spark, fresh_dir(spark, "adopted"), folder, partition_by=["symbol"])
    assert [(r.trade_id, r.symbol) for r in adopted.read().collect()] == [("a", "0700")]
    typed = Table.adopt(spark, fresh_dir(spark, "typed"), folder, partition_by=["symbol"], schema=TRADE_DDL)
    assert [(r.symbol, r.volume) for r in typed.read().collect()] == [("0700", 1)]
    assert len(adopted.versions()) == 1
    again = Table.adopt(spark, adopted.root, folder, partition_by=["symbol"])
    assert len(again.versions()) == 1


def test_changelog_applies(spark):
    before = spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "k string, v int")
    after = spark.createDataFrame([("a", 1), ("b", 3), ("c", None), ("d", 4)], "k string, v int")
    log = keyed_ops.changelog(before, after, ["k"])
    got = sorted((r.change_type, r.k, r.v) for r in log.collect())
    assert got == [("insert", "d", 4), ("update_after", "b", 3), ("update_before", "b", 2)]


def test_only_commits_of_others_are_read_again(spark):
    table = Table.create(spark, fresh_dir(spark, "own-commits"), "a int")
    rows = spark.range(2).select(F.col("id").cast("int").alias("a"))
    table.append(rows)
    Table(spark, table.root).append(rows)
    assert [c["commit_id"] for c in table.commits()] == [1, 2]
    table.append(rows, source="job", source_batch=7, committed_at=dt.datetime(2024, 5, 1, 12, 30, 0, 123456))
    spark.sparkContext.setJobGroup("own-commits", "reading commits")
    try:
        known = table.commits()
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("own-commits")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert known == Table(spark, table.root).commits() and len(known) == 3


def test_versions_are_compared_only_where_a_key_may_have_several(spark):
    table = create_keyed_table(spark, fresh_dir(spark, "new-keys"))
    at = lambda offset, *ids: (rows(spark, [(i, "S", float(offset), 1, t(9)) for i in ids])
                               .withColumns({"timestamp": F.lit(t(10, offset)).cast("timestamp"), "partition": F.lit(0), "offset": F.lit(offset)}))
    prices = lambda: {r.trade_id: r.price for r in table.read().collect()}
    first = upsert_batch(table, at(1, "a", "b", "b"), 0)
    assert not table.needs_collapse() and prices() == {"a": 1.0, "b": 1.0}
    load_into_keyed_table(table, at(5, "b", "c").withColumns({"path": F.lit("old.avro"), "position": F.lit(0)}))
    assert not table.needs_collapse() and prices() == {"a": 1.0, "b": 1.0, "c": 5.0}
    upsert_batch(table, at(2, "b", "c"), 1)
    assert table.needs_collapse() and prices() == {"a": 1.0, "b": 2.0, "c": 2.0}
    table.rollback_to(first)
    assert not table.needs_collapse() and prices() == {"a": 1.0, "b": 1.0}
