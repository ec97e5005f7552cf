"""Retention, compaction and changelog of the keyed ingest.  Rows and times are made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidelake.functions.decode import TRADE_DDL, TRADE_FIELDS
from tidelake.operators.maintenance import retention_steps
from tidelake.operators.table import Table, VersionNotFound, path_exists
from tidelake.session import fresh_dir
from tidelake.streaming import upkeep as module
from tidelake.streaming.ingest import create_keyed_table, upsert_batch

START = dt.datetime(2026, 3, 2, 9)


def history(spark, n_batches=9):
    rng, rows = random.Random(1), []
    for b in range(n_batches):
        for o in range(rng.randint(0, 12)):
            rows.append((b, f"t{rng.randint(0, 25)}", rng.choice("AB"), float(rng.randint(1, 3)), 1, None, START + dt.timedelta(minutes=b), 0, 100 * b + o))
    return rows, spark.createDataFrame(rows, f"batch_id long, {TRADE_DDL}, seq_timestamp timestamp, seq_partition int, seq_offset long")


def state(rows, upto):
    """Latest row of each trade in batches up to ``upto``."""
    return {r[1]: tuple(r[1:6]) for r in sorted(rows, key=lambda r: r[6:]) if r[0] <= upto}


def applied(changes):
    """An empty table after all changes, in the order of their compactions."""
    table = {}
    for batch in sorted({c.compacted_batch for c in changes}):
        mine = [c for c in changes if c.compacted_batch == batch]
        for c in mine:
            row = tuple(c[f] for f in TRADE_FIELDS)
            if c.change_type == "insert":
                assert c.trade_id not in table
            elif c.change_type == "update_before":
                assert table[c.trade_id] == row
        table.update({c.trade_id: tuple(c[f] for f in TRADE_FIELDS) for c in mine if c.change_type in ("insert", "update_after")})
    return table


@pytest.mark.parametrize("stops_at", [None, "rewrite_current", "changes_since_compaction"])
def test_changes_give_the_table_also_after_a_stop(spark, monkeypatch, stops_at):
    rows, frame = history(spark)
    batches = [(b, START + dt.timedelta(minutes=b)) for b in range(9)]
    table, changelog = create_keyed_table(spark, fresh_dir(spark, "up")), module.create_changelog(spark, fresh_dir(spark, "up-log"))
    if stops_at:
        calls, original = [], getattr(module, stops_at)

        def fails_second(*args, **kwargs):
            calls.append(1)
            if len(calls) == 2:
                raise RuntimeError("stopped for the test")
            return original(*args, **kwargs)

        monkeypatch.setattr(module, stops_at, fails_second)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            module.replay_batches(table, frame, batches, "job", changelog, 4)
        monkeypatch.undo()
        table, changelog = Table(spark, table.root), Table(spark, changelog.root)
    for _ in range(2):  # the second replay changes nothing
        module.replay_batches(table, frame, batches, "job", changelog, 4)
        changes = changelog.read().collect()
        assert applied(changes) == state(rows, 8) == {r.trade_id: tuple(r) for r in table.read().collect()}
        assert {c.compacted_batch for c in changes} <= {3, 7, 8}
        assert max(Counter((c.compacted_batch, c.trade_id, c.change_type) for c in changes).values()) == 1


def test_versions_left_read_as_before_and_expired_files_go(spark):
    rows, frame = history(spark, 12)
    batches = [(b, START + dt.timedelta(minutes=20 * b)) for b in range(12)]
    table, changelog = create_keyed_table(spark, fresh_dir(spark, "keep")), module.create_changelog(spark, fresh_dir(spark, "keep-log"))
    module.replay_batches(table, frame, batches, "job", changelog, 3)
    left = table.versions()
    assert left[-1]["commit_id"] == table.head()["commit_id"] and 5 <= len(left) <= 20
    for version in left:
        read = {r.trade_id: tuple(r) for r in table.read(version["commit_id"]).collect()}
        assert read == state(rows, version["source_batch"])
    expired = [c for c in table.commits() if c["operation"] != "expire" and c["commit_id"] not in {v["commit_id"] for v in left}]
    with pytest.raises(VersionNotFound):
        table.read(expired[0]["commit_id"])
    used = {(s, w) for v in left for s, w, _ in table.live_writes(v["commit_id"])}
    first = (expired[0]["added"][0]["spec_id"], expired[0]["added"][0]["write_id"])
    assert first not in used and not path_exists(spark, table.write_dir(*first))
    assert all(path_exists(spark, table.write_dir(*w)) for w in used)


def test_stream_upkeep_compacts_when_due(spark):
    rows, frame = history(spark, 5)
    table, changelog = create_keyed_table(spark, fresh_dir(spark, "live")), module.create_changelog(spark, fresh_dir(spark, "live-log"))
    log = frame.withColumnsRenamed({"seq_timestamp": "timestamp", "seq_partition": "partition", "seq_offset": "offset"}).withColumn("topic", F.lit("t"))
    for b in (0, 1, 1, 2, 3, 4):
        upsert_batch(table, log.where(F.col("batch_id") == b), b)
        module.upkeep(table, changelog, compact_every=2)
    assert applied(changelog.read().collect()) == state(rows, 3)
    assert {r.trade_id: tuple(r) for r in table.read().collect()} == state(rows, 4)


def test_retention_after_each_commit():
    at = lambda minutes: [(i, START + dt.timedelta(minutes=minutes * i)) for i in range(30)]
    assert [len(retention_steps([], at(m))[0]) for m in (1, 7, 60)] == [20, 9, 5]
    held, expired = retention_steps([], at(7))
    assert sorted(held + expired) == at(7) and retention_steps(at(7)[:3], [])[0] == at(7)[:3]
