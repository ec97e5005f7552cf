import datetime as dt
import random

from tidelake.operators import lineage
from tidelake.operators import metadata as md

# Snapshot logs and manifest entries here are made up for the test.


def _chain_forest(spark, n=60, seed=1):
    rnd = random.Random(seed)
    rows, parent = [], {}
    for i in range(1, n + 1):
        p = rnd.choice([None] + list(range(max(1, i - 5), i))) if i > 1 else None
        if i % 17 == 0:
            p = 10_000 + i  # a parent that has expired from the log
        parent[i] = p
        rows.append((i, "t", p, "append", dt.datetime(2026, 3, 1) + dt.timedelta(minutes=i), "m", {}, 0))
    df = spark.createDataFrame(rows, "snapshot_id long, table_name string, parent_id long, operation string, "
                                     "committed_at timestamp, manifest_list string, summary map<string,string>, "
                                     "schema_id int")
    return df, parent


def test_ancestor_pairs_match_brute_force(spark):
    snaps, parent = _chain_forest(spark)
    starts = snaps.selectExpr("snapshot_id AS start_id")
    got = {(r.start_id, r.ancestor_id) for r in md.ancestor_pairs(snaps, starts).collect()}
    expected = set()
    for s in parent:
        cur = s
        while cur in parent:
            expected.add((s, cur))
            cur = parent[cur]
    assert got == expected


def test_live_files_follow_adds_and_deletes(spark):
    snaps, parent = _chain_forest(spark, n=5, seed=2)
    entries = spark.createDataFrame([
        ("f1", "ADDED", 1, "t", 0, ("A", None), 10, 100),
        ("f1", "ADDED", 1, "t", 0, ("A", None), 10, 100),
        ("f2", "ADDED", 2, "t", 0, ("B", None), 20, 200),
        ("f1", "DELETED", 3, "t", 0, ("A", None), 10, 100),
    ], "file_path string, status string, snapshot_id long, table_name string, spec_id int, "
       "partition struct<symbol:string,bucket:int>, record_count long, file_size_in_bytes long")
    starts = snaps.selectExpr("snapshot_id AS start_id")
    live = md.live_files(entries, md.ancestor_pairs(snaps, starts))
    got = {(r.start_id, r.file_path) for r in live.collect()}
    anc = lambda s: {s} | (anc(parent[s]) if parent.get(s) in parent else set())
    expected = set()
    for s in parent:
        a = anc(s)
        if 1 in a and 3 not in a:
            expected.add((s, "f1"))
        if 2 in a:
            expected.add((s, "f2"))
    assert got == expected


def test_totals_and_expiry_match_brute_force(spark):
    rnd = random.Random(3)
    snaps, parent = _chain_forest(spark, n=50, seed=4)
    entries = [(f"f{rnd.randint(0, 25)}", rnd.choice(["ADDED", "ADDED", "DELETED"]), rnd.randint(1, 52)) for _ in range(160)]
    size = lambda path: int(path[1:]) + 1
    table = spark.createDataFrame([(f, status, s, "t", size(f)) for f, status, s in entries],
                                  "file_path string, status string, snapshot_id long, table_name string, record_count long")

    def live(s):
        lineage_ = set()
        while s in parent:
            lineage_.add(s)
            s = parent[s]
        return ({f for f, status, at in entries if status == "ADDED" and at in lineage_}
                - {f for f, status, at in entries if status == "DELETED" and at in lineage_})

    totals = {r.snapshot_id: (r.total_files, r.total_records) for r in lineage.snapshot_totals(snaps, table).collect()}
    assert totals == {s: (len(live(s)), sum(map(size, live(s)))) for s in parent}
    heads = spark.createDataFrame([("t", 7, dt.datetime(2026, 4, 1))], "table_name string, snapshot_id long, made_current_at timestamp")
    plan = lineage.expire_plan(snaps, heads, table, dt.datetime(2026, 3, 1, 0, 40)).collect()
    gone = {s for s in parent if s < 40 and s != 7}
    assert {r.snapshot_id for r in plan if r.kind == "snapshot"} == gone
    assert {r.file_path for r in plan if r.kind == "data_file"} == (
        set().union(*map(live, gone)) - set().union(*[live(s) for s in parent if s not in gone]))


def test_totals_pair_no_snapshot_with_its_ancestors(spark):
    n = 300  # one chain: all pairs would be 45,150 rows
    snaps = spark.range(1, n + 1).selectExpr(
        "id AS snapshot_id", "'t' AS table_name", "CASE WHEN id > 1 THEN id - 1 END AS parent_id", "'append' AS operation",
        "timestamp_seconds(id) AS committed_at", "map() AS summary")
    walk = lineage.tree_walk(snaps)
    entries = snaps.selectExpr("concat('f', snapshot_id) AS file_path", "'ADDED' AS status", "snapshot_id", "table_name", "1L AS record_count")
    assert walk.count() == lineage.live_stretches(entries, walk).count() == n
    assert {r.snapshot_id: r.total_files for r in lineage.snapshot_totals(snaps, entries).collect()} == {i: i for i in range(1, n + 1)}
