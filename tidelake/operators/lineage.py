"""Questions about all snapshots at once, by places in the snapshot tree.

A walk around the tree passes every snapshot twice, on entering and on leaving
its descendants.  The place of each pass is found by list ranking with pointer
doubling: log2(snapshots) rounds of joins over two rows per snapshot.  A
snapshot descends from another exactly if the walk enters it between the
other's two passes.  Each file is thus live over a few stretches of the walk,
and totals are running sums over it: snapshots are never paired with their
ancestors.

The running sums read one row per pass, so at most two per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.operators.metadata import current_snapshots, distinct_entries
from tidelake.session import shared_dir

#: More rounds than any list of snapshots can need.
MOST_ROUNDS = 64
ENTER, LEAVE = 0, 1


def tree_walk(snapshots: DataFrame) -> DataFrame:
    """``snapshot_id, tree, entered, left`` of each snapshot; a missing parent makes it the root of a tree."""
    shared_dir(snapshots.sparkSession)
    ids = snapshots.select(F.col("snapshot_id").alias("parent"))
    nodes = (snapshots.select("snapshot_id", F.col("parent_id").alias("parent")).join(ids, "parent", "left_semi")
             .unionByName(snapshots.select("snapshot_id", F.col("parent_id").alias("parent")).join(ids, "parent", "left_anti")
                          .withColumn("parent", F.lit(None).cast("bigint"))))
    siblings = Window.partitionBy("parent").orderBy("snapshot_id")
    nodes = nodes.select("snapshot_id", "parent", F.when(F.col("parent").isNotNull(), F.lead("snapshot_id").over(siblings)).alias("sibling"))
    first = nodes.where("parent IS NOT NULL").groupBy("parent").agg(F.min("snapshot_id").alias("child"))
    nodes = nodes.join(first.withColumnRenamed("parent", "snapshot_id"), "snapshot_id", "left")
    stop = lambda node, side: F.struct(node.alias("node"), F.lit(side).alias("side"))
    child, sibling, parent = F.col("child"), F.col("sibling"), F.col("parent")
    after_enter = F.when(child.isNotNull(), stop(child, ENTER)).otherwise(stop(F.col("snapshot_id"), LEAVE))
    after_leave = F.when(sibling.isNotNull(), stop(sibling, ENTER)).when(parent.isNotNull(), stop(parent, LEAVE))
    passes = nodes.select(F.explode(F.array(
        F.struct(stop(F.col("snapshot_id"), ENTER).alias("at"), after_enter.alias("to")),
        F.struct(stop(F.col("snapshot_id"), LEAVE).alias("at"), after_leave.alias("to")))).alias("p")).select("p.*")
    # Each row knows how far ahead the row is that it points to, and in the end that of its tree's last pass.
    walk = passes.select("at", "to", F.when(F.col("to").isNull(), 0).otherwise(1).cast("bigint").alias("ahead"),
                         F.coalesce("to", "at").getField("node").alias("tree")).checkpoint()
    for _ in range(MOST_ROUNDS):
        if walk.where("to IS NOT NULL").isEmpty():
            break
        further = walk.select(F.col("at").alias("to"), F.col("to").alias("to2"), F.col("ahead").alias("ahead2"), F.col("tree").alias("tree2"))
        walk = (walk.join(further, "to", "left")
                .select("at", F.col("to2").alias("to"), (F.col("ahead") + F.coalesce("ahead2", F.lit(0))).alias("ahead"),
                        F.coalesce("tree2", "tree").alias("tree")).checkpoint())
    else:
        raise ValueError("the snapshots' parents form a circle")
    place = lambda side: F.max(F.when(F.col("at.side") == side, -F.col("ahead")))
    return walk.groupBy(F.col("at.node").alias("snapshot_id"), "tree").agg(place(ENTER).alias("entered"), place(LEAVE).alias("left"))


def live_stretches(entries: DataFrame, walk: DataFrame) -> DataFrame:
    """Stretches ``entered`` to ``left`` of the walk over which each file counts (``sign`` 1) or no longer does (-1).

    A file counts from the snapshot that added it to all its descendants, but
    for the snapshot that deleted it and those after it.
    """
    placed = distinct_entries(entries).join(walk, "snapshot_id")
    added = F.col("status") == "ADDED"
    # In the order of the walk; of one snapshot's entries the deletion comes first, since it wins.
    before = Window.partitionBy("tree", "file_path").orderBy("entered", added).rowsBetween(Window.unboundedPreceding, -1)
    reach = lambda of: F.coalesce(F.max(F.when(of, F.col("left"))).over(before) >= F.col("entered"), F.lit(False))
    known = (placed.withColumn("_deleted", reach(~added)).withColumn("_added", reach(added))
             .withColumn("_counts", added & ~F.col("_deleted") & ~F.col("_added")))
    return (known.withColumn("_records", F.last(F.when(F.col("_counts"), F.col("record_count")), ignorenulls=True).over(before))
            .where(F.col("_counts") | (~added & F.col("_added") & ~F.col("_deleted")))
            .select("table_name", "file_path", "tree", "entered", "left", F.when(added, 1).otherwise(-1).alias("sign"),
                    F.when(added, F.col("record_count")).otherwise(F.col("_records")).alias("records")))


def _running(by_place: DataFrame, names: list[str]) -> DataFrame:
    upto = Window.partitionBy("tree").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return by_place.select("tree", "place", *[F.sum(n).over(upto).alias(n) for n in names])


def snapshot_totals(snapshots: DataFrame, entries: DataFrame) -> DataFrame:
    """Per snapshot: added, deleted and live file counts and record totals."""
    e = distinct_entries(entries)
    own = e.groupBy("snapshot_id").agg(
        F.count(F.when(F.col("status") == "ADDED", 1)).alias("added_files"), F.count(F.when(F.col("status") == "DELETED", 1)).alias("deleted_files"),
        F.sum(F.when(F.col("status") == "ADDED", F.col("record_count"))).alias("added_records"))
    walk = tree_walk(snapshots)
    change = lambda place, sign: F.struct(F.col(place).alias("place"), (sign * F.col("sign")).alias("files"), (sign * F.col("sign") * F.col("records")).alias("records"))
    changes = (live_stretches(entries, walk).select("tree", F.explode(F.array(change("entered", 1), change("left", -1))).alias("c"))
               .select("tree", "c.*"))
    stops = walk.select("tree", F.col("entered").alias("place"), F.lit(0).alias("files"), F.lit(0).alias("records"))
    by_place = changes.unionByName(stops).groupBy("tree", "place").agg(F.sum("files").alias("files"), F.sum("records").alias("records"))
    totals = (walk.join(_running(by_place, ["files", "records"]), (F.col("place") == F.col("entered")) & (by_place["tree"] == walk["tree"]))
              .select("snapshot_id", F.col("files").alias("total_files"), F.col("records").alias("total_records")))
    counts = ["added_files", "deleted_files", "added_records", "total_files", "total_records"]
    return (snapshots.join(own, "snapshot_id", "left").join(totals, "snapshot_id", "left")
            .select("snapshot_id", "table_name", "parent_id", "operation", "committed_at", "summary",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def expire_plan(snapshots: DataFrame, heads: DataFrame, entries: DataFrame, before) -> DataFrame:
    """Snapshots committed before ``before`` (never a current one) and the files only they keep alive."""
    current = current_snapshots(heads).select("snapshot_id", F.lit(True).alias("_current"))
    marked = (snapshots.join(current, "snapshot_id", "left")
              .select("snapshot_id", "table_name", ((F.col("committed_at") < F.lit(before)) & F.col("_current").isNull()).alias("expired")))
    walk = tree_walk(snapshots)
    stop = lambda place, gone, kept: F.struct(F.col(place).alias("place"), gone.cast("bigint").alias("gone"), kept.cast("bigint").alias("kept"))
    stops = (walk.join(marked, "snapshot_id")
             .select("tree", F.explode(F.array(stop("entered", F.col("expired"), ~F.col("expired")), stop("left", F.lit(0), F.lit(0)))).alias("s"))
             .select("tree", "s.*"))
    seen = _running(stops, ["gone", "kept"]).join(stops.select("tree", "place", F.col("gone").alias("gone_here"), F.col("kept").alias("kept_here")), ["tree", "place"])
    at_start = seen.select("tree", F.col("place").alias("entered"), (F.col("gone") - F.col("gone_here")).alias("gone_from"), (F.col("kept") - F.col("kept_here")).alias("kept_from"))
    at_end = seen.select("tree", F.col("place").alias("left"), F.col("gone").alias("gone_to"), F.col("kept").alias("kept_to"))
    files = (live_stretches(entries, walk).join(at_start, ["tree", "entered"]).join(at_end, ["tree", "left"])
             .groupBy("table_name", "file_path").agg(F.sum(F.expr("sign * (gone_to - gone_from)")).alias("gone"), F.sum(F.expr("sign * (kept_to - kept_from)")).alias("kept"))
             .where("gone > 0 AND kept = 0")
             .select("table_name", F.lit("data_file").alias("kind"), F.lit(None).cast("bigint").alias("snapshot_id"), "file_path"))
    return marked.where("expired").select("table_name", F.lit("snapshot").alias("kind"), "snapshot_id",
                                          F.lit(None).cast("string").alias("file_path")).unionByName(files)
