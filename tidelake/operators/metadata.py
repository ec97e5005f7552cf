"""Inspection of table-format metadata: snapshots, their ancestry and their files.

Inputs are the metadata relations of a lake's tables: the snapshot log
(snapshot_id, table_name, parent_id, ...), the log of head changes and the
manifest entries (file_path, status ADDED/DELETED, snapshot_id, ...).

Ancestry is computed by pointer doubling: a table of jumps u -> 2^k-th
ancestor is squared each round, and the set of (start, ancestor) pairs
doubles its reach each round, so a chain of depth d needs log2(d) rounds of
joins.  A missing parent ends a chain.  Live files of a snapshot are the
distinct paths with an ADDED entry from one of its ancestors and no DELETED
entry from one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.session import shared_dir

MAX_ROUNDS = 64


def current_snapshots(heads: DataFrame) -> DataFrame:
    """(table_name, snapshot_id) of each table's latest head change."""
    return heads.groupBy("table_name").agg(F.max_by("snapshot_id", "made_current_at").alias("snapshot_id"))


def ancestor_pairs(snapshots: DataFrame, starts: DataFrame) -> DataFrame:
    """(start_id, ancestor_id) for every start and each of its ancestors, itself included.

    ``starts`` has a column ``start_id``; starts absent from the snapshot
    log have no ancestors.
    """
    shared_dir(snapshots.sparkSession)
    ids = snapshots.select(F.col("snapshot_id").alias("_id"))
    jumps = (snapshots.where(F.col("parent_id").isNotNull())
             .select(F.col("snapshot_id").alias("node"), F.col("parent_id").alias("up"))
             .join(ids, F.col("up") == F.col("_id"), "left_semi")).checkpoint()
    reach = (starts.select("start_id").distinct()
             .join(ids, F.col("start_id") == F.col("_id"), "left_semi")
             .select("start_id", F.col("start_id").alias("node"))).checkpoint()
    for _ in range(MAX_ROUNDS):
        if jumps.isEmpty():
            return reach.select("start_id", F.col("node").alias("ancestor_id"))
        moved = reach.join(jumps, "node").select("start_id", F.col("up").alias("node"))
        reach = reach.unionByName(moved).checkpoint()
        jumps = (jumps.alias("a").join(jumps.alias("b"), F.col("a.up") == F.col("b.node"))
                 .select(F.col("a.node").alias("node"), F.col("b.up").alias("up"))).checkpoint()
    raise ValueError("the snapshots' parents form a circle")


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Manifest entries with identical repeats removed."""
    return entries.dropDuplicates(["file_path", "snapshot_id", "status"])


def live_files(entries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Live files of every start: start_id plus the ADDED entry's values."""
    e = distinct_entries(entries)
    added = (e.where(F.col("status") == "ADDED")
             .join(pairs, F.col("snapshot_id") == F.col("ancestor_id"))
             .drop("ancestor_id", "status"))
    deleted = (e.where(F.col("status") == "DELETED")
               .join(pairs, F.col("snapshot_id") == F.col("ancestor_id"))
               .select("start_id", "file_path"))
    return (added.join(deleted, ["start_id", "file_path"], "left_anti")
            .dropDuplicates(["start_id", "file_path"])
            .select("start_id", "table_name", "file_path", "spec_id", "partition", "record_count",
                    "file_size_in_bytes", F.col("snapshot_id").alias("added_by")))


def current_live_files(snapshots: DataFrame, heads: DataFrame, entries: DataFrame) -> DataFrame:
    """Live files of each table's current snapshot."""
    cur = current_snapshots(heads).select(F.col("snapshot_id").alias("start_id"))
    return live_files(entries, ancestor_pairs(snapshots, cur))


def partition_stats(files: DataFrame, by: list) -> DataFrame:
    return files.groupBy(*by).agg(F.sum("record_count").alias("records"),
                                  F.count(F.lit(1)).alias("files"),
                                  F.sum("file_size_in_bytes").alias("bytes"))


def newest_first(snapshots: DataFrame) -> DataFrame:
    """Snapshots numbered per table from 1, newest commit first (ties: larger id first)."""
    w = Window.partitionBy("table_name").orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc())
    return snapshots.select("table_name", F.row_number().over(w).cast("bigint").alias("position"),
                            "snapshot_id", "parent_id", "operation", "committed_at")


def history(snapshots: DataFrame, heads: DataFrame) -> DataFrame:
    """Head changes with parent and whether the snapshot is an ancestor of the current head."""
    cur = current_snapshots(heads)
    pairs = ancestor_pairs(snapshots, cur.select(F.col("snapshot_id").alias("start_id")))
    lineage = (pairs.join(cur, F.col("start_id") == F.col("snapshot_id"))
               .select("table_name", F.col("ancestor_id").alias("snapshot_id"), F.lit(True).alias("_anc")))
    parents = snapshots.select("snapshot_id", "parent_id")
    return (heads.join(parents, "snapshot_id", "left")
            .join(lineage, ["table_name", "snapshot_id"], "left")
            .select("table_name", "made_current_at", "snapshot_id", "parent_id",
                    F.coalesce("_anc", F.lit(False)).alias("is_current_ancestor")))


def write_sets(snapshots: DataFrame, heads: DataFrame, entries: DataFrame) -> DataFrame:
    """Per ancestor of each current snapshot: the files it added and deleted, with bounds."""
    cur = current_snapshots(heads)
    pairs = ancestor_pairs(snapshots, cur.select(F.col("snapshot_id").alias("start_id")))
    lineage = (pairs.join(cur, F.col("start_id") == F.col("snapshot_id"))
               .select("table_name", F.col("ancestor_id").alias("snapshot_id")))
    e = distinct_entries(entries)
    added = (e.where(F.col("status") == "ADDED").dropDuplicates(["snapshot_id", "file_path"])
             .groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("added_files"),
                                         F.sum("record_count").alias("added_records"),
                                         F.sum("file_size_in_bytes").alias("added_bytes"),
                                         F.min("partition.symbol").alias("min_symbol"),
                                         F.max("partition.symbol").alias("max_symbol")))
    deleted = (e.where(F.col("status") == "DELETED").groupBy("snapshot_id")
               .agg(F.count_distinct("file_path").alias("deleted_files")))
    return (lineage.join(added, "snapshot_id", "left").join(deleted, "snapshot_id", "left")
            .select("table_name", "snapshot_id",
                    F.coalesce("added_files", F.lit(0)).alias("added_files"),
                    F.coalesce("added_records", F.lit(0)).alias("added_records"),
                    F.coalesce("added_bytes", F.lit(0)).alias("added_bytes"),
                    "min_symbol", "max_symbol",
                    F.coalesce("deleted_files", F.lit(0)).alias("deleted_files")))


def normalize_scheme(path_col):
    """s3a:// and s3n:// read as s3://."""
    return F.regexp_replace(path_col, r"^s3[an]://", "s3://")


def orphan_files(listing: DataFrame, entries: DataFrame, snapshots: DataFrame, older_than) -> DataFrame:
    """Objects in a table's data folder, older than the guard, that no manifest entry names."""
    folders = (snapshots.select(normalize_scheme(
        F.regexp_replace("manifest_list", r"/metadata/.*$", "/data/")).alias("folder")).distinct())
    parts = F.split(F.col("_norm"), "/data/", -1)
    cands = (listing.where(F.col("modified_at") <= F.lit(older_than))
             .withColumn("_norm", normalize_scheme(F.col("path")))
             .withColumn("_i", F.explode(F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))))
             .where(F.size(parts) > 1)
             .withColumn("folder", F.concat(F.array_join(F.slice(parts, 1, F.col("_i")), "/data/"), F.lit("/data/"))))
    inside = cands.join(folders, "folder", "left_semi").dropDuplicates(["path"])
    known = entries.select(normalize_scheme(F.col("file_path")).alias("_norm")).distinct()
    return inside.join(known, "_norm", "left_anti").select("path", "size", "modified_at")


def storage_kinds(listing: DataFrame, snapshots: DataFrame, heads: DataFrame, entries: DataFrame) -> DataFrame:
    """What fills each table's folder: files and bytes per kind of object.

    Kinds are 'current' (data of the current snapshot), 'history' (named by any
    manifest entry), 'metadata', 'orphan', and 'missing' for current data that
    storage lacks.  Objects find their table by each folder that holds them, so
    the listing is joined by equality, however many tables there are.
    """
    folders = snapshots.select("table_name", normalize_scheme(F.regexp_extract("manifest_list", "^(.*?/)metadata/", 1)).alias("folder")) \
        .where("folder <> ''").distinct()
    steps = F.split("object", "/")
    inside = (listing.select(normalize_scheme(F.col("path")).alias("object"), "size")
              .withColumn("depth", F.explode(F.sequence(F.lit(1), F.size(steps) - 1)))
              .withColumn("folder", F.concat(F.array_join(F.slice(steps, 1, F.col("depth")), "/"), F.lit("/")))
              .join(folders, "folder").groupBy("table_name", "object")
              .agg(F.first("size").alias("size"), F.bool_or(F.startswith("object", F.concat("folder", F.lit("metadata/")))).alias("in_metadata")))
    live = (current_live_files(snapshots, heads, entries)
            .select("table_name", normalize_scheme(F.col("file_path")).alias("object"), "file_size_in_bytes").dropDuplicates(["table_name", "object"]))
    named = entries.select(normalize_scheme(F.col("file_path")).alias("object")).distinct().withColumn("named", F.lit(True))
    kind = (F.when(F.col("file_size_in_bytes").isNotNull(), "current").when(F.col("named"), "history")
            .when(F.col("in_metadata"), "metadata").otherwise("orphan"))
    listed = (inside.join(live, ["table_name", "object"], "left").join(named, "object", "left")
              .select("table_name", kind.alias("kind"), F.col("size").alias("bytes")))
    objects = listing.select(normalize_scheme(F.col("path")).alias("object"))
    missing = live.join(objects, "object", "left_anti").select("table_name", F.lit("missing").alias("kind"), F.col("file_size_in_bytes").alias("bytes"))
    return listed.union(missing).groupBy("table_name", "kind").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
