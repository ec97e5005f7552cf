"""Maintenance of versioned tables: compaction, expiry, retention, orphan files.

Expiry and clean-up produce plans (versions to hide, folders to delete);
nothing here deletes files, and deletion lists only name folders under the
table's own data folder that are past an age guard.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.operators.table import Table, _hadoop_path, list_children

TARGET_FILE_BYTES = 512 * 1024 * 1024


def live_files(table: Table, version: int | None = None) -> DataFrame:
    """Data files read by a version: path, size, record count, write and spec."""
    rows = table.scan(version, hidden=True)
    return (rows.select(F.col("_file").alias("file_path"), F.col("_file_size").alias("file_size"), "_write", "_spec")
            .groupBy("file_path", "file_size", "_write", "_spec").agg(F.count(F.lit(1)).alias("records")))


def compact_files(table: Table, target_bytes: int = TARGET_FILE_BYTES,
                  max_records_per_file: int | None = None) -> int | None:
    """Merge the writes made of small files into one new write, as a 'replace' version.

    A file is small below 75% of the target size.  A write is rewritten when
    its live files are small on average and a partition folder holds one of
    them together with another small file.  Rows are re-distributed by
    partition, so each partition gets few files; the rows themselves are
    unchanged.  Returns the new version, or None when there is nothing to merge.
    """
    small_size = 0.75 * target_bytes
    files = live_files(table).withColumn("_folder", F.regexp_extract("file_path", "/write=[^/]+/(.*/)?[^/]+$", 1))
    is_small = F.col("file_size") < small_size
    neighbours = F.count(F.when(is_small, 1)).over(Window.partitionBy("_spec", "_folder"))
    writes = (files.withColumn("_crowded", is_small & (neighbours > 1)).groupBy("_spec", "_write")
              .agg(F.avg("file_size").alias("_size"), F.max("_crowded").alias("_crowded")))
    small = [(r["_spec"], r["_write"]) for r in writes.where((F.col("_size") < small_size) & F.col("_crowded")).collect()]
    if not small:
        return None
    live = {(s, w): u for s, w, u in table.live_writes()}
    rows = table.scan(hidden=True)
    chosen = F.lit(False)
    for spec_id in {s for s, _ in small}:
        chosen = chosen | ((F.col("_spec") == spec_id) & F.col("_write").isin([w for s, w in small if s == spec_id]))
    layout = table.layout()
    keep = [f["name"] for f in layout.fields] + [F.col(f"_o{i + 1}").alias(o["name"])
                                                 for i, o in enumerate(layout.order)]
    added = table.stage(rows.where(chosen).select(*keep), max_records_per_file=max_records_per_file, bulk=False)
    return table.commit_writes("replace", added=added, removed=[(s, w) for s, w in small if (s, w) in live])


def retention_plan(versions: DataFrame, min_keep: int = 5, max_keep: int = 20,
                   max_age_seconds: int = 3600, group: list[str] | None = None) -> DataFrame:
    """Rank versions newest first and mark the ones to keep.

    Kept: rank <= ``min_keep``, or rank <= ``max_keep`` and no older than
    ``max_age_seconds`` before the newest.  ``versions`` has snapshot_id and
    committed_at (and the ``group`` columns).
    """
    group = group or []
    w = Window.partitionBy(*group).orderBy(F.col("committed_at").desc(), F.col("snapshot_id").desc())
    newest = F.max("committed_at").over(Window.partitionBy(*group))
    ranked = versions.withColumn("rank", F.row_number().over(w).cast("bigint")) \
        .withColumn("_age", newest.cast("double") - F.col("committed_at").cast("double"))
    return ranked.withColumn("kept", (F.col("rank") <= min_keep) |
                             ((F.col("rank") <= max_keep) & (F.col("_age") <= max_age_seconds))).drop("_age")


def retain(table: Table, min_keep: int = 5, max_keep: int = 20, max_age_seconds: int = 3600) -> list[int]:
    """Expire the versions a retention policy does not keep; the head always stays."""
    versions = table.versions()
    if len(versions) <= min_keep:
        return []
    df = table.spark.createDataFrame([(c["commit_id"], c["committed_at"]) for c in versions],
                                     "snapshot_id long, committed_at timestamp")
    plan = retention_plan(df, min_keep, max_keep, max_age_seconds)
    drop = [r.snapshot_id for r in plan.where(~F.col("kept")).collect()]
    return expire(table, drop)


def retention_steps(held: list[tuple], arriving: list[tuple], min_keep: int = 5, max_keep: int = 20,
                    max_age_seconds: int = 3600) -> tuple[list[tuple], list[tuple]]:
    """What retention leaves when it runs after each arriving version, and what expires on the way.

    Versions are (id, committed_at), oldest first; the rules are those of
    ``retention_plan``.  At most ``max_keep`` versions are held at any time.
    """
    expired, held = [], list(held)
    for version in arriving:
        held.append(version)
        age = lambda v: (version[1] - v[1]).total_seconds()
        kept = [rank <= min_keep or (rank <= max_keep and age(v) <= max_age_seconds)
                for rank, v in zip(range(len(held), 0, -1), held)]
        expired += [v for v, stays in zip(held, kept) if not stays]
        held = [v for v, stays in zip(held, kept) if stays]
    return held, expired


def retain_after_each(table: Table, new_ids: list[int]) -> list[int]:
    """Run retention as if after each of the latest commits ``new_ids``; delete files that only expired versions used."""
    versions = [(c["commit_id"], c["committed_at"]) for c in table.versions()]
    new = set(new_ids)
    _, gone = retention_steps([v for v in versions if v[0] not in new], [v for v in versions if v[0] in new])
    expired = expire(table, [v[0] for v in gone])
    if expired:
        delete_unreferenced(table)
    return expired


def delete_unreferenced(table: Table) -> list[str]:
    """Delete the write folders that this table object made itself and that no readable version refers to.

    Writes of earlier runs are left to ``removable_writes``.  Don't use it on
    a table that was cloned, since clones share its files.
    """
    used = {(s, w) for c in table.versions() for s, w, _ in table.live_writes(c["commit_id"])}
    gone = []
    for spec_id, write_id in sorted(table.made - used):
        fs, path = _hadoop_path(table.spark, table.write_dir(spec_id, write_id))
        fs.delete(path, True)
        table.made.discard((spec_id, write_id))
        gone.append(path.toString())
    return gone


def expire(table: Table, commit_ids: list[int]) -> list[int]:
    """Mark versions expired (never the head); reading them then fails."""
    head = table.head()
    ids = sorted(c for c in commit_ids if head is None or c != head["commit_id"])
    if ids:
        table.commit_writes("expire", expired=ids, parent_id=None)
    return ids


def expire_older_than(table: Table, ts: _dt.datetime) -> list[int]:
    return expire(table, [c["commit_id"] for c in table.versions() if c["committed_at"] < ts])


def unreferenced_writes(table: Table) -> list[tuple[int, str]]:
    """Writes that no readable version refers to (expired or never committed)."""
    used = set()
    for c in table.versions():
        used.update((s, w) for s, w, _ in table.live_writes(c["commit_id"]))
    out = []
    for spec_dir in list_children(table.spark, table.data_dir):
        if not spec_dir.startswith("spec="):
            continue
        spec_id = int(spec_dir.split("=", 1)[1])
        for wd in list_children(table.spark, table.spec_dir(spec_id)):
            if wd.startswith("write=") and (spec_id, wd.split("=", 1)[1]) not in used:
                out.append((spec_id, wd.split("=", 1)[1]))
    return out


def removable_writes(table: Table, writes: list[tuple[int, str]], older_than: _dt.datetime) -> list[str]:
    """Write folders of this table whose files are all older than ``older_than``.

    This is the deletion list for unreferenced writes; the age guard spares
    writes that may still be in flight.  Deleting is left to the operator,
    since the folders were made by earlier runs.
    """
    out = []
    guard = older_than.replace(tzinfo=_dt.timezone.utc).timestamp()
    for spec_id, write_id in writes:
        path = table.write_dir(spec_id, write_id)
        fs, p = _hadoop_path(table.spark, path)
        if not fs.exists(p):
            continue
        newest = max((st.getModificationTime() for st in _walk(fs, p)), default=0)
        if newest / 1000.0 < guard:
            out.append(path)
    return out


def _walk(fs, p):
    it = fs.listFiles(p, True)
    while it.hasNext():
        yield it.next()
