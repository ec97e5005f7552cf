"""Upkeep of the keyed table during ingest: retention, full compaction and its changelog.

After every commit, versions beyond the retention rules expire.  After every
``compact_every`` commits the table is compacted in full, and the net row
changes since the previous compaction are appended to a changelog table for
downstream readers.

A compaction publishes first, then rewrites.  Both steps are committed under
the batch they follow, so a job that stops in between goes on with the missing
one and publishes nothing twice.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.decode import TRADE_DDL
from tidelake.operators.keyed import changes_since_compaction, rewrite_current
from tidelake.operators.maintenance import retain_after_each
from tidelake.operators.table import Table

COMPACT_EVERY = 20


def create_changelog(spark: SparkSession, root: str) -> Table:
    return Table.create(spark, root, f"compacted_batch bigint, change_type string, {TRADE_DDL}")


def compact_and_publish(table: Table, changelog: Table, job: str, batch_id: int, committed_at: _dt.datetime | None = None) -> None:
    """Publish the changes since the last compaction, then compact; steps already done for this batch are skipped."""
    source = f"{job}/compaction"
    if table.has_committed(source, batch_id):
        return
    if not changelog.has_committed(source, batch_id):
        changes = changes_since_compaction(table).withColumn("compacted_batch", F.lit(batch_id).cast("bigint"))
        changelog.append(changes, source=source, source_batch=batch_id)
    retain_after_each(table, [rewrite_current(table, source=source, source_batch=batch_id, committed_at=committed_at)])


def upkeep(table: Table, changelog: Table, compact_every: int = COMPACT_EVERY) -> None:
    """Run after each commit of a stream: retention, and compaction when it is due."""
    upserts = []
    for commit in reversed(table.commits()):
        if commit["operation"] == "compact":
            break
        if commit["operation"] == "upsert":
            upserts.append(commit)
    if upserts:
        retain_after_each(table, [upserts[0]["commit_id"]])
    if len(upserts) >= compact_every:
        compact_and_publish(table, changelog, upserts[0]["source"], upserts[0]["source_batch"])


def replay_batches(table: Table, rows: DataFrame, batches: list[tuple[int, _dt.datetime]], job: str,
                   changelog: Table | None = None, compact_every: int = COMPACT_EVERY) -> None:
    """Ingest a history of batches with the same upkeep: one commit each, retention after each.

    ``rows`` carries ``batch_id``.  Batches between two compactions share one
    write, and all writes are made in a single job.  With a changelog the table
    is compacted after every ``compact_every`` batches and after the last.
    Batches that are already committed are skipped, so a stopped replay resumes.
    """
    spark = table.spark
    groups = [batches[i:i + compact_every] for i in range(0, len(batches), compact_every)]
    waiting = [[b for b in group if not table.has_committed(job, b[0])] for group in groups]
    write_of = [uuid.uuid4().hex[:20] for _ in groups]
    named = [(b, write) for group, write in zip(waiting, write_of) for b, _ in group]
    staged = {}
    if named:
        # One row per batch.
        writes = F.broadcast(spark.createDataFrame(named, "batch_id long, _into string"))
        staged = {w: s for s, w in table.stage(rows.join(writes, "batch_id"), write_col=F.col("_into"), write_ids=write_of,
                                               tag_col=F.col("batch_id"))}
    for group, new, write in zip(groups, waiting, write_of):
        if new:
            ids = table.commit_many([dict(operation="upsert", added=[(staged[write], write, b)] if write in staged else [],
                                          source=job, source_batch=b, committed_at=when) for b, when in new])
            retain_after_each(table, ids)
        if changelog is not None:
            compact_and_publish(table, changelog, job, group[-1][0], group[-1][1])
