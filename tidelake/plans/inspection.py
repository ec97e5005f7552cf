"""Questions about the lake's table metadata: snapshots, files, layouts, upkeep."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidelake.operators import lineage
from tidelake.operators import metadata as md
from tidelake.operators.maintenance import retention_plan
from tidelake.operators.ordering import global_index
from tidelake.plans.common import read_raw

TARGET_FILE_BYTES = 536870912
EXPIRE_BEFORE = _dt.datetime(2026, 3, 21, tzinfo=_dt.timezone.utc)
ORPHAN_NOW = _dt.datetime(2026, 3, 28, tzinfo=_dt.timezone.utc)
ORPHAN_MIN_AGE = _dt.timedelta(days=3)
KEYED_TABLE_SUFFIX = ".trade_book"


def _meta(spark: SparkSession, data_dir: str):
    return (read_raw(spark, data_dir, "snapshot_log"), read_raw(spark, data_dir, "head_changes"),
            read_raw(spark, data_dir, "file_entries"))


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's snapshots, newest first."""
    return md.newest_first(read_raw(spark, data_dir, "snapshot_log"))


def table_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot with its own and its live file and record totals."""
    snaps, _, entries = _meta(spark, data_dir)
    return lineage.snapshot_totals(snaps, entries)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each snapshot became current and whether it is still in the current lineage."""
    snaps, heads, _ = _meta(spark, data_dir)
    return md.history(snaps, heads)


def table_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live data file of each table's current snapshot."""
    live = md.current_live_files(*_meta(spark, data_dir))
    return live.select("table_name", "file_path", "spec_id", "partition", "record_count", "file_size_in_bytes")


def table_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files and bytes per partition of each current snapshot."""
    live = md.current_live_files(*_meta(spark, data_dir))
    return md.partition_stats(live, ["table_name", "spec_id", "partition"])


def table_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, files, bytes and record share per hash bucket of each current snapshot."""
    live = md.current_live_files(*_meta(spark, data_dir)).where(F.col("partition.bucket").isNotNull())
    stats = md.partition_stats(live, ["table_name", F.col("partition.bucket").alias("bucket")])
    share = F.col("records") / F.sum("records").over(Window.partitionBy("table_name"))
    return stats.withColumn("record_share", share.cast("double"))


def table_write_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files each snapshot of the current lineage wrote, with totals and symbol bounds."""
    return md.write_sets(*_meta(spark, data_dir))


def pruning_report(spark: SparkSession, data_dir: str, symbol: str | None = None) -> DataFrame:
    """Files and partitions a symbol predicate reads in each table, against the total."""
    live = md.current_live_files(*_meta(spark, data_dir))
    if symbol is None:
        row = (live.where(F.col("partition.symbol").isNotNull()).groupBy("partition.symbol")
               .agg(F.sum("record_count").alias("n")).orderBy(F.col("n").desc(), "symbol").first())
        symbol = row["symbol"] if row else ""
    hit = F.col("partition.symbol") == F.lit(symbol)
    part = F.struct("spec_id", "partition")
    return live.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files_total"),
        F.count(F.when(hit, 1)).alias("files_read"),
        F.count_distinct(part).alias("partitions_total"),
        F.count_distinct(F.when(hit, part)).alias("partitions_read"))


def files_as_of_snapshot(spark: SparkSession, data_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Live data files of any snapshot."""
    snaps, _, entries = _meta(spark, data_dir)
    if snapshot_id is None:
        numbered = global_index(snaps.select("table_name", "committed_at", "snapshot_id"),
                                ["table_name", "committed_at", "snapshot_id"])
        middle = snaps.count() // 2
        snapshot_id = numbered.where(F.col("ordinal") == middle).first()["snapshot_id"]
    start = spark.createDataFrame([(snapshot_id,)], "start_id long")
    live = md.live_files(entries, md.ancestor_pairs(snaps, start))
    return live.select("file_path", "spec_id", "partition", "record_count", "file_size_in_bytes")


def compaction_candidates(spark: SparkSession, data_dir: str, target: int = TARGET_FILE_BYTES) -> DataFrame:
    """Partitions whose small (or oversized) files a bin-packing compaction would rewrite."""
    live = md.current_live_files(*_meta(spark, data_dir))
    size = F.col("file_size_in_bytes")
    cands = live.where((size < 0.75 * target) | (size > 1.8 * target))
    groups = cands.groupBy("table_name", "spec_id", "partition").agg(
        F.count(F.lit(1)).alias("files"), F.sum(size).alias("bytes"), F.sum("record_count").alias("records"))
    return groups.where((F.col("files") >= 5) | (F.col("bytes") > target))


def expire_snapshots(spark: SparkSession, data_dir: str, before: _dt.datetime = EXPIRE_BEFORE) -> DataFrame:
    """Snapshots older than ``before`` and the data files only they use."""
    return lineage.expire_plan(*_meta(spark, data_dir), before)


def retain_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed-table retention: one hour of snapshots, at least 5, at most 20."""
    snaps = read_raw(spark, data_dir, "snapshot_log").where(F.col("table_name").endswith(KEYED_TABLE_SUFFIX))
    plan = retention_plan(snaps.select("table_name", "snapshot_id", "committed_at"), group=["table_name"])
    return plan.select("table_name", "snapshot_id", "rank", "kept")


def remove_orphan_files(spark: SparkSession, data_dir: str, now: _dt.datetime = ORPHAN_NOW) -> DataFrame:
    """Data files in storage that no manifest entry names, older than three days."""
    snaps, _, entries = _meta(spark, data_dir)
    return md.orphan_files(read_raw(spark, data_dir, "storage_listing"), entries, snaps, now - ORPHAN_MIN_AGE)


def storage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What fills each table's storage: current data, history, metadata or orphans, and current files that are missing."""
    return md.storage_kinds(read_raw(spark, data_dir, "storage_listing"), *_meta(spark, data_dir))


# Reference SQL (DuckDB over the raw tables) for the jobs above.
_META_CTE = r"""
heads AS (
  SELECT table_name, arg_max(snapshot_id, made_current_at) AS snapshot_id FROM head_changes GROUP BY table_name
),
entries AS (SELECT DISTINCT * FROM file_entries),
anc(start_id, ancestor_id) AS (
  SELECT snapshot_id, snapshot_id FROM snapshot_log
  UNION ALL
  SELECT a.start_id, s.parent_id FROM anc a JOIN snapshot_log s ON s.snapshot_id = a.ancestor_id
  WHERE s.parent_id IN (SELECT snapshot_id FROM snapshot_log)
),
live AS (
  SELECT a.start_id, e.table_name, e.file_path, any_value(e.spec_id) AS spec_id, any_value(e.partition) AS partition,
         any_value(e.record_count) AS record_count, any_value(e.file_size_in_bytes) AS file_size_in_bytes
  FROM anc a JOIN entries e ON e.snapshot_id = a.ancestor_id AND e.status = 'ADDED'
  WHERE NOT EXISTS (SELECT 1 FROM anc a2 JOIN entries d ON d.snapshot_id = a2.ancestor_id AND d.status = 'DELETED'
                    WHERE a2.start_id = a.start_id AND d.file_path = e.file_path)
  GROUP BY a.start_id, e.table_name, e.file_path
),
cur_live AS (SELECT l.* FROM live l JOIN heads h ON l.start_id = h.snapshot_id)
"""

ORDER_BY_SQL = """SELECT table_name,
  row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS position,
  snapshot_id, parent_id, operation, committed_at FROM snapshot_log"""
TABLE_SNAPSHOTS_SQL = f"""WITH RECURSIVE {_META_CTE},
own AS (
  SELECT snapshot_id,
    count(DISTINCT file_path) FILTER (WHERE status = 'ADDED') AS added_files,
    count(DISTINCT file_path) FILTER (WHERE status = 'DELETED') AS deleted_files
  FROM entries GROUP BY snapshot_id
),
own_rec AS (
  SELECT snapshot_id, sum(record_count) AS added_records FROM (
    SELECT DISTINCT snapshot_id, file_path, record_count FROM entries WHERE status = 'ADDED') GROUP BY snapshot_id
),
tot AS (SELECT start_id, count(*) AS total_files, sum(record_count) AS total_records FROM live GROUP BY start_id)
SELECT s.snapshot_id, s.table_name, s.parent_id, s.operation, s.committed_at, s.summary,
  coalesce(o.added_files, 0) AS added_files, coalesce(o.deleted_files, 0) AS deleted_files,
  CAST(coalesce(r.added_records, 0) AS BIGINT) AS added_records,
  coalesce(t.total_files, 0) AS total_files, CAST(coalesce(t.total_records, 0) AS BIGINT) AS total_records
FROM snapshot_log s LEFT JOIN own o USING (snapshot_id) LEFT JOIN own_rec r USING (snapshot_id)
LEFT JOIN tot t ON t.start_id = s.snapshot_id"""
TABLE_HISTORY_SQL = f"""WITH RECURSIVE {_META_CTE}
SELECT hc.table_name, hc.made_current_at, hc.snapshot_id, s.parent_id,
  EXISTS (SELECT 1 FROM heads h JOIN anc a ON a.start_id = h.snapshot_id
          WHERE h.table_name = hc.table_name AND a.ancestor_id = hc.snapshot_id) AS is_current_ancestor
FROM head_changes hc LEFT JOIN snapshot_log s USING (snapshot_id)"""
TABLE_FILES_SQL = f"""WITH RECURSIVE {_META_CTE}
SELECT table_name, file_path, spec_id, partition, record_count, file_size_in_bytes FROM cur_live"""
TABLE_PARTITIONS_SQL = f"""WITH RECURSIVE {_META_CTE}
SELECT table_name, spec_id, partition, CAST(sum(record_count) AS BIGINT) AS records, count(*) AS files,
       CAST(sum(file_size_in_bytes) AS BIGINT) AS bytes
FROM cur_live GROUP BY table_name, spec_id, partition"""
TABLE_BUCKETS_SQL = f"""WITH RECURSIVE {_META_CTE},
b AS (
  SELECT table_name, partition.bucket AS bucket, CAST(sum(record_count) AS BIGINT) AS records, count(*) AS files,
         CAST(sum(file_size_in_bytes) AS BIGINT) AS bytes
  FROM cur_live WHERE partition.bucket IS NOT NULL GROUP BY table_name, partition.bucket
)
SELECT *, records / sum(records) OVER (PARTITION BY table_name) AS record_share FROM b"""
TABLE_WRITE_SETS_SQL = f"""WITH RECURSIVE {_META_CTE},
lineage AS (SELECT h.table_name, a.ancestor_id AS snapshot_id FROM heads h JOIN anc a ON a.start_id = h.snapshot_id),
adds AS (
  SELECT snapshot_id, count(*) AS added_files, CAST(sum(record_count) AS BIGINT) AS added_records,
         CAST(sum(file_size_in_bytes) AS BIGINT) AS added_bytes,
         min(partition.symbol) AS min_symbol, max(partition.symbol) AS max_symbol
  FROM (SELECT DISTINCT ON (snapshot_id, file_path) * FROM entries WHERE status = 'ADDED') GROUP BY snapshot_id
),
dels AS (SELECT snapshot_id, count(DISTINCT file_path) AS deleted_files FROM entries WHERE status = 'DELETED'
         GROUP BY snapshot_id)
SELECT l.table_name, l.snapshot_id, coalesce(added_files, 0) AS added_files, coalesce(added_records, 0) AS added_records,
  coalesce(added_bytes, 0) AS added_bytes, min_symbol, max_symbol, coalesce(deleted_files, 0) AS deleted_files
FROM lineage l LEFT JOIN adds USING (snapshot_id) LEFT JOIN dels USING (snapshot_id)"""
PRUNING_REPORT_SQL = f"""WITH RECURSIVE {_META_CTE},
target AS (SELECT partition.symbol AS s FROM cur_live WHERE partition.symbol IS NOT NULL
           GROUP BY partition.symbol ORDER BY sum(record_count) DESC, partition.symbol LIMIT 1)
SELECT table_name, count(*) AS files_total,
  count(*) FILTER (WHERE partition.symbol = (SELECT s FROM target)) AS files_read,
  count(DISTINCT (spec_id, partition)) AS partitions_total,
  count(DISTINCT (spec_id, partition)) FILTER (WHERE partition.symbol = (SELECT s FROM target)) AS partitions_read
FROM cur_live GROUP BY table_name"""
FILES_AS_OF_SNAPSHOT_SQL = f"""WITH RECURSIVE {_META_CTE},
pick AS (
  SELECT snapshot_id FROM (
    SELECT snapshot_id, row_number() OVER (ORDER BY table_name, committed_at, snapshot_id) - 1 AS i,
           count(*) OVER () AS n FROM snapshot_log)
  WHERE i = n // 2
)
SELECT file_path, spec_id, partition, record_count, file_size_in_bytes FROM live
WHERE start_id = (SELECT snapshot_id FROM pick)"""
COMPACTION_CANDIDATES_SQL = f"""WITH RECURSIVE {_META_CTE}
SELECT table_name, spec_id, partition, count(*) AS files, CAST(sum(file_size_in_bytes) AS BIGINT) AS bytes,
       CAST(sum(record_count) AS BIGINT) AS records
FROM cur_live
WHERE file_size_in_bytes < 0.75 * 536870912 OR file_size_in_bytes > 1.8 * 536870912
GROUP BY table_name, spec_id, partition
HAVING count(*) >= 5 OR sum(file_size_in_bytes) > 536870912"""
EXPIRE_SNAPSHOTS_SQL = f"""WITH RECURSIVE {_META_CTE},
flag AS (
  SELECT s.snapshot_id, s.table_name,
    s.committed_at < TIMESTAMPTZ '2026-03-21 00:00:00+00' AND s.snapshot_id NOT IN (SELECT snapshot_id FROM heads)
      AS expired
  FROM snapshot_log s
),
per_file AS (
  SELECT l.table_name, l.file_path, bool_or(f.expired) AS any_expired, bool_and(f.expired) AS all_expired
  FROM live l JOIN flag f ON f.snapshot_id = l.start_id GROUP BY l.table_name, l.file_path
)
SELECT table_name, 'snapshot' AS kind, snapshot_id, CAST(NULL AS VARCHAR) AS file_path FROM flag WHERE expired
UNION ALL
SELECT table_name, 'data_file', CAST(NULL AS BIGINT), file_path FROM per_file WHERE any_expired AND all_expired"""
RETAIN_SNAPSHOTS_SQL = """SELECT table_name, snapshot_id, rank,
  rank <= 5 OR (rank <= 20 AND age <= INTERVAL 1 HOUR) AS kept
FROM (
  SELECT table_name, snapshot_id,
    row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC) AS rank,
    max(committed_at) OVER (PARTITION BY table_name) - committed_at AS age
  FROM snapshot_log WHERE ends_with(table_name, '.trade_book'))"""
REMOVE_ORPHAN_FILES_SQL = r"""WITH folders AS (
  SELECT DISTINCT regexp_replace(regexp_replace(manifest_list, '/metadata/.*$', '/data/'), '^s3[an]://', 's3://')
    AS folder FROM snapshot_log
),
known AS (SELECT DISTINCT regexp_replace(file_path, '^s3[an]://', 's3://') AS p FROM file_entries)
SELECT path, size, modified_at FROM storage_listing l
WHERE modified_at <= TIMESTAMPTZ '2026-03-25 00:00:00+00'
  AND EXISTS (SELECT 1 FROM folders f WHERE starts_with(regexp_replace(l.path, '^s3[an]://', 's3://'), f.folder))
  AND regexp_replace(l.path, '^s3[an]://', 's3://') NOT IN (SELECT p FROM known)"""
STORAGE_AUDIT_SQL = rf"""WITH RECURSIVE {_META_CTE},
folders AS (
  SELECT DISTINCT table_name, regexp_replace(regexp_extract(manifest_list, '^(.*?/)metadata/', 1), '^s3[an]://', 's3://') AS folder
  FROM snapshot_log),
listed AS (SELECT regexp_replace(path, '^s3[an]://', 's3://') AS p, size FROM storage_listing),
current_files AS (
  SELECT DISTINCT table_name, regexp_replace(file_path, '^s3[an]://', 's3://') AS p, file_size_in_bytes AS size FROM cur_live),
kinds AS (
  SELECT f.table_name, l.size, CASE
    WHEN EXISTS (SELECT 1 FROM current_files c WHERE c.table_name = f.table_name AND c.p = l.p) THEN 'current'
    WHEN l.p IN (SELECT regexp_replace(file_path, '^s3[an]://', 's3://') FROM file_entries) THEN 'history'
    WHEN starts_with(l.p, f.folder || 'metadata/') THEN 'metadata' ELSE 'orphan' END AS kind
  FROM listed l JOIN folders f ON starts_with(l.p, f.folder) AND f.folder <> ''
  UNION ALL
  SELECT table_name, size, 'missing' FROM current_files WHERE p NOT IN (SELECT p FROM listed))
SELECT table_name, kind, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes FROM kinds GROUP BY table_name, kind"""
