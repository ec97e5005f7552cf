"""Time travel, rollback, change feeds and upserts over versions rebuilt from the offset log.

The jobs' offset log says which log records each committed micro-batch
read.  Replaying it builds the tables with one version per committed batch:
the batches are written in one backfill job whose rows carry their batch id,
and one commit per batch refers to the rows up to its batch.  Version N is
then exactly "the committed batches up to N".
"""

from __future__ import annotations

import datetime as _dt
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.functions.decode import TRADE_DDL, TRADE_FIELDS, decode_trades
from tidelake.operators import keyed as keyed_ops
from tidelake.operators import maintenance
from tidelake.operators.offsets import assign_batches, committed_ranges
from tidelake.operators.reconcile import differing_rows, exact_percentile
from tidelake.operators.table import Table, latest_rows
from tidelake.plans.common import COMMITTED_RANGES_CTE, DECODED_TRADES_CTE, log, read_raw, records
from tidelake.session import fresh_dir, shared_dir
from tidelake.streaming.ingest import (APPEND_JOB, KEYED_BUCKETS, KEYED_JOB, KEYED_ORDER, create_append_table, create_keyed_table,
                                       upsert_batch)
from tidelake.streaming.upkeep import create_changelog, replay_batches

_shared: dict[tuple, Table] = {}


def batch_list(spark: SparkSession, data_dir: str, job: str) -> list[tuple[int, _dt.datetime]]:
    """(batch_id, first commit time) of a job's committed batches, in order (driver-side metadata)."""
    ranges = committed_ranges(read_raw(spark, data_dir, "batch_offsets"), job)
    rows = ranges.select("batch_id", "committed_at").distinct().orderBy("batch_id").collect()
    return [(r.batch_id, r.committed_at) for r in rows]


def batch_records(spark: SparkSession, data_dir: str, job: str, low: int | None = None,
                  high: int | None = None, committed_only: bool = True,
                  extra_strings: list[str] | None = None) -> DataFrame:
    """Decoded distinct records of a job's batches with low <= batch_id <= high, tagged by batch_id."""
    offsets = read_raw(spark, data_dir, "batch_offsets")
    if committed_only:
        ranges = committed_ranges(offsets, job)
    else:
        ranges = (offsets.where(F.col("query_name") == job)
                  .groupBy("query_name", "batch_id", "topic", "partition")
                  .agg(F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset")))
    if low is not None:
        ranges = ranges.where(F.col("batch_id") >= low)
    if high is not None:
        ranges = ranges.where(F.col("batch_id") <= high)
    # Typed trades are smaller than their messages, so they are what travels to the batches.
    trades = decode_trades(log(spark, data_dir), keep=["topic", "timestamp", "partition", "offset"], extra_strings=extra_strings)
    return assign_batches(trades, ranges, copies=True).drop("topic")


def backfill(table: Table, rows: DataFrame, batches: list[tuple[int, _dt.datetime]], job: str,
             operation: str = "append") -> dict[int, int]:
    """Write all batches in one job and commit one version per batch; returns batch -> version."""
    if not batches:
        return {}
    added = table.stage(rows, tag_col=F.col("batch_id"), bulk=True)
    specs = []
    for b, when in batches:
        specs.append(dict(operation=operation, added=[(s, w, b) for s, w in added],
                          source=job, source_batch=b, committed_at=when))
    ids = table.commit_many(specs)
    return {b: cid for (b, _), cid in zip(batches, ids)}


def build_append_versions(spark: SparkSession, data_dir: str, high: int | None = None,
                          root: str | None = None) -> tuple[Table, dict[int, int]]:
    """A fresh append table with one version per committed append batch up to ``high``."""
    table = create_append_table(spark, root or fresh_dir(spark, "append-versions"))
    batches = [b for b in batch_list(spark, data_dir, APPEND_JOB) if high is None or b[0] <= high]
    rows = batch_records(spark, data_dir, APPEND_JOB, high=high).select("batch_id", *TRADE_FIELDS)
    return table, backfill(table, rows, batches, APPEND_JOB)


def build_keyed_versions(spark: SparkSession, data_dir: str, high: int | None = None,
                         root: str | None = None) -> tuple[Table, dict[int, int]]:
    """A fresh keyed table with one upsert version per committed keyed batch up to ``high``."""
    table = create_keyed_table(spark, root or fresh_dir(spark, "keyed-versions"))
    batches = [b for b in batch_list(spark, data_dir, KEYED_JOB) if high is None or b[0] <= high]
    rows = (batch_records(spark, data_dir, KEYED_JOB, high=high)
            .where(F.col("trade_id").isNotNull())
            .select("batch_id", *TRADE_FIELDS, F.col("timestamp").alias("seq_timestamp"),
                    F.col("partition").alias("seq_partition"), F.col("offset").alias("seq_offset")))
    return table, backfill(table, rows, batches, KEYED_JOB, operation="upsert")


def shared_versions(spark: SparkSession, data_dir: str, kind: str) -> tuple[Table, dict[int, int]]:
    """The per-batch versioned table of a job (built once per data folder and session, then shared)."""
    from tidelake.plans.common import _fingerprint
    key = _fingerprint(spark, data_dir, "batch_offsets") + (kind,)
    if key not in _shared:
        build = build_append_versions if kind == "append" else build_keyed_versions
        _shared[key] = build(spark, data_dir)
    return _shared[key]


def _copy_of(spark: SparkSession, data_dir: str, kind: str, label: str) -> tuple[Table, dict[int, int]]:
    """A metadata-only clone of the shared versioned table, for jobs that change it."""
    table, versions = shared_versions(spark, data_dir, kind)
    return table.clone(fresh_dir(spark, label)), versions


def _compacted_keyed(spark: SparkSession, data_dir: str) -> tuple[Table, dict[int, int]]:
    """The shared keyed table after one full compaction (built once, then only read or cloned)."""
    from tidelake.plans.common import _fingerprint
    key = _fingerprint(spark, data_dir, "batch_offsets") + ("keyed-compacted",)
    if key not in _shared:
        table, versions = _copy_of(spark, data_dir, "keyed", "keyed-compacted")
        keyed_ops.compact_keyed(table, changelog_root=f"{table.root}/changelog")
        _shared[key] = (Table(spark, table.root), versions)
    return _shared[key]


def middle_batch(spark: SparkSession, data_dir: str, job: str = APPEND_JOB) -> int:
    """The committed batch in the middle of a job's history, a default version."""
    batches = batch_list(spark, data_dir, job)
    return batches[len(batches) // 2][0] if batches else 0


def read_as_of_version(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """The append table as of the version that committed ``batch``."""
    batch = middle_batch(spark, data_dir) if batch is None else batch
    table, versions = shared_versions(spark, data_dir, "append")
    return table.read(versions[batch])


def count_as_of_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the append table at every committed version.

    Counts come from the rows each version added, accumulated in version
    order, instead of re-reading every version.
    """
    table, versions = shared_versions(spark, data_dir, "append")
    added = table.scan(hidden=True).groupBy(F.col("_tag").alias("batch_id")).agg(F.count(F.lit(1)).alias("n"))
    batches = spark.createDataFrame(batch_list(spark, data_dir, APPEND_JOB),
                                    "batch_id long, committed_at timestamp")
    from pyspark.sql import Window
    running = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    return (batches.join(added, "batch_id", "left")
            .select("batch_id", "committed_at",
                    F.sum(F.coalesce("n", F.lit(0))).over(running).cast("bigint").alias("rows")))


def rollback_to_version(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """Roll a fresh copy of the append table back to the version of ``batch``."""
    batch = middle_batch(spark, data_dir) if batch is None else batch
    table, versions = _copy_of(spark, data_dir, "append", "rollback")
    table.rollback_to(versions[batch])
    return table.read()


def rollback_to_timestamp(spark: SparkSession, data_dir: str, ts: _dt.datetime | None = None) -> DataFrame:
    """Roll a fresh copy back to the version current just before ``ts``."""
    if ts is None:
        batches = batch_list(spark, data_dir, APPEND_JOB)
        ts = batches[len(batches) // 2][1]
    table, _ = _copy_of(spark, data_dir, "append", "rollback-time")
    table.rollback_to_time(ts)
    return table.read()


def append_changes_between(spark: SparkSession, data_dir: str, low: int | None = None,
                           high: int | None = None) -> DataFrame:
    """Rows added after version ``low`` up to version ``high``, with the batch that added each."""
    batches = [b for b, _ in batch_list(spark, data_dir, APPEND_JOB)]
    low = batches[len(batches) // 4] if low is None else low
    high = batches[(3 * len(batches)) // 4] if high is None else high
    table, versions = shared_versions(spark, data_dir, "append")
    rows = table.scan(versions[high], hidden=True).where(F.col("_tag") > low)
    return rows.select(F.col("_tag").alias("batch_id"), *TRADE_FIELDS)


def scan_committed_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table by path after an unfinished write: only committed rows are seen.

    Batches below K are committed; batch K's files are written but its
    commit never happens, as when a writer dies between the two steps.
    """
    batches = batch_list(spark, data_dir, APPEND_JOB)
    k = len(batches) // 2
    root = fresh_dir(spark, "append-by-path")
    table = create_append_table(spark, root)
    below = [b for b in batches if b[0] < k]
    rows = batch_records(spark, data_dir, APPEND_JOB, high=k - 1).select("batch_id", *TRADE_FIELDS)
    backfill(table, rows, below, APPEND_JOB)
    pending = batch_records(spark, data_dir, APPEND_JOB, low=k, high=k, committed_only=False)
    table.stage(pending.select(*TRADE_FIELDS))
    return Table(spark, root).read()


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files of a per-batch append table into a 'replace' version."""
    table, _ = _copy_of(spark, data_dir, "append", "compact-files")
    maintenance.compact_files(table)
    return table.read()


def rollback_keyed(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """Compact the keyed table, then roll it back to the version of ``batch``."""
    batch = middle_batch(spark, data_dir, KEYED_JOB) if batch is None else batch
    compacted, versions = _compacted_keyed(spark, data_dir)
    table = compacted.clone(fresh_dir(spark, "rollback-keyed"))
    table.rollback_to(versions[batch])
    return table.read()


def keyed_changelog(spark: SparkSession, data_dir: str, low: int | None = None,
                    high: int | None = None) -> DataFrame:
    """Row changes of the keyed table between the versions of two batches."""
    batches = [b for b, _ in batch_list(spark, data_dir, KEYED_JOB)]
    low = batches[len(batches) // 4] if low is None else low
    high = batches[(3 * len(batches)) // 4] if high is None else high
    table, versions = shared_versions(spark, data_dir, "keyed")
    return keyed_ops.changelog(table.read(versions[low]), table.read(versions[high]), ["trade_id"])


def _keyed_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[tuple[int, _dt.datetime]]]:
    """Rows of all committed keyed batches, and the batches with the time by which each and all before it were committed."""
    rows = (batch_records(spark, data_dir, KEYED_JOB).where(F.col("trade_id").isNotNull())
            .select("batch_id", *TRADE_FIELDS, F.col("timestamp").alias("seq_timestamp"),
                    F.col("partition").alias("seq_partition"), F.col("offset").alias("seq_offset")))
    batches = batch_list(spark, data_dir, KEYED_JOB)
    times = accumulate((when for _, when in batches), max)
    return rows, [(b, when) for (b, _), when in zip(batches, times)]


def ingest_keyed_changelog(spark: SparkSession, data_dir: str, compact_every: int | None = None) -> DataFrame:
    """Changes published by the full compactions of a keyed ingest with retention.

    The table is compacted after every ``compact_every`` batches (by default a
    tenth of them) and after the last.
    """
    rows, batches = _keyed_history(spark, data_dir)
    # Buckets alone: every compaction writes all folders anew, which a level by symbol would multiply.
    table = Table.create(spark, fresh_dir(spark, "keyed-ingest"), TRADE_DDL, partition_by=[("trade_id", KEYED_BUCKETS)],
                         key=["trade_id"], order=KEYED_ORDER)
    changelog = create_changelog(spark, fresh_dir(spark, "keyed-ingest-changelog"))
    replay_batches(table, rows, batches, KEYED_JOB, changelog, compact_every or max(1, -(-len(batches) // 10)))
    return changelog.read()


def keyed_retention_applied(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the keyed table that are left when retention runs after each ingest commit, with their row counts."""
    rows, batches = _keyed_history(spark, data_dir)
    table = create_keyed_table(spark, fresh_dir(spark, "keyed-retention"))
    replay_batches(table, rows, batches, KEYED_JOB, compact_every=max(1, len(batches)))
    left = spark.createDataFrame([(c["source_batch"], c["committed_at"]) for c in table.versions()],
                                 "batch_id long, committed_at timestamp")
    # A version has the trades of all batches up to its own; at most 20 versions are left.
    firsts = table.scan(hidden=True).groupBy("trade_id").agg(F.min("_tag").alias("first")).groupBy("first").agg(F.count("*").alias("n"))
    return (left.join(firsts, F.col("first") <= F.col("batch_id"), "left").groupBy("batch_id", "committed_at")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows")))


def commit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and day: how long log records waited until the batch that holds them was committed."""
    offsets = read_raw(spark, data_dir, "batch_offsets")
    recs = records(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    held = assign_batches(recs, committed_ranges(offsets), keep=("query_name", "committed_at"))
    first = held.groupBy("query_name", "topic", "partition", "offset", "timestamp").agg(F.min(F.struct("batch_id", "committed_at")).alias("b"))
    day, micros = F.to_date(F.to_utc_timestamp(F.col("timestamp"), F.current_timezone())), F.unix_micros
    waits = first.select("query_name", day.alias("day"), (micros(F.col("b.committed_at")) - micros("timestamp")).alias("wait")).checkpoint()
    known = waits.groupBy("query_name", "day").agg(F.count("*").alias("committed"), F.max("wait").alias("max_us"),
                                                   F.count(F.when(F.col("wait") > 60_000_000, 1)).alias("over_minute"))
    known = known.join(exact_percentile(waits, ["query_name", "day"], "wait", 99), ["query_name", "day"], "left")
    jobs = [r.query_name for r in offsets.select("query_name").distinct().collect()]
    days = recs.groupBy(day.alias("day")).agg(F.count("*").alias("records"))
    return (days.withColumn("query_name", F.explode(F.array(*[F.lit(j) for j in jobs]).cast("array<string>")))
            .join(known, ["query_name", "day"], "left")
            .select("query_name", "day", F.coalesce("committed", F.lit(0)).alias("committed"),
                    (F.col("records") - F.coalesce("committed", F.lit(0))).alias("pending"), F.col("percentile").alias("p99_us"), "max_us",
                    F.coalesce("over_minute", F.lit(0)).alias("over_minute")))


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades on which the append table and the keyed table disagree, each as committed so far."""
    def latest(job: str) -> DataFrame:
        rows = batch_records(spark, data_dir, job).where(F.col("trade_id").isNotNull())
        return latest_rows(rows, ["trade_id"], ["timestamp", "partition", "offset"]).select(*TRADE_FIELDS).checkpoint()

    shared_dir(spark)
    return (differing_rows(latest(APPEND_JOB), latest(KEYED_JOB), "trade_id")
            .withColumnsRenamed({"left_row": "append_row", "right_row": "keyed_row"}))


def upsert_rows(spark: SparkSession, data_dir: str, batch: int | None = None) -> DataFrame:
    """Version ``batch`` of the keyed table, then batch+1 upserted as one commit."""
    batches = [b for b, _ in batch_list(spark, data_dir, KEYED_JOB)]
    if batch is None:
        pairs = [b for b in batches if b + 1 in set(batches)]
        batch = pairs[len(pairs) // 2]
    table, versions = _copy_of(spark, data_dir, "keyed", "upsert")
    table.rollback_to(versions[batch])
    nxt = batch_records(spark, data_dir, KEYED_JOB, low=batch + 1, high=batch + 1)
    upsert_batch(table, nxt.withColumn("topic", F.lit(None).cast("string")), batch + 1, job="upsert")
    return table.read()


def compact_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a per-batch keyed table: one stored row per trade_id, rows unchanged."""
    table, _ = _compacted_keyed(spark, data_dir)
    return table.read()


def committed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each committed micro-batch of each job once, with attempts and offsets read."""
    from tidelake.operators.offsets import committed_batches as batches
    return batches(read_raw(spark, data_dir, "batch_offsets"))


def resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each job resumes: next batch id and offset per log partition."""
    from tidelake.operators.offsets import resume_offsets as resume
    return resume(read_raw(spark, data_dir, "batch_offsets"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each job trails the end of each log partition."""
    from tidelake.operators.offsets import consumer_lag as lag
    return lag(log(spark, data_dir), read_raw(spark, data_dir, "batch_offsets"))


# Reference SQL (DuckDB over the raw tables) for the jobs above.
_VERSIONS_CTE = f"{DECODED_TRADES_CTE},{COMMITTED_RANGES_CTE}"
_APPEND_AT = """(SELECT batch_id FROM batch_order WHERE query_name = 'trades_to_append' AND i = {pos})"""
_KEYED_AT = """(SELECT batch_id FROM batch_order WHERE query_name = 'trades_to_keyed' AND i = {pos})"""
_APPEND_ROWS = ("SELECT trade_id, symbol, price, volume, trade_time FROM in_batch "
                "WHERE query_name = 'trades_to_append' AND batch_id <= {upto}")
_KEYED_AT_VERSION = """SELECT trade_id, symbol, price, volume, trade_time FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS _rn
  FROM in_batch WHERE query_name = 'trades_to_keyed' AND trade_id IS NOT NULL AND batch_id <= {upto})
WHERE _rn = 1"""

READ_AS_OF_VERSION_SQL = f"WITH {_VERSIONS_CTE} " + _APPEND_ROWS.format(upto=_APPEND_AT.format(pos="n // 2"))
ROLLBACK_TO_VERSION_SQL = READ_AS_OF_VERSION_SQL
COUNT_AS_OF_VERSION_SQL = f"""WITH {_VERSIONS_CTE},
per_batch AS (SELECT batch_id, count(*) AS n FROM in_batch WHERE query_name = 'trades_to_append' GROUP BY batch_id)
SELECT b.batch_id, b.committed_at,
  CAST(sum(coalesce(p.n, 0)) OVER (ORDER BY b.batch_id) AS BIGINT) AS rows
FROM batch_order b LEFT JOIN per_batch p USING (batch_id) WHERE b.query_name = 'trades_to_append'"""
ROLLBACK_TO_TIMESTAMP_SQL = f"""WITH {_VERSIONS_CTE},
cut AS (SELECT committed_at AS ts FROM batch_order WHERE query_name = 'trades_to_append' AND i = n // 2),
target AS (SELECT arg_max(batch_id, committed_at) AS b FROM batch_order
           WHERE query_name = 'trades_to_append' AND committed_at < (SELECT ts FROM cut))
""" + _APPEND_ROWS.format(upto="(SELECT b FROM target)")
APPEND_CHANGES_BETWEEN_SQL = f"""WITH {_VERSIONS_CTE}
SELECT batch_id, trade_id, symbol, price, volume, trade_time FROM in_batch
WHERE query_name = 'trades_to_append' AND batch_id > {_APPEND_AT.format(pos="n // 4")}
  AND batch_id <= {_APPEND_AT.format(pos="(3 * n) // 4")}"""
SCAN_COMMITTED_BY_PATH_SQL = f"""WITH {_VERSIONS_CTE}
SELECT trade_id, symbol, price, volume, trade_time FROM in_batch
WHERE query_name = 'trades_to_append'
  AND batch_id < (SELECT count(*) // 2 FROM batch_state WHERE query_name = 'trades_to_append')"""
COMPACT_FILES_SQL = f"WITH {_VERSIONS_CTE} " + _APPEND_ROWS.format(upto="(SELECT max(batch_id) FROM in_batch)")
ROLLBACK_KEYED_SQL = f"WITH {_VERSIONS_CTE} " + _KEYED_AT_VERSION.format(upto=_KEYED_AT.format(pos="n // 2"))
COMPACT_KEYED_SQL = f"WITH {_VERSIONS_CTE} " + _KEYED_AT_VERSION.format(
    upto="(SELECT max(batch_id) FROM batch_state WHERE query_name = 'trades_to_keyed')")
UPSERT_ROWS_SQL = f"""WITH {_VERSIONS_CTE},
pairs AS (
  SELECT batch_id, row_number() OVER (ORDER BY batch_id) - 1 AS i, count(*) OVER () AS n FROM batch_state a
  WHERE query_name = 'trades_to_keyed' AND EXISTS (
    SELECT 1 FROM batch_state b WHERE b.query_name = 'trades_to_keyed' AND b.batch_id = a.batch_id + 1)
)
""" + _KEYED_AT_VERSION.format(upto="(SELECT batch_id + 1 FROM pairs WHERE i = n // 2)")
KEYED_CHANGELOG_SQL = f"""WITH {_VERSIONS_CTE},
v1 AS ({_KEYED_AT_VERSION.format(upto=_KEYED_AT.format(pos="n // 4"))}),
v2 AS ({_KEYED_AT_VERSION.format(upto=_KEYED_AT.format(pos="(3 * n) // 4"))}),
j AS (
  SELECT coalesce(v1.trade_id, v2.trade_id) AS trade_id, v1.trade_id IS NOT NULL AS in1, v2.trade_id IS NOT NULL AS in2,
    v1.symbol AS s1, v1.price AS p1, v1.volume AS q1, v1.trade_time AS t1,
    v2.symbol AS s2, v2.price AS p2, v2.volume AS q2, v2.trade_time AS t2
  FROM v1 FULL OUTER JOIN v2 ON v1.trade_id = v2.trade_id
)
SELECT 'insert' AS change_type, trade_id, s2 AS symbol, p2 AS price, q2 AS volume, t2 AS trade_time FROM j WHERE NOT in1
UNION ALL SELECT 'delete', trade_id, s1, p1, q1, t1 FROM j WHERE NOT in2
UNION ALL SELECT 'update_before', trade_id, s1, p1, q1, t1 FROM j
  WHERE in1 AND in2 AND (s1, p1, q1, t1) IS DISTINCT FROM (s2, p2, q2, t2)
UNION ALL SELECT 'update_after', trade_id, s2, p2, q2, t2 FROM j
  WHERE in1 AND in2 AND (s1, p1, q1, t1) IS DISTINCT FROM (s2, p2, q2, t2)"""
# Each trade's state at the end of every group of batches that touched it, against its state before.
INGEST_KEYED_CHANGELOG_SQL = f"""WITH {_VERSIONS_CTE},
steps AS (SELECT batch_id, i // greatest(1, (n + 9) // 10) AS g FROM batch_order WHERE query_name = 'trades_to_keyed'),
ends AS (SELECT g, max(batch_id) AS compacted_batch FROM steps GROUP BY g),
vs AS (
  SELECT s.g, trade_id, "timestamp" AS ts, "partition" AS p, "offset" AS o, {{'s': symbol, 'p': price, 'v': volume, 't': trade_time}} AS r
  FROM in_batch JOIN steps s USING (batch_id) WHERE query_name = 'trades_to_keyed' AND trade_id IS NOT NULL
),
touched AS (SELECT DISTINCT g, trade_id FROM vs),
states AS (
  SELECT g, trade_id, r FROM (
    SELECT t.g, t.trade_id, v.r, row_number() OVER (PARTITION BY t.g, t.trade_id ORDER BY v.ts DESC, v.p DESC, v.o DESC) AS _rn
    FROM touched t JOIN vs v ON v.trade_id = t.trade_id AND v.g <= t.g)
  WHERE _rn = 1
),
pairs AS (
  SELECT g, trade_id, r, lag(r) OVER w AS before, row_number() OVER w = 1 AS is_new FROM states
  WINDOW w AS (PARTITION BY trade_id ORDER BY g)
),
changes AS (
  SELECT g, CASE WHEN is_new THEN 'insert' ELSE 'update_after' END AS change_type, trade_id, r FROM pairs WHERE is_new OR r IS DISTINCT FROM before
  UNION ALL SELECT g, 'update_before', trade_id, before FROM pairs WHERE NOT is_new AND r IS DISTINCT FROM before
)
SELECT compacted_batch, change_type, trade_id, r.s AS symbol, r.p AS price, r.v AS volume, r.t AS trade_time FROM changes JOIN ends USING (g)"""
# Ranks only grow and the newest time never falls, so the rules applied once at the end keep what repeated runs keep.
KEYED_RETENTION_APPLIED_SQL = f"""WITH {_VERSIONS_CTE},
vers AS (SELECT batch_id, max(committed_at) OVER (ORDER BY batch_id) AS committed_at,
           row_number() OVER (ORDER BY batch_id DESC) AS rank FROM batch_order WHERE query_name = 'trades_to_keyed'),
firsts AS (SELECT trade_id, min(batch_id) AS b FROM in_batch WHERE query_name = 'trades_to_keyed' AND trade_id IS NOT NULL GROUP BY trade_id)
SELECT batch_id, committed_at, (SELECT count(*) FROM firsts WHERE b <= batch_id) AS rows
FROM vers WHERE rank <= 5 OR (rank <= 20 AND committed_at >= (SELECT max(committed_at) FROM vers) - INTERVAL 1 HOUR)"""
COMMIT_LATENCY_SQL = f"""WITH {_VERSIONS_CTE},
held AS (
  SELECT r.query_name, c.topic, c."partition", c."offset", c."timestamp", arg_min(r.committed_at, r.batch_id) AS committed_at
  FROM recs c JOIN batch_ranges r ON c.topic = r.topic AND c."partition" = r."partition" AND c."offset" >= r.start_offset AND c."offset" < r.end_offset
  GROUP BY ALL
),
waits AS (SELECT query_name, CAST("timestamp" AS DATE) AS day, epoch_us(committed_at) - epoch_us("timestamp") AS w FROM held),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_name, day ORDER BY w) AS i, count(*) OVER (PARTITION BY query_name, day) AS n FROM waits),
known AS (
  SELECT query_name, day, count(*) AS committed, min(CASE WHEN 100 * i >= 99 * n THEN w END) AS p99_us, max(w) AS max_us,
    count(CASE WHEN w > 60000000 THEN 1 END) AS over_minute
  FROM ranked GROUP BY query_name, day
),
days AS (SELECT query_name, CAST("timestamp" AS DATE) AS day, count(*) AS n FROM recs, (SELECT DISTINCT query_name FROM batch_offsets) GROUP BY ALL)
SELECT d.query_name, d.day, coalesce(committed, 0) AS committed, d.n - coalesce(committed, 0) AS pending, p99_us, max_us, coalesce(over_minute, 0) AS over_minute
FROM days d LEFT JOIN known k ON d.query_name = k.query_name AND d.day = k.day"""
RECONCILE_TABLES_SQL = f"""WITH {_VERSIONS_CTE},
latest AS (
  SELECT query_name, trade_id, {{'symbol': symbol, 'price': price, 'volume': volume, 'trade_time': trade_time}} AS r FROM (
    SELECT *, row_number() OVER (PARTITION BY query_name, trade_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS _rn
    FROM in_batch WHERE trade_id IS NOT NULL)
  WHERE _rn = 1
),
a AS (SELECT trade_id, r FROM latest WHERE query_name = 'trades_to_append'),
k AS (SELECT trade_id, r FROM latest WHERE query_name = 'trades_to_keyed')
SELECT coalesce(a.trade_id, k.trade_id) AS trade_id,
  CASE WHEN k.trade_id IS NULL THEN 'missing' WHEN a.trade_id IS NULL THEN 'extra' ELSE 'different' END AS status, a.r AS append_row, k.r AS keyed_row
FROM a FULL OUTER JOIN k ON a.trade_id = k.trade_id
WHERE a.trade_id IS NULL OR k.trade_id IS NULL OR a.r IS DISTINCT FROM k.r"""
COMMITTED_BATCHES_SQL = """SELECT query_name, batch_id, min(committed_at) AS committed_at,
  CAST(count(DISTINCT attempt) AS INTEGER) AS attempts,
  (SELECT sum(span) FROM (SELECT max(end_offset - start_offset) AS span FROM batch_offsets p
    WHERE p.query_name = o.query_name AND p.batch_id = o.batch_id GROUP BY topic, "partition")) AS offsets_read
FROM batch_offsets o GROUP BY query_name, batch_id HAVING min(committed_at) IS NOT NULL"""
RESUME_OFFSETS_SQL = """WITH done AS (
  SELECT query_name, batch_id FROM batch_offsets GROUP BY query_name, batch_id HAVING min(committed_at) IS NOT NULL
),
last AS (SELECT query_name, max(batch_id) AS b FROM done GROUP BY query_name),
parts AS (SELECT query_name, topic, "partition", min(start_offset) AS first_offset FROM batch_offsets
          GROUP BY query_name, topic, "partition"),
ends AS (SELECT o.query_name, o.topic, o."partition", max(o.end_offset) AS e
         FROM batch_offsets o JOIN last l ON o.query_name = l.query_name AND o.batch_id = l.b
         GROUP BY o.query_name, o.topic, o."partition")
SELECT p.query_name, p.topic, p."partition", coalesce(l.b + 1, 0) AS next_batch_id,
       coalesce(e.e, p.first_offset) AS resume_offset
FROM parts p LEFT JOIN last l USING (query_name) LEFT JOIN ends e USING (query_name, topic, "partition")"""
CONSUMER_LAG_SQL = f"""WITH resume AS ({RESUME_OFFSETS_SQL}),
logp AS (SELECT topic, "partition", max("offset") + 1 AS log_end_offset, min("offset") AS log_start
         FROM trade_log GROUP BY topic, "partition"),
jobs AS (SELECT DISTINCT query_name, topic FROM batch_offsets)
SELECT j.query_name, l.topic, l."partition", l.log_end_offset,
  coalesce(r.resume_offset, l.log_start) AS resume_offset,
  l.log_end_offset - coalesce(r.resume_offset, l.log_start) AS lag
FROM jobs j JOIN logp l USING (topic) LEFT JOIN resume r USING (query_name, topic, "partition")"""
