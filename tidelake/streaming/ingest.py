"""Exactly-once streaming ingest of the trade log into the two tables.

Both jobs read the log from its earliest offsets, decode each message
tolerantly, declare ``trade_time`` as event time with 5 seconds of allowed
disorder, and hand every micro-batch to ``foreachBatch``.  A batch becomes one
commit tagged with (job name and checkpoint, batch id); a batch that Spark
replays after a restart finds its tag already committed and is skipped.
Records that come again in another batch, or from a new checkpoint that reads
the log from its start, are recognised by topic, partition and offset.
Nothing consumes the watermark, so late rows are kept.

* The append table keeps every distinct record, partitioned by symbol, with
  its place in the log in hidden columns.
* The keyed table keeps the latest version of each trade_id (greatest broker
  timestamp, then partition, then offset), partitioned by symbol and 8 hash
  buckets of trade_id.  Each batch is appended with its ordering columns and
  reads collapse versions (merge on read) until a compaction rewrites them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelake.functions.decode import TRADE_DDL, TRADE_FIELDS, decode_trades
from tidelake.operators.table import NEW_KEYS, Table, latest_rows
from tidelake.sources.log import RECORD_KEY
from tidelake.streaming.upkeep import COMPACT_EVERY, upkeep

APPEND_JOB = "trades_to_append"
KEYED_JOB = "trades_to_keyed"
WATERMARK_DELAY = "5 seconds"
DEFAULT_TRIGGER = {"processingTime": "30 seconds"}
KEYED_ORDER = [("seq_timestamp", "timestamp"), ("seq_partition", "int"), ("seq_offset", "bigint")]
KEYED_BUCKETS = 8
#: Hidden columns of the append table: a record's place in the log.
RECORD_PLACE = [("seq_topic", "string"), ("seq_partition", "int"), ("seq_offset", "bigint")]


def create_append_table(spark: SparkSession, root: str) -> Table:
    """The append table, partitioned by symbol; an existing one is kept."""
    return Table.create(spark, root, TRADE_DDL, partition_by=["symbol"], order=RECORD_PLACE)


def create_keyed_table(spark: SparkSession, root: str) -> Table:
    """The keyed table: key trade_id, partitioned by symbol and 8 buckets of trade_id."""
    return Table.create(spark, root, TRADE_DDL, partition_by=["symbol", ("trade_id", KEYED_BUCKETS)],
                        key=["trade_id"], order=KEYED_ORDER)


def decoded_stream(log: DataFrame) -> DataFrame:
    """Decoded trades with their record coordinates and a 5-second event-time watermark.

    Messages are decoded where the source delivers them, so only typed trades
    cross the network, and no messages.  A broker's ``minPartitions`` spreads
    the work of few log partitions.  The watermark needs a TIMESTAMP column, so ``event_time`` is the
    zone-less ``trade_time`` read as UTC; NULL event times pass through.
    """
    decoded = decode_trades(log, keep=["topic", "partition", "offset", "timestamp"])
    return (decoded.withColumn("event_time", F.to_utc_timestamp(F.col("trade_time").cast("timestamp"), "UTC"))
            .withWatermark("event_time", WATERMARK_DELAY))


def _job_run(job: str, batch: DataFrame) -> str:
    """The job's name with its checkpoint's query id, since every new checkpoint counts batches from 0."""
    return f"{job}/{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}"


def _offset_ranges(records: DataFrame) -> dict[str, list[int]]:
    """First and last offset per partition of the log: one small row each."""
    ranges = (records.groupBy("seq_topic", "seq_partition")
              .agg(F.min("seq_offset").alias("first"), F.max("seq_offset").alias("last")))
    return {f"{r.seq_topic}/{r.seq_partition}": [r["first"], r["last"]] for r in ranges.collect()}


def _merged(ranges: list[dict[str, list[int]]]) -> dict[str, list[int]]:
    out: dict[str, list[int]] = {}
    for place, (first, last) in (item for r in ranges for item in r.items()):
        low, high = out.get(place, (first, last))
        out[place] = [min(low, first), max(high, last)]
    return out


def writes_overlapping(table: Table, ranges: dict[str, list[int]]) -> list[str]:
    """Current writes that may hold records in ``ranges``, by the ranges noted at their commits.

    Writes without a note, such as those of other jobs, may hold any.
    """
    noted: dict[str, dict | None] = {}
    for c in table.commits():
        own = json.loads(c["summary"]["offsets"]) if "offsets" in (c["summary"] or {}) else None
        if c["operation"] == "replace":  # a compaction holds what the writes that it merged held
            merged = [noted.get(w["write_id"]) for w in c["removed"]]
            own = None if None in merged else _merged(merged)
        noted.update({w["write_id"]: own for w in c["added"] or []})
    overlap = lambda held: any(p in held and held[p][0] <= last and first <= held[p][1] for p, (first, last) in ranges.items())
    return [w for _, w, _ in table.live_writes() if noted.get(w) is None or overlap(noted[w])]


def _without_committed(table: Table, records: DataFrame, ranges: dict[str, list[int]]) -> DataFrame:
    """The records that the table's current version doesn't hold yet; only writes of the same offsets are read."""
    writes = writes_overlapping(table, ranges) if ranges else []
    if not writes:
        return records
    first, last = min(r[0] for r in ranges.values()), max(r[1] for r in ranges.values())
    held = (table.scan(hidden=True).where(F.col("_write").isin(writes) & F.col("_o3").between(first, last))
            .select(*[F.col(f"_o{i}").alias(name) for i, (name, _) in enumerate(RECORD_PLACE, 1)]))
    return records.join(held, [name for name, _ in RECORD_PLACE], "left_anti")


def append_batch(table: Table, batch: DataFrame, batch_id: int, job: str = APPEND_JOB,
                 columns: list[str] = TRADE_FIELDS) -> int | None:
    """Commit ``columns`` of one micro-batch of records to the append table, each record once."""
    if table.has_committed(job, batch_id):
        return None
    if not table.layout().order:  # a table without the records' places can't recognise them
        return table.append(batch.dropDuplicates(RECORD_KEY).select(*columns), source=job, source_batch=batch_id)
    places = [F.col(c).alias(name) for c, (name, _) in zip(RECORD_KEY, RECORD_PLACE)]
    records = batch.select(*columns, *places).persist()  # read for its ranges of offsets, then for its rows
    try:
        ranges = _offset_ranges(records)
        rows = _without_committed(table, records, ranges)
        return table.append(rows, source=job, source_batch=batch_id, summary={"offsets": json.dumps(ranges)},
                            copies=True, persisted=rows is records)
    finally:
        records.unpersist()


def keyed_rows(batch: DataFrame) -> DataFrame:
    """The batch's latest version per non-NULL trade_id, with its ordering columns.

    Copies of a record are alike, so choosing one row per trade leaves none.
    """
    rows = (batch.where(F.col("trade_id").isNotNull())
            .select(*TRADE_FIELDS, F.col("timestamp").alias("seq_timestamp"),
                    F.col("partition").alias("seq_partition"), F.col("offset").alias("seq_offset")))
    return latest_rows(rows, ["trade_id"], ["seq_timestamp", "seq_partition", "seq_offset"])


def upsert_batch(table: Table, batch: DataFrame, batch_id: int, job: str = KEYED_JOB) -> int | None:
    """Commit one micro-batch to the keyed table as a single upsert."""
    return table.append(keyed_rows(batch), source=job, source_batch=batch_id, operation="upsert",
                        summary=None if table.live_writes() else NEW_KEYS)


def start_append_ingest(log: DataFrame, table: Table, checkpoint: str,
                        trigger: dict | None = None, job: str = APPEND_JOB) -> StreamingQuery:
    """Start the append job over a streaming log DataFrame."""
    return (decoded_stream(log).writeStream
            .queryName(f"{job}_{abs(hash(table.root)) % 10**8}")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, bid: append_batch(table, df, bid, _job_run(job, df)))
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start())


def start_keyed_ingest(log: DataFrame, table: Table, checkpoint: str, trigger: dict | None = None, job: str = KEYED_JOB,
                       changelog: Table | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Start the keyed job over a streaming log DataFrame.

    With a ``changelog`` table, retention runs after each batch and a full
    compaction, which publishes its row changes there, after every ``compact_every``.
    """
    def commit(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(table, batch, batch_id, _job_run(job, batch))
        if changelog is not None:
            upkeep(table, changelog, compact_every)

    return (decoded_stream(log).writeStream
            .queryName(f"{job}_{abs(hash(table.root)) % 10**8}")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(commit)
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start())


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query (an ``availableNow`` one stops by itself) and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def fan_out(spark: SparkSession, log_factory, append_root: str, keyed_root: str,
            checkpoint_root: str, trigger: dict | None = None) -> tuple[Table, Table, list[StreamingQuery]]:
    """Declare both tables and start the two independent jobs over the log.

    ``log_factory()`` returns a fresh streaming log DataFrame; each job has
    its own checkpoint and its own commits, so stopping or restarting one
    leaves the other unaffected.
    """
    append = create_append_table(spark, append_root)
    keyed = create_keyed_table(spark, keyed_root)
    q1 = start_append_ingest(log_factory(), append, f"{checkpoint_root}/{APPEND_JOB}", trigger)
    q2 = start_keyed_ingest(log_factory(), keyed, f"{checkpoint_root}/{KEYED_JOB}", trigger)
    return append, keyed, [q1, q2]
