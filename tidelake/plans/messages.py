"""Questions about the message log itself: decoding, quality, offsets, streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.bucket import bucket_of
from tidelake.functions.decode import (TRADE_FIELDS, decodable, decode_trades, iso_timestamp_millis, object_field,
                                       value_state, with_decode_state)
from tidelake.functions.encode import trade_json
from tidelake.operators.ordering import global_index, running_max_before
from tidelake.operators.table import Table, latest_rows
from tidelake.plans.common import DECODED_TRADES_CTE as _CTE
from tidelake.plans.common import log, log_stream, records
from tidelake.plans.tables import scan_keyed_table
from tidelake.session import fresh_dir
from tidelake.sources import log as logsrc
from tidelake.streaming.batches import create_ledger, run_until_idle, start_batch_ledger
from tidelake.streaming.ingest import RECORD_PLACE, append_batch, decoded_stream, run_until_caught_up

WATERMARK_MS = 5000


def json_decode_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trade rows of the distinct log records that hold one JSON object."""
    return decode_trades(records(spark, data_dir), keep=["partition", "offset"])


def parse_trade_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """trade_time text of each decodable record and its millisecond timestamp."""
    objs = decodable(records(spark, data_dir), ["partition", "offset"])
    v = object_field(F.col("_obj"), "trade_time")
    texts = (objs.select("partition", "offset", v.alias("_v"))
             .where(F.call_function("schema_of_variant", F.col("_v")) == "STRING")
             .select("partition", "offset",
                     F.call_function("variant_get", F.col("_v"), F.lit("$"), F.lit("string")).alias("trade_time_text")))
    return texts.withColumn("trade_time", iso_timestamp_millis(F.col("trade_time_text")))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded row encoded back to one JSON message."""
    rows = json_decode_tolerant(spark, data_dir)
    return rows.select("partition", "offset", trade_json().alias("json"))


def trade_buckets(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Hash bucket of every distinct decoded trade_id."""
    ids = json_decode_tolerant(spark, data_dir).where(F.col("trade_id").isNotNull()).select("trade_id").distinct()
    return ids.withColumn("bucket", bucket_of("trade_id", buckets))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that decoding drops, with the reason, kept in a quarantine table."""
    rejected = (with_decode_state(records(spark, data_dir)).where(F.col("_reason").isNotNull())
                .select("topic", "partition", "offset", "key", "value", F.col("_reason").alias("reason")))
    table = Table.create(spark, fresh_dir(spark, "quarantine"),
                         "topic string, partition int, offset bigint, key binary, value binary, reason string",
                         partition_by=["reason"])
    table.append(rejected)
    return table.read()


def decode_field_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade field: how many objects miss it, hold JSON null, hold a bad value or a good one."""
    objs = decodable(records(spark, data_dir), [])
    vals = objs.select(*[object_field(F.col("_obj"), n).alias(f"_v_{n}") for n in TRADE_FIELDS])
    states = vals.select(*[value_state(F.col(f"_v_{n}"), n).alias(n) for n in TRADE_FIELDS])
    long = states.unpivot([], TRADE_FIELDS, "field", "state")
    return long.groupBy("field").agg(*[
        F.count(F.when(F.col("state") == s, 1)).alias(s) for s in ("missing", "json_null", "invalid", "valid")])


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries: one row per (topic, partition, key, value) written at two or more offsets.

    Groups are found on 64-bit hashes first, so only the offsets and hashes
    of all records cross the network; the bytes are compared exactly for the
    candidate records only.
    """
    stored = log(spark, data_dir).where(F.col("value").isNotNull()) \
        .withColumn("_hk", F.xxhash64("key")).withColumn("_hv", F.xxhash64("value"))
    hashed = ["topic", "partition", "_hk", "_hv"]
    slim = stored.select(*hashed, "offset").dropDuplicates(logsrc.RECORD_KEY)
    candidates = slim.groupBy(*hashed).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    exact = logsrc.distinct_records(stored.join(candidates, hashed, "left_semi"))
    return (exact.groupBy("topic", "partition", "key", "value")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("copies"))
            .where("copies > 1")
            .select("topic", "partition", "first_offset", "last_offset", "copies", "key"))


def _stream_to_table(spark: SparkSession, stream: DataFrame, schema: str, keep: list[str],
                     label: str) -> Table:
    """Run a stream to the end of its input into a fresh table, one commit per batch."""
    table = Table.create(spark, fresh_dir(spark, label), schema, order=RECORD_PLACE)
    q = (stream.writeStream
         .option("checkpointLocation", fresh_dir(spark, f"{label}-checkpoint"))
         .foreachBatch(lambda df, bid: append_batch(table, df, bid, label, keep))
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return Table(spark, table.root)


def stream_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded stream with its 5-second watermark, run to the end: every row kept."""
    keep = ["partition", "offset", *TRADE_FIELDS]
    table = _stream_to_table(spark, decoded_stream(log_stream(spark, data_dir)),
                             "partition int, offset bigint, trade_id string, symbol string, price double, "
                             "volume int, trade_time timestamp_ntz", keep, "watermarked")
    return table.read()


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log read as a stream from its earliest offsets, each record once."""
    cols = [f.name for f in logsrc.LOG_SCHEMA.fields]
    table = _stream_to_table(spark, log_stream(spark, data_dir),
                             "key binary, value binary, topic string, partition int, offset bigint, "
                             "timestamp timestamp, timestampType int", cols, "log-copy")
    return table.read()


def log_peek(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` messages of the topic."""
    return logsrc.log_peek(log(spark, data_dir), n)


def log_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and next offset and record count per topic partition."""
    return logsrc.log_offsets(log(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose event time is behind the 5-second watermark when they arrive."""
    return late_trades(decode_trades(records(spark, data_dir), keep=["timestamp", "partition", "offset"]))


def late_trades(trades: DataFrame) -> DataFrame:
    """The decoded ``trades`` that are behind the watermark of those before them, in order of arrival.

    Times travel as whole numbers, since pandas can't hold all years that a message may name.
    """
    # All times are zone-less, so no clock change of the session's zone comes between them.
    since_1970 = F.col("trade_time") - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    rows = trades.where(F.col("trade_time").isNotNull()).select(
        F.unix_micros("timestamp").alias("arrived"), "partition", "offset", "trade_id", "symbol",
        (since_1970.cast("interval second").cast("decimal(18,6)") * 1000).cast("bigint").alias("traded"))
    seen = running_max_before(rows, ["arrived", "partition", "offset"], "traded", "latest")
    time = lambda ms: F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST({ms} AS DECIMAL(18,3)) / 1000)")
    return (seen.withColumn("mark", F.col("latest") - WATERMARK_MS).where(F.col("traded") < F.col("mark"))
            .select("partition", "offset", "trade_id", "symbol", time("traded").alias("trade_time"),
                    time("mark").alias("watermark"), (F.col("mark") - F.col("traded")).alias("lateness_ms")))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trade_id's last-written version, naming the winning record and its version count."""
    rows = (decode_trades(records(spark, data_dir), keep=["timestamp", "partition", "offset"])
            .where(F.col("trade_id").isNotNull()))
    win = F.max(F.struct("timestamp", "partition", "offset", *TRADE_FIELDS[1:]))
    agg = rows.groupBy("trade_id").agg(win.alias("_w"), F.count(F.lit(1)).alias("versions"))
    return agg.select("trade_id", *[F.col(f"_w.{c}").alias(c) for c in TRADE_FIELDS[1:]],
                      F.col("_w.partition").alias("partition"), F.col("_w.offset").alias("offset"), "versions")


def publish_trades(spark: SparkSession, data_dir: str, partitions: int = 6,
                   topic: str = "trades-out") -> DataFrame:
    """Publish the keyed table as keyed JSON messages to a new topic folder.

    The partition of a message is the hash bucket of its key, and offsets
    in a partition run 0, 1, 2 in key order.  The topic is written as
    Parquet segments with the log's columns; ``publish_to_kafka`` sends the
    same messages to a broker.
    """
    rows = scan_keyed_table(spark, data_dir)
    msgs = rows.select(F.encode("trade_id", "UTF-8").alias("key"),
                       F.encode(trade_json(), "UTF-8").alias("value"),
                       bucket_of("trade_id", partitions).alias("partition"))
    indexed = global_index(msgs, ["partition", "key"])
    firsts = indexed.groupBy("partition").agg(F.min("ordinal").alias("_first"))
    out = (indexed.join(F.broadcast(firsts), "partition")
           .select("key", "value", F.lit(topic).alias("topic"), "partition",
                   (F.col("ordinal") - F.col("_first")).alias("offset"),
                   F.current_timestamp().alias("timestamp")))
    path = fresh_dir(spark, f"topic-{topic}")
    out.withColumn("timestampType", F.lit(1)).write.partitionBy("partition").parquet(path)
    return (spark.read.schema(logsrc.LOG_SCHEMA).parquet(path)
            .select("key", "value", "topic", "partition", "offset", "timestamp"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send (key, value, partition) rows to Kafka with all-replica acks and idempotence.

    The write finishes only after the producer has flushed.  Needs the
    spark-sql-kafka connector.
    """
    (messages.select("key", "value", "partition").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .option("kafka.acks", "all")
     .option("kafka.enable.idempotence", "true")
     .save())


def stream_micro_batch(spark: SparkSession, data_dir: str, max_records: int = 5000) -> DataFrame:
    """Stream the log in micro-batches of at most ``max_records`` records and list what each committed.

    One row per batch and log partition that it advanced, from the ledger that
    the stream writes with every commit.
    """
    ledger = create_ledger(spark, fresh_dir(spark, "batch-ledger"))
    query = start_batch_ledger(log(spark, data_dir), ledger, fresh_dir(spark, "batch-ledger-checkpoint"), max_records)
    run_until_idle(query)
    return Table(spark, ledger.root).read()


# Reference SQL (DuckDB over the raw tables) for the jobs above.

JSON_DECODE_TOLERANT_SQL = f"""WITH {_CTE}
SELECT "partition", "offset", trade_id, symbol, price, volume, trade_time FROM decoded"""
PARSE_TRADE_TIMES_SQL = f"""WITH {_CTE}
SELECT "partition", "offset", _x_time AS trade_time_text, trade_time FROM decoded WHERE _t_time = 'VARCHAR'"""
REJECTED_MESSAGES_SQL = f"""WITH {_CTE}
SELECT topic, "partition", "offset", key, value,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN octet_length(value) = 0 THEN 'empty'
       WHEN _s IS NULL OR NOT json_valid(_s) THEN 'not_json'
       ELSE 'not_object' END AS reason
FROM texts
WHERE NOT coalesce(CASE WHEN json_valid(_s) THEN json_type(_s::JSON) = 'OBJECT' ELSE FALSE END, FALSE)"""
DECODE_FIELD_ERRORS_SQL = f"""WITH {_CTE},
states AS (
  SELECT 'trade_id' AS field, _t_id AS t, trade_id IS NOT NULL AS ok FROM decoded
  UNION ALL SELECT 'symbol', _t_sym, symbol IS NOT NULL FROM decoded
  UNION ALL SELECT 'price', _t_price, price IS NOT NULL FROM decoded
  UNION ALL SELECT 'volume', _t_vol, volume IS NOT NULL FROM decoded
  UNION ALL SELECT 'trade_time', _t_time, trade_time IS NOT NULL FROM decoded
)
SELECT field,
  count(*) FILTER (WHERE t IS NULL) AS missing,
  count(*) FILTER (WHERE t = 'NULL') AS json_null,
  count(*) FILTER (WHERE t IS NOT NULL AND t <> 'NULL' AND NOT ok) AS invalid,
  count(*) FILTER (WHERE ok) AS valid
FROM states GROUP BY field"""
DUPLICATE_MESSAGES_SQL = f"""WITH {_CTE}
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS copies, key
FROM recs WHERE value IS NOT NULL
GROUP BY topic, "partition", key, value HAVING count(*) > 1"""
STREAM_WATERMARK_SQL = JSON_DECODE_TOLERANT_SQL
STREAM_SOURCE_SQL = f"""WITH {_CTE}
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM recs"""
LOG_PEEK_SQL = f"""WITH {_CTE}
SELECT "partition", "offset", key, value, "timestamp" FROM recs ORDER BY "partition", "offset" LIMIT 10"""
LOG_OFFSETS_SQL = """SELECT topic, "partition", min("offset") AS earliest_offset, max("offset") + 1 AS next_offset,
       count(DISTINCT "offset") AS records
FROM trade_log GROUP BY topic, "partition\""""
LATE_ARRIVALS_SQL = f"""WITH {_CTE},
seen AS (
  SELECT "partition", "offset", trade_id, symbol, trade_time,
    max(trade_time) OVER (ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM decoded WHERE trade_time IS NOT NULL
)
SELECT "partition", "offset", trade_id, symbol, trade_time, watermark,
       CAST(epoch_ms(watermark) - epoch_ms(trade_time) AS BIGINT) AS lateness_ms
FROM seen WHERE trade_time < watermark"""
LATEST_PER_KEY_SQL = f"""WITH {_CTE}
SELECT trade_id, symbol, price, volume, trade_time, "partition", "offset", versions FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS _rn,
         count(*) OVER (PARTITION BY trade_id) AS versions
  FROM decoded WHERE trade_id IS NOT NULL)
WHERE _rn = 1"""
