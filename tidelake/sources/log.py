"""The message log: a partitioned, offset-addressed topic of keyed records.

Records have the columns of Spark's Kafka source.  Offline the log is a
folder of Parquet files with those columns; with a broker it is read through
``format("kafka")``.  A record is named by (topic, partition, offset); a
record stored twice at one offset is one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_KEY = ["topic", "partition", "offset"]
#: Size of the log segments that one batch of a stream takes.
BATCH_BYTES = 64 << 30
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The log's stored rows (copies at one offset included)."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies at one offset are identical, so any of them can stand for the
    record; the dedup runs as a partial aggregate before the shuffle.
    """
    return log.dropDuplicates(RECORD_KEY)


def log_peek(records: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` distinct records by partition, then offset.

    They are found by their places alone, so no other record's bytes move.
    """
    first = records.select(*RECORD_KEY).distinct().orderBy("partition", "offset", "topic").limit(n)
    return (distinct_records(records.join(F.broadcast(first), RECORD_KEY, "left_semi"))
            .select("partition", "offset", "key", "value", "timestamp")
            .orderBy("partition", "offset").limit(n))


def log_offsets(log: DataFrame) -> DataFrame:
    """Earliest offset, next offset and distinct record count per topic partition."""
    return (log.groupBy("topic", "partition")
            .agg(F.min("offset").alias("earliest_offset"),
                 (F.max("offset") + 1).alias("next_offset"),
                 F.count_distinct("offset").alias("records")))


def stream_log_files(spark: SparkSession, folder: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """The log folder as an unbounded table, read from its earliest files.

    Each file is a log segment.  A batch takes segments of at most
    ``max_bytes_per_trigger``, or ``max_files_per_trigger`` segments if given.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def stream_log_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                     max_offsets_per_trigger: int | None = 5000,
                     options: dict[str, str] | None = None) -> DataFrame:
    """The topic through Spark's Kafka source, from the earliest offsets.

    Needs the spark-sql-kafka connector on the cluster's classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in LOG_SCHEMA.fields])
