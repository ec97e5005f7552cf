"""Offset-log accounting of streaming jobs.

A job's offset log has one row per micro-batch attempt and log partition:
the [start_offset, end_offset) range it read and, once committed, the commit
time.  A batch may run twice (a failed attempt, then a rerun of the same
offsets); it counts once.  Records are matched to batches by a range join
that is bucketed on offset, so it stays an equi-join with many keys instead
of a nested loop over the few log partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BATCH_KEY = ["query_name", "batch_id"]


def committed_batches(offsets: DataFrame) -> DataFrame:
    """One row per committed batch: first commit time, attempts, offsets read."""
    per_batch = offsets.groupBy(*BATCH_KEY).agg(
        F.min("committed_at").alias("committed_at"),
        F.count_distinct("attempt").cast("int").alias("attempts"))
    per_partition = (offsets.groupBy(*BATCH_KEY, "topic", "partition")
                     .agg(F.max(F.col("end_offset") - F.col("start_offset")).alias("span"))
                     .groupBy(*BATCH_KEY).agg(F.sum("span").alias("offsets_read")))
    return (per_batch.where(F.col("committed_at").isNotNull())
            .join(per_partition, BATCH_KEY)
            .select(*BATCH_KEY, "committed_at", "attempts", "offsets_read"))


def committed_ranges(offsets: DataFrame, query_name: str | None = None) -> DataFrame:
    """(query_name, batch_id, committed_at, topic, partition, start_offset, end_offset) of committed batches."""
    if query_name is not None:
        offsets = offsets.where(F.col("query_name") == query_name)
    done = (offsets.groupBy(*BATCH_KEY).agg(F.min("committed_at").alias("committed_at"))
            .where(F.col("committed_at").isNotNull()))
    ranges = (offsets.groupBy(*BATCH_KEY, "topic", "partition")
              .agg(F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset")))
    return ranges.join(done, BATCH_KEY)


def resume_offsets(offsets: DataFrame) -> DataFrame:
    """Next batch id and resume offset per job and log partition."""
    ranges = committed_ranges(offsets)
    last = ranges.groupBy("query_name").agg(F.max("batch_id").alias("last_batch"))
    parts = offsets.groupBy("query_name", "topic", "partition").agg(F.min("start_offset").alias("first_offset"))
    w = Window.partitionBy("query_name", "topic", "partition").orderBy(F.col("batch_id").desc())
    last_end = (ranges.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                .select("query_name", "topic", "partition", F.col("end_offset").alias("last_end")))
    return (parts.join(last, "query_name", "left")
            .join(last_end, ["query_name", "topic", "partition"], "left")
            .select("query_name", "topic", "partition",
                    F.coalesce(F.col("last_batch") + 1, F.lit(0)).cast("bigint").alias("next_batch_id"),
                    F.coalesce("last_end", "first_offset").alias("resume_offset")))


def consumer_lag(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Log end offset against each job's resume offset, per partition of the log."""
    ends = log.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end_offset"), F.min("offset").alias("log_start"))
    jobs = offsets.select("query_name", "topic").distinct()
    resume = resume_offsets(offsets).select("query_name", "topic", "partition", "resume_offset")
    return (jobs.join(ends, "topic")
            .join(resume, ["query_name", "topic", "partition"], "left")
            .select("query_name", "topic", "partition", "log_end_offset",
                    F.coalesce("resume_offset", "log_start").alias("resume_offset"))
            .withColumn("lag", F.col("log_end_offset") - F.col("resume_offset")))


def mean_span(ranges: DataFrame) -> int:
    """Offsets that a range covers on average, at least 1."""
    return max(1, int(ranges.agg(F.ceil(F.avg(F.col("end_offset") - F.col("start_offset")))).first()[0] or 1))


def assign_batches(records: DataFrame, ranges: DataFrame,
                   bucket_width: int | None = None, keep: tuple[str, ...] = (), copies: bool = False) -> DataFrame:
    """Tag each record with the batch whose [start, end) range holds its offset.

    Ranges are exploded over fixed-width offset buckets and joined on
    (topic, partition, bucket), then checked exactly.  Records outside every
    range get no row.  ``keep`` names further columns of the ranges to carry.
    ``copies`` says that a record may stand in ``records`` several times; it then
    counts once, at no further shuffle.

    Buckets are as wide as the average range.  There are then at most about two
    rows per range, and the records meet no more ranges in all than about twice
    the offsets that the ranges cover, however their sizes differ.
    """
    ranges = ranges.where(F.col("end_offset") > F.col("start_offset"))
    bucket_width = bucket_width or mean_span(ranges)
    exploded = (ranges.withColumn("_bucket", F.explode(F.sequence(
        F.floor(F.col("start_offset") / bucket_width).cast("bigint"),
        F.floor((F.col("end_offset") - 1) / bucket_width).cast("bigint"))))
                .select("topic", "partition", "_bucket", "batch_id", "start_offset", "end_offset", *keep))
    tagged = records.withColumn("_bucket", F.floor(F.col("offset") / bucket_width).cast("bigint"))
    if copies:  # spread as the join needs it, which has a record's copies in one task too
        place = ["topic", "partition", "_bucket"]
        tagged = tagged.repartition(*place).dropDuplicates([*place, "offset"])
    return (tagged.join(exploded, ["topic", "partition", "_bucket"])
            .where((F.col("offset") >= F.col("start_offset")) & (F.col("offset") < F.col("end_offset")))
            .drop("_bucket", "start_offset", "end_offset"))
