"""Order-dependent computations that stay distributed.

A global order is laid out with a range partitioner (sampled bounds keep
partitions even, so a hot key or a burst of equal times is split), the
result is cut from its lineage with a reliable checkpoint so both passes
see the same partitions, and a small per-partition summary (one row per
Spark partition) carries each partition's prefix into the next.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelake.session import shared_dir

# Worker-side code of this module travels with the task, so executors need
# only numpy, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _laid_out(df: DataFrame, order: list[str], partitions: int | None) -> DataFrame:
    shared_dir(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)


def global_index(df: DataFrame, order: list[str], partitions: int | None = None,
                 name: str = "ordinal") -> DataFrame:
    """Adds a 0-based position in ``order`` (which must be a total order)."""
    laid = _laid_out(df, order, partitions).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_local", F.monotonically_increasing_id())
    counts = laid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    starts = counts.select("_pid", "_first", (F.sum("_n").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"))
    # One row per Spark partition: a proven small broadcast.
    return (laid.join(F.broadcast(starts), "_pid")
            .withColumn(name, F.coalesce("_start", F.lit(0)) + F.col("_local") - F.col("_first"))
            .drop("_pid", "_local", "_first", "_start"))


def running_max_before(df: DataFrame, order: list[str], value: str, out: str,
                       partitions: int | None = None) -> DataFrame:
    """Adds the greatest ``value`` among rows strictly earlier in ``order`` (NULL for the first)."""
    laid = _laid_out(df, order, partitions)
    part_max = laid.groupBy(F.spark_partition_id().alias("_pid")).agg(F.max(value).alias("_m")).collect()
    carry, best = {}, None
    for r in sorted(part_max, key=lambda r: r["_pid"]):
        carry[r["_pid"]] = best
        if r["_m"] is not None and (best is None or r["_m"] > best):
            best = r["_m"]
    field_type = df.schema[value].dataType
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out, field_type)])

    def scan(batches):
        pid = TaskContext.get().partitionId()
        running = carry.get(pid)
        for pdf in batches:
            vals = pdf[value]
            prior = vals.cummax().ffill().shift(1)
            if running is not None:
                base = pd.Series([running] * len(vals), index=vals.index)
                prior = prior.where(prior.notna() & (prior > base), base) if len(vals) else prior
            pdf[out] = prior
            if vals.notna().any():
                m = vals.max()
                running = m if running is None or m > running else running
            yield pdf

    return laid.mapInPandas(scan, schema)
