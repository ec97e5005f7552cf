"""Comparing two keyed tables, and exact percentiles, without moving or sorting all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.session import shared_dir

RANGES = 4096
#: Parts into which each round of the percentile search divides the values that are left.
PARTS = 1024


def differing_rows(left: DataFrame, right: DataFrame, key: str, ranges: int = RANGES) -> DataFrame:
    """Keys on which two tables with one row per key disagree, with both sides' other columns as structs.

    ``status`` is 'missing' for a key that only ``left`` has, 'extra' for one that
    only ``right`` has, else 'different'; NULL equals NULL.  Keys fall into
    ranges by their hash.  First each side sums up its ranges in digests, so
    equal ranges are never joined.
    """
    others = [c for c in left.columns if c != key]

    def digests(side: DataFrame) -> DataFrame:
        # A hash skips NULLs, so it also takes in which columns are NULL.
        row = F.xxhash64(key, *others, *[F.isnull(c) for c in others])
        return side.groupBy(F.pmod(F.xxhash64(key), F.lit(ranges)).alias("_range")).agg(
            F.struct(F.count("*"), F.bit_xor(row), F.sum(F.pmod(row, F.lit(1 << 31)))).alias("digest"))

    both = digests(left).alias("l").join(digests(right).alias("r"), "_range", "full_outer")
    differing = F.broadcast(both.where(~F.col("l.digest").eqNullSafe(F.col("r.digest"))).select("_range"))  # at most ``ranges`` rows
    side = lambda table, name: (table.withColumn("_range", F.pmod(F.xxhash64(key), F.lit(ranges))).join(differing, "_range", "left_semi")
                                .select(key, F.struct(*others).alias(name)))
    joined = side(left, "left_row").join(side(right, "right_row"), key, "full_outer")
    return (joined.where(~F.col("left_row").eqNullSafe(F.col("right_row")))
            .select(key, F.when(F.col("right_row").isNull(), "missing").when(F.col("left_row").isNull(), "extra").otherwise("different").alias("status"),
                    "left_row", "right_row"))


def exact_percentile(values: DataFrame, group: list[str], value: str, percent: int) -> DataFrame:
    """Per group the smallest value that at least ``percent`` % of its values don't exceed, as ``percentile``.

    Values are counted in PARTS equal parts of their range; the part that holds
    the answer is divided again until it is a single value.  Every round is one
    aggregation with partial counts, so no task holds or sorts a group.
    ``values`` is read once per round and should be stored; values are integers.
    """
    shared_dir(values.sparkSession)
    values = values.where(F.col(value).isNotNull())
    found = values.groupBy(*group).agg(F.min(value).alias("low"), F.max(value).alias("_high"), F.count("*").alias("_n"))
    found = found.withColumn("rank", F.expr(f"({percent} * _n + 99) div 100")).checkpoint()
    spread = found.agg(F.max(F.col("_high") - F.col("low"))).first()[0]
    width = 1
    while spread is not None and width * PARTS <= spread:
        width *= PARTS
    found = found.select(*group, "low", "rank")
    while spread is not None and width:
        # One row per group, a summary of the data.
        part = F.expr(f"({value} - low) div {width}")
        counts = (values.join(F.broadcast(found), group).where(F.col(value) >= F.col("low")).where(part < PARTS)
                  .groupBy(*group, "low", "rank", part.alias("part")).agg(F.count("*").alias("n")))
        upto = F.sum("n").over(Window.partitionBy(*group).orderBy("part"))
        found = (counts.withColumn("upto", upto).where("upto >= rank AND upto - n < rank")
                 .select(*group, (F.col("low") + F.col("part") * width).alias("low"), (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
                 .checkpoint())
        width //= PARTS
    return found.select(*group, F.col("low").alias("percentile"))
