"""What trades looked like before: their versions over time, and totals as first published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.decode import TRADE_FIELDS
from tidelake.sources.log import ARRIVAL_ORDER

DAY_MICROS = 86_400_000_000


def version_intervals(trades: DataFrame) -> DataFrame:
    """Successive versions of every trade with the time each was valid.

    ``trades`` are decoded records with their arrival order; rows without a
    trade_id have no history.  A record that repeats the one before it
    continues its version.  Both windows share one shuffle.
    """
    arrived = Window.partitionBy("trade_id").orderBy(*ARRIVAL_ORDER)
    values = F.struct(*TRADE_FIELDS[1:])
    begins = (trades.where(F.col("trade_id").isNotNull()).withColumn("_again", F.lag(values).over(arrived).eqNullSafe(values))
              .where(~F.col("_again")))
    return begins.select("trade_id", F.row_number().over(arrived).cast("bigint").alias("version"), *TRADE_FIELDS[1:],
                         F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(arrived).alias("valid_to"))


def restatements(trades: DataFrame) -> DataFrame:
    """Totals per day and symbol as they stood at the day's end (midnight UTC), and as they are now.

    A record counts at the close of its day if it arrived before and the
    trade's next record didn't, and it counts now if there is no next record.
    """
    arrived = Window.partitionBy("trade_id").orderBy(*ARRIVAL_ORDER)
    rows = (trades.where(F.col("trade_id").isNotNull())
            .withColumn("_at", F.unix_micros("timestamp")).withColumn("_next", F.lead("_at").over(arrived))
            .where(F.col("trade_time").isNotNull()).withColumn("day", F.to_date("trade_time")))
    close = (F.unix_date("day").cast("bigint") + 1) * DAY_MICROS
    rows = (rows.withColumn("closing", (F.col("_at") < close) & F.coalesce(F.col("_next") >= close, F.lit(True)))
            .withColumn("final", F.col("_next").isNull()).where("closing OR final"))
    def totals(side: str) -> list:
        total = lambda value: F.coalesce(F.sum(F.when(F.col(side), value)), F.lit(0))
        return [F.count_if(side).alias(f"{side}_trades"), total(F.col("volume").cast("bigint")).alias(f"{side}_volume"),
                total(F.col("price") * F.col("volume")).alias(f"{side}_turnover")]
    return rows.groupBy("day", "symbol").agg(*totals("closing"), *totals("final"))
