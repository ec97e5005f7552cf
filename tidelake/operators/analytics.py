"""Grouped metrics, filters and previews over trade rows.

All are plain DataFrame plans: filters on partition columns become folder
pruning, other predicates are pushed into the Parquet scan, and groupings
aggregate partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def symbol_summary(trades: DataFrame) -> DataFrame:
    """Trade count and summed price per symbol, busiest first (NULL symbol is one group)."""
    return (trades.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("price").alias("total_value"))
            .orderBy(F.col("trades").desc(), F.col("symbol").asc_nulls_last()))


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def count_by(df: DataFrame, *dims: str, name: str = "rows") -> DataFrame:
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias(name))


def chart_metrics(trades: DataFrame, dims: list[str] | None = None,
                  where: Column | None = None) -> DataFrame:
    """Count, volume sum and average price per dimension under an optional filter."""
    if where is not None:
        trades = trades.where(where)
    return (trades.groupBy(*(dims or ["symbol"]))
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.sum(F.col("volume").cast("bigint")).alias("volume_sum"),
                 F.avg("price").alias("price_avg")))


def chart_time_series(trades: DataFrame, dims: list[str] | None = None,
                      where: Column | None = None) -> DataFrame:
    """The chart metrics per calendar day of trade_time (as written) and dimension."""
    dated = trades.where(F.col("trade_time").isNotNull()).withColumn("day", F.to_date("trade_time"))
    out = chart_metrics(dated, ["day"] + (dims or ["symbol"]), where)
    return out.select("day", *(dims or ["symbol"]), "trades", "volume_sum", "price_avg")


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly; NULL never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_greater(df: DataFrame, column: str, value) -> DataFrame:
    return df.where(F.col(column) > F.lit(value))


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose column starts with ``prefix`` (case-sensitive); NULL never matches."""
    return df.where(F.col(column).startswith(F.lit(prefix)))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for a quick look."""
    return df.limit(n)
