"""Questions about the current rows of the append and keyed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.bucket import bucket_of, bucket_of_value
from tidelake.functions.decode import TRADE_FIELDS, decode_trades
from tidelake.operators import analytics
from tidelake.operators.erasure import erase
from tidelake.operators.places import create_places, lookup
from tidelake.operators.table import Table
from tidelake.plans.common import DECODED_TRADES_CTE as _CTE
from tidelake.plans.common import append_table, keyed_table, records
from tidelake.streaming.ingest import KEYED_BUCKETS


def scan_append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current rows of the append table, read through its commit record."""
    return append_table(spark, data_dir).read()


def scan_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of the keyed table, one per trade_id."""
    return keyed_table(spark, data_dir).read()


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade count and summed price per symbol of the append table, busiest first."""
    return analytics.symbol_summary(scan_append_table(spark, data_dir))


def count_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the append table and of the keyed table."""
    a = analytics.count_rows(scan_append_table(spark, data_dir)).select(F.lit("append").alias("target"), "rows")
    k = analytics.count_rows(scan_keyed_table(spark, data_dir)).select(F.lit("keyed").alias("target"), "rows")
    return a.unionByName(k)


def most_frequent_symbol(spark: SparkSession, data_dir: str) -> str:
    """The append table's busiest symbol, the default filter value."""
    row = (analytics.count_by(scan_append_table(spark, data_dir).where(F.col("symbol").isNotNull()), "symbol")
           .orderBy(F.col("rows").desc(), F.col("symbol")).first())
    return row.symbol if row else ""


def count_filtered(spark: SparkSession, data_dir: str, symbol: str | None = None) -> DataFrame:
    """Keyed-table rows whose current symbol is ``symbol``, after versions collapse."""
    symbol = symbol if symbol is not None else most_frequent_symbol(spark, data_dir)
    return analytics.count_rows(analytics.filter_equals(scan_keyed_table(spark, data_dir), "symbol", symbol))


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per symbol of the append table."""
    return analytics.count_by(scan_append_table(spark, data_dir), "symbol")


def keyed_symbol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades per current symbol of the keyed table (a moved trade counts once)."""
    return analytics.count_by(scan_keyed_table(spark, data_dir), "symbol", name="trades")


def chart_metrics(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Count, volume sum and average price per symbol of the append table."""
    return analytics.chart_metrics(scan_append_table(spark, data_dir), ["symbol"], where)


def chart_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart metrics per calendar day and symbol."""
    return analytics.chart_time_series(scan_append_table(spark, data_dir), ["symbol"])


def preview_limit(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any five rows of the append table."""
    return analytics.preview(scan_append_table(spark, data_dir), n)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """trade_id, symbol and price of every append-table row."""
    return scan_append_table(spark, data_dir).select("trade_id", "symbol", "price")


def filter_partition(spark: SparkSession, data_dir: str, symbol: str | None = None) -> DataFrame:
    """Rows of one symbol; only that symbol's folders are read."""
    symbol = symbol if symbol is not None else most_frequent_symbol(spark, data_dir)
    return analytics.filter_equals(scan_append_table(spark, data_dir), "symbol", symbol)


def filter_range(spark: SparkSession, data_dir: str, price: float = 1000.0) -> DataFrame:
    """Rows priced above ``price``; the predicate is pushed into the Parquet scan."""
    return analytics.filter_greater(scan_append_table(spark, data_dir), "price", price)


def filter_conjunction(spark: SparkSession, data_dir: str, symbol: str | None = None,
                       price: float = 1000.0) -> DataFrame:
    """Rows of one symbol above a price, pruned to that symbol's folders."""
    symbol = symbol if symbol is not None else most_frequent_symbol(spark, data_dir)
    rows = analytics.filter_equals(scan_append_table(spark, data_dir), "symbol", symbol)
    return analytics.filter_greater(rows, "price", price)


def filter_like_prefix(spark: SparkSession, data_dir: str, prefix: str = "a") -> DataFrame:
    """Rows whose trade_id starts with ``prefix``."""
    return analytics.filter_prefix(scan_append_table(spark, data_dir), "trade_id", prefix)


def sample_key(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """A (symbol, trade_id) pair of the keyed table, used as a default lookup."""
    row = scan_keyed_table(spark, data_dir).where(F.col("symbol").isNotNull()) \
        .orderBy("trade_id").select("symbol", "trade_id").first()
    return (row.symbol, row.trade_id) if row else ("", "")


def lookup_by_key(spark: SparkSession, data_dir: str, trade_id: str | None = None) -> DataFrame:
    """The keyed-table row of one trade_id; only that key's bucket folders are read."""
    trade_id = trade_id if trade_id is not None else sample_key(spark, data_dir)[1]
    table = keyed_table(spark, data_dir)
    rows = table.read(bucket={"trade_id": bucket_of_value(trade_id, KEYED_BUCKETS)})
    return rows.where(F.col("trade_id") == F.lit(trade_id))


def lookup_partition_key(spark: SparkSession, data_dir: str, symbol: str | None = None,
                         trade_id: str | None = None) -> DataFrame:
    """The row with this trade_id whose current symbol is ``symbol``; a key that moved away gives no row.

    An index tells where each key stands now, so one bucket of one partition is read.
    """
    if symbol is None or trade_id is None:
        symbol, trade_id = sample_key(spark, data_dir)
    table = keyed_table(spark, data_dir)
    places = create_places(table, f"{table.root}-places", "symbol", KEYED_BUCKETS)
    return lookup(table, places, KEYED_BUCKETS, symbol, trade_id)


def _fed_tables(spark: SparkSession, data_dir: str) -> tuple[Table, Table]:
    """New append and keyed tables, fed from the log as two independent streaming jobs."""
    from tidelake.plans.common import log_stream
    from tidelake.session import fresh_dir
    from tidelake.streaming.ingest import fan_out, run_until_caught_up
    append, keyed, jobs = fan_out(spark, lambda: log_stream(spark, data_dir), fresh_dir(spark, "fan-append"),
                                  fresh_dir(spark, "fan-keyed"), fresh_dir(spark, "fan-checkpoints"),
                                  {"availableNow": True})
    for job in jobs:
        run_until_caught_up(job)
    return append, keyed


def _tagged_rows(append: Table, keyed: Table) -> DataFrame:
    a = append.read().select(F.lit("append").alias("target"), *TRADE_FIELDS)
    k = keyed.read().select(F.lit("keyed").alias("target"), *TRADE_FIELDS)
    return a.unionByName(k)


def ingest_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed both tables from the log as two independent streaming jobs; rows tagged by table."""
    return _tagged_rows(*_fed_tables(spark, data_dir))


def erase_trades(spark: SparkSession, data_dir: str, trade_ids: DataFrame | None = None) -> DataFrame:
    """Erase trades for good from both tables, all their versions and files; the remaining rows tagged by table.

    ``trade_ids`` has one column ``trade_id``; by default it holds the log's ids in the first of 16 buckets.
    """
    tables = _fed_tables(spark, data_dir)
    if trade_ids is None:
        trade_ids = decode_trades(records(spark, data_dir)).select("trade_id").where(bucket_of("trade_id", 16) == 0)
    for table in tables:
        erase(table, trade_ids)
    return _tagged_rows(*tables)


def daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily price bars per symbol from the keyed table: trades, volume, VWAP, low and high.

    The keyed table holds each trade once in its latest version, so producer
    retries and superseded amendments do not weigh twice.  Rows need a
    trade_time, a price and a volume; VWAP is sum(price * volume) / sum(volume),
    NULL when the volume sums to 0.
    """
    rows = scan_keyed_table(spark, data_dir).where(
        F.col("trade_time").isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull())
    bars = (rows.groupBy(F.to_date("trade_time").alias("day"), "symbol")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.sum(F.col("volume").cast("bigint")).alias("volume"),
                 F.sum(F.col("price") * F.col("volume")).alias("_notional"),
                 F.min("price").alias("low"), F.max("price").alias("high")))
    vwap = F.when(F.col("volume") != 0, F.col("_notional") / F.col("volume"))
    return bars.select("day", "symbol", "trades", "volume", vwap.alias("vwap"), "low", "high")


# Reference SQL (DuckDB over the raw tables) for the jobs above.

_BUSIEST_SYMBOL = """(SELECT symbol FROM trades WHERE symbol IS NOT NULL GROUP BY symbol
                      ORDER BY count(*) DESC, symbol LIMIT 1)"""
_SAMPLE_KEY = "(SELECT trade_id FROM keyed WHERE symbol IS NOT NULL ORDER BY trade_id LIMIT 1)"

SCAN_APPEND_TABLE_SQL = f"WITH {_CTE} SELECT * FROM trades"
SCAN_KEYED_TABLE_SQL = f"WITH {_CTE} SELECT * FROM keyed"
SYMBOL_SUMMARY_SQL = f"""WITH {_CTE}
SELECT symbol, count(*) AS trades, sum(price) AS total_value FROM trades GROUP BY symbol
ORDER BY trades DESC"""
COUNT_ALL_SQL = f"""WITH {_CTE}
SELECT 'append' AS target, count(*) AS rows FROM trades
UNION ALL SELECT 'keyed', count(*) FROM keyed"""
COUNT_FILTERED_SQL = f"""WITH {_CTE}
SELECT count(*) AS rows FROM keyed WHERE symbol = {_BUSIEST_SYMBOL}"""
COUNT_BY_GROUP_SQL = f"WITH {_CTE} SELECT symbol, count(*) AS rows FROM trades GROUP BY symbol"
KEYED_SYMBOL_COUNTS_SQL = f"WITH {_CTE} SELECT symbol, count(*) AS trades FROM keyed GROUP BY symbol"
CHART_METRICS_SQL = f"""WITH {_CTE}
SELECT symbol, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume_sum, avg(price) AS price_avg
FROM trades GROUP BY symbol"""
CHART_TIME_SERIES_SQL = f"""WITH {_CTE}
SELECT CAST(trade_time AS DATE) AS day, symbol, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume_sum,
       avg(price) AS price_avg
FROM trades WHERE trade_time IS NOT NULL GROUP BY 1, 2"""
PROJECT_COLUMNS_SQL = f"WITH {_CTE} SELECT trade_id, symbol, price FROM trades"
FILTER_PARTITION_SQL = f"WITH {_CTE} SELECT * FROM trades WHERE symbol = {_BUSIEST_SYMBOL}"
FILTER_RANGE_SQL = f"WITH {_CTE} SELECT * FROM trades WHERE price > 1000"
FILTER_CONJUNCTION_SQL = f"WITH {_CTE} SELECT * FROM trades WHERE symbol = {_BUSIEST_SYMBOL} AND price > 1000"
FILTER_LIKE_PREFIX_SQL = f"WITH {_CTE} SELECT * FROM trades WHERE starts_with(trade_id, 'a')"
LOOKUP_BY_KEY_SQL = f"WITH {_CTE} SELECT * FROM keyed WHERE trade_id = {_SAMPLE_KEY}"
LOOKUP_PARTITION_KEY_SQL = f"""WITH {_CTE}
SELECT * FROM keyed WHERE trade_id = {_SAMPLE_KEY}
  AND symbol = (SELECT symbol FROM keyed WHERE trade_id = {_SAMPLE_KEY})"""
INGEST_FAN_OUT_SQL = f"""WITH {_CTE}
SELECT 'append' AS target, * FROM trades UNION ALL SELECT 'keyed' AS target, * FROM keyed"""
DAILY_VWAP_SQL = f"""WITH {_CTE}
SELECT CAST(trade_time AS DATE) AS day, symbol, count(*) AS trades, CAST(sum(volume) AS BIGINT) AS volume,
  CASE WHEN sum(volume) <> 0 THEN sum(price * volume) / sum(volume) END AS vwap, min(price) AS low, max(price) AS high
FROM keyed WHERE trade_time IS NOT NULL AND price IS NOT NULL AND volume IS NOT NULL
GROUP BY 1, 2"""
