"""Audits of trades over time and of what producers send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidelake.functions.decode import decode_trades
from tidelake.operators import history, quality
from tidelake.plans.common import DECODED_TRADES_CTE as _CTE
from tidelake.plans.common import keyed_table, records
from tidelake.sources.log import ARRIVAL_ORDER


def trade_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade's successive versions with the time each was valid."""
    return history.version_intervals(decode_trades(records(spark, data_dir), keep=ARRIVAL_ORDER))


def restated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late and amended trades changed each day's totals per symbol after the day closed."""
    return history.restatements(decode_trades(records(spark, data_dir), keep=ARRIVAL_ORDER))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields producers send, with which JSON types, and since when."""
    return quality.field_types(records(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str, factor: float = 2.0) -> DataFrame:
    """Trades priced far from their symbol's median of the day."""
    return quality.price_outliers(keyed_table(spark, data_dir).read(), factor)


# Reference SQL (DuckDB over the raw tables) for the jobs above.
_ARRIVED = 'PARTITION BY trade_id ORDER BY "timestamp", "partition", "offset"'

TRADE_VERSIONS_SQL = f"""WITH {_CTE},
marked AS (
  SELECT *, lag({{'s': symbol, 'p': price, 'v': volume, 't': trade_time}}) OVER (w) AS before, row_number() OVER (w) AS i
  FROM decoded WHERE trade_id IS NOT NULL WINDOW w AS ({_ARRIVED})),
begins AS (
  SELECT * FROM marked WHERE i = 1 OR before.s IS DISTINCT FROM symbol OR before.p IS DISTINCT FROM price
    OR before.v IS DISTINCT FROM volume OR before.t IS DISTINCT FROM trade_time)
SELECT trade_id, row_number() OVER (w) AS version, symbol, price, volume, trade_time, "timestamp" AS valid_from,
  lead("timestamp") OVER (w) AS valid_to
FROM begins WINDOW w AS ({_ARRIVED})"""

RESTATED_TOTALS_SQL = f"""WITH {_CTE},
days AS (SELECT DISTINCT CAST(trade_time AS DATE) AS day FROM decoded WHERE trade_time IS NOT NULL),
closing AS (
  SELECT day, trade_id, arg_max((symbol, price, volume, trade_time), ("timestamp", "partition", "offset")) AS r
  FROM days JOIN decoded ON epoch_us("timestamp") < epoch_us(CAST(day + 1 AS TIMESTAMP)) WHERE trade_id IS NOT NULL GROUP BY day, trade_id),
sides AS (
  SELECT day, r[1] AS symbol, r[2] AS price, r[3] AS volume, 1 AS c, 0 AS f FROM closing WHERE CAST(r[4] AS DATE) = day
  UNION ALL SELECT CAST(trade_time AS DATE), symbol, price, volume, 0, 1 FROM keyed WHERE trade_time IS NOT NULL)
SELECT day, symbol, CAST(sum(c) AS BIGINT) AS closing_trades, CAST(coalesce(sum(volume * c), 0) AS BIGINT) AS closing_volume,
  coalesce(sum(price * volume * c), 0) AS closing_turnover, CAST(sum(f) AS BIGINT) AS final_trades,
  CAST(coalesce(sum(volume * f), 0) AS BIGINT) AS final_volume, coalesce(sum(price * volume * f), 0) AS final_turnover
FROM sides GROUP BY day, symbol"""

SCHEMA_DRIFT_SQL = f"""WITH {_CTE},
each AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", j.key AS field, j.type AS t FROM objs, json_each(_s) j)
SELECT field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
    WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
  count(DISTINCT (topic, "partition", "offset")) AS records, min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM each GROUP BY 1, 2"""

PRICE_OUTLIERS_SQL = f"""WITH {_CTE},
priced AS (SELECT trade_id, symbol, CAST(trade_time AS DATE) AS day, price FROM keyed
           WHERE symbol IS NOT NULL AND price IS NOT NULL AND trade_time IS NOT NULL),
medians AS (SELECT symbol, day, quantile_disc(price, 0.5) FILTER (WHERE price > 0) AS median_price FROM priced GROUP BY symbol, day)
SELECT trade_id, symbol, day, price, median_price FROM priced JOIN medians USING (symbol, day)
WHERE price <= 0 OR price > 2 * median_price OR price < median_price / 2"""
