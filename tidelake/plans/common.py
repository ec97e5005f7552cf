"""Shared building blocks of the jobs: raw table paths and the ingested tables.

The append and keyed tables are built once per data folder and session by
running the real streaming ingest over the whole log, and then read by every
job that asks a question about "the table after ingest".
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.operators.table import Table, path_exists
from tidelake.session import fresh_dir, shared_dir
from tidelake.sources.log import distinct_records, read_log, stream_log_files
from tidelake.streaming.ingest import (create_append_table, create_keyed_table, run_until_caught_up,
                                       start_append_ingest, start_keyed_ingest)

LOG_TABLE = "trade_log"
_built: dict[tuple, str] = {}
_lock = threading.Lock()


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(raw_path(data_dir, name))


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, raw_path(data_dir, LOG_TABLE))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log records."""
    return distinct_records(log(spark, data_dir))


def log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # Braces make it a pattern that names one entry, which may be a file or a folder of files.
    return stream_log_files(spark, f"{data_dir.rstrip('/')}/{{{LOG_TABLE}.parquet}}")


def _fingerprint(spark: SparkSession, data_dir: str, *more_tables: str) -> tuple:
    """Changes when a file of the log (or of further tables) is added, removed or replaced, wherever it is stored."""
    files = spark.read.format("binaryFile").load([raw_path(data_dir, t) for t in (LOG_TABLE, *more_tables)])
    stamp = tuple(files.agg(F.count("*"), F.sum("length"), F.max("modificationTime"),
                            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())
    return (os.path.abspath(data_dir) if "://" not in data_dir else data_dir, shared_dir(spark), stamp)


def _ingested(spark: SparkSession, data_dir: str, kind: str) -> Table:
    key = _fingerprint(spark, data_dir) + (kind,)
    with _lock:
        root = _built.get(key)
        if root is not None and path_exists(spark, f"{root}/_commits"):
            return Table(spark, root)
        root = fresh_dir(spark, f"{kind}-table")
        ckpt = fresh_dir(spark, f"{kind}-checkpoint")
        if kind == "append":
            table = create_append_table(spark, root)
            q = start_append_ingest(log_stream(spark, data_dir), table, ckpt, {"availableNow": True})
        else:
            table = create_keyed_table(spark, root)
            q = start_keyed_ingest(log_stream(spark, data_dir), table, ckpt, {"availableNow": True})
        run_until_caught_up(q)
        _built[key] = root
        return Table(spark, root)


def append_table(spark: SparkSession, data_dir: str) -> Table:
    """The append table after streaming the whole log into it."""
    return _ingested(spark, data_dir, "append")


def keyed_table(spark: SparkSession, data_dir: str) -> Table:
    """The keyed table after streaming the whole log into it."""
    return _ingested(spark, data_dir, "keyed")


# DuckDB statement of the decoding rules, shared by the reference SQL of the
# jobs: distinct records, the UTF-8 JSON objects among them, and their five
# typed trade fields.  `trades` is the append table after ingest, `keyed`
# the keyed table (latest record per trade_id by broker time, partition,
# offset).
DECODED_TRADES_CTE = r"""
recs AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp") AS _rn
    FROM trade_log)
  WHERE _rn = 1
),
texts AS (
  SELECT *, CASE WHEN octet_length(value) > 0 THEN TRY(decode(value)) END AS _s FROM recs
),
objs AS (
  SELECT * FROM texts WHERE CASE WHEN json_valid(_s) THEN json_type(_s::JSON) = 'OBJECT' ELSE FALSE END
),
fields AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, _s,
    json_type(_s, '$.trade_id') AS _t_id, json_extract_string(_s, '$.trade_id') AS _x_id,
    json_type(_s, '$.symbol') AS _t_sym, json_extract_string(_s, '$.symbol') AS _x_sym,
    json_type(_s, '$.price') AS _t_price, json_extract_string(_s, '$.price') AS _x_price,
    json_type(_s, '$.volume') AS _t_vol, json_extract_string(_s, '$.volume') AS _x_vol,
    json_type(_s, '$.trade_time') AS _t_time, json_extract_string(_s, '$.trade_time') AS _x_time
  FROM objs
),
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, _s,
    _t_id, _t_sym, _t_price, _t_vol, _t_time, _x_time,
    CASE WHEN _t_id = 'VARCHAR' THEN _x_id END AS trade_id,
    CASE WHEN _t_sym = 'VARCHAR' THEN _x_sym END AS symbol,
    CASE WHEN _t_price IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN TRY_CAST(_x_price AS DOUBLE)
         WHEN _t_price = 'VARCHAR' AND regexp_full_match(_x_price, '-?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(_x_price AS DOUBLE) END AS price,
    CASE WHEN _t_vol IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
              AND TRY_CAST(_x_vol AS DOUBLE) = floor(TRY_CAST(_x_vol AS DOUBLE))
              AND TRY_CAST(_x_vol AS DOUBLE) BETWEEN -2147483648 AND 2147483647
           THEN CAST(TRY_CAST(_x_vol AS DOUBLE) AS INTEGER)
         WHEN _t_vol = 'VARCHAR' AND regexp_full_match(_x_vol, '-?[0-9]+')
           THEN TRY_CAST(_x_vol AS INTEGER) END AS volume,
    CASE WHEN _t_time = 'VARCHAR' AND regexp_full_match(_x_time,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,9})?')
         THEN TRY_CAST(substr(_x_time, 1, 19) || '.' ||
                       substr(rpad(coalesce(regexp_extract(_x_time, '\.([0-9]+)$', 1), ''), 3, '0'), 1, 3)
                       AS TIMESTAMP) END AS trade_time
  FROM fields
),
trades AS (
  SELECT trade_id, symbol, price, volume, trade_time FROM decoded
),
keyed AS (
  SELECT trade_id, symbol, price, volume, trade_time FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS _rn
    FROM decoded WHERE trade_id IS NOT NULL)
  WHERE _rn = 1
)
"""

# Committed batches of each job and their offset ranges.
COMMITTED_RANGES_CTE = r"""
batch_state AS (
  SELECT query_name, batch_id, min(committed_at) AS committed_at
  FROM batch_offsets GROUP BY query_name, batch_id HAVING min(committed_at) IS NOT NULL
),
batch_ranges AS (
  SELECT o.query_name, o.batch_id, s.committed_at, o.topic, o."partition",
         min(o.start_offset) AS start_offset, max(o.end_offset) AS end_offset
  FROM batch_offsets o JOIN batch_state s USING (query_name, batch_id)
  GROUP BY o.query_name, o.batch_id, s.committed_at, o.topic, o."partition"
),
batch_order AS (
  SELECT query_name, batch_id, committed_at,
         row_number() OVER (PARTITION BY query_name ORDER BY batch_id) - 1 AS i,
         count(*) OVER (PARTITION BY query_name) AS n
  FROM batch_state
),
in_batch AS (
  SELECT d.*, r.query_name, r.batch_id FROM decoded d JOIN batch_ranges r
    ON d.topic = r.topic AND d."partition" = r."partition"
   AND d."offset" >= r.start_offset AND d."offset" < r.end_offset
)
"""
