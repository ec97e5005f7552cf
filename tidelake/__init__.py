"""tidelake: a trade data platform built on PySpark.

It ingests a partitioned message log of JSON trades into an append table and
a keyed (one row per trade_id) table stored as plain Parquet, and answers
filtered, grouped and time-series queries over them.  Versioned tables give
time travel, rollback, change feeds, schema and partition evolution,
inspection, compaction and retention as ordinary DataFrame operations.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
