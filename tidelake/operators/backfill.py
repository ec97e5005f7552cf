"""Loading archived trades into the live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.functions.decode import TRADE_FIELDS
from tidelake.operators.table import NEW_KEYS, Table
from tidelake.session import shared_dir


def load_into_append_table(table: Table, records: DataFrame) -> int | None:
    """Append the records of the files that the table doesn't hold yet, repeats included.

    ``records`` has ``path, position`` and the trade fields.  A file counts as
    held when any of its records is there, since each load is one commit.
    """
    held = table.scan(hidden=True).select(F.col("_o1").alias("path")).distinct()
    rows = records.join(held, "path", "left_anti").select(
        *TRADE_FIELDS, F.col("path").alias("seq_topic"), F.lit(0).alias("seq_partition"), F.col("position").alias("seq_offset"))
    return table.append(rows, operation="backfill")


def load_into_keyed_table(table: Table, records: DataFrame) -> int | None:
    """Add the trades that the table lacks; one that it has stays as it is.

    Of several archived versions the latest by trade_time counts, then the one
    from the greatest path, then the last in its file.  The rows rank below
    every message of the log, so a trade that arrives later from there wins.
    """
    latest = (records.where(F.col("trade_id").isNotNull()).groupBy("trade_id")
              .agg(F.max(F.struct("trade_time", "path", "position", "symbol", "price", "volume")).alias("row"))
              .select("trade_id", "row.*"))
    rows = latest.join(table.scan().select("trade_id"), "trade_id", "left_anti").select(
        *TRADE_FIELDS, F.timestamp_seconds(F.lit(0)).alias("seq_timestamp"), F.lit(0).alias("seq_partition"),
        F.col("position").alias("seq_offset"))
    return table.append(rows, operation="backfill", summary=NEW_KEYS)


def load_archive(append: Table, keyed: Table, records: DataFrame) -> None:
    """Load archived records into both tables, each in one commit; a repeated load adds nothing."""
    shared_dir(records.sparkSession)
    records = records.checkpoint()  # decoded once for both tables
    load_into_append_table(append, records)
    load_into_keyed_table(keyed, records)
