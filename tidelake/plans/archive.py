"""The archive of older trades: reading its Avro files and loading them into the live tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.functions.decode import TRADE_DDL, TRADE_FIELDS
from tidelake.operators.backfill import load_archive
from tidelake.plans.common import append_table, keyed_table, read_raw
from tidelake.session import fresh_dir
from tidelake.sources.avro import avro_file_report, decode_avro

ARCHIVED_TRADE = f"{TRADE_DDL}, exchange string"


def archived_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """All readable records of the archive's files, whichever schema they were written under."""
    return decode_avro(read_raw(spark, data_dir, "trade_archive"), ARCHIVED_TRADE)


def damaged_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive files that can't be read to their end, with the records that could be read, and why no more."""
    return avro_file_report(read_raw(spark, data_dir, "trade_archive")).where("damage IS NOT NULL")


def backfill_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both live tables after loading the archive, rows tagged by table."""
    append = append_table(spark, data_dir).clone(fresh_dir(spark, "backfill-append"))
    keyed = keyed_table(spark, data_dir).clone(fresh_dir(spark, "backfill-keyed"))
    load_archive(append, keyed, archived_trades(spark, data_dir))
    return (append.read().select(F.lit("append").alias("target"), *TRADE_FIELDS)
            .unionByName(keyed.read().select(F.lit("keyed").alias("target"), *TRADE_FIELDS)))
