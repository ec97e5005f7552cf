"""Intermediate results that survive the loss of executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidelake.session import fresh_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to the shared folder and returns it as read from there.

    Unlike a checkpoint, the new plan knows the table's true size and carries
    nothing over from the old one, so loops plan each round in constant time.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
