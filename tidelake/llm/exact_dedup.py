"""Exact duplicates of whole texts by merging digest runs in a tree.

Each Spark partition first reduces its texts to a run: one row per distinct
digest with the identifier to keep and the number of copies.  Rounds then
merge FAN_IN runs into one, keeping the winner of every digest, until one run
is left.  A group that holds a third of all rows shrinks to one row per
partition before anything is shuffled, and no round gives a task more than
FAN_IN rows of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.session import shared_dir

FAN_IN = 8

#: The same result stated as one query over ``documents``.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def merge_runs(runs: DataFrame, n_runs: int, keep: str) -> DataFrame:
    """One row per digest from rows ``(run, digest, n_bytes, keep_id, group_size)``."""
    winner = {"largest": F.max, "smallest": F.min}[keep]

    def merged(df: DataFrame) -> DataFrame:
        return (df.groupBy("run", "digest", "n_bytes")
                .agg(winner("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))

    runs = merged(runs)
    while n_runs > 1:
        runs = merged(runs.withColumn("run", F.floor(F.col("run") / FAN_IN)))
        n_runs = -(-n_runs // FAN_IN)
    return runs.drop("run")


def exact_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Finds documents whose texts are identical, one result row per input row.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; of equal texts
    the ``largest`` (or ``smallest``) doc_id is kept.  A null text counts as
    empty.  Rows that repeat a doc_id count as members and are kept or dropped
    together; a null doc_id is never a winner unless all of its group are
    null, and it isn't kept.  Two texts are equal when their SHA-256 and byte
    length agree.  Columns other than doc_id and text are ignored.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    # The digests are read twice below; the texts only once.
    digests = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"),
                          F.octet_length(text).alias("n_bytes"), F.spark_partition_id().alias("run")).checkpoint()
    n_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    winners = merge_runs(digests.select("run", "digest", "n_bytes", F.col("doc_id").alias("keep_id"),
                                        F.lit(1).cast("long").alias("group_size")), n_runs, keep)
    return (digests.join(winners, ["digest", "n_bytes"])
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents; the largest doc_id of each group stays."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="largest")
