"""Turns a table of documents into token ids for training, in five stages.

1. Documents that a classifier takes for toxic are dropped.
2. Runs of lines that already stand in an earlier document are cut out.
3. Of each group of near-duplicates one document stays.
4. Sources are mixed to target weights: some documents are left out, others repeated.
5. Texts are encoded with a byte-level BPE vocabulary, and decoded again as a check.

Each stage gets everything that the one before it kept, as written to the
shared folder, so a lost executor costs at most the current stage's work.
All stages but the last return the columns of their input.  Null and empty
texts pass through every stage; the mix treats them as documents of no words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm import byte_bpe, line_dedup, mixing, near_dedup, toxicity
from tidelake.llm.tables import written

#: Documents are dropped from this score on.
TOXIC_FROM = 0.5
#: Shared five-word shingles of two near-duplicates, in percent of all that they have.
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below TOXIC_FROM, by a model learnt from the table ``labels``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.train_on_sample(docs, labels)
    return docs.where(toxicity.score_column(spark, F.col("text"), model) < TOXIC_FROM)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the runs of lines that occur earlier; ``n_chars`` follows the text.

    A document that held nothing else is a copy and goes.
    """
    cut = line_dedup.without_repeated_runs(docs, keep_emptied=False)
    if "n_chars" not in docs.columns:
        return cut
    n_chars = F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", n_chars)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near-duplicates."""
    groups = near_dedup.near_duplicates(docs, NEAR_PERCENT)
    return docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds ``token_ids``, ``n_tokens`` and ``lossless``: whether decoding gives the text back."""
    encoded = byte_bpe.encode_documents(docs)
    decoded = byte_bpe.decode_column(spark, F.col("token_ids"))
    return encoded.withColumn("lossless", decoded == F.coalesce("text", F.lit("")).cast("binary")).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents`` and returns the encoded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
