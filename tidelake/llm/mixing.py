"""Mixing sources to target weights with hash thresholds.

Every document has a fixed pseudo-random position.  A source that should
contribute 2.4 times its size takes each document twice, and once more those
whose position lies below a threshold that makes up the remaining 0.4.  The
threshold comes from histograms: sizes are summed by source and bucket of
positions, the bucket where the running sum passes the budget is found, and
only that bucket is divided again.  No document is sorted, thresholds are
nested (a larger budget keeps all earlier picks), and reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.tables import written
from tidelake.session import shared_dir

#: Weights of the sources in code-point order, repeated as needed.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Positions have LEVELS * BITS bits; each level divides one bucket into 2 ** BITS.
LEVELS, BITS = 3, 14
WORD = r"[^\x20\x09-\x0D]+"

#: What each source should contribute, before any document is picked: sizes by source and
#: weights, with targets before the limit on repeats is applied.
SOURCE_SIZES_SQL = """
SELECT source, sum(size)::BIGINT AS source_size
FROM (SELECT source, len(regexp_extract_all(coalesce(text, ''), '[^ \\t-\\r]+')) AS size FROM documents)
GROUP BY source
"""


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """``source_key, source_size, target`` for each source of ``(source, source_key, size)`` rows.

    The targets share the total size by weight.  Where one exceeds
    ``max_repeats`` times its source's size, it stops there and the others
    share the excess by weight.  So all sources below their limit get the same
    amount for a unit of weight; filling them in order of limit per weight
    finds it.  The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights) + 1)
    sources = (sizes.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
               .withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", weight)
               .withColumn("most", (F.col("source_size") * max_repeats).cast("double")))
    filled = Window.orderBy(F.col("most") / F.col("weight"), "place")
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    earlier = F.coalesce(F.sum("most").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    unit = ((F.sum("source_size").over(everything) - earlier)
            / F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    unit_here = F.when(F.col("unit") * F.col("weight") <= F.col("most"), F.col("unit"))
    return (sources.withColumn("unit", unit)
            .withColumn("unit", F.coalesce(F.first(unit_here, ignorenulls=True).over(everything), F.col("unit")))
            .select("source_key", "source_size", F.least("most", F.col("unit") * F.col("weight")).alias("target")))


def _bucket(level: int) -> Column:
    """The bits of a position that level ``level`` divides by."""
    return F.shiftright("position", BITS * (LEVELS - 1 - level)).bitwiseAND((1 << BITS) - 1)


def thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source_key, threshold``: documents below it add up to the source's budget.

    The nearest total is chosen, so it misses by half a document at most,
    plus documents that share all bits of a position.
    """
    # ``start``: where the bucket that is being divided begins; ``budget``: what it should still give.
    found = budgets.withColumn("start", F.lit(0).cast("long"))
    for level in range(LEVELS):
        bits_left = BITS * (LEVELS - level)
        # The bucket is part of the join's key, so no task gets all rows of a large source.
        divided = found.select("source_key", F.shiftright("start", bits_left).alias("prefix"))
        keyed = (sizes if level == 0 else
                 sizes.withColumn("prefix", F.shiftright("position", bits_left)).join(divided, ["source_key", "prefix"]))
        summed = keyed.groupBy("source_key", _bucket(level).alias("bucket")).agg(F.sum("size").alias("inside"))
        running = Window.partitionBy("source_key").orderBy("bucket")
        passed = F.col("upto") - (F.col("inside") / 2 if level == LEVELS - 1 else F.lit(0)) > F.col("budget")
        boundary = (summed.join(found, "source_key").withColumn("upto", F.sum("inside").over(running)).where(passed)
                    .groupBy("source_key").agg(F.min(F.struct("bucket", F.col("upto") - F.col("inside"))).alias("at")))
        # Without a boundary the whole bucket belongs to the mix.
        found = (found.join(boundary, "source_key", "left")
                 .select("source_key",
                         (F.col("budget") - F.coalesce("at.col2", F.lit(0))).alias("budget"),
                         (F.col("start") + F.coalesce("at.bucket", F.lit(1 << BITS))
                          * (1 << (BITS * (LEVELS - 1 - level)))).alias("start"))
                 .checkpoint())  # one row per source; the next level reads it three times
    return found.select("source_key", F.col("start").alias("threshold"))


def _source_key() -> Column:
    """A key that tells a null source from an empty one."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _position() -> Column:
    return F.xxhash64("doc_id").bitwiseAND((1 << (LEVELS * BITS)) - 1)


def _repeats(max_repeats: int) -> Column:
    once_more = (F.col("position") < F.col("threshold")) & (F.col("copies") < max_repeats)
    return (F.col("copies") + once_more.cast("int")).cast("int")


def _measured(docs: DataFrame) -> DataFrame:
    shared_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select("doc_id", "source", _source_key().alias("source_key"), size.alias("size"),
                       _position().alias("position")).checkpoint()


def source_picks(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """One row per source: its size and target, whole ``copies`` of it, and the ``threshold`` for one more."""
    targets = source_targets(sizes, weights, max_repeats).withColumn(
        "copies", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))).checkpoint()
    budgets = targets.select("source_key", (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"))
    return targets.join(thresholds(sizes, budgets), "source_key")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, repeats, taken``.

    Size is the number of words of the text; a null text has none.  ``repeats``
    is between 0 and ``max_repeats``.  Null is a source of its own, last in
    order; the empty string is another.  Rows that repeat a doc_id are taken
    together.  A source without words has a target of 0 and gives nothing but
    empty documents' zero words.  Other columns are ignored.
    """
    sizes = _measured(docs)
    return (sizes.join(source_picks(sizes, weights, max_repeats), "source_key").withColumn("repeats", _repeats(max_repeats))
            .select("doc_id", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents themselves, each as often as ``mix_sources`` takes it, with all their columns."""
    # Written first: Spark then knows the size of this table of one row per source, and needn't move any text.
    picks = written(source_picks(_measured(docs), weights, max_repeats).select("source_key", "copies", "threshold"), "mix")
    rows = docs.select(F.struct(*docs.columns).alias("row"), _source_key().alias("source_key"), _position().alias("position"))
    return (rows.join(picks, "source_key").select(F.explode(F.array_repeat("row", _repeats(max_repeats))).alias("row"))
            .select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents by source, with weights 5, 2, 1 and at most three repeats."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "repeats")
