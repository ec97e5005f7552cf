"""Repeated runs of lines by a distributed suffix array over line identifiers.

Every position in a text starts a suffix: the sequence of its lines to the
end.  Prefix doubling sorts suffixes by their first 1, 2, 4, ... lines: the
rank of twice as many lines follows from the ranks at a position and at the
one that many lines later.  Suffixes of equal rank form a
longest-common-prefix interval: they share at least that many lines.  A suffix
whose prefix is unique leaves the array, so each round is smaller.

A suffix that isn't the first of its interval starts a copy of at least that
many lines.  Copies that overlap are one run.  Every run is reported.  Deleted
are long runs, and of shorter ones the lines that stand in many documents; the
first occurrence stays.  All steps are joins, aggregates and sorts of Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.llm.tables import written

#: A run of repeated lines is deleted from this many words on.
MIN_WORDS = 10
#: A line that stands in this many documents is boilerplate, and is deleted in shorter runs too.
MIN_DOCS = 7
WORD = r"[^\x20\x09-\x0D]+"
#: All characters that count as white space at a line's ends.
SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _ranked(keys: DataFrame, by: list[str]) -> DataFrame:
    """Adds ``rank``, which orders the distinct rows as ``by`` does."""
    return written(keys.repartitionByRange(*by).sortWithinPartitions(*by)
                   .withColumn("rank", F.monotonically_increasing_id()), "ranks")


def _intervals(suffixes: DataFrame, by: list[str], *also: str) -> DataFrame:
    """``doc_id, at, rank, first`` and columns ``also`` of the suffixes whose prefix ``by`` occurs again."""
    # Aggregated before anything is sorted, so frequent lines don't meet in one task.
    repeated = (suffixes.groupBy(*by).agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    return written(suffixes.join(_ranked(repeated, by), by).select("doc_id", "at", "rank", "first", *also), "intervals")


def _lines(docs: DataFrame) -> DataFrame:
    """``doc_id, at, line, check, words`` of all lines that aren't blank; two hashes stand for the line."""
    lines = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .withColumn("line", F.btrim("line", F.lit(SPACE))).where("line <> ''"))
    return lines.select("doc_id", "at", F.xxhash64("line").alias("line"), F.xxhash64(F.lit(1), "line").alias("check"),
                        F.regexp_count("line", F.lit(WORD)).alias("words"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Maximal runs of lines that already occur earlier, in order of (doc_id, line).

    Returns ``doc_id, at, n_lines, n_words, first_doc_id, first_at``; lines
    count from 0.  Lines are equal when they agree but for white space at their
    ends; blank lines separate runs and are no part of one.  A run may be a
    single line of one word.  Null and empty texts have no lines; a row without
    a doc_id is skipped, and rows with equal doc_id are expected to be equal
    and count once.
    """
    level = _intervals(_lines(docs), ["line", "check"], "words")
    copies, length = level.select("doc_id", "at", "first", "words", F.lit(1).alias("shared")), 1
    while not level.isEmpty():
        later = level.select("doc_id", (F.col("at") - length).alias("at"), F.col("rank").alias("next"))
        twice = level.select("doc_id", "at", "words", F.col("rank").alias("here")).join(later, ["doc_id", "at"])
        level = _intervals(twice, ["here", "next"], "words")
        length *= 2
        copies = copies.union(level.select("doc_id", "at", "first", "words", F.lit(length).alias("shared")))

    copies = (copies.where(F.struct("doc_id", "at") != F.col("first")).groupBy("doc_id", "at")
              .agg(F.max(F.struct("shared", "first", "words")).alias("best")).select("doc_id", "at", "best.*"))
    # One document's lines at a time, so a window is bounded by a text's length.
    before = Window.partitionBy("doc_id").orderBy("at")
    reached = F.max(F.col("at") + F.col("shared")).over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("at") >= reached, F.lit(True)).cast("int")
    return (copies.withColumn("starts", starts).withColumn("run", F.sum("starts").over(before)).groupBy("doc_id", "run")
            .agg(F.min(F.struct("at", "first")).alias("start"), F.count("*").alias("n_lines"), F.sum("words").alias("n_words"))
            .select("doc_id", "start.at", "n_lines", "n_words", F.col("start.first.doc_id").alias("first_doc_id"),
                    F.col("start.first.at").alias("first_at")))


def _boilerplate(docs: DataFrame, min_docs: int) -> DataFrame:
    """``doc_id, at`` of the lines that stand in at least ``min_docs`` documents, but for their first occurrence."""
    lines = _lines(docs)
    common = (lines.groupBy("line", "check").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count_distinct("doc_id").alias("n"))
              .where(F.col("n") >= min_docs))
    return lines.join(common, ["line", "check"]).where(F.struct("doc_id", "at") != F.col("first")).select("doc_id", "at")


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_docs: int = MIN_DOCS,
                          keep_emptied: bool = True) -> DataFrame:
    """The documents with repeated lines deleted from ``text``; all columns stay.

    Deleted are repeated runs of at least ``min_words`` words, and repeated
    lines of any length that stand in at least ``min_docs`` documents.  Every
    row stays, unless ``keep_emptied`` is false: then those go whose text
    consisted of such lines only.
    """
    runs = repeated_runs(docs).where(F.col("n_words") >= min_words)
    deleted = (runs.select("doc_id", F.explode(F.sequence("at", (F.col("at") + F.col("n_lines") - 1).cast("int"))).alias("at"))
               .union(_boilerplate(docs, min_docs)).groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("deleted")))
    # One flag a line up to the last deleted one, so the work grows with the text and not with its square.
    since = lambda i: F.coalesce(F.get("deleted", i - 1) + 1, F.lit(0))
    flags = F.flatten(F.transform("deleted", lambda at, i: F.concat(F.array_repeat(F.lit(False), at - since(i)), F.array(F.lit(True)))))
    lines = F.arrays_zip(F.split("row.text", "\n").alias("line"), flags.alias("gone"))
    kept = F.transform(F.filter(lines, lambda x: ~F.coalesce(x["gone"], F.lit(False))), lambda x: x["line"])
    # The row travels as one column, so its columns' names can't clash with those of the runs.
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(deleted, "doc_id", "left")
    text = F.when(F.col("deleted").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    if not keep_emptied:
        rows = rows.where(F.col("deleted").isNull() | (F.btrim(F.array_join(kept, ""), F.lit(SPACE)) != ""))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated runs of lines in all documents."""
    return repeated_runs(spark.read.parquet(f"{data_dir}/documents.parquet"))
