"""Repeated passages: stretches of text that stand in more than one place.

Texts are cut into units at line ends and sentence ends, so a passage is found
inside a paragraph too.  Units may be a single word, which tells nothing, so
digests are taken of windows: adjoining units that together have just enough
words.  A window starts at every unit and another ends at every unit, so the
windows inside a passage cover it from end to end.  Case and white space are
normalised.

Digests are grouped over all documents; the occurrence with the smallest
(doc_id, offset) stays.  The others are put together where they continue the
same earlier text, and reported with their offsets in the original text.
"""

from __future__ import annotations

import re
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Tasks carry this module's code, so executors need pandas, pyarrow and xxhash only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Shorter passages are too common to tell a copy from chance.
MIN_WORDS = 6
UNIT = re.compile(r"[^\s.!?][^\n.!?]*[.!?]*")
#: Windows are handed on whenever this many are found, so a task's memory doesn't grow with its texts.
BATCH_ROWS = 10_000
WINDOW_FIELDS = {"unit": pa.int32(), "until": pa.int32(), "start": pa.int32(), "end": pa.int32(), "digest": pa.binary()}


def text_windows(text: str, min_words: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """First unit, unit after the last, start, end and 128-bit digest of the text's windows.

    A window has at least ``min_words`` words, and fewer without its last or without its first unit.
    """
    spans, digests, words_before = [], [], [0]
    for unit in UNIT.finditer(text):
        words = unit[0].lower().split()
        spans.append((unit.start(), unit.start() + len(unit[0].rstrip())))
        digests.append(xxhash.xxh3_128_digest(" ".join(words)))
        words_before.append(words_before[-1] + len(words))
    n = len(spans)
    windows = {(i, bisect_left(words_before, words_before[i] + min_words)) for i in range(n)}
    windows |= {(bisect_right(words_before, words_before[j] - min_words) - 1, j) for j in range(1, n + 1)}
    for i, j in windows:
        if i >= 0 and j <= n:
            yield i, j, spans[i][0], spans[j - 1][1], xxhash.xxh3_128_digest(b"".join(digests[i:j]))


def repeated_units(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of one or more whole units, ``min_words`` words at least, that already occur earlier.

    Returns ``doc_id, start, end, first_doc_id, first_start``; offsets count
    characters from 0 and ``end`` is exclusive.  The same words stand at
    ``first_start``.  A passage whose parts first occur in different places
    gives several rows, which may overlap and cover it together.  A repeat
    within one document counts.  Null and empty texts have no units.  Rows with
    equal doc_id and text count as one document; a row without a doc_id is
    skipped.  Other columns are ignored.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(ids: pa.Array, rows: list[int], found: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found), WINDOW_FIELDS.values())]
            return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), *columns], ["doc_id", *WINDOW_FIELDS])

        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                for window in text_windows(text.as_py(), min_words):
                    rows.append(row)
                    found.append(window)
                    if len(found) == BATCH_ROWS:
                        yield batch_of(batch.column("doc_id"), rows, found)
                        rows, found = [], []
            if found:
                yield batch_of(batch.column("doc_id"), rows, found)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, unit int, until int, start int, end int, digest binary"
    found = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text").mapInArrow(windows, schema)
    # Partial sums meet first: a line that stands in a third of all texts is a few rows here.
    place = F.struct("doc_id", "unit", "start")
    firsts = (found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
              .where("first <> last").select("digest", "first"))
    copies = (found.join(firsts, "digest").where(place != F.col("first"))
              .select("doc_id", "unit", "until", "start", "end", "first", F.col("first.doc_id").alias("first_doc_id"),
                      (F.col("unit") - F.col("first.unit")).alias("shift")))
    # Windows of one document that copy one other at the same distance, so a group is bounded by a text's length.
    source = ["doc_id", "first_doc_id", "shift"]
    before = Window.partitionBy(*source).orderBy("unit", "until")
    reached = F.max("until").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("unit") > reached, F.lit(True)).cast("int")
    return (copies.withColumn("starts", starts).withColumn("passage", F.sum("starts").over(before)).groupBy(*source, "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first.start").alias("first_start"))
            .select("doc_id", "start", "end", "first_doc_id", "first_start"))


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with their repeated passages cut out of ``text``; every row and each unit's first occurrence stay."""
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, removed in zip(texts, spans):
            kept, at = [], 0
            for span in sorted(removed, key=lambda s: s["start"]) if removed is not None else ():
                kept.append(text[at:span["start"]])
                at = max(at, span["end"])
            out.append("".join(kept) + text[at:] if text is not None else None)
        return pd.Series(out, dtype=object)

    # A group holds the passages of one document, so its size is bounded by the text's.
    spans = (repeated_units(docs, min_words).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    return docs.join(spans, "doc_id", "left").withColumn("text", cut("text", "_spans")).select(*docs.columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of all documents, by document and offset."""
    return repeated_units(spark.read.parquet(f"{data_dir}/documents.parquet"))
