"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A sketch has one register for each of REGISTERS hash functions.  A register
holds the smallest hash of the text's shingles in 16 bits: its number of
leading zeros and the ten bits after the first one.  Runs of eight registers
are the bands; documents that share a band are candidates.

1. Documents with equal shingle sets form a class; one of them represents it.
2. Shared bands join representatives to clusters.
3. Within a cluster, pairs whose estimated similarity is near the threshold
   or above are confirmed on their full sets.  A large cluster is cut into
   blocks, and each pair of blocks is a unit of work of bounded size, which
   returns only the links that connect its documents.
4. Components over the confirmed links give the groups.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.components import connected_components
from tidelake.llm.tables import written

# Tasks carry this module's code, so executors need numpy and pandas only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORDS = 5
SIMILARITY_PERCENT = 85
#: Two texts at the threshold share none of 32 bands of 8 registers with a chance of 4 in 100,000.
REGISTERS, BAND = 256, 8
#: An estimate from 256 registers is within this of the truth, but for one in a million.
MARGIN = 0.11
BLOCK = 256
BYTES_AT_A_TIME = 1 << 20
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_random = np.random.default_rng(20)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
PLACES = _random.integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)
HASHES = _random.integers(1, 1 << 31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)
STEP, BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str]) -> Iterator[list[np.ndarray]]:
    """The sorted distinct 64-bit shingle hashes of each text, a list for every megabyte of texts.

    Words are runs without ASCII white space, with A-Z in lower case.  A text
    of fewer than WORDS words has one shingle, one without words has none.
    """
    part: list[bytes] = []
    size = 0
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass").translate(LOWER)
        if part and size + len(raw) > BYTES_AT_A_TIME:
            yield _sets(part)
            part, size = [], 0
        part.append(raw)
        size += len(raw)
    if part:
        yield _sets(part)


def _sets(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    space = IS_SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # Sums of byte values times powers of STEP; differences give words, moved back to power 0.
    powers = np.full(len(data), STEP)
    powers[0] = 1
    powers = np.cumprod(powers)
    sums = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers)]
    back = np.full(len(data), BACK)
    back[0] = 1
    words = _mixed((sums[ends] - sums[starts]) * np.cumprod(back)[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts]) + 1
    last = np.searchsorted(starts, text_ends)  # words before each text's end
    first = np.r_[0, last[:-1]]
    n = np.maximum(len(words) - WORDS + 1, 0)
    rolling = np.zeros(n, np.uint64)
    for i in range(WORDS):
        rolling += words[i:i + n] * PLACES[i]
    rolling = _mixed(rolling)
    out = []
    for a, b in zip(first.tolist(), last.tolist()):
        if b - a >= WORDS:
            s = np.sort(rolling[a:b - WORDS + 1])
            out.append(s[np.r_[True, s[1:] != s[:-1]]])
        else:
            out.append(_mixed((words[a:b] * PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0])
    return out


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of sets that aren't empty, one row each."""
    bounds = np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    smallest = np.empty((REGISTERS, len(sets)), np.uint32)
    for i, multiplier in enumerate(HASHES):
        smallest[i] = np.minimum.reduceat(values * multiplier, bounds)
    # A float's exponent counts leading zeros; the top of its mantissa is the next ten bits.
    floats = np.maximum(smallest, 1).astype(np.float32).view(np.uint32) >> 13
    return np.ascontiguousarray((floats - (127 << 10)).astype(np.uint16).T)


def estimate(equal: np.ndarray, n: int, m: np.ndarray) -> np.ndarray:
    """Similarity from the share of equal registers of sets of n and m shingles.

    Different minima look equal with a chance of about 0.72 / 2 ** 10 * nm / (n + m) ** 2.
    """
    chance = 0.7213 / 1024 * n * m / (n + m) ** 2
    return (equal - chance) / (1 - chance)


def connecting_links(ids: np.ndarray, sets: list[np.ndarray], registers: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of at least ``percent`` similarity, as many as connect what they connect."""
    root = np.arange(len(ids))
    sizes = np.array([len(s) for s in sets], np.int64)
    links = []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        near = estimate((registers[i] == registers[rest]).mean(1), sizes[i], sizes[rest]) >= percent / 100 - MARGIN
        fits = 100 * np.minimum(sizes[i], sizes[rest]) >= percent * np.maximum(sizes[i], sizes[rest])
        for j in (np.flatnonzero(near & fits & (root[rest] != root[i])) + i + 1).tolist():
            if root[i] == root[j]:
                continue
            both = np.sort(np.concatenate([sets[i], sets[j]]))
            common = int((both[1:] == both[:-1]).sum())
            if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return links


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Groups documents linked by ``100 * shared shingles >= percent * all shingles of both``.

    Returns ``doc_id, n_shingles, component_id, kept`` for each row:
    component_id is the smallest doc_id that links lead to, and that document
    is kept.  Documents without words (null, empty or blank) are linked with
    nothing and kept.  Rows that repeat a doc_id are expected to have equal
    texts.  Rows without a doc_id form no group.  Other columns are ignored.
    """

    @F.pandas_udf("n_shingles long, set_digest binary, registers binary")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for sets in shingle_sets(texts.tolist()):
                registers = iter(sketch(some) if (some := [s for s in sets if len(s)]) else ())
                rows += [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), next(registers).tobytes())
                         if len(s) else (0, None, None) for s in sets]
            yield pd.DataFrame(rows, columns=["n_shingles", "set_digest", "registers"])

    docs = docs.select("doc_id", "text")
    sketches = written(docs.select("doc_id", sketched(F.coalesce("text", F.lit(""))).alias("s")).select("doc_id", "s.*"), "sketches")
    classes = written(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_digest")
                      .agg(F.min(F.struct("doc_id", "registers")).alias("one"))
                      .select("set_digest", F.col("one.doc_id").alias("node"), "one.registers"), "classes")

    width = 2 * BAND
    keys = F.array(*[F.xxhash64(F.substring("registers", i * width + 1, width), F.lit(i)) for i in range(REGISTERS // BAND)])
    bands = classes.select("node", F.explode(keys).alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = bands.join(shared.where("n > 2"), "band").select("a", F.col("node").alias("b"))
    clusters = written(connected_components(shared.select("a", "b").union(stars)), "clusters")

    blocks = (clusters.groupBy("component").count()
              .select("component", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own, other = F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.col("other")
    members = (clusters.join(blocks, "component").withColumn("own", own)
               .join(classes.select("node", "registers"), "node")
               .join(docs.withColumnRenamed("doc_id", "node"), "node"))
    work = (members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("component", F.least("own", other).alias("p"), F.greatest("own", other).alias("q"), "node", "registers", "text"))

    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            sets = [s for part in shingle_sets(rows["text"].tolist()) for s in part]
            registers = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(-1, REGISTERS)
            ids, found = rows["node"].to_numpy(), []
            for at in rows.groupby(["component", "p", "q"], sort=False).indices.values():
                found += connecting_links(ids[at], [sets[i] for i in at], registers[at], percent)
            return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows[["component", "p", "q"]] == rows[["component", "p", "q"]].iloc[-1]).all(axis=1)
            held = rows[last]  # its unit of work may go on in the next batch
            if not last.all():
                yield links(rows[~last].reset_index(drop=True))
        if held is not None:
            yield links(held.reset_index(drop=True))

    unit = ["component", "p", "q"]
    confirmed = work.repartition(*unit).sortWithinPartitions(*unit).mapInPandas(confirm, "a long, b long")
    groups = connected_components(confirmed)
    by_class = (classes.join(groups, "node", "left")
                .select("set_digest", F.coalesce("component", "node").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (sketches.join(by_class, "set_digest", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
