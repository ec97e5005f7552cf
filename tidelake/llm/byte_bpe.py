"""Byte-level BPE encoding and decoding by a published rank file.

A rank file lists byte strings with their ranks; a rank is also the token's
id.  Each match of the split pattern is encoded on its own: of all adjacent
token pairs whose joined bytes have a rank, the one with the lowest rank
merges first, the leftmost of equals.

A segment tree over the byte positions of a match holds, at its root, the
smallest (pair rank, position).  A merge changes the pairs at three live
neighbours, so it costs three walks from leaf to root.  Trees of one width
are rows of one array, and numpy merges the next pair of every row at once.

Token ids travel as packed binary: unsigned 32-bit little-endian integers.
"""

from __future__ import annotations

import base64
import bisect
import os
import sys
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.workers import in_parts, tidy_worker

# Tasks carry this module's code, so executors need numpy, pandas and regex only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How texts are cut before merging; published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
NONE = np.int64(1) << 62
#: Matches whose encoding a task remembers.
REMEMBERED = 250_000
#: Bytes beyond which a match is merged alone.
LONG = 512


def read_ranks(path: str) -> list[bytes]:
    """The token byte strings of a rank file, in order of rank."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (max(int(rank) for _, rank in ranked) + 1)
    for token, rank in ranked:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairRanks:
    """Rank of every pair of tokens that together form a token."""

    def __init__(self, tokens: list[bytes]):
        self.rank_of = {t: i for i, t in enumerate(tokens) if t}
        pairs = [(a << 32 | b, rank) for token, rank in self.rank_of.items() for cut in range(1, len(token))
                 if (a := self.rank_of.get(token[:cut])) is not None and (b := self.rank_of.get(token[cut:])) is not None]
        self.joined = dict(pairs)
        keys = np.array([k for k, _ in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ranks = np.array([r for _, r in pairs], np.int64)[order]
        self.byte_ids = np.array([self.rank_of[bytes([b])] for b in range(256)], np.int64)

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or NONE; a negative id stands for no token."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0) & (left >= 0), self.ranks[at], NONE)


def merge_rows(pieces: list[bytes], pairs: PairRanks) -> list[bytes]:
    """Packed ids of each piece.  The pieces should be of similar length."""
    depth = max(1, (max(map(len, pieces)) - 1).bit_length())
    width, n = 1 << depth, len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, n)
    flat = np.frombuffer(b"".join(pieces), np.uint8)
    row_of = np.repeat(np.arange(n), lengths)
    col_of = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # A spare column: position ``width`` stands for "no neighbour".
    token = np.full((n, width + 1), -1, np.int64)
    token[row_of, col_of] = pairs.byte_ids[flat]
    after = np.minimum(np.arange(1, width + 2), width) * np.ones((n, 1), np.int64)
    after[np.arange(width + 1) + 1 >= lengths[:, None]] = width
    before = np.where(np.arange(width + 1) > 0, np.arange(width + 1) - 1, width) * np.ones((n, 1), np.int64)
    tree = np.full((n, 2 * width), NONE, np.int64)
    rank = pairs.of(token[:, :width - 1], token[:, 1:width]) if width > 1 else np.empty((n, 0), np.int64)
    tree[:, width:2 * width - 1] = np.where(rank < NONE, rank * width + np.arange(width - 1), NONE)
    for level in range(depth - 1, -1, -1):
        lo = 1 << level
        tree[:, lo:2 * lo] = np.minimum(tree[:, 2 * lo:4 * lo:2], tree[:, 2 * lo + 1:4 * lo:2])
    cells, rows = tree.reshape(-1), np.flatnonzero(tree[:, 1] < NONE)
    while len(rows):
        best = tree[rows, 1]
        at, merged = best & (width - 1), best >> depth
        gone = after[rows, at]
        following, previous = after[rows, gone], before[rows, at]
        token[rows, at], token[rows, gone] = merged, -1
        after[rows, at], before[rows, following] = following, at
        # Three leaves change: the pair that starts here, the one before it, and the one that is gone.
        neighbours = pairs.of(np.concatenate([merged, token[rows, previous]]), np.concatenate([token[rows, following], merged]))
        leaves = np.concatenate([at, previous, gone])
        values = np.concatenate([neighbours, np.full(len(rows), NONE)])
        values = np.where(values < NONE, values * width + leaves, NONE)
        offset = np.tile(rows * (2 * width), 3)
        live = leaves < width  # the spare column has no leaf
        node, offset = leaves[live] + width, offset[live]
        cells[offset + node] = values[live]
        for _ in range(depth):
            other = cells[offset + (node ^ 1)]
            own = cells[offset + node]
            node >>= 1
            cells[offset + node] = np.minimum(own, other)
        rows = rows[tree[rows, 1] < NONE]
    kept = token[:, :width] >= 0
    packed, ends = token[:, :width][kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
    return [packed[a:b] for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())]


def merge_long(piece: bytes, pairs: PairRanks) -> bytes:
    """Packed ids of one long match: the same tree, walked one merge at a time."""
    token = [int(i) for i in pairs.byte_ids[np.frombuffer(piece, np.uint8)]]
    n, width, none = len(token), 1 << (len(piece) - 1).bit_length(), int(NONE)
    after, before = [*range(1, n), -1], list(range(-1, n - 1))

    def leaf(at: int) -> int:
        if at < 0 or after[at] < 0:
            return none
        rank = pairs.joined.get(token[at] << 32 | token[after[at]])
        return none if rank is None else rank * width + at

    tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < none:
        merged, at = divmod(tree[1], width)
        gone = after[at]
        token[at], token[gone], after[at] = merged, -1, after[gone]
        if after[at] >= 0:
            before[after[at]] = at
        for changed, value in ((gone, none), (at, leaf(at)), (before[at], leaf(before[at]))):
            node = changed + width if changed >= 0 else 0
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])
    return np.array([t for t in token if t >= 0], "<u4").tobytes()


class Encoder:
    """Encodes texts; remembers the ids of recent matches, which follow a steep word frequency."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.pairs = PairRanks(tokens)
        self.cut = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def learn(self, pieces: set[str]) -> None:
        pairs, merging = self.pairs, []
        for piece, raw in zip(pieces, map(str.encode, pieces)):
            whole = pairs.rank_of.get(raw)
            if whole is not None:
                self.known[piece] = whole.to_bytes(4, "little")
            elif len(raw) > LONG:
                self.known[piece] = merge_long(raw, pairs)
            else:
                merging.append((len(raw), piece, raw))
        merging.sort()
        start = 0
        while start < len(merging):
            depth = (merging[start][0] - 1).bit_length()
            end = bisect.bisect_right(merging, 1 << depth, start, min(len(merging), start + ((1 << 17) >> depth)), key=itemgetter(0))
            part = merging[start:end]  # trees of one width that fit in the processor's cache
            self.known.update(zip([p for _, p, _ in part], merge_rows([raw for _, _, raw in part], pairs)))
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        cut = [self.cut(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new: set[str] = set()
        for pieces in cut:
            new.update(pieces)
        self.learn(new.difference(self.known))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


def _tokens_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_column(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """Packed token ids (BINARY) of a text column; a null text counts as empty.

    ``path`` names a rank file that the driver can open (by default
    ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR).  Its size does not
    depend on the data, so the vocabulary is broadcast.
    """
    vocabulary = spark.sparkContext.broadcast(read_ranks(_tokens_path(path)))

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with tidy_worker(collect=False):
            encoder = Encoder(vocabulary.value)
            for texts in batches:
                for part in in_parts(texts.to_numpy()):
                    yield pd.Series(encoder.encode(part), dtype=object)
            del encoder

    return encode(F.coalesce(text, F.lit("")))


def decode_column(spark: SparkSession, ids: Column, path: str | None = None) -> Column:
    """The bytes that packed token ids stand for; null ids give no bytes."""
    vocabulary = spark.sparkContext.broadcast(read_ranks(_tokens_path(path)))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = vocabulary.value.__getitem__
        with tidy_worker():
            for packed in batches:
                for part in in_parts(packed.to_numpy()):
                    yield pd.Series([b"".join(map(token, np.frombuffer(p, "<u4").tolist())) for p in part], dtype=object)

    return decode(F.coalesce(ids, F.lit(b"")))


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Adds ``token_ids`` (packed) and ``n_tokens`` to documents with a ``text`` column.

    Every row stays, repeated rows too; other columns pass through, except
    that ones named like the two results are replaced.  An empty table gives
    an empty table.
    """
    return (docs.withColumn("token_ids", encode_column(docs.sparkSession, F.col("text"), path))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents and decodes the ids again: token count and both digests per document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_documents(docs).select("doc_id", "n_tokens", "token_ids")
    decoded = encoded.withColumn("decoded", decode_column(spark, F.col("token_ids")))
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
