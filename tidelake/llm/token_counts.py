"""Exact token counts at every prefix of a text, by dynamic programming.

For a BPE vocabulary, a text's tokens are those of a shorter prefix plus one
last token.  That last token is the only one that ends at the prefix's end and
would stay separate from the token before it.  So one pass over a text gives
the count at every prefix, and truncation or budget questions need a look-up
rather than another encoding.

Texts are cut where no token can reach across: in front of each run of spaces.
The pass runs in numpy over all new pieces of a batch at once, position by
position; counts of recent pieces are remembered.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.workers import tidy_worker

# Tasks carry this module's code, so executors need numpy and pandas only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
SPACE = "▁"  # how the vocabulary writes a space
NEVER = np.int64(1) << 40
REMEMBERED, CHARS_AT_A_TIME = 400_000, 1_500_000
BASE = np.uint64(0x9E3779B97F4A7C15)
#: The code of all characters that the vocabulary lacks.
UNLISTED = np.uint64(0xD1B54A32D192ED02)
#: Ids of what isn't a merged token: the text's start, and a character that the vocabulary spells as bytes.
START, SPELLED = -1, -2


class Vocabulary(NamedTuple):
    """Arrays by token, in merge order: the earlier a token, the sooner it is merged."""

    texts: list[str]
    left: np.ndarray  # the two tokens it is merged from, or -1 for a character
    right: np.ndarray
    pair_keys: np.ndarray  # sorted: left << 32 | right of all pairs that join to a token
    pair_tokens: np.ndarray


def _merges(parts: list[int], joined: dict[tuple[int, int], int]) -> list[int]:
    """The last two tokens before a token is complete, or what is left where it never is."""
    while len(parts) > 2:
        best = min(((joined.get(p, NEVER), i) for i, p in enumerate(zip(parts, parts[1:]))))
        if best[0] == NEVER:
            break
        parts[best[1]:best[1] + 2] = [best[0]]
    return parts


def read_vocabulary(path: str) -> Vocabulary:
    """The merges of a sentencepiece BPE model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    texts = [model.id_to_piece(i) for i in sorted(plain, key=lambda i: (len(model.id_to_piece(i)) > 1, -model.get_score(i)))]
    if any(SPACE in t.lstrip(SPACE) for t in texts):
        raise ValueError("a token reaches across words; this counter cuts texts in front of spaces")
    number = {t: i for i, t in enumerate(texts)}
    joined = {(number[t[:k]], number[t[k:]]): i for i, t in enumerate(texts) for k in range(1, len(t))
              if t[:k] in number and t[k:] in number}
    left, right = np.full(len(texts), -1), np.full(len(texts), -1)
    for i, t in enumerate(texts):
        if len(t) > 1:
            parts = _merges([number[c] for c in t], joined)
            left[i], right[i] = parts if joined.get(tuple(parts)) == i else (-3, -3)  # -3: no text leads to it
    keys = np.array([a << 32 | b for a, b in joined], np.int64)
    order = np.argsort(keys)
    return Vocabulary(texts, left, right, keys[order], np.array(list(joined.values()), np.int64)[order])


class PrefixCounter:
    """Token counts at every prefix of short pieces of text."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        rng = np.random.default_rng(7)
        chars = sorted({c for t in vocabulary.texts for c in t})
        self.code = np.full(0x110000, UNLISTED)
        self.code[[ord(c) for c in chars]] = rng.integers(1, 1 << 63, len(chars), np.uint64) | np.uint64(1)
        reachable = [i for i in range(len(vocabulary.texts)) if vocabulary.left[i] != -3]
        self.longest = max(len(vocabulary.texts[i]) for i in reachable)
        self.power = np.array([pow(int(BASE), k, 1 << 64) for k in range(self.longest + 1)], np.uint64)
        sums = np.zeros(len(reachable), np.uint64)
        for n, i in enumerate(reachable):
            value = 0
            for c in vocabulary.texts[i]:
                value = (value * int(BASE) + int(self.code[ord(c)])) & 0xFFFFFFFFFFFFFFFF
            sums[n] = value
        order = np.argsort(sums)
        self.sums, self.tokens = sums[order], np.array(reachable, np.int64)[order]
        self.seen = np.zeros(1 << 20, bool)  # quickly rules out most substrings
        self.seen[self.sums >> np.uint64(44)] = True
        self.pair_known, self.pair_apart = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)

    def token_at(self, sums: np.ndarray) -> np.ndarray:
        """The token whose characters have this sum, or -1."""
        out = np.full(len(sums), -1, np.int64)
        maybe = np.flatnonzero(self.seen[sums >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.sums, sums[maybe]), len(self.sums) - 1)
        hit = self.sums[at] == sums[maybe]
        out[maybe[hit]] = self.tokens[at[hit]]
        return out

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether encoding the text of tokens a and b gives just these two."""
        key = a << 32 | b
        slot = ((key.view(np.uint64) * BASE) >> np.uint64(44)).astype(np.int64)
        new = np.flatnonzero(self.pair_known[slot] != key)
        if len(new):
            apart = self._stay_apart(a[new], b[new])
            out = self.pair_apart[slot]
            out[new] = apart
            self.pair_known[slot[new]], self.pair_apart[slot[new]] = key[new], apart
            # Two new pairs may share a slot; the last one's key and answer must match.
            last = self.pair_known[slot[new]] == key[new]
            self.pair_apart[slot[new][last]] = apart[last]
            return out
        return self.pair_apart[slot]

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Undoes merges from the latest on, and looks for one across the border that would have come first."""
        v, apart = self.v, np.ones(len(a), bool)
        x, y, before, todo = a.copy(), b.copy(), np.full(len(a), NEVER), np.arange(len(a))
        while len(todo):
            key = x << 32 | y
            at = np.minimum(np.searchsorted(v.pair_keys, key), len(v.pair_keys) - 1)
            joins = (v.pair_keys[at] == key) & (v.pair_tokens[at] < before)
            apart[todo[joins]] = False
            formed_x, formed_y = np.where(v.left[x] >= 0, x, -1), np.where(v.left[y] >= 0, y, -1)
            go = ~joins & ((formed_x >= 0) | (formed_y >= 0))
            x, y, todo, formed_x, formed_y = x[go], y[go], todo[go], formed_x[go], formed_y[go]
            undo_x = formed_x > formed_y  # of equal merges the left one comes first
            # On the right of the border an equal merge would have come later.
            before = np.where(undo_x, formed_x, formed_y + 1)
            x, y = np.where(undo_x, v.right[x], x), np.where(undo_x, y, v.left[y])
        return apart

    def count(self, pieces: list[str]) -> list[bytes]:
        """For each piece, packed 32-bit token counts after 1, 2, ... characters."""
        pieces_by_length = sorted(range(len(pieces)), key=lambda i: -len(pieces[i]))
        out: list[bytes] = [b""] * len(pieces)
        start = 0
        while start < len(pieces):
            width = len(pieces[pieces_by_length[start]])
            part = pieces_by_length[start:start + max(1, (1 << 20) // (width + 1))]
            for i, counts in zip(part, self._count([pieces[i] for i in part])):
                out[i] = counts
            start += len(part)
        return out

    def _count(self, pieces: list[str]) -> list[bytes]:
        n, lengths = len(pieces), np.fromiter(map(len, pieces), np.int64)  # longest first
        points = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.arange(lengths[0]) < lengths[:, None]
        # One row per position, one column per piece: all pieces that reach a position lie together.
        char = np.zeros((lengths[0], n), np.uint32)
        char.T[inside] = points
        code = self.code[char]
        sums, last = np.zeros((lengths[0] + 1, n), np.uint64), np.full((lengths[0] + 1, n), START, np.int64)
        counts = np.zeros((lengths[0] + 1, n), np.int32)
        reach = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
        for i in range(1, lengths[0] + 1):
            m = reach[i - 1]
            sums[i, :m] = sums[i - 1, :m] * BASE + code[i - 1, :m]
            spelled = code[i - 1, :m] == UNLISTED
            if spelled.any():
                at = np.flatnonzero(spelled)
                c = char[i - 1, at]
                last[i, at] = SPELLED
                counts[i, at] = counts[i - 1, at] + 1 + (c >= 0x80) + (c >= 0x800) + (c >= 0x10000)
            todo = np.flatnonzero(~spelled)
            for k in range(min(i, self.longest), 0, -1):
                if not len(todo):
                    break
                token = self.token_at(sums[i, todo] - sums[i - k, todo] * self.power[k])
                found = np.flatnonzero(token >= 0)
                if not len(found):
                    continue
                at, token = todo[found], token[found]
                earlier = last[i - k, at]
                fits = earlier < 0
                merged = np.flatnonzero(~fits)
                fits[merged] = self.stay_apart(earlier[merged], token[merged])
                at = at[fits]
                last[i, at], counts[i, at] = token[fits], counts[i - k, at] + 1
                keep = np.ones(len(todo), bool)
                keep[found[fits]] = False
                todo = todo[keep]
        flat, ends = counts[1:].T[inside].astype("<i4").tobytes(), np.cumsum(lengths) * 4
        return [flat[a:b] for a, b in zip(np.r_[0, ends[:-1]].tolist(), ends.tolist())]


class TextCounter:
    """Prefix counts of whole texts, put together from those of their pieces."""

    cut = staticmethod(re.compile(" *[^ ]+| +").findall)

    def __init__(self, vocabulary: Vocabulary):
        self.counter = PrefixCounter(vocabulary)
        self.known: dict[str, bytes] = {}

    def prefix_counts(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, the token counts of its prefixes of 0, 1, 2, ... characters."""
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars + len(texts[end]) <= CHARS_AT_A_TIME):
                chars += len(texts[end])
                end += 1
            # The vocabulary's library puts a space in front of every text that isn't empty.
            cut = [self.cut(" " + t.replace(SPACE, " ")) if t else [] for t in texts[start:end]]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            new: set[str] = set()
            for pieces in cut:
                new.update(pieces)
            missing = list(new.difference(self.known))
            self.known.update(zip(missing, self.counter.count([p.replace(" ", SPACE) for p in missing])))
            for pieces in cut:
                if not pieces:
                    yield np.zeros(1, np.int64)
                    continue
                inner = np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<i4")
                lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
                ends = np.cumsum(lengths)
                totals = np.cumsum(inner[ends - 1])
                counts = inner + np.repeat(np.r_[0, totals[:-1]], lengths)
                counts[0] = 0  # the added space alone: the empty prefix
                yield counts
            start = end


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def prefix_counts_column(spark: SparkSession, text: Column, path: str | None = None) -> Column:
    """ARRAY<INT>: element k is the token count of the text's first k characters, from k = 0.

    With it, ``element_at(counts, k + 1)`` prices a cut after k characters and
    ``size(filter(counts, c -> c <= budget)) - 1`` finds where a budget ends.
    """
    vocabulary = spark.sparkContext.broadcast(tuple(read_vocabulary(_model_path(path))))

    @F.pandas_udf("array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with tidy_worker(collect=False):
            counter = TextCounter(Vocabulary(*vocabulary.value))
            for texts in batches:
                yield pd.Series([c.astype(np.int32) for c in counter.prefix_counts(texts.tolist())], dtype=object)
            del counter

    return count(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, limit: int = TOKEN_LIMIT, path: str | None = None) -> DataFrame:
    """Adds ``n_tokens`` and ``chars_within_limit`` to documents with a ``text`` column.

    ``chars_within_limit`` is the length of the longest prefix of at most
    ``limit`` tokens.  A null text counts as empty; all rows stay.  ``path``
    names a sentencepiece BPE model that the driver can open (by default
    ``piece_bpe_32k.model`` in TOKENIZER_DIR).  Only the vocabulary is broadcast.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(read_vocabulary(_model_path(path))))

    @F.pandas_udf("n_tokens long, chars_within_limit long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with tidy_worker(collect=False):
            counter = TextCounter(Vocabulary(*vocabulary.value))
            for texts in batches:
                rows = [(c[-1], len(c) - 1 if c[-1] <= limit and len(c) < limit else np.flatnonzero(c <= limit)[-1])
                        for c in counter.prefix_counts(texts.tolist())]
                yield pd.DataFrame(rows, columns=["n_tokens", "chars_within_limit"], dtype="int64")
            del counter

    counted = docs.withColumn("_counted", count(F.coalesce(F.col("text"), F.lit(""))))
    return (counted.withColumn("n_tokens", F.col("_counted.n_tokens"))
            .withColumn("chars_within_limit", F.col("_counted.chars_within_limit")).drop("_counted"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed 4,096."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "chars_within_limit")
