"""Aligns the tokens that two vocabularies cut the same texts into.

Vocabulary A is a byte-level BPE rank file, B a sentencepiece BPE model with
byte fallback.  Both cut a text's bytes, which start with one added space.
Where a token of A and one of B end at the same byte they are linked, and the
tokens since the last such place form a group.  The corpus then tells how
often each pair of ids is linked, which shows what a token of one vocabulary
stands for in the other.

Both lists of ends are merged along a merge path: binary searches on its
diagonals cut the merge into pieces of equal work, which numpy advances side by
side.  A link whose ends fall into two pieces is found by the piece that takes
the end of B, which looks back at the end of A before it.

Both vocabularies cut in front of a single space between words, so texts are
taken apart there and a task remembers the alignment of recent words.

Linked tokens end alike, so one's bytes end the other's.  This bounds the
number of possible pairs by the total length of all tokens, whatever the corpus
holds; their counts can be sent to all tasks.

Null and empty texts have no tokens, nor do texts that B doesn't reproduce
exactly (such as ones with U+2581, its mark for a space).  Every row gives one
row, repeated rows too, and an empty table gives none.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.byte_bpe import RANK_FILE, SPLIT_PATTERN, read_ranks
from tidelake.llm.tables import written
from tidelake.llm.token_counts import MODEL_FILE
from tidelake.llm.workers import in_parts, tidy_worker

# Tasks carry this module's code, so executors need numpy, pandas, tiktoken and sentencepiece only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"  # how vocabulary B writes a space
#: Ends that one piece of a merge takes.
PIECE = 64
REMEMBERED = 200_000
#: Splits in front of single spaces between words.
split_words = re.compile(r"(?<=\S)(?= \S)").split


def model_tokens(path: str) -> list[bytes]:
    """The bytes that each piece of a sentencepiece model stands for."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
            else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]


def possible_pairs(a_tokens: list[bytes], b_tokens: list[bytes]) -> np.ndarray:
    """All pairs of ids (a << 32 | b) where one token's bytes end the other's, sorted."""
    def by_bytes(tokens: list[bytes]) -> dict[bytes, list[int]]:
        out: dict[bytes, list[int]] = {}
        for i, token in enumerate(tokens):
            if token:
                out.setdefault(token, []).append(i)
        return out

    a_ids, b_ids = by_bytes(a_tokens), by_bytes(b_tokens)
    pairs = {a << 32 | b for i, t in enumerate(a_tokens) for k in range(len(t)) for b in b_ids.get(t[k:], ()) for a in (i,)}
    pairs |= {a << 32 | b for b, t in enumerate(b_tokens) for k in range(1, len(t)) for a in a_ids.get(t[k:], ())}
    return np.array(sorted(pairs), np.int64)


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both hold.  Each is strictly ascending."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    # How many values come from a among the first ``diagonal`` merged ones, a's first where values are equal.
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        other = diagonal - middle - 1
        from_a = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(other, 0, len(b) - 1)]
        low, high = np.where(open_ & from_a, middle + 1, low), np.where(open_ & ~from_a, middle, high)
    i, j = low[:-1].copy(), (diagonal - low)[:-1].copy()
    found = []
    for taken in range(piece):
        if taken == diagonal[-1] - diagonal[-2]:  # the last piece may be shorter
            i, j = i[:-1], j[:-1]
            if not len(i):
                break
        left, right = a[np.minimum(i, len(a) - 1)], b[np.minimum(j, len(b) - 1)]
        from_a = (i < len(a)) & ((left <= right) | (j == len(b)))
        linked = ~from_a & (i > 0) & (a[i - 1] == right)
        found.append((i[linked] - 1, j[linked]))
        i, j = i + from_a, j + ~from_a
    at_a, at_b = (np.sort(np.concatenate(x)) for x in zip(*found))
    return at_a, at_b


class Aligner:
    """Aligns texts; remembers recent words."""

    def __init__(self, a_tokens: list[bytes], model: bytes, b_tokens: list[bytes], pairs: np.ndarray):
        import sentencepiece
        import tiktoken

        self.encode_a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(a_tokens) if t},
                                          special_tokens={}).encode_ordinary
        self.model, self.b_tokens, self.pairs = sentencepiece.SentencePieceProcessor(model_proto=model), b_tokens, pairs
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens]) for tokens in (a_tokens, b_tokens))
        # Ids as text with what follows them: "," within a group, "|" after its part of A, ";" after that of B.
        self.shown = np.array([f"{i}{end}" for tokens, last in ((a_tokens, "|"), (b_tokens, ";")) for i in range(len(tokens)) for end in (",", last)],
                              dtype=object)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.odd: set[str] = set()  # known words with white space at an end; elsewhere they may belong to a longer one
        self.groups: list[str | None] = []  # None: B doesn't reproduce the word
        self.figures = np.zeros((0, 3), np.int64)  # tokens of A, of B, and links
        self.links: list[bytes] = []

    def learn(self, words: list[str]) -> None:
        """Aligns words, which stand behind a space."""
        spaced = [" " + w for w in words]
        in_a, in_b = list(map(self.encode_a, spaced)), self.model.encode(words, num_threads=1)
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (in_a, in_b))
        a, b = (np.fromiter((i for ids in x for i in ids), np.int64) for x in (in_a, in_b))
        sizes = np.fromiter((len(w.encode()) for w in spaced), np.int64, len(words))
        same = [b"".join(map(self.b_tokens.__getitem__, ids)) == w.encode() for ids, w in zip(in_b, spaced)]
        starts = np.cumsum(sizes) - sizes
        inner = lambda lengths, counts: np.cumsum(lengths) - np.repeat(np.append(0, np.cumsum(lengths))[np.cumsum(counts) - counts], counts)
        use_a, use_b = np.repeat(same, n_a), np.repeat(same, n_b)
        a_ends = (inner(self.a_lengths[a], n_a) + np.repeat(starts, n_a))[use_a]
        b_ends = (inner(self.b_lengths[b], n_b) + np.repeat(starts, n_b))[use_b]
        a, b = a[use_a], b[use_b]
        at_a, at_b = common_ends(a_ends, b_ends)
        # In the text of all groups, a token stands behind the tokens of both vocabularies in earlier groups.
        group_a, group_b = (np.searchsorted(at, np.arange(n)) for at, n in ((at_a, len(a)), (at_b, len(b))))
        tokens = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[at_a], last_b[at_b] = 1, 1
        tokens[np.arange(len(a)) + np.append(0, at_b + 1)[group_a]] = 2 * a + last_a
        tokens[np.arange(len(b)) + (at_a + 1)[group_b]] = 2 * (b + len(self.a_lengths)) + last_b
        shown = self.shown[tokens].tolist()
        links = np.searchsorted(self.pairs, a[at_a] << 32 | b[at_b]).astype("<i4").tobytes()
        figures = np.where(np.array(same)[:, None], np.stack([n_a, n_b, n_b], 1), 0)
        ends_a_b = np.cumsum(figures[:, 0] + figures[:, 1]).tolist()
        to_link = np.searchsorted(b_ends[at_b], starts + sizes, side="right")
        figures[:, 2] = np.diff(np.append(0, to_link))
        to_link = (4 * to_link).tolist()
        for word, fits, first, end, link, link_end in zip(words, same, [0, *ends_a_b], ends_a_b, [0, *to_link], to_link):
            self.known[word] = len(self.groups)
            self.groups.append("".join(shown[first:end]) if fits else None)
            self.links.append(links[link:link_end])
        self.figures = np.concatenate([self.figures, figures])

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """Per text its numbers of tokens, its number of groups, the groups as text, and the numbers of its linked pairs."""
        regular = lambda word: word and not word[0].isspace() and not word[-1].isspace()
        if len(self.known) > REMEMBERED:
            self.forget()
        cut = [t.split(" ") for t in texts]
        all_words = set().union(*cut)
        new = all_words.difference(self.known)
        odd = {w for w in new if not regular(w)} | (all_words & self.odd)
        if odd:  # spaces next to white space stay within a word
            cut = [[w[1:] for w in split_words(" " + t)] if not odd.isdisjoint(words) else words for t, words in zip(texts, cut)]
            new = set().union(*cut).difference(self.known)
            self.odd.update(w for w in new if not regular(w))
        new.discard("")
        if new:
            self.learn(list(new))
        for text, words in zip(texts, cut):
            at = [self.known[w] for w in words] if text else []
            groups = [self.groups[i] for i in at]
            if not at or None in groups:
                yield 0, 0, 0, "", b""
            else:
                yield *self.figures[at].sum(0).tolist(), "".join(groups)[:-1], b"".join([self.links[i] for i in at])


def _paths(ranks: str | None, model: str | None) -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    return ranks or os.path.join(folder, RANK_FILE), model or os.path.join(folder, MODEL_FILE)


def align_column(spark: SparkSession, text: Column, ranks: str | None = None, model: str | None = None) -> tuple[Column, np.ndarray]:
    """A struct per text, and the pairs of ids that its links number.

    ``n_a, n_b, n_groups`` count tokens and groups; ``groups`` lists them as
    ``a1,a2|b1;a3|b2,b3``; ``links`` packs the number of each linked pair as
    32-bit integers.  ``ranks`` and ``model`` name vocabulary files that the
    driver can open, by default those in the folder TOKENIZER_DIR.
    """
    ranks, model = _paths(ranks, model)
    a_tokens, b_tokens = read_ranks(ranks), model_tokens(model)
    pairs = possible_pairs(a_tokens, b_tokens)
    with open(model, "rb") as file:
        shared = spark.sparkContext.broadcast((a_tokens, file.read(), b_tokens, pairs))

    @F.pandas_udf("n_a long, n_b long, n_groups long, groups string, links binary")
    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with tidy_worker(collect=False):
            aligner = Aligner(*shared.value)
            for texts in batches:
                for part in in_parts(texts.to_numpy()):
                    yield pd.DataFrame(aligner.align(part), columns=["n_a", "n_b", "n_groups", "groups", "links"])
            del aligner

    return align(F.coalesce(text, F.lit(""))), pairs


def pair_counts(links: DataFrame, pairs: np.ndarray) -> np.ndarray:
    """How often each possible pair is linked in a table with a column ``links``.

    Tasks count on their own first.  At most one row per possible pair reaches
    the driver, a number that the vocabularies bound.
    """
    n = len(pairs)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(n, np.int64)
        for batch in batches:
            counts += np.bincount(np.frombuffer(b"".join(batch["links"]), "<i4"), minlength=n)
        linked = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": linked, "links": counts[linked]})

    found = links.select("links").mapInPandas(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links")).toPandas()
    counts = np.zeros(n, np.int64)
    counts[found["pair"]] = found["links"]
    return counts


def link_strength(spark: SparkSession, links: Column, pairs: np.ndarray, counts: np.ndarray) -> Column:
    """A struct per text: how many of its links are the corpus's most frequent ones of their token of B, and the sum of their counts."""
    most = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFFFFFF, counts)
    shared = spark.sparkContext.broadcast((counts, counts == most[pairs & 0xFFFFFFFF]))

    @F.pandas_udf("n_best long, count_sum long")
    def strength(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts, best = shared.value
        for packed in batches:
            at = np.frombuffer(b"".join(packed), "<i4")
            ends = np.cumsum([len(p) // 4 for p in packed], dtype=np.int64)
            sums = [np.diff(np.append(0, np.append(0, np.cumsum(values[at], dtype=np.int64))[ends])) for values in (best, counts)]
            yield pd.DataFrame({"n_best": sums[0], "count_sum": sums[1]})

    return strength(links)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and link figures of every document, and the digest of its groups."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    alignment, pairs = align_column(spark, F.col("text"))
    found = docs.select("doc_id", alignment.alias("alignment")).select("doc_id", "alignment.*")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    # Read twice: for the corpus's counts, then to look them up.
    found = written(found.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "token-links")
    strength = link_strength(spark, F.col("links"), pairs, pair_counts(found, pairs))
    return found.select("doc_id", "n_a", "n_b", "n_groups", (F.octet_length("links") / 4).cast("long").alias("n_links"),
                        strength.alias("strength"), "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "strength.n_best", "strength.count_sum", "groups_sha256")
