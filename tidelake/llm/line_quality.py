"""Tells documents from boilerplate by labelling their lines.

A linear-chain conditional random field marks every line of a text as content
or boilerplate, from what its characters and words look like and from its
neighbours' marks (Viterbi decoding).  A document is kept if at least half of
its words stand in content lines and it passes two plain rules: it has enough
words, and few of them belong to passages that the text repeats.

The field is trained in numpy on a bounded sample of documents with quality
labels, whose lines take their document's label.  Its size is fixed, so it is
sent to all tasks, which work through texts in batches of bounded size.

Words are runs of characters other than space and U+0009 to U+000D.  Null and
empty texts have no words and aren't kept; every row gives one row, repeated
rows too, and an empty table gives none.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelake.llm.workers import in_parts

# Tasks carry this module's code, so executors need numpy and pandas only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAST_WORDS, MOST_REPEATED_PERCENT, LEAST_CONTENT = 10, 20, 0.5
#: Words of a passage that counts as repeated if the text has it twice.
WINDOW = 5
MARKS = "#*$%&|<>"
#: Labelled documents of each class that the field learns from, at most, and lines of each of them.
SAMPLE_ROWS, SAMPLE_LINES = 2000, 400
#: Kinds of characters.
SPACE, LETTER, CAPITAL, DIGIT, MARK, STOP, OTHER = range(7)
#: Where a line's values are cut into ranges; each range has a weight of its own.
SHARES, SIZES = (0.0, 0.01, 0.03, 0.06, 0.1, 0.2, 0.35, 0.6, 0.9), (1, 2, 3, 5, 8, 13, 21, 34, 55)
LENGTHS = (2.5, 3.5, 4.5, 5.5, 6.5, 8.0, 10.0, 14.0, 20.0)
CUTS = {"capitals": SHARES, "digits": SHARES, "marks": SHARES, "stops": SHARES, "others": SHARES, "repeated": SHARES,
        "stuttered": SHARES, "short": SHARES, "length": LENGTHS, "words": SIZES, "seen": SHARES}
RANGES = 10


def character_kinds() -> np.ndarray:
    """The kind of every character, by code point."""
    kinds = np.full(0x110000, OTHER, np.int8)
    by_category = {"Lu": CAPITAL, "Lt": CAPITAL, "Nd": DIGIT}
    for point in range(0x3000):  # scripts after this have no capitals
        category = unicodedata.category(chr(point))
        kinds[point] = by_category.get(category, LETTER if category[0] in "LM" else OTHER)
    kinds[0x3040:0xE000] = LETTER
    for characters, kind in ((MARKS, MARK), (".,;:?", STOP), (" \t\n\v\f\r", SPACE)):
        kinds[[ord(c) for c in characters]] = kind
    return kinds


def repeated_words(ids: np.ndarray) -> np.ndarray:
    """Whether each word is part of a window of WINDOW words that its text has twice or more.

    Equal words of one text have equal ids and words of different texts don't,
    so a window across two texts never comes twice.
    """
    inside = np.zeros(len(ids), bool)
    if len(ids) >= WINDOW:
        join = lambda a, b: np.unique(a * (int(b.max()) + 1) + b, return_inverse=True, return_counts=True)[1:]
        pairs = join(ids[:-1], ids[1:])[0]
        fours = join(pairs[:-2], pairs[2:])[0]
        windows, times = join(fours[:-1], ids[4:])
        at = np.flatnonzero(times[windows] > 1)
        for k in range(WINDOW):
            inside[at + k] = True
    return inside


def measure(texts: list[str], kinds: np.ndarray) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Figures of each text; then for each line that has a word its text, its number of words and the ranges of its values."""
    points = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kind, n_texts = kinds[points], len(texts)
    breaks = np.flatnonzero(points == 10)
    ends = np.append(breaks, len(points))
    starts = np.append(0, breaks + 1)
    per_text = np.fromiter((t.count("\n") + 1 for t in texts), np.int64, n_texts)
    text_of = np.repeat(np.arange(n_texts), per_text)
    counts = np.bincount(np.repeat(np.arange(len(ends)), np.diff(np.append(starts, len(points)))) * 7 + kind, minlength=7 * len(ends)).reshape(-1, 7)
    solid = np.concatenate([[False], kind != SPACE, [False]])
    borders = np.flatnonzero(solid[1:] != solid[:-1]).reshape(-1, 2)  # where words start and end
    line = np.searchsorted(ends, borders[:, 0])
    lengths = borders[:, 1] - borders[:, 0]
    by_line = lambda weights=None: np.bincount(line, weights, len(ends))
    words = by_line()

    ids, given = [], 0
    for text in texts:
        known: dict[bytes, int] = {}
        ids += [known.setdefault(word, given + len(known)) for word in text.encode("utf-8", "surrogatepass").split()]
        given += len(known)
    ids = np.array(ids, np.int64)
    inside = repeated_words(ids)
    stuttered = np.append(False, ids[1:] == ids[:-1])[:len(ids)]
    seen_before = np.zeros(len(ends), bool)
    at = 0
    for text, n in zip(texts, per_text.tolist()):
        if n > 1:
            seen: set[str] = set()
            for i, content in enumerate(text.split("\n"), at):
                if content in seen:
                    seen_before[i] = words[i] > 0
                seen.add(content)
        at += n

    of_text = lambda values: np.bincount(text_of, values, n_texts).astype(np.int64)
    solid_chars = counts.sum(1) - counts[:, SPACE]
    figures = pd.DataFrame({"n_words": of_text(words), "word_chars": of_text(solid_chars), "n_symbols": of_text(counts[:, MARK]),
                            "n_dup_lines": of_text(seen_before), "n_repeat_words": of_text(by_line(inside))})
    used = np.flatnonzero(words)
    n, chars = words[used], solid_chars[used]
    share = lambda kind: counts[used, kind] / chars
    values = {"capitals": share(CAPITAL), "digits": share(DIGIT), "marks": share(MARK), "stops": share(STOP), "others": share(OTHER),
              "repeated": by_line(inside)[used] / n, "stuttered": by_line(stuttered)[used] / n, "short": by_line(lengths <= 3)[used] / n,
              "length": chars / n, "words": n, "seen": seen_before[used]}
    ranges = np.stack([np.searchsorted(cuts, values[name]) + RANGES * i for i, (name, cuts) in enumerate(CUTS.items())], 1)
    return figures, text_of[used], n, ranges.astype(np.int16)


def label_lines(scores: list[float], moves: list[list[float]]) -> list[int]:
    """The likeliest marks of a text's lines, 1 for content: Viterbi decoding.

    ``scores`` speak for content; ``moves[a][b]`` speaks for mark b after mark a.
    """
    (stay, leave), (enter, go_on) = moves
    other, content, came_from = 0.0, scores[0], []
    for score in scores[1:]:
        from_content = content + enter > other + stay, content + go_on > other + leave
        other, content = (content + enter if from_content[0] else other + stay,
                          (content + go_on if from_content[1] else other + leave) + score)
        came_from.append(from_content)
    marks = [int(content > other)]
    for from_content in reversed(came_from):
        marks.append(int(from_content[marks[-1]]))
    return marks[::-1]


def likelihood_slopes(scores: np.ndarray, moves: np.ndarray, marks: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the marks' log-likelihood by the scores and moves: observed less expected (forward-backward).

    Arrays are by (line, text), the longest text first.
    """
    steps, n = scores.shape
    reach = np.searchsorted(-lengths, -np.arange(1, steps + 1), side="right")  # texts that have so many lines
    ahead, behind, expected = np.zeros((steps, n, 2)), np.zeros((steps, n, 2)), np.zeros((2, 2))
    ahead[:, :, 1] = scores
    for t in range(1, steps):
        m, before = reach[t], ahead[t - 1]
        ahead[t, :m] += np.logaddexp(before[:m, :1] + moves[0], before[:m, 1:] + moves[1])
    last = ahead[lengths - 1, np.arange(n)]
    total = np.logaddexp(last[:, 0], last[:, 1])
    for t in range(steps - 1, 0, -1):
        m = reach[t]
        following = behind[t, :m].copy()
        following[:, 1] += scores[t, :m]
        expected += np.exp(ahead[t - 1, :m, :, None] + moves + following[:, None, :] - total[:m, None, None]).sum(0)
        behind[t - 1, :m] = np.logaddexp(moves[:, 0] + following[:, :1], moves[:, 1] + following[:, 1:])
    mask = np.arange(steps)[:, None] < lengths
    chance = np.exp(np.where(mask, ahead[:, :, 1] + behind[:, :, 1] - total, -np.inf))
    pairs = np.bincount((2 * marks[:-1] + marks[1:])[mask[1:]], minlength=4).reshape(2, 2)
    return np.where(mask, marks - chance, 0), pairs - expected


def train(lines: list[np.ndarray], good: np.ndarray, steps: int = 100, rate: float = 0.15) -> tuple[np.ndarray, list[list[float]]]:
    """Weights of the value ranges, and of moves from mark to mark.  ``lines`` has the ranges of each text's lines.

    At first every line takes its document's label.  Halfway, lines of bad
    documents that look like content are taken as such, unless most of the
    document does; so the field learns where boilerplate begins and ends.
    """
    weights, moves = np.zeros(RANGES * len(CUTS)), np.zeros((2, 2))
    kept = sorted((i for i, rows in enumerate(lines) if len(rows)), key=lambda i: -len(lines[i]))
    if not kept:
        return weights, moves.tolist()
    lengths, good = np.array([len(lines[i]) for i in kept]), good[kept]
    mask = np.arange(lengths[0]) < lengths[:, None]
    ranges = np.concatenate([lines[i] for i in kept]).astype(np.int64)
    scores, marks = np.zeros(mask.shape[::-1]), np.where(mask, good[:, None], 0).T.astype(np.int64)
    mean, square = np.zeros(len(weights) + 4), np.zeros(len(weights) + 4)
    for step in range(1, steps + 1):
        scores.T[mask] = weights[ranges].sum(1)
        if step == steps // 2:
            alike = scores > 0
            marks = np.where((good == 0) & (2 * alike.sum(0) < lengths), alike, marks)
        by_score, by_move = likelihood_slopes(scores, moves, marks, lengths)
        slopes = np.concatenate([np.bincount(ranges.ravel(), np.repeat(by_score.T[mask], len(CUTS)), len(weights)) - 0.5 * weights,
                                 (by_move - 0.5 * moves).ravel() * (step >= steps // 2)])
        mean, square = 0.9 * mean + 0.1 * slopes, 0.99 * square + 0.01 * slopes ** 2  # Adam
        change = rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        weights, moves = weights + change[:-4], moves + change[-4:].reshape(2, 2)
    return weights, moves.tolist()


def train_on_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, lines: int = SAMPLE_LINES) -> tuple[np.ndarray, list[list[float]]]:
    """Trains the field on at most ``rows`` documents of each quality, drawn by a hash of doc_id, and ``lines`` lines of each.

    ``labels`` has ``doc_id, quality``; null labels and labels without a document are skipped.
    """
    drawn = [labels.where(F.col("quality") == label).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
             for label in (0, 1)]
    # At most 2 * rows ids, so this broadcast has a fixed bound.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")

    @F.pandas_udf("binary")
    def ranges(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = character_kinds()
        for texts in batches:
            found = []
            for part in in_parts(texts.tolist()):
                _, text, _, values = measure(part, kinds)
                found += [values[a:b][:lines].tobytes() for a, b in zip(*(np.searchsorted(text, np.arange(len(part)), side) for side in ("left", "right")))]
            yield pd.Series(found, dtype=object)

    table = sample.select("doc_id", "quality", ranges(F.coalesce("text", F.lit(""))).alias("ranges")).toPandas().sort_values("doc_id")
    return train([np.frombuffer(r, np.int16).reshape(-1, len(CUTS)) for r in table["ranges"]], table["quality"].to_numpy(np.int64))


def quality_column(spark: SparkSession, text: Column, field: tuple[np.ndarray, list[list[float]]]) -> Column:
    """A struct per text: the figures, ``content_share`` of its words, and the ``marks`` of its lines with words, 1 for content."""
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double, marks binary")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        (weights, moves), kinds = shared.value, character_kinds()
        for texts in batches:
            out = []
            for part in in_parts(texts.tolist()):
                figures, text, words, values = measure(part, kinds)
                scores, bounds = weights[values].sum(1).tolist(), np.searchsorted(text, np.arange(len(part) + 1)).tolist()
                marks = [label_lines(scores[a:b], moves) if b > a else [] for a, b in zip(bounds, bounds[1:])]
                flat = np.fromiter((m for of_text in marks for m in of_text), np.int64, len(text))
                content = np.bincount(text, flat * words, len(part))
                figures["content_share"] = content / np.maximum(figures["n_words"], 1)
                figures["marks"] = [bytes(m) for m in marks]
                out.append(figures)
            yield pd.concat(out) if out else pd.DataFrame(columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share", "marks"])

    return judge(F.coalesce(text, F.lit("")))


def judge_documents(docs: DataFrame, field: tuple[np.ndarray, list[list[float]]]) -> DataFrame:
    """Adds a struct ``quality`` to documents with a ``text`` column: figures, marks, ``base_failed`` and ``kept``.

    A column of that name is replaced; the others pass through.
    """
    judged = docs.withColumn("quality", quality_column(docs.sparkSession, F.col("text"), field))
    failed = ((F.col("quality.n_words") < LEAST_WORDS) |
              (100 * F.col("quality.n_repeat_words") > MOST_REPEATED_PERCENT * F.col("quality.n_words")))
    kept = ~failed & (F.col("quality.content_share") >= LEAST_CONTENT)
    return judged.withColumn("quality", F.col("quality").withField("base_failed", failed).withField("kept", kept))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict for every document, by a field trained on the table ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    field = train_on_sample(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"]
    return judge_documents(docs, field).select("doc_id", *[F.col(f"quality.{n}").alias(n) for n in names])
