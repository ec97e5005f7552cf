"""Toxicity scores by a bidirectional gated recurrent network with attention pooling.

Each word enters the network with evidence from two views learned on labelled
texts: the word itself, and runs of its characters, which also speak for
misspelt, inflected or unseen words.  The network reads windows of WINDOW words in both
directions, attention weighs its states, and a text's score is that of its
worst window.  Windows overlap and cover the whole text.

Training runs in numpy on a bounded sample of labelled rows; the model, whose
size has a fixed bound, is then sent to all tasks.
"""

from __future__ import annotations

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

#: Labelled rows of each class that the model learns from, at most.
SAMPLE_ROWS = 2000
WINDOW, STRIDE = 96, 72
HIDDEN, FEATURES = 8, 4
#: Texts, and share of the sample, that must hold a word or run of characters before it counts as evidence.
LEAST_TEXTS, LEAST_SHARE = 4, 0.003
#: Lengths of the character runs that count as evidence; they fall into so many buckets.
GRAMS, GRAM_BUCKETS = (3, 5, 8), 1 << 19
PAD = "\0" * (max(GRAMS) - 1)
#: Bounds of what a task holds: words whose inputs it remembers, characters and windows that it works on together.
REMEMBERED, CHARS_AT_A_TIME, ROWS_AT_A_TIME = 100_000, 400_000, 4096
words_of = re.compile(r"\w+").findall


class Model(NamedTuple):
    words: dict[str, float]  # log odds of a toxic text where the word occurs
    grams: np.ndarray  # the same by bucket of character runs
    weights: dict[str, np.ndarray]


def log_odds(counts: np.ndarray, texts: np.ndarray, n_texts: int) -> np.ndarray:
    """How much likelier items are in toxic texts than in clean ones, as a logarithm.

    ``counts`` has occurrences in clean and in toxic texts, its last column
    being the total; ``texts`` says how many texts hold the item.  Values are
    drawn towards 0 by two standard errors, so chance finds count for nothing,
    and are 0 for items in too few texts.
    """
    clean, toxic = counts + 0.5
    odds = np.log(toxic / clean) - np.log(toxic[-1] / clean[-1])
    sure = np.maximum(np.abs(odds) - 2 * np.sqrt(1 / toxic + 1 / clean), 0)
    return np.where(texts >= max(LEAST_TEXTS, LEAST_SHARE * n_texts), np.sign(odds) * np.minimum(sure, 4), 0).astype(np.float32)


def gram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character runs that start at each character, by (length, character), and the words' lengths.

    A mark in front of each word counts as a character, and PAD more end it, so runs tell where a word begins and ends.
    """
    marked = [f"\1{w}{PAD}" for w in words]
    points = np.frombuffer("".join([*marked, PAD]).encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(points) - len(PAD)
    mixed, out = np.zeros(n, np.uint32), []
    for i in range(max(GRAMS)):
        mixed = (mixed ^ points[i:n + i]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        if i + 1 in GRAMS:
            out.append(mixed & np.uint32(GRAM_BUCKETS - 1))
    return np.stack(out), np.fromiter(map(len, marked), np.int64, len(words)) - len(PAD)


def word_features(words: list[str], model: Model) -> np.ndarray:
    """Per word: its own evidence, whether it has any, and the mean and largest of its character runs'."""
    buckets, lengths = gram_buckets(words)
    starts = np.cumsum(lengths + len(PAD)) - lengths - len(PAD)
    evidence = model.grams[buckets].max(0)
    evidence[np.arange(len(PAD)) + (starts + lengths)[:, None]] = 0
    own = np.fromiter((model.words.get(w, np.nan) for w in words), np.float32, len(words))
    return np.stack([np.nan_to_num(own), ~np.isnan(own), np.add.reduceat(evidence, starts) / lengths,
                     np.maximum.reduceat(evidence, starts)], 1).astype(np.float32) / 4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def initial_weights(seed: int = 1) -> dict[str, np.ndarray]:
    rng, h = np.random.default_rng(seed), HIDDEN
    draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
    one_way = lambda d: {f"in_{d}": draw(FEATURES, 3 * h), f"bias_{d}": np.zeros(3 * h, np.float32), f"gate_{d}": draw(h, 2 * h),
                         f"cell_{d}": draw(h, h)}
    return one_way("f") | one_way("b") | {"attend": draw(2 * h), "out": draw(2 * h), "out_bias": np.zeros(1, np.float32)}


def forward(projected: dict[str, np.ndarray], rows: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray],
            trace: dict | None = None) -> np.ndarray:
    """Log odds of each window.  ``projected`` has each word's input to the gates; ``rows`` picks words, (time, window)."""
    steps, n, h = *rows.shape, HIDDEN
    states = np.empty((steps, n, 2 * h), np.float32)
    for d, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
        state = np.zeros((n, h), np.float32)
        for t in order:
            x = projected[d][rows[t]]
            gates = _sigmoid(x[:, :2 * h] + state @ w[f"gate_{d}"])
            update, reset = gates[:, :h], gates[:, h:]
            kept = reset * state
            new = np.tanh(x[:, 2 * h:] + kept @ w[f"cell_{d}"])
            if trace is not None:
                trace[d, t] = state, update, reset, kept, new
            state = state + update * (new - state)
            states[t, :, slice(0, h) if d == "f" else slice(h, None)] = state
    score = np.where(mask, states @ w["attend"], -1e9)
    score = np.exp(score - score.max(0))
    share = score / score.sum(0)
    pooled = np.einsum("tn,tnh->nh", share, states)
    if trace is not None:
        trace["end"] = states, share, pooled
    return pooled @ w["out"] + w["out_bias"][0]


def gradients(features: np.ndarray, rows: np.ndarray, mask: np.ndarray, labels: np.ndarray,
              w: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], float]:
    """Gradient of the mean cross entropy, and its value, by back-propagation through time."""
    trace: dict = {}
    projected = {d: features @ w[f"in_{d}"] + w[f"bias_{d}"] for d in "fb"}
    odds = forward(projected, rows, mask, w, trace)
    loss = float(np.mean(np.logaddexp(0, odds) - labels * odds))
    states, share, pooled = trace["end"]
    g = {k: np.zeros_like(v) for k, v in w.items()}
    d_odds = ((_sigmoid(odds) - labels) / len(labels)).astype(np.float32)
    g["out"], g["out_bias"][0] = d_odds @ pooled, d_odds.sum()
    d_pooled = d_odds[:, None] * w["out"]
    d_share = np.einsum("tnh,nh->tn", states, d_pooled)
    d_score = share * (d_share - (share * d_share).sum(0))
    g["attend"] = np.einsum("tn,tnh->h", d_score, states)
    d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * w["attend"]
    steps, h = len(rows), HIDDEN
    for d, order in (("f", range(steps - 1, -1, -1)), ("b", range(steps))):
        carried = np.zeros((rows.shape[1], h), np.float32)
        for t in order:
            before, update, reset, kept, new = trace[d, t]
            carried = carried + d_states[t, :, slice(0, h) if d == "f" else slice(h, None)]
            d_new = carried * update * (1 - new * new)
            d_kept = d_new @ w[f"cell_{d}"].T
            d_gates = np.concatenate([carried * (new - before) * update * (1 - update), d_kept * before * reset * (1 - reset)], 1)
            d_x = np.concatenate([d_gates, d_new], 1)
            g[f"in_{d}"] += features[rows[t]].T @ d_x
            g[f"bias_{d}"] += d_x.sum(0)
            g[f"gate_{d}"] += before.T @ d_gates
            g[f"cell_{d}"] += kept.T @ d_new
            carried = carried * (1 - update) + d_kept * reset + d_gates @ w[f"gate_{d}"].T
    return g, loss


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts that lie one after the other.

    Returns the text of each window, and word positions and mask by (time, window).
    """
    count = np.maximum(1, -(-(lengths - (WINDOW - STRIDE)) // STRIDE)) * (lengths > 0)
    text = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    ends = np.cumsum(lengths)
    at = (ends - lengths)[text] + nth * STRIDE + np.arange(WINDOW)[:, None]
    mask = at < ends[text]
    return text, np.where(mask, at, 0), mask


def train(texts: list[str], toxic: np.ndarray, steps: int = 200, batch: int = 128, rate: float = 0.02) -> Model:
    """Fits the model to whole texts and their labels.

    A label is about a text, not a window.  A toxic text therefore teaches
    with the window that holds the most evidence, if there is any, and a
    clean text with its worst one and two others.
    """
    cut = [words_of(t.lower()) for t in texts]
    known = {w: i for i, w in enumerate(sorted({w for c in cut for w in c}), 1)}
    of_words, of_grams = np.zeros((2, len(known) + 2), np.int64), np.zeros((2, GRAM_BUCKETS + 1), np.int64)
    with_word, with_gram = np.zeros(len(known) + 2, np.int64), np.zeros(GRAM_BUCKETS + 1, np.int64)
    for words, label in zip(map(set, cut), toxic.tolist()):
        ids = [known[w] for w in words]
        grams, times = np.unique(gram_buckets(list(words))[0], return_counts=True)
        for counts, texts, items, n in ((of_words, with_word, ids, 1), (of_grams, with_gram, grams, times)):
            counts[label, items] += n
            counts[label, -1] += len(words)
            texts[items] += 1
    by_word = log_odds(of_words, with_word, len(cut))
    model = Model({w: float(by_word[i]) for w, i in known.items() if by_word[i]},
                  log_odds(of_grams, with_gram, len(cut))[:-1], initial_weights())
    text, at, mask = windows(np.array([len(c) for c in cut], np.int64))
    if not len(text):
        return model
    features = np.concatenate([np.zeros((1, FEATURES), np.float32), word_features(list(known), model)])
    ids = np.array([known[w] for c in cut for w in c], np.int64)
    rows = np.where(mask, ids[at], 0)
    # Squared, so that a few telling words outweigh many slight hints.
    evidence = (features[rows][:, :, [0, 3]].max(2).clip(0) ** 2).sum(0)
    order = np.lexsort((-evidence, text))
    place = np.arange(len(order)) - np.searchsorted(text[order], text[order])
    labels = toxic[text[order]].astype(np.float32)
    chosen = order[np.where(labels > 0, (place == 0) & (evidence[order] >= 0.5), place < 3)]
    labels = toxic[text[chosen]].astype(np.float32)
    w, rng = model.weights, np.random.default_rng(2)
    mean, square = {k: 0.0 for k in w}, {k: 0.0 for k in w}
    for step in range(1, steps + 1):
        part = rng.integers(0, len(chosen), batch)
        g, _loss = gradients(features, rows[:, chosen[part]], mask[:, chosen[part]], labels[part], w)
        for k in w:  # Adam
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g[k], 0.99 * square[k] + 0.01 * g[k] ** 2
            w[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
    return model


class Scorer:
    def __init__(self, model: Model):
        self.model, self.known, self.inputs = model, {}, None

    def _learn(self, words: list[str]) -> None:
        w = self.model.weights
        x = word_features(words, self.model)
        new = {d: x @ w[f"in_{d}"] + w[f"bias_{d}"] for d in "fb"}
        if not self.known:
            self.inputs = {d: w[f"bias_{d}"][None] for d in "fb"}  # row 0: no word
        self.known.update(zip(words, range(len(self.known) + 1, len(self.known) + len(words) + 1)))
        self.inputs = {d: np.concatenate([self.inputs[d], new[d]]) for d in "fb"}

    def score(self, texts: list[str]) -> np.ndarray:
        """A score between 0 and 1 for each text; 0 for one without words."""
        out, start = np.zeros(len(texts)), 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and (end == start or chars + len(texts[end]) <= CHARS_AT_A_TIME):
                chars += len(texts[end])
                end += 1
            cut = [words_of(t.lower()) for t in texts[start:end]]
            if len(self.known) > REMEMBERED:
                self.known = {}
            new: set[str] = set()
            for c in cut:
                new.update(c)
            if missing := list(new.difference(self.known)):
                self._learn(missing)
            ids = np.fromiter((self.known[w] for c in cut for w in c), np.int64)
            text, at, mask = windows(np.array([len(c) for c in cut], np.int64))
            for i in range(0, len(text), ROWS_AT_A_TIME):
                part = slice(i, i + ROWS_AT_A_TIME)
                odds = forward(self.inputs, np.where(mask[:, part], ids[at[:, part]], 0), mask[:, part], self.model.weights)
                np.maximum.at(out, start + text[part], _sigmoid(odds))
            start = end
        return out


def train_on_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Fits a model to at most ``rows`` labelled documents of each class, drawn by a hash of doc_id.

    ``labels`` has ``doc_id, toxic``; null labels and labels without a document
    are skipped.  With one class only, every score stays near that class.
    """
    drawn = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
             for label in (0, 1)]
    # At most 2 * rows ids, so this broadcast has a fixed bound.
    sample = docs.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("doc_id", "text", "toxic").toPandas()
    sample = sample.sort_values("doc_id")
    return train([t or "" for t in sample["text"]], sample["toxic"].to_numpy(np.int64))


def score_column(spark: SparkSession, text: Column, model: Model) -> Column:
    """Toxicity of a text column between 0 and 1; null and empty texts score 0."""
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with tidy_worker():
            scorer = Scorer(Model(*shared.value))
            for texts in batches:
                yield pd.Series(scorer.score(texts.tolist()))
            del scorer

    return score(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """One document in five is never used to learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all documents with a model learnt from the labels of those that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         score_column(spark, F.col("text"), train_on_sample(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
