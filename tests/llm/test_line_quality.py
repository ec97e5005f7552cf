"""Line labels and word counts against plain counting and an exhaustive search.  All texts are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest

from tidelake.llm import line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "a", "a b c d e f a b c d e\n\nx", "same line here\nsame line here\n \n \nsame line here", "the " * 30,
             "É # $ ü x y 漢字 | <b>&amp;</b>\r\n👩‍👩‍👧 %*", "one two three four five " * 40 + "end.", "x" * 50_000, "\n" * 3000 + "w"]


def counted(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_marks_are_the_likeliest_of_all():
    rng = random.Random(3)
    for _ in range(200):
        scores = [rng.gauss(0, 2) for _ in range(rng.randint(1, 7))]
        moves = [[rng.gauss(0, 1), rng.gauss(0, 1)], [rng.gauss(0, 1), rng.gauss(0, 1)]]
        value = lambda marks: sum(s for s, m in zip(scores, marks) if m) + sum(moves[a][b] for a, b in zip(marks, marks[1:]))
        assert line_quality.label_lines(scores, moves) == list(max(itertools.product((0, 1), repeat=len(scores)), key=value))


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(4)
    lengths = np.array([4, 2, 1])
    scores, moves = rng.normal(size=(4, 3)), rng.normal(size=(2, 2))
    marks = rng.integers(0, 2, (4, 3)) * (np.arange(4)[:, None] < lengths)

    def likelihood(scores, moves):
        total = 0.0
        for i, n in enumerate(lengths):
            value = lambda m: scores[:n, i] @ np.array(m) + sum(moves[a, b] for a, b in zip(m, m[1:]))
            total += value(marks[:n, i]) - np.log(sum(np.exp(value(m)) for m in itertools.product((0, 1), repeat=int(n))))
        return total

    by_score, by_move = line_quality.likelihood_slopes(scores, moves, marks, lengths)
    for array, slopes, args in ((scores, by_score, 0), (moves, by_move, 1)):
        for at in np.ndindex(array.shape):
            moved = array.copy()
            moved[at] += 1e-6
            change = likelihood(*((moved, moves) if args == 0 else (scores, moved))) - likelihood(scores, moves)
            assert change / 1e-6 == pytest.approx(slopes[at], abs=1e-3)


def test_figures_equal_plain_counts(spark):
    rng = random.Random(9)
    texts = ODD_TEXTS + ["".join(rng.choices(["a", "b", " ", "\n", "c ", "#"], k=rng.randint(1, 200))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS quality", "1 AS n_words")
    field = (np.zeros(line_quality.RANGES * len(line_quality.CUTS)), [[0.0, 0.0], [0.0, 0.0]])
    rows = line_quality.judge_documents(docs, field).collect()
    assert len(rows) == len(texts)
    for row in rows:
        q = row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == counted(row.text), row.text
        assert q.base_failed == (q.n_words < 10 or 100 * q.n_repeat_words > 20 * q.n_words) and not (q.base_failed and q.kept)
    assert line_quality.judge_documents(docs.where("false"), field).collect() == []


def test_verdicts_on_documents_it_has_not_seen(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(500)]
    prose = lambda: " ".join(rng.choices(plain, k=rng.randint(15, 60))) + "."
    menu = lambda: " | ".join(w.title() for w in rng.choices(plain, k=rng.randint(8, 20)))
    docs, good = [], []
    for i in range(400):  # good documents have a menu line at times, bad ones a line of prose
        good.append(i % 2)
        docs.append("\n".join((prose if (rng.random() < 0.85) == good[i] else menu)() for _ in range(rng.randint(3, 9))))
    table = spark.createDataFrame(list(enumerate(docs)) + [(1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, g) for i, g in enumerate(good[:300])] + [(1000, 0), (2000, 1), (5, None)], "doc_id long, quality int")
    field = line_quality.train_on_sample(table, labels)
    kept = {r.doc_id: r.quality.kept for r in line_quality.judge_documents(table, field).collect()}
    share = lambda i: sum(len(x.split()) for x in docs[i].split("\n") if "|" not in x) / len([w for w in docs[i].split()])
    clear = [i for i in range(300, 400) if abs(share(i) - 0.5) > 0.1]  # about half is a matter of taste
    assert len(clear) > 80 and np.mean([kept[i] == (share(i) >= 0.5) for i in clear]) > 0.95 and not kept[1000]
