"""Alignment against the public libraries and plain set operations.  All texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np

from tidelake.llm import token_alignment

ODD_TEXTS = [None, "", " ", "a", "Hello  world, it's 2024!", "ééé 漢字かな 👩‍👩‍👧 ​", "<s> </s> <unk> <|endoftext|> <0x41>", "▁ marks", "x" * 3000,
             " a b", "a b ", "a\n b \nc  d \u0085 e", "\n\n\t ", "ab" * 700 + " " * 90, "tab\tand\r\nline\x00end", "Ünïcödé wörds " * 20,
             "\x1c \x1d x \x1f", "I'll we're don't 's", "1234567 12 3", "!!! ... ?! $%&", "a b ", "Hello world"]


def plainly(text, a, b, b_tokens):
    """Ids of both vocabularies in groups, found by comparing sets of ends."""
    if not text:
        return []
    in_a, in_b = a.encode(" " + text, add_special_tokens=False), b.encode(text)
    whole = (" " + text).encode()
    # Byte-level tokens are written in stand-in characters, one for each byte.
    a_ends = np.cumsum([len(t) for t in in_a.tokens]).tolist()
    if a_ends[-1] != len(whole) or b"".join(b_tokens[i] for i in in_b) != whole:
        return []
    b_ends = np.cumsum([len(b_tokens[i]) for i in in_b]).tolist()
    groups, i, j = [], 0, 0
    for end in sorted(set(a_ends) & set(b_ends)):
        i2, j2 = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append((in_a.ids[i:i2], in_b[j:j2]))
        i, j = i2, j2
    return groups


def test_alignment_equals_the_public_libraries(spark):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    path = os.path.join(folder, token_alignment.MODEL_FILE)
    b, b_tokens = sentencepiece.SentencePieceProcessor(model_file=path), token_alignment.model_tokens(path)
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choices(["a", "the", "ing", " ", " ", "\n", "é", ".", "7", "\t", "'s"], k=rng.randint(1, 60))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS links", "'y' AS n_a")
    column, pairs = token_alignment.align_column(spark, docs["text"])
    table = docs.select("doc_id", column.alias("found")).select("doc_id", "found.*")
    counts = token_alignment.pair_counts(table, pairs)
    rows = table.withColumn("s", token_alignment.link_strength(spark, table["links"], pairs, counts)).collect()
    groups = {i: plainly(t, a, b, b_tokens) for i, t in enumerate(texts)}
    linked = Counter((x[-1], y[-1]) for g in groups.values() for x, y in g)
    most = defaultdict(int)
    for (_, y), n in linked.items():
        most[y] = max(most[y], n)
    assert len(rows) == len(texts)
    for row in rows:
        expected = groups[row.doc_id]
        assert row.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in expected), texts[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups) == (sum(len(x) for x, _ in expected), sum(len(y) for _, y in expected), len(expected))
        assert row.s.n_best == sum(linked[x[-1], y[-1]] == most[y[-1]] for x, y in expected)
        assert row.s.count_sum == sum(linked[x[-1], y[-1]] for x, y in expected)
    assert sum(map(bool, groups.values())) > 150
    assert token_alignment.pair_counts(table.where("false"), pairs).sum() == 0


def test_merge_finds_all_common_values():
    rng = np.random.default_rng(2)
    for size in (1, 5, 64, 700):
        for piece in (1, 2, 3, 64):
            a, b = (np.unique(rng.integers(0, 2 * size, rng.integers(0, size + 1))) for _ in range(2))
            at_a, at_b = token_alignment.common_ends(a, b, piece)
            assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def test_remembered_words_do_not_change_results():
    folder = os.environ["TOKENIZER_DIR"]
    model = os.path.join(folder, token_alignment.MODEL_FILE)
    a_tokens = token_alignment.read_ranks(os.path.join(folder, token_alignment.RANK_FILE))
    b_tokens = token_alignment.model_tokens(model)
    with open(model, "rb") as file:
        proto = file.read()
    fresh = lambda: token_alignment.Aligner(a_tokens, proto, b_tokens, token_alignment.possible_pairs(a_tokens, b_tokens))
    texts = ["\nfoo", "a \nfoo", "foo", "foo\n b", "b", " b", "a  b", " "]
    used = fresh()
    assert [list(used.align([t])) for t in texts] == [list(fresh().align([t])) for t in texts]
