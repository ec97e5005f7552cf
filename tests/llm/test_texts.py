"""Operators on texts, against brute force, public tokenizers and round trips.  All texts are made up for the tests."""

import base64
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tidelake.llm import byte_bpe, exact_dedup, line_dedup, mixing, near_dedup, passage_dedup, token_counts

ODD_TEXTS = [None, "", " ", "\n\n\t ", "a", "Hello  world, it's 2024!", "ééé 漢字かな 👩‍👩‍👧 ​", "<s> </s> <unk> ▁▁ <|endoftext|>",
             "x" * 3000, "ab" * 700 + " " * 900, "tab\tand\r\nline\x00end", "Ünïcödé wörds " * 200, " leading and trailing  "]
SCHEMA = "doc_id long, text string, source string, n_tokens string, component_id string, runs string, row string"


def documents(spark, texts, sources=("a",)):
    """Rows with further columns whose names results or helpers use as well."""
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "x", "y", "z", "r") for i, t in enumerate(texts)], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def test_byte_bpe_equals_the_public_encoder_and_decodes(spark):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(documents(spark, ODD_TEXTS))
    rows = encoded.withColumn("decoded", byte_bpe.decode_column(spark, encoded["token_ids"])).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == public.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_token_counts_equal_the_public_library_at_the_whole_text(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE))
    rows = token_counts.count_tokens(documents(spark, ODD_TEXTS), limit=50).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {i: len(model.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}
    cut = {r.doc_id: r.chars_within_limit for r in rows}
    assert all(len(model.encode((t or "")[:cut[i]])) <= 50 for i, t in enumerate(ODD_TEXTS))


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_copies(spark, keep):
    texts = [*ODD_TEXTS, "same", "same", "same ", None, "a"]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_copies(documents(spark, texts), keep).collect()}
    pick = max if keep == "largest" else min
    assert got == {i: (pick(g), len(g), i == pick(g)) for g in groups.values() for i in g}


def shingles(text):
    words = [w for w in (text or "").lower().replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " \n", "two words", "TWO  words", "two wards"]
    for _ in range(25):
        words = prose(rng, 120).split()
        texts.append(" ".join(words))
        for changed in (1, 2, 3, 4, 12):
            copy = list(words)
            for at in rng.sample(range(120), changed):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = near_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_repeated_line_runs_are_cut_once(spark):
    rng = random.Random(5)
    shared = [prose(rng, 12) for _ in range(5)]
    own = [prose(rng, 12) for _ in range(4)]
    texts = ["\n".join([own[0], *shared]), "\n".join([own[1], *shared, own[2]]), "\n".join(shared[1:4]), None, "", own[3], "ok\nok\nok"]
    runs = {(r.doc_id, r.at, r.n_lines, r.first_doc_id, r.first_at)
            for r in line_dedup.repeated_runs(documents(spark, texts)).collect()}
    assert runs == {(1, 1, 5, 0, 1), (2, 0, 3, 0, 2), (6, 1, 2, 6, 0)}
    cut = line_dedup.without_repeated_runs(documents(spark, texts))
    assert cut.columns == documents(spark, []).columns
    assert {r.doc_id: r.text for r in cut.collect()} == {
        0: texts[0], 1: f"{own[1]}\n{own[2]}", 2: "", 3: None, 4: "", 5: own[3], 6: texts[6]}
    left = line_dedup.without_repeated_runs(documents(spark, texts), keep_emptied=False)
    assert {r.doc_id for r in left.collect()} == {0, 1, 3, 4, 5, 6}


def test_short_repeated_lines_are_reported_and_cut_where_common(spark):
    rng = random.Random(7)
    own = [prose(rng, 12) for _ in range(16)]
    texts = [f"{own[2 * i]}\nAll rights reserved.\n{own[2 * i + 1]}" + "\nSee below." * (i < 2) for i in range(8)]
    runs = {(r.doc_id, r.at, r.n_lines, r.n_words, r.first_doc_id, r.first_at)
            for r in line_dedup.repeated_runs(documents(spark, texts)).collect()}
    assert runs == {(i, 1, 1, 3, 0, 1) for i in range(1, 8)} | {(1, 3, 1, 2, 0, 3)}
    cut = {r.doc_id: r.text for r in line_dedup.without_repeated_runs(documents(spark, texts)).collect()}
    assert cut == {0: texts[0]} | {i: texts[i].replace("All rights reserved.\n", "") for i in range(1, 8)}


def test_lines_agree_but_for_any_white_space_at_their_ends(spark):
    shared = ["one made up line", "and a second one", "and the last of three"]
    texts = ["\n".join(shared), "\r\n".join(shared), "\t\n\u00a0".join(shared) + "\u3000", "\r\n".join([*shared, "own", ""])]
    runs = {(r.doc_id, r.at, r.n_lines, r.first_doc_id) for r in line_dedup.repeated_runs(documents(spark, texts)).collect()}
    assert runs == {(1, 0, 3, 0), (2, 0, 3, 0), (3, 0, 3, 0)}
    cut = line_dedup.without_repeated_runs(documents(spark, texts), keep_emptied=False)
    assert {r.doc_id: r.text for r in cut.collect()} == {0: texts[0], 3: "own\r\n"}


def test_repeated_passages_keep_offsets(spark):
    passage = "This made up sentence stands in two places."
    texts = [f"First. {passage}", f"{passage} More text follows here.", None, "", "Short one."]
    found = passage_dedup.repeated_units(documents(spark, texts)).collect()
    assert [(r.doc_id, texts[r.doc_id][r.start:r.end], r.first_doc_id, r.first_start) for r in found] == [(1, passage, 0, 7)]


def test_passages_of_short_units_are_found_whole(spark):
    passage = "Stop! Look. Listen!\nThen go on. Wait. Now you may walk over there slowly. Done."
    texts = [f"Own start. {passage} Own end.", f"Another text.\n{passage.upper()}\nAnd more.", "Done. Wait. Stop! Look. Then go on.",
             "Tick. Tock. " * 6]
    docs = documents(spark, texts)
    found = {(r.doc_id, texts[r.doc_id][r.start:r.end], r.first_doc_id, r.first_start) for r in passage_dedup.repeated_units(docs).collect()}
    assert {f for f in found if f[0] < 3} == {(1, passage.upper(), 0, 11)}
    assert all(texts[first][at:at + len(text)].lower() == text.lower() for _, text, first, at in found)
    left = {r.doc_id: r.text for r in passage_dedup.without_repeats(docs).collect()}
    assert left == {0: texts[0], 1: "Another text.\n\nAnd more.", 2: texts[2], 3: "Tick. Tock.  "}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    texts = [None, "", *[prose(rng, rng.randint(1, 30)) for _ in range(3000)]]
    docs = documents(spark, texts, ("big", "big", "big", "big", "mid", "mid", "small", None))
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts) and all(0 <= r.taken <= 3 * r.size for r in rows)
    sizes = {r.doc_id: r for r in rows}
    taken, target = defaultdict(int), {}
    for r in docs.select("doc_id", "source").collect():
        taken[r.source] += sizes[r.doc_id].taken
        target[r.source] = sizes[r.doc_id].target
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1
    mixed = {(r.doc_id): r["count"] for r in mixing.mixed_documents(docs).groupBy("doc_id").count().collect()}
    assert mixed == {r.doc_id: r.repeats for r in rows if r.repeats}


@pytest.mark.parametrize("operator", [byte_bpe.encode_documents, token_counts.count_tokens, exact_dedup.exact_copies,
                                      near_dedup.near_duplicates, line_dedup.repeated_runs, passage_dedup.repeated_units,
                                      mixing.mix_sources, mixing.mixed_documents])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, [])).collect() == []
