"""Archives, vector search, toxicity and the whole pipeline.  All rows are made up for the tests."""

import base64
import gzip
import hashlib
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidelake.llm import toxicity, vector_search, warc
from tidelake.session import fresh_dir


def test_archives_give_payloads_back(spark):
    pages = {1: "<p>ü</p>", 2: None, 3: "x\r\n\r\ny" * 40_000, 4: "<p>ü</p>", 5: "", 6: "WARC/1.1\r\n\r\n"}
    folder = fresh_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in pages.items()],
                                              "page_id long, url string, html string"), folder)
    rows = {int(r.record_id.split(":")[2]): r for r in warc.read_archives(spark, folder).collect()}
    assert {i: r.record_type for i, r in rows.items()} == {
        1: "response", 2: "response", 3: "response", 4: "revisit", 5: "revisit", 6: "response"}
    for i, html in pages.items():
        payload = (html or "").encode()
        assert rows[i].payload_bytes == len(payload)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert rows[i].record_type == "revisit" or bytes(rows[i].payload) == payload


def test_archives_without_their_last_segment_stop_the_job(spark, tmp_path):
    # A made-up archive: one page in two segments, without transfer framing.
    first = (b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nWARC-Segment-Number: 1\r\nContent-Length: 23\r\n\r\n"
             b"HTTP/1.1 200 OK\r\n\r\nhalf\r\n\r\n")
    last = (b"WARC/1.1\r\nWARC-Type: continuation\r\nWARC-Record-ID: <urn:b>\r\nWARC-Segment-Number: 2\r\n"
            b"WARC-Segment-Origin-ID: <urn:a>\r\nWARC-Segment-Total-Length: 28\r\nContent-Length: 5\r\n\r\n rest\r\n\r\n")
    for name, records in {"whole": first + last, "cut": first}.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc.gz").write_bytes(gzip.compress(records))
    assert [bytes(r.payload) for r in warc.read_archives(spark, str(tmp_path / "whole")).collect()] == [b"half rest"]
    with pytest.raises(Exception, match="record is incomplete: urn:a"):
        warc.read_archives(spark, str(tmp_path / "cut")).collect()


def test_vector_search_finds_what_brute_force_finds(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert {r.query_id for r in found} == set(range(0, 1500, 20))
    exact, hits = vectors.astype(float), 0
    for query in range(0, 1500, 20):
        scores = exact @ exact[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20]
        mine = [r for r in found if r.query_id == query]
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert np.allclose([r.score for r in mine], [scores[r.vec_id] for r in mine])
        hits += len({r.vec_id for r in mine} & set(best.tolist()))
    assert hits / (75 * 20) >= 0.9


@pytest.mark.parametrize("clusters, size", [(10, 240), (5, 1000), (40, 60)])
@pytest.mark.parametrize("unit", [False, True])
def test_searches_find_their_way_into_separate_clusters(clusters, size, unit):
    rng = np.random.default_rng(clusters)
    points = (np.repeat(rng.normal(size=(clusters, 32)) * 4, size, 0) + rng.normal(size=(clusters * size, 32))).astype(np.float32)
    if unit:
        points /= np.linalg.norm(points, axis=1, keepdims=True)
    edges, entries = vector_search.build_graph(points)
    queries = points[::20]
    met = vector_search.beam_search(points, edges, entries, queries, vector_search.BEAM)[:, :20]
    best = np.argsort(-(queries @ points.T), axis=1)[:, :20]
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(met.tolist(), best.tolist())]) >= 0.9


def test_vector_search_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest_vectors(table, F.lit(True)).collect() == []


def test_toxicity_on_texts_it_has_not_seen():
    rng = random.Random(8)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randint(3, 7))) for _ in range(400)]

    def text(toxic):
        words = rng.choices(plain, k=rng.randint(20, 300))
        for _ in range(4 * toxic):  # invented insults with varying ends
            words[rng.randrange(len(words))] = "zgrubb" + rng.choice(["", "er", "ing", "y", "zo"])
        return " ".join(words)

    labels = np.array([i % 4 == 0 for i in range(600)], np.int64)
    texts = [text(int(label)) for label in labels]
    scores = toxicity.Scorer(toxicity.train(texts[:400], labels[:400])).score(texts[400:] + [""])
    assert ((scores[:-1] >= 0.5) == labels[400:]).mean() > 0.95
    assert scores[-1] < 0.5


def test_pipeline_runs_on_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    known = {r.doc_id for r in docs.select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, odd_dir).collect()
    assert rows and {r.doc_id for r in rows} <= known
    assert all(r.lossless and r.n_tokens == len(r.token_ids) // 4 for r in rows)


def test_scoring_many_different_words_takes_bounded_memory():
    model = toxicity.train(["an idiot", "kind"] * 20, np.array([1, 0] * 20))
    texts = [" ".join(f"w{i}x{j}" for j in range(500)) for i in range(500)]
    tracemalloc.start()
    try:
        scores = toxicity.Scorer(model).score(texts)
        _now, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.allclose(scores[::50], [toxicity.Scorer(model).score([t])[0] for t in texts[::50]])
    assert peak < 100 << 20
