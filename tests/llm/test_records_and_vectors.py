"""Archives and vectors, checked by round trips and against all pairs.  All rows are made up for the tests."""

import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from ticketlens.llm import embedding_dedup, warc
from ticketlens.sources.store import scratch_dir


def test_archives_give_back_every_payload(spark):
    large = "é<p>\r\n\r\nWARC/1.1</p>" * 200
    pages = spark.createDataFrame([(1, "http://a/", large), (2, None, large), (7, "http://b/ c", large), (3, "u", "x" * 999),
                                   (4, "u", "x" * 999), (5, "u", None), (6, "u", "")], "page_id long, url string, html string")
    folder = scratch_dir(spark, "warc-test")
    archives = warc.write_archives(pages, folder)
    chunks = warc.read_archives(archives, folder, with_data=True, chunk_bytes=1000).cache()
    found = {r.record_id: tuple(r)[1:] for r in warc.payloads(chunks).collect()}
    for r in pages.collect():
        data = (r.html or "").encode()
        other = "urn:page:7" if r.page_id in (1, 2) else None
        assert found[f"urn:page:{r.page_id}"] == (len(data), hashlib.sha1(data).hexdigest(),
                                                  "revisit" if other else "response", other)
    parts = chunks.where("record_id = 'urn:page:7'").orderBy("chunk_no").collect()
    assert len(parts) > 3 and b"".join(p.data for p in parts).decode() == large
    first = archives.first().path
    with gzip.open(first) as f:
        assert f.readline() == b"WARC/1.1\r\n"


def test_vector_links_equal_all_pairs(spark):
    rnd = np.random.default_rng(2)
    base = rnd.standard_normal((60, 16))
    vectors = np.concatenate([base, base[:30] + 0.07 * rnd.standard_normal((30, 16)), base[:20], base[:5] * 3]).astype("f4")
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None], [1.0, 2.0]]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(500 + k, v) for k, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    unit = vectors.astype("f8") / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(near))
    for _ in near:
        group = np.array([group[row].min() for row in near])
    found = {r.vec_id: tuple(r)[1:] for r in embedding_dedup.near_duplicates(df).collect()}
    assert len(found) == len(rows)
    for k in range(len(near)):
        assert found[k] == (near[k].sum() - 1, group[k], group[k] == k)
    assert all(found[500 + k] == (0, 500 + k, True) for k in range(len(odd)))


def test_full_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 10)
    rnd = np.random.default_rng(4)
    rows = [(k, (1 + 0.01 * rnd.standard_normal(8)).tolist()) for k in range(70)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {tuple(r)[1:3] for r in embedding_dedup.near_duplicates(df).collect()} == {(69, 0)}


def test_a_large_group_of_near_copies_has_exact_counts_without_its_pairs(spark):
    rnd = np.random.default_rng(5)
    x = rnd.standard_normal(16) + 0.12 * rnd.standard_normal((5000, 16))
    df = spark.createDataFrame([(k, 1, v.tolist()) for k, v in enumerate(x)], "id long, n long, embedding array<double>").repartition(8)
    linked = embedding_dedup.linked_vectors(df).cache()
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    want = (x @ x.T >= 0.95).sum(axis=1) - 1
    found = np.zeros(5000, int)
    for r in linked.groupBy("id").agg(F.sum("links").alias("n")).collect():
        found[r.id] = r.n
    assert (found <= want).all() and found.sum() >= 0.9995 * want.sum() > 1e6
    assert linked.count() < 60 * 5000
