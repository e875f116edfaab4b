"""Nearest neighbours: recall against brute force, exact scores, ties and odd vectors."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tidewell.llm import jobs, neighbours


def plain_nearest(ids, vectors, query_ids, near=5):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    place = {i: n for n, i in enumerate(ids)}
    for query in query_ids:
        scores = units @ units[place[query]]
        order = sorted((-round(s, 12), i) for s, i in zip(scores, ids) if i != query)[:near]
        yield query, [i for _, i in order], [-s for s, _ in order]


def test_recall_and_exact_scores(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "embeddings.parquet")).toPandas()
    ids, vectors = rows.vec_id.tolist(), np.array(rows.embedding.tolist(), np.float64)
    found = jobs.embedding_neighbours(spark, sf_small).toPandas()
    queries = [i for i in ids if i % 50 == 0]
    assert sorted(found.query_id.unique()) == queries
    hits = 0
    place = {i: n for n, i in enumerate(ids)}
    for query, near, _ in plain_nearest(ids, vectors, queries):
        own = found[found.query_id == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and query not in own.vec_id.tolist()
        assert own.score.is_monotonic_decreasing
        a, b = vectors[place[query]], vectors[[place[i] for i in own.vec_id]]
        exact = b @ a / (np.linalg.norm(a) * np.linalg.norm(b, axis=1))
        assert np.allclose(own.score, exact, rtol=0, atol=1e-12)
        hits += len(set(near) & set(own.vec_id))
    assert hits >= 0.9 * 5 * len(queries)


def test_vectors_without_clusters_are_found_exactly(spark, tmp_path):
    vectors = np.random.default_rng(5).normal(size=(30_000, 64)).astype(np.float32)
    ids = list(range(len(vectors)))
    pq.write_table(pa.table({"vec_id": ids, "embedding": list(vectors)}), tmp_path / "embeddings.parquet")
    found = jobs.embedding_neighbours(spark, str(tmp_path)).orderBy("query_id", "rank").toPandas()
    found = found.groupby("query_id").vec_id.agg(list).to_dict()
    vectors = vectors.astype(np.float64)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = units[::50] @ units.T
    cosines[np.arange(len(cosines)), ids[::50]] = -1
    assert found == {50 * i: np.argsort(-row)[:5].tolist() for i, row in enumerate(cosines)}


def test_repeated_rows_count_once(spark):
    draw = np.random.default_rng(6)
    rows = [(i, draw.normal(size=8).tolist()) for i in range(40)]
    schema = "vec_id long, embedding array<double>"
    once = neighbours.nearest(spark.createDataFrame(rows, schema)).orderBy("query_id", "rank").collect()
    often = neighbours.nearest(spark.createDataFrame(rows * 7, schema)).orderBy("query_id", "rank").collect()
    assert len(once) == 200 and often == once


def test_ties_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(20, 0, -1)]
    rows += [(0, [1.0, 2.0, 3.5]), (30, None), (31, [0.0, 0.0, 0.0]), (32, [1.0, None, 2.0]),
             (33, [nan, 1.0, 1.0]), (34, [inf, 1.0, 1.0]), (None, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, leaf string")
    asked = table.where("vec_id in (0, 20, 30, 31)")
    found = neighbours.nearest(table, asked, chunk=4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(q, i) for q in (0, 20) for i in range(1, 6)]


def test_only_vectors_of_odd_length_are_left_out(spark):
    rows = [(100, [0.0]), (101, [1.0]), (102, []), *((i, [1.0, float(i)]) for i in range(8)), (103, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").coalesce(1)
    found = neighbours.nearest(table, near=7).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(a, b) for a in range(8) for b in range(8) if a != b}


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert neighbours.nearest(spark.createDataFrame([], schema)).count() == 0
    assert neighbours.nearest(spark.createDataFrame([(1, [0.0])], schema)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], schema)
    assert {(r.query_id, r.vec_id, r.score) for r in neighbours.nearest(two).collect()} == {(1, 2, 0.0), (2, 1, 0.0)}
