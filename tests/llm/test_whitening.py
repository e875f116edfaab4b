"""Whitening: rank-one updates and results against a plain eigendecomposition; odd vectors."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tidewell.llm import jobs, whitening


@pytest.mark.parametrize("vectors", [
    np.floor(np.random.default_rng(1).normal(size=(150, 12)) * 40),
    np.random.default_rng(2).integers(-9, 9, (60, 3)) @ np.random.default_rng(3).integers(-9, 9, (3, 8)),
    np.random.default_rng(4).integers(0, 2, (80, 6)),
    np.eye(5) * 7, np.ones((4, 3)),
], ids=["generic", "three directions", "equal eigenvalues", "one each", "copies"])
def test_spectrum_follows_the_scatter_matrix(vectors):
    parts = [whitening.Spectrum(vectors.shape[1]) for _ in range(3)]
    for i, vector in enumerate(vectors.astype(float)):
        parts[min(i % 4, 2)].add(vector)
    whole = parts[0].combine(parts[1]).combine(parts[2])
    away = vectors - vectors.mean(axis=0)
    scatter = away.T @ away
    size = max(np.abs(scatter).max(), 1)
    assert whole.count == len(vectors) and np.allclose(whole.mean, vectors.mean(axis=0))
    assert np.abs(whole.axes.T @ whole.axes - np.eye(len(scatter))).max() < 1e-12
    assert np.abs(whole.axes * whole.values @ whole.axes.T - scatter).max() < 1e-9 * size


def test_whitened_embeddings_match_a_plain_decomposition(spark, sf_small):
    rows = spark.read.parquet(os.path.join(sf_small, "embeddings.parquet")).toPandas()
    x = np.floor(np.array(rows.embedding.tolist(), np.float64) * 256).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    found = jobs.whitened_embeddings(spark, sf_small).toPandas()
    assert len(found) == 4 * len(rows) and set(found.n) == {n}
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    for component in range(1, 5):
        own = found[found.component == component].set_index("vec_id").loc[rows.vec_id]
        value = values[-component]
        expected = (x - sums / n) @ axes[:, -component] / np.sqrt(value)
        assert min(np.abs(own.whitened - expected).max(), np.abs(own.whitened + expected).max()) < 1e-9
        assert np.allclose(own.explained, value / values.sum(), rtol=1e-9)
        assert own.deviation.tolist() == ((n * x - sums) ** 2).sum(axis=1).tolist()


def test_many_partitions_are_combined_level_by_level(spark):
    drawn = np.random.default_rng(5).normal(size=(120, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(drawn)], "vec_id long, embedding array<double>")
    kept = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        many = whitening.whiten(table).orderBy("vec_id", "component").toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", kept[0])
        spark.conf.set("spark.sql.shuffle.partitions", kept[1])
    few = whitening.whiten(table.coalesce(1)).orderBy("vec_id", "component").toPandas()
    assert np.allclose(many.whitened.abs(), few.whitened.abs()) and np.allclose(many.explained, few.explained)


def test_odd_vectors_repeats_and_wide_numbers(spark):
    nan, inf = float("nan"), float("inf")
    good = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [0.0, 2.0]), (4, [-3.0, 3e6])]
    bad = [(5, None), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0, 2.0, 3.0]), (10, [])]
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in good + bad],
                                  "vec_id long, embedding array<double>, n int, X string")
    found = whitening.whiten(table).toPandas()
    assert sorted(found.vec_id.fillna(0)) == [0, 0, 1, 1, 1, 1, 4, 4] and set(found.n) == {3}
    whole = [(256, 0), (0, 512), (-768, 256 * 3 * 10 ** 6)]
    sums = [sum(v[i] for v in whole) for i in range(2)]
    assert {int(d) for d in found.deviation} == {sum((3 * v[i] - sums[i]) ** 2 for i in range(2)) for v in whole}
    assert whitening.whiten(table.where("vec_id = 1")).count() == 0
    assert whitening.whiten(table.where("vec_id > 4 and vec_id != 9")).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
