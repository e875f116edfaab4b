"""The quality model: held-out accuracy, and defined scores for odd input."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tidewell.llm import jobs, quality


def test_held_out_accuracy(spark, sf_small):
    scores = jobs.document_quality(spark, sf_small)
    labels = spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    judged = scores.where("held_out").join(labels, "doc_id").toPandas()
    right = (judged.predicted == judged.quality)
    assert len(judged) > 80 and right.mean() > 0.95
    assert right[judged.quality == 1].mean() > 0.97
    assert scores.count() == spark.read.parquet(os.path.join(sf_small, "documents.parquet")).count()


def test_texture_in_parts_equals_whole(monkeypatch):
    texts = [b"", b"Ab 1!", b"x" * 50, b"\xc3\xa9, ok\n\n", b""]
    whole = quality.texture(texts)
    monkeypatch.setattr(quality, "SCAN_BYTES", 7)
    assert np.array_equal(whole, quality.texture(texts))


def test_odd_input_has_defined_scores(spark):
    docs = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0), (2, "a b", 0.0), (None, "c", 0.0)],
                                 "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    labels = spark.createDataFrame([(2, 1), (2, 1), (None, 0), (1, None)], "doc_id long, quality int")
    scores = quality.score_quality(docs, labels)
    assert scores.count() == 4 and scores.where(F.col("score").between(0, 1)).count() == 4
    assert quality.score_quality(docs.limit(0), labels).count() == 0
