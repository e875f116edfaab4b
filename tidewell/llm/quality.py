"""Text quality by positive-unlabelled learning.

Good texts are known (trusted positives); web text is a mix of good and bad
without labels.  A linear model over the texture of a text is fitted by
minimising the non-negative unbiased risk: the loss of unlabelled text taken as
bad, less what the good share of it contributes, kept from going below zero.
That share is the class prior.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.frames import SCAN_BYTES, in_pieces, joined, map_texts, pick, text_bytes

CLASSES = 32
FEATURES = CLASSES * CLASSES

# Rows that the model is fitted on: so many trusted positives, and so many
# unlabelled texts, at most.
SAMPLE_POSITIVE = 3000
SAMPLE_UNLABELLED = 4000


def _byte_classes() -> np.ndarray:
    """A class from 0 to 31 for each byte: letters by case, digits, spaces, and each mark."""
    classes = np.zeros(256, np.uint8)
    classes[ord("a"):ord("z") + 1] = 1
    classes[ord("A"):ord("Z") + 1] = 2
    classes[ord("0"):ord("9") + 1] = 3
    classes[ord(" ")], classes[ord("\n")], classes[ord("\t")] = 4, 5, 6
    classes[128:] = 7
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    for i, mark in enumerate(marks):
        classes[mark] = 8 + i % 24
    return classes


BYTE_CLASSES = _byte_classes()


def texture(texts: list[bytes]) -> np.ndarray:
    """How often each class of character follows each other one: a row for each text.

    Rows hold square roots of shares, so that their length is one.
    """
    data, starts = joined(texts, b"\n")
    codes = np.concatenate([BYTE_CLASSES[[10]], BYTE_CLASSES[data]])
    counts = np.zeros(len(texts) * FEATURES, np.int64)
    for at in range(0, len(data), SCAN_BYTES):
        stop = min(at + SCAN_BYTES, len(data))
        first = np.searchsorted(starts, at, side="right") - 1
        last = np.searchsorted(starts, stop, side="left")
        edges = np.clip(starts[first:last + 1], at, stop)
        doc = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        pairs = codes[at:stop].astype(np.int64) * CLASSES + codes[at + 1:stop + 1]
        size = (len(edges) - 1) * FEATURES
        counts[first * FEATURES:first * FEATURES + size] += np.bincount(
            doc * FEATURES + pairs, minlength=size)
    counts = counts.reshape(len(texts), FEATURES)
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))).astype(np.float32)


def _textures(texts: list[bytes]):
    for first, last in in_pieces(texts, most=500):
        yield first, last, texture(texts[first:last])


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
        rate: float = 0.3, decay: float = 1e-5) -> np.ndarray:
    """Weights of a linear model (the bias last) that minimise the non-negative risk.

    Follows the gradient with Adam.  Where the estimated risk on bad text is
    negative, the step goes against it, as the non-negative estimator asks.
    """
    p = np.hstack([positive, np.ones((len(positive), 1), np.float32)])
    u = np.hstack([unlabelled, np.ones((len(unlabelled), 1), np.float32)])
    weights = np.zeros(p.shape[1], np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        fp, fu = p @ weights, u @ weights
        good_p, good_u = 1 / (1 + np.exp(-fp)), 1 / (1 + np.exp(-fu))
        # Logistic loss: log(1 + e^-f) for good, log(1 + e^f) for bad.
        bad_risk = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        of_bad = u.T @ good_u / len(u) - prior * (p.T @ good_p) / len(p)
        of_good = prior * (p.T @ (good_p - 1)) / len(p)
        gradient = -of_bad if bad_risk < 0 else of_good + of_bad
        gradient = gradient + decay * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, learn: Column | None = None,
                prior: float | None = None, id_col: str = "doc_id", text_col: str = "text",
                label_id_col: str = "doc_id", label_col: str = "quality",
                sample_positive: int = SAMPLE_POSITIVE,
                sample_unlabelled: int = SAMPLE_UNLABELLED) -> np.ndarray:
    """The weights of a quality model, fitted on a bounded sample in hash order.

    ``learn`` (a condition on ``doc_id``) limits the rows that the model learns
    from.  ``prior`` is the share of good text; without it, it is estimated as
    the share of label 1 among the labelled rows learned from.  Of rows that share
    an id, the sample has one.  Without trusted positives or unlabelled text,
    every text will score the prior, or 0.5.
    """
    source = pick(docs, doc_id=id_col, text=text_col)
    known = (pick(labels, doc_id=label_id_col, label=label_col)
             .where("doc_id is not null and label is not null")
             .groupBy("doc_id").agg(F.min("label").alias("label")))
    if learn is not None:
        known = known.where(learn)
    if prior is None:
        share = known.agg(F.avg(F.col("label").cast("double"))).first()[0]
        prior = 0.5 if share is None else share
    order = F.xxhash64("doc_id")
    trusted = known.where("label = 1").orderBy(order, "doc_id").limit(sample_positive)
    web = source.select("doc_id").where("doc_id is not null")
    if learn is not None:
        web = web.where(learn)
    web = web.orderBy(order, "doc_id").limit(sample_unlabelled)
    # At most sample_positive + sample_unlabelled ids: small enough to broadcast.
    chosen = (trusted.select("doc_id", F.lit(True).alias("trusted"))
              .unionAll(web.select("doc_id", F.lit(False).alias("trusted")))).distinct()

    def textures(batch):
        for first, last, rows in _textures(text_bytes(batch.column(2))):
            yield {"doc_id": batch.column(0)[first:last], "trusted": batch.column(1)[first:last],
                   "texture": [row.tobytes() for row in rows]}

    sample = (map_texts(source.join(F.broadcast(chosen), "doc_id").select("doc_id", "trusted", "text"),
                        f"doc_id {dict(source.dtypes)['doc_id']}, trusted boolean, texture binary", textures)
              .groupBy("doc_id", "trusted").agg(F.min("texture").alias("texture"))
              .toPandas().sort_values(["trusted", "doc_id"]))
    rows = (np.frombuffer(b"".join(sample["texture"]), np.float32).reshape(-1, FEATURES)
            if len(sample) else np.empty((0, FEATURES), np.float32))
    is_trusted = sample["trusted"].to_numpy(bool)
    if is_trusted.any() and not is_trusted.all():
        return fit(rows[is_trusted], rows[~is_trusted], prior)
    weights = np.zeros(FEATURES + 1, np.float32)
    share = min(max(prior, 1e-6), 1 - 1e-6)
    weights[-1] = np.log(share / (1 - share))
    return weights


def _scores(column: pa.Array, weights: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Scores of consecutive ranges of texts."""
    for first, last, found in _textures(text_bytes(column)):
        yield first, last, 1 / (1 + np.exp(-(found.astype(np.float64) @ weights[:-1] + weights[-1])))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """A score from 0 to 1 for each text, higher for better: ``doc_id, score, predicted``.

    ``options`` are those of :func:`fit_quality`.  Every text is scored, whole.  Null
    and empty texts get the score of a text without texture.
    """
    source = pick(docs, doc_id=id_col, text=text_col)
    weights = fit_quality(docs, labels, id_col=id_col, text_col=text_col, **options)

    def scores(batch):
        for first, last, values in _scores(batch.column(1), weights):
            yield {"doc_id": batch.column(0)[first:last], "score": values,
                   "predicted": (values >= 0.5).astype(np.int32)}

    return map_texts(source, f"doc_id {dict(source.dtypes)['doc_id']}, score double, predicted int",
                     scores)


def keep_good(docs: DataFrame, labels: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, with all their columns.

    Each row is judged by its own text as it passes, so ids may repeat or be missing.
    ``options`` are those of :func:`fit_quality`.
    """
    weights = fit_quality(docs, labels, text_col=text_col, **options)
    place = docs.columns.index(text_col)
    rows = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = np.concatenate([values for *_, values in _scores(batch.column(place), weights)])
                yield batch.filter(pa.array(scores >= 0.5))

    return rows.mapInArrow(good, rows.schema).toDF(*docs.columns)
