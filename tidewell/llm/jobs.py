"""The corpus operators applied to a folder of tables: ``job(spark, data_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``,
``benchmark``, ``pages`` and ``embeddings`` as Parquet.  Every job reads its
whole tables and returns one compact row for each input row, with digests in
place of long results, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import (
    bpe_codec,
    decontaminate,
    divergence,
    language,
    neighbours,
    personal_data,
    quality,
    repeats,
    secrets,
    simhash,
    token_counts,
    urls,
    whitening,
)
from tidewell.session import prepare

# Rows are dealt into folds by the checksum of their id, written as text; a model
# learns from all folds but one and is judged on that one.
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
# What the crawl takes and leaves, by host and start of the path.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
             ("allow", "org/fr/"))
BYTE_BPE = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, or in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_BPE)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two folds in three."""
    fold = held_out("doc_id", QUALITY_FOLDS, QUALITY_HELD_OUT)
    scores = quality.score_quality(table(spark, data_dir, "documents"),
                                   table(spark, data_dir, "labels"), learn=~fold)
    return scores.select("doc_id", fold.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three folds in four."""
    fold = held_out("doc_id", LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)
    found = language.identify_languages(table(spark, data_dir, "documents"), learn=~fold)
    return found.select("doc_id", fold.alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take every crawled page, by rules and by the templates of its host's paths."""
    return urls.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, searched among all."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of certain finds, and all spans."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(personal_data.KINDS)],
                        F.sha2(listed("certain"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten-word passages of the benchmark."""
    return decontaminate.find_benchmark_words(table(spark, data_dir, "documents"),
                                              table(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 200-byte strings that occur twice in the corpus."""
    kept = repeats.remove_repeats(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash over four-word shingles and its near-duplicate group."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a 1,024-token context."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary_path())


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of the ids and of the text."""
    return bpe_codec.round_trip(table(spark, data_dir, "documents"), vocabulary_path())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first four whitened directions.

    The exact deviation is NULL where a long can't hold it.
    """
    return (whitening.whiten(table(spark, data_dir, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("long")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those of fixed form, and all spans."""
    found = secrets.find_secrets(table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, secrets.KINDS))
    random_kind = secrets.KINDS.index("entropy")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    fixed = F.filter("spans", lambda s: s["kind"] != random_kind)
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(secrets.KINDS)],
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's word use is from other sources' and from its language's."""
    return divergence.audit_sources(table(spark, data_dir, "documents"))
