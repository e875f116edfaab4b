"""From raw documents to training tokens: five stages, each written before the next.

``run`` applies them to the ``documents`` table of a folder.  Every stage is a
function of the session, its documents and the folder, which also holds the
``labels`` and ``benchmark`` tables.  All but the last return documents with the
columns they came with.  Each row is a document of its own: ids that repeat or are
missing, and columns of any name, change nothing about what happens to a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm import bpe_codec, decontaminate, personal_data, quality, simhash
from tidewell.llm.frames import NumberedRows, written
from tidewell.llm.jobs import (
    QUALITY_FOLDS,
    QUALITY_HELD_OUT,
    held_out,
    table,
    vocabulary_path,
)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    learn = ~held_out("doc_id", QUALITY_FOLDS, QUALITY_HELD_OUT)
    return quality.keep_good(docs, table(spark, sf_dir, "labels"), learn=learn)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: that with the smallest id, or the first."""
    numbered = NumberedRows(docs, "numbered-documents")
    groups = simhash.near_duplicates(numbered.rows, "row", numbered.place("text"))
    ids = numbered.rows.select("row", F.col(numbered.place("doc_id")).alias("id"))
    kept = (groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row")
            .groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("row")))
    return numbered.named(numbered.rows.join(kept.select("row"), "row", "left_semi"))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a passage of the benchmark."""
    numbered = NumberedRows(docs, "numbered-documents")
    found = decontaminate.find_benchmark_words(numbered.rows, table(spark, sf_dir, "benchmark"),
                                               "row", text_col=numbered.place("text"))
    leaked = found.where("contaminated").select(F.col("doc_id").alias("row"))
    return numbered.named(numbered.rows.join(leaked, "row", "left_anti"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    return bpe_codec.encode(docs, vocabulary_path())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_identifiers),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages: ``doc_id, token_ids, exact``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
