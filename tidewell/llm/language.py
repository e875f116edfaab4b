"""Language identification with Bloom filters that hold a bit for each language.

A table slot is a bit mask of languages.  Every byte n-gram that is typical of a
language sets that language's bit in a few slots; looking an n-gram up and
combining its slots with AND returns all languages that contain it at once.  A
text's n-grams are counted for each language, the share that a filter would
return by chance is taken off, and the largest share decides.

Texts begin and end like words do, after and before a space, so that one of a single
short word has an n-gram too.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.frames import SCAN_BYTES, map_texts, pick, text_bytes
from tidewell.llm.words import LOWER, mixed

UNKNOWN = "und"
GRAM_BYTES = 5
SLOT_BITS = 20
# The filters are learned from so many texts of each language at most, and hold
# so many n-grams of each.
SAMPLE_TEXTS = 400
# A hash lets this many times the sample through, so that few texts are left to rank.
DRAWN = 4
SAMPLE_GRAMS = 40_000
# A language contains an n-gram if its share there is at least this part of the
# share in the language where it is most common.
TYPICAL = 0.2

LETTER = regex.compile(r"\p{L}")
# Letters keep their (lower-cased) bytes; everything else counts as a space.
FOLDED = np.where((np.arange(256) >= 128) | ((LOWER >= 97) & (LOWER <= 122)), LOWER, 32).astype(np.uint64)


def grams(text: np.ndarray) -> np.ndarray:
    """All n-grams of a byte array, as numbers; runs of other marks only are left out."""
    codes = FOLDED[text]
    count = len(codes) - GRAM_BYTES + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    packed = np.zeros(count, np.uint64)
    for j in range(GRAM_BYTES):
        packed = packed << np.uint64(8) | codes[j:j + count]
    return packed[packed != np.uint64(int.from_bytes(b" " * GRAM_BYTES, "big"))]


def slots(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two table slots of each n-gram."""
    hashes = mixed(values * np.uint64(0x9E3779B97F4A7C15))
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return ((hashes & mask).astype(np.int64),
            (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64))


class Filters:
    """One table for all languages: 64 languages to a column of masks."""

    def __init__(self, languages: list[str], typical: list[np.ndarray]):
        self.languages = languages
        columns = max(1, -(-len(languages) // 64))
        self.table = np.zeros((columns, 1 << SLOT_BITS), np.uint64)
        for i, values in enumerate(typical):
            bit = np.uint64(1 << (i % 64))
            for place in slots(values):
                self.table[i // 64, place] |= bit
        filled = np.array([(self.table[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean()
                           for i in range(len(languages))])
        self.by_chance = filled ** 2

    def shares(self, text: bytes) -> np.ndarray:
        """For each language, the share of the text's n-grams it contains, less chance hits."""
        data = np.frombuffer(b" " + text + b" ", np.uint8)
        hits, total = np.zeros(len(self.languages)), 0
        for at in range(0, len(data), SCAN_BYTES):
            first, second = slots(grams(data[at:at + SCAN_BYTES + GRAM_BYTES - 1]))
            total += len(first)
            for column, masks in enumerate(self.table):
                found = masks[first] & masks[second]
                for i in range(64 * column, min(64 * column + 64, len(hits))):
                    hits[i] += np.count_nonzero(found & np.uint64(1 << (i % 64)))
        share = hits / max(1, total)
        return np.clip((share - self.by_chance) / (1 - self.by_chance), 0, 1)


def learn_filters(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS,
                  sample_grams: int = SAMPLE_GRAMS) -> Filters:
    """Filters from ``doc_id, text, lang``, using a bounded sample of each language's texts."""
    known = docs.where("lang is not null and text is not null")
    # One row for each language, so small enough to broadcast.
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts")).toPandas()
    shares = docs.sparkSession.createDataFrame(
        [(lang, min(1.0, DRAWN * sample_texts / n)) for lang, n in zip(sizes["lang"], sizes["texts"])],
        "lang string, share double")
    # The text is part of the hash, so rows that share an id are drawn one by one.
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    drawn = (known.withColumn("draw", place).join(F.broadcast(shares), "lang")
             .where(F.col("draw") < F.col("share") * (1 << 30)))
    order = Window.partitionBy("lang").orderBy("draw", "doc_id", "text")
    sample = drawn.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample_texts)

    def counted(batch):
        texts, spoken = text_bytes(batch.column(0)), batch.column(1).to_pylist()
        for language in dict.fromkeys(spoken):
            own = [grams(np.frombuffer(b" " + text + b" ", np.uint8))
                   for text, x in zip(texts, spoken) if x == language]
            found, counts = np.unique(np.concatenate(own), return_counts=True)
            yield {"lang": [language] * len(found), "gram": found.view(np.int64), "n": counts}

    counts = map_texts(sample.select("text", "lang"), "lang string, gram long, n long", counted)
    common = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(common))
            .where(F.col("place") <= sample_grams).select("lang", "gram", "n").toPandas())
    languages = sorted(rows["lang"].unique())
    rows["share"] = rows["n"] / rows.groupby("lang")["n"].transform("sum")
    rows = rows[rows["share"] >= TYPICAL * rows.groupby("gram")["share"].transform("max")]
    return Filters(languages, [rows.loc[rows["lang"] == x, "gram"].to_numpy(np.int64).view(np.uint64)
                               for x in languages])


def identify_languages(docs: DataFrame, learn: Column | None = None, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang",
                       sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """The language of each whole text: ``doc_id, lang_pred, score``.

    Languages are learned from the rows whose ``lang`` is known, limited by the
    condition ``learn`` on ``doc_id``.  ``score`` is the winner's part of all
    languages' shares.  Null texts and texts without a letter are ``und`` with
    score 0, as is everything if no language is known; ties, and texts that resemble
    no language, go to the first one by name.
    """
    source = pick(docs, doc_id=id_col, text=text_col, lang=lang_col)
    filters = learn_filters(source if learn is None else source.where(learn), sample_texts)

    def per_batch(batch):
        languages, scores = [], []
        for text in batch.column(1).to_pylist():
            if not text or not filters.languages or not LETTER.search(text):
                languages.append(UNKNOWN), scores.append(0.0)
                continue
            shares = filters.shares(text.encode())
            best = int(shares.argmax())
            languages.append(filters.languages[best])
            scores.append(float(shares[best] / shares.sum()) if shares.sum() else 0.0)
        yield {"doc_id": batch.column(0), "lang_pred": languages, "score": scores}

    return map_texts(source.select("doc_id", "text"),
                     f"doc_id {dict(source.dtypes)['doc_id']}, lang_pred string, score double", per_batch)
