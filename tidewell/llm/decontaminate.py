"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words, and a window is
looked for through its shingles (runs of a few words).  A document that holds a
window holds every shingle of it, so one necessary shingle is enough to find all
candidates: the rarest one over the whole corpus.  Candidates join on it; the
shingle's place in the window gives the only place where the window can start,
which must leave room for the window inside the document; and the words there
are compared one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm import words
from tidewell.llm.frames import in_pieces, joined, map_texts, pick, text_bytes, written

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
# Documents are first held against a bitmap of benchmark shingles.  Its size is
# fixed (2**25 bits, 4 MB) whatever the size of the benchmark: with more
# shingles it lets more rows through to the join, which decides.
FILTER_BITS = 25


def _windows(benchmark: DataFrame, window_words: int, shingle_words: int) -> DataFrame:
    """``item_id, words, shingles`` for every window; shingles are (hash, place)."""
    def per_batch(batch):
        ids, texts, shingles = [], [], []
        for item, text in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
            data = np.frombuffer(text, np.uint8)
            starts, ends, hashes = words.find_words(data)
            if not len(starts):
                continue
            length = min(window_words, len(starts))
            size = min(shingle_words, length)
            keys = words.shingle_hashes(hashes, size).view(np.int64).tolist()
            spelled = [text[a:b].lower().decode("utf-8", "replace") for a, b in zip(starts, ends)]
            for at in range(len(starts) - length + 1):
                ids.append(item)
                texts.append(spelled[at:at + length])
                shingles.append([{"hash": keys[at + j], "place": j} for j in range(length - size + 1)])
        yield {"item_id": ids, "words": texts, "shingles": shingles}

    return map_texts(benchmark.select(F.col("item_id").cast("string"), "text"),
                     "item_id string, words array<string>, "
                     "shingles array<struct<hash: long, place: int>>", per_batch)


def shingle_bitmap(hashes: DataFrame) -> bytes:
    """The shared bitmap of the ``hash`` column, put together from at most 2**19 words."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    rows = (hashes.select(F.shiftright(bit, 6).cast("int").alias("word"),
                          F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 63))")
                          .alias("value"))
            .groupBy("word").agg(F.bit_or("value").alias("value")).toPandas())
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[rows["word"].to_numpy(np.int64)] = rows["value"].to_numpy(np.int64)
    return bitmap.tobytes()


def _in_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - FILTER_BITS)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _scan(texts: list[bytes], sizes: list[int], bitmap: np.ndarray):
    """For groups of texts: their words, word ranges, and shingles that the bitmap has."""
    for first, last in in_pieces(texts):
        data, starts = joined(texts[first:last], b"\n")
        word_starts, word_ends, hashes = words.find_words(data)
        bounds = np.searchsorted(word_starts, starts)
        found = []
        for size in sizes:
            keys = words.shingle_hashes(hashes, size)
            at = np.flatnonzero(_in_bitmap(keys, bitmap))
            doc = np.searchsorted(bounds, at, side="right") - 1
            whole = at + size <= bounds[doc + 1]
            found.append((keys[at[whole]], at[whole], doc[whole]))
        keys, at, doc = (np.concatenate(column) for column in zip(*found))
        yield first, data, word_starts, word_ends, bounds, keys, at, doc


def shingle_counts(docs: DataFrame, sizes: list[int], bitmap: bytes) -> DataFrame:
    """``hash, count``: how often each benchmark shingle occurs over all documents."""
    def per_batch(batch):
        bits = np.frombuffer(bitmap, np.uint64)
        for *_, keys, _, _ in _scan(text_bytes(batch.column(1)), sizes, bits):
            found, counts = np.unique(keys, return_counts=True)
            yield {"hash": found.view(np.int64), "count": counts}

    return (map_texts(docs, "hash long, count long", per_batch)
            .groupBy("hash").agg(F.sum("count").alias("count")))


def _candidates(docs: DataFrame, sizes: list[int], bitmap: bytes, window_words: int) -> DataFrame:
    """``doc_id, n_words, found`` for every document.

    ``found`` lists the shingles that the bitmap has: hash, index of the first
    word, and the words around it that a window with this shingle could cover.
    """
    def per_batch(batch):
        bits = np.frombuffer(bitmap, np.uint64)
        counts, found = [], []
        for first, data, starts, ends, bounds, keys, at, doc in _scan(
                text_bytes(batch.column(1)), sizes, bits):
            base = len(counts)
            counts.extend(np.diff(bounds).tolist())
            found.extend([] for _ in range(len(bounds) - 1))
            for key, i, d in zip(keys.view(np.int64).tolist(), at.tolist(), doc.tolist()):
                low = max(i - window_words + 1, int(bounds[d]))
                high = min(i + window_words, int(bounds[d + 1]))
                around = [data[a:b].tobytes().lower().decode("utf-8", "replace")
                          for a, b in zip(starts[low:high], ends[low:high])]
                found[base + d].append({"hash": key, "at": i - int(bounds[d]),
                                        "from": low - int(bounds[d]), "around": around})
        yield {"doc_id": batch.column(0), "n_words": counts, "found": found}

    kind = dict(docs.dtypes)["doc_id"]
    return map_texts(docs, f"doc_id {kind}, n_words long, found array<struct<hash: long, at: int, "
                     "`from`: int, around: array<string>>>", per_batch)


def find_benchmark_words(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id",
                         item_text_col: str = "text", window_words: int = WINDOW_WORDS,
                         shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Words of each document that repeat a benchmark passage.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for
    each row of ``docs``.  A word is hit if it lies inside an occurrence of a
    window of ``window_words`` consecutive item words; an item with fewer words
    is one window.  ``n_items`` counts the distinct ids of items with occurring
    windows; ``items_sha256`` hashes them sorted as text and joined by commas.
    Null and empty texts have no words; items without an id mark words but
    aren't counted.  Rows with a repeated doc_id are judged one by one.
    """
    source = pick(docs, doc_id=id_col, text=text_col)
    items = pick(benchmark, item_id=item_col, text=item_text_col)
    windows = written(_windows(items, window_words, shingle_words), "benchmark-windows")
    shingles = windows.select(F.explode("shingles").alias("s")).select("s.hash").distinct()
    sizes = [r[0] for r in windows.select(
        F.least(F.size("words"), F.lit(shingle_words))).distinct().collect()] or [shingle_words]

    # The rarest shingle of each distinct window; a window with one that no
    # document has can't occur.
    counts = shingle_counts(source, sizes, shingle_bitmap(shingles))
    distinct = windows.groupBy("words").agg(F.first("shingles").alias("shingles"))
    rarest = (distinct.select("words", F.explode("shingles").alias("s"))
              .join(counts.withColumnRenamed("hash", "key"), F.col("s.hash") == F.col("key"), "left")
              .groupBy("words").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"),
                                                   F.col("s.place").alias("place"),
                                                   F.col("s.hash").alias("hash"))).alias("r"))
              .where("r.count > 0").select("words", "r.place", "r.hash"))
    rarest = written(rarest, "benchmark-prefixes")

    scanned = written(_candidates(source, sizes, shingle_bitmap(rarest.select("hash")), window_words)
                      .withColumn("row", F.monotonically_increasing_id()), "benchmark-candidates")
    length = F.size("words")
    start = F.col("at") - F.col("place")
    matches = (scanned.select("row", "n_words", F.explode("found").alias("f"))
               .select("row", "n_words", "f.*").join(rarest, "hash")
               .where((start >= 0) & (start + length <= F.col("n_words")))
               .where(F.slice("around", start - F.col("from") + 1, length) == F.col("words"))
               .select("row", start.alias("start"), length.alias("length"), "words"))
    matches = written(matches, "benchmark-matches")

    spans = F.sort_array(F.collect_set(F.struct("start", "length")))
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered"))

    def cover(state, span):
        end = span["start"] + span["length"]
        return F.struct(F.greatest(state["end"], end).alias("end"),
                        (state["covered"] + F.greatest(F.lit(0), end - F.greatest(
                            state["end"], span["start"]))).alias("covered"))

    hit = (matches.groupBy("row").agg(spans.alias("spans"))
           .select("row", F.aggregate("spans", zero, cover)["covered"].cast("long").alias("n_hit")))
    named = (matches.select("row", "words").distinct()
             .join(windows.select("words", "item_id").distinct(), "words")
             .groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    return (scanned.select("row", "doc_id", "n_words").join(hit, "row", "left").join(named, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
