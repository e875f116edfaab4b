"""SimHash near-duplicates by a grid over segment bit counts.

A fingerprint is cut into segments, and each segment is mapped to its number of
set bits.  The Manhattan distance of two such vectors never exceeds the number
of differing bits, so close fingerprints are neighbours on the integer grid.
Each half of the vector is placed in its own grid cell and in every cell one
step away: two fingerprints within four bits differ by at most two steps in one
of the halves, and then share a cell there.  Fingerprints that meet in a cell
are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.components import connected, smaller_links
from tidewell.llm.frames import map_texts, pick, text_bytes, written

# Grid reach: halves within MAX_BITS // 2 steps of each other share a cell.
MAX_BITS = 4
SEGMENT_BITS = 2
# Cells with more fingerprints than this are compared block by block.
BLOCK = 2048


def fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of one UTF-8 text over its word shingles.

    A-Z are lower-cased and words end at ASCII white space.  A bit is set if it
    is set in more than half of the shingles' XXH64 values.  A text with fewer
    words is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), seed)
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:len(words) - shingle_words + 1].tolist()
    stops = ends[shingle_words - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], seed) for a, b in zip(starts, stops)),
                         "<u8", len(starts))
    set_in = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        set_in += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * set_in > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str,
                 shingle_words: int) -> DataFrame:
    """``doc_id, bits`` for each row; the fingerprint as a signed long."""
    def per_batch(batch):
        found = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(1))],
                         np.uint64)
        yield {"doc_id": batch.column(0), "bits": found.view(np.int64)}

    source = pick(docs, doc_id=id_col, text=text_col)
    return map_texts(source, f"doc_id {dict(source.dtypes)['doc_id']}, bits long", per_batch)


def cells(bits: np.ndarray) -> np.ndarray:
    """For each fingerprint, the grid cells that it is placed in (one row each).

    Segments of two bits have counts of 0 to 2, packed as two bits each; a step
    that would leave that range repeats the home cell.
    """
    counts = (bits & np.uint64(0x5555555555555555)) + ((bits >> np.uint64(1)) & np.uint64(0x5555555555555555))
    halves = []
    for half in range(2):
        home = (counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
        reached = [home]
        for segment in range(32 // SEGMENT_BITS):
            step = np.uint64(1 << (SEGMENT_BITS * segment))
            count = (home >> np.uint64(SEGMENT_BITS * segment)) & np.uint64(3)
            reached.append(np.where(count < 2, home + step, home))
            reached.append(np.where(count > 0, home - step, home))
        halves.append(np.stack(reached, axis=1) | np.uint64(half << 32))
    return np.concatenate(halves, axis=1)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column(0).to_numpy().view(np.uint64)
        for at in range(0, len(bits), 20_000):
            part = bits[at:at + 20_000]
            found = np.sort(cells(part), axis=1)
            new = np.ones(found.shape, bool)
            new[:, 1:] = found[:, 1:] != found[:, :-1]
            rows = np.repeat(np.arange(len(part)), new.sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[new].view(np.int64)), pa.array(part[rows].view(np.int64))],
                names=["cell", "bits"])


def _links_in_cells(max_bits: int):
    """Compare the fingerprints of each cell; rows arrive sorted by cell."""
    def compare(cell: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        left, right = [], []
        shift = 1
        rows = np.arange(len(cell) - 1)
        while len(rows):
            rows = rows[rows + shift < len(cell)]
            rows = rows[cell[rows] == cell[rows + shift]]
            close = rows[np.bitwise_count(bits[rows] ^ bits[rows + shift]) <= max_bits]
            left.append(close)
            right.append(close + shift)
            if shift % 64 == 0:
                left, right = smaller_links(len(cell), left, right)
            shift += 1
        left, right = smaller_links(len(cell), left, right)
        a, b = bits[left[0]], bits[right[0]]
        pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.ascontiguousarray(pairs[:, i]).view(np.int64)) for i in (0, 1)],
            names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            cell = np.concatenate([cell, batch.column(0).to_numpy()])
            bits = np.concatenate([bits, batch.column(1).to_numpy().view(np.uint64)])
            # The last cell may go on in the next batch.
            whole = np.searchsorted(cell, cell[-1])
            if whole:
                yield compare(cell[:whole], bits[:whole])
                cell, bits = cell[whole:], bits[whole:]
        if len(cell):
            yield compare(cell, bits)

    return run


def _split_crowded(placed: DataFrame, block: int) -> DataFrame:
    """Give crowded cells' rows to several groups, so that every pair meets in one of them.

    A cell of n fingerprints is cut into k blocks of about ``block``; there is a
    group for each pair of blocks, and a row goes to the k groups of its block.
    """
    crowded = (placed.groupBy("cell").count().where(F.col("count") > block)
               .select("cell", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    groups = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other)))
    return (placed.join(crowded, "cell", "left")
            .select(F.explode(F.when(F.col("blocks").isNull(), F.array("cell")).otherwise(groups))
                    .alias("cell"), "bits"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = MAX_BITS,
                    block: int = BLOCK) -> DataFrame:
    """Groups of documents whose fingerprints link up: ``doc_id, fingerprint, component_id``.

    Documents link at ``max_bits`` or fewer differing bits (4 at most);
    ``component_id`` is the smallest id reachable over links.  Null and empty
    texts have fingerprint zero and link like any other.  Rows with a repeated
    id each keep a row.  An empty table gives an empty result.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    marked = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # Equal fingerprints are one point from here on, however many copies there are.
    points = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    placed = points.select("bits").mapInArrow(_placed, "cell long, bits long")
    grouped = _split_crowded(written(placed, "grid"), block)
    links = (grouped.repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(_links_in_cells(max_bits), "a long, b long").distinct())
    roots = connected(links)
    joined = points.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
    joined = joined.withColumn("root", F.coalesce("root", "bits"))
    firsts = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = joined.select("bits", "root").join(firsts, "root").select("bits", "component_id")
    return (marked.join(groups, "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                    "component_id"))
