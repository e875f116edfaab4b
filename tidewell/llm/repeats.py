"""Removal of repeated byte strings by depth-limited most-significant-digit passes.

A full suffix array would order every suffix of the corpus.  To find strings of
``length`` bytes that occur twice, suffixes need ordering only to that depth, and
only groups that are still equal after a digit need the next one:

* Digit 1 is a run of bytes at an anchor.  Every string of ``length`` bytes has
  one anchor, chosen by its content alone (the run inside it with the lowest
  hash), so equal strings meet in the same group.  Anchors are some sixty bytes
  apart; runs that occur once end here.
* Digit 2 is everything that an anchor's strings cover.  Where that is equal, all
  of these strings repeat.
* Digit 3, for what is left around the ends of repeated passages, is each single
  string.  Equal groups are now exactly the repeated strings.  The texts around a
  run are few once copies are counted as one, and are compared in one task; runs
  with very many of them have their strings grouped over the whole cluster.

Digits are compared by 64-bit hashes with independent bases, two of them for
each decision.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm.frames import SCAN_BYTES, in_pieces, joined, map_texts, pick, text_bytes, written
from tidewell.llm.words import mixed, powers, room

LENGTH = 200
# The run at an anchor is this part of a string's length.
RUN_PART = 3
# Runs that stand in more different surroundings than this are compared string by
# string over the cluster instead of inside one task.
CROWDED = 4096
RUN_BASE, SPAN_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
VALUES = np.random.default_rng(30).integers(1, 1 << 63, 256, dtype=np.uint64)
# An anchor key holds the upper 40 bits of a run's hash and its place in the scanned part.
PLACE = np.uint64((1 << 24) - 1)


@lru_cache(maxsize=4)
def _inverse_powers(base: int, size: int) -> np.ndarray:
    return powers(pow(base, -1, 1 << 64), size)


class Hashes:
    """Hashes of any stretch of a byte array, from running totals."""

    def __init__(self, data: np.ndarray, base: int):
        size = room(len(data) + 1)
        self._totals = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(VALUES[data] * powers(base, size)[:len(data)], out=self._totals[1:])
        self._back = _inverse_powers(base, size)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._totals[ends] - self._totals[starts]) * self._back[starts])

    def runs(self, size: int) -> np.ndarray:
        """Hashes of all stretches of ``size`` bytes."""
        count = len(self._totals) - size
        return mixed((self._totals[size:] - self._totals[:-size]) * self._back[:count])


def lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` consecutive keys, by minima from both ends of blocks."""
    count = len(keys) - width + 1
    blocks = -(-len(keys) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[:len(keys)] = keys
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes: place, and first and last string start.

    The strings that start from ``first`` to ``last`` have the run at ``place``.
    """
    run = length // RUN_PART
    keys = Hashes(data, RUN_BASE).runs(run)
    keys = (keys & ~PLACE) | np.arange(len(keys), dtype=np.uint64)
    chosen = (lowest(keys, length - run + 1) & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    last = np.append(first[1:], len(chosen)) - 1
    return chosen[first], first, last


def _parts(texts: list[bytes], length: int):
    """Stretches of texts to scan at once: (text index, offset in the text, bytes).

    Long texts are cut so that every string of ``length`` bytes lies in one part.
    Where parts are cut has no effect on which strings repeat.
    """
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), SCAN_BYTES):
            part = text[at:at + SCAN_BYTES + length - 1]
            if len(part) >= length:
                yield i, at, part


def _scanned(texts: list[bytes], length: int):
    """Anchors of all texts: index of the text, first and last start in it, and two hashes."""
    parts = list(_parts(texts, length))
    bodies = [p[2] for p in parts]
    for low, high in in_pieces(bodies):
        data, starts = joined(bodies[low:high])
        place, first, last = anchors(data, length)
        # Strings that run over from one text into the next don't count: cut them off.
        owner = np.searchsorted(starts, first, side="right") - 1
        until = np.searchsorted(starts, last, side="right") - 1
        texts_met = until - owner + 1
        spread = np.repeat(np.arange(len(first)), texts_met)
        owner = owner[spread] + _counting(texts_met)
        first = np.maximum(first[spread], starts[owner])
        last = np.minimum(last[spread], starts[owner + 1] - length)
        place = place[spread]
        kept = first <= last
        owner, first, last, place = owner[kept], first[kept], last[kept], place[kept]
        runs = Hashes(data, RUN_BASE).of(place, place + length // RUN_PART)
        spans = Hashes(data, SPAN_BASE).of(first, last + length)
        # The anchor's place inside the span belongs to its identity.
        spans = mixed(spans + (place - first).astype(np.uint64))
        index = np.array([p[0] for p in parts[low:high]], np.int64)[owner]
        shift = np.array([p[1] for p in parts[low:high]], np.int64)[owner] - starts[owner]
        yield index, first + shift, last + shift, runs, spans


def _counting(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, end to end."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _packed(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """First start and number of further starts in one long, to keep shuffled rows small."""
    return first << 12 | (last - first)


# Every join with texts takes these columns, so that one shuffle serves them all.
BODY = ("doc_id", "key", "n_bytes", "body")


def _squeezed(source: DataFrame) -> DataFrame:
    """Texts compressed for a shuffle: ``doc_id, key, n_bytes, body``."""
    def per_batch(batch):
        texts = text_bytes(batch.column(2))
        pack = zstandard.ZstdCompressor(level=3).compress
        yield {"doc_id": batch.column(0), "key": batch.column(1),
               "n_bytes": [len(t) for t in texts], "body": [pack(t) for t in texts]}

    return map_texts(source.select("doc_id", "key", "text"),
                     f"doc_id {dict(source.dtypes)['doc_id']}, key long, n_bytes long, body binary",
                     per_batch)


def _unpack(body: bytes, size: int) -> bytes:
    return zstandard.ZstdDecompressor().decompress(body, max_output_size=size) if size else b""


def _anchor_rows(source: DataFrame, length: int) -> DataFrame:
    """``run, span, key, at`` for each anchor of each text."""
    def per_batch(batch):
        keys = batch.column(0).to_numpy()
        for index, first, last, runs, spans in _scanned(text_bytes(batch.column(1)), length):
            yield {"run": runs.view(np.int64), "span": spans.view(np.int64),
                   "key": keys[index], "at": _packed(first, last)}

    return map_texts(source.select("key", "text"), "run long, span long, key long, at long", per_batch)


def _single_strings(texts: DataFrame, length: int) -> DataFrame:
    """``string, other, key, start`` for each string of the listed anchors.

    ``string`` and ``other`` are independent hashes of it.
    """
    def per_batch(batch):
        for key, start, piece in _pieces(batch, length):
            data = np.frombuffer(piece, np.uint8)
            string, other = _string_hashes(data, np.arange(len(data) - length + 1), length)
            yield {"string": string.view(np.int64), "other": other.view(np.int64),
                   "key": np.full(len(string), key), "start": start + np.arange(len(string))}

    return map_texts(texts.select(*BODY, F.col("listed.at").alias("at"), F.col("listed.run").alias("run")),
                     "string long, other long, key long, start long", per_batch)


def _string_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    return (Hashes(data, RUN_BASE).of(starts, starts + length),
            Hashes(data, SPAN_BASE).of(starts, starts + length))


def _pieces(batch, length: int):
    """``key, start, bytes`` of what each listed anchor's strings cover."""
    for _, key, size, body, places, _ in zip(*(c.to_pylist() for c in batch.columns)):
        text = _unpack(body, size)
        for at in places:
            first = at >> 12
            yield key, first, text[first:first + (at & 4095) + length]


def _surroundings(texts: DataFrame, length: int) -> DataFrame:
    """``run, key, start, piece`` for each listed anchor."""
    def per_batch(batch):
        keys, starts, pieces = zip(*_pieces(batch, length))
        yield {"run": [r for runs in batch.column(5).to_pylist() for r in runs],
               "key": keys, "start": starts, "piece": pieces}

    return map_texts(texts.select(*BODY, F.col("listed.at").alias("at"), F.col("listed.run").alias("run")),
                     "run long, key long, start long, piece binary", per_batch)


def _repeated_in_runs(length: int):
    """Repeated strings among rows sorted by run, as ``key, start, end`` of joined stretches."""
    def compare(keys, starts, pieces) -> pa.RecordBatch:
        data, places = joined(pieces)
        counts = np.diff(places) - length + 1
        owner = np.repeat(np.arange(len(pieces)), counts)
        offset = _counting(counts)
        string, other = _string_hashes(data, places[owner] + offset, length)
        order = np.lexsort((other, string))
        same = (string[order[1:]] == string[order[:-1]]) & (other[order[1:]] == other[order[:-1]])
        twice = np.zeros(len(order), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        found = np.flatnonzero(twice)
        # Strings that start side by side in one piece make one stretch.
        begins = np.ones(len(found), bool)
        begins[1:] = (np.diff(found) > 1) | (owner[found[1:]] != owner[found[:-1]])
        first, last = found[begins], found[np.append(begins[1:], True)[:len(found)]]
        key, start = np.array(keys, np.int64)[owner[first]], np.array(starts, np.int64)[owner[first]]
        return pa.RecordBatch.from_arrays(
            [pa.array(key), pa.array(start + offset[first]), pa.array(start + offset[last] + length)],
            names=["key", "start", "end"])

    def run(batches):
        waiting = []
        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns))
            if not waiting:
                continue
            # The last run may go on in the next batch.
            whole = bisect_left(waiting, waiting[-1][0], key=itemgetter(0))
            if whole:
                yield compare(*zip(*(row[1:] for row in waiting[:whole])))
                waiting = waiting[whole:]
        if waiting:
            yield compare(*zip(*(r[1:] for r in waiting)))

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, crowded_from: int = CROWDED) -> DataFrame:
    """Texts without the bytes that a repeated string covers.

    A byte goes if it lies in any string of ``length`` bytes that also starts
    elsewhere, in the same text or another one; all occurrences go, the first
    included.  Strings are judged on the input.  Returns ``doc_id, n_bytes,
    n_removed, n_spans, kept`` for each row, where ``kept`` is what remains, as
    bytes (a cut can fall inside a character).  Null and short texts lose
    nothing; a row with a repeated id is a text of its own.
    """
    if not 16 <= length <= 4096:
        raise ValueError("length must lie between 16 and 4096 bytes")
    source = pick(docs, doc_id=id_col, text=text_col).withColumn("key", F.xxhash64("doc_id", "text"))
    anchors = _anchor_rows(source, length)
    # Digit 1.  Counting combines equal runs before the shuffle, and the join can
    # split a run that very many texts share.
    runs = (anchors.groupBy("run").agg(F.count("*").alias("n"), F.min("span").alias("low"),
                                       F.max("span").alias("high"))
            .where("n > 1").select("run", (F.col("low") != F.col("high")).alias("mixed")))
    shared = written(anchors.join(runs, "run"), "repeats-shared")
    # Digit 2.  One anchor stands for all that are equal in both digits.
    mixed_runs = shared.where("mixed")
    classes = written(mixed_runs.groupBy("run", "span").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("one")), "repeats-classes")
    closed = (shared.where("not mixed").select("key", "at")
              .unionAll(mixed_runs.join(classes.where("n > 1").select("run", "span"), ["run", "span"],
                                        "left_semi").select("key", "at")))
    # Digit 3, over the anchors that stand for a class.
    crowded = (classes.groupBy("run").count().where(F.col("count") > crowded_from)
               .select("run", F.lit(True).alias("crowded")))
    bodies = _squeezed(source)
    listed = written(classes.join(crowded, "run", "left")
                     .groupBy("one.key", F.col("crowded").isNotNull().alias("crowded"))
                     .agg(F.collect_list(F.struct("run", "one.at")).alias("listed")), "repeats-listed")
    in_runs = (_surroundings(bodies.join(listed.where("not crowded"), "key"), length)
               .repartition("run").sortWithinPartitions("run")
               .mapInArrow(_repeated_in_runs(length), "key long, start long, end long"))
    strings = _single_strings(bodies.join(listed.where("crowded"), "key"), length)
    twice = strings.groupBy("string", "other").count().where("count > 1").select("string", "other")
    single = strings.join(twice, ["string", "other"], "left_semi")

    start = F.shiftright("at", 12)
    spans = (closed.select("key", start.alias("start"),
                           (start + F.col("at").bitwiseAND(4095) + length).alias("end"))
             .unionAll(in_runs)
             .unionAll(single.select("key", "start", (F.col("start") + length).alias("end"))))
    marks = spans.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batch):
        sizes = batch.column(2).to_pylist()
        removed, runs_cut, kept = [], [], []
        for size, body, found in zip(sizes, batch.column(3).to_pylist(), batch.column(4)):
            text = _unpack(body, size)
            if not found.is_valid:
                removed.append(0), runs_cut.append(0), kept.append(text)
                continue
            ends = found.values
            depth = np.zeros(size + 1, np.int32)
            np.add.at(depth, ends.field("start").to_numpy(), 1)
            np.add.at(depth, ends.field("end").to_numpy(), -1)
            gone = np.cumsum(depth[:-1]) > 0
            removed.append(int(gone.sum()))
            runs_cut.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        yield {"doc_id": batch.column(0), "n_bytes": sizes, "n_removed": removed,
               "n_spans": runs_cut, "kept": kept}

    kind = dict(source.dtypes)["doc_id"]
    return map_texts(bodies.join(marks, "key", "left")
                     .select(*BODY, "spans"),
                     f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary", cut)
