"""Repeated byte strings against a brute-force count of every string."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from hashlib import sha256

import pytest

from tidewell.llm import jobs, repeats


def plain_result(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[at:at + length] for _, t in texts for at in range(len(t) - length + 1))
    for i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if seen[text[at:at + length]] > 1:
                gone[at:at + length] = [True] * length
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        yield i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)


def made_up_rows():
    """Made-up texts: passages copied whole, in part, twice in one text, and with edits."""
    draw = random.Random(9)
    passages = ["".join(draw.choice("abcdeé \n") for _ in range(draw.randrange(10, 300)))
                for _ in range(25)]
    rows = [(0, None), (1, ""), (2, "short"), (3, "a" * 500), (4, "ab" * 120), (5, "x" * 40)]
    while len(rows) < 160:
        parts = []
        for _ in range(draw.randrange(1, 6)):
            passage = draw.choice(passages)
            at = draw.randrange(len(passage))
            parts.append(draw.choice([passage, passage[at:], passage[:at],
                                      passage[:at] + "!" + passage[at:]]))
            parts.append("".join(draw.choice("vwxyz") for _ in range(draw.randrange(60))))
        rows.append((len(rows), "".join(parts)))
    return [*rows, rows[30], (7, rows[40][1]), (None, rows[50][1])]


@pytest.mark.parametrize("length, scan, crowded", [(40, None, 4096), (200, None, 4096), (40, 100, 2)])
def test_matches_brute_force(spark, monkeypatch, length, scan, crowded):
    if scan:
        monkeypatch.setattr(repeats, "SCAN_BYTES", scan)
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, key int")
    found = repeats.remove_repeats(docs, length=length, crowded_from=crowded).collect()
    def order(row):
        return (row[0] is None, row[0] or 0, row[1:])
    assert (sorted((tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in found), key=order)
            == sorted(plain_result(rows, length), key=order))


def test_digests_of_what_is_left(spark):
    folder = tempfile.mkdtemp(prefix="documents-")
    rows = [r for r in made_up_rows() if r[0] is not None]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    found = Counter(map(tuple, jobs.documents_without_repeats(spark, folder).collect()))
    assert found == Counter((*row, sha256(kept).hexdigest()) for *row, kept in plain_result(rows, 200))


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
