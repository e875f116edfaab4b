"""Secret scans: fixed forms against plain patterns, random strings, allowed ones, odd rows.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
from collections import Counter

from tidewell.llm import jobs, secrets


def plain_fixed(text: str) -> list[tuple[int, int, int]]:
    forms = (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"""
             r"""[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             r"AKIA[A-Z0-9]+", r"[0-9a-f]+")
    return sorted((m.start(), kind, m.end()) for kind, form in enumerate(forms) for m in re.finditer(form, text)
                  if len(m.group(2 if kind == 0 else 0)) >= (6, 20, 24)[kind])


def plain_random_parts(run: str, limit: float) -> list[tuple[int, int]]:
    covered = set()
    for i in range(len(run) - secrets.WINDOW + 1):
        counts = Counter(run[i:i + secrets.WINDOW]).values()
        if -sum(n / secrets.WINDOW * math.log2(n / secrets.WINDOW) for n in counts) >= limit - 1e-9:
            covered.update(range(i, i + secrets.WINDOW))
    edges = [i for i in range(len(run) + 1) if (i in covered) != (i - 1 in covered)]
    return list(zip(edges[::2], edges[1::2]))


def test_entropy_by_moving_counts_equals_plain_windows():
    draw = random.Random(6)
    for _ in range(200):
        run = "".join(draw.choice(draw.choice(("ab", "abcdef0123", string.ascii_letters)))
                      for _ in range(draw.randint(20, 90)))
        for limit in (2.5, 3.1, 3.75):
            assert list(secrets.random_parts(run, limit)) == plain_random_parts(run, limit)


def test_fixed_forms_in_whole_documents(spark, sf_small):
    texts = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "text").collect()
    found = {row.doc_id: row for row in jobs.document_secrets(spark, sf_small).collect()}
    assert len(found) == len(texts)
    for doc_id, text in texts:
        spans = plain_fixed(text or "")
        listed = ",".join(f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        row = found[doc_id]
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]


def test_kinds_overlaps_and_odd_rows(spark):
    key, access = "q7Zp2LxV9sKd4RtB8nWm3Hc", "AKIA" + "Z9Y8X7W6V5U4T3S2"
    digits = "0a1b2c3d4e5f60718293a4b5"
    texts = [f"é {key} end", f"PassWord = \"{key}\"", f"x {access} {digits}", f"token: {digits}", "toKen=abc12",
             "the-quick-brown-fox-jumps-over-2024", "123e4567-e89b-12d3-a456-426614174000",
             "paſſword=abcdef1", "", None]
    table = spark.createDataFrame([(None if i == 9 else 3, t, 1, "x") for i, t in enumerate(texts)],
                                  "doc_id long, text string, spans int, TEXT string")
    found = secrets.find_secrets(table.coalesce(1)).collect()
    spans = [[(secrets.KINDS[s.kind], s.start, s.end) for s in row.spans] for row in found]
    assert spans == [[("entropy", 2, 25)], [("assign", 0, 35)],
                     [("access", 2, 22), ("hex", 23, 47)], [("assign", 0, 31), ("hex", 7, 31)],
                     [], [], [], [], [], []]
    assert [row.doc_id for row in found] == [3] * 9 + [None]
    assert secrets.find_secrets(table.limit(0)).count() == 0
    harmless = secrets.find_secrets(table, allowed=[*secrets.ALLOWED, "q7Z.*"]).collect()
    assert not any(s.kind == 3 for row in harmless for s in row.spans)
