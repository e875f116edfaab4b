"""Benchmark passages found in documents, against a plain search."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from tidewell.llm import decontaminate

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_result(docs, items):
    windows = []
    for item, text in items:
        found = plain_words(text)
        length = min(10, len(found))
        windows += [(item, found[i:i + length]) for i in range(len(found) - length + 1) if length]
    for doc_id, text in docs:
        found = plain_words(text)
        hit, ids = set(), set()
        for item, window in windows:
            for i in range(len(found) - len(window) + 1):
                if found[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    ids.add(item)
        named = sorted(str(i) for i in ids if i is not None)
        yield (doc_id, len(found), len(hit), len(named),
               sha256(",".join(named).encode()).hexdigest(), bool(hit))


def made_up_tables():
    """Made-up items, and documents that quote parts of them in other cases and marks."""
    draw = random.Random(11)
    words = ["the", "of", "É", "Ab1", "c", "d", "ee", "ff", "gg", "9", "zz", "q\x85"]
    items = [(i, " ".join(draw.choice(words) for _ in range(draw.randrange(0, 30)))) for i in range(40)]
    items += [(100, None), (101, "ee 9 zz"), (None, "the of the of gg"), (3, items[5][1]), (102, "!?")]
    docs = [(0, None), (1, ""), (2, "?!")]
    while len(docs) < 150:
        parts = []
        for _ in range(draw.randrange(1, 6)):
            quoted = (draw.choice(items)[1] or "").split()
            at = draw.randrange(len(quoted) + 1)
            parts += quoted[at:at + draw.randrange(25)]
            parts += [draw.choice(words) for _ in range(draw.randrange(20))]
        text = draw.choice([" ", ", ", "\n"]).join(parts)
        docs.append((len(docs), text.upper() if draw.random() < 0.2 else text))
    return docs, items


def test_matches_a_plain_search(spark):
    docs, items = made_up_tables()
    found = decontaminate.find_benchmark_words(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, words string"),
        spark.createDataFrame([(t, i) for i, t in items], "text string, item_id int"))
    assert found.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_result(docs, items))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id int, text string")
    found = decontaminate.find_benchmark_words(docs, none).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in found] == [(2, 0, False)] * 2
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert decontaminate.find_benchmark_words(docs.limit(0), items).count() == 0
