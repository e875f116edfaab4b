"""Personal data against the plain patterns, and learned patterns on made-up text.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import tempfile
from hashlib import sha256

from tidewell.llm import jobs
from tidewell.llm import personal_data as pd_

PLAIN = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_spans(text):
    for kind, pattern in enumerate(PLAIN):
        for match in re.finditer(pattern, text):
            found = match.group()
            digits = re.sub("[^0-9]", "", found)
            fits = (True, all(int(p) <= 255 for p in found.split(".")) if kind == 1 else True,
                    13 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15)[kind]
            if fits:
                yield kind, match.start(), match.end()


def test_certain_spans_match_the_plain_patterns():
    draw = random.Random(4)
    parts = ["a", "@", ".", "b.c", "1", "25", "255", "256", "+", "+1", " ", "-", "(", ")", "é", "%",
             "4111 1111 1111 1111", "me@x.example", "10.0.0.1", "+1 (555) 555-0100", "000"]
    for _ in range(20_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(14)))
        assert sorted(pd_.certain_spans(text)) == sorted(plain_spans(text)), text


def test_digests_count_code_points_and_go_by_kind(spark):
    texts = [None, "", "é𝄞 10.0.0.1, me@x.example", "+1 (555) 555-0100 and 4111 1111 1111 1111",
             "b@c.example a@c.example 10.0.0.1 10.0.0.256", "nothing here"]
    folder = tempfile.mkdtemp(prefix="documents-")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    for row in jobs.document_personal_data(spark, folder).collect():
        certain = sorted(plain_spans(texts[row.doc_id] or ""))
        names = ("email", "ip", "card", "phone")
        spans = [f"{names[kind]}:{start}:{end}" for kind, start, end in certain]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(filter(None, row.spans.split(",")))
        assert list(row)[1:5] == [sum(kind == k for kind, *_ in certain) for k in range(4)]


def test_long_runs_take_linear_time():
    for part in ("1", "a", "a.", "1.", "@a", "+1", "1 ", "+1 "):
        pd_.certain_spans(part * (200_000 // len(part)))


def test_learned_patterns_add_spans_and_keep_certain_ones(spark):
    rows = [(i, f"word{i} Please call +1 (555) 555-01{i:02d} now") for i in range(10)]
    rows += [(20, "é: please call 555-0199-7 soon"), (21, "the total of 555-0199-8 units"),
             (22, None), (23, ""), (24, "the lone +1 (555) 555-0177"), (20, "no data")]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, spans string")
    found = {(r.doc_id, r.row): r for r in pd_.find_personal_data(docs).collect()}
    assert len(found) == len(rows)
    spans = sorted((i, [tuple(s) for s in r.spans]) for (i, _), r in found.items())
    assert (20, [(3, 15, 25)]) in spans and (20, []) in spans
    assert (21, []) in spans and (22, []) in spans and (23, []) in spans
    assert all(set(map(tuple, r.certain)) <= set(map(tuple, r.spans)) for r in found.values())


def test_ip_like_candidates():
    for text, found in {"at 2001:db8::1.": "2001:db8::1", "ip:fe80::": "fe80::", "(::1)": "::1", "dead::beef": "dead::beef",
                        "on 10.0.0.256 ": "10.0.0.256", "1:2:3:4:5:6:7:8: x": "1:2:3:4:5:6:7:8"}.items():
        assert [text[a:b] for k, a, b in pd_.candidate_spans(text, pd_.certain_spans(text)) if k == 1] == [found]
    assert pd_.candidate_spans("a: b :: c ::: std::move", []) == []


def test_patterns_of_ip_addresses_and_long_chains_add_spans(spark):
    texts = [f"server address 10.0.0.{i} ok" for i in range(9)] + ["server address 2001:db8::1 ok"]
    # Each lead shares its numbers with the one before; only the first comes before certain ones.
    leads = ["please call", "kindly dial", "maybe ring", "simply phone"]
    texts += [f"{leads[0]} +1 (555) 555-01{i:02d} ok" for i in range(90)]
    for k, lead in enumerate(leads):
        texts += [f"{lead} 555-0{k}0{j} ok" for j in range(3)]
        texts += [f"{lead} 555-0{k - 1}0{j} ok" for j in range(3) for _ in range(30) if k]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.text for r in pd_.mask_personal_data(docs).collect()}
    assert masked == {"server address [ip] ok", *(f"{lead} [phone] ok" for lead in leads)}


def test_mask(spark):
    docs = spark.createDataFrame([(1, "é me@x.example, 10.0.0.1"), (2, None), (3, "clean")],
                                 "doc_id long, text string")
    masked = {r.doc_id: r.text for r in pd_.mask_personal_data(docs).collect()}
    assert masked == {1: "é [email], [ip]", 2: None, 3: "clean"}
    assert pd_.find_personal_data(docs.limit(0)).count() == 0
