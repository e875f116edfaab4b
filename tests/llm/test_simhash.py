"""SimHash groups against a brute-force reading of their definition."""

from __future__ import annotations

import random

import pytest
import xxhash

from tidewell.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(rows) -> dict:
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] > group[j]:
                    group[i], changed = group[j], True
    return {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def made_up_rows(count: int = 260):
    """Made-up word salads: copies, texts with a word or two changed, empty and null texts."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["É", "THE", "x\x85y"]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, "ONE"), (5, "one two three")]
    while len(rows) < count:
        if len(rows) > 20 and draw.random() < 0.6:
            text = (rows[draw.randrange(6, len(rows))][1]).split(" ")
            for _ in range(draw.randrange(3)):
                text[draw.randrange(len(text))] = draw.choice(words)
        else:
            text = [draw.choice(words) for _ in range(draw.randrange(1, 250))]
        rows.append((len(rows), draw.choice([" ", " ", "\n"]).join(text)))
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [2048, 3])
def test_groups_match_brute_force(spark, block):
    rows = made_up_rows()
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, bits string")
    found = simhash.near_duplicates(docs, block=block).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == plain_groups(rows)
    assert len(found) == len(rows)


def test_chain_of_close_fingerprints_is_one_group(spark):
    """Links reach over several steps, and a grid cell finds links in either half."""
    draw = random.Random(3)
    chain = [draw.getrandbits(64)]
    for _ in range(40):
        bits = chain[-1]
        for place in draw.sample(range(64), 4):
            bits ^= 1 << place
        chain.append(bits)
    near = simhash.np.array(chain, "u8")
    cells = simhash.cells(near)
    for i in range(40):
        assert set(cells[i].tolist()) & set(cells[i + 1].tolist())


def test_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (3, "a b c d e")], schema)
    assert [r.component_id for r in simhash.near_duplicates(twice).collect()] == [3, 3, 3]
