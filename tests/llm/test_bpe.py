"""Token counts and the BPE codec against the tokenizers library."""

from __future__ import annotations

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewell.llm import bpe_codec, byte_bpe, token_counts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def texts():
    """Made-up texts that mix letters, marks, every kind of space and special tokens."""
    draw = random.Random(5)
    parts = ["a", "b", "the", " ", "  ", "\n", "é", "<|endoftext|>", "1", "½", "中", "\xa0",
             "\x85", "\x1c", "'s", "'S", "꟎", "\U0001f600", "́", "\t", "'ll", "aaaa"]
    made = ["".join(draw.choice(parts) for _ in range(draw.randrange(60))) for _ in range(1500)]
    return [None, "", " ", "a ", "a  ", "a \n ", "a \xa0 \xa0", "a \xa0 \xa0 \xa0b", "a\n \nb",
            "a" * 30_000, " " * 3000, *made]


def test_counts_and_ids_match_the_library(spark, path, library):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "y") for i, t in rows],
                                 "doc_id long, text string, n_tokens string")
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs, path).collect()}
    ids = {r.doc_id: r.token_ids for r in bpe_codec.encode(docs, path).collect()}
    trips = {r.doc_id: r for r in bpe_codec.round_trip(docs, path).collect()}
    back = {r.doc_id: r.text for r in bpe_codec.decode(bpe_codec.encode(docs, path), path).collect()}
    assert len(counts) == len(ids) == len(rows)
    for i, text in rows:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids[i] == expected
        assert (counts[i].n_tokens, counts[i].n_bytes) == (len(expected), len((text or "").encode()))
        assert counts[i].over_limit == (len(expected) > 1024)
        assert back[i] == library.decode(expected, skip_special_tokens=False) == (text or "")
        assert trips[i].ids_sha256 == sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        assert trips[i].decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_splitting_matches_the_library_for_every_code_point(library):
    every = "".join(f"a{chr(c)}a1{chr(c)}1 {chr(c)}\n" for c in range(0x40000)
                    if not 0xD800 <= c < 0xE000)
    shown = byte_bpe.byte_characters()
    assert ([p for p, _ in library.pre_tokenizer.pre_tokenize_str(every)]
            == ["".join(shown[b] for b in p.encode()) for p in byte_bpe.pieces(every)])


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(docs, path).count() == 0
    assert bpe_codec.round_trip(docs, path).count() == 0
