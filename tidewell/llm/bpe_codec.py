"""BPE encoding with a segment tree over adjacent pair ranks, and decoding.

The leaves of the tree hold, for each symbol of a piece, the rank of its merge
with the next one; every inner node holds the smaller of its children.  So the
root names the leftmost pair of the lowest rank.  A merge changes at most three
leaves, each in logarithmic time, until no pair can merge.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame

from tidewell.llm import byte_bpe
from tidewell.llm.frames import map_texts, pick


def encode_piece(piece: bytes, vocabulary: byte_bpe.Vocabulary) -> list[int]:
    """Token ids of one piece."""
    symbols = [vocabulary.first_ids[b] for b in piece]
    size = len(symbols)
    if size < 2:
        return symbols
    rank_of, merged_id, none = vocabulary.ranks.get, vocabulary.merged, byte_bpe.NO_RANK
    width = 1 << (size - 1).bit_length()
    tree = [none] * (2 * width)
    for i in range(size - 1):
        rank = rank_of(symbols[i] << 32 | symbols[i + 1])
        if rank is not None:
            tree[width + i] = rank << 32 | i
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    while tree[1] != none:
        root = tree[1]
        i = root & 0xFFFFFFFF
        symbol = symbols[i] = merged_id[root >> 32]
        j = after[i]
        symbols[j] = -1
        after[i] = k = after[j]
        rank = None
        if k < size:
            before[k] = i
            rank = rank_of(symbol << 32 | symbols[k])
        tree[width + i] = none if rank is None else rank << 32 | i
        tree[width + j] = none
        h = before[i]
        if h >= 0:
            rank = rank_of(symbols[h] << 32 | symbol)
            tree[width + h] = none if rank is None else rank << 32 | h
        else:
            h = i
        # The three paths to the root soon meet.
        h, i, j = h + width, i + width, j + width
        while i > 1:
            h, i, j = h >> 1, i >> 1, j >> 1
            left, right = tree[2 * i], tree[2 * i + 1]
            tree[i] = left if left < right else right
            if h != i:
                left, right = tree[2 * h], tree[2 * h + 1]
                tree[h] = left if left < right else right
            if j != i:
                left, right = tree[2 * j], tree[2 * j + 1]
                tree[j] = left if left < right else right
    return [s for s in symbols if s >= 0]


class Codec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, vocabulary: byte_bpe.Vocabulary):
        self._vocabulary = vocabulary
        self._section = byte_bpe.WordWise(
            lambda piece: np.array(encode_piece(piece, vocabulary), "<u4").tobytes(), b"".join)

    def encode(self, text: str) -> np.ndarray:
        """Token ids; special tokens spelled out in the text become their own ids."""
        sections, special = self._vocabulary.sections(text)
        parts = [self._section(sections[0])]
        for number, section in zip(special, sections[1:]):
            parts += [np.array([number], "<u4").tobytes(), self._section(section)]
        return np.frombuffer(b"".join(parts), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids spell, special tokens included."""
        spelled = b"".join(map(self._vocabulary.spelling.__getitem__, ids.tolist()))
        return spelled.decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary_text: str) -> Codec:
    return Codec(byte_bpe.load(vocabulary_text))


def encode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Token ids of each whole text: ``doc_id, token_ids, exact``.

    ``exact`` tells whether the ids decode to the same text.  One row for each
    input row; a null or empty text has an empty array.
    """
    vocabulary_text = byte_bpe.read_vocabulary_file(docs.sparkSession, vocabulary_path)

    def per_batch(batch):
        encoder = codec(vocabulary_text)
        texts = [t or "" for t in batch.column(1).to_pylist()]
        ids = [encoder.encode(t).astype(np.int32) for t in texts]
        yield {"doc_id": batch.column(0), "token_ids": ids,
               "exact": [encoder.decode(i) == t for i, t in zip(ids, texts)]}

    source = pick(docs, doc_id=id_col, text=text_col)
    return map_texts(source, f"doc_id {dict(source.dtypes)['doc_id']}, token_ids array<int>, "
                     "exact boolean", per_batch)


def decode(tokens: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
           ids_col: str = "token_ids") -> DataFrame:
    """The text that each row's token ids spell: ``doc_id, text``; null ids give an empty text."""
    vocabulary_text = byte_bpe.read_vocabulary_file(tokens.sparkSession, vocabulary_path)

    def per_batch(batch):
        decoder = codec(vocabulary_text)
        texts = [decoder.decode(np.array(ids or [], np.int64))
                 for ids in batch.column(1).to_pylist()]
        yield {"doc_id": batch.column(0), "text": texts}

    source = pick(tokens, doc_id=id_col, token_ids=ids_col)
    return map_texts(source, f"doc_id {dict(source.dtypes)['doc_id']}, text string", per_batch)


def round_trip(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Digests of each whole text's encoding and of what it decodes to.

    Columns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: the hashes cover
    the ids as little-endian unsigned 32-bit integers and the decoded text in
    UTF-8.  Encoding and decoding in one pass leaves no ids to store.
    """
    vocabulary_text = byte_bpe.read_vocabulary_file(docs.sparkSession, vocabulary_path)

    def per_batch(batch):
        both = codec(vocabulary_text)
        counts, encoded, decoded = [], [], []
        for text in batch.column(1).to_pylist():
            ids = both.encode(text or "")
            counts.append(len(ids))
            encoded.append(sha256(ids.tobytes()).hexdigest())
            decoded.append(sha256(both.decode(ids).encode()).hexdigest())
        yield {"doc_id": batch.column(0), "n_tokens": counts, "ids_sha256": encoded,
               "decoded_sha256": decoded}

    source = pick(docs, doc_id=id_col, text=text_col)
    return map_texts(source, f"doc_id {dict(source.dtypes)['doc_id']}, n_tokens long, "
                     "ids_sha256 string, decoded_sha256 string", per_batch)
