"""Token counts by byte-pair merging over a heap and a linked list.

A piece of text starts as one symbol for each byte.  A heap holds the adjacent
pairs that can merge, lowest rank first and leftmost among equals; each merge
joins two neighbours of a linked list and offers the two new pairs.  The count
is the number of first symbols less the number of merges: no token ids are
produced.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame

from tidewell.llm import byte_bpe
from tidewell.llm.frames import map_texts, pick


def count_piece(piece: bytes, vocabulary: byte_bpe.Vocabulary) -> int:
    """How many tokens one piece becomes."""
    symbols = [vocabulary.first_ids[b] for b in piece]
    size = len(symbols)
    rank_of, merged_id = vocabulary.ranks.get, vocabulary.merged
    # The rank at which each symbol merges with the next one, None if it can't.
    ranks = [rank_of(a << 32 | b) for a, b in zip(symbols, symbols[1:])]
    heap = [rank << 32 | i for i, rank in enumerate(ranks) if rank is not None]
    heapify(heap)
    ranks.append(None)
    after, before = list(range(1, size + 1)), list(range(-1, size - 1))
    merges = 0
    while heap:
        entry = heappop(heap)
        rank, i = entry >> 32, entry & 0xFFFFFFFF
        if ranks[i] != rank:
            continue  # a neighbour has changed since
        merges += 1
        symbol = symbols[i] = merged_id[rank]
        j = after[i]
        ranks[j] = None
        after[i] = k = after[j]
        if k < size:
            before[k] = i
            ranks[i] = rank = rank_of(symbol << 32 | symbols[k])
            if rank is not None:
                heappush(heap, rank << 32 | i)
        else:
            ranks[i] = None
        h = before[i]
        if h >= 0:
            ranks[h] = rank = rank_of(symbols[h] << 32 | symbol)
            if rank is not None:
                heappush(heap, rank << 32 | h)
    return size - merges


@lru_cache(maxsize=2)
def counter(vocabulary_text: str):
    """A function that counts the tokens of a whole text."""
    vocabulary = byte_bpe.load(vocabulary_text)
    count_section = byte_bpe.WordWise(lambda piece: count_piece(piece, vocabulary), sum)

    def count(text: str) -> int:
        sections, special = vocabulary.sections(text)
        return len(special) + sum(map(count_section, sections))

    return count


def count_tokens(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 1024) -> DataFrame:
    """Tokens of each whole text: ``doc_id, n_bytes, n_tokens, over_limit``.

    One row for each input row, repeated ids included.  A null text counts as
    empty and has no tokens; special tokens spelled out in a text count as one
    token each.  ``over_limit`` tells whether there are more than ``limit``.
    """
    vocabulary_text = byte_bpe.read_vocabulary_file(docs.sparkSession, vocabulary_path)

    def per_batch(batch):
        count = counter(vocabulary_text)
        texts = [t or "" for t in batch.column(1).to_pylist()]
        counts = [count(t) for t in texts]
        yield {"doc_id": batch.column(0), "n_bytes": [len(t.encode()) for t in texts],
               "n_tokens": counts, "over_limit": [n > limit for n in counts]}

    source = pick(docs, doc_id=id_col, text=text_col)
    kind = dict(source.dtypes)["doc_id"]
    return map_texts(source, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean",
                     per_batch)
