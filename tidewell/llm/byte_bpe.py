"""Byte-level BPE vocabulary: splitting texts into pieces and looking up merges.

Reads the JSON file format of the ``tokenizers`` library (a byte-level BPE model
without a normalizer).  The merge loops themselves live in ``token_counts``
(heap over a linked list) and ``bpe_codec`` (segment tree).
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import regex
from pyspark.sql import SparkSession

# The split pattern of byte-level BPE: contractions, letters, numbers, other
# marks, white space.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Letters and numbers of Unicode 17 (code points in hexadecimal), which ``regex``
# knows and the tokenizers library takes for other marks.
NEW_LETTERS = """
558 58b-58c 88f c5c cdc 208f 209d-209f a7ce-a7cf a7d2 a7d4 a7dd a7e2 a7f1 ab6c-ab6d 107bb-107bf
10940-10959 10ec5-10ec7 10ed9-10eee 11b0a 11db0-11ddb 11de0-11de9 11df1 1246f 12475-1247f
12550-12686 16ea0-16eb8 16ebb-16ed3 16ff2-16ff6 187f8-187ff 18cd6-18cda 18d09-18d20 18d80-18df2
18e00-19191 191a0-191d2 1b123-1b128 1b168 1d6a6 1df1f-1df24 1df2b-1df81 1df90-1df96 1dfcd-1dfff
1e6c0-1e6de 1e6e0-1e6e2 1e6e4-1e6e5 1e6e7-1e6ed 1e6f0-1e6f4 1e6fe-1e6ff 2b73a-2b73f 2b81e
2cea2-2cead 323b0-33479 3d000-3fc3f
"""
NEW_LETTER = regex.compile("[" + "".join(
    "-".join(chr(int(end, 16)) for end in span.split("-")) for span in NEW_LETTERS.split()) + "]")
# A space inside a piece: after white space, and before more of it or the end.
INNER_SPACE = re.compile(r" (?<=\s )(?:\s|\Z)")
# A code point that no Unicode version gives a category.
OTHER_MARK = "\u0378"
NO_RANK = 1 << 62


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1),
             *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Ids, merge ranks and special tokens of one vocabulary file."""

    def __init__(self, text: str):
        file = json.loads(text)
        ids = file["model"]["vocab"]
        characters = byte_characters()
        byte_of = {c: b for b, c in enumerate(characters)}
        self.first_ids = [ids[c] for c in characters]
        self.special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        # The rank of each pair (left id, right id packed into one integer), and
        # the id that the merge of each rank makes.
        self.ranks, self.merged = {}, []
        for rank, merge in enumerate(file["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        self.spelling = {}
        for token, number in [*ids.items(), *self.special.items()]:
            known = all(c in byte_of for c in token)
            self.spelling[number] = (bytes(byte_of[c] for c in token) if known
                                     else token.encode())
        self._special = (regex.compile("|".join(map(regex.escape, sorted(
            self.special, key=len, reverse=True)))) if self.special else None)

    def sections(self, text: str) -> tuple[list[str], list[int]]:
        """The texts between special tokens, and the special tokens' ids between them."""
        if self._special is None:
            return [text], []
        found = self._special.findall(text)
        return (self._special.split(text), [self.special[f] for f in found]) if found else ([text], [])


def pieces(text: str) -> list[str]:
    """Split a text into the pieces inside which merges may happen."""
    if text.isascii():
        return PIECE.findall(text)
    newer = [c for c in set(text) if c > "\u0557" and NEW_LETTER.match(c)]
    if not newer:
        return PIECE.findall(text)
    view = text.translate(dict.fromkeys(map(ord, newer), OTHER_MARK))
    return [text[m.start():m.end()] for m in PIECE.finditer(view)]


@lru_cache(maxsize=2)
def load(text: str) -> Vocabulary:
    """The parsed vocabulary, kept for the later tasks of the same worker."""
    return Vocabulary(text)


def read_vocabulary_file(spark: SparkSession, path: str) -> str:
    """The file's text, read once on the driver and sent along with the tasks.

    A vocabulary has a fixed size of a few MB whatever the corpus.  ``path`` is
    a local path or one that Spark's file systems know.
    """
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()


class Memory(dict):
    """Results of ``compute`` by argument, remembered for short arguments.

    It is emptied when it is full, so the space it takes is bounded.
    """

    def __init__(self, compute, entries: int = 500_000, longest: int = 48):
        super().__init__()
        self._compute, self._entries, self._longest = compute, entries, longest

    def __missing__(self, key: str):
        value = self._compute(key)
        if len(key) <= self._longest:
            if len(self) >= self._entries:
                self.clear()
            self[key] = value
        return value


class WordWise:
    """Applies a function of pieces to whole texts, word by word.

    Only a space between other white space, or at the end after some, lies inside
    a piece.  A text without such spaces can be cut at every space, and what each
    word gives is remembered.  ``total`` joins the results of parts: ``sum`` for counts,
    ``b"".join`` for encoded ids.
    """

    def __init__(self, of_piece, total):
        self._total = total
        self._piece = Memory(lambda piece: of_piece(piece.encode()))
        self._word = Memory(lambda word: self._split(" " + word))

    def _split(self, text: str):
        return self._total(map(self._piece.__getitem__, pieces(text)))

    def __call__(self, text: str):
        if INNER_SPACE.search(text):
            return self._split(text)
        first, *words = text.split(" ")
        return self._total([self._split(first), *map(self._word.__getitem__, words)])
