"""Secrets in texts: fixed forms, and strings too random to be words.

Assignments to names like ``password``, access keys and long hexadecimal strings have
fixed forms.  Other credentials show by their randomness: a window slides over each
long run of key characters, its character counts change by one character in and one
out, and its Shannon entropy is held against a limit for the class of characters that
the run uses.  Runs of harmless forms, such as words joined by hyphens, are allowed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import log2

from pyspark.sql import DataFrame

from tidewell.llm.frames import map_texts, pick

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
MIN_VALUE, MIN_ACCESS = 6, 20

WINDOW = 20
RUN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes, narrowest first, with the bits for each character from which a
# window of 20 counts as random.  Random strings of these classes reach about 3.4,
# 3.8 and 4.0 bits.
CLASSES = ((re.compile(r"[0-9]+"), float("inf")),
           (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.1),
           (re.compile(r"[0-9a-z+/_=-]+|[0-9A-Z+/_=-]+"), 3.5),
           (re.compile(r"[0-9A-Za-z+/_=-]+"), 3.75))

# Harmless runs: words and numbers joined by signs, a word with a number after it,
# UUIDs, and the alphabets that encoders spell out.
ALLOWED = (r"(?:(?:[A-Za-z]+|[0-9]+)[+/_=-]+)*(?:[A-Za-z]+|[0-9]+)?[+/_=-]*",
           r"[A-Za-z]+[0-9]+",
           r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
           r".*(?:abcdefghijklmnop|ABCDEFGHIJKLMNOP|0123456789).*",
           r".*EXAMPLE.*")

# count * log2(count) for the counts in a window.
WEIGHTS = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def random_parts(run: str, limit: float) -> Iterator[tuple[int, int]]:
    """The parts of ``run`` covered by windows with at least ``limit`` bits a character."""
    most = WINDOW * (log2(WINDOW) - limit) + 1e-9
    counts = dict.fromkeys(run, 0)
    weight, start, end = 0.0, 0, -1
    for i, entering in enumerate(run):
        n = counts[entering]
        counts[entering] = n + 1
        weight += WEIGHTS[n + 1] - WEIGHTS[n] if n < WINDOW else 0.0
        if i >= WINDOW - 1:
            if weight <= most:
                first = i - WINDOW + 1
                if first > end:
                    if end > 0:
                        yield start, end
                    start = first
                end = i + 1
            leaving = run[i - WINDOW + 1]
            n = counts[leaving]
            counts[leaving] = n - 1
            weight -= WEIGHTS[n] - WEIGHTS[n - 1]
    if end > 0:
        yield start, end


def secret_spans(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """All finds as (start, place in KINDS, end) in code points, in order."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= MIN_VALUE]
    runs = list(RUN.finditer(text))
    for match in runs:
        at, run = match.start(), match.group()
        spans += [(at + m.start(), 1, at + m.end()) for m in ACCESS.finditer(run)
                  if m.end() - m.start() >= MIN_ACCESS]
        spans += [(at + m.start(), 2, at + m.end()) for m in HEX.finditer(run)]
    taken = sorted((start, end) for start, _, end in spans)
    i = 0
    for match in runs:
        at, run = match.start(), match.group()
        limit = next(limit for form, limit in CLASSES if form.fullmatch(run))
        if limit == float("inf") or allowed.fullmatch(run):
            continue
        for start, end in random_parts(run, limit):
            start, end = at + start, at + end
            while i < len(taken) and taken[i][1] <= start:
                i += 1
            if i == len(taken) or taken[i][0] >= end:
                spans.append((start, 3, end))
    return sorted(spans)


def find_secrets(documents: DataFrame, allowed: Sequence[str] = ALLOWED,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of every text: ``doc_id, spans``.

    ``spans`` lists place in :data:`KINDS`, start and end (code points, end exclusive)
    by start, then kind.  Finds of fixed form are kept whatever they overlap; random
    strings only count where they touch none of those, and where their whole run
    matches none of the ``allowed`` patterns.

    Each row gives one row, with its id even where that is null or repeated.  A null
    or empty text has no spans.
    """
    schema = "doc_id long, spans array<struct<kind: int, start: int, end: int>>"
    harmless = "|".join(f"(?:{form})" for form in allowed) or r"(?!)"

    def scan(batch):
        form = re.compile(harmless)
        found = [[{"kind": kind, "start": start, "end": end}
                  for start, kind, end in secret_spans(text.as_py() or "", form)] for text in batch.column(1)]
        yield {"doc_id": batch.column(0), "spans": found}

    return map_texts(pick(documents, doc_id=id_col, text=text_col), schema, scan)
