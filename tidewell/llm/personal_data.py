"""Personal data: fixed patterns, and bootstrapped extraction of what they miss.

Identifiers of a certain form (e-mail and IP addresses, card and phone numbers)
are seeds.  The two words before a seed are a lexical pattern.  Identifier-like
strings that no fixed form accepts are candidates; patterns and instances form a
graph, scored in turns: a pattern is as good as the instances it leads to, out
of all the places where its words occur in the corpus, and a candidate is as
good as its best pattern.  Accepted candidates support further patterns in the
next turn, until the scores settle.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.llm import words
from tidewell.llm.decontaminate import shingle_bitmap, shingle_counts
from tidewell.llm.frames import NumberedRows, joined, map_texts, pick, written

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats give the same matches as greedy ones here, in linear time.
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Whether each ASCII character can stand before the @; the last entry is for all others.
LOCAL_CHARACTER = [*(bool(re.match(r"[A-Za-z0-9._%+-]", chr(c))) for c in range(128)), False]
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
# Identifier-like strings: something@something, and numbers with separators.
LOOSE = re.compile(r"[^\s@<>\"']{1,64}@[^\s@<>\"']{1,255}|[0-9(](?:[ ().-]{0,2}[0-9]){6,18}(?![0-9])")
# Groups of hexadecimal digits between colons, as in IPv6 addresses, and other dotted numbers.
IP_LIKE = re.compile(r"(?<![\w.])(?:(?=:*[0-9A-Fa-f])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?:(?<=[0-9A-Fa-f])|(?<=::))"
                     r"|[0-9]{1,5}(?:\.[0-9]{1,5}){2,7})(?!\w|:[0-9A-Fa-f:]|\.[0-9])")

MIN_INSTANCES = 3
MIN_CONFIDENCE = 0.6
# Scoring ends when a turn adds no more than this to all confidences together.
SETTLED = 1e-4


def passes_luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    doubled = sum(map(int, "".join(str(2 * int(d)) for d in digits[-2::-2])))
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str):
    at, end = text.find("@"), 0
    while at >= 0:
        host = HOST.match(text, at)
        if host:
            start = at
            while start > end and LOCAL_CHARACTER[min(ord(text[start - 1]), 128)]:
                start -= 1
            if start < at:
                yield start, host.end()
                end = host.end()
        at = text.find("@", max(at + 1, end))


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Identifiers of a certain form: (place in KINDS, start, end) in code points."""
    spans = [(0, a, b) for a, b in _emails(text)]
    if re.search("[0-9]", text) is None:
        return spans
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in match.group().split(".")):
            spans.append((1, *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 13:
            digits = NOT_DIGITS.sub("", match.group())
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(NOT_DIGITS.sub("", match.group())) <= 15:
            spans.append((3, *match.span()))
    return spans


def candidate_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifier-like strings apart from the certain ones, by the kinds they look like."""
    if "@" not in text and text.count(":") < 2 and re.search("[0-9]", text) is None:
        return []
    taken = sorted((a, b) for _, a, b in certain)
    spans = []
    for form in (LOOSE, IP_LIKE):
        i = 0
        for match in form.finditer(text):
            start, end = match.span()
            while i < len(taken) and taken[i][1] <= start:
                i += 1
            if i < len(taken) and taken[i][0] < end:
                continue
            if form is IP_LIKE:
                kind = 1
            elif "@" in match.group():
                kind = 0
            else:
                kind = 2 if len(NOT_DIGITS.sub("", match.group())) >= 13 else 3
            spans.append((kind, start, end))
    return spans


def _lead_patterns(texts: list[bytes]) -> np.ndarray:
    """The hash of the last two words of each text; 0 where there are fewer."""
    data, starts = joined(texts, b"\n")
    word_starts, _, hashes = words.find_words(data)
    bounds = np.searchsorted(word_starts, starts)
    pairs = words.shingle_hashes(hashes, 2)
    found = np.zeros(len(texts), np.uint64)
    full = np.diff(bounds) >= 2
    found[full] = pairs[bounds[1:][full] - 2]
    return found


def _occurrences(source: DataFrame) -> DataFrame:
    """For each row: ``doc_id, spans, found``; spans are the certain ones.

    ``found`` has every certain or candidate string with its pattern.
    """
    def per_batch(batch):
        all_spans, found, leads, owners = [], [], [], []
        for i, text in enumerate(batch.column(1).to_pylist()):
            text = text or ""
            certain = sorted(certain_spans(text))
            all_spans.append([dict(zip(("kind", "start", "end"), s)) for s in certain])
            found.append([])
            for is_seed, spans in ((True, certain), (False, candidate_spans(text, certain))):
                for kind, start, end in spans:
                    leads.append(text[max(0, start - 60):start].encode())
                    owners.append({"kind": kind, "start": start, "end": end, "seed": is_seed,
                                   "value": text[start:end].lower()})
                    found[i].append(owners[-1])
        for owner, pattern in zip(owners, _lead_patterns(leads).view(np.int64).tolist()):
            owner["pattern"] = pattern
        yield {"doc_id": batch.column(0), "spans": all_spans, "found": found}

    span = "kind: int, start: int, `end`: int"
    return map_texts(source, f"doc_id {dict(source.dtypes)['doc_id']}, spans array<struct<{span}>>, "
                     f"found array<struct<{span}, seed: boolean, value: string, pattern: long>>", per_batch)


def _accepted(found: DataFrame, source: DataFrame, min_instances: int, min_confidence: float) -> DataFrame:
    """``kind, pattern`` of the patterns that lead to identifiers with enough confidence."""
    edges = found.where("pattern <> 0").select("kind", "pattern", "value", "seed")
    supported = (edges.groupBy("kind", "pattern").agg(F.count("*").alias("n"))
                 .where(F.col("n") >= min_instances).select("kind", "pattern"))
    edges = written(edges.join(supported, ["kind", "pattern"], "left_semi"), "personal-data-edges")
    hashes = edges.select(F.col("pattern").alias("hash")).distinct()
    everywhere = written(shingle_counts(source, [2], shingle_bitmap(hashes)), "personal-data-patterns")
    scores, total = None, 0.0
    while True:
        if scores is None:
            trusted = edges.where("seed").withColumn("weight", F.lit(1.0))
        else:
            best = (edges.join(scores, ["kind", "pattern"]).groupBy("kind", "value")
                    .agg(F.max("confidence").alias("best")))
            trusted = (edges.join(best, ["kind", "value"], "left")
                       .withColumn("weight", F.when(F.col("seed"), 1.0).otherwise(F.col("best")))
                       .where("weight is not null"))
        scores = (trusted.groupBy("kind", "pattern")
                  .agg(F.sum("weight").alias("led"), F.approx_count_distinct("value").alias("values"))
                  .where(F.col("values") >= min_instances)
                  .join(everywhere.withColumnRenamed("hash", "pattern"), "pattern")
                  .withColumn("confidence", F.col("led") / F.greatest("count", "led"))
                  .where(F.col("confidence") >= min_confidence)
                  .select("kind", "pattern", "confidence"))
        scores = written(scores, "personal-data-scores")
        # Trust only grows from turn to turn, so the total rises to a limit.
        before, total = total, scores.agg(F.sum("confidence")).first()[0] or 0.0
        if total - before <= SETTLED:
            return scores.select("kind", "pattern")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_instances: int = MIN_INSTANCES,
                       min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Personal data in each whole text: ``row, doc_id, certain, spans``.

    Both are arrays of ``(kind, start, end)``, in the order of KINDS and then of
    place, counted in code points with the end exclusive.  ``certain`` has the
    identifiers of a fixed form; ``spans`` adds those that a learned pattern of
    two words leads to: one that came before at least ``min_instances`` different
    identifiers, and before an identifier in at least ``min_confidence`` of all
    its places.  ``row`` numbers the rows, so that repeated ids stay apart.  Null
    and empty texts have no spans.
    """
    source = pick(docs, doc_id=id_col, text=text_col)
    scanned = written(_occurrences(source).withColumn("row", F.monotonically_increasing_id()),
                      "personal-data")
    found = scanned.select("row", F.explode("found").alias("f")).select("row", "f.*")
    patterns = _accepted(found, source, min_instances, min_confidence)
    added = (found.where("not seed").join(patterns, ["kind", "pattern"], "left_semi")
             .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    return (scanned.select("row", "doc_id", F.col("spans").alias("certain"))
            .join(added, "row", "left")
            .select("row", "doc_id", "certain", F.sort_array(F.when(F.col("added").isNull(), F.col("certain"))
                                                             .otherwise(F.concat("certain", "added")))
                    .alias("spans")))


def mask(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span replaced by its kind, as ``[email]``; overlaps merge."""
    if not text or not spans:
        return text
    parts, end = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= end:
            parts += [text[end:span["start"]], f"[{KINDS[span['kind']]}]"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in each text replaced by its kind.

    Every row gives one row, whether or not it has an id of its own; null texts stay null.
    """
    numbered = NumberedRows(docs, "numbered-texts")
    text = numbered.place(text_col)
    found = (find_personal_data(numbered.rows, "row", text).where(F.size("spans") > 0)
             .select(F.col("doc_id").alias("row"), "spans"))

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else mask(t, list(s)) for t, s in zip(texts, spans)], dtype=object)

    return numbered.named(numbered.rows.join(found, "row", "left").withColumn(text, masked(text, "spans")))
