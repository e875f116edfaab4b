"""Source audits against a plain computation, and skybands against their definition."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np

from tidewell.llm import divergence, jobs

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def plain_audit(rows, least=10, top=10):
    """Every output row, from (text, lang, source) rows."""
    sources, uses, documents = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([value or "" for value in row] for row in rows):
        terms = [term.translate(LOWER) for term in TERM.findall(text)]
        sources[lang].add(source)
        uses[lang, source].update(terms)
        documents[lang].update(set(terms))
    for lang, names in sources.items():
        kept = [term for term, n in documents[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10 ** 9 * (counts[term] + 2) // total for term in kept}

        own = {name: shares(uses[lang, name]) for name in names}
        whole = shares(sum((uses[lang, name] for name in names), Counter()))
        for name in names:
            pairs = [(-sum((own[name][t] - own[o][t]) ** 2 // (own[name][t] + own[o][t]) for t in kept), o.encode())
                     for o in names if o != name]
            terms = [(-((own[name][t] - whole[t]) ** 2 // (own[name][t] + whole[t])), t.encode()) for t in kept
                     if uses[lang, name][t] and own[name][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                for rank, (value, item) in enumerate(found, 1):
                    yield lang, name, part, item.decode(), -value, rank


def test_audit_of_whole_tables(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("text", "lang", "source").collect()
        assert {tuple(row) for row in jobs.source_divergence(spark, folder).collect()} == set(plain_audit(rows))


def test_many_slices_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(divergence, "PAIR_TERMS", 3)
    monkeypatch.setattr(divergence, "HELD_TERMS", 5)
    monkeypatch.setattr(divergence, "SCAN_BYTES", 8)
    words = "Zeta été ünder alpha beta gamma delta naïve 東京 eta-theta iota"
    rows = [(words, "en", "a"), (words + " alpha alpha", "en", "b"), ("ÉTÉ Zeta zeta", "en", None), (None, "en", "c"),
            ("", None, None), ("alone 12", "fr", "a"), ("", "fr", "b"), (words, "en", "a")]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, source string, rank int, LANG string")
    for least, top in ((1, 10), (2, 3), (3, 2)):
        found = {tuple(row) for row in divergence.audit_sources(table, least, top).collect()}
        assert found == set(plain_audit(rows, least, top))
    assert divergence.audit_sources(table.limit(0)).count() == 0


def test_skyband_keeps_terms_with_few_dominators():
    draw = np.random.default_rng(7)
    groups, uses, everywhere = draw.integers(0, 3, 400), draw.integers(0, 9, 400), draw.integers(0, 9, 400)
    terms = draw.permutation(400)
    kept = set(divergence.skyband(groups, uses, everywhere, terms, 3))
    for i in range(400):
        better = (groups == groups[i]) & (uses >= uses[i]) & (everywhere <= everywhere[i]) & (terms < terms[i])
        assert (better.sum() < 3) == (i in kept)
