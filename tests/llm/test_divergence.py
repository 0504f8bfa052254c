"""Word divergences between sources, against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from crashlens.llm import divergence


def _expected(rows, least_documents=3, top=200):
    """The audit of ``text, lang, source`` rows, term by term."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups.add((lang, source))
        counts[lang, source].update(words)
        documents[lang].update(set(words))
    found = set()
    for lang, source in groups:
        kept = [t for t, n in documents[lang].items() if n >= least_documents]
        names = [s for own, s in groups if own == lang]

        def shares(counter, kept=kept):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // (total + len(kept)) for t in kept}

        p = shares(counts[lang, source])
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        pairs = []
        for other in names:
            if other != source:
                q = shares(counts[lang, other])
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
        terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
        for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            found |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(values)}
    return found


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_registered_audit_equals_plain_counting(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    given = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("text", "lang", "source").collect()
    found = divergence.source_divergences(spark, folder)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert _rows(found) == _expected(given)


def test_odd_rows_and_ties(spark, docs, texts):
    assert _rows(divergence.audit_sources(docs, top_terms=5)) == _expected([t for t in texts.values()], top=5)
    rows = [("Ä b-B  b ß1", "x", "s"), ("b ä", "x", "t"), ("Ä B", "x", "u"), (None, "x", None), ("only once", None, "s"), (None, None, "t")]
    small = spark.createDataFrame(rows * 2, "text string, lang string, source string")
    assert _rows(divergence.audit_sources(small)) == _expected(rows * 2)


def test_languages_without_terms_and_empty_tables(spark, no_docs):
    assert divergence.audit_sources(no_docs).count() == 0
    small = spark.createDataFrame([("a", "x", "s"), ("b", "x", "t")], "text string, lang string, source string")
    assert _rows(divergence.audit_sources(small)) == {("x", "s", "pair", "t", 0, 1), ("x", "t", "pair", "s", 0, 1)}


def test_spilled_stripes_add_up(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(divergence, "SPILL_COUNTS", 50)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 40)
    assert _rows(divergence.audit_sources(docs)) == _expected([t for t in texts.values()])


def test_shares_are_exact_for_large_counts():
    import numpy as np

    counts, total, terms = [0, 7, 10**13, 250_000_000_000_001], 280_000_000_000_003, 10_000_019
    found = divergence._shares(np.array(counts), np.int64(total), terms)
    assert found.tolist() == [1 + 10**9 * (c + 1) // (total + terms) for c in counts]
