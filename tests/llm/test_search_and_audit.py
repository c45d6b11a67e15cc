"""Lexical search and the source audit against plain versions of their definitions."""

import math
import re
from collections import Counter, defaultdict

import pytest

from sitepulse.llm import divergence, lexical_search

WORDS = "Der Ärger mit dem x1 Zug İst groß a b c ñu 日本 don't re-use A B".split()


def some_docs(n: int = 400) -> list[tuple]:
    """Documents of uneven length over a small vocabulary, with null, empty and repeated ones."""
    docs = []
    for i in range(n):
        length = 3000 if i == 7 else i * 37 % 29
        text = " ".join(WORDS[(i * i + j * (i % 5 + 1) * 7 + j * j) % len(WORDS)] for j in range(length))
        docs.append((i, text, "de" if i % 3 else None, f"s{i % 4}" if i % 11 else None, i))
    docs += [(n, None, "de", "s1", 0), (n + 1, "", "fr", "alone", 0), (n + 2, "x1 x1 x1", "fr", "other", 0), (n + 3, docs[5][1], *docs[5][2:])]
    return docs


SCHEMA = "doc_id long, text string, lang string, source string, score long"


def ranked_plainly(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def terms(text):
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    found = {d[0]: Counter(terms(d[1])) for d in docs}
    found = {d: c for d, c in found.items() if c}
    n_docs, total = len(found), sum(sum(c.values()) for c in found.values())
    df = Counter(t for c in found.values() for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, counts in found.items():
            m = 50 + 50 * sum(counts.values()) * n_docs // total
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m))
                for t in set(terms(text)) & set(counts)
            )
            scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1) if score]
    return sorted(out, key=str)


@pytest.mark.parametrize("k, width", [(5, 512), (50, 2), (1000, 512)])
def test_search_equals_scoring_every_document(spark, monkeypatch, k, width):
    monkeypatch.setattr(lexical_search, "WIDTH", width)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 2)
    docs = some_docs()
    queries = [(1, "Groß ÄRGER"), (2, "a b c A"), (3, "nowhere"), (4, None), (5, "日本 x1 don't"), (None, "Zug")]
    found = lexical_search.search(spark.createDataFrame(docs, SCHEMA).repartition(7), spark.createDataFrame(queries, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect()), key=str) == ranked_plainly(docs, queries, k)


def test_search_of_nothing(spark):
    docs, none = spark.createDataFrame(some_docs(9), SCHEMA), spark.createDataFrame([], "item_id long, text string")
    assert lexical_search.search(docs, none).count() == 0
    assert lexical_search.search(docs.limit(0), none.union(spark.sql("SELECT 1L, 'a b'"))).count() == 0


def audited_plainly(docs: list[tuple], min_docs: int, top: int) -> set[tuple]:
    held, groups = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in docs:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", folded)
        held[lang or ""].update(set(terms))
        groups[lang or "", source or ""].update(terms)
    out = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in held[lang].items() if n >= min_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        sources = {s: c for (other, s), c in groups.items() if other == lang}
        whole = shares(sum(sources.values(), Counter()))
        p = {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s)
            terms = sorted((whole[t] - p[s][t], t.encode()) for t in kept if sources[s][t] and p[s][t] > whole[t])[:top]
            out |= {(lang, s, "pair", o, -v, i) for i, (v, o) in enumerate(pairs, 1)}
            out |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(terms, 1)}
    return out


@pytest.mark.parametrize("top", [2, 50])
def test_audit_equals_its_definition(spark, monkeypatch, top):
    monkeypatch.setattr(divergence, "TOP", top)
    docs = some_docs()
    found = divergence.audit(spark.createDataFrame(docs, SCHEMA).repartition(5)).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == audited_plainly(docs, 30, top)


def test_audit_of_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skyband_holds_the_best_of_every_ranking():
    import numpy as np

    rng = np.random.default_rng(3)
    count, count_lang, place = rng.integers(0, 40, 500), rng.integers(0, 40, 500), rng.permutation(500)
    kept = divergence.skyband(count, count_lang, place, 5)
    assert len(kept) < 250
    for a, b in [(1, 1), (3, 1), (1, 7), (0, 1), (1, 0)]:
        assert set(np.lexsort((place, b * count_lang - a * count))[:5].tolist()) <= set(kept)
