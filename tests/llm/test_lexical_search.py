"""Ranked search against a plain loop over all documents."""

import math
import random
import re
from collections import Counter

import pytest

from keyflow.llm import lexical_search
from tests.llm.conftest import TEXTS

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, counts) for doc_id, counts in held if counts]
    n_documents, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, counts in held for t in counts)
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            norm = 100 - 25 + 25 * sum(counts.values()) * n_documents // n_terms
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * norm))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1):
            yield item_id, rank, doc_id, -score


def found(spark, docs, items, k):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(items, "item_id string, text string")
    return sorted(tuple(r) for r in lexical_search.search(docs, items, k).collect())


@pytest.mark.parametrize("together, size", [(256, 1 << 14), (1, 7)])
def test_search_equals_a_plain_loop(spark, monkeypatch, together, size):
    monkeypatch.setattr(lexical_search, "TOGETHER", together)
    monkeypatch.setattr(lexical_search, "ITEMS", 4)
    rng = random.Random(1)
    words = [f"w{k}" for k in range(60)] + ["Ünï", "漢字", "It’s"]
    docs = [(n, " ".join(rng.choices(words, [1 / (k + 1) for k in range(63)], k=rng.randint(0, 60)))) for n in range(200)]
    docs += [(1000 + n, docs[n % 3][1]) for n in range(30)]  # ties
    items = [(f"i{n}", ", ".join(rng.choices(words, k=rng.randint(1, 12)))) for n in range(10)]
    items += [("none", None), ("empty", "?!"), ("unknown", "nowhere"), ("single", "W0 w0")]
    assert found(spark, docs, items, 5) == sorted(ranked(docs, items, 5))


def test_small_ranges_and_odd_rows(spark):
    items = [("a", "word3 goes on, AGAIN no id"), ("a", "word3 goes on, AGAIN no id"), ("b", "it's 漢字 ñandú 7777")]
    docs = [t for t in TEXTS if t[0] is not None] + [(None, "no id at all")]
    assert found(spark, docs, items, 20) == sorted(ranked(docs, [items[0], items[2]], 20))
    assert found(spark, [(1, None)], items, 20) == []
    assert found(spark, docs, [], 20) == []


def test_documents_in_many_ranges(spark, monkeypatch):
    docs = [(n, f"common {'rare' if n % 17 == 0 else 'usual'} {'long ' * (n % 5)}") for n in range(100)]
    ranges = []
    monkeypatch.setattr(lexical_search, "RANGE_DOCUMENTS", 8)
    rows = {b"common": 1, b"rare": 2}
    frame = spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    ranges = lexical_search.count_terms(frame, rows).collect()
    assert sum(len(r["ids"]) for r in ranges) == 100
    assert lexical_search.terms_of("A-b’c É9\x7f") == ["a".encode(), "b’c".encode(), "É9".encode()]
