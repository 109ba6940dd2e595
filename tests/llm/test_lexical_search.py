"""Ranked search: equal to scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from conformer.llm import lexical_search
from conformer.llm.lexical_search import search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return _TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _ranking(docs, items, wanted=10):
    """Every document scored for every item, straight from the definition."""
    counts = {d: Counter(_terms(t)) for d, t in docs}
    n, length = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            damping = 25 + (75 * c.total() * n) // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                        for t in _terms(text) if c[t])
            scores.append((-score, doc))
        result += [(item, k, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:wanted], 1) if s]
    return result


def _made_up(seed, docs=300, items=25):
    """Invented texts over a small vocabulary, so that many documents tie; the items repeat terms."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(150)] + ["Ärger", "ÄRGER", "x-y", "naïve", "日本", "A1b", "İx"]
    text = lambda most: " ".join(rng.choice(words[:rng.choice([5, 40, len(words)])]) for _ in range(rng.randint(1, most)))
    rows = [(k, text(60)) for k in range(docs)]
    rows += [(docs + k, rows[3][1]) for k in range(40)] + [(docs + 50, None), (docs + 51, ""), (docs + 52, "-- .."), (docs + 53, text(40_000))]
    asked = [(k, text(90)) for k in range(items)] + [(items, None), (items + 1, "unknown"), (items + 2, rows[3][1]), (items + 3, "w1 " * 70)]
    return rows, asked


def _found(spark, rows, asked, parts=3):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    found = search(docs, spark.createDataFrame(asked, "item_id long, text string")).collect()
    return sorted((r.item_id, r.rank, r.doc_id, r.score) for r in found)


def test_search_equals_scoring_every_document(spark):
    rows, asked = _made_up(1)
    assert _found(spark, rows, asked) == sorted(_ranking(rows, asked))


def test_small_blocks_and_several_passes_change_nothing(spark, monkeypatch):
    rows, asked = _made_up(2)
    want = _found(spark, rows, asked, 5)
    monkeypatch.setattr(lexical_search, "ITEMS_PER_PASS", 7)
    assert _found(spark, rows, asked, 2) == want == sorted(_ranking(rows, asked))


def test_empty_tables_and_other_columns(spark):
    docs = spark.createDataFrame([("b", "one two", 1), ("a", "one two", 2), (None, "one two", 3)], "doc_id string, text string, score int")
    items = spark.createDataFrame([("q", "two three", 5)], "item_id string, text string, rank int")
    assert [r.doc_id for r in search(docs, items).orderBy("rank").collect()] == ["a", "b", None]
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
