"""Ranked search against scoring every document, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import lexical


def plain_search(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text or "")
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))
    counted = [(i, terms(t)) for i, t in docs]
    texts, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in set(items):
        found = []
        for doc_id, counts in counted:
            m = 75 + 25 * counts.total() * texts // length
            score = sum(
                n * math.floor(1000 * math.log((2 * texts + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m))
                for t, n in terms(text).items() if counts[t]
            )
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("postings, query_bytes", [(1 << 21, 1 << 24), (50, 600)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, postings, query_bytes):
    monkeypatch.setattr(lexical, "TASK_POSTINGS", postings)
    monkeypatch.setattr(lexical, "QUERY_BYTES", query_bytes)
    draw = random.Random(3)
    words = ["the", "The", "été", "Été", "x1", *(f"w{n}" for n in range(150))]
    text = lambda size: draw.choice([" ", "_", "\n", ", "]).join(words[int(len(words) * draw.random() ** 3)] for _ in range(size))
    docs = [(i, text(draw.choice([1, 5, 5, 5, 30, 400]))) for i in range(500)]
    docs += [docs[3], docs[3], (700, None), (701, ""), (702, "-_-"), (None, "w1 w2"), (703, "the " * 200_000)]
    items = [(i, text(12)) for i in range(40)] + [(50, None), (51, ""), (52, "nowhere"), (53, "the w1 w1"), (53, "the w1 w1")]
    found = lexical.search_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id int, text string"), k=7
    )
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id int, text string")
    for left, right in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("false"), items.limit(0))):
        found = lexical.search_documents(left, right)
        assert found.columns == ["item", "rank", "id", "score"] and found.count() == 0
