"""Similar documents against a comparison of all pairs, on texts made up for these tests."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tessera.llm import jaccard


def plain_components(texts: dict[int, str | None], shingle: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text in texts.items():
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        width = min(shingle, len(words))
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()
    roots = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and both * 100 >= percent * len(sets[a] | sets[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = {i: low if r == high else r for i, r in roots.items()}
    return {i: (len(sets[i]), roots[i]) for i in texts}


def drifting_texts(count: int) -> dict[int, str | None]:
    """Texts that start as copies of a few and lose or change words step by step."""
    draw = random.Random(11)
    word = lambda: draw.choice("ABCDEFGHIJabcdefghijklmnopqrstuvwxyz") + str(draw.randrange(400))
    passage = " ".join(word() for _ in range(40))
    texts: list[str] = [" ".join(word() for _ in range(size)) for size in (1, 2, 3, 7, 12, 12, 40, 150, 600)]
    while len(texts) < count:
        words = draw.choice(texts).split()
        for _ in range(draw.choice([0, 1, 1, 2, 8])):
            at = draw.randrange(len(words))
            words[at : at + draw.choice([0, 1])] = [word()]
        texts.append(draw.choice(["  ", "\t"]).join(words))
        if draw.random() < 0.1:
            texts.append(f"{' '.join(word() for _ in range(60))} {passage}")
    return dict(enumerate(texts)) | {9000: None, 9001: "", 9002: " \n ", 9003: "ÄÖ ä", 9004: "äö ä"}


@pytest.mark.parametrize("shingle, percent, block", [(3, 90, 1 << 22), (3, 90, 3000), (5, 80, 1 << 22), (1, 70, 2000)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, shingle, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_ELEMENTS", block)
    texts = drifting_texts(400)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, component_id string")
    got = jaccard.similar_documents(docs, shingle=shingle, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == plain_components(texts, shingle, percent)


def test_repeated_rows_long_texts_and_empty_tables(spark):
    long = " ".join(str(i) for i in range(300_000))
    rows = [(5, "a b c d"), (5, "a b c d"), (3, "A b c d"), (None, "a b c d"), (7, long), (8, long + " x"), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, jaccard.similar_documents(docs, shingle=3, percent=90).collect()), key=str)
    assert got == sorted([(5, 2, 3), (5, 2, 3), (3, 2, 3), (None, 2, 3), (7, 299_998, 7), (8, 299_999, 7), (9, 0, 9), (9, 0, 9)], key=str)
    assert jaccard.similar_documents(docs.limit(0)).count() == 0
