"""Passage removal and near duplicates against plain versions over small and dirty tables."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tessera.llm import passages, simhash

SCHEMA = "doc_id long, text string, n_words string"


def tables(spark, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet")).select("doc_id", "text")


def made_up(spark, window):
    """Invented texts: shared passages at shifted places, short and odd texts, repeated rows."""
    rng = random.Random(4)
    word = lambda: rng.choice("ab cd ef gh ij kl mn op".split()) + str(rng.randrange(50))
    passage = [word() for _ in range(3 * window)]
    texts = [None, "", "   ", "one", " ".join(passage), "x " * (2 * window)]
    texts += [" ".join([word() for _ in range(n)] + passage[n : n + window + n % 3] + [word()]) for n in range(12)]
    texts += [" ".join(passage), "\t\n".join(passage[: window - 1])]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "one", "clash")], SCHEMA)


def plainly_kept(rows, window):
    words = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[k : k + window]) for _, w in words for k in range(len(w) - window + 1))
    out = []
    for i, w in words:
        keep = [True] * len(w)
        for k in range(len(w) - window + 1):
            if seen[tuple(w[k : k + window])] > 1:
                keep[k : k + window] = [False] * window
        left = [x for x, stays in zip(w, keep) if stays]
        out.append((i, len(w), len(w) - len(left), b" ".join(left).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("window", [2, 5, 8])
def test_passages_match_plain_count(spark, window):
    docs = made_up(spark, window)
    got = passages.remove_repeated_passages(docs, window=window).select("doc_id", "n_words", "n_removed", "kept_text")
    assert sorted(map(tuple, got.collect()), key=str) == plainly_kept([(r.doc_id, r.text) for r in docs.collect()], window)


def test_passages_over_dirty_table(spark):
    docs = tables(spark, "odd")
    got = sorted(map(tuple, passages.remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_text").collect()), key=str)
    assert got == plainly_kept([tuple(r) for r in docs.collect()], 35)
    assert sum(r[2] for r in got) > 0


def test_long_text_is_hashed_in_slices(spark, monkeypatch):
    words = [b"w%d" % (i * i % 97) for i in range(1000)]
    whole = passages.HASHES.windows(words, 7)
    monkeypatch.setattr(passages, "SLICE_WORDS", 64)
    assert np.array_equal(np.concatenate([h for _, h in passages.hashed_slices(words, 7)]), whole)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    def plain(text):
        words = "".join(c.lower() if c.isascii() else c for c in text).split()
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    for text in ["", " ", "One", "one TWO", "a b a b a b a b", "Ein Äpfel fällt weit vom stamm " * 30]:
        assert simhash.fingerprint(text.encode()) == plain(text)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_every_close_pair(radius):
    masks = simhash.covering_masks(radius)
    rng = random.Random(radius)
    for _ in range(3000):
        flipped = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not mask & flipped for mask in masks)


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_join_what_is_close_and_nothing_else(spark, radius):
    rng = random.Random(9)
    seeds = [rng.getrandbits(64) for _ in range(6)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for s in seeds for _ in range(25)}
    signed = sorted(simhash.signed(p) for p in prints)
    edges = simhash.close_edges(spark.createDataFrame([(p,) for p in signed], "simhash long"), radius).collect()
    close = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= radius
    assert all(close(a, b) for a, b in edges)
    assert groups(signed, edges) == groups(signed, [(a, b) for a in signed for b in signed if a < b and close(a, b)])


def groups(nodes, edges):
    at = {n: n for n in nodes}

    def top(n):
        while at[n] != n:
            n = at[n]
        return n

    for a, b in edges:
        at[top(a)] = top(b)
    found = {}
    for n in nodes:
        found.setdefault(top(n), []).append(n)
    return sorted(map(sorted, found.values()))


def test_one_document_of_each_group_stays(spark):
    text = "a made up text of some words that only this test holds"
    rows = [(3, text, "x"), (2, text.upper(), "x"), (2, text.upper(), "x"), (2, "something else stands here", "x"), (None, None, "x"), (7, "", "x")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "n_words"]
    assert sorted(map(tuple, kept.collect())) == [(2, text.upper(), "x"), (2, "something else stands here", "x"), (7, "", "x")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert {(r.doc_id, r.component_id) for r in found.collect()} == {(3, 2), (2, 2), (None, 7), (7, 7)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert passages.remove_repeated_passages(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.keep_one_of_each(none).count() == 0
