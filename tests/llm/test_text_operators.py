"""Packing, licences, toxicity, pages and neighbours against plain versions and planted cases."""

from __future__ import annotations

import html as markup
import os
import re
import time
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import html, licences, neighbours, packing, queries, toxicity


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_keys(cells, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_give_back_every_document(spark):
    odd = ["It's <|endoftext|> 3.5km, naïve CAFÉ x İstanbul Σίσυφος​!", "word " * 700, "", None, "a|b don't\x1cstop", "x"]
    rows = [(i, t, 0) for i, t in enumerate(odd)] + [(5, "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = packing.pack_documents(docs, queries.tokenizer_path(), length=256).collect()
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    for doc_id, text in enumerate(odd):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: (p.start, p.sequence_id))
        if doc_id == 5:
            assert [np.frombuffer(p.tokens, "<u4").tolist() for p in own] == [want, want] or sum(p.length for p in own) == 2 * len(want)
            continue
        assert b"".join(p.tokens for p in own) == np.array(want, "<u4").tobytes()
        assert all(crc32(p.tokens) == p.ids_crc32 and p.doc_tokens == len(want) for p in own)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert sorted(ends) == list(range(len(ends))) and all(ends[s] == 256 for s in range(len(ends) - 1))
    assert packing.pack_documents(docs.limit(0), queries.tokenizer_path()).count() == 0


def test_licence_places_match_a_plain_search(spark):
    texts = ["Released under the MIT License. Under the mit\tlicense!", "Apache License, Version 2.0; CC BY-NC 4.0", None, "", "the mit license"]
    notice = next(iter(licences.NOTICES)).title().replace(" Of ", " of\n")
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, notice])], "doc_id long, text string, score int")
    got = {r.doc_id: r for r in licences.scan_licences(docs).collect()}
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (2, 1, 5, "mit")
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (10, 2, 0, 5, "apache-2,cc-by-nc")
    assert [(got[i].n_words, got[i].n_base, got[i].first_word, got[i].labels, got[i].score) for i in (2, 3)] == [(0, 0, None, "", 0.0)] * 2
    assert (got[4].n_base, got[4].labels) == (0, "")
    assert (got[5].base_labels, got[5].labels, got[5].score) == ("", "mit", 1.0)


def test_toxicity_on_held_out_labels(spark):
    scored = queries.toxic_documents(spark, folder("sf0.1"))
    labels = spark.read.parquet(folder("sf0.1/labels.parquet"))
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "predicted", "toxic").toPandas()
    ranks, bad = rows.score.rank(), rows.toxic == 1
    area = (ranks[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert area > 0.93 and (rows.predicted[bad] == 1).mean() > 0.8 and (rows.predicted[~bad] == 1).mean() < 0.05
    assert scored.where("score NOT BETWEEN 0 AND 1 OR score IS NULL").count() == 0


def test_toxicity_without_anything_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, toxic int")
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "made up words")], "doc_id long, text string")
    assert all(r.score < 0.3 for r in toxicity.score_toxicity(docs, toxicity.fit_scorer(none)).collect())


def test_labelled_sample_is_bounded_and_skips_odd_labels(spark):
    docs = spark.range(300).selectExpr("id AS doc_id", "concat('text ', id) AS text", "0 AS toxic")
    labels = spark.range(400).selectExpr("IF(id = 7, NULL, id) AS doc_id", "CAST(IF(id = 8, 5, id % 2) AS INT) AS toxic")
    assert toxicity.labelled_sample(docs, labels).count() == 298
    few = toxicity.labelled_sample(docs, labels, sample_rows=50).collect()
    assert 0 < len(few) <= 50 and all(int(r.text.split()[1]) % 2 == r.toxic for r in few)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div><main><article><h1>Head &amp; tail</h1>
<script>var t="</p>";</script><p>One <b>bold</b>er<br>line<p>Two&nbsp;  <span class="ad">Buy</span> three <a href="x>y">link</a>
<form>Mail <input></form><div id="comments"><p>Nice post</p></div></article></main><aside>Side</aside><footer>&copy;</footer>"""


def test_page_text_by_markup():
    article, _ = html.page_blocks(PAGE)
    assert " ".join(article) == "Head & tail One bolder line Two three link"


@pytest.mark.parametrize("around", [
    '<div class="layout has-sidebar">%s</div>', "<form action=x>%s</form>", '<section id="page-with-comments">%s</section>',
    '<main><div class="has-sidebar">%s</div></main>', '<form><div class="no-banner">%s</div></form>',
])
def test_containers_that_hold_an_article_are_no_surroundings(around):
    inner = '<nav>Menu</nav><article><p>Own text</p><div class="share">Share</div></article><div class="related"><article>Teaser</article></div>'
    article, _ = html.page_blocks(f"<body><div class=menu>Home</div>{around % inner}<aside><article>Side</article></aside></body>")
    assert article == (["Own text", "Teaser"] if "comments" in around else ["Own text"])


def test_boilerplate_of_unmarked_pages_goes_by_host(spark):
    top = "<div>Home News Sport Weather Contact us today</div>"
    rows = [
        (1, "http://a.x/1", f"{top}<div>First story has its own words here now</div>", ""),
        (2, "http://a.x/2", f"{top}<div>Second tale is told in other terms again</div>", ""),
        (3, "http://b.x/1", f"{top}<div>Third</div>", ""),
        (4, None, None, ""),
        (5, "http://a.x/5", "<article>Home News Sport Weather Contact us today</article>", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in html.extract_text(pages).collect()}
    assert got == {
        1: "First story has its own words here now", 2: "Second tale is told in other terms again",
        3: "Home News Sport Weather Contact us today Third", 4: "", 5: "Home News Sport Weather Contact us today",
    }
    assert html.extract_text(pages.limit(0)).count() == 0


def test_an_article_in_a_sidebar_does_not_settle_a_page(spark):
    around = "<div>Home News Sport Weather Contact us today</div><div>%s</div><aside><article>Read this as well</article></aside>"
    own = ["Rain is due along the coast tonight", "The harbour bridge opens to traffic again", "A choir from the valley won first prize"]
    rows = [(i, "http://a.example/%d" % i, around % text) for i, text in enumerate(own)]
    got = html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == dict(enumerate(own))


def test_broken_pages_take_time_in_proportion_to_their_length():
    n = 50_000
    broken = ["<a" * n, '<a "' * n + ">", "<div class=ad>" * n, "<b>" * n + "</i>" * n, "<!-- > " * n]  # unclosed on purpose
    start = time.perf_counter()
    assert [html.page_blocks(page + "x")[0] for page in broken] == [[]] * 5
    assert time.perf_counter() - start < 30
    assert html.page_blocks("<article title=Don't>one</article> <p title='a > b'>two")[0] == ["one"]


def test_versions_of_one_page_keep_their_text(spark):
    top = "<div>Home News Sport Weather Contact us today</div>"
    story = " ".join(f"made{i} up{i}" for i in range(20))
    tale = " ".join(f"other{i} words{i}" for i in range(20))
    rows = [
        (1, "http://a.x/1", f"{top}<p>{story}</p>"), (2, "http://a.x/1?ref=mail", f"{top}<p>{story}</p>"),
        (3, "http://a.x/2", f"{top}<p>{tale}</p>"), (4, "http://a.x/2/print", f"<p>{tale}</p><p>Printed today</p>"),
        (5, "http://a.x/5", top),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html.extract_text(pages).collect()}
    assert got == {1: story, 2: story, 3: tale, 4: f"{tale} Printed today", 5: ""}


def test_articles_lose_what_most_pages_of_their_host_have(spark):
    call = "Get our made up letter every Monday and Thursday"  # invented, as are the stories
    story = {i: " ".join(f"word{i}x{n}" for n in range(20)) for i in range(40)}
    quote = "as the mayor said on that cold evening"
    page = "<nav>Home</nav><article><p>%s</p><div>%s</div><p>%s</p></article>"
    rows = [(i, f"http://a.x/{i}", page % (story[i], call if i % 4 else "", quote if i % 3 == 0 else "End")) for i in range(24)]
    rows += [(i, f"http://b.x/{i}", page % (story[i], call, "End")) for i in range(24, 28)]  # too few pages to tell
    rows += [(i, f"http://c.x/?ref={i}", page % (story[30], call, f"Copy {i}")) for i in range(30, 38)]  # versions of one page
    want = {i: f"{story[i]} {quote if i % 3 == 0 else 'End'}" for i in range(24)}
    want |= {i: f"{story[i]} {call} End" for i in range(24, 28)} | {i: f"{story[30]} {call} Copy {i}" for i in range(30, 38)}
    for tasks in (1, 7, 36):
        pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(tasks)
        assert {r.page_id: r.text for r in html.extract_text(pages).collect()} == want


def test_page_texts_are_whole_articles(spark):
    pages = {r.page_id: r.html for r in spark.read.parquet(folder("odd/pages.parquet")).collect()}
    for row in queries.page_texts(spark, folder("odd")).collect():
        inner = re.search("<article>(.*)</article>", pages[row.page_id] or "", re.S)
        want = " ".join(markup.unescape(re.sub("<[^>]*>", "\n", inner[1])).split()) if inner else ""
        assert (row.text, row.n_chars) == (want, len(want))


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_neighbours_against_brute_force(spark, monkeypatch, name):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 200)
    table = spark.read.parquet(folder(f"{name}/embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and None not in r.embedding]
    rows = [(i, v) for i, v in rows if np.isfinite(v).all() and np.any(v)]
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas()
    hits = wanted = 0
    for query in ids[ids % 20 == 0]:
        scores = np.sqrt(((vectors - vectors[ids == query][0]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((ids, scores)) if ids[i] != query][:10]
        own = got[got.query_id == query].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11)) and own.score.is_monotonic_increasing
        assert np.allclose(own.score, [scores[ids == i][0] for i in own.vec_id], rtol=1e-12)
        hits, wanted = hits + len(set(ids[best]) & set(own.vec_id)), wanted + 10
    assert hits / wanted >= 0.9


def test_neighbours_of_copies_and_unusable_vectors(spark):
    rows = [(i, [1.0, 2.0]) for i in range(30)] + [(40, [0.0, 0.0]), (41, None), (42, [float("nan"), 1.0]), (43, [1.0]), (44, [1.0, 3.0]), (44, [1.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id").isin(0, 40, 44), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [
        (0, 1, 1, 0.0), (0, 2, 2, 0.0), (0, 3, 3, 0.0), (44, 1, 0, 1.0), (44, 2, 1, 1.0), (44, 3, 2, 1.0)
    ]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_an_id_with_several_vectors_takes_one_place(spark):
    rows = [(0, [1.0, 1.0])] + [(1, [1.0, 1.0 + i / 100]) for i in range(1, 9)] + [(i, [1.0, float(i)]) for i in range(2, 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in got] == [(1, 1), (2, 2), (3, 3)]
