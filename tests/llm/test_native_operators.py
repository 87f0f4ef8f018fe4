"""URL rules, conversation snapshots and benchmark leaks on small tables made up for these tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tessera.llm import chat, decontamination, queries, urls


def test_longest_rule_decides(spark):
    cases = {
        "http://A.Example.NET/en/7?x=/de/": ("a.example.net", "/en/7", "example.net/en/", "allow"),
        "https://example.net/enter": ("example.net", "/enter", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://xexample.com/de/": ("xexample.com", "/de/", None, "allow"),
        "https://m.example.com/de/1/2#top": ("m.example.com", "/de/1/2", "example.com/de/", "block"),
        "ftp://example.org/fr/": ("example.org", "/fr/", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)] + [(0, next(iter(cases)), "clash")], "page_id long, url string, host string")
    got = urls.judge_urls(pages, urls.rule_table(spark, queries.URL_RULES)).collect()
    assert len(got) == len(cases) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == cases
    assert urls.judge_urls(pages.limit(0), urls.rule_table(spark, queries.URL_RULES)).count() == 0


def test_rule_path_may_end_inside_a_folder_name(spark):
    pages = spark.createDataFrame([(1, "http://a.b/private-1/x"), (2, "http://a.b/pri")], "page_id long, url string")
    rules = urls.rule_table(spark, [("block", "b", "/priv"), ("allow", None, "/")])
    assert {r.page_id: r.verdict for r in urls.judge_urls(pages, rules).collect()} == {1: "block", 2: "allow"}


def conversation(conv_id, *texts, first=0):
    return [(conv_id, first + n, "user" if n % 2 == 0 else "assistant", t, "x") for n, t in enumerate(texts)]


@pytest.mark.parametrize("block", [2, 1000])
def test_snapshots_collapse_into_the_longest_conversation(spark, monkeypatch, block):
    monkeypatch.setattr(chat, "BLOCK_TURNS", block)
    turns = [
        *conversation(1, "a"), *conversation(2, "a", "b", "c"), *conversation(3, "a", "b"), *conversation(4, "a", "B"),
        *conversation(5, "a", "b", "c"), *conversation(6, "b", "c"), *conversation(7, None, "<|im_end|>"), *conversation(3, "a", "b"),
        (None, 0, "user", "lost", "x"), (8, None, "user", "lost", "x"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, part string")
    got = {row.conv_id: row.text for row in chat.format_conversations(table).collect()}
    assert sorted(got) == [2, 4, 6, 7]
    assert got[2] == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n<|im_start|>user\nc<|im_end|>\n"
    assert got[7].count("<|im_end|>") == 2
    assert chat.format_conversations(table.limit(0)).count() == 0


def test_conversations_equal_those_kept_by_comparing_all(spark):
    draw = random.Random(4)
    talks = {i: [draw.choice("ab") for _ in range(draw.randrange(1, 7))] for i in range(80)} | {100: ["a"] * 1500, 101: ["a"] * 1499}
    kept = {i for i, t in talks.items() if not any(o[: len(t)] == t and (len(o) > len(t) or j < i) for j, o in talks.items() if j != i)}
    table = spark.createDataFrame([r for i, t in talks.items() for r in conversation(i, *t)], "conv_id long, turn long, role string, text string, x string")
    got = {r.conv_id: r.n_turns for r in chat.format_conversations(table).collect()}
    assert got == {i: len(talks[i]) for i in kept} and got[100] == 1500


def test_verdicts_equal_trying_every_rule(spark):
    draw = random.Random(6)
    name = lambda parts, mark: mark.join(draw.choice(["a", "b", "ab"]) for _ in range(draw.randrange(1, parts)))
    rules = [(draw.choice(["block", "allow"]), name(4, "."), "/" + name(4, "/") * draw.randrange(2)) for _ in range(12)]
    pages = [(i, f"http://{name(5, '.')}/{name(6, '/')}") for i in range(300)] + [(999, "http://x.a/" + "b/" * 200_000)]

    def verdict(url):
        host, _, path = url[7:].partition("/")
        fits = [r for r in rules if f".{host}".endswith(f".{r[1]}") and f"/{path}".startswith(r[2])]
        return max(fits, key=lambda r: (len(r[1]) + len(r[2]), len(r[1]), r[0] == "block", r[1] + r[2]), default=("allow",))[0]

    judged = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), urls.rule_table(spark, rules))
    assert {r.page_id: r.verdict for r in judged.collect()} == {i: verdict(url) for i, url in pages}


QUESTION = "A train leaves with Anna on board and travels 120 km before Anna gets off, then it returns 120 km in the rain, how fast was it"


def test_reworded_slots_are_found_and_inconsistent_ones_are_not(spark):
    filler = "nothing to see in these made up words that only fill the text around it"
    moved = QUESTION.replace("Anna", "Omar").replace("120 km", "90 miles")
    mixed = QUESTION.replace("Anna", "Omar", 1).replace("120", "90", 1)
    texts = [f"{filler} {QUESTION}. {filler}", f"{filler}, {moved}; {filler}", f"{filler} {filler}", None, "", " ".join(QUESTION.split()[:12])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, mixed])] + [(0, texts[0], 1)], "doc_id long, text string, item int")
    items = spark.createDataFrame([(9, QUESTION), (8, "too short to ask"), (7, None), (9, QUESTION)], "item_id long, text string")
    got = {r.id: (r.item, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {0: (9, False), 1: (9, True)}
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, items).collect()) == [2, 3, 4, 5, 6]
    assert decontamination.find_leaks(docs.limit(0), items).count() == decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_names_that_begin_sentences_and_numbers_with_separators_are_slots(spark):
    asked = [
        "Tom has 5 apples. Mary has 3 apples. How many apples do they have in total?",
        "A tank holds 1,200 litres and loses 2.5 litres an hour, when is it half empty?",
    ]
    texts = [
        "Ben has 7 apples. Lucy has 4 apples. How many apples do they have in total?",
        "A tank holds 950 litres and loses 3 litres an hour, when is it half empty?",
        asked[0].lower(), asked[0].upper(), asked[1].replace("A tank", "So a tank"),
        "Ben has 7 apples. Lucy has 4 pears. How many plums do we need in total?",
    ]
    docs = spark.createDataFrame([(i, f"These words are made up. {t} Nothing else.") for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    got = {r.id: (r.item, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {0: (0, True), 1: (1, True), 2: (0, False), 3: (0, False), 4: (1, False)}


def test_short_questions_and_scripts_without_spaces_are_searched(spark):
    asked = ["What is the capital of the made up Norland?", "小明有五个苹果，小红有三个苹果，他们一共有多少个苹果？", "月は何色ですか"]
    texts = [f"Nothing else. {asked[0]} Nothing.", f"这是编的。{asked[1]}完", f"問題：{asked[2]}。", "What is the capital of the made up Sudland?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    got = {(r.id, r.item, r.similarity, r.changed) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(i, i, 1.0, False) for i in range(3)}


def test_long_runs_of_separators_and_questions_of_numbers(spark):
    series = "What comes next in 2 4 8 16 32 64 128 256"
    texts = [f"{'w ' * n}{series} and so on" for n in range(5)] + [f"{QUESTION} {c * 1_000_000} {QUESTION}" for c in "- ."]
    texts += [c * 1_000_000 for c in "-, "] + ["1 2 3 4 5 6 7 8 9 10 11 12 13 14 15"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, series), (2, QUESTION)], "item_id long, text string")
    got = {(r.id, r.item) for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {(n, 1) for n in range(5)} | {(n, 2) for n in (5, 6, 7)}


def test_every_verbatim_question_is_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    flat = lambda t: " ".join((t or "").split())
    docs = [(r.doc_id, flat(r.text)) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [(r.item_id, flat(r.text)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    want = {(d, i) for d, text in docs for i, asked in items if len(asked.split()) >= 10 and asked in text}
    got = {(r.doc_id, r.item_id) for r in queries.leaked_questions(spark, folder).collect()}
    assert want and want <= got


def test_pipeline_keeps_the_columns_until_it_packs(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == start.schema.names, name
        assert docs.count() * 0.8 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
