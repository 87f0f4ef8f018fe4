"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes ``(spark, tables_dir)`` and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    chat, decontamination, html, jaccard, lexical, licences, neighbours, packing, passages, simhash, toxicity, urls,
)
from tessera.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
TOXIC_FROM = 0.3
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words, how many of them stand in repeated passages, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_repeated_passages(docs, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = html.extract_text(pages)
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_path(), length=2048, end_id=1).drop("tokens")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = simhash.near_duplicates(docs, shingle=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations that are not a snapshot of a longer one, rendered for training."""
    return chat.format_conversations(read_table(spark, tables_dir, "conversations"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the ids, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_scorer(spark: SparkSession, tables_dir: str) -> toxicity.CompressionScorer:
    """A scorer learned from the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity.fit_scorer(toxicity.labelled_sample(docs, labels))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_scorer(spark, tables_dir))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The host, path, deciding rule and verdict of every page's url."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    judged = urls.judge_urls(pages, urls.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licences.scan_licences(docs)


def leaked_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = decontamination.find_leaks(docs, benchmark)
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "similarity", "changed")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of three-word shingles and the smallest id among the documents nearly equal to it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return jaccard.similar_documents(docs, shingle=3, percent=90)


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that answer each benchmark item best."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return lexical.search_documents(docs, items, k=20).toDF("item_id", "rank", "doc_id", "score")
