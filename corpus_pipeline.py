"""Preparing a training corpus: from raw documents to token ids.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage
before kept and ``sf_dir`` the folder with the other tables, and returns a
DataFrame. All but the last keep the columns of ``docs``.

Null values in any column are fine. Empty input gives empty output. Columns
that a stage doesn't name pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift.llm import bpe_trie, decontamination, language_crf, near_duplicates, queries, secret_ledger
from boundshift.session import written
from boundshift.sources.tables import read_table

# A text whose main language has less than this share of its words is in none.
LEAST_LANGUAGE_SHARE = 0.3


def columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, whatever their names."""
    return [F.col(f"`{c}`") for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language."""
    model = queries.language_model(docs)
    marked = language_crf.languages(docs, model, language="language of text", score="share of language")
    known = (F.col("language of text") != language_crf.UNKNOWN) & (F.col("share of language") >= LEAST_LANGUAGE_SHARE)
    return marked.where(known).select(columns(docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; one without an id comes last.

    A document is an id with its text: different texts under one id, or under
    none, are judged apart, and rows that repeat both count as copies.
    """
    key = "key of the document"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = near_duplicates.duplicate_components(keyed, id_col=key).groupBy(key)
    groups = written(found.agg(F.first("component_id").alias("group"), F.count("*").alias("copies")), "groups")
    others = groups.where(F.col(key) != F.col("group"))
    members = others.select(key, "group").union(others.select("group", "group").distinct())
    ranks = keyed.select(key, F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col(key).alias("key")).alias("rank")).distinct()
    first = members.join(ranks, key).groupBy("group").agg(F.min("rank").alias("rank")).select(F.col("rank.key").alias(key))
    leaving = written(members.select(key).join(first, key, "left_anti"), "leaving")

    repeated = written(groups.where("copies > 1").select(key).join(leaving, key, "left_anti"), "repeated")
    single = keyed.join(written(leaving.union(repeated), "apart"), key, "left_anti")
    once = keyed.join(repeated, key, "left_semi").dropDuplicates([key])
    return single.select(columns(docs)).unionByName(once.select(columns(docs)))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_items(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out credentials: each found span becomes ``[secret]``; the documents stay."""
    return secret_ledger.redacted(docs, length_col="n_chars")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, tokens, n_tokens): the ids of each text as packed little-endian unsigned 32-bit integers."""
    tokens = bpe_trie.encoded(docs, queries.tokenizer_file("byte_bpe_50k.json"))
    return tokens.withColumn("n_tokens", (F.length("tokens") / 4).cast("long"))


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("secret scan", without_secrets),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
