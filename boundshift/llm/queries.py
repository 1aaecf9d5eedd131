"""Jobs over a folder of corpus tables, one for each operator of this package.

Each takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``, works on
whole tables and whole texts, and returns one row per input row unless it
says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boundshift.llm import (
    bpe_trie,
    centroid_zones,
    decontamination,
    fertility,
    html_density,
    language_crf,
    license_scan,
    near_duplicates,
    quality_pu,
    secret_ledger,
    token_counts,
    warc,
)
from boundshift.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder of public vocabularies that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def span_list(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")


def fold(parts: int, held_out: int) -> Column:
    """Whether a document is in the part that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held_out, F.lit(False))


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    report, _ = secret_ledger.scan_history(read_table(spark, data_dir, "documents"), ["doc_id"], "text")
    kinds = F.transform("findings", lambda f: f.kind)
    counts = [(F.size("findings") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in secret_ledger.RULES]
    return report.select("doc_id", *counts, F.sha2(span_list(F.col("findings")), 256).alias("base_sha256"), span_list(F.col("findings")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by its pairs of words; the first of a group is kept."""
    found = near_duplicates.duplicate_components(read_table(spark, data_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in dictionary-compressed archives, read back from the files."""
    pages = read_table(spark, data_dir, "pages")
    folder = warc.new_archive_folder(spark)
    warc.write_archives(pages, folder)
    page = pages.schema["page_id"].dataType
    return warc.read_archives(spark, folder, payloads=False).select(
        F.expr("nullif(page, '')").cast(page).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(page).alias("refers_to")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without what surrounds it."""
    return html_density.extracted(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with each benchmark item it holds, and the share of the item's shingles found there."""
    return decontamination.contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenizer_quality(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Word, line and repetition counts of every document, and whether these and its tokens look like prose.

    Under 50 words, or more than half of the words in repeated runs of
    three, fail a document whatever its tokens are.
    """
    docs = fertility.measured(read_table(spark, data_dir, "documents"), model_file or tokenizer_file("piece_bpe_32k.model"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.select("doc_id", *fertility.COUNTS, failed.alias("base_failed"), (~failed & fertility.fits_bands()).alias("kept"), "script", *fertility.MEASURES)


def token_round_trip(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    file = vocabulary_file or tokenizer_file("byte_bpe_50k.json")
    tokens = bpe_trie.encoded(read_table(spark, data_dir, "documents"), file)
    ids = tokens.select(F.struct("doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256")).alias("row"), "tokens")
    return bpe_trie.decoded(ids, file, id_col="row").select("row.*", F.sha2("text", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return license_scan.licensed(read_table(spark, data_dir, "documents"))


def language_model(docs: DataFrame) -> language_crf.Model:
    """A model of the languages of ``docs``, learned from three quarters of them."""
    return language_crf.fit(*language_crf.labelled_sample(docs, "doc_id", "text", "lang", ~fold(4, 2)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    docs = read_table(spark, data_dir, "documents")
    return language_crf.languages(docs.select("doc_id", fold(4, 2).alias("held_out"), "text"), language_model(docs)).drop("text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is a good one, predicted from its text alone."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_pu.learned(docs, read_table(spark, data_dir, "labels"), ~fold(5, 0))
    scored = quality_pu.scored(docs.select("doc_id", fold(5, 0).alias("held_out"), "text"), model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings, and how tight they are."""
    found = centroid_zones.clustered(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64, seed="3")
    inertia = F.array(*map(F.lit, found.inertia)).cast("array<bigint>")
    digests = F.array(*[F.sha2(F.lit(",".join(map(str, c))), 256) for c in found.centroids]).cast("array<string>")
    return found.members.select(
        "vec_id", "cluster", "distance", F.get(inertia, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(found.inertia)).cast("long").alias("inertia"), F.get(digests, F.col("cluster")).alias("centroid_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a window of 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, model_file or tokenizer_file("piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))
