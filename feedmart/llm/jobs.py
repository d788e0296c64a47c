"""Runnable jobs over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import (
    benchmark_leaks,
    filter_audit,
    language_model,
    main_text,
    packing,
    personal_data,
    secrets,
    simhash,
    token_counts,
    token_file,
    toxicity,
    vector_codes,
    vector_search,
)
from feedmart.session import scratch_dir, ship_library


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; jobs on it run Python code of this library, so the executors get it."""
    ship_library(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds by the checksum of the id; ids that are null are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5, F.lit(0))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return vector_search.top_products(table(spark, folder, "embeddings"), "vec_id % 100 = 0", k=10, scale=1024)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    counts = [_count_of(kind) for kind in personal_data.BASE_KINDS]
    base = personal_data.span_list("spans", personal_data.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), personal_data.span_list("spans").alias("spans"))


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file and report, from the file, where each one's ids lie."""
    path = scratch_dir(spark, "tokens")
    token_file.write_token_file(table(spark, folder, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    read = token_file.read_token_file(spark, path).select("task", "shard", "doc_id", "before", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    placed = read.join(token_file.token_offsets(spark, path), ["task", "shard"])
    return placed.select("doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > 1024)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces stand in training sequences of 4,096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), end_id=1, capacity=4096)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels of four of the five folds."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.learn_examples(docs, labels.where(fold() != 0)))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items' passages every document holds."""
    found = benchmark_leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document under a suffix tree and under word frequencies of four of the five folds."""
    docs = table(spark, folder, "documents")
    held_out = (fold() == 1).alias("held_out")
    return language_model.score_documents(docs, fold() != 1).select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets.find_secrets(table(spark, folder, "documents"))
    counts = [_count_of(kind) for kind in secrets.BASE_KINDS]
    base = personal_data.span_list("spans", secrets.BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), personal_data.span_list("spans").alias("spans"))


def vector_codes_of(spark: SparkSession, folder: str) -> DataFrame:
    """A four-byte code for every vector, with the error that it makes and that of all vectors with its label."""
    codes, books = vector_codes.compress_vectors(table(spark, folder, "embeddings"))
    digest = F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    return vector_codes.with_label_errors(codes).select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language in every order in which they could run."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
