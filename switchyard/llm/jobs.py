"""The text operators over the stored tables, each a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.llm import (bpe, chat, decontaminate, language_model, licences, lines, passages, quality, search, similar,
                            suffixes, toxicity)
from switchyard.session import cut_lineage, scratch_path
from switchyard.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's description in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and of which."""
    found = decontaminate.find_items(read_table(spark, folder, "documents").select("doc_id", "text"),
                                     read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's token ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, tokenizer_file()).select("doc_id", "ids")
    kept = encoded.select("doc_id", "ids", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"))
    return bpe.decode(kept, tokenizer_file()).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    measured = cut_lineage(quality.measure(docs).drop("text"))
    return quality.judge(measured, quality.fit(measured)).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the line runs that an earlier document has too."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.remove_repeated_lines(docs)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of copies and near copies and its number of links."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return similar.similar_texts(docs).drop("text_key", "class_key")


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations that are no beginning of a longer one, rendered for training."""
    return chat.render_conversations(read_table(spark, folder, "conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen a fifth of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(toxicity.fold(F.col("doc_id"), 5) == 0, F.lit(False))
    model = toxicity.fit_on(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return licences.find_licences(docs).select("doc_id", "licences")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document by a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return language_model.score_texts(docs.withColumn(
        "held_out", F.coalesce(toxicity.fold(F.col("doc_id"), 10) == 0, F.lit(False))))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The passages that documents share, each with the document that keeps it."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    path = scratch_path(spark, "search-index")
    search.build_index(read_table(spark, folder, "documents"), path)
    return search.search(spark, path, read_table(spark, folder, "benchmark"), 50)


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document an earlier one holds too, and a digest of the rest."""
    found = suffixes.remove_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
