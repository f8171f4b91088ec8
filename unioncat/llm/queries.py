"""Queries over a folder's tables: each applies one operator to all documents and returns its figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import exact_dedup, language_id, licenses, mixing, ngram_join, quality, secrets, sentencepiece, substring_dedup, suffix_dedup, token_counts
from .tables import documents


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """For every document the one of its equal texts that stays."""
    return exact_dedup.find_copies(documents(spark, root)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def found_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Spans of secrets in every document, found by pattern and by the randomness of their characters."""
    docs = documents(spark, root)
    model = secrets.train(secrets.labelled_strings(docs))
    kinds = list(secrets.PATTERNS)
    return secrets.find_secrets(docs, model).select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds),
        F.sha2(secrets.listed(kinds), 256).alias("base_sha256"),
        secrets.listed([*kinds, "random"]).alias("spans"),
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mixture with weighted sources takes."""
    return mixing.words_taken(mixing.mix_sources(documents(spark, root)))


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or granted in every document."""
    found = licenses.find_licences(documents(spark, root))
    named = [F.when(F.size(f"{k}_places") > 0, F.array(F.lit(k))).otherwise(F.array().cast("array<string>")) for k in licenses.PHRASES]
    places = F.concat(*(f"{k}_places" for k in licenses.PHRASES))
    base = F.concat(*named)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.concat(base, "spans.licence"))), ",").alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def sampled_pieces(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Sampled SentencePiece ids of every document, and whether they decode to its very text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentencepiece.encode(documents(spark, root).select("doc_id", "text"), model)
    return sentencepiece.decode(encoded, model).select(
        "doc_id",
        F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"),
        "pieces",
        F.col("text").eqNullSafe(F.col("decoded")).alias("restored"),
    )


def token_totals(spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(documents(spark, root), tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Figures on the words and lines of every document, and whether it stays after cleaning."""
    return quality.line_figures(documents(spark, root))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document loses because an earlier one has the same passage."""
    return substring_dedup.find_repeats(documents(spark, root))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes that every document loses because the same long string stands somewhere else too."""
    found = suffix_dedup.find_repeated_bytes(documents(spark, root))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("repeats").cast("long").alias("n_spans"), "kept_sha256")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, directly or through others."""
    return ngram_join.join_similar(documents(spark, root), size=3, threshold=0.9)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others are held out to measure it by."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = language_id.learn_languages(docs.where(~held_out))
    found = language_id.predict_languages(docs, known)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
