"""Predefined queries over a corpus folder. Each takes a SparkSession and the folder, and processes the full table.

The folder holds the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.llm.chat import format_chats
from classmill.llm.chat_audit import audit_chats
from classmill.llm.decontamination import find_contamination
from classmill.llm.language import fit_language_model, identify_languages
from classmill.llm.mixing import (
    Mixture,
    fit_domain_classifier,
    fit_mixture,
    mixing_rates,
)
from classmill.llm.nearest import nearest_neighbors
from classmill.llm.repeats import remove_repeats
from classmill.llm.rows import text_bytes, with_labels
from classmill.llm.sharding import assign_shards
from classmill.llm.simhash import near_duplicate_groups
from classmill.llm.token_counts import UnigramVocabulary, count_tokens
from classmill.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from classmill.sources.tables import load_table

N_SHARDS = 8
LANGUAGE_WEIGHTS = {"de": 0.2, "en": 0.45, "es": 0.15, "fr": 0.2}
TOKENIZER_FILE = "piece_bpe_32k.model"


def _in_fold(n_folds: int, fold: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents, holding out one of five folds for evaluation."""
    labels = (
        load_table(spark, folder, "labels")
        .filter(~_in_fold(5, 0))
        .select("doc_id", "toxic")
    )
    return fit_toxicity(
        with_labels(
            load_table(spark, folder, "documents").select("doc_id", "text"), labels
        )
    )


def language_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> Mixture:
    """Fit sampling rates that match ``docs`` to the language weights, using a classifier trained on high-quality text."""
    high_quality_ids = (
        load_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    )
    train_df = with_labels(
        load_table(spark, folder, "documents").select("doc_id", "text", "lang"),
        high_quality_ids,
    )
    return fit_mixture(docs, fit_domain_classifier(train_df, "lang"), LANGUAGE_WEIGHTS)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours of every hundredth id, with the exact distance as ``score``."""
    vectors = load_table(spark, folder, "embeddings")
    return nearest_neighbors(
        vectors, vectors.filter("vec_id % 100 = 0"), 10
    ).withColumnRenamed("distance", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, folder), "score")
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(5, 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a hash of the remaining bytes."""
    return remove_repeats(load_table(spark, folder, "documents"), 100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the ids of the matched items."""
    report = find_contamination(
        load_table(spark, folder, "documents"),
        load_table(spark, folder, "benchmark"),
        10,
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and the smallest id in its near-duplicate group.

    Groups are the connected components of fingerprints within a Hamming distance of 4.
    """
    groups = near_duplicate_groups(load_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and holdout flag, using a model trained on two of three folds."""
    docs = load_table(spark, folder, "documents")
    predicted = identify_languages(
        docs.select("doc_id", "text"), fit_language_model(docs.filter(~_in_fold(3, 1)))
    )
    return predicted.select(
        "doc_id",
        _in_fold(3, 1).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and unigram tokens, using the SentencePiece vocabulary in ``$TOKENIZER_DIR``."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    token_counts = count_tokens(
        load_table(spark, folder, "documents").select("doc_id", "text"), vocabulary
    )
    return token_counts.select(
        "doc_id", F.octet_length(text_bytes()).cast("long").alias("n_bytes"), "n_tokens"
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight size-balanced shards, with a post-shuffle checksum of its text."""
    return assign_shards(load_table(spark, folder, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation, then parse it back and return hashes of its turns and training text."""
    return audit_chats(format_chats(load_table(spark, folder, "conversations")))


def language_mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's language posteriors, plus its sampling rate and copy count for the target language mix."""
    docs = load_table(spark, folder, "documents").select("doc_id", "source", "text")
    mixture = language_mixture(spark, docs, folder)
    domains = F.lit(mixture.classifier.classes).cast("array<string>")
    return mixing_rates(docs, mixture).select(
        "doc_id",
        "source",
        F.get(
            domains,
            F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1,
        ).alias("domain"),
        *("posteriors", "n_tokens", "rate", "n_copies"),
    )
