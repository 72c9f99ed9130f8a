"""The operators with their production settings, over the ``documents`` table of a folder.

Each function takes ``(spark, data_dir)``.  Tokenizer files are looked up in the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    decontamination,
    exact_dedup,
    filter_audit,
    language_model,
    mixing,
    near_dedup,
    piece_codec,
    repeated_passages as passages,
    repetition,
    token_counts,
    token_files,
    toxicity,
    vector_codes,
)
from quarry.session import new_run_dir, read_table

END_ID = 2
TOXIC_SCORE = 0.3


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """Splits documents by the crc32 of their id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text but for white space."""
    return exact_dedup.mark_duplicates(read_table(spark, data_dir, "documents"))


def token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document lies in the corpus's token table, read back from its files."""
    path = new_run_dir(spark, "token-table")
    token_files.write_token_table(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), path, END_ID)
    return token_files.read_token_table(spark.read.parquet(path))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1024."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of the sources by 3, 1, 2, repeating, takes of each document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of what they decode to."""
    return piece_codec.piece_digests(read_table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it is kept."""
    return repetition.repetition_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity; a quarter of the labels is held out from the fit."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.fit_from_labels(docs, labels.where(id_remainder(4) != 2))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        (id_remainder(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by a similarity of 0.8 or more in their five-word runs."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a model that learns from four fifths of them."""
    scored = language_model.score_documents(read_table(spark, data_dir, "documents"), id_remainder(5) != 1)
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without 50-byte passages that an earlier one has."""
    return passages.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove of each source, in every order they can be applied in."""
    return filter_audit.audit_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that also stand in a test item, and the items they come from."""
    found = decontamination.find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A four-byte code for each vector, with its error and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256"))
