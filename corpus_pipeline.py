"""Turns a table of documents into the token ids of a training mix.

Each stage takes ``(spark, docs, data_dir)``, works on all that the one before it kept,
and is written as Parquet before the next one reads it.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import exact_dedup, mixing, near_dedup, piece_codec, toxicity
from quarry.llm.queries import TOXIC_SCORE, tokenizer
from quarry.session import new_run_dir, read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted to the ``labels`` table doesn't find toxic."""
    model = toxicity.fit_from_labels(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model, TOXIC_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the shares of their sources; some come twice, some not at all."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids with their byte spans, and whether they decode to its text."""
    return piece_codec.encode_pieces(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("source mix", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
