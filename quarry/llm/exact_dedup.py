"""Exact duplicates by progressive refinement.

Documents are compared by ever more of their text: first by length, then by a hash of
their beginning, and only those that still have a partner by a hash of the whole.  No text
leaves its task for that; what is shuffled are lengths and hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import saved

PREFIX_CHARS = 128
SURVIVOR_WORDS = 1 << 18  # 64-bit words that tell the tasks which documents have a partner, 2 MB


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _with_survivors(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_text``, the normalised text, and ``_alike``: whether another one may start and end alike.

    A bit for each length and beginning that occurs more than once goes to all tasks.  Now
    and then two of them share a bit, and a document is hashed in full without need.
    """
    read = docs.withColumn("_text", normalised(F.col("text")))
    looks = F.xxhash64(F.length("_text"), F.substring("_text", 1, PREFIX_CHARS))
    word = F.pmod("_looks", F.lit(SURVIVOR_WORDS))
    bit = F.expr(f"shiftleft(1L, cast(pmod(_looks div {SURVIVOR_WORDS}, 64) as int))")
    repeated = read.select(looks.alias("_looks")).groupBy("_looks").agg(F.count("*").alias("n")).where("n > 1")
    bits = repeated.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    found = read.withColumn("_looks", looks).join(F.broadcast(bits), word == F.col("_word"), "left")
    return (found.withColumn("_alike", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)))
            .drop("_looks", "_word", "_bits"))


def _groups(hashed: DataFrame) -> DataFrame:
    return (hashed.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .where("group_size > 1"))


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they match after :func:`normalised`; null and empty texts are equal
    to each other.  The smallest ``doc_id`` of a group stays.  A document without a copy
    keeps itself.  Rows that repeat both the ``doc_id`` and the text of the one that stays
    are all marked as kept.
    """
    hashed = saved(_with_survivors(docs.select("doc_id", "text")).select("doc_id", F.sha2("_text", 256).alias("text_sha256"), "_alike"))
    alike = hashed.where("_alike")
    # The groups have a row for each repeated text; where a text has very many copies,
    # adaptive execution splits their side of the join.
    found = alike.join(_groups(alike), "text_sha256", "left")
    single = hashed.where("not _alike").select("*", F.col("doc_id").alias("keep_id"), F.lit(1).alias("group_size"))
    return found.unionByName(single).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each normalised text, the one with the smallest ``doc_id``.

    Keeps all columns.  Of rows that repeat ``doc_id`` and text, one stays.  A row without
    a ``doc_id`` stays only if no row with one has its text.
    """
    alike = saved(_with_survivors(docs.select("doc_id", "text")).where("_alike").select("doc_id", F.sha2("_text", 256).alias("text_sha256")))
    row = lambda text_sha: F.sha2(F.concat_ws(":", text_sha, F.col("doc_id").cast("string")), 256)
    copies = (alike.join(_groups(alike), "text_sha256").where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
              .select(row(F.col("text_sha256")).alias("_row")).distinct())
    # A key for id and text together spreads the copies of one text over all tasks.
    return (docs.withColumn("_row", row(F.sha2(normalised(F.col("text")), 256)))
            .join(copies, "_row", "left_anti").dropDuplicates(["_row"]).select(*docs.columns))
