"""Structured Streaming jobs over arriving ratings, ratings text and examples.

Each job is a streaming DataFrame plan plus a sink; the ``run_*`` functions
start it with a checkpoint so that a stopped job restarted with the same
checkpoint and output folders resumes exactly once.  The functions of
``(spark, data_dir)`` stream a whole table through the job until everything
available is processed and return the resulting table.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import linear
from quarry.operators.ratings import utc_day, valid_rating
from quarry.operators.upsert import latest_rating_aggregate
from quarry.plans.common import run_dir
from quarry.session import table_path
from quarry.sources import libsvm, rating_lines
from quarry import storage
from quarry.streaming.sinks import (
    batch_ids,
    read_batches,
    read_latest_by_key,
    run_to_completion,
    stream_table,
    write_batch,
)

RATINGS_TABLE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("user_id", T.IntegerType()), T.StructField("item_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()), T.StructField("rated_at", T.TimestampType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("status", T.StringType()),
])
EXAMPLES_TABLE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("label", T.DoubleType()),
    T.StructField("indices", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])
LATEST_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("item_id", T.IntegerType()),
    T.StructField("rating", T.DoubleType()), T.StructField("rated_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()), T.StructField("n_versions", T.LongType()),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("item_id", T.IntegerType()),
    T.StructField("n_ratings", T.LongType()), T.StructField("sum_rating", T.DoubleType()),
])


# --- ingest -------------------------------------------------------------------------

def run_rating_lines_ingest(lines: DataFrame, out_dir: str, checkpoint: str):
    """Append well-formed lines to ``<out>/ratings`` and the rest to ``<out>/quarantine``."""
    table = os.path.join(out_dir, "ratings")
    quarantine = os.path.join(out_dir, "quarantine")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        validated = rating_lines.validate_rating_lines(batch).persist()
        typed = rating_lines.typed_columns(F.col("value"))
        write_batch(validated.where(F.col("status") == "ok").select(
            "line_id", "path", typed["user_id"].alias("user_id"),
            typed["item_id"].alias("item_id"), typed["rating"].alias("rating"),
            typed["rated_at"].alias("rated_at")), table, batch_id)
        write_batch(validated.where(F.col("status") != "ok").select(
            "line_id", "path", "line_no", "value", "status"), quarantine, batch_id)
        validated.unpersist()

    return run_to_completion(lines.writeStream.foreachBatch(ingest), checkpoint)


def run_libsvm_lines_ingest(lines: DataFrame, out_dir: str, checkpoint: str):
    """Append usable LIBSVM lines to ``<out>/examples``; malformed ones to quarantine."""
    table = os.path.join(out_dir, "examples")
    quarantine = os.path.join(out_dir, "quarantine")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        validated = libsvm.validate_libsvm_lines(batch).persist()
        cols = libsvm.example_columns(F.col("value"))
        write_batch(validated.where(F.col("status") == "ok").select(
            "line_id", cols["label"].alias("label"), cols["indices"].alias("indices"),
            cols["values"].alias("values")), table, batch_id)
        write_batch(validated.where(~F.col("status").isin("ok", "skipped")).select(
            "line_id", "path", "line_no", "value", "status"), quarantine, batch_id)
        validated.unpersist()

    return run_to_completion(lines.writeStream.foreachBatch(ingest), checkpoint)


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Stream the ratings text table into a typed ratings table with quarantine."""
    folder = run_dir(spark, "stream-ingest-rating-lines", out_dir)
    lines = stream_table(spark, table_path(data_dir, "rating_lines"))
    run_rating_lines_ingest(lines, folder, os.path.join(folder, "_checkpoint"))
    return read_batches(spark, os.path.join(folder, "ratings"), RATINGS_TABLE_SCHEMA)


def stream_ingest_libsvm_lines(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Stream the LIBSVM text table into an examples table with quarantine."""
    folder = run_dir(spark, "stream-ingest-libsvm-lines", out_dir)
    lines = stream_table(spark, table_path(data_dir, "libsvm_lines"))
    run_libsvm_lines_ingest(lines, folder, os.path.join(folder, "_checkpoint"))
    return read_batches(spark, os.path.join(folder, "examples"), EXAMPLES_TABLE_SCHEMA)


# --- keyed running results ------------------------------------------------------------

def run_keyed_updates(aggregated: DataFrame, table: str, checkpoint: str):
    """Write each batch's changed keys (update mode) to the keyed-log table."""
    return run_to_completion(
        aggregated.writeStream.outputMode("update").foreachBatch(
            lambda batch, batch_id: write_batch(batch, table, batch_id)),
        checkpoint,
    )


def stream_latest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streaming upsert of each user's current rating of each movie, late rows included."""
    folder = run_dir(spark, "stream-latest-ratings", out_dir)
    stream = stream_table(spark, table_path(data_dir, "ratings"))
    table = os.path.join(folder, "latest")
    run_keyed_updates(latest_rating_aggregate(stream), table, os.path.join(folder, "_checkpoint"))
    return read_latest_by_key(spark, table, ["user_id", "item_id"], LATEST_SCHEMA)


def daily_item_aggregate(ratings: DataFrame) -> DataFrame:
    """Ratings count and sum per (UTC day of rating time, movie)."""
    return (
        ratings.where(valid_rating() & F.col("rated_at").isNotNull())
        .groupBy(utc_day(F.col("rated_at")).alias("day"), "item_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))
    )


def stream_daily_item_counts(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Running per-day, per-movie counts; late rows update their own day."""
    folder = run_dir(spark, "stream-daily-item-counts", out_dir)
    stream = stream_table(spark, table_path(data_dir, "ratings"))
    table = os.path.join(folder, "daily")
    run_keyed_updates(daily_item_aggregate(stream), table, os.path.join(folder, "_checkpoint"))
    return read_latest_by_key(spark, table, ["day", "item_id"], DAILY_SCHEMA)


def stream_daily_counts_watermarked(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None,
                                    watermark: str = "2 days") -> DataFrame:
    """Per-day, per-movie counts finalized by a watermark on rating time.

    Rows arriving more than ``watermark`` behind the latest rating time seen
    are dropped; each (day, movie) count is emitted once, when final, to an
    append-only parquet sink.
    """
    folder = run_dir(spark, "stream-daily-counts-watermarked", out_dir)
    stream = stream_table(spark, table_path(data_dir, "ratings"))
    counts = (
        stream.where(valid_rating() & F.col("rated_at").isNotNull())
        .withWatermark("rated_at", watermark)
        .groupBy(F.window("rated_at", "1 day").alias("w"), "item_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))
        .select(utc_day(F.col("w.start")).alias("day"), "item_id", "n_ratings", "sum_rating")
    )
    out = os.path.join(folder, "daily")
    run_to_completion(counts.writeStream.outputMode("append").format("parquet")
                      .option("path", out), os.path.join(folder, "_checkpoint"))
    return spark.read.schema(DAILY_SCHEMA).parquet(out)


def stream_late_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rating rows landing more than a day after they were made, flagged on arrival."""
    folder = run_dir(spark, "stream-late-rows", out_dir)
    stream = stream_table(spark, table_path(data_dir, "ratings"))
    delay = (F.unix_micros("loaded_at") - F.unix_micros("rated_at")) / F.lit(1e6)
    late = stream.where(F.col("rated_at").isNotNull() & (delay > 86400)).select(
        "user_id", "item_id", "rated_at", "loaded_at", (delay / 86400.0).alias("delay_days")
    )
    out = os.path.join(folder, "late")
    run_to_completion(late.writeStream.format("parquet").option("path", out),
                      os.path.join(folder, "_checkpoint"))
    return spark.read.schema(late.schema).parquet(out)


def stream_dedup_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         watermark: str | None = None) -> DataFrame:
    """Arriving rating rows with exact repeats dropped (all five columns equal).

    NaN equals NaN and null equals null: the rating is compared through a
    normalized copy.  Without a watermark the dedup state keeps every distinct
    row; with bounded arrival disorder, a watermark on ``loaded_at`` (which
    repeats share) lets Spark evict old state.
    """
    folder = run_dir(spark, "stream-dedup-ratings", out_dir)
    stream = stream_table(spark, table_path(data_dir, "ratings"))
    if watermark:
        stream = stream.withWatermark("loaded_at", watermark)
    norm = F.when(F.isnan("rating"), F.lit(float("nan"))).otherwise(F.col("rating") + F.lit(0.0))
    keyed = stream.withColumn("_rating_key", norm)
    distinct = keyed.dropDuplicates(["user_id", "item_id", "_rating_key", "rated_at", "loaded_at"])
    out = os.path.join(folder, "distinct")
    cols = ["user_id", "item_id", "rating", "rated_at", "loaded_at"]
    run_to_completion(distinct.select(*cols).writeStream.format("parquet").option("path", out),
                      os.path.join(folder, "_checkpoint"))
    return spark.read.schema(stream.select(*cols).schema).parquet(out)


def run_profile(ratings: DataFrame, out_dir: str, checkpoint: str):
    """Running totals: per batch a row count, plus the users and items not seen before.

    Users and items are kept as tables of first sightings; each batch
    anti-joins its distinct ids against the sightings of earlier batches, so
    the totals are exact and a replayed batch rewrites only its own rows.
    """
    counts = os.path.join(out_dir, "counts")
    users = os.path.join(out_dir, "users")
    items = os.path.join(out_dir, "items")
    spark = ratings.sparkSession
    id_schema = T.StructType([T.StructField("id", T.IntegerType())])

    def earlier(table, batch_id):
        if not any(b < batch_id for b in batch_ids(spark, table)):
            return spark.createDataFrame([], id_schema)
        return spark.read.parquet(table).where(F.col("batch") < batch_id).select("id")

    def update(batch: DataFrame, batch_id: int) -> None:
        valid = batch.where(valid_rating()).select("user_id", "item_id").persist()
        write_batch(valid.agg(F.count(F.lit(1)).alias("n")), counts, batch_id)
        for col, table in (("user_id", users), ("item_id", items)):
            new = valid.select(F.col(col).alias("id")).distinct().join(
                earlier(table, batch_id), "id", "left_anti")
            write_batch(new, table, batch_id)
        valid.unpersist()

    return run_to_completion(ratings.writeStream.foreachBatch(update), checkpoint)


def stream_profile_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of valid ratings with exact distinct users and movies."""
    folder = run_dir(spark, "stream-profile-ratings", out_dir)
    stream = stream_table(spark, table_path(data_dir, "ratings"))
    run_profile(stream, folder, os.path.join(folder, "_checkpoint"))
    n_schema = T.StructType([T.StructField("n", T.LongType())])
    id_schema = T.StructType([T.StructField("id", T.IntegerType())])
    n = read_batches(spark, os.path.join(folder, "counts"), n_schema).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_ratings"))
    users = read_batches(spark, os.path.join(folder, "users"), id_schema).agg(F.count(F.lit(1)))
    items = read_batches(spark, os.path.join(folder, "items"), id_schema).agg(F.count(F.lit(1)))
    return n.select("n_ratings", users.scalar().alias("n_users"), items.scalar().alias("n_items"))


# --- online learning --------------------------------------------------------------------

def run_online_svm(examples: DataFrame, out_dir: str, checkpoint: str, reg: float = 1.0,
                   dim: int | None = None):
    """One hinge-loss gradient step per micro-batch, weights persisted per batch.

    Batch ``t`` (counting from 0) takes step ``eta = 1/sqrt(t + 1)`` from the
    weights written by batch ``t - 1``, over its rows with a label.  Weights
    live in ``<out>/weights/batch=<t>`` as ``(feature, weight)`` rows, so a
    replayed batch recomputes the same step from the same input.
    """
    weights_dir = os.path.join(out_dir, "weights")
    spark = examples.sparkSession

    def step(batch: DataFrame, batch_id: int) -> None:
        data = batch.where(F.col("label").isNotNull()).select(
            F.when(F.col("label") > 0.5, 1.0).otherwise(0.0).alias("label01"), "indices", "values"
        ).persist()
        n = data.count()
        size = dim or max(linear.feature_dimension(data), 1)
        prev = os.path.join(weights_dir, f"batch={batch_id - 1}")
        stored = None
        if batch_id > 0 and storage.exists(spark, prev):
            # Non-zero weights only: bounded by the feature dimension, not the data.
            stored = spark.read.parquet(prev).select("feature", "weight").toPandas()
            if len(stored):
                size = max(size, int(stored["feature"].max()) + 1)
        w = np.zeros(size)
        if stored is not None and len(stored):
            w[stored["feature"].to_numpy()] = stored["weight"].to_numpy()
        if n > 0:
            spec = linear.GDModel(linear.SVM, reg, w)
            grads, _, _ = linear.gradient_pass(spark, data, [spec], size)
            eta = 1.0 / np.sqrt(batch_id + 1)
            w = (1.0 - eta * reg) * w - eta * grads[0] / n
        nz = np.flatnonzero(w)
        write_batch(linear.weights_frame(spark, w, nz), weights_dir, batch_id)
        data.unpersist()

    return run_to_completion(examples.writeStream.foreachBatch(step), checkpoint)


def online_svm_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linear SVM updated by one gradient step per arriving batch of examples.

    Returns the weights after the last batch.
    """
    folder = run_dir(spark, "online-svm-stream", out_dir)
    stream = stream_table(spark, table_path(data_dir, "examples"))
    run_online_svm(stream, folder, os.path.join(folder, "_checkpoint"))
    weights = os.path.join(folder, "weights")
    schema = T.StructType([T.StructField("feature", T.IntegerType()),
                           T.StructField("weight", T.DoubleType())])
    done = batch_ids(spark, weights)
    if not done:
        return spark.createDataFrame([], schema)
    last = done[-1]
    return spark.read.parquet(os.path.join(weights, f"batch={last}"))
