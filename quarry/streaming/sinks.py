"""Exactly-once table sinks for ``foreachBatch`` and a streaming table source.

A micro-batch writes its rows to ``<table>/batch=<id>`` with overwrite, so a
batch replayed after a failure or restart replaces its own output instead of
adding to it; the query checkpoint records which batches are committed.

For keyed results that change over time (running aggregates, latest values)
each batch writes only the keys it changed; reading the table keeps, per key,
the row of the highest batch id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry import storage

BATCH_COL = "batch"


def stream_table(spark: SparkSession, path: str, schema: StructType | None = None,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Stream the parquet files of table ``path`` (a file or a folder).

    A single-file table is addressed through a glob, as file streams need a
    folder or pattern; new files matching it are picked up as they arrive, at most
    ``max_files_per_trigger`` in a micro-batch.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    target = path if storage.is_dir(spark, path) else path + "*"
    return reader.parquet(target)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing any earlier attempt."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"{BATCH_COL}={batch_id}"))


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches written to ``table``, ascending."""
    prefix = f"{BATCH_COL}="
    return sorted(int(n[len(prefix):]) for n in storage.list_names(spark, table)
                  if n.startswith(prefix))


def has_batches(spark: SparkSession, table: str) -> bool:
    return bool(batch_ids(spark, table))


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows appended through :func:`write_batch` (empty if nothing arrived)."""
    if not has_batches(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).drop(BATCH_COL)


def read_latest_by_key(spark: SparkSession, table: str, keys: list[str],
                       schema: StructType) -> DataFrame:
    """Per key, the row written by the latest batch."""
    if not has_batches(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(table)
    newest = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return (
        rows.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .drop("_rank", BATCH_COL)
    )


def run_to_completion(writer, checkpoint: str):
    """Start a query over everything available now and wait until it is done."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
