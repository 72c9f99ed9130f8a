"""Helpers shared by the jobs: table reads and idempotent writes."""

from __future__ import annotations

import time
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_run_dir, read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """``out_dir`` when given, otherwise a fresh folder for this run."""
    return out_dir or new_run_dir(spark, name)


@contextmanager
def stopwatch():
    """Wall-clock seconds of the enclosed block, read from ``.seconds`` after it."""

    class _Clock:
        seconds = 0.0

    clock = _Clock()
    start = time.perf_counter()
    try:
        yield clock
    finally:
        clock.seconds = time.perf_counter() - start
