"""Session-level helpers: where jobs write their tables, and table reads."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "quarry.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a cluster this must be a folder every executor can reach, named by
    ``spark.checkpoint.dir``.  Only a local-mode session without one gets a
    fresh folder of its own, so tests and single-machine runs work unchanged.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder (for example "
                "on HDFS or object storage) so that jobs can cut lineage and survive "
                "executor loss"
            )
        configured = tempfile.mkdtemp(prefix="quarry-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given.

    ``quarry.output.dir`` wins; otherwise tables go next to the checkpoints.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_dir(spark), "tables")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of job ``name``."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` stored in folder ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")
