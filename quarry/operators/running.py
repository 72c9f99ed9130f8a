"""Sums over all earlier rows of a group, for groups of any size.

A window over a group puts the whole group into one task.  Here the rows are dealt into
ranges of groups and positions instead; running sums are taken inside each range, and a
group that goes on from one range to the next takes the totals of its earlier ranges along.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def sums_before(rows: DataFrame, by: Sequence[str], position: str, sums: Sequence[str],
                num_ranges: int | None = None) -> DataFrame:
    """Add ``<name>_before`` for each of ``sums``: its sum over the group's smaller positions.

    ``rows`` has one row for each group of ``by`` and ``position``; sum up rows that share
    both first.  A group's first row has sums of 0.
    """
    spark = rows.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    ranged = (
        rows.repartitionByRange(n, *by, position)
        .withColumn("_part", F.spark_partition_id())
        # Pin the range assignment: all uses below must see the same ranges,
        # and a reliable checkpoint also survives the loss of an executor.
        .checkpoint(eager=True)
    )
    earlier = (Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_part", *by).orderBy(position).rowsBetween(*earlier)
    ranges = Window.partitionBy(*by).orderBy("_part").rowsBetween(*earlier)
    totals = ranged.groupBy("_part", *by).agg(*(F.sum(s).alias(s) for s in sums))
    # Only a group that began in an earlier range has a row here, so there are fewer than ranges.
    carried = totals.select(
        F.col("_part").alias("_range"), *(F.col(b).alias(f"_of_{b}") for b in by),
        *(F.sum(s).over(ranges).alias(f"_carried_{s}") for s in sums),
    ).where(F.col(f"_carried_{sums[0]}").isNotNull())
    same_group = F.col("_part") == F.col("_range")
    for b in by:
        same_group &= F.col(b).eqNullSafe(F.col(f"_of_{b}"))
    before = {f"{s}_before": F.coalesce(F.sum(s).over(inside), F.lit(0)) for s in sums}
    joined = ranged.withColumns(before).join(F.broadcast(carried), same_group, "left")
    return joined.select(*rows.columns, *(
        (F.col(f"{s}_before") + F.coalesce(f"_carried_{s}", F.lit(0))).alias(f"{s}_before") for s in sums))


def history_before(rows: DataFrame, key: str, time: str, value: Column) -> DataFrame:
    """``key, time, n_before, sum_before``: the key's rows with a strictly earlier time, and their sum of ``value``."""
    moments = rows.groupBy(key, time).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("sum"))
    return sums_before(moments, [key], time, ["n", "sum"]).select(key, time, "n_before", "sum_before")
