"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is a number of blocks of equal size.  Each goes to the source with the
highest quotient of its target and ``2 * blocks so far + 1``, and a source's blocks
go to its shards in the same way.  A shard then takes its blocks by a seeded order,
over again when its quota exceeds what it has.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_WORDS = 16
SHARD_WORDS = 4_000_000
SHARD_ROWS = 200_000  # many texts may have few words or none


def apportion(targets: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë shares of ``seats``: each seat goes to the highest quotient.

    Seats that no rounding can take away are given at once, the last few one by one.
    Of equal quotients, the first wins.
    """
    total = targets.sum()
    if not total or not seats:
        return np.zeros(len(targets), np.int64)
    certain = np.floor(targets / total * (seats - len(targets) / 2) - 0.5)
    given = np.maximum(certain, 0).astype(np.int64)
    queue = [(-target / (2 * n + 1), i) for i, (target, n) in enumerate(zip(targets.tolist(), given.tolist()))]
    heapq.heapify(queue)
    for _ in range(int(seats - given.sum())):
        i = queue[0][1]
        given[i] += 1
        heapq.heapreplace(queue, (-targets[i] / (2 * given[i] + 1), i))
    return given


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Each source's ``source_size`` and ``target`` in words, and its ``source_rows``.

    Sources in the order of their names, null last, take ``weights`` in turn and
    share ``share`` times all words; none gets over ``most`` times its own, and what
    it can't take goes to the others by weight.  ``most`` is at least ``share``.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, map(float, weights)))
    weighted = totals.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    # Sources fill up in the order of capacity to weight.  With the first k full, the rest
    # share a level; it is right, and at its highest, for the first k whose next source has room.
    capacity = F.col("source_size") * most
    order = Window.orderBy(capacity / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(capacity).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    levels = weighted.withColumn("level", level)
    fits = F.when(F.col("level") * F.col("weight") <= capacity, F.col("level"))
    shared = F.max(fits).over(everything)
    return levels.withColumn("shared", shared).select(
        "source", "source_size", "source_rows", F.least(capacity, F.coalesce(F.col("shared") * F.col("weight"), capacity)).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = BLOCK_WORDS,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Returns ``doc_id, size, source_size, target, taken``: the document's words, those
    of its source, its source's target, and the words taken, repeats counted; at most
    ``most`` (a whole number) times the size.  Blocks have ``block_words`` words, so a
    source misses its target by about that.  Null and empty texts have size 0 and give
    nothing; null sources are one source; reruns agree, and repeated rows count one by one.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sizes = docs.select("doc_id", "source", words.alias("size"))
    targets = source_targets(sizes, weights, share, most)
    key = F.xxhash64(F.lit(seed), "doc_id")
    # Shards of a bounded number of words and rows, by source: a large source is many groups.
    shards_of_source = F.ceil(F.greatest(F.col("source_size") / SHARD_WORDS, F.col("source_rows") / SHARD_ROWS)) + 1
    placed = (sizes.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source"))).drop("own")
              .withColumn("shard", F.pmod(key, shards_of_source).cast("int")))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("size"), F.first("target").alias("target"))

    def source_quotas(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("source", na_position="last")
        target = rows["target"].to_numpy(float)
        return rows.assign(blocks=apportion(target, round(target.sum() / block_words)))[["source", "blocks"]]

    def shard_quotas(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        return rows.assign(quota=apportion(rows["size"].to_numpy(float), int(rows["blocks"].iloc[0])))[["source", "shard", "quota"]]

    # One row for each source meets here, and one for each shard of a source below.
    by_source = targets.groupBy().applyInPandas(source_quotas, "source string, blocks long")
    blocks = by_source.withColumnRenamed("source", "own")
    quotas = (shards.join(blocks, F.col("own").eqNullSafe(F.col("source"))).groupBy("source")
              .applyInPandas(shard_quotas, "source string, shard int, quota long")
              .select(F.col("source").alias("own"), F.col("shard").alias("own_shard"), "quota"))

    def take(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "doc_id", "size"])
        ends = rows["size"].cumsum().to_numpy()
        chosen = taken_before(int(ends[-1]), int(rows["quota"].iloc[0]), block_words, int(most), seed + int(rows["shard"].iloc[0]))
        return rows.assign(taken=chosen(ends) - chosen(ends - rows["size"].to_numpy()))[["doc_id", "size", "source_size", "target", "taken"]]

    return (placed.withColumn("key", key)
            .join(quotas, F.col("own").eqNullSafe(F.col("source")) & (F.col("own_shard") == F.col("shard")))
            .select("source", "shard", "key", "doc_id", "size", "source_size", "target", "quota")
            .groupBy("source", "shard").applyInPandas(take, "doc_id long, size long, source_size long, target double, taken long"))


def taken_before(size: int, quota: int, block: int, most: int, seed: int):
    """A function that tells how many words a shard's chosen blocks hold before a place.

    Every block is taken ``quota // blocks`` times and some, by a seeded order, once more.
    """
    blocks = -(-size // block)
    times = np.full(blocks, quota // blocks if blocks else 0, np.int64)
    times[np.random.default_rng(seed).permutation(blocks)[: quota % blocks if blocks else 0]] += 1
    times = np.minimum(times, most)
    sums = np.concatenate(([0], np.cumsum(times * block)))
    times = np.append(times, 0)
    return lambda at: sums[at // block] + times[at // block] * (at % block)


def mixed_documents(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """``docs`` as the mix has them: each row as often as the words it gives make it whole.

    A part of a document becomes the whole one or nothing, by a seeded draw with that
    part as its chance, so sources keep their targets and no text is cut.  Documents
    without words stay out.
    """
    taken = mix_sources(docs, seed=seed, **settings).where("taken > 0").select(
        F.col("doc_id").alias("_id"), (F.col("taken") / F.col("size")).alias("_times")).groupBy("_id").agg(F.avg("_times").alias("_times"))
    draw = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("_times") + draw).cast("int")
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_id"))).withColumn("_copies", copies).where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns))
