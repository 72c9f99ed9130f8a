"""How filters interact: what each removes in every order they can be applied in.

The filters applied so far form a state, and the states a lattice with an edge for each
filter that may come next.  What a filter removes depends on the state alone, not on how it
was reached, so one count for each edge serves all orders.  The number of orders that pass
an edge is the number of paths to it times the number of paths from it on.
"""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.graph import saved

WORD = r"[^\x20\x09-\x0D]+"


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """``(state, filter, orders)`` for every filter that can follow a state.

    A state is the sum of ``2 ** k`` over the filters ``k`` applied before, and ``orders``
    the number of orders in which ``filter`` comes right after them.
    """
    full = 2**filters - 1
    steps = [(state, k) for state in range(full + 1) for k in range(filters) if not state >> k & 1]
    reaching, leaving = Counter({0: 1}), Counter({full: 1})
    for state, k in steps:
        reaching[state | 1 << k] += reaching[state]
    for state, k in reversed(steps):
        leaving[state] += leaving[state | 1 << k]
    return [(state, k, reaching[state] * leaving[state | 1 << k]) for state, k in steps]


def order_steps(names: str) -> list[tuple[str, int, int, int]]:
    """``(filter_order, step, state, filter)`` for each step of every order of ``names``."""
    return [("".join(names[k] for k in order), step, sum(1 << k for k in order[: step - 1]), order[step - 1])
            for order in permutations(range(len(names))) for step in range(1, len(names) + 1)]


def audit_filters(rows: DataFrame, filters: dict[str, Column], part: Column, outcomes: dict[str, Column]) -> DataFrame:
    """One row for each part, order of the filters and step, with what the step's filter does there.

    ``filters`` maps a letter to a condition under which a row fails, ``outcomes`` a column
    name to a condition whose lost rows are counted; a null condition counts as false.

    Returns ``part, filter_order, step``, and within the part ``kept`` after the step,
    ``removed`` by it, ``redundant`` (rows failing its filter, but removed earlier),
    ``unique_fails`` (failing no other filter), each of ``outcomes`` among the removed, and
    ``shapley``, the rows that the filter removes, summed over all orders.  No rows give no parts.
    """
    spark, names = rows.sparkSession, "".join(filters)
    failed = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(filters.values())), F.lit(0))
    counts = rows.groupBy(part.alias("part"), failed.alias("failed")).agg(
        F.count("*").alias("n"), *(F.count_if(condition).alias(name) for name, condition in outcomes.items()))

    # At most 2 ** len(filters) rows for each part are left, so edges cost little.
    edges = (counts.withColumn("state", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(names) - 1))))
             .withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(names) - 1))))
             .withColumn("bit", F.expr("shiftleft(1, filter)"))
             .where(F.col("state").bitwiseAND(F.col("bit")) == 0))
    arrives = F.col("failed").bitwiseAND(F.col("state")) == 0
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    total = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0))
    edges = edges.groupBy("part", "state", "filter").agg(
        total(arrives & ~fails).alias("kept"),
        total(arrives & fails).alias("removed"),
        total(~arrives & fails).alias("redundant"),
        total(F.col("failed") == F.col("bit")).alias("unique_fails"),
        *(total(arrives & fails, name).alias(name) for name in outcomes))

    orders = spark.createDataFrame(lattice_edges(len(names)), "state int, filter int, orders long")
    weighed = edges.join(F.broadcast(orders), ["state", "filter"]).withColumn(
        "shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter")))
    steps = spark.createDataFrame(order_steps(names), "filter_order string, step int, state int, filter int")
    return weighed.join(F.broadcast(steps), ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *outcomes, "shapley")


def document_failures(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and which of five filters each document fails, as booleans.

    ``short``: under 200 words.  ``repetitive``: fewer than half of the words are distinct.
    ``shouting``: over 2 % of the characters are capitals A-Z.  ``symbols``: has one of
    ``#$%&*|``.  ``copy``: a document with a smaller ``doc_id`` has the same text.

    A null text counts as an empty one.  Rows that share both id and text are no copies of
    each other, and a row without an id neither is a copy nor has any.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    read = docs.select("doc_id", "source", text.alias("text"), words.alias("words"))
    flags = saved(read.select(
        "doc_id", "source",
        F.sha2("text", 256).alias("digest"),
        (F.size("words") < 200).alias("short"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("repetitive"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text")).alias("shouting"),
        F.col("text").rlike(r"[#$%&*|]").alias("symbols")))
    first = flags.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return flags.join(first, "digest", "left").select(
        "doc_id", "source", "short", "repetitive", "shouting", "symbols",
        F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("copy"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_filters` for the five filters of :func:`document_failures`, A to E, by source.

    ``good_lost`` and ``toxic_lost`` count removed documents that ``labels`` (``doc_id,
    quality, toxic``) marks by 1; of several rows for a document, one mark is enough.
    A null source reads as an empty one.
    """
    marks = labels.groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good_lost"), F.bool_or(F.col("toxic") == 1).alias("toxic_lost"))
    marked = document_failures(docs).join(marks, "doc_id", "left")
    filters = dict(zip("ABCDE", map(F.col, ("short", "repetitive", "shouting", "symbols", "copy"))))
    return audit_filters(marked, filters, F.coalesce("source", F.lit("")), {name: F.col(name) for name in ("good_lost", "toxic_lost")})
