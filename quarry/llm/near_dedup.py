"""Near duplicates by DartMinHash signatures, banded joins and exact checks.

Hashed darts fall on the plane of weight and rank, the same ones for an element in
every document.  Those under an element's weight hit the document, and each
coordinate of the signature keeps the hit of lowest rank.  Two documents agree in a
coordinate with the probability of their weighted Jaccard similarity, and darts are
thrown only up to the rank that fills the signature.

Documents that agree in a band of coordinates meet in a bucket.  They are compared
with two members of it, not with each other; only those they can't place meet the rest.
All links are checked on the full sets of word runs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import components, saved
from quarry.llm.text_arrays import (
    map_slices,
    mix,
    run_hashes,
    run_starts,
    span_hashes,
    utf8_bytes,
    word_spans,
)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 5  # at a similarity of 0.8, 1 in 2,800 pairs shares no band
PLANES = 4  # bits kept of each coordinate, to compare whole signatures
PARITY_WORDS = 16  # 64-bit words of a document's parities


def _uniform(keys: np.ndarray) -> np.ndarray:
    return ((keys >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Signatures of weighted sets, one row for each.

    ``elements`` are well-mixed 64-bit hashes and ``first`` has each set's first index
    among them.  An element that a set lists again with the same weight changes
    nothing.  Sets must not be empty.
    """
    sets = len(first) - 1
    owner = np.repeat(np.arange(sets), np.diff(first))
    total = np.add.reduceat(weights, first[:-1])
    out = np.zeros((sets, size), np.uint64)
    reach = size * (np.log(size) + 3) / total  # the rank that darts are thrown up to
    todo = np.ones(sets, bool)
    while todo.any():
        mine = np.flatnonzero(todo[owner])
        of, rank, dart = map(np.concatenate, zip(*_throw(elements[mine], weights[mine], owner[mine], reach)))
        cell = of * size + (dart % np.uint64(size)).astype(np.int64)
        late_first = np.argsort(-rank, kind="stable")
        flat, found = out.reshape(-1), np.zeros(sets * size, bool)
        flat[cell[late_first]] = dart[late_first]  # of several, the last one stays: the earliest
        found[cell] = True
        todo &= ~found.reshape(sets, size).all(axis=1)
        reach = np.where(todo, 2 * reach, reach)
    return out


def _throw(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, reach: np.ndarray):
    """Yield owner, rank and hash of the darts that hit, one round for all elements at a time.

    The weight axis is cut at 0, 1, 2, 4, 8, ...; in each part that an element's weight
    reaches, its darts come at exponential distances in rank.
    """
    parts = np.ceil(np.log2(np.maximum(weights, 1))).astype(np.int64) + 1
    index = np.repeat(np.arange(len(elements)), parts)
    part = np.arange(len(index)) - np.repeat(np.cumsum(parts) - parts, parts)
    low = np.where(part > 0, 2.0 ** (part - 1), 0.0)
    width = np.where(part > 0, low, 1.0)
    key = mix(elements[index] + part.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    owner, weight, rank = owner[index], weights[index], np.zeros(len(index))
    while len(key):
        key = mix(key + np.uint64(0x632BE59BD9B4E019))
        rank = rank - np.log(_uniform(key)) / width
        near = rank <= reach[owner]
        key, owner, weight, rank, low, width = (x[near] for x in (key, owner, weight, rank, low, width))
        dart = mix(key ^ np.uint64(0xD6E8FEB86659FD93))
        hit = low + width * _uniform(mix(dart)) < weight if (weight != 1).any() or low.any() else slice(None)
        yield owner[hit], rank[hit], dart[hit]


def _shingles(batch: pa.RecordBatch, words_in_run: int):
    data, offsets = utf8_bytes(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    runs, at = run_starts(first, words_in_run, short=True)
    text_end = np.repeat(first[1:], np.diff(at))
    return words, first, run_hashes(words, runs, text_end, words_in_run), at


def sketch(docs: DataFrame, words_in_run: int = SHINGLE_WORDS, weighted: bool = False) -> DataFrame:
    """``doc_id, same_words, bands, planes`` of each document that has a word.

    ``same_words`` is equal for texts with the same words in the same order.  ``planes``
    has the lowest bit of all coordinates in two numbers, then the next bit, and so on.
    With ``weighted``, a word run counts as often as it occurs, otherwise once.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        words, first, runs, at = _shingles(batch, words_in_run)
        filled = np.diff(at) > 0
        if not filled.any():
            return None
        order = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
        own = first[:-1][filled]
        placed = [np.add.reduceat(mix(words + order.astype(np.uint64) * np.uint64(salt)), own) for salt in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
        weights, at = np.ones(len(runs)), np.concatenate((at[:-1][filled], at[-1:]))
        if weighted:
            text = np.repeat(np.arange(len(at) - 1), np.diff(at))
            _, one, counts = np.unique(runs ^ mix(text.astype(np.uint64)), return_index=True, return_counts=True)
            order = np.argsort(one)
            runs, weights = runs[one[order]], counts[order].astype(float)
            at = np.searchsorted(text[one[order]], np.arange(len(at)))
        signature = dart_signatures(runs, weights, at, BANDS * BAND_ROWS)
        rows = signature.reshape(-1, BANDS, BAND_ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(rows), 1))
        for k in range(BAND_ROWS):
            bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
        planes = np.zeros((len(rows), PLANES, 128), np.uint8)
        for k in range(PLANES):
            planes[:, k, : BANDS * BAND_ROWS] = signature >> np.uint64(k + 32) & np.uint64(1)
        listed = lambda values, width: pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * width, pa.int32()), pa.array(values.reshape(-1)))
        return pa.record_batch({
            "doc_id": batch.column("doc_id").filter(pa.array(filled)),
            "same_words": listed(np.stack(placed, axis=1).view(np.int64), 2),
            "bands": listed(bands.view(np.int64), BANDS),
            "planes": listed(np.packbits(planes, axis=2).view(np.int64), 2 * PLANES),
        })

    return map_slices(docs.select("doc_id", "text").where("doc_id is not null"), work,
                      "doc_id long, same_words array<long>, bands array<long>, planes array<long>", max_bytes=1 << 20)


def run_sets(docs: DataFrame, words_in_run: int = SHINGLE_WORDS, weighted: bool = False) -> DataFrame:
    """``doc_id``, ``runs``, the distinct word runs of each text as 64-bit hashes, and their ``parities``.

    Each run flips one of 1,024 parity bits, so two sets differ in at least as many runs as
    their parities in bits.  With ``weighted``, the second, third, ... occurrence of a run has a hash of its own, so
    the similarity of two sets is the weighted one of their runs.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, _, runs, at = _shingles(batch, words_in_run)
        sets = [_numbered(runs[a:b]) if weighted else np.unique(runs[a:b]) for a, b in zip(at, at[1:])]
        ends, runs = np.cumsum([0, *map(len, sets)]), np.concatenate(sets)
        parities = np.zeros(len(sets) * PARITY_WORDS, np.uint64)
        word = np.repeat(np.arange(len(sets)) * PARITY_WORDS, np.diff(ends)) + (runs >> np.uint64(6)).astype(np.int64) % PARITY_WORDS
        np.bitwise_xor.at(parities, word, np.uint64(1) << (runs & np.uint64(63)))
        listed = lambda values, ends: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))
        return pa.record_batch({"doc_id": batch.column("doc_id"), "runs": listed(runs, ends),
                                "parities": listed(parities, np.arange(len(sets) + 1) * PARITY_WORDS)})

    return map_slices(docs.select("doc_id", "text"), work, "doc_id long, runs array<long>, parities array<long>")


def _numbered(runs: np.ndarray) -> np.ndarray:
    """Hashes of a text's runs with the number of earlier occurrences."""
    runs = np.sort(runs)
    number = np.arange(len(runs)) - np.searchsorted(runs, runs)
    return mix(runs + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose sets of word runs have at least this Jaccard similarity."""
    # The shared runs that two sets of these sizes need; whole numbers may come out a little high.
    least = (F.size("x") + F.size("y")) * (similarity / (1 + similarity)) - 1e-6
    runs = sets.select("doc_id", "runs")
    return (pairs.join(runs.toDF("a", "x"), "a").join(runs.toDF("b", "y"), "b")
            .where((F.least(F.size("x"), F.size("y")) >= least) & (F.size(F.array_intersect("x", "y")) >= least))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, weighted: bool = False) -> DataFrame:
    """``doc_id, class_id, class_size`` of each document.

    Documents are linked when the Jaccard similarity of their sets of five-word runs is
    at least ``similarity``; a text of one to four words is a single run.  With ``weighted``,
    a run counts as often as it occurs, in signatures and exact checks.  A class holds
    all documents that links connect, and its id is the smallest ``doc_id`` among them.
    Null, empty and blank texts are linked to nothing.  Rows with the same ``doc_id``
    are one document, and their classes are joined.
    """
    sketches = saved(sketch(docs, weighted=weighted))
    # Texts with the same words need no check: the first stands for all.
    first = sketches.groupBy("same_words").agg(F.min("doc_id").alias("first"))
    members = sketches.select("doc_id", "same_words").join(first, "same_words").select("doc_id", "first").distinct()
    members = saved(members)
    single = members.where("doc_id = first").select("doc_id").distinct()
    buckets = sketches.join(single, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n")).where("n > 1")
    buckets = saved(buckets.join(shared, "band"))
    # A text near the middle of a group shares full buckets more often than those at its edge.
    company = buckets.groupBy("doc_id").agg(F.sum("n").alias("company"))
    middle = buckets.join(company, "doc_id").groupBy("band").agg(F.max(F.struct("company", "doc_id"))["doc_id"].alias("middle"))
    buckets = saved(buckets.join(middle, "band").select("band", "doc_id", "lowest", "middle"))
    involved = buckets.select("doc_id").distinct()
    sets = saved(run_sets(docs.join(involved, "doc_id", "left_semi"), weighted=weighted).dropDuplicates(["doc_id"]))

    links = members.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    with_middle = _compare_with(buckets, "middle", sets, similarity)
    others = buckets.where("doc_id <> middle").join(with_middle.toDF("doc_id", "middle"), ["doc_id", "middle"], "left_anti")
    with_lowest = _compare_with(others, "lowest", sets, similarity)
    classes = components(links.union(with_middle).union(with_lowest))
    unplaced = saved(_unplaced(others, classes))
    if not unplaced.isEmpty():
        classes = components(classes.union(similar_pairs(_rest(buckets, unplaced, sketches, sets, classes, similarity), sets, similarity)))

    found = docs.select("doc_id").join(classes, F.col("doc_id") == F.col("a"), "left").select(
        "doc_id", F.coalesce("b", "doc_id").alias("class_id"))
    sizes = found.groupBy("class_id").agg(F.count("*").alias("class_size")).where("class_size > 1")
    return found.join(sizes, "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"))


def _compare_with(buckets: DataFrame, hub: str, sets: DataFrame, similarity: float) -> DataFrame:
    pairs = buckets.where(F.col("doc_id") != F.col(hub)).select(F.col("doc_id").alias("a"), F.col(hub).alias("b")).distinct()
    return saved(similar_pairs(pairs, sets, similarity))


def _unplaced(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of buckets that aren't in the class of the bucket's middle member."""
    own, main = classes.toDF("doc_id", "own"), classes.toDF("middle", "main")
    return (buckets.join(own, "doc_id", "left").join(main, "middle", "left")
            .where(F.coalesce("own", "doc_id") != F.coalesce("main", "middle")).select("band", "doc_id"))


def _rest(buckets: DataFrame, unplaced: DataFrame, sketches: DataFrame, sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Pairs of unplaced members with those of other classes in their buckets that may be similar enough.

    The parities rule out pairs whose sets surely differ too much, which is most of them in texts
    of up to some 1,800 words.  Signatures tell in longer texts as well, but err: pairs pass from
    four standard deviations under ``similarity`` on.
    """
    size = BANDS * BAND_ROWS
    least = int(size * similarity - 4 * (size * similarity * (1 - similarity)) ** 0.5)
    members = (sketches.select("doc_id", "planes").dropDuplicates(["doc_id"]).join(classes.toDF("doc_id", "own"), "doc_id", "left")
               .join(sets, "doc_id").select("doc_id", "planes", F.coalesce("own", "doc_id"), "parities", F.size("runs")))
    left = unplaced.select("band", F.col("doc_id").alias("a")).join(members.toDF("a", "x", "class_a", "odd_a", "size_a"), "a")
    right = (buckets.join(unplaced.select("band").distinct(), "band", "left_semi")
             .select("band", F.col("doc_id").alias("b")).join(members.toDF("b", "y", "class_b", "odd_b", "size_b"), "b"))
    unlike = F.lit(0)
    for half in range(2):
        bits = [F.col("x")[k].bitwiseXOR(F.col("y")[k]) for k in range(half, 2 * PLANES, 2)]
        unlike += F.bit_count(reduce(Column.bitwiseOR, bits))
    differ = sum((F.bit_count(F.col("odd_a")[k].bitwiseXOR(F.col("odd_b")[k])) for k in range(PARITY_WORDS)), F.lit(0))
    may_differ = (F.col("size_a") + F.col("size_b")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    return (left.join(right, (left["band"] == right["band"]) & (F.col("class_a") != F.col("class_b"))
                      & (differ <= may_differ) & (unlike <= size - least))
            .select("a", "b").distinct())


def keep_one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without near duplicates of another one: the smallest ``doc_id`` of a class stays."""
    dropped = near_duplicates(docs, similarity).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
