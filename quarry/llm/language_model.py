"""Scores of whole documents under a language model trained on the corpus itself.

Words are counted over all training documents.  A recurrent network (see
:mod:`quarry.llm.recurrent`) predicts each word's type from all words before it in the
document; the most frequent words are types of their own, the others share types by
how they end.  Within its type, a word has the share of its count.

Documents are kept as chunks: rows of some megabytes of text, with words as numbers
in a vocabulary of the chunk.  Only vocabularies are shuffled to add up the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.recurrent import CLASSES, TYPES, Network
from quarry.llm.text_arrays import map_slices, slices, span_hashes, utf8_bytes, word_spans
from quarry.session import new_run_dir

CHUNK_BYTES = 12 << 20
FREQUENT = 256
END = np.int64(-1)  # the token that ends a text, in place of a word's hash
ENDINGS = TYPES - FREQUENT - 1
END_TYPE = TYPES - 1
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

CHUNKS = ("doc_ids array<long>, learns array<boolean>, lengths array<int>, tokens binary, "
          "words array<long>, counts array<int>, endings array<int>")


def make_chunks(docs: DataFrame, learns: Column) -> DataFrame:
    """Documents as rows of many, with their tokens as places in ``words``.

    ``counts`` has each word's occurrences in documents that the model learns from,
    ``endings`` a number from its last two bytes.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, endings, lengths = zip(*(_tokens(part.column("text")) for part in slices(batch, "text", 2 << 20)))
        hashes, endings, lengths = map(np.concatenate, (hashes, endings, lengths))
        learns = batch.column("learns").to_numpy(zero_copy_only=False)
        words, first, inverse, uses = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(-uses, kind="stable")  # frequent words get small numbers, which compress well
        place = np.empty(len(order), np.uint32)
        place[order] = np.arange(len(order))
        tokens = place[inverse]
        counts = np.bincount(tokens[np.repeat(learns, lengths)], minlength=len(words))
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        return pa.record_batch({
            "doc_ids": one(batch.column("doc_id").to_pylist(), pa.int64()),
            "learns": one(learns, pa.bool_()),
            "lengths": one(lengths, pa.int32()),
            "tokens": pa.array([tokens.tobytes()], pa.binary()),
            "words": one(words[order], pa.int64()),
            "counts": one(counts, pa.int32()),
            "endings": one(endings[first[order]], pa.int32()),
        })

    rows = docs.select("doc_id", "text", F.coalesce(learns, F.lit(True)).alias("learns"))
    return map_slices(rows, work, CHUNKS, max_bytes=CHUNK_BYTES)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of each token, the end of each text included, and tokens by text."""
    data, offsets = utf8_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    data = _LOWER[data]
    hashes = span_hashes(data, starts, ends).view(np.int64)
    last = data[ends - 1].astype(np.int32) if len(ends) else np.zeros(0, np.int32)
    before = np.where(ends - starts > 1, data[ends - 2], 0) if len(ends) else last
    endings = (last * 37 + before * 101) % ENDINGS
    return np.insert(hashes, first[1:], END), np.insert(endings, first[1:], ENDINGS), np.diff(first) + 1


def word_types(words: np.ndarray, endings: np.ndarray, frequent: dict[str, np.ndarray]) -> np.ndarray:
    """The type of each word: its own if it is frequent, else that of its ending."""
    at = np.minimum(np.searchsorted(frequent["words"], words), len(frequent["words"]) - 1)
    own = frequent["words"][at] == words
    return frequent["slots"][np.where(own, at, FREQUENT + endings)]


def _documents(row: dict, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens and lengths of the wanted documents of a chunk."""
    tokens = np.frombuffer(row["tokens"], np.uint32)
    return tokens[np.repeat(wanted, row["lengths"])], row["lengths"][wanted]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: value.values.to_numpy(zero_copy_only=False) if isinstance(value, pa.ListScalar) else value.as_py()
                   for name, value in zip(batch.schema.names, (column[k] for column in batch.columns))}


def slots_by_neighbours(types: np.ndarray) -> np.ndarray:
    """Order types so that each class of the network has types with like neighbours.

    The table of neighbouring types is split at the median of its main direction, and
    each half again, down to single classes.
    """
    pairs = np.bincount(types[:-1] * TYPES + types[1:], minlength=TYPES * TYPES).reshape(TYPES, TYPES)
    near = np.log1p(np.concatenate((pairs, pairs.T), axis=1).astype(float))
    near /= np.linalg.norm(near, axis=1, keepdims=True) + 1e-9
    groups = [np.arange(TYPES)]
    while len(groups) < CLASSES:
        halves = []
        for group in groups:
            own = near[group] - near[group].mean(axis=0)
            main = own @ np.linalg.svd(own, full_matrices=False)[2][0]
            order = group[np.argsort(main, kind="stable")]
            halves += [order[: len(order) // 2], order[len(order) // 2 :]]
        groups = halves
    slots = np.empty(TYPES, np.int64)
    slots[np.concatenate(groups)] = np.arange(TYPES)
    return slots


def train_network(chunks: DataFrame, frequent: dict[str, np.ndarray]) -> Network:
    """Train on all documents to learn from.

    One chunk with such documents, drawn by a hash, orders the types and gives first
    weights, on the driver.
    From these, each task learns from its own chunks, and the results are averaged by tokens.
    """
    frequent["slots"] = np.arange(TYPES)
    drawn = chunks.where(F.array_contains("learns", True)).select("chunk").orderBy(F.xxhash64("chunk")).first()
    if drawn is None:
        return Network.fresh(np.full(TYPES, 1 / TYPES))
    row = next(_rows(chunks.where(F.col("chunk") == drawn["chunk"]).toArrow().to_batches()))
    types = word_types(row["words"], row["endings"], frequent)
    tokens, lengths = _documents(row, row["learns"])
    frequent["slots"] = slots_by_neighbours(types[tokens])
    types = frequent["slots"][types]
    first = Network.fresh(np.bincount(types[tokens], minlength=TYPES) / len(tokens))
    first.learn(types[tokens], lengths)
    start = chunks.sparkSession.sparkContext.broadcast((first.vector(), frequent))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector, known = start.value
        network, seen = Network.from_vector(vector), 0
        for part in _rows(batches):
            own, sizes = _documents(part, part["learns"])
            network.learn(word_types(part["words"], part["endings"], known)[own], sizes, rate=0.02)
            seen += len(own)
        if seen:
            yield pa.record_batch({"place": np.arange(len(vector), dtype=np.int32),
                                   "value": network.vector().astype(float) * seen, "seen": np.full(len(vector), float(seen))})

    columns = ("lengths", "learns", "tokens", "words", "endings")
    learned = chunks.select(*columns).mapInArrow(learn, "place int, value double, seen double")
    mean = learned.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow().sort_by("place")
    return Network.from_vector(mean["value"].to_numpy())


def score_documents(docs: DataFrame, learns: Column) -> DataFrame:
    """Log10 probability of each whole text, by its words' counts alone and by the model.

    Returns ``doc_id, learns, n_tokens, n_known, train_tokens, base_score, score``.  Texts are
    in lower case (A to Z only) and end with one more token.  ``learns`` tells which rows
    the counts and the network learn from; null counts as true.  ``base_score`` gives a
    token with count c the chance ``(c + 0.5) / (N + 0.5 * (V + 1))``.  ``score`` is the
    network's chance of its type, times the same formula among the words of that type.
    A null or empty text has its end alone.  Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "language-model")
    # A file for each chunk: Parquet's reader takes a file's rows into memory together.
    numbered = make_chunks(docs, learns).withColumn("chunk", F.monotonically_increasing_id())
    numbered.write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)
    chunks = spark.read.parquet(path)
    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("words", "counts", "endings")).alias("place", "of"))
    entries = listed.select("chunk", "place", F.col("of.words").alias("word"), F.col("of.counts").alias("count"), F.col("of.endings").alias("ending"))
    totals = entries.where("count > 0").groupBy("word").agg(F.sum("count").alias("count"), F.first("ending").alias("ending"))
    totals.write.parquet(f"{path}-words")
    totals = spark.read.parquet(f"{path}-words")

    top = totals.where(F.col("word") != int(END)).orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow().sort_by("word")
    by_ending = totals.groupBy("ending").agg(F.sum("count").alias("n"), F.count("*").alias("v")).toArrow()
    n, v = np.zeros((2, ENDINGS + 1))
    n[by_ending["ending"].to_numpy()], v[by_ending["ending"].to_numpy()] = by_ending["n"].to_numpy(), by_ending["v"].to_numpy()
    everything = float(n.sum()), float(v.sum())
    if top.num_rows:
        n -= np.bincount(top["ending"].to_numpy(), top["count"].to_numpy(), ENDINGS + 1)
        v -= np.bincount(top["ending"].to_numpy(), minlength=ENDINGS + 1)
    frequent = {"words": top["word"].to_numpy() if top.num_rows else np.array([END])}
    network = train_network(chunks, frequent)
    shared = spark.sparkContext.broadcast((network.vector(), frequent, n, v, everything))

    def score(key, chunk: pa.Table, counts: pa.Table) -> pa.Table:
        vector, known, n, v, (train_tokens, distinct) = shared.value
        row = next(_rows(chunk.combine_chunks().to_batches()))
        total = np.zeros(len(row["words"]))
        total[counts["place"].to_numpy()] = counts["total"].to_numpy()
        tokens, lengths = _documents(row, np.ones(len(row["lengths"]), bool))
        own = np.isin(row["words"], known["words"]) | (row["words"] == END)
        base = np.log10((total + 0.5) / (train_tokens + 0.5 * (distinct + 1)))
        inside = np.where(own, 0.0, np.log10((total + 0.5) / (n + 0.5 * (v + 1))[row["endings"]]))
        types = word_types(row["words"], row["endings"], known)
        by_type = Network.from_vector(vector).log_probabilities(types[tokens], lengths) / np.log(10)
        at = np.cumsum(lengths, dtype=np.int64) - lengths
        add = lambda values: np.add.reduceat(values, at)
        return pa.table({
            "doc_id": pa.array(chunk["doc_ids"][0].as_py(), pa.int64()), "learns": row["learns"],
            "n_tokens": lengths.astype(np.int64), "n_known": add((total > 0)[tokens].astype(np.int64)),
            "train_tokens": np.full(len(lengths), int(train_tokens)),
            "base_score": add(base[tokens]), "score": add(inside[tokens] + by_type),
        })

    # Each chunk gets the total of every word it has; no word has more rows than there are chunks.
    answers = (entries.select(F.col("chunk").alias("asked_by"), "place", "word")
               .join(totals.select("word", F.col("count").alias("total")), "word").select("asked_by", "place", "total"))
    return (chunks.select("chunk", "doc_ids", "learns", "lengths", "tokens", "words", "endings").groupBy("chunk")
            .cogroup(answers.groupBy("asked_by")).applyInArrow(
                score, "doc_id long, learns boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
