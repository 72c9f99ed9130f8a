"""Removal of passages that a document with a smaller ``doc_id`` has as well.

Every 50-byte string has an anchor: the 16-byte run of lowest hash inside it, the same
one wherever the string occurs.  So documents meet at their anchors only, about one in
18 bytes, and ask in three steps:

1. Anchors go to the parts of a hash table, each with a hash of its surroundings, which
   hold all 50-byte strings that have this anchor.  If a smaller document has the same
   surroundings, all of these strings are repeated; if no other one has the anchor
   with the 17 bytes before or after it, none is.
2. For the rest, where passages begin and end, each 50-byte string is looked up by its
   hash: the smallest document that has it keeps it, and all others repeat it.
3. The repeated strings of a document are united, and their bytes removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import _BASE, _BYTE_CODES, map_slices, mix, powers, utf8_bytes
from quarry.session import new_run_dir

LENGTH, GRAM = 50, 16
REACH = LENGTH - GRAM  # an anchor is so many bytes into a string at most
CHUNK_BYTES = 8 << 20
PART_BYTES = 32 << 20  # of text whose anchors meet in one task, which takes about as much memory for them
SIDE = REACH // 2  # every string has this many bytes before its anchor, or after it
SURROUNDINGS = 256  # that a chunk asks about for one anchor; with more, it looks up their strings at once
_POWERS = powers(LENGTH)
UNIQUE, REPEATED, LEFT, RIGHT, ASK = 0, 1, 2, 4, 8
UNSURE = LEFT | RIGHT
CROWDED = (1 << 32) - 1


def _join(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Hashes of runs from those of their first part and of the ``size`` bytes that follow it."""
    return left * _POWERS[size] + right


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash, hash of surroundings and sides of each anchor; strings don't cross ``offsets``.

    Sides are two short hashes, of the anchor with the 17 bytes before it and with those after
    it; 0 stands for a side that the text doesn't have.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.uint32)
    grams, size = _BYTE_CODES[data], 1
    while size < GRAM:
        grams = _join(grams[:-size], grams[size:], size)
        size *= 2
    grams = mix(grams)
    lowest = _slide(grams, REACH + 1, np.minimum)
    crossing = np.zeros(len(data) + 1, np.int64)
    np.add.at(crossing, np.maximum(offsets - LENGTH + 1, 0), 1)
    np.add.at(crossing, offsets, -1)
    lowest[np.cumsum(crossing)[: len(lowest)] > 0] = 0
    padded = np.concatenate((np.zeros(REACH, np.uint64), lowest, np.zeros(REACH, np.uint64)))
    at = np.flatnonzero((_slide(padded, REACH + 1, np.maximum) == grams) & (grams > 0))
    text = np.searchsorted(offsets, at, side="right") - 1
    around = np.zeros(len(at), np.uint64)
    for shift in (*range(-REACH, LENGTH - GRAM, GRAM), LENGTH - GRAM):  # together, these runs cover it all
        place = np.clip(at + shift, offsets[text], offsets[text + 1] - GRAM)
        around = mix(around + grams[place] + (place - at).astype(np.uint64) * _BASE)
    sides = np.zeros(len(at), np.uint32)
    for bit, far, near, whole in ((0, -SIDE, -1, at - SIDE >= offsets[text]), (16, SIDE, 1, at + SIDE + GRAM <= offsets[text + 1])):
        held = at[whole]
        short = mix(grams[held + far] + mix(grams[held + near])) % np.uint64(65_534) + np.uint64(1)
        sides[whole] |= short.astype(np.uint32) << np.uint32(bit)
    return at, grams[at], around, sides


def _chunk_anchors(doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, parts: int):
    """Anchors of a chunk by part: place, hash, surroundings, sides, document, part, and what is known.

    Of equal surroundings in a chunk, the smallest document asks; larger ones repeat it.
    An anchor with many surroundings asks for some of them, marked as crowded, which makes
    all others unsure in every chunk.
    """
    found, start = [], 0
    while start < len(offsets) - 1:  # some texts at a time, for memory
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + (1 << 20), side="right")) - 1)
        at, grams, around, sides = find_anchors(data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start])
        found.append((at + offsets[start], grams, around, sides))
        start = stop
    at, grams, around, sides = (np.concatenate(part) for part in zip(*found))
    docs = doc_ids[np.searchsorted(offsets, at, side="right") - 1]
    part = grams % np.uint64(parts)
    # One sort brings parts and equal surroundings together; those that it misses just ask twice.
    order = np.argsort((part << np.uint64(44)) | (mix(grams ^ around) >> np.uint64(20)))
    at, grams, around, sides = at[order], grams[order], around[order], sides[order]
    docs, part = docs[order], part[order].astype(np.int64)
    fresh = np.concatenate(([True], (np.diff(grams) != 0) | (np.diff(around) != 0)))[: len(at)]
    if not len(at):
        return at, grams, around, sides, docs, part, np.zeros(0, np.uint8)
    heads, group = np.flatnonzero(fresh), np.cumsum(fresh) - 1
    by_gram = np.argsort(grams[heads], kind="stable")
    sorted_grams = grams[heads][by_gram]
    crowded = np.zeros(len(heads), bool)
    crowded[by_gram[SURROUNDINGS:]] = sorted_grams[SURROUNDINGS:] == sorted_grams[:-SURROUNDINGS]
    if crowded.any():
        sides[np.isin(grams, grams[heads][crowded])] = CROWDED
    lowest = np.minimum.reduceat(docs, heads)[group]
    return at, grams, around, sides, docs, part, np.where(docs > lowest, REPEATED, np.where(crowded[group], UNSURE, ASK)).astype(np.uint8)


def _own_strings(at: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the strings that have each anchor as their own; ``at`` is rising."""
    first, last = at - REACH, at.copy()
    for k in range(1, REACH + 1):
        near = at[k:] - at[:-k] <= REACH
        if not near.any():
            break
        left, right = near & (grams[:-k] < grams[k:]), near & (grams[k:] < grams[:-k])
        first[k:][left] = np.maximum(first[k:], at[:-k] + 1)[left]
        last[:-k][right] = np.minimum(last[:-k], at[k:] - REACH - 1)[right]
    return first, last


def _string_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the 50-byte strings at ``starts``, which are rising."""
    out, step = np.empty(len(starts), np.uint64), 1 << 20
    for top in range(0, len(data), step):
        a, b = np.searchsorted(starts, (top, top + step))
        if a == b:
            continue
        runs = {1: _BYTE_CODES[data[top : top + step + LENGTH - 1]]}
        for size in (1, 2, 4, 8, 16):
            runs[2 * size] = _join(runs[size][:-size], runs[size][size:], size)
        count = len(runs[1]) - LENGTH + 1
        whole = _join(_join(runs[32][:count], runs[16][32 : 32 + count], 16), runs[2][48 : 48 + count], 2)
        out[a:b] = mix(whole[starts[a:b] - top])
    return out


def _within(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any of the spans."""
    return np.cumsum(np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1))[:size] > 0


def open_strings(doc_ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, at: np.ndarray, grams: np.ndarray, code: np.ndarray):
    """Starts of a chunk's strings that other chunks may have in a smaller document."""
    order = np.argsort(at)
    at, grams, code = at[order], grams[order], code[order]
    text = np.searchsorted(offsets, at, side="right") - 1
    first, last = _own_strings(at, grams)
    first, last = np.maximum(first, offsets[text]), np.minimum(last, offsets[text + 1] - LENGTH)
    first = np.where(code & LEFT, first, np.maximum(first, at - SIDE))
    last = np.where(code & RIGHT, last, np.minimum(last, at - SIDE))
    unsure, sure = (code & UNSURE > 0) & (first <= last), code == REPEATED
    wanted = _within(first[unsure], last[unsure] + 1, len(data))
    wanted &= ~_within(np.maximum(at[sure] - REACH, offsets[text[sure]]), at[sure] + 1, len(data))
    starts = np.flatnonzero(wanted)
    return starts, _string_hashes(data, starts), doc_ids[np.searchsorted(offsets, starts, side="right") - 1]


def split_copies(strings: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One of each string, those of larger documents, and those that its document has again, with the one."""
    order = np.argsort(strings, kind="stable")
    same = np.diff(strings[order]) == 0
    order = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))] if len(order) else order
    order = order[np.lexsort((docs[order], strings[order]))]
    fresh = np.concatenate(([True], np.diff(strings[order]) != 0))[: len(order)]
    head = order[fresh][np.cumsum(fresh) - 1] if len(order) else order
    larger = docs[order] > docs[head]
    one = np.ones(len(strings), bool)
    one[order[~fresh]] = False
    again = ~fresh & ~larger
    return np.flatnonzero(one), order[larger], order[again], head[again]


def _planes(values: np.ndarray) -> bytes:
    """Numbers byte by byte: all first bytes, then all second ones, as that compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).reshape(-1)


def _binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def _rows(table: pa.Table, *names: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in names))


def _texts(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row = chunk.combine_chunks().to_batches()[0]
    doc_ids = row["doc_ids"][0].values.to_numpy()
    return doc_ids, np.frombuffer(row["texts"][0].as_buffer(), np.uint8), row["offsets"][0].values.to_numpy().astype(np.int64)


def answer_anchors(rows: pa.Table) -> pa.Table:
    """For all anchors of a part, in the order of each chunk: unique, repeated, or which sides others have."""
    chunks, grams, around, sides, docs = zip(*_rows(rows, "chunk", "grams", "around", "sides", "docs"))
    sizes = [len(x) // 8 for x in grams]
    grams, around = (np.frombuffer(b"".join(x), np.uint64) for x in (grams, around))
    sides = np.frombuffer(b"".join(sides), np.uint32)
    docs = np.concatenate([_from_planes(x) for x in docs])
    codes = np.full(len(docs), UNIQUE, np.uint8)
    order = np.argsort(grams)
    same = np.diff(grams[order]) == 0
    order = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]  # most anchors are alone
    if len(order):
        order = order[np.lexsort((docs[order], around[order], grams[order]))]
        grams, around, sides, docs = grams[order], around[order], sides[order], docs[order]
        by_gram = np.concatenate(([True], np.diff(grams) != 0))
        by_both = by_gram | np.concatenate(([True], np.diff(around) != 0))
        both_of, gram_of = np.cumsum(by_both) - 1, np.cumsum(by_gram) - 1
        found = np.zeros(both_of[-1] + 1, np.uint8)
        for bit, side in ((LEFT, sides[by_both] & 0xFFFF), (RIGHT, sides[by_both] >> 16)):
            _, kind, count = np.unique(gram_of[by_both] << 16 | side, return_inverse=True, return_counts=True)
            found[(count[kind] > 1) & (side > 0)] |= bit
        found[(np.bincount(gram_of, sides == CROWDED) > 0)[gram_of[by_both]]] = UNSURE
        codes[order] = np.where(docs > docs[by_both][both_of], REPEATED, found[both_of])
    ends = np.cumsum(sizes)
    return pa.table({"asked_by": pa.array(chunks, pa.int64()), "part": rows["part"],
                     "codes": _binary([codes[end - size : end].tobytes() for size, end in zip(sizes, ends)])})


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` of each document.

    A byte goes if it lies in any 50-byte string that also starts in a document with a
    smaller ``doc_id``, judged on the texts as given; ``n_spans`` counts the runs of
    removed bytes and ``kept`` has the others as binary.  Matches never cross documents, so
    texts under 50 bytes stay whole, and null counts as empty.  Rows with the same ``doc_id``
    don't repeat each other; a null ``doc_id`` comes before all others.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    path = new_run_dir(spark, "passages")

    def gather(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8_bytes(batch.column("text"))
        return pa.record_batch({
            "doc_ids": pa.array([batch.column("key").to_pylist()], pa.list_(pa.int64())),
            "texts": _binary([data.tobytes()]),
            "offsets": pa.array([offsets], pa.list_(pa.int64())),
        })

    # Buckets, so that the texts are written once and later steps join them without a shuffle.
    lowest = F.lit(-(1 << 63))
    table = "passages_" + path.rsplit("-", 1)[-1]
    (map_slices(docs.select(F.coalesce("doc_id", lowest).alias("key"), "text"), gather,
                "doc_ids array<long>, texts binary, offsets array<long>", max_bytes=CHUNK_BYTES)
     .withColumn("chunk", F.monotonically_increasing_id())
     .write.option("path", f"{path}/texts").option("compression", "zstd").bucketBy(parts, "chunk").saveAsTable(table))
    chunks = spark.table(table)
    spark.sql(f"drop table {table}")  # only its name: the files stay, and ``chunks`` reads them

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                one = pa.Table.from_batches([batch.slice(k, 1)])
                _, grams, around, sides, own, part, code = _chunk_anchors(*_texts(one), parts)
                asks = code == ASK
                grams, around, sides, own, part = grams[asks], around[asks], sides[asks], own[asks], part[asks]
                bounds = np.searchsorted(part, np.arange(parts + 1))
                used = np.flatnonzero(np.diff(bounds))
                cut = lambda pack, values: _binary([pack(values[bounds[p] : bounds[p + 1]]) for p in used])
                yield pa.record_batch({"chunk": pa.repeat(batch["chunk"][k], len(used)), "part": used.astype(np.int32),
                                       "grams": cut(bytes, grams), "around": cut(bytes, around),
                                       "sides": cut(bytes, sides), "docs": cut(_planes, own)})

    questions = chunks.mapInArrow(ask, "chunk long, part int, grams binary, around binary, sides binary, docs binary")
    codes = questions.groupBy("part").applyInArrow(answer_anchors, "asked_by long, part int, codes binary")

    def settle(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, data, offsets = _texts(chunk)
        at, grams, *_, code = _chunk_anchors(doc_ids, data, offsets, parts)
        if answers.num_rows:
            code[code == ASK] = np.frombuffer(b"".join(answers.sort_by("part")["codes"].to_pylist()), np.uint8)
        starts, strings, own = open_strings(doc_ids, data, offsets, at, grams, code)
        one, larger, again, like = split_copies(strings, own)
        # The first row has what is settled; each of the others asks for a string.
        packed = lambda places: _binary([places.astype(np.int32).tobytes()])
        settled = pa.table({"chunk": chunk["chunk"].combine_chunks(), "anchors": packed(at[code == REPEATED]), "repeated": packed(starts[larger]),
                            "again": packed(starts[again]), "like": packed(starts[like])})
        asked = pa.table({"chunk": pa.repeat(chunk["chunk"][0], len(one)), "place": starts[one].astype(np.int32),
                          "string": strings[one].view(np.int64), "doc": own[one]})
        return pa.concat_tables([settled, asked], promote_options="default").select(names)

    schema = "chunk long, anchors binary, repeated binary, again binary, like binary, place int, string long, doc long"
    names = [column.split()[0] for column in schema.split(", ")]
    (chunks.groupBy("chunk").cogroup(codes.groupBy("asked_by")).applyInArrow(settle, schema)
     .write.option("compression", "zstd").parquet(f"{path}/open"))
    settled = spark.read.parquet(f"{path}/open").withColumnRenamed("chunk", "asked_by")
    asked = settled.where("string is not null").select("asked_by", "place", "string", "doc")
    shared = asked.groupBy("string").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    repeats = asked.join(shared, "string").where("doc > first").select("asked_by", "place")
    answers = settled.where("string is null").drop("string", "doc").unionByName(repeats, allowMissingColumns=True)

    def cut_out(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, data, offsets = _texts(chunk)
        gone = _covered(answers, offsets, len(data))
        removed = np.concatenate(([0], np.cumsum(gone)))
        opens = gone & ~np.concatenate(([False], gone[:-1]))
        opens[offsets[:-1][offsets[:-1] < len(data)]] |= gone[offsets[:-1][offsets[:-1] < len(data)]]
        spans = np.concatenate(([0], np.cumsum(opens)))
        kept = data[~gone].tobytes()
        ends = offsets - removed[offsets]
        return pa.table({
            "key": doc_ids, "n_bytes": np.diff(offsets), "n_removed": np.diff(removed[offsets]), "n_spans": np.diff(spans[offsets]),
            "kept": _binary([kept[a:b] for a, b in zip(ends, ends[1:])]),
        })

    found = chunks.groupBy("chunk").cogroup(answers.groupBy("asked_by")).applyInArrow(
        cut_out, "key long, n_bytes long, n_removed long, n_spans long, kept binary")
    return found.select(F.when(F.col("key") != lowest, F.col("key")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def _covered(answers: pa.Table, offsets: np.ndarray, size: int) -> np.ndarray:
    """Bytes in repeated strings: all around the repeated anchors, and those looked up."""
    anchors, repeated, again, like = (
        np.frombuffer(b"".join(answers[name].drop_null().to_pylist()), np.int32).astype(np.int64) for name in ("anchors", "repeated", "again", "like"))
    found = answers["place"].drop_null().to_numpy().astype(np.int64)
    text = np.searchsorted(offsets, anchors, side="right") - 1
    strings = np.concatenate((repeated, found, again[np.isin(like, found)]))
    return _within(np.concatenate((np.maximum(anchors - REACH, offsets[text]), strings)),
                   np.concatenate((np.minimum(anchors + LENGTH, offsets[text + 1]), strings + LENGTH)), size)
