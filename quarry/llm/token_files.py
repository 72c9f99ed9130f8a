"""Token tables: documents as packed token ids, in the order of their ``doc_id``.

A token table is a folder of Parquet files that Spark writes and commits, so it
survives lost executors and can lie in any store.  Each row is a segment: some
whole documents in order, with ``doc_ids``, ``lengths`` (ids of each) and
``packed``, their ids in patched frame-of-reference blocks:

* header: ``QTB1``, then ids, blocks and outliers as little-endian uint32;
* for each block of 128 ids: its minimum (uint32), the bits kept of each id less
  that minimum (uint8), where it starts in the packed part (uint32), and its
  outliers before it (uint32);
* for each outlier, an id whose difference needs more bits: its place in the block
  (uint8) and the bits that didn't fit (uint32);
* the packed part, highest bit first.

The width of a block is the one that 90% of its differences need.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.text_arrays import map_slices
from quarry.llm.tokenizer_units import byte_encoder, loaded, share_file

BLOCK = 128
FITTING = 0.9
_HEADER = struct.Struct("<4s3I")
_MAGIC = b"QTB1"


def pack_ids(ids: np.ndarray) -> bytes:
    count = -(-len(ids) // BLOCK)
    blocks = np.full(count * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    blocks[: len(ids)] = ids
    blocks = blocks.reshape(count, BLOCK)
    lowest = blocks.min(axis=1) if count else np.zeros(0, np.uint32)
    rest = blocks - lowest[:, None]
    if not rest.size or rest.max() < 1 << 16:  # as in most vocabularies; half the work
        rest = rest.astype(np.uint16)
    fitting = np.partition(rest, int(FITTING * (BLOCK - 1)), axis=1)[:, int(FITTING * (BLOCK - 1))]
    widths = np.where(fitting > 0, np.floor(np.log2(np.maximum(fitting, 1))) + 1, 0).astype(np.uint8)
    outlier, place = np.nonzero(rest > ((1 << widths.astype(np.int64)) - 1)[:, None].astype(rest.dtype))
    high = rest[outlier, place].astype(np.int64) >> widths[outlier]
    starts = np.concatenate(([0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))))
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        own = np.flatnonzero(widths == width)
        wide = rest[own].astype(rest.dtype.newbyteorder(">")).view(np.uint8).reshape(len(own), BLOCK, -1)
        bits = np.unpackbits(wide, axis=2)[:, :, -width:]
        packed[starts[own][:, None] + np.arange(width * BLOCK // 8)] = np.packbits(bits.reshape(len(own), -1), axis=1)
    return b"".join((
        _HEADER.pack(_MAGIC, len(ids), count, len(outlier)),
        lowest.astype("<u4").tobytes(), widths.tobytes(), starts[:-1].astype("<u4").tobytes(),
        np.searchsorted(outlier, np.arange(count)).astype("<u4").tobytes(),
        place.astype(np.uint8).tobytes(), high.astype("<u4").tobytes(), packed.tobytes(),
    ))


def unpack_ids(packed: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; only their blocks are read."""
    magic, total, count, outliers = _HEADER.unpack_from(packed)
    if magic != _MAGIC:
        raise ValueError("not a packed token segment")
    stop = total if stop is None else min(stop, total)
    at, parts = _HEADER.size, []
    for kind, size in (("<u4", count), ("u1", count), ("<u4", count), ("<u4", count), ("u1", outliers), ("<u4", outliers)):
        parts.append(np.frombuffer(packed, kind, size, at))
        at += parts[-1].nbytes
    lowest, widths, starts, before, place, high = parts
    payload = np.frombuffer(packed, np.uint8, offset=at)
    first, last = start // BLOCK, -(-stop // BLOCK)
    if start >= stop:
        return np.zeros(0, np.uint32)
    out = np.zeros((last - first, BLOCK), np.uint32)
    for width in np.unique(widths[first:last]).tolist():
        own = np.flatnonzero(widths[first:last] == width)
        if width:
            rows = payload[starts[first + own].astype(np.int64)[:, None] + np.arange(width * BLOCK // 8)]
            bits = np.zeros((len(own), BLOCK, 32), np.uint8)
            bits[:, :, -width:] = np.unpackbits(rows, axis=1).reshape(len(own), BLOCK, width)
            out[own] = np.packbits(bits, axis=2).reshape(len(own), BLOCK, 4).view(">u4")[:, :, 0]
    patched = slice(before[first], before[last] if last < count else outliers)
    block = np.searchsorted(before, np.arange(patched.start, patched.stop), side="right") - 1
    out[block - first, place[patched]] += high[patched] << widths[block]
    out += lowest[first:last, None]
    return out.reshape(-1)[start - first * BLOCK : stop - first * BLOCK]


def write_token_table(docs: DataFrame, tokenizer_path: str, path: str, end_id: int) -> None:
    """Encode ``text``, append ``end_id`` to each document and write a token table to ``path``.

    The ids are the library's for the whole text, without added special tokens.  A
    null or empty text has the end id alone.  Rows that share a ``doc_id`` follow
    each other by text; null ids come first.  A segment holds whole documents, so
    one document's packed ids must fit in a cell (2 GB).
    """
    shared = share_file(docs.sparkSession, tokenizer_path)

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = loaded(shared.value, byte_encoder)
        ids, at = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
        ids = np.insert(ids, at[1:], end_id)
        lengths = np.diff(at) + 1
        return pa.record_batch({
            "doc_ids": pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
            "lengths": pa.array([lengths], pa.list_(pa.int64())),
            "n_ids": pa.array([len(ids)], pa.int64()),
            "packed": pa.array([pack_ids(ids)], pa.binary()),
        })

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    segments = map_slices(ordered, pack, "doc_ids array<long>, lengths array<long>, n_ids long, packed binary")
    # The number rises with the partition, and within it; so it gives the order of all segments.
    segments.withColumn("segment", F.monotonically_increasing_id()).write.parquet(path)


def read_token_table(table: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document of a token table, from its packed ids.

    ``start`` counts the ids of all documents before it; the checksum is over the
    ids as little-endian uint32, end id included.
    """

    def unpack(batches):
        for batch in batches:
            for segment, doc_ids, lengths, packed in zip(*(batch.column(c) for c in ("segment", "doc_ids", "lengths", "packed"))):
                ends = np.cumsum(lengths.values.to_numpy())
                starts = np.concatenate(([0], ends[:-1]))
                ids = unpack_ids(packed.as_py()).astype("<u4", copy=False)
                yield pa.record_batch({
                    "segment": pa.repeat(segment, len(ends)),
                    "doc_id": doc_ids.values,
                    "inside": starts,
                    "n_tokens": ends - starts,
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64()),
                })

    documents = table.select("segment", "doc_ids", "lengths", "packed").mapInArrow(
        unpack, "segment long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    # Sums over partitions first: only one row for each of them meets in the last window.
    sizes = table.select("segment", "n_ids", F.shiftright("segment", 33).alias("part"))
    earlier = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", earlier(Window.orderBy("part")).alias("part_start"))
    starts = (sizes.withColumn("segment_start", earlier(Window.partitionBy("part").orderBy("segment")))
              .join(parts, "part").select("segment", (F.col("part_start") + F.col("segment_start")).alias("before")))
    return documents.join(starts, "segment").select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
