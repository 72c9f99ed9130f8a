"""Token counts of whole documents, huge ones included.

A tokenizer needs memory and time far beyond a text's size, so a huge document
is encoded in overlapping chunks.  Two neighbours are spliced in their overlap at
a boundary where both start a token and which no context can move; if there is
none, the overlap widens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.text_arrays import map_slices
from quarry.llm.tokenizer_units import (
    SPACE_MARK,
    byte_encoder,
    byte_tokenizer,
    loaded,
    piece_encoder,
    piece_processor,
    share_file,
)


def token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 1024, chunk_chars: int = 50_000, overlap_chars: int = 500
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of each document.

    Counts equal those of the library for the file (``tokenizers`` for .json,
    ``sentencepiece`` for .model) over the whole text, without added begin, end or
    special tokens.  Texts are cut at single spaces, so the vocabulary must have no token
    with a space between other characters, as ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model``.  A null or empty text has no tokens, and repeated rows are
    counted one by one.  Documents of over ``chunk_chars``
    characters are encoded in overlapping chunks.
    """
    shared = share_file(docs.sparkSession, tokenizer_path)
    pieces = tokenizer_path.endswith(".model")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        units = loaded(shared.value, piece_encoder if pieces else byte_encoder)
        encode = loaded(shared.value, piece_offsets if pieces else byte_offsets)
        texts = [text or "" for text in batch.column("text").to_pylist()]
        counts = units.lengths([text if len(text) <= chunk_chars else "" for text in texts])
        for i, text in enumerate(texts):
            if len(text) > chunk_chars:
                counts[i] = sum(len(ids) for ids in encode_in_chunks(text, encode, chunk_chars, overlap_chars))
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
            "n_tokens": counts,
            "over_limit": counts > limit,
        })

    return map_slices(docs.select("doc_id", "text"), work,
                      "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def byte_offsets(content: bytes):
    """Encodes a text to its ids and the character at which each of them starts."""
    tokenizer = loaded(content, byte_tokenizer)

    def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
        found = tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, np.uint32), np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]

    return encode


def piece_offsets(content: bytes):
    processor = loaded(content, piece_processor)

    def encode(text: str) -> tuple[np.ndarray, np.ndarray]:
        found = processor.encode(text, return_type="proto").pieces
        starts_character = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        characters = np.concatenate(([0], np.cumsum(starts_character)))  # before each byte
        return np.array([p.id for p in found], np.uint32), characters[np.array([p.begin for p in found], np.int64)]

    return encode


def encode_in_chunks(text: str, encode, chunk: int, overlap: int):
    """Yield the ids of ``text`` in order, piece by piece, as encoding it whole gives them."""
    start, end = 0, chunk
    ids, begins = encode(text[:end])
    while end < len(text):
        shared, lowest = overlap, max(start - 1, 0)  # a text after a splice keeps the character before it
        while True:
            again = max(lowest, end - shared)
            next_ids, next_begins = encode(text[again : end + chunk])
            cut = splice_point(text, begins + start, next_begins + again, again, end)
            if cut is not None or again == lowest:
                break
            shared *= 2
        if cut is None:  # all from the start was encoded again, together with the next chunk
            ids, begins = next_ids, next_begins
        else:
            yield ids[: np.searchsorted(begins + start, cut)]
            kept = np.searchsorted(next_begins + again, cut)
            ids, begins, start = next_ids[kept:], next_begins[kept:] + again - cut, cut
        end += chunk
    yield ids


def splice_point(text: str, left: np.ndarray, right: np.ndarray, start: int, end: int) -> int | None:
    """The last place in the overlap that starts a token on both sides and in any context.

    That is a space between two characters that are no white space.
    """
    for at in np.intersect1d(left, right)[::-1].tolist():
        if start < at < end - 1 and text[at] == " ":
            before, after = text[at - 1], text[at + 1]
            if not (before.isspace() or after.isspace() or SPACE_MARK in (before, after)):
                return at
    return None
