"""SentencePiece encoding that keeps, for every piece, its bytes in the original text.

A model first normalises a text with its compiled character map: from left to
right, the longest prefix that the map knows is replaced.  Doing the same here
records which source bytes each normalised byte stands for; the pieces of the
normalised text then project to spans of the original.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.text_arrays import map_slices
from quarry.llm.tokenizer_units import (
    SPACE_MARK,
    loaded,
    piece_encoder,
    piece_processor,
    share_file,
)


class CharacterMap:
    """The compiled map of a model: a double-array trie and the replacements it points to."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    def longest_prefix(self, text: bytes, start: int) -> tuple[bytes, int] | None:
        """The replacement for the longest known prefix from ``start`` on, and its end."""
        found, node = None, _offset(self.trie[0])
        for end in range(start, len(text)):
            node ^= text[end]
            unit = self.trie[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= _offset(unit)
            if unit & 0x100:  # a known prefix ends here
                found = self.trie[node] & 0x7FFFFFFF, end + 1
        if found is None:
            return None
        at, end = found
        return self.replacements[at : self.replacements.index(b"\0", at)], end


def _offset(unit: int) -> int:
    return (unit >> 10) << ((unit & 0x200) >> 6)


@dataclass
class Normaliser:
    """What a model does to a text before it looks for pieces."""

    characters: CharacterMap | None
    opening_space: bool
    trims_spaces: bool

    @property
    def keeps_text(self) -> bool:
        """Whether an opening space is all that is ever added or changed."""
        return self.characters is None and self.opening_space and not self.trims_spaces

    def align(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the source offset of each of its bytes and of its end.

        A space stays a single byte here, though models write it as three.
        """
        source = text.encode().replace(SPACE_MARK.encode(), b" \0\0")  # keeps offsets
        out, origin, at = bytearray(), [], 0
        while at < len(source):
            known = self.characters.longest_prefix(source, at) if self.characters else None
            width = 1 if source[at] < 0x80 else 2 if source[at] < 0xE0 else 3 if source[at] < 0xF0 else 4
            if source[at : at + 3] == b" \0\0":
                known = b" ", at + 3
            piece, end = known or (source[at : at + width], at + width)
            if self.trims_spaces and (not out or out.endswith(b" ")):
                piece = piece.lstrip(b" ")
            out += piece
            origin += [at] * len(piece) if known else range(at, end)[: len(piece)]
            at = end
        while self.trims_spaces and out.endswith(b" "):
            out.pop()
            at = origin.pop()
        if out and self.opening_space:
            out.insert(0, 32)
            origin.insert(0, origin[0])
        return bytes(out), np.array([*origin, at], np.int64)


class PieceCodec:
    def __init__(self, content: bytes):
        from sentencepiece import sentencepiece_model_pb2 as model

        self.processor = loaded(content, piece_processor)
        proto = model.ModelProto.FromString(content)
        spec = proto.normalizer_spec
        self.normaliser = Normaliser(
            CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        )
        self.units = loaded(content, piece_encoder) if self.normaliser.keeps_text else None
        self.digits = [str(i) for i in range(len(proto.pieces))]
        byte, unknown = model.ModelProto.SentencePiece.BYTE, model.ModelProto.SentencePiece.UNKNOWN
        self.widths = np.array([
            1 if p.type == byte else 0 if p.type == unknown else len(p.piece.replace(SPACE_MARK, " ").encode())
            for p in proto.pieces
        ])
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == unknown)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids start."""
        if self.units:
            return self.units.encode(texts)
        each = self.processor.encode(texts, num_threads=1)
        at = np.concatenate(([0], np.cumsum([len(ids) for ids in each], dtype=np.int64)))
        return np.fromiter((i for ids in each for i in ids), np.uint32, int(at[-1])), at

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and end of each piece in the UTF-8 text; the opening space has none."""
        if not len(ids):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        widths = self.widths[ids]
        if self.normaliser.keeps_text and SPACE_MARK not in text and not (ids == self.unknown).any():
            ends = np.cumsum(widths) - 1
            return np.maximum(ends - widths, 0), ends
        surface, origin = self.normaliser.align(text)
        if (ids == self.unknown).any():
            proto = self.processor.encode(text, return_type="proto")
            widths = np.array([len(p.piece.replace(SPACE_MARK, " ").encode()) if p.id == self.unknown else w
                               for p, w in zip(proto.pieces, widths)])
        ends = np.cumsum(widths)
        assert ends[-1] == len(surface), "pieces don't cover the normalised text"
        begins = origin[ends - widths]
        return begins, np.maximum(origin[ends], begins)

    def decode(self, ids: np.ndarray) -> str:
        return self.processor.decode(ids.tolist())


def encode_pieces(docs: DataFrame, model_path: str, spans: bool = True) -> DataFrame:
    """Each document's piece ids with the byte span of every piece in its text.

    Returns ``doc_id``, ``ids array<int>``, ``round_trip`` (whether the ids decode to the
    very text) and, with ``spans``, ``begins`` and ``ends`` as ``array<int>``.  The ids equal
    the library's encoding without begin, end or sampling.  A null or empty text has no
    pieces; repeated rows give repeated results.
    """
    model = share_file(docs.sparkSession, model_path)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = loaded(model.value, PieceCodec)
        texts = [text or "" for text in batch.column("text").to_pylist()]
        ids, at = codec.encode(texts)
        listed = lambda values: pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, pa.int32()))
        columns = {
            "doc_id": batch.column("doc_id"),
            "ids": listed(ids.astype(np.int32)),
            "round_trip": [codec.decode(ids[a:b]) == text for text, a, b in zip(texts, at, at[1:])],
        }
        if spans:
            found = [codec.spans(text, ids[a:b]) for text, a, b in zip(texts, at, at[1:])]
            columns |= {name: listed(np.concatenate([pair[k] for pair in found])) for k, name in enumerate(("begins", "ends"))}
        return pa.record_batch(columns)

    return map_slices(docs.select("doc_id", "text"), work,
                      "doc_id long, ids array<int>, round_trip boolean" + ", begins array<int>, ends array<int>" * spans)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``ids``, as the library decodes them; null ids give ''."""
    model = share_file(encoded.sparkSession, model_path)

    def run(batches):
        for batch in batches:
            codec = loaded(model.value, PieceCodec)
            texts = codec.processor.decode([ids or [] for ids in batch.column("ids").to_pylist()], num_threads=1)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def piece_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Digests of each document's encoding and of what it decodes to, to compare runs.

    Returns ``doc_id, n_tokens, ids_sha256`` (of the decimal ids joined by commas),
    ``decoded_sha256`` (of the decoded UTF-8 text) and ``n_source_bytes`` (bytes of
    the text that the pieces' spans cover).  Made in one pass, since ids and spans
    take several times the room of the texts.
    """
    model = share_file(docs.sparkSession, model_path)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = loaded(model.value, PieceCodec)
        texts = [text or "" for text in batch.column("text").to_pylist()]
        ids, at = codec.encode(texts)
        rows = []
        for text, a, b in zip(texts, at, at[1:]):
            begins, ends = codec.spans(text, ids[a:b])
            own = ids[a:b].tolist()
            rows.append((b - a, sha(",".join(map(codec.digits.__getitem__, own))), sha(codec.processor.decode(own)),
                         _covered(begins, ends)))
        columns = dict(zip(("n_tokens", "ids_sha256", "decoded_sha256", "n_source_bytes"), map(list, zip(*rows))))
        return pa.record_batch({"doc_id": batch.column("doc_id")} | columns)

    return map_slices(docs.select("doc_id", "text"), work,
                      "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, n_source_bytes long")


def _covered(begins: np.ndarray, ends: np.ndarray) -> int:
    """Bytes in spans that are in order; bytes of a character may share its span."""
    before = np.concatenate(([0], np.maximum.accumulate(ends)[:-1])) if len(ends) else ends
    return int(np.maximum(ends - np.maximum(begins, before), 0).sum())
