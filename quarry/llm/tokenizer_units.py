"""Fast exact encoding with public tokenizers, and their files as broadcasts.

A space between two characters that are no white space always starts a new
token, whatever surrounds it: neither vocabulary here has a token with such a
space inside.  A text so falls into units that encode alike everywhere, and a
task looks up the units it has met instead of encoding them again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

SPACE_MARK = "▁"  # how SentencePiece writes a space; in a text it acts as one
_BOUNDARY = re.compile(rf"(?<=[^\s{SPACE_MARK}]) (?=[^\s{SPACE_MARK}])")
MAX_UNITS = 1_000_000

_loaded: dict[bytes, object] = {}


def share_file(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file, at most a few MB, as a broadcast; tasks need no such file."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def loaded(content: bytes, build: Callable[[bytes], object]) -> object:
    """``build(content)``, made once in each Python worker."""
    key = hashlib.md5(content).digest() + build.__qualname__.encode()
    if key not in _loaded:
        _loaded[key] = build(content)
    return _loaded[key]


class UnitEncoder:
    """Encodes texts by their units, each of them once.

    ``encode`` takes a list of words that follow a space and a list of other units, and
    gives their ids in one array, and for each unit where its ids start there and how many
    they are.  ``opening`` is what the tokenizer puts before a text that isn't empty.
    """

    def __init__(self, encode: Callable[[list[str], list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]], opening: str = ""):
        self.encode_units, self.opening = encode, opening
        self._forget()

    def _forget(self) -> None:
        self.after_space: dict[str, int] = {}  # codes of words, -1 for those that don't start a unit
        self.whole: dict[str, int] = {}  # codes of units with what stands before them
        self.ids, self.starts, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def lengths(self, texts: list[str]) -> np.ndarray:
        """Number of ids of each text."""
        codes, at = self._look_up(texts)
        return np.diff(np.concatenate(([0], np.cumsum(self.sizes[codes])))[at])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start in it."""
        codes, at = self._look_up(texts)
        sizes = self.sizes[codes]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        source = np.arange(ends[-1]) + np.repeat(self.starts[codes] - ends[:-1], sizes)
        return self.ids[source], ends[at]

    def _learn(self, words: list[str], units: list[str]) -> None:
        """Encode the words and units that are new."""
        new = [word for word in words if word not in self.after_space]
        regular = [word for word in new if word and word.strip() == word and word.strip(SPACE_MARK) == word]
        if len(regular) < len(new):
            self.after_space.update(dict.fromkeys(new, -1))
        others = [unit for unit in dict.fromkeys(units) if unit not in self.whole]
        if not regular and not others:
            return
        count = len(self.sizes)
        self.after_space.update(zip(regular, range(count, count + len(regular))))
        self.whole.update(zip(others, range(count + len(regular), count + len(regular) + len(others))))
        ids, starts, sizes = self.encode_units(regular, others)
        self.starts = np.concatenate((self.starts, starts + len(self.ids)))
        self.sizes = np.concatenate((self.sizes, sizes))
        self.ids = np.concatenate((self.ids, ids))

    def _look_up(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the units of all texts, and where each text's codes start."""
        if len(self.sizes) > MAX_UNITS:
            self._forget()
        split = pc.split_pattern(pa.array(texts, pa.string()), " ")
        units, at = split.values.dictionary_encode(), split.offsets.to_numpy()
        words = units.dictionary.to_numpy(zero_copy_only=False).tolist()  # only distinct ones are looked up one by one
        firsts = [self.opening + first if first else "" for first in split.values.take(pa.array(at[:-1])).to_pylist()]
        self._learn(words, firsts)
        codes = np.fromiter(map(self.after_space.__getitem__, words), np.int64, len(words))[units.indices.to_numpy()]
        codes[at[:-1]] = [-1 if not first or first[-1].isspace() or first[-1] == SPACE_MARK else self.whole[first] for first in firsts]
        odd = np.unique(np.searchsorted(at, np.flatnonzero(codes < 0), side="right") - 1).tolist()
        if not odd:
            return codes, at
        # Here some spaces stand beside other white space, and don't part units.
        parts = np.split(codes, at[1:-1])
        for i in odd:
            first, *rest = _BOUNDARY.split(texts[i])
            own = [self.opening + first, *(" " + unit for unit in rest)] if texts[i] else []
            self._learn([], own)
            parts[i] = np.fromiter(map(self.whole.__getitem__, own), np.int64, len(own))
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(part) for part in parts])))


def byte_tokenizer(content: bytes):
    """The tokenizer of a ``tokenizers`` JSON file, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_encoder(content: bytes) -> UnitEncoder:
    """Words are encoded as one text, in which each token with a space in front starts a word."""
    tokenizer = loaded(content, byte_tokenizer)
    opens = np.zeros(tokenizer.get_vocab_size(), bool)
    opens[[i for token, i in tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True

    def encode(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts = [" " + " ".join(words[k : k + 1000]) for k in range(0, len(words), 1000)]
        parts = [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts + others, add_special_tokens=False)]
        ids = np.concatenate(parts)
        ends = np.cumsum([len(part) for part in parts])
        together = ends[len(texts) - 1] if texts else 0
        starts = np.concatenate((np.flatnonzero(opens[ids[:together]]), [together], ends[len(texts) :]))
        return ids, starts[:-1], np.diff(starts)

    return UnitEncoder(encode)


def piece_processor(content: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content)


def piece_encoder(content: bytes) -> UnitEncoder:
    """For models that put a space before a text and change no character."""
    processor = loaded(content, piece_processor)

    def encode(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        each = processor.encode(words + [unit[1:] for unit in others], num_threads=1)
        sizes = np.fromiter(map(len, each), np.int64, len(each))
        return np.fromiter(chain.from_iterable(each), np.uint32, int(sizes.sum())), np.cumsum(sizes) - sizes, sizes

    return UnitEncoder(encode, opening=" ")
