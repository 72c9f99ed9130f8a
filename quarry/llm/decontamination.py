"""Finds test questions and answers inside documents.

Items and documents are compared as words of letters and digits in lower case.  Every run
of ten words of an item is a pattern of one Aho-Corasick automaton, which reads each text
once; what it finds is reported by its bytes in the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.graph import saved
from quarry.llm.text_arrays import map_slices, utf8_bytes, word_spans

WINDOW_WORDS = 10
PATTERN_BYTES = 4 << 20  # of one automaton, which takes some 30 times as much memory

# What each byte counts as: digits, small letters and all beyond ASCII as themselves,
# capitals as small letters, and the rest as spaces.
_PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


class Patterns:
    """The word windows of some items, ready to be found in texts."""

    def __init__(self, windows: list[tuple[str, bytes]]):
        """``windows`` pairs the id of an item with one of its windows."""
        number: dict[bytes, int] = {}
        of_item: dict[str, int] = {}
        pairs = {(number.setdefault(window, len(number)), of_item.setdefault(item, len(of_item))) for item, window in windows}
        pairs = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        self.item_ids = np.array(list(of_item), object)
        self.items = pairs[:, 1]
        self.first_item = np.searchsorted(pairs[:, 0], np.arange(len(number) + 1))
        self.words = np.array([window.count(b" ") + 1 for window in number], np.int64)
        self.automaton = ahocorasick.Automaton()
        for window, k in number.items():
            self.automaton.add_word(f" {window.decode('latin-1')} ", k)
        self.automaton.make_automaton()

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Number of each window found, and where the space after it is."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        return found[:, 1], found[:, 0]


def _plain_words(column: pa.Array):
    data, offsets = utf8_bytes(column)
    data = _PLAIN[data]
    return data, offsets, *word_spans(data, offsets)


def _spaced(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> tuple[str, np.ndarray]:
    """All words with single spaces around them and a line for each text, and where each word ends in it."""
    lengths = ends - starts
    shift = np.arange(1, len(starts) + 1) + 2 * text
    stop = np.cumsum(lengths) + shift
    out = np.full(stop[-1] + 2 if len(stop) else 0, 32, np.uint8)
    out[np.arange(lengths.sum()) + np.repeat(shift, lengths)] = data[data != 32]
    out[stop[np.flatnonzero(np.diff(text))] + 1] = 10
    return out.tobytes().decode("latin-1"), stop


def windows_of(text: str | None, size: int = WINDOW_WORDS) -> Iterator[bytes]:
    """Every run of ``size`` words, or all words of a shorter text; none of a text without words."""
    data, _, starts, ends, _ = _plain_words(pa.array([text], pa.string()))
    words = [data[a:b].tobytes() for a, b in zip(starts, ends)]
    for k in range(max(len(words) - size + 1, min(len(words), 1))):
        yield b" ".join(words[k : k + size])


def _patterns(items: Iterable, size: int) -> Iterator[Patterns]:
    """The windows of all items in automata of bounded size; at least one, if only an empty one."""
    windows, held = [], 0
    for item in items:
        for window in windows_of(item["text"], size):
            if held + len(window) > PATTERN_BYTES:
                yield Patterns(windows)
                windows, held = [], 0
            windows.append((item["item_id"] or "", window))
            held += len(window)
    yield Patterns(windows)


def _lists(values: pa.Array, owner: np.ndarray, rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32()), values)


def _flat(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return column.flatten(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))


def _scan(batch: pa.RecordBatch, patterns: Patterns) -> dict[str, pa.Array]:
    """Add what ``patterns`` find in the texts to the ``spans`` and ``item_ids`` found before."""
    rows = batch.num_rows
    data, offsets, starts, ends, first = _plain_words(batch.column("text"))
    text = np.repeat(np.arange(rows), np.diff(first))
    line, stop = _spaced(data, starts, ends, text)
    window, at = patterns.find(line)
    last = np.searchsorted(stop, at)

    earlier, of = _flat(batch.column("spans"))
    begin, end = (earlier.field(k).to_numpy() + offsets[of] for k in range(2))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, np.concatenate((last - patterns.words[window] + 1, np.searchsorted(starts, begin))), 1)
    np.add.at(change, np.concatenate((last, np.searchsorted(ends, end))) + 1, -1)
    hit = np.cumsum(change)[:-1] > 0
    apart = np.ones(len(hit) + 1, bool)  # the words before and after this place are of different texts
    apart[1:-1] = text[1:] != text[:-1]
    opens = np.flatnonzero(hit & (~np.append(False, hit)[:-1] | apart[:-1]))
    closes = np.flatnonzero(hit & (~np.append(hit, False)[1:] | apart[1:]))
    base = offsets[text[opens]]
    spans = pa.StructArray.from_arrays([pa.array(starts[opens] - base), pa.array(ends[closes] - base)], ["begin", "end"])

    seen = np.unique(np.stack((text[last], window), axis=1), axis=0)
    many = np.diff(patterns.first_item)[seen[:, 1]]
    listed = np.arange(many.sum()) + np.repeat(patterns.first_item[seen[:, 1]] - np.cumsum(many) + many, many)
    ids, of = _flat(batch.column("item_ids"))
    names = {*zip(of.tolist(), ids.to_pylist()), *zip(np.repeat(seen[:, 0], many).tolist(), patterns.item_ids[patterns.items[listed]])}
    owners, names = zip(*sorted(names)) if names else ((), ())
    return {
        "n_words": pa.array(np.diff(first)),
        "n_hit": pa.array(np.bincount(text[hit], minlength=rows)),
        "spans": _lists(spans, text[opens], rows),
        "item_ids": _lists(pa.array(names, pa.string()), np.array(owners, np.int64), rows),
    }


def find_items(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Which documents hold text of ``items`` (columns ``item_id``, ``text``), and where.

    Returns ``doc_id, n_words, n_hit, spans, item_ids`` for every row of ``docs``.  A word
    is hit when it lies in an occurrence of ``window_words`` successive words of an item, or
    of all words of a shorter one.  ``spans`` has the begin and end of each run of hit words
    as bytes of the text, and ``item_ids`` the ids of the items found, as sorted text.

    Null, empty and wordless texts are never hit, and such items never found.  Rows that
    repeat an item's id are one item; a null id reads as an empty one.  The windows travel
    to the tasks in automata of at most ``PATTERN_BYTES`` of text; more of them take more
    passes over the documents.
    """
    context = docs.sparkSession.sparkContext
    found = docs.select(
        "doc_id", "text",
        F.expr("cast(array() as array<struct<begin: long, end: long>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("item_ids"))
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator()
    parts = _patterns(rows, window_words)
    part = next(parts)
    while part is not None:
        following = next(parts, None)
        found = _pass(found, context.broadcast(part), keep_text=following is not None)
        part = following
    return found


def _pass(found: DataFrame, patterns, keep_text: bool) -> DataFrame:
    id_type = found.schema["doc_id"].dataType.simpleString()
    kept = ["doc_id", "text"] if keep_text else ["doc_id"]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({name: batch.column(name) for name in kept} | _scan(batch, patterns.value))

    schema = (f"doc_id {id_type}, {'text string, ' * keep_text}n_words long, n_hit long, "
              "spans array<struct<begin: long, end: long>>, item_ids array<string>")
    scanned = map_slices(found, work, schema)
    return saved(scanned) if keep_text else scanned
