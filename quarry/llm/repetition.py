"""Quality rules on repetition inside a document, by suffix arrays over its words.

A document's repeated words are sorted as suffixes.  The longest common prefix
of neighbours gives, for every position, the deepest interval of suffixes that
share a beginning, and so the longest passage from there on that the document
holds again.  The union of the passages of ``min_words`` words or more is the
repeated part; a document is kept when that part and its longest passage are
within limits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.text_arrays import (
    map_slices,
    mix,
    run_hashes,
    run_starts,
    span_hashes,
    utf8_bytes,
    word_spans,
)

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def repetition_report(
    docs: DataFrame,
    min_words: int = 10,
    max_covered: float = 0.2,
    max_longest: int = 200,
) -> DataFrame:
    """Counts of words, symbols and repetition, and the verdict, for each document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_covered, longest_repeat, base_failed, kept``.  ``n_covered`` counts the words
    in passages of at least ``min_words`` words that the document holds twice or
    more (copies may overlap), ``longest_repeat`` the words of the longest one.
    ``base_failed`` is true for under 50 words, or if over half of the words lie in
    3-word windows that occur again.  Otherwise a document is kept unless over
    ``max_covered`` of its words are covered or a passage exceeds ``max_longest``.

    A null or empty text has no words and fails.  Repeated rows give repeated
    results; other columns are ignored.
    """

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = utf8_bytes(batch.column("text"))
        starts, ends, first = word_spans(data, offsets)
        n_words = np.diff(first)
        text_of = np.repeat(np.arange(len(n_words)), n_words)
        words = span_hashes(data, starts, ends) ^ mix(text_of.astype(np.uint64) + np.uint64(1))
        triples = _in_repeated_triples(words, text_of, first)
        lengths = repeat_lengths(words, text_of, triples)
        lengths[lengths < min_words] = 0
        covered = _cover(np.arange(len(words)), lengths, len(words))
        longest = np.maximum.reduceat(np.append(lengths, 0), first[:-1]) * (n_words > 0)

        letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        chars = np.concatenate(([0], np.cumsum(letters[ends] - letters[starts])))
        symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))
        n_repeat = _per_text(triples, first)
        n_covered = _per_text(covered, first)
        failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "n_words": n_words,
            "word_chars": np.diff(chars[first]),
            "n_symbols": np.diff(symbols[offsets]),
            "n_dup_lines": _repeated_lines(data, offsets, starts),
            "n_repeat_words": n_repeat,
            "n_covered": n_covered,
            "longest_repeat": longest,
            "base_failed": failed,
            "kept": ~failed & (n_covered <= max_covered * n_words) & (longest <= max_longest),
        })

    return map_slices(
        docs.select("doc_id", "text"),
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, n_covered long, longest_repeat long, base_failed boolean, kept boolean",
    )


def repeat_lengths(words: np.ndarray, text_of: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Words from each position on that occur, in this order, elsewhere in its text.

    ``words`` are hashes that differ between texts.  Only positions in ``among``
    count; all others end a match.
    """
    at = np.flatnonzero(among)
    out = np.zeros(len(words), np.int64)
    if not at.size:
        return out
    place = np.full(len(words) + 1, -1)
    place[at] = np.arange(at.size)

    def later(index: np.ndarray, step: int) -> np.ndarray:
        """Index of the suffix ``step`` words on, or -1 where the text or the part ends."""
        to = np.minimum(at[index] + step, len(words))
        return np.where((to < len(words)) & (text_of[np.minimum(to, len(words) - 1)] == text_of[at[index]]), place[to], -1)

    everything = np.arange(at.size)
    ranks = [np.unique(words[at], return_inverse=True)[1]]
    while True:  # ranks[k] orders the suffixes by their first 2**k words
        follows = later(everything, 1 << (len(ranks) - 1))
        second = np.where(follows >= 0, ranks[-1][follows], -1 - everything)
        order = np.lexsort((second, ranks[-1]))
        fresh = (np.diff(ranks[-1][order]) != 0) | (np.diff(second[order]) != 0)
        rank = np.empty_like(order)
        rank[order] = np.concatenate(([0], np.cumsum(fresh)))
        if fresh.all():
            break
        ranks.append(rank)

    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(left), np.int64)
    for k in reversed(range(len(ranks))):
        same = np.flatnonzero((left >= 0) & (right >= 0) & (ranks[k][left] == ranks[k][right]))
        common[same] += 1 << k
        left[same], right[same] = later(left[same], 1 << k), later(right[same], 1 << k)
    beside = np.maximum(np.append(common, 0), np.append(0, common))
    out[at[order]] = beside
    return out


def _in_repeated_triples(words: np.ndarray, text_of: np.ndarray, first: np.ndarray) -> np.ndarray:
    starts, _ = run_starts(first, 3)
    hashes = run_hashes(words, starts, starts + 3, 3)
    order = np.argsort(hashes)
    same = np.diff(hashes[order]) == 0
    again = np.zeros(len(starts), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    return _cover(starts[again], np.full(again.sum(), 3), len(words))


def _cover(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a span; spans may overlap."""
    depth = np.bincount(starts, minlength=size + 1)[: size + 1].astype(np.int64)
    depth -= np.bincount(starts + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(depth)[:size] > 0


def _per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[first])


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    starts = starts[starts < data.size]
    ends = np.minimum(np.append(starts[1:], data.size), np.append(breaks, data.size)[np.searchsorted(breaks, starts)])
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    text = np.searchsorted(offsets, starts, side="right") - 1
    hashes = span_hashes(data, starts, ends) ^ mix(text.astype(np.uint64) + np.uint64(1))
    distinct = np.unique(hashes, return_index=True)[1]
    count = len(offsets) - 1
    return np.bincount(text, minlength=count) - np.bincount(text[distinct], minlength=count)
