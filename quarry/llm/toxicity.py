"""Toxic passages by a linear-chain conditional random field over words.

Labels exist for documents only.  The training words are labelled from them: a word
of a toxic document is toxic if it holds a character sequence that such documents
have far more often than clean ones.  The field then learns which sequences mark a
toxic word and how toxic words follow each other.  Forward-backward marginals give
each word's probability; a document's score comes from its strongest word and from
the expected number of toxic words, on a scale fitted to the document labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text_arrays import is_space, map_slices, utf8_bytes, word_spans

GRAM = 4
BEGINNING = 6
FEATURE_BITS = 18
AT_ONCE = 500  # texts that the fit handles together, to save memory
_PLAIN = np.arange(256, dtype=np.uint32)
_PLAIN[65:91] += 32
_PLAIN[is_space(np.arange(256))] = 32


@dataclass
class Words:
    """The words of some texts with their character sequences as feature numbers."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # each text's first word
    offsets: np.ndarray  # each text's first byte
    features: np.ndarray
    at: np.ndarray  # each word's first feature

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        # Spaces after each text, so that no sequence reaches into the next one.
        spaced = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "   ")
        data, offsets = utf8_bytes(spaced)
        starts, ends, first = word_spans(data, offsets)
        plain = np.concatenate(([32], _PLAIN[data], [32] * 6)).astype(np.uint32)
        grams = plain[:-3] | plain[1:-2] << 8 | plain[2:-1] << 16 | plain[3:] << 24
        # From the space before a word to the one after it, but one sequence at least;
        # and last, how the word begins.
        counts = np.maximum(ends - starts + 3 - GRAM, 1) + 1
        at = np.concatenate(([0], np.cumsum(counts)))
        features = grams[np.minimum(np.arange(at[-1]) + np.repeat(starts - at[:-1], counts), max(len(grams) - 1, 0))]
        onward = np.where(ends - starts >= BEGINNING, grams[np.minimum(starts + 5, len(grams) - 1)] & 0xFFFF, 0)
        features[at[1:] - 1] = grams[starts + 1] * np.uint32(2_246_822_519) + onward.astype(np.uint32) + np.uint32(1)
        features = (features * np.uint32(2_654_435_761)) >> np.uint32(32 - FEATURE_BITS)
        return cls(starts, ends, first, offsets, features.astype(np.int32), at)

    @classmethod
    def of_many(cls, texts: pa.Array, at_once: int = AT_ONCE) -> Words:
        """The same, for some texts at a time to save memory."""
        parts = [cls.of(texts.slice(k, at_once)) for k in range(0, len(texts), at_once)]
        size, words, features = (np.cumsum([0, *(x[-1] for x in ends)]) for ends in zip(*((p.offsets, p.first, p.at) for p in parts)))
        onward = lambda arrays, before: np.concatenate([x + b for x, b in zip(arrays, before)])
        return cls(onward([p.starts for p in parts], size), onward([p.ends for p in parts], size),
                   np.append(onward([p.first[:-1] for p in parts], words), words[-1]),
                   np.append(onward([p.offsets[:-1] for p in parts], size), size[-1]),
                   np.concatenate([p.features for p in parts]),
                   np.append(onward([p.at[:-1] for p in parts], features), features[-1]))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0)
        return np.add.reduceat(weights[self.features], self.at[:-1], dtype=np.float64)

    def heads(self) -> np.ndarray:
        """Which words begin a text."""
        head = np.zeros(len(self.starts) + 1, bool)
        head[self.first] = True
        return head[:-1]


def _products(matrices: np.ndarray, start: np.ndarray) -> np.ndarray:
    """``start @ matrices[0] @ ... @ matrices[t]`` for every t, each scaled to sum 1.

    Rows of a square grid are multiplied side by side, then joined in order.
    """
    n = len(matrices)
    width = int(np.ceil(np.sqrt(n)))
    grid = np.tile(np.eye(2), (width * width, 1, 1))
    grid[:n] = matrices
    grid = grid.reshape(width, width, 2, 2)
    for j in range(1, width):
        a, b = grid[:, j - 1], grid[:, j]
        out = a[:, :, :1] * b[:, None, 0] + a[:, :, 1:] * b[:, None, 1]
        grid[:, j] = out / out.sum(axis=(1, 2), keepdims=True)
    carried = np.empty((width, 2))
    for row in range(width):
        carried[row] = start
        start = start @ grid[row, -1]
        start = start / start.sum()
    out = (carried[:, None, :1] * grid[:, :, 0] + carried[:, None, 1:] * grid[:, :, 1]).reshape(-1, 2)[:n]
    return out / out.sum(axis=1, keepdims=True)


def marginals(emission: np.ndarray, heads: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability to be toxic, and the expected share of each move into it.

    ``emission`` is the log odds that a word's features give; ``moves`` has the log
    weights of clean and toxic after clean (row 0) and after toxic (row 1).  Texts
    begin as after a clean word.
    """
    if not len(emission):
        return np.zeros(0), np.zeros((0, 2, 2))
    own = np.stack((np.ones(len(emission)), np.exp(np.clip(emission, -30, 30))), axis=1)
    own /= own.sum(axis=1, keepdims=True)
    step = np.where(heads[:, None, None], np.exp(moves)[[0, 0]], np.exp(moves))
    full = step * own[:, None]
    forward = _products(full, np.array([1.0, 0.0]))
    behind = np.concatenate((full[1:], np.ones((1, 2, 2))))[::-1].transpose(0, 2, 1)
    backward = _products(behind, np.array([0.5, 0.5]))[::-1]
    both = forward * backward
    before = np.concatenate(([[1.0, 0.0]], forward[:-1]))
    before[heads] = [1.0, 0.0]
    pairs = before[:, :, None] * full * backward[:, None]
    return both[:, 1] / both.sum(axis=1), pairs / pairs.sum(axis=(1, 2), keepdims=True)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    scale: np.ndarray

    def word_probabilities(self, words: Words) -> np.ndarray:
        return marginals(words.sums(self.weights) + self.bias, words.heads(), self.moves)[0]

    def document_scores(self, words: Words, probabilities: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_document_features(words, probabilities) @ self.scale))


def _document_features(words: Words, probabilities: np.ndarray) -> np.ndarray:
    """1, log odds of the strongest word, log of the expected toxic words; none for no words."""
    p = np.clip(np.append(probabilities, 0), 1e-6, 1 - 1e-6)
    filled = np.diff(words.first) > 0
    strongest = np.where(filled, np.maximum.reduceat(p, words.first[:-1]), 1e-6)
    expected = np.where(filled, np.add.reduceat(p, words.first[:-1]), 1e-6)
    return np.stack((np.ones(len(filled)), np.log(strongest / (1 - strongest)), np.log(expected)), axis=1)


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 20, evidence: float = 12.0) -> ToxicityModel:
    """Learn from whole texts and their 0/1 labels; without both labels, all scores are alike."""
    size = 1 << FEATURE_BITS
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    blank = ToxicityModel(np.zeros(size, np.float32), 0.0, np.zeros((2, 2)), np.array([np.log(rate / (1 - rate)), 0, 0]))
    if not len(toxic) or toxic.min() == toxic.max():
        return blank
    words = Words.of_many(texts)
    text_of = np.repeat(np.arange(len(toxic)), np.diff(words.first))
    in_toxic, in_clean = np.zeros((2, size), np.int64)
    for features, is_toxic in zip(np.split(words.features, words.at[words.first[1:-1]]), toxic > 0):
        (in_toxic if is_toxic else in_clean)[np.unique(features)] += 1
    share = toxic.mean()
    both = np.maximum(in_toxic + in_clean, 1)
    gain = in_toxic * np.log(np.maximum(in_toxic, 1e-9) / (both * share)) + in_clean * np.log(
        np.maximum(in_clean, 1e-9) / (both * (1 - share)))
    marks = (gain > evidence) & (in_toxic > 4 * share / (1 - share) * in_clean)
    label = (np.add.reduceat(marks[words.features], words.at[:-1], dtype=np.int64) > 0) & (toxic[text_of] > 0)

    weights, bias, moves = _fit_field(words, label, text_of, toxic, rounds)
    model = ToxicityModel(weights.astype(np.float32), float(bias), moves, blank.scale)
    some = (Words.of(texts.slice(k, AT_ONCE)) for k in range(0, len(texts), AT_ONCE))
    features = np.concatenate([_document_features(words, model.word_probabilities(words)) for words in some])
    scale = np.zeros(3)
    for _ in range(30):  # logistic regression by Newton's method
        p = 1 / (1 + np.exp(-np.clip(features @ scale, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(3)
        scale += np.linalg.solve(curve, features.T @ (toxic - p) - 0.1 * scale)
    model.scale = scale
    return model


def _fit_field(words: Words, label: np.ndarray, text_of: np.ndarray, toxic: np.ndarray, rounds: int):
    """Weights, bias and moves from the labelled words of the toxic texts and twice as many clean ones."""
    used = toxic > 0
    used[np.flatnonzero(~used)[: 2 * used.sum()]] = True
    own = np.flatnonzero(used[text_of])
    counts = np.diff(words.at)[own]
    at = np.concatenate(([0], np.cumsum(counts)))
    features = np.concatenate([words.features[words.at[words.first[k]] : words.at[words.first[k + 1]]] for k in np.flatnonzero(used)])
    label, heads = label[own], words.heads()[own]
    before = np.concatenate(([0], label[:-1])) * ~heads
    seen = np.log(np.bincount(before * 2 + label, minlength=4).reshape(2, 2) + 1)
    # Texts don't depend on each other, so some at a time give the same sums in less memory.
    cuts = np.append(np.flatnonzero(heads)[::AT_ONCE], len(own))
    parts = [(slice(a, b), slice(at[a], at[b])) for a, b in zip(cuts[:-1], cuts[1:])]
    size = 1 << FEATURE_BITS
    weights, bias, moves = np.zeros(size), np.log((label.sum() + 1) / len(label)), np.zeros((2, 2))
    squares = np.full(size, 1e-2)
    for _ in range(rounds):  # ascent on the likelihood of the labels, with a step of its own for each weight
        gradient, moved = -0.01 * weights, np.zeros((2, 2))
        for some, inside in parts:
            emission = np.add.reduceat(weights[features[inside]], at[some] - at[some.start]) + bias
            p, pairs = marginals(emission, heads[some], moves)
            gradient += np.bincount(features[inside], np.repeat(label[some] - p, counts[some]), minlength=size)
            moved += pairs.sum(axis=0)
        squares += gradient**2
        weights += 0.5 * gradient / np.sqrt(squares)
        moves += 0.5 * (seen - np.log(moved + 1))
        moves = np.clip(moves - moves[:, :1], -8, 8)
    return weights, bias, moves


def fit_from_labels(docs: DataFrame, labels: DataFrame, most_documents: int = 4000) -> ToxicityModel:
    """Fit on about ``most_documents`` labelled documents, drawn by a hash of ``doc_id``.

    Rows of ``labels`` without a ``toxic`` label and labels without a document are
    left out.  The bound keeps the fit, on the driver, independent of the corpus.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, most_documents / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic").toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    texts = rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return fit(texts, rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1, and the toxic ``spans`` of each whole text.

    A span has the ``begin`` and ``end`` of a run of toxic words as byte offsets in the
    UTF-8 text.  A null or empty text has a low score and no span.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("begin", pa.int32()), ("end", pa.int32())])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch.column("text"))
        p = shared.value.word_probabilities(words)
        toxic, heads = p >= 0.5, words.heads()
        opens = toxic & (heads | ~np.concatenate(([False], toxic[:-1])))
        closes = toxic & np.concatenate((heads[1:] | ~toxic[1:], [True]))[: len(toxic)]
        text = np.searchsorted(words.first, np.flatnonzero(opens), side="right") - 1
        values = pa.StructArray.from_arrays([
            pa.array(words.starts[opens] - words.offsets[text], pa.int32()),
            pa.array(words.ends[closes] - words.offsets[text], pa.int32())], fields=list(span))
        at = np.searchsorted(text, np.arange(batch.num_rows + 1))
        return pa.record_batch({
            "doc_id": batch.column("doc_id"),
            "score": shared.value.document_scores(words, p),
            "spans": pa.ListArray.from_arrays(pa.array(at, pa.int32()), values),
        })

    return map_slices(docs.select("doc_id", "text"), work,
                      "doc_id long, score double, spans array<struct<begin:int,end:int>>", max_bytes=1 << 20)


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float) -> DataFrame:
    """``docs``, with all columns, without the rows that score ``least`` or more.

    A null text scores as an empty one, and repeated rows stay or go together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch.column("text"))
        scores = shared.value.document_scores(words, shared.value.word_probabilities(words))
        return batch.filter(pa.array(scores < least))

    return map_slices(docs, work, docs.schema, max_bytes=1 << 20)
