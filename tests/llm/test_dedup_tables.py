"""Exact and near duplicates of whole tables, against comparing all texts."""

import hashlib
import os
import re
from collections import defaultdict

import pytest

from quarry.llm import exact_dedup, near_dedup, queries


def _texts(spark, path):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "text").collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_exact_duplicates_of_a_table(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    groups = defaultdict(list)
    for i, text in _texts(spark, path).items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(i)
    expected = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}
    found = queries.exact_duplicates(spark, path).collect()
    assert len(found) == len(expected) and {r.doc_id: tuple(r)[1:] for r in found} == expected
    kept = exact_dedup.drop_duplicates(spark.read.parquet(os.path.join(path, "documents.parquet")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))


def test_rows_without_an_id(spark):
    rows = [(None, "a  b"), (None, "a b"), (None, "c"), (7, "c"), (7, "c"), (7, "a"), (9, "a"), (9, "d")]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, keep_id string").repartition(3)
    kept = {(r.doc_id, " ".join(r.text.split())) for r in exact_dedup.drop_duplicates(docs).collect()}
    assert kept == {(None, "a b"), (7, "c"), (7, "a"), (9, "d")}


def _runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def _classes(texts):
    """The smallest id of each text's class, from comparing all pairs that share a run."""
    runs = {i: _runs(text) for i, text in texts.items()}
    having, parent = defaultdict(list), {i: i for i in texts}
    for i, own in runs.items():
        for run in own:
            having[run].append(i)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(texts):
        for j in {j for run in runs[i] for j in having[run] if j < i}:
            shared = len(runs[i] & runs[j])
            if 5 * shared >= 4 * (len(runs[i]) + len(runs[j]) - shared):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: root(i) for i in texts}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_no_link_between_near_duplicates_is_lost(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected = _classes(_texts(spark, path))
    assert {r.doc_id: r.class_id for r in queries.near_duplicate_classes(spark, path).collect()} == expected


def test_texts_that_are_half_alike(spark):
    # Made-up texts: all share half of their words, and some have a near copy.
    base = [f"w{k}" for k in range(200)]
    texts = {}
    for i in range(300):
        words = [f"x{i}y{k}" if (k + i) % 40 == 0 or k % 40 == i % 7 else w for k, w in enumerate(base)]
        texts[i] = " ".join(words)
        if i % 10 == 0:
            texts[1000 + i] = texts[i] + " end"
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == _classes(texts)
