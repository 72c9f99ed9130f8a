"""The source mix against targets worked out source by source."""

import os
import re
from collections import Counter

import pytest

from quarry.llm import mixing, queries


def _targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Fill the sources by weight, and share again what full ones can't take."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    full = {}
    while True:
        left = [name for name in names if name not in full]
        rest = sum(sizes.values()) * share - sum(full.values())
        level = {name: rest * weight[name] / sum(weight[n] for n in left) for name in left}
        over = [name for name in left if level[name] > most * sizes[name]]
        if not over:
            return full | level
        full |= {name: most * sizes[name] for name in over}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_source_meets_its_target(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = {r.doc_id: r for r in spark.read.parquet(os.path.join(path, "documents.parquet")).collect()}
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in docs.items()}
    sizes, taken = Counter(), Counter()
    for i, r in docs.items():
        sizes[r.source] += words[i]
    targets = _targets(sizes)
    found = queries.source_mix(spark, path).collect()
    assert len(found) == len(docs)
    for r in found:
        source = docs[r.doc_id].source
        assert (r["size"], r.source_size) == (words[r.doc_id], sizes[source]) and 0 <= r.taken <= 2 * r["size"]
        assert r.target == pytest.approx(targets[source])
        taken[source] += r.taken
    # One block by rounding, and the last one of both shards is short and may be taken twice.
    assert all(abs(taken[source] - target) <= 5 * mixing.BLOCK_WORDS for source, target in targets.items())
    assert sorted(map(tuple, found)) == sorted(map(tuple, queries.source_mix(spark, path).collect()))


def test_blank_texts_are_dealt_to_several_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_ROWS", 10)
    docs = spark.createDataFrame([(i, "one two" if i % 50 == 0 else None, "a") for i in range(200)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs, block_words=1).collect()
    assert len(rows) == 200 and sum(r.taken for r in rows) == 12
