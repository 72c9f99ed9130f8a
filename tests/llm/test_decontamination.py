"""Test items found in documents, against a search in plain Python."""

import os
import re

import pytest

from quarry.llm import decontamination, queries


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m[0], len(lower[: m.start()].encode()), len(lower[: m.end()].encode()))
            for m in re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]


def _expected(docs, items, size=10):
    """Maps each document to its number of words, hit words with their bytes, and items."""
    windows = {}
    for item, text in items:
        words = [w for w, *_ in _words(text)]
        for k in range(max(len(words) - size + 1, min(len(words), 1))):
            windows.setdefault(tuple(words[k : k + size]), set()).add("" if item is None else str(item))
    out = {}
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        plain = tuple(w for w, *_ in words)
        for n in {len(w) for w in windows}:
            for k in range(len(plain) - n + 1):
                if plain[k : k + n] in windows:
                    hit.update(range(k, k + n))
                    found |= windows[plain[k : k + n]]
        spans = []
        for k in sorted(hit):
            if k - 1 in hit:
                spans[-1] = (spans[-1][0], words[k][2])
            else:
                spans.append(words[k][1:])
        out[doc] = (len(words), len(hit), spans, sorted(found))
    return out


def _found(docs, items):
    rows = decontamination.find_items(docs, items).collect()
    return {r.doc_id: (r.n_words, r.n_hit, [tuple(s) for s in r.spans], r.item_ids) for r in rows}


# Made-up items and documents.
ITEMS = [(1, "What is the tallest mountain of the small island, in metres above sea?"), (2, "Short answer!"), (3, None), (4, " ?! "),
         (None, "naïve café"), (10, "Short ANSWER"), (2, "Short answer!"), (5, "a b a b a b a b a b a b a b")]
TEXTS = [None, "", "...", "x-what IS the tallest\n\nmountain of the small island -- in metres above!", "what is the tallest mountain of the small island in",
         "the short; answer short answer", "shorts answer", "a naïve\x00café é", "a b " * 40, "short", "answer " + "y" * 50_000 + " short  answer"]


def test_hits_of_odd_texts(spark):
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(TEXTS)], "doc_id int, text string, spans string").coalesce(2)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert _found(docs, items) == _expected(enumerate(TEXTS), ITEMS)


def test_items_in_several_automata_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id int, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    whole = _found(docs, items)
    monkeypatch.setattr(decontamination, "PATTERN_BYTES", 150)
    assert _found(docs, items) == whole


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([*enumerate(TEXTS)], "doc_id int, text string")
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    assert all(hit == 0 and not ids for _, hit, _, ids in _found(docs, items.limit(0)).values())
    assert _found(docs.limit(0), items) == {}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_hits_of_whole_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs, items = (spark.read.parquet(os.path.join(path, f"{name}.parquet")) for name in ("documents", "benchmark"))
    expected = _expected(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert _found(docs, items) == expected
    assert sum(r.contaminated for r in queries.benchmark_overlaps(spark, path).collect()) == sum(hit > 0 for _, hit, *_ in expected.values()) > 0
