"""The filter audit against applying the filters in every order."""

import os
import re
from collections import Counter
from itertools import permutations

import pytest

from quarry.llm import filter_audit


def _failures(docs):
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    out = {}
    for k, (i, text, source) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and first[text] < i}
        out[k] = {name for name, failed in fails.items() if failed}
    return out


def _expected(docs, labels):
    good, toxic = ({i for i, *marks in labels if marks[k] == 1} for k in range(2))
    failed, out = _failures(docs), {}
    for part in {source or "" for *_, source in docs}:
        rows = [k for k, (*_, source) in enumerate(docs) if (source or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [k for k in left if name in failed[k]]
                left = [k for k in left if name not in failed[k]]
                shapley[name] += len(removed)
                ids = [docs[k][0] for k in removed]
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in failed[k] for k in rows) - len(removed), sum(failed[k] == {name} for k in rows),
                    sum(i in good for i in ids), sum(i in toxic for i in ids), name]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = shapley[row[-1]]
    return {key: tuple(row) for key, row in out.items()}


def _found(docs, labels):
    return {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_documents(docs, labels).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect()}


def test_orders_through_each_edge_add_up():
    edges = filter_audit.lattice_edges(5)
    assert len(edges) == 80
    assert all(sum(orders for _, k, orders in edges if k == name) == 120 for name in range(5))


def test_audit_of_odd_rows(spark):
    long = " ".join(f"w{k}" for k in range(250))
    rows = [(1, long, "a"), (2, long, "a"), (2, long, "a"), (3, None, None), (4, "", ""), (5, "A B # " * 200, "a"), (None, long, "a"),
            (6, "same " * 300, "b"), (7, long.upper(), "b"), (8, long + " $", "b"), (9, " ", None)]
    labels = [(1, 1, 0), (2, 1, 1), (2, 0, None), (3, None, 1), (7, 1, 0), (99, 1, 1)]
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, source string, part string")
    labels_table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert _found(docs, labels_table) == _expected(rows, labels)
    assert _found(docs.limit(0), labels_table) == {}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_audit_of_whole_tables(spark, data_root, folder):
    docs, labels = (spark.read.parquet(os.path.join(data_root, folder, f"{name}.parquet")) for name in ("documents", "labels"))
    expected = _expected([tuple(r) for r in docs.select("doc_id", "text", "source").collect()],
                         [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
    assert _found(docs, labels) == expected
