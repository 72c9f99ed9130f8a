"""Loading files of unknown separators, scoring new files, and writing even training parts."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.linear import score_known_features
from quarry.operators.ratings import even_parts, keyed_split_ratings
from quarry.plans import classification, ratings_reports, text_ingest
from quarry.sources import libsvm, rating_lines


def _lines(spark, files):
    rows = [(100 * f + k, path, k + 1, value) for f, (path, values) in enumerate(files.items()) for k, value in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, path string, line_no long, value string")


# Made-up files; the last has no well-formed line, and 'tie' two for each of two separators.
FILES = {"colon": ["1::2::3.5::60", "1,2,3", "x::1::2", "4::5::5"], "tab": ["1\t2\t3", "user\titem\trating", "2\t2\t4.5\t120"],
         "comma": ["1,2,3,60", "1|2|3", "3,2,4,5"], "pipe": ["7|8|1|0", "7|9|0.5"], "tie": ["1,2,3", "1\t2\t3"], "none": ["", "a b c"]}
SEPARATORS = {"colon": "::", "tab": "\t", "comma": ",", "pipe": "|", "tie": "\t", "none": "::"}


def test_each_file_has_its_own_separator(spark, scratch_dir):
    lines = _lines(spark, FILES)
    assert {r.path: r.sep for r in rating_lines.find_separators(lines).collect()} == SEPARATORS
    for _ in range(2):  # a rerun leaves the same tables
        loaded = text_ingest.load_ratings_text(lines, scratch_dir, sep=None)
        found = {(r.path, r.sep, r.user_id, r.item_id, r.rating, r.rated_at and r.rated_at.second + 60 * r.rated_at.minute) for r in loaded.collect()}
        assert found == {("colon", "::", 1, 2, 3.5, 60), ("colon", "::", 4, 5, 5.0, None), ("tab", "\t", 1, 2, 3.0, None), ("tab", "\t", 2, 2, 4.5, 120),
                         ("comma", ",", 1, 2, 3.0, 60), ("comma", ",", 3, 2, 4.0, 5), ("pipe", "|", 7, 8, 1.0, 0), ("pipe", "|", 7, 9, 0.5, None),
                         ("tie", "\t", 1, 2, 3.0, None)}
        rejected = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
        assert rejected.count() + loaded.count() == lines.count()


def test_text_files_with_a_separator(spark, scratch_dir):
    for name, values in FILES.items():
        with open(os.path.join(scratch_dir, f"{name}.dat"), "w") as file:
            file.write("\n".join(values))
    assert rating_lines.read_ratings(spark, scratch_dir, sep=None).count() == 9
    assert rating_lines.read_ratings(spark, os.path.join(scratch_dir, "pipe.dat"), sep="|").count() == 2
    with open(os.path.join(scratch_dir, "examples.txt"), "w") as file:
        file.write("+1 1:0.5 3:2 9:1\n-1 4:1\n")
    rows = libsvm.read_libsvm(spark, os.path.join(scratch_dir, "examples.txt"), num_features=3).orderBy("line_id").collect()
    assert [(r.indices, r["values"]) for r in rows] == [([0, 2], [0.5, 2.0]), ([], [])]


def test_unknown_features_have_no_effect(spark):
    nan = float("nan")
    weights = spark.createDataFrame([(7, 2.0), (0, -1.0), (3, 0.0)], "feature int, weight double")
    rows = [(1, [0, 7], [1.0, 0.5]), (2, [1, 7, 99], [nan, 1.0, 5.0]), (3, [3], [nan]), (4, [], []), (5, [8], [1.0])]
    examples = spark.createDataFrame(rows, "line_id int, indices array<int>, values array<double>")
    found = {r.line_id: (r.n_unknown, r.score) for r in score_known_features(examples, weights, ("line_id",)).collect()}
    assert math.isnan(found[3][1]) and found.pop(3)[0] == 0
    assert found == {1: (0, 0.5), 2: (2, pytest.approx(1 / (1 + math.exp(-2)))), 4: (0, 0.5), 5: (1, 0.5)}
    assert score_known_features(examples, weights.limit(0), ("line_id",)).where("score = 0.5").count() == 5


def test_new_files_are_scored_with_the_written_model(spark, sf01, scratch_dir):
    scored = {r.line_id: r for r in classification.score_new_libsvm_files(spark, sf01, scratch_dir).collect()}
    weights = {r.feature: r.weight for r in classification.train_logistic_gd(spark, sf01).collect()}
    examples = text_ingest.parse_libsvm_lines(spark, sf01).collect()
    assert set(scored) == {e.line_id for e in examples}
    for e in examples:
        known = [v * weights[i] for i, v in zip(e.indices, e["values"]) if i in weights]
        r = scored[e.line_id]
        assert (r.label, r.num_features, r.n_unknown) == (e.label, max(weights) + 1, len(e.indices) - len(known))
        assert r.score == pytest.approx(1 / (1 + math.exp(-sum(known))), nan_ok=True)


def test_parts_are_even_whatever_one_row_holds(spark):
    rows = [(1, 1, 4.0)] * 5000 + [(u, u % 9, 3.0) for u in range(2000)]
    split = keyed_split_ratings(spark.createDataFrame(rows, "user_id int, item_id int, rating double").repartition(5))
    dealt = even_parts(split, 8).collect()
    assert Counter(tuple(r)[:4] for r in dealt) == Counter((r.split, r.user_id, r.item_id, r.rating) for r in split.collect())
    for name in ("train", "test"):
        sizes = Counter(r.part for r in dealt if r.split == name).values()
        assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1


def test_written_splits_hold_the_keyed_split(spark, data_root, scratch_dir):
    path = os.path.join(data_root, "odd")
    counts = [sorted(map(tuple, ratings_reports.write_training_splits(spark, path, scratch_dir).collect())) for _ in range(2)]
    assert counts[0] == counts[1] and len(counts[0]) == 16
    split = ratings_reports.keyed_split_ratings(spark, path)
    for name in ("train", "test"):
        written = spark.read.parquet(os.path.join(scratch_dir, name)).drop("part")
        expected = split.where(F.col("split") == name).select(*written.columns)
        assert written.exceptAll(expected).count() == expected.exceptAll(written).count() == 0
        assert sum(n for split_name, _, n in counts[0] if split_name == name) == expected.count()
