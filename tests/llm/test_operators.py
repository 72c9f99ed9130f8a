"""Operators over small tables, with nulls, blanks, copies and clashing columns."""

import hashlib
import os
import re
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm.graph import saved
from quarry.llm.recurrent import TYPES, Network
from quarry.llm import exact_dedup, language_model, mixing, near_dedup, piece_codec, repeated_passages, repetition, token_counts, token_files, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, part int, key string"
STORY = " ".join(f"word{i}" for i in range(200))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents; the last columns have names that the operators use themselves."""
    texts = ["one  two\nthree", "one two three", None, "", " \t ", STORY, STORY + " more", STORY.replace("word7 ", "other "),
             "x" * 120_000, "short", "short", "prefix " + STORY[:300] + " suffix"]
    rows = [(i, text, "en", None if i % 5 == 0 else f"s{i % 3}", None, 0.5, 1, "k") for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def _text(docs):
    return {i: row.text or "" for i, row in sorted(_by_id(docs).items())}


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies(docs):
    found = _by_id(exact_dedup.mark_duplicates(docs))
    assert {i: (r.keep_id, r.group_size) for i, r in found.items() if r.group_size > 1} == {
        1: (1, 2), 2: (1, 2), 3: (3, 2), 4: (3, 2), 10: (10, 2), 11: (10, 2)}
    assert found[1].text_sha256 == hashlib.sha256(b"one two three").hexdigest()
    kept = exact_dedup.drop_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 5, 6, 7, 8, 9, 10, 12]


def test_near_copies(docs):
    classes = {i: r.class_id for i, r in _by_id(near_dedup.near_duplicates(docs)).items()}
    assert classes == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 6, 8: 6, 9: 9, 10: 10, 11: 10, 12: 12}
    assert near_dedup.keep_one_of_each(docs).columns == docs.columns


def test_near_copies_by_weight(spark):
    cycle = "one two three four five six "
    docs = spark.createDataFrame([(1, cycle * 30), (2, cycle * 3), (3, cycle * 29), (4, STORY)], "doc_id long, text string")
    classes = lambda **settings: {i: r.class_id for i, r in _by_id(near_dedup.near_duplicates(docs, **settings)).items()}
    assert classes() == {1: 1, 2: 1, 3: 1, 4: 4}
    assert classes(weighted=True) == {1: 1, 2: 2, 3: 1, 4: 4}


def _check_passages(docs):
    found, seen = _by_id(repeated_passages.remove_repeats(docs)), set()
    for i, text in _text(docs).items():
        data = text.encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, string in enumerate(own) if string in seen for j in range(50)}
        seen.update(own)
        assert (found[i].n_removed, bytes(found[i].kept)) == (len(gone), bytes(b for k, b in enumerate(data) if k not in gone))


def test_repeated_passages(docs, monkeypatch):
    tables = docs.sparkSession.catalog.listTables
    before = len(tables())
    _check_passages(docs)
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 4000)  # more parts than the session shuffles into
    _check_passages(docs)
    assert len(tables()) == before


def test_passages_in_many_surroundings(spark):
    passages = [STORY[:130], STORY[300:365], "y" * 70]
    rows = [(i, f"{i * 7919 % 1000:09d}" * (i % 7) + passages[i % 3][i % 5 :] + f"{i * 104729 % 1000:08d}" * (i % 4) + passages[i % 2]) for i in range(150)]
    _check_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))


def test_token_table_and_counts_agree(docs, scratch_dir, spark):
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_table(docs, _tokenizer("byte_bpe_50k.json"), path, 2)
    table = _by_id(token_files.read_token_table(spark.read.parquet(path)))
    counts = _by_id(token_counts.token_counts(docs, _tokenizer("byte_bpe_50k.json")))
    start = 0
    for i in sorted(table):
        assert (table[i].start, table[i].n_tokens) == (start, counts[i].n_tokens + 1)
        start += table[i].n_tokens


def test_pieces_decode_to_their_texts(docs):
    model = _tokenizer("piece_bpe_32k.model")
    encoded = piece_codec.encode_pieces(docs, model)
    assert {r.doc_id: r.text for r in piece_codec.decode_pieces(encoded, model).collect()} == _text(docs)
    assert all(r.round_trip and len(r.ids) == len(r.begins) for r in encoded.collect())


def test_mix_meets_its_targets(docs):
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for i, text in _text(docs).items()}
    assert dict(zip(rows.doc_id, rows["size"])) == sizes and (rows.taken <= 2 * rows["size"]).all()
    sources = rows.groupby("source", dropna=False).agg({"target": "first", "taken": "sum"})
    assert abs(sources.target.sum() - 1.5 * sum(sizes.values())) < 1e-6
    assert ((sources.taken - sources.target).abs() <= 3 * mixing.BLOCK_WORDS).all()


def test_mix_keeps_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, STORY, "a"), (1, STORY, "a")], "doc_id long, text string, source string")
    assert {r.doc_id for r in mixing.mixed_documents(docs, share=2.0).collect()} == {None, 1}


def test_repetition_verdicts(docs, spark):
    assert _by_id(repetition.repetition_report(docs))[6].kept
    again = spark.createDataFrame([(1, STORY + "\n" + STORY), (2, None)], "doc_id long, text string")
    found = _by_id(repetition.repetition_report(again))
    assert (found[1].n_dup_lines, found[1].longest_repeat, found[1].kept, found[2].kept) == (1, 200, False, False)


def test_toxic_words_are_found_in_new_texts(spark):
    # Made-up insults, so that no real ones are needed.
    rows = [(i, f"{STORY[i * 5 : i * 5 + 300]} {'you grumblefrotz' if i % 4 == 0 else 'fine'} end", int(i % 4 == 0)) for i in range(120)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_from_labels(table.drop("toxic"), table.drop("text"))
    new = spark.createDataFrame([(1, "hello you grumblefrotz there"), (2, "hello there"), (3, None)], "doc_id long, text string")
    found = _by_id(toxicity.score_toxicity(new, model))
    assert found[1].score > 0.5 > 0.3 > found[2].score and found[3].score < 0.3
    assert [tuple(s) for s in found[1].spans][0][1] >= 22 and not found[2].spans
    assert [r.doc_id for r in toxicity.drop_toxic(new, model, 0.3).orderBy("doc_id").collect()] == [2, 3]


def test_model_scores_beat_counts_on_held_out_documents(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    held_out = language_model.score_documents(docs, F.col("doc_id") % 5 != 1).where("not learns")
    base, score = held_out.agg(F.sum("base_score"), F.sum("score")).first()
    assert base < score < 0


def test_network_learns_when_some_chunks_are_held_out(spark):
    held_out = spark.range(1, 5).orderBy(F.xxhash64("id")).first()["id"]
    docs = reduce(DataFrame.union, [spark.createDataFrame([(i, STORY)], "doc_id long, text string") for i in range(1, 5)])
    chunks = saved(language_model.make_chunks(docs, F.col("doc_id") != held_out).withColumn("chunk", F.col("doc_ids")[0]))
    assert chunks.count() == 4
    untrained = Network.fresh(np.full(TYPES, 1 / TYPES)).vector()
    train = lambda rows: language_model.train_network(rows, {"words": np.array([language_model.END])}).vector()
    assert (train(chunks) != untrained).any()
    assert (train(chunks.where(F.col("chunk") == held_out)) == untrained).all()


def test_chunks_lie_in_files_of_their_own(docs, scratch_dir, spark, monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(language_model, "new_run_dir", lambda *_: os.path.join(scratch_dir, "chunks"))
    language_model.score_documents(docs.coalesce(1), F.lit(True))
    in_file = spark.read.parquet(os.path.join(scratch_dir, "chunks")).groupBy(F.input_file_name()).count().collect()
    assert len(in_file) > 1 and {row["count"] for row in in_file} == {1}


def test_empty_table(docs, scratch_dir, spark):
    none = docs.limit(0)
    path = os.path.join(scratch_dir, "none")
    token_files.write_token_table(none, _tokenizer("byte_bpe_50k.json"), path, 2)
    for frame in (exact_dedup.mark_duplicates(none), near_dedup.near_duplicates(none), repeated_passages.remove_repeats(none),
                  token_files.read_token_table(spark.read.parquet(path)), mixing.mix_sources(none), repetition.repetition_report(none),
                  language_model.score_documents(none, F.lit(True)), piece_codec.encode_pieces(none, _tokenizer("piece_bpe_32k.model"))):
        assert frame.collect() == []


def test_pipeline_ends_with_spans(docs):
    rows = corpus_pipeline.encode(docs.sparkSession, docs, "").collect()
    assert rows and all(len(r.ids) == len(r.begins) == len(r.ends) for r in rows)


def test_pipeline_keeps_the_columns_between_its_stages(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and docs.count() > 500
