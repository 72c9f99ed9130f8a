"""Per-task helpers against brute force; they need no session."""

import itertools
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import mixing, near_dedup, piece_codec, recurrent, repeated_passages, repetition, token_counts, token_files, toxicity
from quarry.llm import tokenizer_units as units
from quarry.llm.text_arrays import utf8_bytes, word_spans

# Made-up texts with odd spaces, marks, scripts and special strings.
ODD = ["", "  ", "a  b", " a b", "a b ", "a \n b", "x▁y z▁ q", "▁", "<|endoftext|> hi <|endoftext|>there", "a\xa0 b",
       "don't  we'll 12 345,67", "\x00a b\x00 \x1c c \x85 d", "é ü 漢字 😀 😀😀 ok", "z" * 3000, "ab " * 900, "\n\n a <s> </s>"]


def _file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_words_are_runs_without_ascii_space():
    data, offsets = utf8_bytes(pa.array([*ODD, None]))
    starts, ends, first = word_spans(data, offsets)
    for k, text in enumerate([*ODD, ""]):
        found = [bytes(data[a:b]).decode() for a, b in zip(starts[first[k]:first[k + 1]], ends[first[k]:first[k + 1]])]
        assert found == re.findall(r"[^\x20\x09-\x0D]+", text)


def test_units_encode_as_the_libraries_do():
    byte, piece = _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")
    library = units.byte_tokenizer(byte), units.piece_processor(piece)
    for encoder, whole in ((units.byte_encoder(byte), lambda t: library[0].encode(t, add_special_tokens=False).ids),
                           (units.piece_encoder(piece), library[1].encode)):
        ids, at = encoder.encode(ODD)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [whole(text) for text in ODD]
        assert encoder.lengths(ODD).tolist() == np.diff(at).tolist()


@pytest.mark.parametrize("name, build", [("byte_bpe_50k.json", token_counts.byte_offsets), ("piece_bpe_32k.model", token_counts.piece_offsets)])
def test_chunks_splice_to_the_whole_encoding(name, build):
    encode = build(_file(name))
    for text in [*ODD, "one two, three " * 200 + "x" * 900 + " y " + "  " * 300 + "end"]:
        parts = list(token_counts.encode_in_chunks(text, encode, 200, 10))
        assert np.concatenate(parts).tolist() == encode(text)[0].tolist()


def test_piece_spans_are_those_of_the_library():
    codec = piece_codec.PieceCodec(_file("piece_bpe_32k.model"))
    for text in ODD:
        ids, _ = codec.encode([text])
        begins, ends = codec.spans(text, ids)
        for piece, begin, end in zip(codec.processor.encode(text, return_type="proto").pieces, begins, ends):
            assert piece.piece.startswith("<0x") or (piece.begin, piece.end) == (begin, end)


def test_compiled_character_map_normalises_as_the_library_does():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2
    library = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=True, remove_extra_whitespaces=False, escape_whitespaces=False)
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    own = piece_codec.Normaliser(piece_codec.CharacterMap(spec.precompiled_charsmap), True, False)
    for text in [*ODD, "ﬁne Ａ１ ㍿ é Å ½"]:
        assert own.align(text)[0] == library.normalize(text).encode().replace("▁".encode(), b" ")


@pytest.mark.parametrize("ids", [[], [5], [7] * 300, [0, 2**32 - 1] * 100, list(range(1000))])
def test_packed_ids_round_trip(ids):
    ids = np.array(ids, np.uint32)
    packed = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(packed) == ids).all()
    assert (token_files.unpack_ids(packed, 100, 260) == ids[100:260]).all()


def test_apportionment_gives_each_seat_to_the_highest_quotient():
    targets = np.array([530.0, 240, 130, 0, 99, 1])
    plain = np.zeros(6, int)
    for seats in range(1, 120):
        plain[np.argmax(targets / (2 * plain + 1))] += 1
        assert mixing.apportion(targets, seats).tolist() == plain.tolist()


def test_repeats_within_a_text():
    texts = ["a b c d e f g h i j k x a b c d e f g h i j k", "a a a a a a a a a a a a a a", "one two three", ""]
    data, offsets = utf8_bytes(pa.array(texts))
    starts, ends, first = word_spans(data, offsets)
    text_of = np.repeat(np.arange(4), np.diff(first))
    words = np.array([hash((t, bytes(data[a:b]))) & (2**63 - 1) for t, a, b in zip(text_of, starts, ends)], np.uint64)
    lengths = repetition.repeat_lengths(words, text_of, np.ones(len(words), bool))
    assert lengths[0] == 11 and lengths[11] == 0 and lengths[first[1]] == 13 and lengths[first[2]:].sum() == 0


def test_marginals_equal_those_of_all_labellings():
    rng = np.random.default_rng(0)
    emission, moves, heads = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([1, 0, 0, 0, 1, 0, 0], bool)
    total, toxic = 0, np.zeros(7)
    for y in itertools.product((0, 1), repeat=7):
        weight = np.exp(sum(emission[i] * y[i] + moves[0 if heads[i] else y[i - 1], y[i]] for i in range(7)))
        total, toxic = total + weight, toxic + weight * np.array(y)
    assert np.allclose(toxicity.marginals(emission, heads, moves)[0], toxic / total)


def test_signatures_agree_by_weighted_similarity():
    rng = np.random.default_rng(1)
    elements, weights = rng.integers(1, 2**63, 300, dtype=np.uint64), rng.integers(1, 9, 300).astype(float)
    a, b = near_dedup.dart_signatures(np.tile(elements, 2), np.concatenate((weights, np.roll(weights, 1))), np.array([0, 300, 600]), 4000)
    similarity = np.minimum(weights, np.roll(weights, 1)).sum() / np.maximum(weights, np.roll(weights, 1)).sum()
    assert abs((a == b).mean() - similarity) < 0.03


def test_network_learns_and_sums_to_one():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 60, 400)
    types = np.repeat(rng.integers(0, 4, 400), lengths) * 128 + rng.integers(0, 9, lengths.sum())
    network = recurrent.Network.fresh(np.bincount(types, minlength=recurrent.TYPES) / len(types))
    before = network.log_probabilities(types, lengths).mean()
    for _ in range(5):
        network.learn(types, lengths)
    assert network.log_probabilities(types, lengths).mean() > before + 0.5
    last = [network.log_probabilities(np.array([*types[:5], t]), np.array([6]))[-1] for t in range(recurrent.TYPES)]
    assert abs(np.exp(last).sum() - 1) < 1e-4


def test_every_shared_string_has_the_same_anchor():
    rng = np.random.default_rng(3)
    shared = bytes(rng.integers(97, 123, 50, dtype=np.uint8))
    seen = Counter()
    for _ in range(20):
        text = bytes(rng.integers(97, 123, 80, dtype=np.uint8)) + shared + bytes(rng.integers(97, 123, 70, dtype=np.uint8))
        at, grams, *_ = repeated_passages.find_anchors(np.frombuffer(text, np.uint8), np.array([0, 200]))
        seen.update(set(grams[(at >= 80) & (at <= 114)].tolist()))
    assert max(seen.values()) == 20


def test_an_anchor_asks_for_few_of_its_surroundings():
    rng = np.random.default_rng(4)
    letters = lambda size: bytes(rng.integers(97, 123, size, dtype=np.uint8))
    shared = letters(60)
    data = np.frombuffer(b"".join(letters(70) + shared + letters(70) for _ in range(500)), np.uint8)
    _, grams, *_, code = repeated_passages._chunk_anchors(np.arange(500), data, np.arange(501) * 200, 3)
    held = Counter(grams.tolist())
    asked = Counter(grams[code == repeated_passages.ASK].tolist())
    assert max(held.values()) >= 500 and max(asked.values()) == repeated_passages.SURROUNDINGS
