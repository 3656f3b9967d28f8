"""Token ids, their coder, token files and packing: exact round trips and counts."""

import os
import random
import time
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from roadcast.llm.id_coder import LARGEST_ID, decode_ids, encode_ids
from roadcast.llm.packing import GROUPS, _long_pieces, pack_documents, plan_sequences
from roadcast.llm.queries import token_corpus
from roadcast.llm.token_files import read_token_files, write_token_files
from roadcast.llm.tokens import PieceEncoder, tokenizer_path

TEXTS = ["", None, "a", "It's  we'll\n\n x \t y  ", "½5 Ⅷ٣ 12ab_ c", "é—ß \x1c \x85　 z", "<|endoftext|> a", " " * 9,
         "word " * 3000, "日本語 text\r\n", "don't STOP'S '"]


def _ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_pieces_give_the_ids_of_whole_texts():
    assert PieceEncoder(tokenizer_path()).encode(TEXTS) == _ids(TEXTS)


def test_joined_words_give_the_ids_of_whole_texts(data_dir):
    texts = [r["text"] for r in pq.read_table(os.path.join(data_dir, "documents.parquet"), columns=["text"]).to_pylist()]
    assert PieceEncoder(tokenizer_path()).encode(texts) == _ids(texts)


def test_words_are_cut_only_where_the_tokenizer_cuts():
    draw = random.Random(3)
    parts = ["a", "The", "'s", "'", "'ll", " ", "  ", "\n", "\t", "\r\n", "12", ",", "(", "_", "é", "ß", "日", "の", "\u3000", "\xa0",
             "\u2009", "\x85", "…", "٣", "½", "\x1c", "\x00", "\x7f", "😀", "e\u0301", "д", "ÿ", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(20_000)]
    assert PieceEncoder(tokenizer_path()).encode(texts) == _ids(texts)


def test_other_tokenizers_get_whole_texts(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefix.json"))
    texts = ["one, two", "(three)"]
    want = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert PieceEncoder(str(tmp_path / "prefix.json")).encode(texts) == want


def test_known_words_cost_a_small_part_of_tokenising():
    # made-up words in random order
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(3, 10))) for _ in range(30_000)]
    texts = [" ".join(draw.choices(words, k=500)) for _ in range(400)]
    tokenizer, encoder = Tokenizer.from_file(tokenizer_path()), PieceEncoder(tokenizer_path())
    encoder.encode(texts)

    def seconds(encode):
        start = time.process_time()
        encode(texts)
        return time.process_time() - start

    assert 8 * min(seconds(encoder.encode) for _ in range(3)) < seconds(tokenizer.encode_batch_fast)


@pytest.mark.parametrize("make", [lambda r: [], lambda r: [LARGEST_ID] * 1500, lambda r: r.integers(0, 50257, 5000),
                                  lambda r: r.integers(0, 4, 70000), lambda r: np.repeat(r.integers(0, LARGEST_ID, 900), 5)])
def test_coder_round_trip(make):
    ids = np.array(make(np.random.default_rng(1)), np.uint32)
    coded = encode_ids(ids)
    assert (decode_ids(coded) == ids).all()
    if len(ids):
        blocks = -(-len(ids) // 1024)
        start = 16 + int.from_bytes(coded[8:16], "little")
        places = [20, start + 4 * blocks]  # the frequencies, a checksum
        if len(set(ids.tolist())) > 1:  # a single id can't be mistaken for another
            places.append(start + 8 * blocks + 1)  # the first coded word
        for place in places:
            damaged = bytearray(coded)
            damaged[place] ^= 64
            with pytest.raises(ValueError):
                decode_ids(bytes(damaged))
        with pytest.raises(ValueError):
            encode_ids(np.array([LARGEST_ID + 1]))


def test_coder_needs_less_room_than_zlib(data_dir):
    texts = pq.read_table(os.path.join(data_dir, "documents.parquet"), columns=["text"])["text"].to_pylist()
    ids = np.frombuffer(b"".join(PieceEncoder(tokenizer_path()).encode(texts)), "<u4")
    assert len(encode_ids(ids)) < len(zlib.compress(ids.astype("<u2").tobytes()))


def test_coder_predicts_from_all_blocks():
    # made-up ids that repeat after three blocks
    ids = np.tile(np.random.default_rng(5).integers(0, 1000, 3 * 1024), 40)
    coded = encode_ids(ids)
    assert (decode_ids(coded) == ids).all()
    assert len(coded) * 8 < len(ids)


def test_corpus_places_and_checksums(spark, data_dir):
    docs = pq.read_table(os.path.join(data_dir, "documents.parquet"), columns=["doc_id", "text"]).sort_by("doc_id")
    want, start = [], 0
    for doc, ids in zip(docs["doc_id"].to_pylist(), _ids(docs["text"].to_pylist())):
        ids += np.array([2], "<u4").tobytes()
        want.append((doc, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted(tuple(r) for r in token_corpus(spark, data_dir).collect()) == want


def test_token_files(spark, tmp_path):
    docs = spark.createDataFrame([(100 - k, t) for k, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)
    write_token_files(docs, str(tmp_path / "tokens"))
    found = {r.doc_id: (r.n_tokens, bytes(r.ids)) for r in read_token_files(spark, str(tmp_path / "tokens")).collect()}
    end = np.array([2], "<u4").tobytes()
    assert found == {100 - k: (len(i) // 4 + 1, i + end) for k, i in enumerate(_ids(TEXTS))}
    write_token_files(docs.limit(0), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_packing_places_every_token_once(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (None, "x"), (-2, "")], "doc_id long, text string"))
    rows = pack_documents(docs).collect()
    texts = docs.collect()
    ids = {d: i + bytes(4) for (d, _), i in zip(texts, _ids([t for _, t in texts]))}
    spans, got = {}, {}
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][4 * r.start:4 * (r.start + r.length)])
        spans.setdefault(r.sequence_id, []).append((r.offset, r.length))
        got[r.doc_id] = got.get(r.doc_id, 0) + r.length
    assert got == {d: len(i) // 4 for d, i in ids.items()}
    for parts in spans.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(spans) <= sum(got.values()) / 2048 * 1.02 + 1
    assert pack_documents(docs.limit(0)).count() == 0


def test_plan_keeps_all_pieces():
    counts = np.bincount(np.random.default_rng(3).integers(1, 2049, 30000), minlength=2049)
    plan, used = plan_sequences(counts, 2048), np.zeros_like(counts)
    for lengths, times in plan:
        assert sum(lengths) <= 2048
        np.add.at(used, list(lengths), times)
    assert (used == counts).all()
    assert sum(t for _, t in plan) <= 1.01 * (counts * np.arange(2049)).sum() / 2048 + 1


def test_most_long_pieces_keep_their_grouped_place():
    counts = np.bincount(np.random.default_rng(3).integers(1, 2049, 30000), minlength=2049)
    grouped, left = _long_pieces(counts, 2048, GROUPS)
    placed = counts - left
    assert placed.sum() == sum(len(lengths) * times for lengths, times in grouped)
    assert placed[257:2048].sum() > 0.6 * counts[257:2048].sum() and (left >= 0).all()
