"""Byte-pair encoding and token shards, against the libraries that define their results."""

import os
import random
import zlib

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from strata.llm.byte_pairs import RANK_FILE, EncodedText, encode_documents, load_byte_pairs, token_digests
from strata.llm.corpus import tokenizer_file
from strata.llm.token_store import TOKENIZER_FILE, Grammar, PieceEncoder, Shard, read_token_index, write_token_shards

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LETTERS = "aaab eE's'tll rev12 \n\t\x1c\x85　 é漢😀_-='\"<|endoftext|>ABC"
ODD_ROWS = [(1, "The quick brown fox"), (1, "The quick brown fox"), (2, None), (3, ""), (None, "it's"), (5, "ab" * 40_000), (4, "<|endoftext|> \n\n x")]


def some_text(rng, longest=30):
    return "".join(rng.choice(LETTERS) for _ in range(rng.randint(0, longest)))


def reference():
    return tiktoken.Encoding("reference", pat_str=SPLIT, mergeable_ranks=load_byte_pairs(tokenizer_file(RANK_FILE)).ranks, special_tokens={})


def test_encoding_equals_the_reference_and_decodes_to_the_text():
    vocabulary, expected, rng = load_byte_pairs(tokenizer_file(RANK_FILE)), reference(), random.Random(1)
    for _ in range(3000):
        text = some_text(rng)
        ids = vocabulary.encode(text)
        assert ids.tolist() == expected.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_edited_texts_stay_encoded():
    vocabulary, expected, rng = load_byte_pairs(tokenizer_file(RANK_FILE)), reference(), random.Random(2)
    for _ in range(500):
        text = EncodedText(vocabulary, some_text(rng))
        for _ in range(4):
            start = rng.randint(0, len(text.text))
            text.replace(start, rng.randint(start, min(len(text.text), start + 4)), some_text(rng, 6))
            text.append(some_text(rng, 3))
            assert text.tokens == expected.encode_ordinary(text.text)


def test_documents_with_odd_rows_are_encoded_whole(spark):
    frame = spark.createDataFrame([(*row, "clash") for row in ODD_ROWS], "doc_id long, text string, token_ids string")
    got = {r.doc_id: r.token_ids for r in encode_documents(frame, tokenizer_file(RANK_FILE)).collect()}
    assert got == {i: reference().encode_ordinary(t or "") for i, t in ODD_ROWS}
    assert token_digests(frame, tokenizer_file(RANK_FILE)).count() == len(ODD_ROWS)
    assert token_digests(frame.limit(0), tokenizer_file(RANK_FILE)).count() == 0


def test_grammars_expand_to_any_range_of_ids():
    rng = np.random.default_rng(3)
    for _ in range(200):
        ids = rng.integers(0, rng.integers(1, 9), rng.integers(0, 300))
        shard = Shard.from_bytes(Shard(np.array([len(ids)]), Grammar.of(ids, least=2)).to_bytes())
        start = int(rng.integers(0, len(ids) + 1))
        end = int(rng.integers(start, len(ids) + 1))
        assert shard.ids().tolist() == ids.tolist() and shard.ids(start, end).tolist() == ids[start:end].tolist()


def test_pairs_used_forty_times_are_replaced():
    ids = np.arange(4000, dtype=np.uint32)
    ids[::100], ids[1::100] = 5000, 5001
    grammar = Grammar.of(ids)
    assert len(grammar.rules) == 1 and len(grammar.symbols) == 3960
    assert (grammar.expand(grammar.symbols) == ids).all()


def test_texts_encoded_together_equal_the_tokenizer():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    rng, tokenizer = random.Random(4), Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    for remembered in (0, 1000, 1 << 20):
        encoder = PieceEncoder(tokenizer_file(TOKENIZER_FILE), remembered)
        for _ in range(300):
            texts = [some_text(rng) for _ in range(rng.randint(1, 12))]
            expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
            assert [ids.tolist() for ids in encoder.encode(texts)] == expected


def test_new_words_reach_the_tokenizer_together_and_once():
    encoder, given = PieceEncoder(tokenizer_file(TOKENIZER_FILE)), []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, encoder._tokenizer = encoder._tokenizer, Recorder()
    text = " ".join(f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst")
    first, second = encoder.encode([text]), encoder.encode([f"{text} {text}"])
    assert len(given) <= 3 and sum(map(len, given)) <= len(text) + 4
    assert second[0][: len(first[0])].tolist() == first[0].tolist()


def test_index_read_from_shards_matches_the_tokenizer(spark, tmp_path):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    write_token_shards(spark.createDataFrame(ODD_ROWS, "doc_id long, text string"), str(tmp_path / "t"), tokenizer_file(TOKENIZER_FILE), shard_ids=5)
    got = sorted(map(tuple, read_token_index(spark, str(tmp_path / "t")).collect()), key=lambda r: r[1])
    expected, start = [], 0
    for doc_id, text in sorted(ODD_ROWS, key=lambda r: -1 if r[0] is None else r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert got == expected


def test_an_empty_corpus_has_an_empty_index(spark, tmp_path):
    write_token_shards(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), tokenizer_file(TOKENIZER_FILE))
    assert read_token_index(spark, str(tmp_path / "t")).count() == 0
