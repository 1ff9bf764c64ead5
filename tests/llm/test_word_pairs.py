"""Encoding of lower-cased words, against the library that defines its results; all texts are made up for the test."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from strata.llm.corpus import tokenizer_file
from strata.llm.word_pairs import TOKENIZER_FILE, MergeTree, encode_words, load_word_pairs, word_token_digests

LETTERS = "aaabESst'll ve re12½ \n\t\x1c\x85̧́e 　éÅΣσİ한漢😀_-='\"ABC"
ODD_ROWS = [(1, "The quick  FOX's"), (1, "The quick  FOX's"), (2, None), (3, ""), (None, "it's"), (4, " \n "), (5, "ab" * 40_000), (6, "a<|endoftext|>b <|EndOfText|>")]


def reference():
    return Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))


def test_words_equal_the_reference_and_decode_alike():
    vocabulary, expected, rng = load_word_pairs(tokenizer_file(TOKENIZER_FILE)), reference(), random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choice(LETTERS) for _ in range(rng.randint(0, 25))) + rng.choice(["", "", "<|endoftext|>s"])
        ids = expected.encode(text, add_special_tokens=False).ids
        assert vocabulary.encode(text).tolist() == ids
        assert vocabulary.decode(pa.array([ids, None, []], pa.list_(pa.int32()))).to_pylist() == [expected.decode(ids, skip_special_tokens=False), "", ""]


def test_the_root_of_the_tree_is_always_the_least_leaf():
    rng = random.Random(2)
    for size in range(1, 40):
        leaves = [rng.randrange(1000) for _ in range(size)]
        tree = MergeTree(list(leaves))
        for _ in range(30):
            place = rng.randrange(size)
            leaves[place] = rng.randrange(1000)
            tree.put(place, leaves[place])
            assert tree.least == min(leaves)


def test_documents_with_odd_rows_are_encoded_whole(spark):
    frame = spark.createDataFrame([(*row, "clash", "clash") for row in ODD_ROWS], "doc_id long, text string, token_ids string, decoded string")
    got = {r.doc_id: r.token_ids for r in encode_words(frame, tokenizer_file(TOKENIZER_FILE)).collect()}
    assert got == {i: reference().encode(t or "", add_special_tokens=False).ids for i, t in ODD_ROWS}
    assert word_token_digests(frame, tokenizer_file(TOKENIZER_FILE)).count() == len(ODD_ROWS)
    assert word_token_digests(frame.limit(0), tokenizer_file(TOKENIZER_FILE)).count() == 0
