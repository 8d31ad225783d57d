"""Encoding by pair trees against the tokenizers library, and back."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldflow.llm.chunks import read_bytes
from fieldflow.llm.pair_trees import PairTreeCodec, encode_and_decode, merge_word

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def codec():
    return PairTreeCodec(read_bytes(PATH))


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_mixed_texts_equal_the_library(library, codec):
    draw = np.random.default_rng(1)
    parts = ["a", "b", "aa", " ", "  ", "\n", "\t", "12", "é", "中", "\U0001f642", "'s", "'ll", "!", "..",
             "<|endoftext|>", "<|endof", " ", " the", "\x85", "x" * 90, "Ünder", "　"]
    texts = ["".join(draw.choice(parts, draw.integers(0, 14))) for _ in range(3000)]
    for text, packed in zip(texts, codec.encode(texts)):
        assert ids_of(packed) == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(packed) == text


def test_both_ways_to_merge_agree(codec):
    draw = np.random.default_rng(2)
    for size in (1, 2, 3, 17, 64):
        word = "".join(draw.choice(list("aeinorst"), size))
        one = merge_word([codec.of_byte[byte] for byte in word.encode()], codec.merges)
        assert ids_of(next(codec.encode([word]))) == one


def test_rows_of_a_table(spark, library):
    texts = ["", None, "a", "a", "ab" * 50_000, "One\n\n two  <|endoftext|> three "]
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)] + [(None, "x", "x")],
                                  "doc_id long, text string, ids string")
    found = {r.doc_id: r for r in encode_and_decode(table, PATH).collect()}
    assert len(found) == 7 and ids_of(found[None].ids) == library.encode("x").ids
    for i, text in enumerate(texts):
        assert ids_of(found[i].ids) == library.encode(text or "", add_special_tokens=False).ids
        assert found[i].decoded == (text or "")
    assert encode_and_decode(table.limit(0), PATH).count() == 0


def test_broken_characters_are_marked(codec, library):
    ids = [codec.of_byte[byte] for byte in b"\xe4\xb8 ok \xff"]
    assert codec.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)
