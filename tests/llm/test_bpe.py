"""BPE encoding against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from feederline.llm import bpe, queries
from tests.llm.rows import DOCS, odd_documents

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no tokenizer files")


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(FILE)


def ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_random_strings_get_the_librarys_tokens(encoder, library):
    # made-up strings: accents to compose, odd white space, contractions, special tokens, any code point
    rng = random.Random(1)
    parts = [*map(chr, range(0x250)), *map(chr, range(0x300, 0x345)), " ", "　", "\x1c", "̸", "각", "🇩🇪",
             "<|endoftext|>", "<|STARTOFTEXT|>", "'s", "it's.", "'ll", " ", " ", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    texts += ["".join(chr(rng.randrange(0xE000, 0x110000)) for _ in range(20)) for _ in range(300)]
    strings = encoder.vocabulary()
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        assert ids(encoder.encode(text)) == expected, text
        assert " ".join(strings[i] for i in expected) == library.decode(expected, skip_special_tokens=False)


def test_a_very_long_word(encoder, library):
    word = "".join(random.Random(2).choices("abcdefghij", k=50_000))
    assert ids(encoder.encode(word)) == library.encode(word, add_special_tokens=False).ids


def test_pieces_forgotten_when_too_many_give_the_same_tokens(encoder, monkeypatch):
    text = " ".join(f"word{i % 50} x{i}." for i in range(500))
    expected = encoder.encode(text)
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 10)
    encoder.clear()
    assert encoder.encode(text) == expected


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        bpe.Encoder(FILE.replace("word_bpe_49k", "byte_bpe_50k"))


def test_encoded_documents(spark, tmp_path, library):
    rows = odd_documents()
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.encoded_documents(spark, str(tmp_path), FILE)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    expected = []
    for doc_id, text, *_ in rows:
        tokens = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(tokens, skip_special_tokens=False)
        expected.append((doc_id, len(tokens), hashlib.sha256(np.array(tokens, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    empty = spark.createDataFrame([], DOCS)
    assert bpe.encode_texts(empty, bpe.Encoder(FILE)).count() == 0
