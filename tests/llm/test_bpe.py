import random
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from marketlens.llm import bpe
from tests.llm.tables import write

PIECES = ["a", "A", "the", "th", "'s", "'RE", "12", "٣", "é", "é", "İ", "ß", "Σ", "ς",
          " ", "\t", "\n", " ", "\x1c", "\x85", "　", "日本", "\U0001f642", "<|endoftext|>", "<|", "|>",
          "<|startoftext|>", "!!", "...", "​", "_", "ﬁ", "aaaa", "\0", "﻿", "zzzz", "ing"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(bpe.tokenizer_content())


def test_tokens_equal_the_library(library):
    rng, encoder = random.Random(3), bpe.encoder(bpe.tokenizer_content())
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randint(0, 12)))
        expected = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == expected, text
        assert encoder.decode(expected) == library.decode(expected, skip_special_tokens=False)


def test_digests_of_documents(spark, tmp_path, library):
    texts = [None, "", "Plain words, twice.", "Plain words, twice.", "long " * 50_000, "x" * 3000]
    rows = bpe.token_digests(spark, write(spark, tmp_path, documents=list(enumerate(texts)))).collect()
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids) and row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert len(rows) == len(texts)
    empty = write(spark, tmp_path / "empty", documents=[])
    assert bpe.token_digests(spark, empty).count() == 0


def test_columns_encode_and_decode(spark):
    content = bpe.tokenizer_content()
    frame = spark.createDataFrame([("Some words",), (None,)], "text string")
    ids = frame.select(bpe.encoded(frame.text, content).alias("ids"))
    assert [r.t for r in ids.select(bpe.decoded(ids.ids, content).alias("t")).collect()] == ["some</w> words</w>", ""]
