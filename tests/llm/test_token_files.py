import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm import token_files as t
from tests.llm.tables import write


def test_packed_ids_round_trip():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 59, 60, 61, t.BLOCK - 1, t.BLOCK, t.BLOCK + 1, 3 * t.BLOCK + 17):
        for top in (1, 2, 5, 16, 31, 60, 64):
            ids = rng.integers(0, 1 << 63, size, np.uint64, True) * np.uint64(2) >> rng.integers(64 - top, 64, size).astype(np.uint64)
            words, escapes, offsets = t.pack(ids)
            assert (t.unpack(words, escapes, offsets, size) == ids).all()
            assert escapes.size == (ids >= 1 << 60).sum() and (top > 5 or words.size <= size / 12 + size // t.BLOCK + 1)


def test_a_block_is_decoded_alone():
    ids = np.random.default_rng(2).integers(0, 1 << 62, 5 * t.BLOCK).astype(np.uint64) >> np.uint64(1) * np.arange(5 * t.BLOCK, dtype=np.uint64) % np.uint64(50)
    words, escapes, offsets = t.pack(ids)
    (first, first_escape), (last, last_escape) = offsets[2], offsets[4]
    found = t.unpack(words[first:last], escapes[first_escape:last_escape], offsets[2:4], 2 * t.BLOCK)
    assert (found == ids[2 * t.BLOCK:4 * t.BLOCK]).all()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(t.tokenizer_content())


def test_tokens_equal_the_library(library):
    rng, encode = random.Random(6), t.encoder(t.tokenizer_content())
    parts = ["a", "The", "'s", "12", "\u00e9", "!", " ", "  ", "\n", "\n\n", "\t", "\r", "\x0b", "\x1c", "\x85", "\xa0",
             "\u2003", "\u200b", "\u3000", "\u180e", "\u65e5\u672c", "\U0001f642", "<|endoftext|>", "<|", "word"]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 10)))
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_very_long_white_space(library):
    text = "\n" * 1_000_000 + "a"
    assert t.encoder(t.tokenizer_content())(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_files_hold_all_documents_in_order(spark, tmp_path, library):
    texts = ["Plain words, twice.", None, "", "Plain words, twice.", "<|endoftext|> x", "long " * 50_000, *[f"text {k}" for k in range(50)]]
    documents = [(7 * k % 61, text) for k, text in enumerate(texts)]
    root = write(spark, tmp_path, documents=documents)
    found = {r.doc_id: r for r in t.token_index(spark, root).collect()}
    start = 0
    for doc_id, text in sorted(documents):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        row = found.pop(doc_id)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert not found


def test_small_segments_repeated_and_missing_ids(spark, tmp_path, library):
    rows = [(None, "no id"), (None, "no id"), (3, "x"), (3, "y"), (1, "first words"), (9, "last")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    t.write_tokens(frame, f"{tmp_path}/t", segment_ids=3, file_segments=2)
    found = sorted(t.read_tokens(spark, f"{tmp_path}/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, None, 1, 3, 3, 9]
    together = [i for r in found for i in r.ids]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:k]) for k in range(6)] and len(together) == found[-1].start + found[-1].n_tokens
    assert sorted(library.decode(r.ids[:-1]) for r in found) == sorted(text for _, text in rows)
    t.write_tokens(frame.limit(0), f"{tmp_path}/none")
    assert t.read_tokens(spark, f"{tmp_path}/none").count() == 0
