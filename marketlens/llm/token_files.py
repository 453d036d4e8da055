r"""Token ids of documents in binary files, several to a 64-bit word.

A file is a row of little-endian 64-bit words and consists of segments. Ids are coded word by word: the top
four bits (the selector) say how many ids the other sixty hold and how wide each is. An id too wide for sixty
bits is an escape: its word is empty and the id itself stands, whole, in a list behind the words. Every
``BLOCK`` ids start a new word, and a segment lists where each block's words and escapes start, so one block
can be decoded alone and all words of equal selector are decoded at once.

A segment holds the counts in ``HEADER``, the documents' ids and lengths, the offsets of its blocks, its
words and its escapes, and ends with ``CLOSING``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from marketlens.llm.bpe import byte_symbols
from marketlens.llm.corpus import read_table
from marketlens.session import new_work_dir

WIDTHS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])  # bits of an id by selector; 0 is an escape
COUNTS = np.array([1, *(60 // WIDTHS[1:])])  # ids in a word by selector
LIMITS = np.uint64(1) << WIDTHS[1:].astype(np.uint64)
BLOCK = 4096
ROOM = BLOCK + 60  # a block and the places behind it that its last word may reach
HEADER = ("magic", "part", "before", "documents", "ids", "words", "escapes")
MAGIC = int.from_bytes(b"TOKENS8B", "little")
CLOSING = "\nTOKENS\n"
NO_ID = -(1 << 63)  # stands for a null document id
# How byte-level vocabularies split a text before merging.
WORDS = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and escapes that hold ``ids`` (unsigned), and how many of both stand before each block.

    Each word takes as many of the next ids as fit.
    """
    blocks = -(-ids.size // BLOCK)
    rows = np.zeros((blocks, ROOM), np.uint64)
    rows[:, :BLOCK] = np.concatenate([ids, np.zeros(-ids.size % BLOCK, np.uint64)]).reshape(blocks, BLOCK)
    values = rows.reshape(-1)
    widest = np.searchsorted(LIMITS, values, side="right").astype(np.uint8)  # for one id, then for more
    chosen = np.where(widest < LIMITS.size, LIMITS.size, 0).astype(np.uint8)
    held = 1
    for selector in range(LIMITS.size - 1, 0, -1):
        more = int(COUNTS[selector])
        widest = np.maximum(widest[:widest.size - more + held], widest[more - held:])
        np.copyto(chosen[:widest.size], np.uint8(selector), where=widest < selector)
        held = more
    steps, starts, firsts = COUNTS[chosen].tolist(), [], [0]
    for block in range(blocks):
        at, end = block * ROOM, block * ROOM + min(BLOCK, ids.size - block * BLOCK)
        while at < end:
            starts.append(at)
            at += steps[at]
        firsts.append(len(starts))
    starts = np.array(starts, np.int64)
    selectors = chosen[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors[selectors > 0]):
        of, places = selectors == selector, np.arange(COUNTS[selector])
        shifts = (places * WIDTHS[selector]).astype(np.uint64)
        words[of] |= np.bitwise_or.reduce(values[starts[of, None] + places] << shifts, axis=1)
    escaped = np.concatenate([[0], np.cumsum(selectors == 0)])
    return words, values[starts[selectors == 0]], np.column_stack([firsts, escaped[firsts]])[:-1]


def unpack(words: np.ndarray, escapes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` ids that ``pack`` coded; any run of whole blocks can be given with its own part of each list."""
    if not size:
        return np.zeros(0, np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    firsts = (offsets[:, 0] - offsets[0, 0]).astype(np.int64)
    blocks = np.repeat(np.arange(firsts.size), np.diff(np.append(firsts, words.size)))
    starts += blocks * ROOM - starts[firsts][blocks]
    values = np.zeros(firsts.size * ROOM, np.uint64)
    values[starts[selectors == 0]] = escapes
    for selector in np.unique(selectors[selectors > 0]):
        of, places = selectors == selector, np.arange(COUNTS[selector])
        shifts, mask = (places * WIDTHS[selector]).astype(np.uint64), LIMITS[selector - 1] - np.uint64(1)
        values[starts[of, None] + places] = words[of, None] >> shifts & mask
    return values.reshape(-1, ROOM)[:, :BLOCK].reshape(-1)[:size]


def segment(part: int, before: int, documents: list[int], ids: list[np.ndarray]) -> bytes:
    """The bytes of a segment, but for what closes it. ``before`` counts the ids of the same part before it."""
    lengths = np.array([len(i) for i in ids], np.uint64)
    together = np.concatenate(ids).astype(np.uint64)
    words, escapes, offsets = pack(together)
    counts = np.array([MAGIC, part, before, len(documents), together.size, words.size, escapes.size], np.uint64)
    return np.concatenate([counts, np.array(documents, np.int64).view(np.uint64), lengths,
                           offsets.astype(np.uint64).reshape(-1), words, escapes]).astype("<u8").tobytes()


def segments_in(content: bytes) -> Iterator[tuple[dict[str, int], np.ndarray]]:
    """The counts and the rest of each segment of a file."""
    rest = np.frombuffer(content, "<u8")
    while rest.size:
        header = dict(zip(HEADER, rest[:len(HEADER)].tolist()))
        if header["magic"] != MAGIC:
            raise ValueError("not a file of packed token ids")
        blocks = -(-header["ids"] // BLOCK)
        end = len(HEADER) + 2 * header["documents"] + 2 * blocks + header["words"] + header["escapes"]
        yield header, rest[len(HEADER):end]
        rest = rest[end + len(CLOSING) // 8:]


def documents_in(content: bytes) -> Iterator[tuple[int | None, int, int, np.ndarray]]:
    """Each document of a file: its id, the part it was written in, the ids before it in that part, its ids."""
    for header, rest in segments_in(content):
        blocks = -(-header["ids"] // BLOCK)
        names, lengths, offsets, words, escapes = np.split(
            rest, np.cumsum([header["documents"], header["documents"], 2 * blocks, header["words"]]))
        ids = unpack(words, escapes, offsets.reshape(-1, 2), header["ids"])
        ends = np.cumsum(lengths.astype(np.int64)).tolist()
        for name, start, end in zip(names.view(np.int64).tolist(), [0, *ends], ends):
            yield None if name == NO_ID else name, header["part"], header["before"] + start, ids[start:end]


def tokenizer_content(path: str | None = None) -> str:
    """The tokenizer file at ``path``; by default the byte-level vocabulary in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(2)
def byte_encoding(content: str) -> Encoding:
    """Encoder and decoder, built once in each Python process, for the byte-level tokenizer file ``content``, whose ids must rise with the order of merges."""
    spec = json.loads(content)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    symbols = {symbol: byte for byte, symbol in byte_symbols().items()}
    ranks = {bytes(map(symbols.__getitem__, token)): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    merged = [ranks[bytes(symbols[c] for part in pair for c in part)]
              for pair in (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])]
    if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
        raise ValueError("only plain byte-level vocabularies in the order of their merges are supported")
    return Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def encoder(content: str, special: bool = True) -> Callable[[str], np.ndarray]:
    """A function that gives the token ids of a whole text, in which special tokens' strings may be ordinary text."""
    encoding = byte_encoding(content)
    rules = {"allowed_special": "all"} if special else {"disallowed_special": ()}

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, **rules)
        except ValueError:  # white space too long for its pattern; the library is slower but takes any
            library = Tokenizer.from_str(content)
            library.encode_special_tokens = not special
            return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def write_tokens(documents: DataFrame, path: str, tokenizer: str | None = None, end: int = 0,
                 segment_ids: int = 1 << 20, file_segments: int = 16) -> None:
    """Write the token ids of ``documents`` (``doc_id``, ``text``) under ``path``, in ascending order of ``doc_id``.

    ``tokenizer`` is the content of a byte-level tokenizer file. Each text, whole, is followed by the id ``end``, which
    is all that null and empty texts have. Null document ids come first, and different texts under one id in
    an order of their own. A segment is closed once it has ``segment_ids`` ids (a longer text has one to
    itself), and a file once it has ``file_segments`` segments.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_content())

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, before = encoder(shared.value), TaskContext.get().partitionId(), 0
        names, ids, size = [], [], 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].astype("Int64").fillna(NO_ID), batch["text"]):
                names.append(name)
                ids.append(np.append(encode(text or ""), np.uint32(end)))
                size += ids[-1].size
                if size >= segment_ids:
                    yield pd.DataFrame({"segment": [segment(part, before, names, ids)]})
                    names, ids, size, before = [], [], 0, before + size
        if names:
            yield pd.DataFrame({"segment": [segment(part, before, names, ids)]})

    order = ["doc_id", F.xxhash64("text")]
    (documents.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInPandas(segments, "segment binary").select(F.col("segment").cast("string"))
     .write.option("lineSep", CLOSING).option("maxRecordsPerFile", file_segments).text(path))


def read_tokens(spark: SparkSession, path: str, schema: str = "ids array<long>",
                describe: Callable[[np.ndarray], object] = lambda ids: ids.astype(np.int64)) -> DataFrame:
    """``doc_id``, ``start`` (the ids of all documents before it), ``n_tokens`` and the ids of the documents under ``path``.

    ``describe`` may turn the ids into something smaller before they leave the task; ``schema`` names and types it.
    """
    files = spark.read.format("binaryFile").load(path).select("content").where("length(content) > 0")
    column = schema.split()[0]

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(header["part"], header["ids"]) for c in batch["content"] for header, _ in segments_in(c)]
            yield pd.DataFrame(found, columns=["part", "ids"])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [(name, part, place, len(ids), describe(ids)) for name, part, place, ids in documents_in(content)]
                yield pd.DataFrame(rows, columns=["doc_id", "part", "place", "n_tokens", column]).astype({"doc_id": "Int64"})

    parts = files.mapInPandas(sizes, "part long, ids long").groupBy("part").agg(F.sum("ids").alias("ids"))
    behind = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part written
    starts = parts.select("part", F.coalesce(F.sum("ids").over(behind), F.lit(0)).alias("first"))
    rows = files.mapInPandas(parse, f"doc_id long, part long, place long, n_tokens long, {schema}")
    return rows.join(starts, "part").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", column)


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the tokens of every document in a fresh work folder; where each starts, its length and checksum, as read back.

    The checksum is the CRC-32 of the ids as little-endian 32-bit numbers. An empty table gives no rows.
    """
    path = f"{new_work_dir(spark, 'tokens')}/files"
    write_tokens(read_table(spark, root, "documents"), path)
    return read_tokens(spark, path, "ids_crc32 long", lambda ids: crc32(ids.astype("<u4").tobytes()))
