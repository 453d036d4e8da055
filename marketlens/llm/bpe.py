"""Byte-pair encoding of whole texts with a given vocabulary, and decoding.

Instead of merging pairs over and over, an Aho-Corasick automaton finds every vocabulary entry in a word in
one pass. The encoder then takes the longest entry at each position whose neighbour on the left it may
follow: a table says for two entries whether merging would ever leave them side by side. Where nothing
fits it steps back. The one sequence of compatible neighbours is what merging gives, so tokens are exact.
"""

from __future__ import annotations

import gc
import json
import os
import unicodedata
from array import array
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import read_table

END = "\n"  # marks a word's end inside the encoder; byte symbols never include it
CACHED_PIECES, CACHED_LENGTH = 500_000, 32  # how many pieces are remembered, and up to how many characters
OTHER_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python, symbols to the vocabulary's pattern


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class KnownTokens(dict):
    """Tokens (32-bit ids in a row) of the pieces of text met so far; others are encoded on first use.

    Emptied when full and closed to long pieces, so that it stays small whatever the texts.
    """

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        tokens = array("i", self.encode(piece)).tobytes()
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = tokens
        return tokens


class BytePairEncoder:
    """Encoder and decoder for a byte-level vocabulary with word ends, from its tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model, self.suffix = spec["model"], spec["model"].get("end_of_word_suffix") or ""
        self.symbols = str.maketrans({chr(b): s for b, s in byte_symbols().items()})
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                             or r"(?!)")
        names = {i: text for text, i in model["vocab"].items()} | {i: text for text, i in self.special.items()}
        self._set_decoding_table(names)
        self._set_encoding_tables(model)
        self.pieces = KnownTokens(self.encode_piece)

    def _set_decoding_table(self, names: dict[int, str]) -> None:
        """All entries' UTF-8 texts, each with a space behind, in one buffer, and where each starts."""
        texts = [(names[i] + " ").encode() if i in names else b"" for i in range(max(names) + 1)]
        self.offsets = np.cumsum([0, *map(len, texts)])
        self.buffer = np.frombuffer(b"".join(texts), np.uint8)

    def _set_encoding_tables(self, model: dict) -> None:
        def spelled(text: str) -> str:
            end = self.suffix and text.endswith(self.suffix) and text != self.suffix
            return text.removesuffix(self.suffix) + END if end else text

        vocabulary = {spelled(text): i for text, i in model["vocab"].items()}
        self.merged: dict[tuple[int, int], int] = {}  # pair -> rank of its merge, lower first
        self.rank, self.parts = {}, {}  # token -> rank of the merge that makes it, and the pair it merges
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            pair = vocabulary[spelled(left)], vocabulary[spelled(right)]
            token = vocabulary[spelled(left + right)]
            self.merged[pair] = rank
            if token not in self.rank:
                self.rank[token], self.parts[token] = rank, pair
        self.automaton = ahocorasick.Automaton()
        self.length, self.shorter = {}, {}  # token -> its length, and the longest entry that it starts with
        for text, token in vocabulary.items():
            self.automaton.add_word(text, (token, len(text)))
            self.length[token] = len(text)
            self.shorter[token] = next((vocabulary[text[:k]] for k in range(len(text) - 1, 0, -1)
                                        if text[:k] in vocabulary), None)
        self.automaton.make_automaton()
        self.compatible = lru_cache(1 << 18)(self._compatible)

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens side by side.

        Undo the later of the merges that made them, again and again: at no time may the two parts that
        touch have had a merge of their own that comes earlier. Of equal merges the left one is first.
        """
        bound = len(self.merged)
        while True:
            if self.merged.get((left, right), bound) < bound:
                return False
            left_rank, right_rank = self.rank.get(left, -1), self.rank.get(right, -1)
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                bound, left = left_rank, self.parts[left][1]
            else:
                bound, right = right_rank + 1, self.parts[right][0]

    def encode_word(self, word: str) -> list[int]:
        text = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.symbols) + END * bool(self.suffix)
        size = len(text)
        longest: list[int | None] = [None] * size + [0]
        for last, (token, length) in self.automaton.iter(text):
            longest[last + 1 - length] = token  # at one start, longer entries end later
        length_of, shorter, compatible = self.length, self.shorter, self.compatible
        chosen: list[int] = []
        at, token, left = 0, longest[0], None
        while at < size:
            while token is not None:
                end = at + length_of[token]
                if longest[end] is not None and (left is None or compatible(left, token)):
                    break
                token = shorter[token]
            if token is not None:
                chosen.append(token)
                at, left, token = end, token, longest[end]
            elif chosen:
                last = chosen.pop()
                at -= length_of[last]
                left, token = chosen[-1] if chosen else None, shorter[last]
            else:
                raise ValueError(f"the vocabulary can't spell {word!r}")
        return chosen

    def encode_piece(self, piece: str) -> list[int]:
        return [token for word in self.pattern.findall(piece) for token in self.encode_word(word)]

    def _plain(self, text: str) -> bytes:
        """Tokens of a text without special tokens, normalised and in lower case (a final sigma like any other)."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        pieces = [text] if any(map(text.__contains__, OTHER_SEPARATORS)) else text.split()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; special tokens' strings become those tokens. Null and empty: no tokens."""
        text = text or ""
        found, start = [], 0
        for match in self.special_pattern.finditer(text) if any(map(text.__contains__, self.special)) else ():
            found += [self._plain(text[start:match.start()]), array("i", [self.special[match[0]]]).tobytes()]
            start = match.end()
        found.append(self._plain(text[start:] if start else text))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts with spaces between; ids outside the vocabulary are left out."""
        ids = np.asarray(ids, np.int64)
        ids = ids[(ids >= 0) & (ids < self.offsets.size - 1)]
        lengths = self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(lengths)
        places = np.repeat(self.offsets[ids] - ends + lengths, lengths) + np.arange(ends[-1] if ends.size else 0)
        return self.buffer[places].tobytes()[:-1].decode()


@lru_cache(2)
def encoder(content: str) -> BytePairEncoder:
    """The encoder of a tokenizer file, built once in each Python process."""
    built = BytePairEncoder(content)
    gc.freeze()  # its tables stay, so the garbage collector needn't walk through them again and again
    return built


def tokenizer_content(path: str | None = None) -> str:
    """The tokenizer file at ``path``; by default the word vocabulary in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoded(text: Column, content: str) -> Column:
    """Token ids of each text."""
    shared = SparkSession.active().sparkContext.broadcast(content)
    return F.pandas_udf(lambda texts: texts.map(lambda t: encoder(shared.value).encode(t)), "array<int>")(text)


def decoded(ids: Column, content: str) -> Column:
    """The text of each array of token ids; null for null."""
    shared = SparkSession.active().sparkContext.broadcast(content)
    return F.pandas_udf(lambda rows: rows.map(lambda r: encoder(shared.value).decode(r), na_action="ignore"), "string")(ids)


def tokenized(text: Column, content: str) -> Column:
    """``token_ids`` of each text, with the length and SHA-256 digest of the text that they decode to, as a struct."""
    shared = SparkSession.active().sparkContext.broadcast(content)

    def tokens(text: str | None) -> tuple[np.ndarray, int, str]:
        ids = encoder(shared.value).encode(text)
        decoded_text = encoder(shared.value).decode(ids)
        return ids, len(decoded_text), sha256(decoded_text.encode()).hexdigest()

    names = ["token_ids", "decoded_chars", "decoded_sha256"]
    return F.pandas_udf(lambda texts: pd.DataFrame([tokens(t) for t in texts], columns=names),
                        "struct<token_ids: array<int>, decoded_chars: int, decoded_sha256: string>")(text)


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of every document, and SHA-256 digests of its ids and of the text decoded from them.

    Null and empty texts have no tokens; repeated rows are encoded each, and an empty table gives no rows.
    """
    shared = spark.sparkContext.broadcast(tokenizer_content(tokenizer))

    @F.pandas_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([digest(encoder(shared.value), t) for t in texts],
                            columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, root, "documents").select("doc_id", digests("text").alias("d")).select("doc_id", "d.*")


def digest(tokenizer: BytePairEncoder, text: str | None) -> tuple[int, str, str]:
    ids = tokenizer.encode(text)
    return len(ids), sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(), \
        sha256(tokenizer.decode(ids).encode()).hexdigest()
