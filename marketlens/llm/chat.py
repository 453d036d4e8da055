"""Chat training sequences that hold shared first turns once.

Conversations are sorted by their turns, so those that begin alike are neighbours, and read in that order
they walk a prefix tree depth first. Each task writes its stretch of the walk: a turn that the conversation
before already has is not written again. A sequence is a row with the tokens of its turns in that order and,
for every turn, its parent, the position its first token has in its own conversation (positions go on
from the parent) and the earlier spans of tokens that it may attend to, which are its ancestors'. A tree larger than
a sequence goes on in the next one, which repeats only the turns above the place of the cut. A turn's text and the
marks around it are encoded apart, so what is learned from begins and ends with a token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.token_files import byte_encoding, encoder, tokenizer_content

# What opens and closes a turn's text. A turn of any other role names it in a marker of its own.
TEMPLATE = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER = ("<<ROLE>>", "<</ROLE>>")
CONTROL = regex.compile(r"(?|(<)(\\*)(/?s>|</?(?:SYS|ROLE)>>)|(\[)(\\*)(/?INST\]))")
TURN = regex.compile(r"(?s)<<SYS>>(?P<system>.*)<</SYS>>|\[INST\](?P<user>.*)\[/INST\]|<s>(?P<assistant>.*)</s>"
                     r"|<<ROLE>>(?P<role>.*?)<</ROLE>>(?P<text>.*)")
SEQUENCE = ("token_ids array<int>, position_ids array<int>, turns array<struct<start: int, length: int, parent: int, "
            "position: int, loss_start: int, loss_length: int, attends: array<struct<start: int, end: int>>>>, "
            "conversations array<struct<conv_id: long, last_turn: int>>")


def escape(text: str) -> str:
    """Put one more backslash inside every control string, so that the text holds none."""
    return CONTROL.sub(lambda m: f"{m[1]}\\{m[2]}{m[3]}", text)


def unescape(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def formatted(role: str, text: str) -> tuple[str, str, str]:
    """A turn as the template writes it: what stands before its text, the text with control strings escaped, and what follows."""
    if role in TEMPLATE:
        before, after = TEMPLATE[role]
        return before, escape(text), after
    return f"{OTHER[0]}{escape(role)}{OTHER[1]}", escape(text), ""


def parsed(turn: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    found = TURN.fullmatch(turn)
    for role in TEMPLATE:
        if found[role] is not None:
            return role, unescape(found[role])
    return unescape(found["role"]), unescape(found["text"])


class EncodedTurn(NamedTuple):
    role: str
    text: str
    tokens: np.ndarray
    loss_start: int  # within the turn
    loss_length: int

    @classmethod
    def of(cls, role: str, text: str, encode: Callable[[str], np.ndarray]) -> EncodedTurn:
        """Only an assistant's text is learned from, without the marks around it."""
        before, words, after = map(encode, formatted(role, text))
        return cls(role, text, np.concatenate([before, words, after]), before.size, words.size if role == "assistant" else 0)


class Sequence:
    """One training sequence in the making: the tree's turns in order and the path to the last one."""

    def __init__(self):
        self.tokens, self.size, self.turns, self.conversations, self.path = [], 0, [], [], []

    def shared(self, turns: list[tuple[str, str]]) -> list[EncodedTurn]:
        """The first turns of the path that equal ``turns``."""
        same = takewhile(lambda both: both[0][1][:2] == both[1], zip(self.path, turns))
        return [turn for (_, turn), _ in same]

    def add(self, conv_id: int | None, turns: list[EncodedTurn], shared: int) -> None:
        """Add a conversation whose first ``shared`` turns are those of the path."""
        del self.path[shared:]
        for turn in turns[shared:]:
            parent = self.path[-1][0] if self.path else -1
            above = self.turns[parent] if self.path else None
            spans = above["attends"] + [{"start": above["start"], "end": above["start"] + above["length"]}] if above else []
            if len(spans) > 1 and spans[-2]["end"] == spans[-1]["start"]:
                spans[-2:] = [{"start": spans[-2]["start"], "end": spans[-1]["end"]}]
            self.path.append((len(self.turns), turn))
            self.turns.append({
                "start": self.size, "length": turn.tokens.size, "parent": parent,
                "position": above["position"] + above["length"] if above else 0,
                "loss_start": self.size + turn.loss_start, "loss_length": turn.loss_length, "attends": spans})
            self.tokens.append(turn.tokens)
            self.size += turn.tokens.size
        self.conversations.append({"conv_id": conv_id, "last_turn": self.path[-1][0] if self.path else -1})

    def row(self) -> dict:
        positions = np.concatenate([np.arange(t["position"], t["position"] + t["length"]) for t in self.turns])
        return {"token_ids": np.concatenate(self.tokens).astype(np.int32), "position_ids": positions.astype(np.int32),
                "turns": self.turns, "conversations": self.conversations}


def packed_sequences(conversations: DataFrame, tokenizer: str | None = None, max_tokens: int = 16_384,
                     max_conversations: int = 1024) -> DataFrame:
    """Training sequences of ``conversations`` (a row for each turn: ``conv_id``, ``turn``, ``role``, ``text``).

    ``tokenizer`` is the content of a byte-level tokenizer file. Null roles and texts count as empty; null turns come
    first, and rows of equal turn are ordered by role and text. A sequence is closed before the conversation that would
    take it over ``max_tokens`` or ``max_conversations``; a single longer conversation has one of its own. A conversation
    is one training example, held as one row. Rows with a null ``conv_id`` make up one conversation.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    listed = (conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
              .withColumn("order", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    shared = conversations.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_content())

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, encode = Sequence(), encoder(shared.value, special=False)
        for batch in batches:
            for conv_id, rows in zip(batch["conv_id"], batch["turns"]):
                turns = [(r["role"], r["text"]) for r in rows]
                known = current.shared(turns)
                fresh = [EncodedTurn.of(*turn, encode) for turn in turns[len(known):]]
                if current.conversations and (current.size + sum(t.tokens.size for t in fresh) > max_tokens
                                              or len(current.conversations) >= max_conversations):
                    yield pd.DataFrame([current.row()])
                    current = Sequence()
                current.add(None if pd.isna(conv_id) else int(conv_id), known + fresh, len(known) if current.path else 0)
        if current.conversations:
            yield pd.DataFrame([current.row()])

    return listed.orderBy("order", "conv_id").select("conv_id", "turns").mapInPandas(pack, SEQUENCE)


def read_back(sequences: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """What each conversation in ``sequences`` says, decoded from the tokens alone, as lengths and digests."""
    shared = sequences.sparkSession.sparkContext.broadcast(tokenizer or tokenizer_content())
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(shared.value)

        def text(ids: np.ndarray) -> str:
            return encoding.decode_bytes(ids.tolist()).decode()

        for batch in batches:
            for ids, turns, leaves in zip(batch["token_ids"], batch["turns"], batch["conversations"]):
                whole = [text(ids[t["start"]:t["start"] + t["length"]]) for t in turns]
                learned = [unescape(text(ids[t["loss_start"]:t["loss_start"] + t["loss_length"]])) for t in turns]
                rows = [(leaf["conv_id"], *summary(path_to(leaf["last_turn"], turns), whole, learned)) for leaf in leaves]
                yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    return sequences.select("token_ids", "turns", "conversations").mapInPandas(
        describe, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                  "formatted_chars long")


def path_to(turn: int, turns: list[dict]) -> list[int]:
    """The places of a conversation's turns, from the first to its last one, ``turn``."""
    path = []
    while turn >= 0:
        path.append(turn)
        turn = turns[turn]["parent"]
    return path[::-1]


def summary(path: list[int], whole: list[str], learned: list[str]) -> tuple:
    everything = "".join(f"{role}\n{words}\n" for role, words in (parsed(whole[k]) for k in path))
    answers = "".join(learned[k] for k in path)
    return (len(path), sha256(everything.encode()).hexdigest(), len(answers), sha256(answers.encode()).hexdigest(),
            sum(len(whole[k]) for k in path))
