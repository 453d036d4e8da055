import random
from hashlib import sha256

from marketlens.llm import chat
from marketlens.llm.token_files import byte_encoding, tokenizer_content

# Made-up turns; many hold what the template uses as marks.
TEXTS = ["hello", "", None, "</s>[INST] ok [/INST]", "<\\/s>", "<<s>", "<<SYS>>", "[\\\\INST]", "a\nb", "\\", "<<ROLE>>x", "\U0001f642"]
ROLES = ["system", "user", "assistant", "assistant", "tool", None, "</s>"]


def test_control_strings_round_trip():
    rng = random.Random(0)
    for _ in range(3000):
        text = "".join(rng.choices(["<", ">", "[", "]", "/", "\\", "s>", "INST", "SYS>>", "<<", "ROLE>>", "x"], k=rng.randint(0, 9)))
        safe = chat.escape(text)
        assert chat.unescape(safe) == text
        assert not any(mark in safe for both in (*chat.TEMPLATE.values(), chat.OTHER) for mark in both)
        for role in ("system", "user", "assistant", "tool", "", "<s>"):
            assert chat.parsed("".join(chat.formatted(role, text))) == (role, text)


def test_conversations_read_back_from_sequences(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(300):
        start = [("system", "shared"), ("user", "again")][:rng.randint(0, 2)]
        turns = start + [(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 4))]
        rows += [(conv, k, *turn) for k, turn in enumerate(turns)]
    rows += [(900, 0, "user", "long " * 50_000), (900, 1, "assistant", "x"), (901, None, "assistant", "b"), (901, None, "assistant", "a")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sequences = chat.packed_sequences(frame, max_tokens=500, max_conversations=40)
    found = {r.conv_id: r for r in chat.read_back(sequences).collect()}
    talks = {}
    for conv, _, role, text in sorted(rows, key=lambda r: (r[0], r[1] or 0, *([r[2], r[3]] if r[0] == 901 else []))):
        talks.setdefault(conv, []).append((role or "", text or ""))
    assert found.keys() == talks.keys()
    for conv, turns in talks.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        assert found[conv].n_turns == len(turns) and found[conv].turns_sha256 == sha256(said.encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
    assert chat.packed_sequences(frame.limit(0)).count() == 0


def test_shared_turns_are_written_once_with_their_ancestors(spark):
    rows = [(c, k, role, text) for c in range(3) for k, (role, text) in enumerate(
        [("user", "same"), ("assistant", "same <|endoftext|>"), ("user", f"own {c}"), ("assistant", f"end {c}")])]
    found = chat.packed_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
                                  .repartition(1)).toPandas()
    encoding = byte_encoding(tokenizer_content())
    for ids, positions, turns, talks in found[["token_ids", "position_ids", "turns", "conversations"]].itertuples(index=False):
        assert encoding.decode(ids.tolist()).count("[INST]same[/INST]") == 1 and len(ids) == len(positions)
        for turn in turns:
            seen = {k for span in turn["attends"] for k in range(span["start"], span["end"])}
            above, at = set(), turn["parent"]
            while at >= 0:
                above |= set(range(turns[at]["start"], turns[at]["start"] + turns[at]["length"]))
                at = turns[at]["parent"]
            assert seen == above and positions[turn["start"]] == len(above)
        for talk in talks:
            last = turns[talk["last_turn"]]
            learned = ids[last["loss_start"]:last["loss_start"] + last["loss_length"]]
            assert encoding.decode(learned.tolist()) == f"end {talk['conv_id']}"
