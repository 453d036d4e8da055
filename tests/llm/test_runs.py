import random
from hashlib import sha256

from marketlens.llm import runs


def slow_runs(words, least=12):
    """Every period tried at every place; the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Words with repeated stretches in them, some altered."""
    words = []
    for _ in range(rng.randint(0, 6)):
        part = [b"w%d" % rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(1, 25))]
        words += part * rng.choice([1, 1, 2, 3, 7])
        if rng.random() < 0.3:
            words = words[:-rng.randint(1, len(words))] + part[:3]
    return words


def test_runs_equal_all_periods_tried():
    rng = random.Random(4)
    texts = [made_up_words(rng) for _ in range(1500)]
    for least in (12, 2, 5):
        assert runs.find_runs(texts, least) == [slow_runs(t, least) for t in texts]
    assert sum(len(slow_runs(t)) > 1 for t in texts) > 300 and runs.find_runs([]) == []


def test_collapsed_texts_keep_one_period():
    assert runs.collapsed(b"x a b a b a b y".split(), [(1, 6, 2)]) == "x a b y"
    rng = random.Random(5)
    for words in (made_up_words(rng) for _ in range(300)):
        found = runs.find_runs([words])[0]
        kept = [w for k, w in enumerate(words) if not any(s + p <= k < s + n for s, n, p in found)]
        assert runs.collapsed(words, found) == b" ".join(kept).decode()


def test_summaries_of_documents(spark, monkeypatch):
    monkeypatch.setattr(runs, "WORDS_AT_ONCE", 50)
    texts = [None, "", " \t\n", "one", "a b c " * 9, "long " * 100_000, "x y " * 6 + "z " + "u v " * 6, "plain words only", "a b c " * 9]
    frame = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = runs.run_summary(frame).collect()
    assert len(rows) == len(texts) and runs.run_summary(frame.limit(0)).count() == 0
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        found = [(0, 100_000, 1)] if row.doc_id == 5 else slow_runs(words)
        best = min(((-n, s, p) for s, n, p in found), default=None)
        expected = (best[1], -best[0], best[2], 1000 * -best[0] // best[2]) if best else (None,) * 4
        assert (row.start, row.length, row.period, row.exponent_milli) == expected and row.n_runs == len(found)
        assert row.runs_sha256 == sha256("".join(f"{s},{n},{p}\n" for s, n, p in found).encode()).hexdigest()
        assert row.collapsed_sha256 == sha256(runs.collapsed(words, found).encode()).hexdigest()
