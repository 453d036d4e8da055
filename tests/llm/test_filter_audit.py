import random
from itertools import permutations

from marketlens.llm import filter_audit
from tests.llm.tables import write


def slow_failures(rows):
    """The filters that each (doc_id, text) fails."""
    failures = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = text.encode().split()
        fails = {"A"} if len(words) < 200 else set()
        fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        fails |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text) else set()
        fails |= {"D"} if any(c in text for c in "#$%&*|") else set()
        fails |= {"E"} if any((other or "") == text and i < doc_id for i, other, *_ in rows) else set()
        failures.append(fails)
    return failures


def test_every_order_equals_filtering_step_by_step(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", "É é #", "A" * 3000, "word " * 250]
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([60, 2000]))}" for _ in range(rng.choice([20, 199, 200, 260]))]
        words[0] = rng.choice(["x", "X" * 40, "5%", "a|b"])
        texts.append(" ".join(words))
    documents = [(k, rng.choice(texts), None, rng.choice(["web", "books", "", None])) for k in range(250)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 250, 2)]
    found = filter_audit.document_filters(spark, write(spark, tmp_path, documents=documents, labels=labels)).collect()
    assert len(found) == 3 * 120 * 5
    rows = {(r.part, r.filter_order, r.step): r for r in found}
    failures, label = slow_failures(documents), {k: (q, t) for k, q, t in labels}
    for part in ("web", "books", ""):
        own = [(fails, *label.get(d[0], (0, 0))) for d, fails in zip(documents, failures) if (d[3] or "") == part]
        removed = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone, row = [d for d in left if letter in d[0]], rows[part, order, step]
                removed[letter] += len(gone)
                left = [d for d in left if letter not in d[0]]
                assert (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost, row.toxic_lost) == (
                    len(left), len(gone), sum(letter in d[0] for d in own) - len(gone), sum(d[0] == {letter} for d in own),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone))
        for (where, order, step), row in rows.items():
            assert where != part or row.shapley == removed[order[step - 1]]


def test_odd_rows(spark, tmp_path):
    """Repeated rows, a null id and no rows at all."""
    text = "same words"
    rows = [(4, text), (4, text), (None, text), (9, text)]
    frame = spark.createDataFrame([(i, t) for i, t in rows], "doc_id long, digest string")
    assert sorted((r.doc_id or 0, r.copied) for r in filter_audit.copies_failure(frame).collect()) == [
        (0, False), (4, False), (4, False), (9, True)]
    root = write(spark, tmp_path, documents=[(1, "x")], labels=[(1, 1, 1), (1, 0, 0)])
    assert {(r.kept, r.good_lost) for r in filter_audit.document_filters(spark, root).where("filter_order = 'ABCDE' and step = 1").collect()} == {(0, 1)}
    empty = spark.createDataFrame([], "part string, failed int, good int, toxic int")
    assert filter_audit.audit(empty, "AB").count() == 0
