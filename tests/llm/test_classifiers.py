import random

import numpy as np
import pytest

from marketlens.llm import language_id, quality, toxicity
from tests.llm.tables import write

# Made-up languages and insults, so that the right answers are known.
SYLLABLES = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ber", "ung", "lich"]}
INSULTS = ["dolt", "churl", "knave"]


def sentence(rng, lang, size=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(size)) + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(4)
    documents, labels = [], []
    for i in range(600):
        lang = rng.choice(["aa", "bb"])
        text, toxic, good = sentence(rng, lang), i % 4 == 0, i % 3 > 0
        if toxic:
            text = f"{text} {rng.choice(INSULTS)} {sentence(rng, lang)} {rng.choice(INSULTS)}"
        if not good:
            text = " | ".join(text.upper().split())
        documents.append((i, text, lang))
        labels.append((i, int(good), int(toxic)))
    documents += [(1000, None, "aa"), (1001, "", None), (1002, "12 34 !!", "bb"), (1003, "kamitu " * 200_000, None),
                  (1004, "ka", None), (1004, "ka", None)]
    return write(spark, tmp_path_factory.mktemp("corpus"), documents=documents, labels=labels + [(0, 1, 0), (5000, 1, 1)])


def test_languages_of_rows_never_learned_from(spark, corpus):
    rows = {r.doc_id: r for r in language_id.language_id(spark, corpus).collect()}
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    held = [r for r in rows.values() if r.held_out and r.doc_id < 600]
    assert len(held) > 100 and np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.98
    for odd in (1000, 1001, 1002):
        assert (rows[odd].lang_pred, rows[odd].score) == ("und", 0.0)
    assert rows[1003].lang_pred == "aa" and all(0 <= r.score <= 1 for r in rows.values())


def test_toxic_rows_never_learned_from(spark, corpus):
    found = toxicity.toxicity(spark, corpus).collect()
    held = [r for r in found if r.held_out and r.doc_id < 600]
    assert len(found) == 606 and len(held) > 100
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)


def test_quality_of_rows_never_learned_from(spark, corpus):
    found = quality.quality(spark, corpus).collect()
    held = [r for r in found if r.held_out and r.doc_id < 600]
    assert len(found) == 606 and np.mean([r.predicted == (r.doc_id % 3 > 0) for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


@pytest.mark.parametrize("job", [language_id.language_id, toxicity.toxicity, quality.quality])
def test_tables_without_rows_or_labels(spark, tmp_path, job):
    assert job(spark, write(spark, tmp_path / "none", documents=[], labels=[])).count() == 0
    unlabelled = job(spark, write(spark, tmp_path / "some", documents=[(1, "ka mi"), (2, None)], labels=[])).collect()
    assert len(unlabelled) == 2 and all(0 <= r.score <= 1 for r in unlabelled)


def test_products_of_terms_count():
    """Two terms that are harmless alone are learned to be toxic together."""
    rows = [np.array(x) for x in ([0], [1], [0, 1], [2])] * 50
    machine = toxicity.FactorizationMachine(np.arange(3, dtype=np.uint64), np.zeros(3, np.float32),
                                            np.zeros((3, 4), np.float32), 0.0)
    toxicity.train(machine, rows, np.array([0, 0, 1, 0] * 50, np.float32), 400, 1e-5)
    assert float(machine.vectors[0] @ machine.vectors[1]) > 2
    assert machine.weights[0] + machine.bias < 0 and machine.weights[1] + machine.bias < 0


def test_isotonic_steps_pool_what_falls():
    assert quality.pool_adjacent(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1.0, 1, 1, 1])) == pytest.approx([0.1, 0.4, 0.4, 0.9])


def test_elastic_net_leaves_weights_at_zero():
    rng = np.random.default_rng(0)
    rows = [(np.array([k % 2, *rng.integers(10, 500, 20)]), np.ones(21)) for k in range(200)]
    model = language_id.LanguageModel(["x", "y"], np.ones(language_id.BUCKETS), np.zeros((language_id.BUCKETS, 2)), np.zeros(2))
    language_id.follow_the_leader(model, rows, np.arange(200) % 2, 1.0, 0.01, 1.0, 3)
    assert model.weights[0, 0] > 0 > model.weights[1, 0] and (model.weights[10:500] == 0).mean() > 0.5
