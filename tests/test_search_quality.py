"""Ranks of right answers, compared with a full ranking in plain Python."""

import numpy as np
import pytest

from marketlens.operators import search_quality as Q
from marketlens.plans import search


def _slow(answers, terms, chunks):
    found = {}
    for term, vector in terms.items():
        best = {}
        for business, date, values in chunks:
            norm = np.linalg.norm(vector) * np.linalg.norm(values)
            score = round(float(np.dot(vector, values) / norm), 6) if norm else 0.0
            best[business, date] = max(score, best.get((business, date), -2.0))
        order = sorted(best, key=lambda f: (-best[f], f))
        ranks = sorted(order.index(f) + 1 for t, f in answers if t == term)
        if ranks:
            found[term] = (len(ranks), ranks[0], pytest.approx(np.mean([(i + 1) / r for i, r in enumerate(ranks)])))
    return found


def _found(df):
    return {r.term: (r.n_relevant, r.first_rank, r.average_precision) for r in df.collect()}


@pytest.mark.parametrize("sizes", [(7, 3), (20_000, 4_096)])
def test_ranks_equal_a_full_ranking(spark, monkeypatch, sizes):
    monkeypatch.setattr(Q, "ANSWERS_PER_ROW", 2)
    rng = np.random.default_rng(4)
    chunks = [(b, d, rng.integers(-1, 2, 3).astype(float).tolist()) for b in "ABCDEF" for d in ("2020", "2021") for _ in range(3)]
    terms = {f"t{i}": rng.integers(-1, 2, 3).astype(float).tolist() for i in range(8)} | {"zero": [0.0] * 3}
    answers = sorted({(t, tuple(chunks[i][:2])) for t in terms for i in rng.integers(0, len(chunks), 5)})
    ranked = Q.ranked_answers(
        spark.createDataFrame([(t, *f) for t, f in answers], "term string, business string, date string"),
        spark.createDataFrame(list(terms.items()), "term string, values array<float>"),
        spark.createDataFrame(chunks, "business string, date string, values array<float>"), *sizes)
    assert _found(Q.average_precision(ranked)) == _slow(answers, terms, chunks)


def test_job_equals_a_full_ranking(spark, small, tmp_path):
    tables = {n: spark.read.parquet(f"{small}/{n}.parquet").collect() for n in ("document_tags", "source_documents", "chunk_store")}
    filing = {r.doc_id: (r.business, r.date) for r in tables["source_documents"]}
    stored = {(r.business, r.date) for r in tables["chunk_store"]}
    answers = {(r.term.strip().lower(), filing[r.doc_id]) for r in tables["document_tags"]
               if r.term and r.term.strip() and filing.get(r.doc_id) in stored}
    words = spark.createDataFrame([(t,) for t in {t for t, _ in answers}], "t string")
    terms = {r.t: r.v for r in words.select("t", search.hashed_words("t").alias("v")).collect()}
    texts = spark.read.parquet(f"{small}/chunk_store.parquet")
    chunks = [tuple(r) for r in texts.select("business", "date", search.hashed_words("metadata.chunk_text")).collect()]
    got = _found(search.evaluate_search(spark, small, warehouse=str(tmp_path)))
    assert got and got == _slow(answers, terms, chunks)
    mean = spark.read.parquet(f"{tmp_path}/search_quality").first()
    assert mean.n_terms == len(got) and mean.mean_average_precision == pytest.approx(np.mean([v[2] for v in got.values()]))
