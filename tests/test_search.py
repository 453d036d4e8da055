"""Chunking, embeddings and nearest-chunk search."""

import hashlib
import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.functions.columns import clean_filing_text
from marketlens.functions.embedding import hashed_words, model_encoder
from marketlens.operators.chunking import chunk_texts, split_text
from marketlens.plans import search
from marketlens.session import new_work_dir
from marketlens.sources import snapshots


def test_split_without_separators():
    assert [len(c) for c in split_text("x" * 700)] == [350, 350, 150]


def test_split_bounds_and_coverage():
    text = ("Revenue grew strongly.\n\nMargins fell " * 40 + "end") * 3
    chunks = split_text(text)
    assert all(len(c) <= 350 for c in chunks)
    assert set(text.split()) <= set(" ".join(chunks).split())


def test_blank_text_gives_no_chunks():
    assert split_text("   \n\n  ") == []


def _word_vector(text):
    vector = np.zeros(768)
    for word in re.findall(r"\w+", (text or "").lower()):
        vector[int(hashlib.md5(word.encode()).hexdigest(), 16) % 768] += 1
    return vector / (np.linalg.norm(vector) or 1)


def test_hashed_word_vectors(spark):
    texts = ["Margins fell, Margins!", "margins FELL margins", "a café_2024 b b b", "   ", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    for r in df.select("i", hashed_words("t").alias("v")).collect():
        assert np.allclose(r.v, _word_vector(texts[r.i]), atol=1e-6) and len(r.v) == 768


def test_index_rerun_writes_nothing(spark, small):
    wh = new_work_dir(spark, "test-index")
    first = search.index_filings(spark, small, warehouse=wh).count()
    assert first > 0
    assert search.index_filings(spark, small, warehouse=wh).count() == 0


def test_chunk_record_ids(spark, small):
    rec = search.chunk_records_job(spark, small).first()
    assert rec.id == f"{rec.business}_{rec.date}_{rec.metadata.chunk_index}"
    import datetime as dt
    year = int(rec.date)
    assert rec.metadata.published_timestamp == int(dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc).timestamp()) * 10**9


def test_marked_filings_have_vectors(spark, small):
    wh = new_work_dir(spark, "test-mark")
    before = spark.read.parquet(f"{small}/filing_ledger.parquet").select("business", "date").collect()
    after = search.mark_indexed(spark, small, warehouse=wh).collect()
    added = set(after) - set(before)
    assert len(after) == len(before) + len(added) and added
    stored = {(r.business, r.date) for r in snapshots.read_current(spark, f"{wh}/chunk_store").collect()}
    assert {tuple(r) for r in added} <= stored


def test_upsert_replaces_by_id(spark):
    table = new_work_dir(spark, "test-upsert")
    frame = lambda rows: spark.createDataFrame(rows, "id string, v int")
    snapshots.write_snapshot(spark, table, frame([("a", 1), ("b", 1)]))
    snapshots.upsert(spark, table, frame([("b", 2), ("c", 2)]), "id")
    assert sorted(map(tuple, snapshots.read_current(spark, table).collect())) == [("a", 1), ("b", 2), ("c", 2)]


def test_reembedding_takes_a_callers_encoder(spark, small):
    def text_length(text, mode):
        return F.array(F.length(text).cast("float"), F.lit(float(mode == "document")).cast("float"))

    wh = new_work_dir(spark, "test-reembed")
    rows = search.reembed_index(spark, small, text_length, wh).collect()
    assert rows and all(r["values"] == [len(r.chunk_text), 1.0] for r in rows)

    def uneven(text, mode):
        return F.array_repeat(F.lit(1.0), F.length(text))

    with pytest.raises(ValueError):
        search.reembed_index(spark, small, uneven, wh)
    kept = snapshots.read_current(spark, f"{wh}/chunk_store").collect()
    assert {len(r["values"]) for r in kept} == {2}


def test_prompts_hold_context_and_question(spark, small):
    texts = {r.query_id: r.text for r in spark.read.parquet(f"{small}/questions.parquet").collect()}
    contexts = {r.query_id: r.context for r in search.build_context(spark, small).collect()}
    rows = search.retrieve_context(spark, small).collect()
    assert {r.query_id for r in rows} == contexts.keys() and rows
    for r in rows:
        assert r.context == contexts[r.query_id]
        assert r.context in r.prompt and f"Question: {texts[r.query_id] or ''}\n" in r.prompt


def _clustered(rng, centres, n, spread=0.03):
    points = centres[rng.integers(0, len(centres), n)] + spread * rng.normal(size=(n, centres.shape[1]))
    return points.astype(np.float32)


def test_a_callers_model_is_loaded_once_per_worker(spark, small, tmp_path):
    def load():
        with open(f"{tmp_path}/loads", "a") as file:
            print(os.getpid(), file=file)
        return 10.0

    def encode(model, texts, mode):
        assert len(texts) <= 7 and mode in ("document", "query")
        return [[model, float(len(t)), float(t.count("e"))] for t in texts]

    encoder = model_encoder(load, encode, batch_size=7)
    wh = new_work_dir(spark, "test-model")
    indexed = search.reembed_index(spark, small, encoder, wh)
    assert all(r["values"] == [10.0, len(r.chunk_text), r.chunk_text.count("e")] for r in indexed.repartition(8).collect())
    texts = spark.createDataFrame([(None,), ("e",)] * 50, "text string").repartition(16)
    assert {tuple(r.v) for r in texts.select(encoder("text", "query").alias("v")).collect()} == {(10.0, 0.0, 0.0), (10.0, 1.0, 1.0)}
    workers = (tmp_path / "loads").read_text().split()
    assert workers and len(set(workers)) == len(workers)
    assert search.retrieve_context(spark, small, encoder=encoder, warehouse=wh).count() > 0


def test_long_texts_reach_python_in_small_batches(spark):
    """Arrow would hand over thousands of whole reports at once."""
    texts = spark.createDataFrame([("A", "one &amp; two")], "k string, text string").select("k", clean_filing_text("text").alias("text"))
    chunks = chunk_texts(texts, ["k"], "text")
    plan = chunks._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BatchEvalPython") == 2 and "ArrowEvalPython" not in plan
    assert [r.chunk_text for r in chunks.collect()] == ["one & two"]
