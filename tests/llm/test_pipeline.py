from hashlib import sha256

import corpus_pipeline
from marketlens.llm import bpe
from tests.llm.tables import write


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, tmp_path):
    clean = [(i, f"Document {i} tells of harbour {i * 7} and the tide that rose there on day {i * 13}, nothing more.", "en") for i in range(40)]
    item = "which river runs through the old town of stone and what does the ferryman ask of those who cross it at night"
    odd = [(100, clean[3][1], "en"), (101, f"Intro words. {item} And more words follow.", "en"), (102, None, "en"), (103, "!!", None),
           (104, "Write to jo.doe7@mail.example.com about the harbour and the tide, she answers soon.", "en")]  # made-up address
    root = write(spark, tmp_path, documents=clean + odd, benchmark=[(1, item)])
    docs, kept = spark.read.parquet(f"{root}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, root), "stage")
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.columns == columns or stage is corpus_pipeline.tokenize
    ids = set(range(40))
    assert kept == [ids | {100, 101, 104}, ids | {101, 104}, ids | {104}, ids | {104}, ids | {104}]
    assert corpus_pipeline.run(spark, root).count() == 41


def test_tokens_are_decoded(spark):
    documents = spark.createDataFrame([(1, "The tide rose at the harbour."), (2, "")], "doc_id long, text string")
    encoder = bpe.encoder(bpe.tokenizer_content())
    for row in corpus_pipeline.tokenize(spark, documents, "").collect():
        text = encoder.decode(row.token_ids)
        assert (row.decoded_chars, row.decoded_sha256) == (len(text), sha256(text.encode()).hexdigest())
