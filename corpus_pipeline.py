"""Turn raw documents into token sequences for training, stage by stage.

Each stage takes the documents that the stage before kept and is written as Parquet before the next one
reads it, so a failed stage is repeated alone. ``python corpus_pipeline.py FOLDER`` runs all stages over the
tables in FOLDER and prints how many documents were tokenized.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, decontamination, language_id, pseudonyms, simhash
from marketlens.llm.corpus import materialize, read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str, min_score: float = 0.4) -> DataFrame:
    """Keep documents written in one of the languages that ``lang`` names, at a probability of ``min_score``.

    Null texts and those without a letter go.
    """
    found = language_id.predict(language_id.fit(docs), F.col("text"))
    kept = (found["lang_pred"] != language_id.UNKNOWN) & (found["score"] >= min_score)
    return docs.where(kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; null and empty texts are one group."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item; null and empty texts hold none."""
    items = decontamination.with_answers(read_table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(decontamination.leaked_items(F.col("text"), items)) == 0)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str, key: str = "corpus") -> DataFrame:
    """Replace personal numbers, addresses and dates; every document stays, null texts as they are."""
    return pseudonyms.pseudonymize(docs, key)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the length and SHA-256 digest of the text that they decode to; null texts have none."""
    tokens = docs.select("doc_id", bpe.tokenized(F.col("text"), bpe.tokenizer_content()).alias("t")).select("doc_id", "t.*")
    return tokens.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded_chars", "decoded_sha256")


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("pseudonyms", pseudonymize),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir`` and return the last one's rows."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    print(run(SparkSession.builder.getOrCreate(), sys.argv[1]).count())
