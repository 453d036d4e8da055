"""How well an embedding ranks the filings that are known to answer a question.

All filings are ranked for every term by their best chunk, yet only a term's right answers are ever rows: each
(terms, filings) cell scores its pairs with matrix products and returns how many of its filings stand ahead of each
answer. The sum over the cells is the answer's rank.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import WHITESPACE_CLASS

FILING = ["business", "date"]
CHUNKS_PER_CELL, TERMS_PER_CELL, TERMS_PER_PRODUCT = 20_000, 4_096, 256
ANSWERS_PER_ROW = 1_000
SCORE_SCHEMA = "term string, business string, date string, score double"
AHEAD_SCHEMA = "term string, business string, date string, ahead long"


def tagged_filings(tags: DataFrame, documents: DataFrame, chunks: DataFrame) -> DataFrame:
    """Distinct (term, business, date): filings with chunks whose document has the tag, in lower case and stripped."""
    term = F.regexp_replace(F.lower("term"), f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return tags.select("doc_id", term.alias("term")).where("term != ''").join(documents, "doc_id").select("term", *FILING) \
        .distinct().join(chunks, FILING, "left_semi")


def _best_scores(terms: pd.Series, chunks: pd.DataFrame) -> tuple[list[tuple[str, str]], np.ndarray]:
    """The filings of ``chunks`` in order, and each term's best cosine with one of their chunks, to 6 places."""
    chunks = chunks.sort_values(FILING)
    keys = list(zip(chunks["business"], chunks["date"]))
    starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
    scores = _unit(terms) @ _unit(chunks["values"]).T
    return [keys[i] for i in starts], np.round(np.maximum.reduceat(scores, starts, axis=1), 6)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.vstack(vectors.to_numpy()).astype(np.float64)
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1.0)


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame({name: pd.Series([row[i] for row in rows], dtype=object) for i, name in enumerate(names)})


def _answer_scores(answers: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
    """Scores of one filing for the terms that it answers."""
    rows = []
    if len(answers) and len(chunks):
        (filing,), scores = _best_scores(answers["values"], chunks)
        rows = [(term, *filing, float(score)) for term, score in zip(answers["term"], scores[:, 0])]
    return _frame(rows, ["term", *FILING, "score"])


def _filings_ahead(terms: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
    """How many of a cell's filings stand ahead of each answer. They are in order, so ties before its place are."""
    rows = []
    for start in range(0, len(terms) if len(chunks) else 0, TERMS_PER_PRODUCT):
        some = terms.iloc[start:start + TERMS_PER_PRODUCT]
        filings, scores = _best_scores(some["values"], chunks)
        for term, answers, row in zip(some["term"], some["answers"], scores):
            for answer in answers:
                key, score = (answer["business"], answer["date"]), answer["score"]
                place = bisect_left(filings, key)
                ahead = (row > score).sum() + (row[:place] == score).sum()
                rows.append((term, *key, int(ahead)))
    return _frame(rows, ["term", *FILING, "ahead"])


def _blocks(df: DataFrame, size: int) -> int:
    return max(1, -(-df.count() // size))


def _every(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def ranked_answers(answers: DataFrame, terms: DataFrame, chunks: DataFrame, chunks_per_cell: int = CHUNKS_PER_CELL,
                   terms_per_cell: int = TERMS_PER_CELL) -> DataFrame:
    """The rank of each right answer among all filings: (term, business, date, rank).

    ``answers`` has (term, business, date), ``terms`` (term, values) and ``chunks`` (business, date, values). Filings are
    ranked by their best chunk's cosine, rounded to 6 places, then by business and date. Zero vectors score 0.
    All three are read several times, so they should be written tables.
    """
    asked = answers.join(terms, "term")
    scored = asked.groupBy(*FILING).cogroup(chunks.groupBy(*FILING)).applyInPandas(_answer_scores, SCORE_SCHEMA)
    # A term with very many answers takes several rows.
    number = F.row_number().over(Window.partitionBy("term").orderBy(*FILING))
    rows = scored.withColumn("part", F.floor(number / ANSWERS_PER_ROW)).groupBy("term", "part").agg(
        F.collect_list(F.struct(*FILING, "score")).alias("answers")).join(terms, "term")
    n_terms, n_chunks = _blocks(terms, terms_per_cell), _blocks(chunks, chunks_per_cell)
    left = rows.select("term", "answers", "values", F.pmod(F.xxhash64("term", "part"), F.lit(n_terms)).cast("int").alias("t"),
                       _every(n_chunks).alias("c"))
    # New names for the columns, as both sides come from one table.
    right = chunks.select(*[F.col(c).alias(c) for c in (*FILING, "values")], _every(n_terms).alias("t"),
                          F.pmod(F.xxhash64(*FILING), F.lit(n_chunks)).cast("int").alias("c"))
    cells = left.groupBy("t", "c").cogroup(right.groupBy("t", "c"))
    return cells.applyInPandas(_filings_ahead, AHEAD_SCHEMA).groupBy("term", *FILING).agg((F.sum("ahead") + 1).alias("rank"))


def average_precision(ranked: DataFrame) -> DataFrame:
    """Per term: right answers, the first one's rank, and the mean over them of (right answers so far) / rank."""
    so_far = F.row_number().over(Window.partitionBy("term").orderBy("rank"))
    return ranked.select("term", "rank", (so_far / F.col("rank")).alias("precision")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_relevant"), F.min("rank").alias("first_rank"), F.avg("precision").alias("average_precision"))
