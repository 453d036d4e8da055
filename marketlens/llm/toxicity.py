"""Toxicity scores: a factorization machine over hashed terms.

Terms are words, their first letters, and first letters that several words of a text share. Next to a
weight for each term the machine learns a small vector for each term; the product of two terms' vectors
is the weight of meeting both in one text, so that two terms which are harmless alone can count together.
Each text is scored whole, whatever its length: a term counts once, so long clean parts don't dilute it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.characters import SliceHashes, letters, tally, word_bounds
from marketlens.llm.corpus import collected, fold, materialize, read_table, sampled

STEMS = (4, 5, 7)  # numbers of first letters that are terms of their own
SHARED = np.uint64(0x5851F42D4C957F2D)  # marks first letters that at least two different words share


def hashed_terms(text: str | None) -> np.ndarray:
    """Distinct 64-bit hashes of a text's terms."""
    if not text:
        return np.zeros(0, np.uint64)
    points = letters(text)
    starts, ends = word_bounds(points)
    slices = SliceHashes(points)
    words = slices.of(starts, ends)
    order = np.argsort(words)
    first = np.concatenate(([True], words[order][1:] != words[order][:-1])) if words.size else np.zeros(0, bool)
    starts, ends, found = starts[order][first], ends[order][first], [words[order][first]]
    for size in STEMS:
        long = ends - starts > size
        stems, counts = tally(slices.of(starts[long], starts[long] + size) + np.uint64(size))
        found += [stems, stems[counts > 1] ^ SHARED]
    return np.unique(np.concatenate(found))


@dataclass
class FactorizationMachine:
    """Learned terms in ascending order of their hashes, a weight and a vector for each, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def present(self, text: str | None) -> np.ndarray:
        """Places of the learned terms that a text holds."""
        found = hashed_terms(text)
        if not self.terms.size:
            return np.zeros(0, np.int64)
        places = np.minimum(np.searchsorted(self.terms, found), self.terms.size - 1)
        return places[self.terms[places] == found]

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; a text without learned terms gets the bias alone."""
        at = self.present(text)
        vectors = self.vectors[at]
        pairs = 0.5 * float((vectors.sum(axis=0) ** 2 - (vectors ** 2).sum(axis=0)).sum())
        output = self.bias + float(self.weights[at].sum()) + pairs
        return float(1.0 / (1.0 + np.exp(-np.clip(output, -30.0, 30.0))))


def choose_terms(sample: DataFrame, positives: int, negatives: int, max_terms: int) -> np.ndarray:
    """Terms whose presence depends most on the label (chi-squared), counted over the whole sample."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [hashed_terms(t) for t in batch["text"]]
            label = np.repeat(batch["label"].to_numpy(np.int64), [f.size for f in found])
            every = np.concatenate(found).view(np.int64)
            yield pd.DataFrame({"term": every, "label": label}).groupby("term", as_index=False).agg(
                n=("label", "size"), hits=("label", "sum"))

    a, n = F.col("hits").cast("double"), F.col("n").cast("double")
    total = float(positives + negatives)
    distance = a * total - n * positives
    chi_squared = distance * distance / (n * (total - n + 0.5)) * (total / positives / negatives)
    chosen = (sample.mapInPandas(count, "term long, n long, hits long").groupBy("term")
              .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).where("n >= 3")
              .select("term", chi_squared.alias("c")).where("c > 6.6").orderBy(F.desc("c"), "term").limit(max_terms))
    return np.sort(collected(chosen)["term"].to_numpy(np.int64).view(np.uint64))


def train(machine: FactorizationMachine, rows: list[np.ndarray], labels: np.ndarray, steps: int,
          penalty: float) -> None:
    """Full-batch gradient steps with per-weight rates on the log loss."""
    held = np.zeros((len(rows), machine.terms.size), np.float32)
    for k, at in enumerate(rows):
        held[k, at] = 1.0
    rng = np.random.default_rng(11)
    parts = [machine.weights, rng.normal(0, 0.02, machine.vectors.shape).astype(np.float32), np.zeros(1, np.float32)]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        weights, vectors, bias = parts
        sums = held @ vectors
        pairs = 0.5 * ((sums ** 2).sum(axis=1) - held @ (vectors ** 2).sum(axis=1))
        outputs = np.clip(held @ weights + pairs + bias, -30, 30)
        error = ((1 / (1 + np.exp(-outputs)) - labels) / len(labels)).astype(np.float32)
        shared = held.T @ error
        slopes = [shared + penalty * weights,
                  held.T @ (error[:, None] * sums) - shared[:, None] * vectors + penalty * vectors,
                  error.sum(keepdims=True)]
        for k, slope in enumerate(slopes):
            means[k] = 0.9 * means[k] + 0.1 * slope
            squares[k] = 0.99 * squares[k] + 0.01 * slope * slope
            rate = 0.03 / (np.sqrt(squares[k] / (1 - 0.99 ** step)) + 1e-8)
            parts[k] = parts[k] - rate * means[k] / (1 - 0.9 ** step)
    machine.weights, machine.vectors, machine.bias = parts[0], parts[1], float(parts[2][0])


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 8000, max_terms: int = 2048, factors: int = 8,
        steps: int = 150, penalty: float = 1e-4) -> FactorizationMachine:
    """Learn from ``documents`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``label`` of 0 or 1) names.

    ``max_rows`` bounds the sample of labels, half of it from each kind. That small table goes to the documents,
    so texts are never shuffled. The bias is moved afterwards so that the scores fit the labels' shares among
    all rows, not those in the balanced sample. A document whose repeated labels disagree counts as a 1.
    """
    labels = labels.where(F.col("label").isNotNull()).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    sizes = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    positives, negatives = sizes.get(1, 0), sizes.get(0, 0)
    prior = float(np.log((positives + 0.5) / (negatives + 0.5)))
    empty = FactorizationMachine(np.zeros(0, np.uint64), np.zeros(0, np.float32), np.zeros((0, factors), np.float32),
                                 prior)
    if not positives or not negatives:
        return empty
    shares = F.when(F.col("label") == 1, min(1.0, max_rows / 2 / positives)).otherwise(min(1.0, max_rows / 2 / negatives))
    chosen = labels.where(sampled(F.col("doc_id"), shares))
    sample = materialize(documents.select("doc_id", "text").where(F.col("text").isNotNull())
                         .join(F.broadcast(chosen), "doc_id").select("text", "label"), "labelled")
    drawn = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    terms = choose_terms(sample, drawn[1], drawn[0], max_terms) if len(drawn) == 2 else empty.terms
    if not terms.size:
        return empty
    machine = FactorizationMachine(terms, np.zeros(terms.size, np.float32),
                                   np.zeros((terms.size, factors), np.float32), 0.0)
    places = F.pandas_udf(lambda texts: texts.map(machine.present), "array<int>")
    rows = collected(sample.select("label", places("text").alias("at")))
    train(machine, list(rows["at"]), rows["label"].to_numpy(np.float32), steps, penalty)
    machine.bias += prior - float(np.log(drawn[1] / drawn[0]))
    return machine


def score(machine: FactorizationMachine, text: Column) -> Column:
    return F.pandas_udf(lambda texts: texts.map(machine.score).astype("float64"), "double")(text)


def toxicity(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents of three folds out of four.

    Null and empty texts get the score of a text without any telling term. Repeated rows are scored alike;
    without labels of both kinds every text gets the labels' share; an empty table gives no rows.
    """
    documents = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    machine = fit(documents, labels)
    return (documents.select("doc_id", held_out.alias("held_out"), score(machine, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
