"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies come from every training document. The weights are learned on a bounded sample,
the same number of rows for each language, by follow-the-regularised-leader with an elastic-net
penalty, which leaves most weights at exactly zero. A temperature fitted on sampled rows that the
weights never saw then turns the outputs into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.characters import SPACE, letters, tally
from marketlens.llm.corpus import collected, fold, read_table, sampled

BUCKETS = 1 << 16  # hashed n-grams of one to three characters
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def ngram_weights(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's n-grams (letters only, runs of other characters as one space) and damped counts."""
    points = letters(text)
    if points.size > 1:
        points = points[np.concatenate(([True], (points[1:] != SPACE) | (points[:-1] != SPACE)))]
    shift = np.uint32(16)
    one = points * np.uint32(0x9E3779B1)
    two = one[:-1] + points[1:] * np.uint32(0x85EBCA6B)
    three = two[:-1] + points[2:] * np.uint32(0xC2B2AE35)
    hashed = np.concatenate([(grams * np.uint32(0x27D4EB2F)) >> shift for grams in (one, two, three)])
    buckets, counts = tally(hashed)
    return buckets, np.log(counts.astype(np.float32)) + np.float32(1)


@dataclass
class LanguageModel:
    """Languages in alphabetical order, inverse document frequencies, weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def values(self, buckets: np.ndarray, damped: np.ndarray) -> np.ndarray:
        values = damped * self.idf[buckets]
        return values / max(np.sqrt(values @ values), 1e-12)

    def outputs(self, buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        return values @ self.weights.take(buckets, axis=0) + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without a letter or a learned language."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        buckets, damped = ngram_weights(text)
        shares = softmax(self.outputs(buckets, self.values(buckets, damped)) / self.temperature)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def softmax(outputs: np.ndarray) -> np.ndarray:
    raised = np.exp(outputs - outputs.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """How many of the texts hold each n-gram bucket, summed by Spark from one row per task and bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found[ngram_weights(text)[0]] += 1
        buckets = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": buckets, "n": found[buckets]})

    summed = collected(texts.select("text").mapInPandas(count, "bucket long, n long")
                       .groupBy("bucket").agg(F.sum("n").alias("n")))
    frequencies = np.zeros(BUCKETS)
    frequencies[summed["bucket"].to_numpy(np.int64)] = summed["n"]
    return frequencies


def follow_the_leader(model: LanguageModel, rows: list, targets: np.ndarray, l1: float, l2: float,
                      rate: float, epochs: int) -> None:
    """Per-coordinate FTRL-proximal updates of the model's weights, one row at a time."""
    size = (BUCKETS + 1, len(model.languages))  # the last coordinate is the bias
    leader, squares = np.zeros(size), np.zeros(size)
    order = np.random.default_rng(7)

    def solved(at: np.ndarray) -> np.ndarray:
        pull = np.sign(leader[at]) * np.maximum(np.abs(leader[at]) - l1, 0.0)
        return -pull / ((1.0 + np.sqrt(squares[at])) / rate + l2)

    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at = np.append(rows[k][0], BUCKETS)
            values = np.append(rows[k][1], 1.0)
            weights = solved(at)
            error = softmax(values @ weights)
            error[targets[k]] -= 1.0
            slope = values[:, None] * error
            grown = squares[at] + slope * slope
            leader[at] += slope - (np.sqrt(grown) - np.sqrt(squares[at])) / rate * weights
            squares[at] = grown
    final = solved(np.arange(BUCKETS + 1))
    model.weights, model.bias = final[:-1].astype(np.float32), final[-1]


def fit_temperature(outputs: np.ndarray, targets: np.ndarray) -> float:
    """The temperature with the least log loss, from a fine grid."""
    def loss(temperature: float) -> float:
        shares = softmax(outputs / temperature)
        return -np.log(np.maximum(shares[np.arange(len(targets)), targets], 1e-12)).mean()

    return float(min(np.geomspace(0.1, 10.0, 120), key=loss))


def fit(labelled: DataFrame, key: str = "doc_id", max_rows: int = 4000, l1: float = 0.02, l2: float = 0.001,
        rate: float = 1.0, epochs: int = 3) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; rows where either is null are left out.

    ``max_rows`` bounds the sample that the weights and the temperature are fitted on (a quarter of it
    goes to the temperature); it is shared equally among the languages.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col(key).alias("key"), "text", "lang")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0))
    found = document_frequencies(labelled)
    idf = np.log((1.0 + sum(sizes.values())) / (1.0 + found)) + 1.0
    model = LanguageModel(languages, idf.astype(np.float32), np.zeros((BUCKETS, len(languages))),
                          np.zeros(len(languages)))

    @F.pandas_udf("struct<buckets: array<int>, damped: array<float>>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([ngram_weights(t) for t in texts], columns=["buckets", "damped"])

    shares = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, max_rows / len(languages) / sizes[k]))])
    sample = collected(labelled.where(sampled(F.col("key"), shares[F.col("lang")]))
                       .select("lang", (F.pmod(F.xxhash64("key"), F.lit(4)) == 0).alias("tuning"), features("text").alias("f"))
                       .select("lang", "tuning", "f.*"))
    targets = sample["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(np.int64)
    rows = [(b.astype(np.int64), model.values(b, d)) for b, d in zip(sample["buckets"], sample["damped"])]
    tuning = sample["tuning"].to_numpy(bool)
    if tuning.all():
        tuning[:] = False
    learning = np.flatnonzero(~tuning)
    follow_the_leader(model, [rows[k] for k in learning], targets[learning], l1, l2, rate, epochs)
    if tuning.any():
        outputs = np.array([model.outputs(*rows[k]) for k in np.flatnonzero(tuning)])
        model.temperature = fit_temperature(outputs, targets[tuning])
    return model


def predict(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` (its probability) for each text."""
    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted(text)


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the two folds of three that are not held out.

    Null and empty texts and texts without a letter get ``und`` with score 0, as does every text when no
    training row names a language. Repeated rows are scored alike; an empty table gives no rows.
    """
    documents = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    model = fit(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), predict(model, F.col("text")).alias("p"))
            .select("doc_id", "held_out", "p.lang_pred", "p.score"))
