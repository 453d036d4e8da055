"""Quality scores: ridge regression on random Fourier features of document statistics.

Cosines of random projections approximate a Gaussian kernel, so a linear fit on them separates shapes of
text that no single statistic does. Every labelled row takes part: tasks sum their share of the normal
equations and Spark adds the sums. Isotonic regression on rows left out of the fit then turns the linear
scores into probabilities that never fall as the score rises.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.characters import SPACE, SliceHashes, code_points, letter_table, tally, word_bounds
from marketlens.llm.corpus import collected, fold, materialize, read_table

STATISTICS = ("log length", "words by length", "mean word length", "spread of word lengths", "upper case",
              "digits", "symbols", "lines by words", "full stops by words", "distinct words", "commonest word",
              "repeated neighbours", "lone symbols", "words ending in a symbol")
GRID = 1000  # linear scores are rounded to this fraction before isotonic regression


def statistics(text: str | None) -> np.ndarray:
    """The values named in ``STATISTICS``; all zero for null and empty texts."""
    if not text:
        return np.zeros(len(STATISTICS))
    points = code_points(text)
    size = points.size
    spaces = (points == SPACE) | ((points >= 9) & (points <= 13))
    is_letter = letter_table().take(points, mode="clip") != SPACE
    digits = (points >= 48) & (points <= 57)
    symbols = ~(spaces | is_letter | digits)
    starts, ends = word_bounds(np.where(spaces, SPACE, points))
    if not starts.size:
        return np.append(np.log1p(size), np.zeros(len(STATISTICS) - 1))
    lengths = ends - starts
    words = SliceHashes(points).of(starts, ends)
    counts = tally(words)[1]
    n = len(words)
    last = points[ends - 1]
    return np.array([
        np.log1p(size), n / size, min(lengths.mean(), 40.0), min(lengths.std(), 40.0),
        sum(map(str.isupper, text)) / size, digits.mean(), symbols.mean(), (points == 10).sum() / n,
        (points == 46).sum() / n, len(counts) / n, counts.max() / n, (words[1:] == words[:-1]).mean() if n > 1 else 0.0,
        ((lengths == 1) & symbols[starts]).mean(), (symbols[ends - 1] & (last != 46) & (last != 44)).mean()])


def statistics_of(text: Column) -> Column:
    return F.pandas_udf(lambda texts: texts.map(statistics), "array<double>")(text)


@dataclass
class QualityModel:
    """Standardisation, random projections, ridge weights and the steps of the isotonic calibration."""

    means: np.ndarray
    spreads: np.ndarray
    directions: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        shifted = (rows - self.means) / self.spreads @ self.directions + self.offsets
        return np.column_stack([np.cos(shifted) * np.sqrt(2.0 / self.offsets.size), np.ones(len(rows))])

    def linear(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        return np.interp(self.linear(rows), self.knots, self.levels)


def pool_adjacent(levels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Isotonic regression: the closest never-falling sequence to ``levels`` by weighted squares."""
    blocks: list[list[float]] = []
    for level, weight in zip(levels, weights):
        blocks.append([level, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            after, before = blocks.pop(), blocks.pop()
            weight = before[1] + after[1]
            blocks.append([(before[0] * before[1] + after[0] * after[1]) / weight, weight, before[2] + after[2]])
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit(labelled: DataFrame, key: str = "doc_id", size: int = 192, width: float = 3.0, ridge: float = 1e-3) -> QualityModel:
    """Learn from rows with ``statistics`` and ``label`` (0 or 1), all of them.

    A fifth of the rows, by hash of the key, calibrates; the rest gives the normal equations. ``width`` is
    the kernel's width in standard deviations. Without any labelled row every score is one half.
    """
    labelled = labelled.where(F.col("label").isNotNull()).select(
        "statistics", F.col("label").cast("double").alias("label"),
        (F.pmod(F.xxhash64(F.col(key)), F.lit(5)) == 0).alias("tuning"))
    vector = array_to_vector("statistics")
    moments = labelled.agg(F.count("*").alias("n"), vector_to_array(Summarizer.mean(vector)).alias("mean"),
                           vector_to_array(Summarizer.std(vector)).alias("std")).first() if labelled.take(1) else None
    rng = np.random.default_rng(5)
    directions = rng.normal(0.0, 1.0 / width, (len(STATISTICS), size))
    offsets = rng.uniform(0.0, 2 * np.pi, size)
    model = QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), directions, offsets,
                         np.zeros(size + 1), np.array([0.0]), np.array([0.5]))
    if moments is None:
        return model
    model.means = np.array(moments["mean"])
    spreads = np.nan_to_num(np.array(moments["std"]))
    model.spreads = np.where(spreads > 1e-9, spreads, 1.0)

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 2))
        for batch in batches:
            if len(batch):
                features = model.features(np.stack(batch["statistics"]))
                total += features.T @ np.column_stack([features, batch["label"]])
        yield pd.DataFrame({"line": range(size + 1), "sums": list(total)})

    summed = collected(labelled.where(~F.col("tuning")).select("statistics", "label")
                       .mapInPandas(equations, "line int, sums array<double>").groupBy("line")
                       .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")))
    total = np.stack(summed.sort_values("line")["sums"])
    count = max(total[-1, -2], 1.0)
    model.weights = np.linalg.solve(total[:, :-1] / count + ridge * np.eye(size + 1), total[:, -1] / count)

    linear = F.pandas_udf(lambda rows: pd.Series(model.linear(np.stack(rows))), "double")
    steps = (labelled.where("tuning").select(F.round(linear("statistics") * GRID).alias("step"), "label")
             .select(F.greatest(F.lit(-GRID), F.least(F.lit(2 * GRID), F.col("step"))).alias("step"), "label")
             .groupBy("step").agg(F.avg("label").alias("level"), F.count("*").alias("n")).orderBy("step").toPandas())
    if len(steps):
        model.knots = steps["step"].to_numpy() / GRID
        model.levels = pool_adjacent(steps["level"].to_numpy(), steps["n"].to_numpy(float))
    else:
        model.knots, model.levels = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def score(model: QualityModel, rows: Column) -> Column:
    return F.pandas_udf(lambda found: pd.Series(model.score(np.stack(found))), "double")(rows)


def quality(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Quality score of every document, learned from labelled documents of two folds out of three.

    Null and empty texts have statistics of zero and are scored by them. Repeated rows are scored alike;
    without labels every score is one half; an empty table gives no rows.
    """
    documents = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    described = materialize(documents.select("doc_id", held_out.alias("held_out"),
                                             statistics_of(F.col("text")).alias("statistics")), "quality")
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max("quality").alias("label"))
    model = fit(described.where(~F.col("held_out")).join(labels, "doc_id"))
    return (described.select("doc_id", "held_out", score(model, F.col("statistics")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
