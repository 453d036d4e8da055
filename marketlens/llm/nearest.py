"""Approximate nearest vectors by cosine: inverted lists, scanned a few dimensions at a time.

Vectors are grouped around centres fitted on a bounded sample; a query looks into the lists of its nearest
centres. Larger tables get more lists, and how many of them a query needs is measured: a fixed number of
trial queries is compared with all rows, and their true neighbours show how far to look. Within a list unit vectors are turned by one random rotation and kept in blocks of columns. After
each block the distance so far, scaled up to all dimensions, is tested against the best found: a candidate
that is too far with high confidence is abandoned and its remaining columns are never read.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import collected, materialize, read_table, sampled

COLUMNS = 16  # dimensions read between two tests
CONFIDENCE = 3.0  # how many deviations above the bound a scaled partial distance must be
CELL = 4096  # most vectors, and most queries, of a list that one task compares at once, on average


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or all zero, without null, NaN or infinite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 12) -> np.ndarray:
    """Directions of up to ``lists`` clusters of unit vectors, about forty sampled vectors each at least."""
    rng = np.random.default_rng(3)
    centres = sample[rng.permutation(len(sample))[:max(1, min(lists, len(sample) // 40))]]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        filled = np.linalg.norm(sums, axis=1) > 1e-9
        centres[filled] = unit(sums[filled])
    return centres


def scan(blocks: list[np.ndarray], query: np.ndarray, k: int, own: np.ndarray) -> np.ndarray:
    """Places of candidates that may be among the ``k`` nearest to a rotated unit query.

    ``blocks`` are the candidates' columns; ``own`` are the places that may not be found.
    """
    total = query.size
    near = ((blocks[0] - query[:blocks[0].shape[1]]) ** 2).sum(axis=1)
    near[own] = np.inf
    alive, seen = np.flatnonzero(near < np.inf), blocks[0].shape[1]
    near = near[alive]
    if alive.size > k and len(blocks) > 1:
        first = alive[np.argpartition(near, k - 1)[:k]]
        full = sum(((b[first] - query[s:s + b.shape[1]]) ** 2).sum(axis=1)
                   for b, s in zip(blocks, range(0, total, COLUMNS)))
        bound = full.max() + 1e-12
        for block in blocks[1:]:
            far = near * (total / seen) > bound * (1 + CONFIDENCE / np.sqrt(seen)) ** 2
            alive, near = alive[~far], near[~far]
            near = near + ((block[alive] - query[seen:seen + block.shape[1]]) ** 2).sum(axis=1)
            seen += block.shape[1]
        alive = alive[near <= bound + 1e-9]
    return alive


def best_matches(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query with exact cosines of the original vectors."""
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(rows.shape[1], rows.shape[1])))[0]
    turned, asked = unit(rows) @ rotation, unit(queries) @ rotation
    blocks = [np.ascontiguousarray(turned[:, s:s + COLUMNS]) for s in range(0, rows.shape[1], COLUMNS)]
    lengths = np.sqrt((rows * rows).sum(axis=1))
    places = pd.Series(np.arange(ids.size)).groupby(ids).indices
    found = []
    for query, point, query_id in zip(queries, asked, query_ids):
        at = scan(blocks, point, k, places.get(query_id, np.zeros(0, np.int64)))
        cosines = (rows[at] * query).sum(axis=1) / (lengths[at] * np.sqrt((query * query).sum()))
        top = np.lexsort((ids[at], -cosines))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[top]], "score": cosines[top]}))
    return pd.concat(found)


def lists_needed(listed: DataFrame, trials: pd.DataFrame, centres: np.ndarray, k: int, recall: float) -> int:
    """How many lists, nearest centre first, hold the share ``recall`` of the ``k`` true neighbours of ``trials``.

    Every task compares its rows with the trial vectors and hands on the best ``k`` of each.
    """
    ids, points = trials["vec_id"].to_numpy(), unit(np.stack(trials["embedding"]).astype(np.float64))

    def best(batches):
        scores, lists = np.full((len(ids), k), -np.inf), np.full((len(ids), k), -1)
        for rows in batches:
            if len(rows):
                near = points @ unit(np.stack(rows["embedding"]).astype(np.float64)).T
                near[ids[:, None] == rows["vec_id"].to_numpy()] = -np.inf
                scores = np.hstack([scores, near])
                lists = np.hstack([lists, np.broadcast_to(rows["list"].to_numpy(), near.shape)])
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                scores, lists = np.take_along_axis(scores, top, axis=1), np.take_along_axis(lists, top, axis=1)
        yield pd.DataFrame({"trial": np.repeat(np.arange(len(ids)), k), "score": scores.ravel(), "list": lists.ravel()})

    order = Window.partitionBy("trial").orderBy(F.desc("score"))
    found = collected(listed.select("vec_id", "embedding", "list").mapInPandas(best, "trial int, score double, list int")
                      .where(F.col("score") > float("-inf")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k))
    if found.empty:
        return 1
    places = np.argsort(np.argsort(-(points @ centres.T), axis=1), axis=1)
    return int(np.quantile(places[found["trial"], found["list"]], recall, method="higher")) + 1


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.95, trials: int = 200,
            max_sample: int = 20_000) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of the ``k`` nearest rows of each query row.

    ``vectors`` has ``vec_id`` and ``embedding``. Every row is a candidate but those with the query's own
    id; ties go to the smaller id. Vectors without a direction and those of an uncommon length take no part.
    Rows that share an id count as one, with the smallest of their vectors.
    The number of lists grows with the square root of the number of rows, up to one for 40 sampled rows;
    ``max_sample`` bounds that sample. A query looks into so many lists that about ``trials`` measured queries
    find the share ``recall`` of their neighbours, and into more where those hold too few candidates, so it gets
    fewer than ``k`` only if there are no more.
    """
    vectors = vectors.select("vec_id", "embedding", is_query.alias("asks")).where(
        usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    sizes = vectors.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("embedding") == sizes["d"])
    sample = collected(vectors.where(sampled(F.col("vec_id"), min(1.0, max_sample / sizes["n"]))).select("embedding"))
    sample = sample if len(sample) else collected(vectors.select("embedding").limit(1))
    centres = fit_centres(unit(np.stack(sample["embedding"]).astype(np.float64)), ceil(sizes["n"] ** 0.5 / 4))
    vectors = vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks"))

    def closest(rows: pd.Series) -> np.ndarray:
        return unit(np.stack(rows).astype(np.float64)) @ centres.T

    in_list = F.pandas_udf(lambda rows: pd.Series(np.argmax(closest(rows), axis=1)), "int")
    listed = materialize(vectors.withColumn("list", in_list("embedding")), "lists")
    tried = collected(listed.where(sampled(F.col("vec_id"), min(1.0, trials / sizes["n"]))).select("vec_id", "embedding"))
    probes = lists_needed(listed, tried, centres, k, recall) if len(tried) else len(centres)
    held = {r["list"]: r["n"] for r in listed.groupBy("list").agg(F.count("*").alias("n")).collect()}
    counts = np.array([held.get(k, 0) for k in range(len(centres))])

    def probed(rows: pd.Series) -> pd.Series:
        order = np.argsort(-closest(rows), axis=1)
        wanted = np.maximum(probes, (np.cumsum(counts[order], axis=1) <= k + 1).sum(axis=1) + 1)
        return pd.Series([o[:n] for o, n in zip(order, wanted)])

    queries = materialize(listed.where("asks").select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"),
        F.explode(F.pandas_udf(probed, "array<int>")("embedding")).alias("list")), "queries")
    asked = {r["list"]: r["n"] for r in queries.groupBy("list").agg(F.count("*").alias("n")).collect()}

    def parts(sizes: dict) -> Column:
        return F.element_at(F.array(*[F.lit(max(1, ceil(sizes.get(k, 0) / CELL))) for k in range(len(centres))]),
                            F.col("list") + 1)

    def part(key: str, sizes: dict) -> Column:
        return F.pmod(F.xxhash64(key), parts(sizes)).cast("int")

    def every(sizes: dict) -> Column:
        return F.explode(F.sequence(F.lit(0), parts(sizes) - 1))

    cells = ["list", "part", "asked"]
    candidates = listed.select("vec_id", "embedding", "list", part("vec_id", held).alias("part"), every(asked).alias("asked"))
    queries = queries.select("query_id", "query", "list", part("query_id", asked).alias("asked"), every(held).alias("part"))

    def compare(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_matches(np.stack(rows["embedding"]).astype(np.float64), rows["vec_id"].to_numpy(),
                            np.stack(wanted["query"]).astype(np.float64), wanted["query_id"].to_numpy(), k)

    found = candidates.groupBy(cells).cogroup(queries.groupBy(cells)).applyInPandas(
        compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of each one whose id is divisible by ``every``."""
    return nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % every == 0)
