"""Whether each symbol's next close is higher: what is known on a day, and models that learn from it."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import new_work_dir

FEATURES = ["return_1", "return_5", "return_20", "volatility", "volume_change", "news_sentiment", "news_count",
            "report_sentiment"]
NEWS_DAYS = 7
MODELS = {
    "logistic": lambda: LogisticRegression(regParam=0.02),
    "boosted trees": lambda: GBTClassifier(maxIter=10, maxDepth=3, stepSize=0.1, seed=7),
}


def price_features(daily: DataFrame) -> DataFrame:
    """Daily rows with returns, volatility and volume change up to that row, and ``up`` and ``next_date`` from the next.

    ``up`` is null without a next row or with a null close on either side.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    month = by_date.rowsBetween(-19, 0)

    def change(rows: int) -> Column:
        before = F.lag("close", rows).over(by_date)
        return F.when(before > 0, F.greatest(F.lit(-0.5), F.least(F.lit(0.5), F.col("close") / before - 1)))

    mean_volume = F.avg("volume").over(month)
    rows = daily.select(
        "ticker", "date", *[change(n).alias(f"return_{n}") for n in (1, 5, 20)],
        F.when(mean_volume > 0, F.least(F.lit(3.0), F.col("volume") / mean_volume - 1)).alias("volume_change"),
        F.lead("date").over(by_date).alias("next_date"),
        (F.lead("close").over(by_date) > F.col("close")).alias("up"))
    return rows.withColumn("volatility", F.stddev("return_1").over(month))


def known_features(daily: DataFrame, headlines: DataFrame, reports: DataFrame) -> DataFrame:
    """(ticker, date, next_date, up) of each daily row with ``FEATURES`` that rest on nothing later than its date.

    ``headlines`` and ``reports`` have ``ticker``, ``score`` and ``date``, the day they became known. A row gets the
    mean score of the last ``NEWS_DAYS`` days' headlines and that of the newest report. All three are lined up by
    date in one window per ticker, over rows already reduced to one a day. What is missing counts as 0.
    """
    news = headlines.groupBy("ticker", "date").agg(F.sum("score").alias("news_sum"), F.count("score").alias("news_n"))
    filed = reports.groupBy("ticker", "date").agg(F.avg("score").alias("report"))
    events = price_features(daily).withColumn("is_price", F.lit(True)).unionByName(news, allowMissingColumns=True) \
        .unionByName(filed, allowMissingColumns=True)
    by_day = Window.partitionBy("ticker").orderBy(F.unix_date("date"))
    recent = by_day.rangeBetween(1 - NEWS_DAYS, 0)
    n_news = F.coalesce(F.sum("news_n").over(recent), F.lit(0))
    lined_up = events.select(
        "*", (F.sum("news_sum").over(recent) / F.greatest(n_news, F.lit(1))).alias("news_sentiment"),
        F.log1p(n_news).alias("news_count"),
        F.last("report", ignorenulls=True).over(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("report_sentiment"))
    return lined_up.where("is_price").select(
        "ticker", "date", "next_date", "up", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES])


def fit_direction(training: DataFrame, model: str, path: str) -> PipelineModel:
    """The model named ``model``, fitted on the rows of ``training`` with a known outcome, saved at ``path`` and loaded.

    A loaded model has no summary of its training, which would drag the whole session into every task.
    """
    steps = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), MODELS[model]()])
    steps.fit(training.where("up IS NOT NULL").withColumn("label", F.col("up").cast("double"))).write().save(path)
    return PipelineModel.load(path)


def save_direction(training: DataFrame, model: str, path: str) -> None:
    """Learn from ``training`` and save what ``load_direction`` needs under ``path``.

    Where ``training`` holds no rise or no fall there is nothing to tell apart, and the smoothed share of rises is saved
    instead of a model. The row that names either is written last, so an attempt that broke off doesn't count.
    """
    seen = training.agg(F.count("up").alias("n"), F.count_if("up").alias("rises")).first()
    share, name = None, None
    if seen["rises"] in (0, seen["n"]):
        share = (seen["rises"] + 1) / (seen["n"] + 2)
    else:
        name = f"model-{uuid4().hex[:12]}"
        fit_direction(training, model, f"{path}/{name}")
    training.sparkSession.createDataFrame([(share, name)], "share double, model string").write.mode("append") \
        .parquet(f"{path}/saved")


def load_direction(spark: SparkSession, path: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that adds the probability of a higher next close to rows of features, under a given name."""
    saved = spark.read.parquet(f"{path}/saved").first()
    if saved["model"] is None:
        return lambda known, out: known.withColumn(out, F.lit(saved["share"]))
    fitted = PipelineModel.load(f"{path}/{saved['model']}")
    return lambda known, out: fitted.transform(known).select(*known.columns, vector_to_array("probability")[1].alias(out))


def rise_probability(known: DataFrame, training: DataFrame, model: str, out: str) -> DataFrame:
    """Add column ``out``, the probability that the next close is higher, as learned from ``training``."""
    path = new_work_dir(known.sparkSession, "direction-model")
    save_direction(training, model, path)
    return load_direction(known.sparkSession, path)(known, out)


def direction_accuracy(scored: DataFrame, probabilities: dict[str, str]) -> DataFrame:
    """Per model: rows with a known outcome, the share it got right, and its mean log loss.

    ``probabilities`` names each model's column.
    """
    models = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), F.col(column).alias("p"))
                                 for name, column in probabilities.items()]))
    rows = scored.where("up IS NOT NULL").select("up", models.alias("m")).select("up", "m.*")
    given = F.greatest(F.when(F.col("up"), F.col("p")).otherwise(1 - F.col("p")), F.lit(1e-15))
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(((F.col("p") > 0.5) == F.col("up")).cast("int")).alias("accuracy"),
        F.avg(-F.log(given)).alias("log_loss"))
