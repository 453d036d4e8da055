"""Forecasting jobs: fit every symbol in one job, then append to or replace the forecast table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import clean_filing_text, utc_wall
from marketlens.operators import direction as D
from marketlens.operators import forecast as FC
from marketlens.operators import prices as P
from marketlens.operators import sentiment as S
from marketlens.plans.common import daily_from_landed, days_before, lexicon, staged_news
from marketlens.sources import snapshots as SN
from marketlens.sources import tables as T
from marketlens.sources.landed import read_landed

RUN_TIME = "2025-01-01 06:00:00"
FORECAST = ["ticker", "date", "arima_forecast", "sarima_forecast"]


def trailing_series(spark: SparkSession, root: str, as_of: str = "2025-01-01", days: int = 730,
                    symbols: P.Symbols = None) -> DataFrame:
    """Daily closes of the last ``days`` days, non-null, symbols with two or more points."""
    daily = daily_from_landed(spark, root, symbols, first_day=days_before(as_of, days)) \
        .where(F.col("close").isNotNull())
    return FC.model_series(P.trailing_window(daily, as_of, days))


def calendar_series(spark: SparkSession, root: str, years: int = 2) -> DataFrame:
    """Daily closes of each symbol's last ``years`` calendar years, non-null, two or more points."""
    daily = daily_from_landed(spark, root).where(F.col("close").isNotNull())
    return FC.model_series(P.calendar_tail(daily, years))


def forecast_arima(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """One-step ARIMA(5,1,0) next-close forecast for every symbol."""
    return FC.forecast_next(trailing_series(spark, root, as_of))


def forecast_sarima(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """One-step seasonal ARIMA (1,1,1)(1,1,1) period-12 next-close forecast for every symbol."""
    return FC.forecast_all(trailing_series(spark, root, as_of), arima=False, sarima=True)


def tune_forecasts(spark: SparkSession, root: str, as_of: str = "2025-01-01", test_days: int = 90,
                   on_error: str = "skip", symbols: P.Symbols = None) -> DataFrame:
    """How many past days each symbol's forecast should use, by the error on the last ``test_days`` days, and its next close."""
    series = trailing_series(spark, root, as_of, symbols=symbols)
    return FC.tuned_forecasts(series, days_before(as_of, test_days), on_error=on_error)


def _with_run_time(df: DataFrame, created_at: str) -> DataFrame:
    return df.withColumn("created_at", F.lit(created_at).cast("timestamp_ntz"))


def run_forecasts(spark: SparkSession, root: str, as_of: str = "2025-01-01", created_at: str = RUN_TIME,
                  warehouse: str | None = None, symbols: P.Symbols = None, on_error: str = "skip") -> DataFrame:
    """Fit every symbol's last 730 days and append the forecasts with their run time; returns the rows appended.

    No duplicate check: a rerun appends a second row per symbol. A symbol whose fit fails is left out; with
    ``on_error='raise'`` it ends the run instead, before anything is appended.
    """
    wh = warehouse or T.fresh_warehouse(spark, "forecasts")
    path = T.ensure_tables(spark, wh, ["forecasts"])["forecasts"]
    staged = f"{T.fresh_warehouse(spark, 'new-forecasts')}/rows"
    rows = _with_run_time(FC.forecast_all(trailing_series(spark, root, as_of, symbols=symbols), on_error=on_error), created_at)
    FC.finite_forecasts(rows).write.parquet(staged)
    new_rows = T.read_table(spark, staged, T.TARGET_SCHEMAS["forecasts"])
    new_rows.write.mode("append").parquet(path)
    return new_rows


def append_forecasts(spark: SparkSession, root: str, as_of: str = "2025-01-01", created_at: str = RUN_TIME,
                     warehouse: str | None = None) -> DataFrame:
    """Append a run's finite forecasts to a copy of the forecast log; old rows stay untouched."""
    path = T.table_dir(warehouse or T.fresh_warehouse(spark, "append-forecasts"), "forecasts")
    read_landed(spark, root, "forecast_log").write.mode("overwrite").parquet(path)
    rows = _with_run_time(FC.forecast_all(trailing_series(spark, root, as_of)), created_at)
    FC.finite_forecasts(rows).write.mode("append").parquet(path)
    return T.read_table(spark, path, T.TARGET_SCHEMAS["forecasts"])


def _replaced_log(spark: SparkSession, root: str, fresh: DataFrame, warehouse: str) -> DataFrame:
    """A copy of the forecast log, as a snapshot table, after its replacement by ``fresh`` unless that is empty."""
    table = T.table_dir(warehouse, "forecast_versions")
    SN.write_snapshot(spark, table, read_landed(spark, root, "forecast_log").select(*FORECAST))
    SN.replace_unless_empty(spark, table, fresh.select(*FORECAST))
    return SN.read_current(spark, table)


def replace_forecasts(spark: SparkSession, root: str, cutoff: str = "2024-12-20",
                      warehouse: str | None = None) -> DataFrame:
    """Replace a copy of the forecast log with its rows created since ``cutoff``, unless there are none."""
    fresh = read_landed(spark, root, "forecast_log").where(F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    return _replaced_log(spark, root, fresh, warehouse or T.fresh_warehouse(spark, "replace-forecasts"))


def retrain_forecasts(spark: SparkSession, root: str, years: int = 2, warehouse: str | None = None) -> DataFrame:
    """Fit every symbol's last two calendar years and replace the forecast table unless nothing came out."""
    fresh = FC.finite_forecasts(FC.forecast_all(calendar_series(spark, root, years)))
    return _replaced_log(spark, root, fresh, warehouse or T.fresh_warehouse(spark, "retrain"))


def latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored forecast per symbol, with its date as text."""
    return FC.latest_forecast(read_landed(spark, root, "forecast_log"))


def forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """How close stored forecasts came to the realised close, per symbol and model."""
    return FC.forecast_accuracy(read_landed(spark, root, "forecast_log"), daily_from_landed(spark, root))


def backtest_forecasts(spark: SparkSession, root: str, on_error: str = "skip", warehouse: str | None = None,
                       symbols: P.Symbols = None) -> DataFrame:
    """Month by month over each symbol's history: both models' next-close forecasts and what the close became.

    The mean absolute errors per symbol, also of repeating the last close, are written to the table
    ``backtest_errors`` under ``warehouse``.
    """
    wh = warehouse or T.fresh_warehouse(spark, "backtest")
    closes = daily_from_landed(spark, root, symbols).where(F.col("close").isNotNull()).select("ticker", "date", "close")
    FC.backtest(closes, on_error=on_error).write.parquet(f"{wh}/backtest")
    rows = spark.read.parquet(f"{wh}/backtest")
    FC.backtest_errors(rows).write.parquet(f"{wh}/backtest_errors")
    return rows


def scored_headlines(spark: SparkSession, root: str, symbols: P.Symbols) -> DataFrame:
    """Headline scores by the day a headline was both published and first polled."""
    first = staged_news(spark, root, keep_polled_at=True, symbols=symbols).groupBy(*S.HEADLINE_KEY).agg(
        F.min("polled_at").alias("polled_at"))
    scored = S.score_texts(first, [*S.HEADLINE_KEY, "polled_at"], "title", lexicon(spark, root))
    known = F.greatest(F.to_date("news_time"), F.to_date(utc_wall("polled_at")))
    return scored.select("ticker", known.alias("date"), "score")


def scored_reports(spark: SparkSession, root: str, symbols: P.Symbols) -> DataFrame:
    """Scores of all annual-report discussions by filing day, amended and replaced ones included."""
    sections = P.for_symbols(read_landed(spark, root, "filing_sections"), symbols)
    reports = sections.where((F.col("form_type") == "10-K") & (F.col("item") == "7")).groupBy(
        "ticker", "filed_at", "link").agg(F.max("text").alias("text")).withColumn("text", clean_filing_text("text"))
    scored = S.score_texts(reports.where(F.length("text") > 0), ["ticker", "filed_at", "link"], "text", lexicon(spark, root))
    return scored.select("ticker", F.to_date(utc_wall("filed_at")).alias("date"), "score")


def save_direction_model(spark: SparkSession, root: str, news: DataFrame, reports: DataFrame, cutoff: str, model: str,
                         path: str) -> None:
    """Save the model that ``predict_direction`` uses from ``cutoff`` on; days from then on take no part."""
    daily = daily_from_landed(spark, root, last_day=days_before(cutoff, 1))
    features = f"{T.fresh_warehouse(spark, 'direction-training')}/features"
    D.known_features(daily, news, reports).write.parquet(features)
    D.save_direction(spark.read.parquet(features).where(F.col("next_date") < F.lit(cutoff).cast("date")), model, path)


def predict_direction(spark: SparkSession, root: str, cutoff: str = "2024-07-01", model: str = "logistic",
                      warehouse: str | None = None, symbols: P.Symbols = None) -> DataFrame:
    """Probability that each symbol's next close is higher, for every day from ``cutoff`` on.

    ``model`` is ``logistic`` or ``boosted trees``. Both learn from the days whose next close is older than
    ``cutoff``, and how well each did afterwards is written to the table ``direction_accuracy`` under ``warehouse``.
    """
    if model not in D.MODELS:
        raise ValueError(f"model must be one of {list(D.MODELS)}")
    wh = warehouse or T.fresh_warehouse(spark, "direction")
    D.known_features(daily_from_landed(spark, root, symbols), scored_headlines(spark, root, symbols),
                     scored_reports(spark, root, symbols)).write.parquet(f"{wh}/direction_features")
    known = spark.read.parquet(f"{wh}/direction_features")
    day = F.lit(cutoff).cast("date")
    training, scored = known.where(F.col("next_date") < day), known.where(F.col("date") >= day)
    probabilities = {name: f"p_{k}" for k, name in enumerate(D.MODELS)}
    for name, column in probabilities.items():
        scored = D.rise_probability(scored, training, name, column)
    scored.select("ticker", "date", "up", *probabilities.values()).write.parquet(f"{wh}/direction")
    rows = spark.read.parquet(f"{wh}/direction")
    D.direction_accuracy(rows, probabilities).write.parquet(f"{wh}/direction_accuracy")
    return rows.select("ticker", "date", F.col(probabilities[model]).alias("probability"), "up")
