"""Sentiment and price analysis jobs: news impact, filing trends and their parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_wall
from marketlens.operators import prices as P
from marketlens.operators import sentiment as S
from marketlens.operators.filings import price_reactions
from marketlens.operators.peers import peer_symbols as most_correlated
from marketlens.operators.rewrites import text_changes, with_year_before
from marketlens.plans.common import daily_from_landed, headlines, lexicon, staged_filings, staged_news
from marketlens.sources import tables as T
from marketlens.sources.ingest import first_polled, newest_filings
from marketlens.sources.landed import read_landed


def score_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Compound score of every distinct headline (ticker, news_time, title)."""
    return S.score_headlines(headlines(spark, root), lexicon(spark, root))


def label_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Positive / Negative / Neutral label of every distinct headline from its lower-cased title."""
    return S.label_headlines(headlines(spark, root), lexicon(spark, root))


def normalize_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct headline with its lower-cased title."""
    return S.normalized_titles(headlines(spark, root))


def sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Headlines per sentiment label and symbol, ranked."""
    return S.sentiment_counts(label_headlines(spark, root))


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean headline score and headline count per symbol and UTC day."""
    return S.daily_sentiment(score_headlines(spark, root))


def join_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol-day's mean headline score next to that day's close and volume."""
    return S.join_daily_sentiment(daily_from_landed(spark, root), daily_sentiment(spark, root))


def _rounded_daily_sentiment(spark: SparkSession, root: str, symbols: list[str] | None) -> DataFrame:
    scored = S.score_headlines(headlines(spark, root, symbols), lexicon(spark, root))
    return S.daily_sentiment(scored, digits=6)


def news_impact(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """Per symbol: days with both news and a price, and the slopes of close and volume on sentiment.

    One lazy plan: flatten and dedupe headlines, score them on the executors,
    average per day (rounded to 6 places), join to the first bar of each day and
    fit both slopes with one partial aggregation.
    """
    joined = S.join_daily_sentiment(daily_from_landed(spark, root, symbols),
                                    _rounded_daily_sentiment(spark, root, symbols))
    return S.sentiment_impact(joined)


def news_impact_returns(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """Per symbol: slopes of the next trading day's return and volume change on a day's headline sentiment.

    Unlike ``news_impact``, the slopes do not depend on a symbol's price level, so symbols can be compared.
    """
    changes = S.next_day_changes(daily_from_landed(spark, root, symbols))
    return S.sentiment_impact_on_changes(_rounded_daily_sentiment(spark, root, symbols), changes)


def impact_report(spark: SparkSession, root: str) -> DataFrame:
    """News-impact slopes printed with two decimals."""
    return S.impact_report(news_impact(spark, root))


def sentiment_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Mean headline sentiment and number of headlines per publisher and month."""
    first = first_polled(staged_news(spark, root, keep_polled_at=True))
    return S.sentiment_by_publisher(S.score_texts(first, [*S.HEADLINE_KEY, "source"], "title", lexicon(spark, root)))


def market_summary(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """Per day over all symbols: rises and falls, mean return, total volume, best and worst symbol."""
    return P.market_summary(daily_from_landed(spark, root, symbols))


def score_filings(spark: SparkSession, root: str, as_of: str = "2025-01-01",
                  symbols: list[str] | None = None) -> DataFrame:
    """Compound score of each staged annual-report discussion text."""
    texts = staged_filings(spark, root, as_of, symbols)
    return S.score_texts(texts, ["business", "date"], "finan_cond_result_op", lexicon(spark, root))


def filing_reaction(spark: SparkSession, root: str, as_of: str = "2025-01-01", horizons: tuple[int, ...] = (1, 5, 20),
                    symbols: P.Symbols = None) -> DataFrame:
    """Price moves after each annual report, the market's over the same days, and the report's sentiment.

    ``symbols`` restricts the reports; the market is always every ticker. Daily closes and scores are written once and
    read by every step.
    """
    folder = T.fresh_warehouse(spark, "filing-reaction")
    daily_from_landed(spark, root).select("ticker", "date", "close").write.parquet(f"{folder}/daily")
    score_filings(spark, root, as_of, symbols).select("business", "date", F.col("score").alias("sentiment")) \
        .write.parquet(f"{folder}/scores")
    sections = P.for_symbols(read_landed(spark, root, "filing_sections"), symbols)
    filings = newest_filings(sections, as_of).join(spark.read.parquet(f"{folder}/scores"), ["business", "date"]).select(
        F.col("business").alias("ticker"), F.col("date").cast("int").alias("year"),
        F.to_date(utc_wall("filed_at")).alias("filed_on"), "sentiment")
    moves = price_reactions(filings.drop("sentiment"), spark.read.parquet(f"{folder}/daily"), horizons)
    return moves.join(filings.drop("filed_on"), ["ticker", "year"])


def yearly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean filing score per company and year."""
    return S.yearly_sentiment(score_filings(spark, root))


def yearly_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Average close, total volume and day count per symbol and calendar year."""
    return P.yearly_price_stats(daily_from_landed(spark, root))


def filing_trends(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """Per symbol and year: filing sentiment next to average close and total volume.

    Both sides are reduced to (symbol, year) before the join.
    """
    sent = S.yearly_sentiment(score_filings(spark, root, symbols=symbols))
    stats = P.yearly_price_stats(daily_from_landed(spark, root, symbols))
    return S.join_yearly_sentiment(sent, stats).select("ticker", "year", "sentiment", "avg_price", "total_volume")


def filing_sentiment_change(spark: SparkSession, root: str, symbols: list[str] | None = None) -> DataFrame:
    """Year-over-year change of each company's report sentiment next to that of its average price."""
    return S.yearly_changes(filing_trends(spark, root, symbols))


def filing_text_change(spark: SparkSession, root: str, as_of: str = "2025-01-01", symbols: P.Symbols = None) -> DataFrame:
    """How much each company rewrote its report discussion since the year before, and its commonest new words.

    Years without a report the year before have no row.
    """
    texts = staged_filings(spark, root, as_of, symbols).select(
        F.col("business").alias("ticker"), F.col("date").cast("int").alias("year"), F.col("finan_cond_result_op").alias("text"))
    pairs = f"{T.fresh_warehouse(spark, 'text-change')}/pairs"
    with_year_before(texts).write.parquet(pairs)
    return text_changes(spark.read.parquet(pairs))


def peer_symbols(spark: SparkSession, root: str, symbols: DataFrame | None = None, k: int = 10, min_days: int = 60,
                 as_of: str = "2025-01-01") -> DataFrame:
    """For each ticker of ``symbols``, the ``k`` symbols whose daily returns correlate most with its own.

    By default these are the companies with an annual report in the seven years up to ``as_of``.
    """
    if symbols is None:
        symbols = staged_filings(spark, root, as_of).select(F.col("business").alias("ticker"))
    returns = f"{T.fresh_warehouse(spark, 'peers')}/returns"
    P.daily_returns(daily_from_landed(spark, root)).select("ticker", "date", "r").write.parquet(returns)
    return most_correlated(spark.read.parquet(returns), symbols, k, min_days)
