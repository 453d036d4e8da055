"""Shared building blocks of the jobs: the staged views every job starts from.

``symbols`` restricts a view to some tickers, given as a list, which becomes part of the scan, or as a table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import prices as P
from marketlens.operators import sentiment as S
from marketlens.sources.ingest import ingest_filings, ingest_news, ingest_prices
from marketlens.sources.landed import read_landed


def _landed(spark: SparkSession, root: str, name: str, symbols: P.Symbols) -> DataFrame:
    return P.for_symbols(read_landed(spark, root, name), symbols)


def staged_prices(spark: SparkSession, root: str, keep_landed_at: bool = False, symbols: P.Symbols = None,
                  first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Staged price rows, of the days from ``first_day`` to ``last_day`` where given.

    Bar times are text that starts with the ISO date, so the day bounds are plain text comparisons that Parquet
    can check against its statistics before any time is parsed.
    """
    bars = _landed(spark, root, "price_bars", symbols)
    if first_day is not None:
        bars = bars.where(F.col("bar_time") >= first_day.isoformat())
    if last_day is not None:
        bars = bars.where(F.col("bar_time") < (last_day + dt.timedelta(days=1)).isoformat())
    return ingest_prices(bars, keep_landed_at=keep_landed_at)


def daily_from_landed(spark: SparkSession, root: str, symbols: P.Symbols = None,
                      first_day: dt.date | None = None, last_day: dt.date | None = None) -> DataFrame:
    """Daily prices over every landed bar: the first bar of each (ticker, day)."""
    return P.daily_prices(staged_prices(spark, root, symbols=symbols, first_day=first_day, last_day=last_day))


def raw_from_landed(spark: SparkSession, root: str) -> DataFrame:
    """One row per (ticker, time), the earliest landing winning."""
    return P.raw_prices(staged_prices(spark, root, keep_landed_at=True))


def staged_news(spark: SparkSession, root: str, keep_polled_at: bool = False,
                symbols: P.Symbols = None) -> DataFrame:
    return ingest_news(_landed(spark, root, "news_feed", symbols), keep_polled_at=keep_polled_at)


def headlines(spark: SparkSession, root: str, symbols: P.Symbols = None) -> DataFrame:
    return S.distinct_headlines(staged_news(spark, root, symbols=symbols))


def lexicon(spark: SparkSession, root: str) -> DataFrame:
    """The sentiment word list: (token, valence)."""
    return read_landed(spark, root, "sentiment_lexicon")


def staged_filings(spark: SparkSession, root: str, as_of: str = "2025-01-01",
                   symbols: P.Symbols = None) -> DataFrame:
    return ingest_filings(_landed(spark, root, "filing_sections", symbols), as_of)


def days_before(as_of: str, days: int) -> dt.date:
    return dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
