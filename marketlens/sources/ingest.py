"""Turn landed rows into staged rows: prices, headlines and annual-report discussion text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import clean_filing_text, from_epoch_seconds, utc_wall, wall_time


def ingest_prices(bars: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Landed bars -> (ticker, time, close, volume), one row per bar, repeats kept.

    ``time`` is the exchange wall time (first 19 characters of ``bar_time``), the UTC
    offset dropped rather than applied. Rows whose time does not parse are dropped.
    With ``keep_landed_at`` the landing time is carried for keep-first dedupes.
    """
    cols = [F.col("ticker"), wall_time("bar_time").alias("time"), F.col("close"), F.col("volume")]
    if keep_landed_at:
        cols.append(F.col("landed_at"))
    return bars.select(*cols).where(F.col("time").isNotNull())


def ingest_news(feed: DataFrame, keep_polled_at: bool = False) -> DataFrame:
    """Flatten headline polls -> (ticker, news_time, title, url, source), one row per article.

    ``news_time`` is the publish time (epoch seconds) as UTC wall time. Null title,
    link or publisher become ''. Articles without a publish time are dropped; null
    or empty lists give no rows. Text is kept exactly as landed.
    """
    exploded = feed.select("ticker", "polled_at", F.explode("news").alias("a"))
    cols = [F.col("ticker"), from_epoch_seconds(F.col("a.provider_publish_time")).alias("news_time"),
            *article_fields(F.col("a"))]
    if keep_polled_at:
        cols.append(F.col("polled_at"))
    return exploded.where(F.col("a.provider_publish_time").isNotNull()).select(*cols)


def article_fields(article):
    """title, url and source of an article struct, a missing field becoming ''."""
    return [F.coalesce(article["title"], F.lit("")).alias("title"),
            F.coalesce(article["link"], F.lit("")).alias("url"),
            F.coalesce(article["publisher"], F.lit("")).alias("source")]


def filing_year(filed_at: str = "filed_at"):
    """UTC calendar year of a filing instant."""
    return F.year(utc_wall(filed_at))


def first_polled(news: DataFrame) -> DataFrame:
    """One row per headline (ticker, news_time, title): the earliest poll's, ties by smaller url then source."""
    key = ["ticker", "news_time", "title"]
    order = [F.col(c).asc_nulls_last() for c in ("polled_at", "url", "source")]
    ranked = news.withColumn("_rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).select(*key, "url", "source")


def newest_filings(sections: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Newest 10-K management discussion (item 7) per company and filing year, as landed.

    Years ``year(as_of) - 6`` to ``year(as_of)`` are kept. Per (ticker, year) the row with the latest ``filed_at``
    wins, ties by larger ``link``. Output: (business, date, filed_at, link, text) with ``date`` the four-digit
    year. Only 10-K item-7 rows of the years in range reach the shuffle.
    """
    year_now = dt.date.fromisoformat(as_of).year
    staged = (
        sections.where((F.col("form_type") == "10-K") & (F.col("item") == "7"))
        .where(filing_year().between(year_now - 6, year_now))
        .select(F.col("ticker").alias("business"), F.format_string("%04d", filing_year()).alias("date"),
                "filed_at", "link", "text")
    )
    newest = Window.partitionBy("business", "date").orderBy(F.col("filed_at").desc(), F.col("link").desc_nulls_last())
    return staged.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank")


def cleaned_filings(newest: DataFrame) -> DataFrame:
    """(business, date, finan_cond_result_op): cleaned texts of newest filings, without those left null or empty."""
    cleaned = newest.select("business", "date", clean_filing_text("text").alias("finan_cond_result_op"))
    return cleaned.where(F.length("finan_cond_result_op") > 0)


def ingest_filings(sections: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Cleaned text of the newest 10-K discussion per company and filing year (see ``newest_filings``)."""
    return cleaned_filings(newest_filings(sections, as_of))
