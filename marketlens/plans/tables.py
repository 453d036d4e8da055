"""Table-level jobs over landed prices, headlines and filings: staging views and audits."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_midnight
from marketlens.operators import filings as FL
from marketlens.operators import prices as P
from marketlens.operators.sentiment import distinct_headlines
from marketlens.plans.common import (daily_from_landed, days_before, raw_from_landed, staged_filings, staged_news,
                                     staged_prices)
from marketlens.sources.landed import read_landed


def ingest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Landed bars as staged rows (ticker, wall-clock time, close, volume), repeats kept."""
    return staged_prices(spark, root)


def ingest_news(spark: SparkSession, root: str) -> DataFrame:
    """Landed headline polls flattened to one row per article."""
    return staged_news(spark, root)


def ingest_filings(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Cleaned management discussion of each company's newest 10-K per filing year."""
    return staged_filings(spark, root, as_of)


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """First bar of each symbol and calendar day."""
    return daily_from_landed(spark, root)


def yearly_price_means(spark: SparkSession, root: str) -> DataFrame:
    """Average close and volume per symbol and year over raw staged rows."""
    return P.yearly_price_means(raw_from_landed(spark, root))


def backfill_window(spark: SparkSession, root: str, as_of: str = "2025-01-01", from_days: int = 1095,
                    to_days: int = 2190) -> DataFrame:
    """Staged rows from a past range of days, closed at both ends."""
    return P.backfill_window(staged_prices(
        spark, root, first_day=days_before(as_of, to_days), last_day=days_before(as_of, from_days)),
        as_of, from_days, to_days)


def combine_backfill_slices(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Thirteen 180-day backfill slices concatenated, duplicates kept, with their slice number."""
    return P.backfill_slices(staged_prices(spark, root), as_of)


def trailing_window(spark: SparkSession, root: str, as_of: str = "2025-01-01", days: int = 730) -> DataFrame:
    """Daily prices from ``days`` before ``as_of`` on."""
    return P.trailing_window(daily_from_landed(spark, root, first_day=days_before(as_of, days)), as_of, days)


def new_rows(spark: SparkSession, root: str, cutoff: str = "2024-12-01") -> DataFrame:
    """Daily rows of all landings whose key is absent from the daily rows of landings before ``cutoff``."""
    staged = staged_prices(spark, root, keep_landed_at=True)
    existing = P.daily_prices(staged.where(F.col("landed_at") < utc_midnight(cutoff)))
    batch = P.daily_prices(staged)
    return P.new_rows(batch, existing, ["ticker", "date"])


def page_rows(spark: SparkSession, root: str, size: int = 500, offset: int = 0) -> DataFrame:
    """One page of the daily table ordered by (ticker, date)."""
    return P.page(daily_from_landed(spark, root), size, offset)


def for_symbols(spark: SparkSession, root: str, symbols: P.Symbols = ("QVZ",)) -> DataFrame:
    """Daily prices of the symbols in a list or table (all when None)."""
    return daily_from_landed(spark, root, symbols)


def calendar_filter(spark: SparkSession, root: str, year: int | None = 2021, quarter: int | None = None,
                    month: int | None = None, week: int | None = None,
                    between: tuple[str, str] | None = None) -> DataFrame:
    """Daily prices matching every given calendar predicate."""
    return P.calendar_filter(daily_from_landed(spark, root), year, quarter, month, week, between)


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Calendar fields of each daily price date."""
    return P.calendar_parts(daily_from_landed(spark, root))


def period_rollup(spark: SparkSession, root: str, grain: str = "month") -> DataFrame:
    """Average close, total volume and day count per symbol and period."""
    return P.period_rollup(daily_from_landed(spark, root), grain)


def average_price_by_year(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Average daily close by company for one year, ordered by ticker."""
    daily = daily_from_landed(spark, root, first_day=dt.date(year, 1, 1), last_day=dt.date(year, 12, 31))
    return P.average_price_by_year(daily, year).orderBy("ticker")


def distinct_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Sorted, numbered list of symbols with landed prices."""
    return P.distinct_symbols(read_landed(spark, root, "price_bars", ["ticker"]))


def ordered_series(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's daily rows numbered in date order."""
    return P.ordered_series(daily_from_landed(spark, root))


def calendar_tail(spark: SparkSession, root: str, years: int = 2) -> DataFrame:
    """Each symbol's daily rows of its last ``years`` calendar years."""
    return P.calendar_tail(daily_from_landed(spark, root), years)


def min_history(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """Daily rows of symbols with at least ``n`` rows."""
    return P.min_history(daily_from_landed(spark, root), n)


def forecast_date(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's last daily date and the day after it."""
    return P.forecast_date(daily_from_landed(spark, root))


def row_counts(spark: SparkSession, root: str, as_of: str = "2025-01-01") -> DataFrame:
    """Per-symbol load audit: landed bars, staged and promoted price rows, headlines and filings.

    Each count is a partial aggregation by ticker; the small per-ticker results are
    joined to all tickers found in any landed table, also those with nothing staged yet.
    """
    bars = read_landed(spark, root, "price_bars", ["ticker"]).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("landed_bars"))
    known = reduce(DataFrame.union, [read_landed(spark, root, t, ["ticker"]).distinct()
                                     for t in ("price_bars", "news_feed", "filing_sections")]).distinct()
    raw = staged_prices(spark, root).select("ticker", "time").distinct().groupBy("ticker").agg(
        F.count(F.lit(1)).alias("raw_prices"))
    daily = daily_from_landed(spark, root).groupBy("ticker").agg(F.count(F.lit(1)).alias("daily_rows"))
    heads = distinct_headlines(staged_news(spark, root)).groupBy("ticker").agg(F.count(F.lit(1)).alias("headlines"))
    files = staged_filings(spark, root, as_of).groupBy(F.col("business").alias("ticker")).agg(
        F.count(F.lit(1)).alias("filings"))
    out = known
    for part in (bars, raw, daily, heads, files):
        out = out.join(part, "ticker", "left")
    counts = ["landed_bars", "raw_prices", "daily_rows", "headlines", "filings"]
    return out.select("ticker", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def latest_filing(spark: SparkSession, root: str) -> DataFrame:
    """Newest 10-K per company and filing year, with its distinct filing count."""
    return FL.latest_filing(read_landed(spark, root, "filing_sections"))


def clean_filing_text(spark: SparkSession, root: str) -> DataFrame:
    """Every section with text, cleaned for indexing."""
    return FL.clean_sections(read_landed(spark, root, "filing_sections"))


def drop_empty_text(spark: SparkSession, root: str) -> DataFrame:
    """Sections whose text is present and non-empty, all columns."""
    return FL.drop_empty_text(read_landed(spark, root, "filing_sections"))


def pending_filings(spark: SparkSession, root: str) -> DataFrame:
    """Staged filing keys not yet in the search ledger."""
    return FL.pending_filings(staged_filings(spark, root), read_landed(spark, root, "filing_ledger"))


def get_filings(spark: SparkSession, root: str) -> DataFrame:
    """Staged texts of the keys listed in the ledger."""
    return FL.get_filings(staged_filings(spark, root), read_landed(spark, root, "filing_ledger"))


def normalize_spaces(spark: SparkSession, root: str) -> DataFrame:
    """Staged filing texts with no-break spaces made plain."""
    return FL.with_plain_spaces(staged_filings(spark, root))


def chunks_per_filing(spark: SparkSession, root: str) -> DataFrame:
    """Chunk counts per indexed filing and whether the ledger records it."""
    return FL.chunks_per_filing(read_landed(spark, root, "chunk_store"), read_landed(spark, root, "filing_ledger"))


def unledgered_chunks(spark: SparkSession, root: str) -> DataFrame:
    """Filings with stored vectors but no ledger row."""
    return FL.unledgered_chunks(read_landed(spark, root, "chunk_store"), read_landed(spark, root, "filing_ledger"))
