"""Batch loads: staging prices, headlines and filings into target tables without duplicate keys.

Each job writes Parquet folders under a warehouse folder (by default a fresh
folder under the session's checkpoint root) and returns a DataFrame over what
it wrote. Every append is "batch minus stored keys", so reruns add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import utc_midnight
from marketlens.operators import prices as P
from marketlens.plans.common import days_before, staged_news, staged_prices
from marketlens.sources import snapshots as SN
from marketlens.sources import tables as T
from marketlens.sources.ingest import first_polled, ingest_filings
from marketlens.sources.landed import read_landed

PRICE_KEY = ["ticker", "time"]
NEWS_KEY = ["ticker", "news_time", "title"]
DAILY_KEY = ["ticker", "date"]
FILING_KEY = ["business", "date"]


def _midnight(day: str, days_back: int) -> F.Column:
    return F.lit((dt.date.fromisoformat(day) - dt.timedelta(days=days_back)).isoformat()).cast("timestamp_ntz")


def _append_prices(spark: SparkSession, staged: DataFrame, path: str) -> int:
    return T.append_new(spark, P.raw_prices(staged), path, PRICE_KEY, "raw_prices", source=staged)


def daily_load(spark: SparkSession, root: str, as_of: str = "2025-01-01", warehouse: str | None = None) -> DataFrame:
    """Stage landed prices, headlines and filings and promote the last week of prices.

    Order: create targets if absent; raw_prices (all bars, earliest landing per
    key); raw_news (published within 2,555 days of ``as_of``); daily_prices from
    raw_prices rows of the last 7 days (so raw_prices is written first);
    raw_filings. Returns (table_name, rows_added); a second run adds 0 everywhere.
    """
    wh = warehouse or T.fresh_warehouse(spark, "daily-load")
    paths = T.ensure_tables(spark, wh, ["raw_prices", "raw_news", "daily_prices", "raw_filings"])
    added = {}
    staged = staged_prices(spark, root, keep_landed_at=True)
    added["raw_prices"] = _append_prices(spark, staged, paths["raw_prices"])

    news = staged_news(spark, root, keep_polled_at=True)
    recent_news = news.where(F.col("news_time") >= _midnight(as_of, 2555))
    added["raw_news"] = T.append_new(spark, first_polled(recent_news), paths["raw_news"], NEWS_KEY)

    stored_raw = T.read_target(spark, paths["raw_prices"], "raw_prices")
    promoted = P.daily_prices(stored_raw.where(F.col("time") >= _midnight(as_of, 7)))
    added["daily_prices"] = T.append_new(spark, promoted, paths["daily_prices"], DAILY_KEY, "daily_prices")

    filings = ingest_filings(read_landed(spark, root, "filing_sections"), as_of)
    added["raw_filings"] = T.append_new(spark, filings, paths["raw_filings"], FILING_KEY)
    order = ["raw_prices", "raw_news", "daily_prices", "raw_filings"]
    return spark.createDataFrame([(name, added[name]) for name in order], "table_name string, rows_added bigint")


def append_new_prices(spark: SparkSession, root: str, cutoff: str = "2024-12-01",
                      warehouse: str | None = None) -> DataFrame:
    """Stage bars landed before ``cutoff``, then append later landings whose (ticker, time) is new."""
    wh = warehouse or T.fresh_warehouse(spark, "append-prices")
    path = T.ensure_tables(spark, wh, ["raw_prices"])["raw_prices"]
    staged = staged_prices(spark, root, keep_landed_at=True)
    before = F.col("landed_at") < utc_midnight(cutoff)
    _append_prices(spark, staged.where(before), path)
    _append_prices(spark, staged.where(~before), path)
    return T.read_target(spark, path, "raw_prices")


def append_new_news(spark: SparkSession, root: str, cutoff: str = "2024-07-01",
                    warehouse: str | None = None) -> DataFrame:
    """Stage headlines polled before ``cutoff``, then append later polls' unseen (ticker, news_time, title)."""
    wh = warehouse or T.fresh_warehouse(spark, "append-news")
    path = T.ensure_tables(spark, wh, ["raw_news"])["raw_news"]
    news = staged_news(spark, root, keep_polled_at=True)
    before = F.col("polled_at") < utc_midnight(cutoff)
    T.append_new(spark, first_polled(news.where(before)), path, NEWS_KEY)
    T.append_new(spark, first_polled(news.where(~before)), path, NEWS_KEY)
    return T.read_table(spark, path, T.TARGET_SCHEMAS["raw_news"])


def append_new_filings(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Stage the filings known by mid-2021, then append this year's run; stored years keep their text."""
    wh = warehouse or T.fresh_warehouse(spark, "append-filings")
    path = T.ensure_tables(spark, wh, ["raw_filings"])["raw_filings"]
    sections = read_landed(spark, root, "filing_sections")
    early = sections.where(F.col("filed_at") < utc_midnight("2021-06-01"))
    T.append_new(spark, ingest_filings(early, "2022-01-01"), path, FILING_KEY)
    T.append_new(spark, ingest_filings(sections, "2025-01-01"), path, FILING_KEY)
    return T.read_table(spark, path, T.TARGET_SCHEMAS["raw_filings"])


def backfill_prices(spark: SparkSession, root: str, as_of: str = "2025-01-01", from_days: int = 0,
                    to_days: int = 2555, warehouse: str | None = None) -> DataFrame:
    """Append a past range of bars to raw_prices, then rebuild daily_prices from all of raw_prices.

    One job with no paging: the day range is checked in the scan, the dedupe
    is one shuffle, and the daily table is rewritten from full history.
    """
    wh = warehouse or T.fresh_warehouse(spark, "backfill")
    paths = T.ensure_tables(spark, wh, ["raw_prices", "daily_prices"])
    staged = staged_prices(spark, root, keep_landed_at=True, first_day=days_before(as_of, to_days),
                           last_day=days_before(as_of, from_days))
    window = P.backfill_window(staged, as_of, from_days, to_days)
    _append_prices(spark, window, paths["raw_prices"])
    stored_raw = T.read_target(spark, paths["raw_prices"], "raw_prices")
    T.write_target(P.daily_prices(stored_raw), paths["daily_prices"], "daily_prices", "overwrite")
    return T.read_target(spark, paths["daily_prices"], "daily_prices")


def correct_prices(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Bring prices that were revised after their first landing into the daily table; returns the days that changed.

    Loads keep the first version of a bar for ever. This job starts the versioned table ``daily_prices_corrected``
    with those, or takes it as an earlier run left it, and writes a new version with the latest values if any
    differ. Readers see one whole version, and a second run finds nothing to correct.
    """
    wh = warehouse or T.fresh_warehouse(spark, "correct-prices")
    table = T.table_dir(wh, "daily_prices_corrected")
    staged = T.fresh_warehouse(spark, "price-revisions")
    P.revised_daily(staged_prices(spark, root, keep_landed_at=True)).write.parquet(f"{staged}/revised")
    revised = spark.read.parquet(f"{staged}/revised")
    if not SN.exists(spark, table):
        SN.write_snapshot(spark, table, revised.select(
            "ticker", "date", F.col("first_close").alias("close"), F.col("first_volume").alias("volume")))
    P.compare_daily(SN.read_current(spark, table), revised).write.parquet(f"{staged}/compared")
    compared = spark.read.parquet(f"{staged}/compared")
    changed = compared.where(~F.col("old_close").eqNullSafe(F.col("new_close")) |
                             ~F.col("old_volume").eqNullSafe(F.col("new_volume")))
    if not changed.isEmpty():
        SN.write_snapshot(spark, table, compared.select(
            "ticker", "date", F.col("new_close").alias("close"), F.col("new_volume").alias("volume")))
    return changed.select("ticker", "date", "old_close", "new_close", "old_volume", "new_volume")


def export_csv(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Export staged filing texts to CSV with a header, then read the files back as strings."""
    out = folder or T.fresh_warehouse(spark, "export") + "/raw_filings_csv"
    T.export_csv(ingest_filings(read_landed(spark, root, "filing_sections")), out)
    return T.read_csv_export(spark, out, "business STRING, date STRING, finan_cond_result_op STRING")
