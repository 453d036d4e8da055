"""Price operators: keep-first dedupes, daily prices, time windows, rollups and orderings.

Every operator takes and returns DataFrames and works for all symbols at once.
Windows are always partitioned by a key that is fine-grained for raw rows
((ticker, time) or (ticker, date)), so the symbol holding most intraday bars
does not end up in one task; windows partitioned by ticker alone only run over
daily rows, which are bounded by the number of trading days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Symbols = list[str] | DataFrame | None

from marketlens.functions.columns import midnight_ntz

DAILY_COLUMNS = ["ticker", "date", "close", "volume"]
RAW_COLUMNS = ["ticker", "time", "close", "volume"]


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by ``order``. Spark pre-limits each partition before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def raw_prices(staged: DataFrame) -> DataFrame:
    """One row per (ticker, time): earliest ``landed_at``, ties by smaller close then volume, nulls last."""
    order = [_asc("landed_at"), _asc("close"), _asc("volume")]
    return keep_first(staged, ["ticker", "time"], order).select(*RAW_COLUMNS)


def daily_prices(raw: DataFrame, extra_order: list[Column] | None = None) -> DataFrame:
    """One row per (ticker, calendar day of time): the day's first bar, not an average.

    Ties on time go to the smaller close, then the smaller volume, nulls last.
    """
    with_date = raw.withColumn("date", F.to_date("time"))
    order = [F.col("time").asc()] + (extra_order or []) + [_asc("close"), _asc("volume")]
    return keep_first(with_date, ["ticker", "date"], order).select(*DAILY_COLUMNS)


def revised_daily(staged: DataFrame) -> DataFrame:
    """Each day's first bar as it landed first and as revised since.

    ``staged`` has ``landed_at``; rows of one (ticker, time) are versions of a bar. ``first_close`` and
    ``first_volume`` come from the earliest version (ties: smaller close, then volume; nulls last). ``close`` and
    ``volume`` each come from the latest version that has one (ties: the smaller), so a null replaces no value.
    Both steps are plain aggregates, combined before their shuffles.
    """
    def nulls_last(name: str) -> list[Column]:
        return [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]

    def latest(name: str) -> Column:
        # The largest negated value is the smallest one.
        return (-F.max(F.when(F.col(name).isNotNull(), F.struct("landed_at", (-F.col(name)).alias("v"))))["v"]).alias(name)

    versions = F.min(F.struct(*nulls_last("landed_at"), *nulls_last("close"), *nulls_last("volume")))
    bars = staged.groupBy("ticker", "time").agg(versions.alias("first"), latest("close"), latest("volume"))
    day = bars.groupBy("ticker", F.to_date("time").alias("date")).agg(
        F.min_by(F.struct("first", "close", "volume"), "time").alias("bar"))
    return day.select("ticker", "date", F.col("bar.first.close").alias("first_close"),
                      F.col("bar.first.volume").alias("first_volume"), "bar.close", "bar.volume")


def compare_daily(stored: DataFrame, revised: DataFrame) -> DataFrame:
    """Every stored day with its old and new close and volume; days without a revised value keep theirs."""
    old = stored.select("ticker", "date", F.col("close").alias("old_close"), F.col("volume").alias("old_volume"))
    new = revised.select(F.col("ticker").alias("_ticker"), F.col("date").alias("_date"), "close", "volume")
    both = old.join(new, F.col("ticker").eqNullSafe(F.col("_ticker")) & (F.col("date") == F.col("_date")), "left")
    return both.select("ticker", "date", "old_close", F.coalesce("close", "old_close").alias("new_close"),
                       "old_volume", F.coalesce("volume", "old_volume").alias("new_volume"))


def trailing_window(df: DataFrame, as_of: str, days: int, column: str = "date") -> DataFrame:
    """Rows with ``column >= as_of - days`` (cut at midnight); no upper bound."""
    cutoff = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)
    bound = F.lit(cutoff) if column == "date" else midnight_ntz(cutoff.isoformat())
    return df.where(F.col(column) >= bound)


def backfill_window(raw: DataFrame, as_of: str = "2025-01-01", from_days: int = 1095,
                    to_days: int = 2190, column: str = "time") -> DataFrame:
    """Rows between midnight of ``as_of - to_days`` and midnight of ``as_of - from_days``, both included."""
    day = dt.date.fromisoformat(as_of)
    lo = midnight_ntz((day - dt.timedelta(days=to_days)).isoformat())
    hi = midnight_ntz((day - dt.timedelta(days=from_days)).isoformat())
    return raw.where(F.col(column).between(lo, hi))


def backfill_slices(raw: DataFrame, as_of: str = "2025-01-01", n_slices: int = 13, width: int = 180) -> DataFrame:
    """Number each row with the backfill windows [width*i, width*(i+1)] days back that hold it, i from 1.

    Both bounds belong to a window, so a row at the midnight that two windows share comes twice. Repeated rows
    stay. The input is scanned once.
    """
    days_back = F.date_diff(F.lit(as_of).cast("date"), F.to_date("time"))
    first = F.floor((days_back - 1) / width).cast("int")
    at_midnight = F.col("time") == F.to_date("time").cast("timestamp_ntz")
    last = F.when(at_midnight, F.floor(days_back / width).cast("int")).otherwise(first)
    numbered = raw.select(F.explode(F.sequence(first, last)).alias("slice"), *RAW_COLUMNS)
    return numbered.where(F.col("slice").between(1, n_slices))


def calendar_tail(daily: DataFrame, years: int = 2) -> DataFrame:
    """Per ticker, rows with ``year(date) > year(latest date) - years`` (anchored at year starts)."""
    last_year = F.max(F.year("date")).over(Window.partitionBy("ticker"))
    return daily.withColumn("_last_year", last_year).where(F.year("date") > F.col("_last_year") - F.lit(years)) \
        .drop("_last_year")


def min_history(daily: DataFrame, n: int = 2) -> DataFrame:
    """Keep only tickers with at least ``n`` rows."""
    counted = daily.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("ticker")))
    return counted.where(F.col("_rows") >= n).drop("_rows")


def for_symbols(rows: DataFrame, symbols: Symbols = None) -> DataFrame:
    """The rows of some symbols (exact, case-sensitive), or all when ``symbols`` is None.

    ``symbols`` is a list or, of any size, a table with a column ``ticker``, which may repeat symbols and hold nulls.
    """
    if symbols is None:
        return rows
    if isinstance(symbols, DataFrame):
        return rows.join(symbols.select("ticker"), "ticker", "left_semi").select(*rows.columns)
    return rows.where(F.col("ticker").isin(sorted({s for s in symbols if s is not None})))


def calendar_filter(daily: DataFrame, year: int | None = None, quarter: int | None = None,
                    month: int | None = None, week: int | None = None,
                    between: tuple[str, str] | None = None) -> DataFrame:
    """Keep rows where every given calendar predicate holds (ISO weeks, dates inclusive)."""
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.year("date") == year)
    if quarter is not None:
        cond = cond & (F.quarter("date") == quarter)
    if month is not None:
        cond = cond & (F.month("date") == month)
    if week is not None:
        cond = cond & (F.weekofyear("date") == week)
    if between is not None:
        cond = cond & F.col("date").between(F.lit(between[0]).cast("date"), F.lit(between[1]).cast("date"))
    return daily.where(cond)


def calendar_parts(daily: DataFrame) -> DataFrame:
    """Year, quarter, month, ISO week and four-digit year text of each date."""
    return daily.select(
        "ticker", "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.weekofyear("date").alias("week"),
        F.format_string("%04d", F.year("date")).alias("year_text"),
    )


GRAINS = ("year", "quarter", "month", "week")


def period_rollup(daily: DataFrame, grain: str = "month") -> DataFrame:
    """Average close, total volume and day count per ticker and period (weeks start Monday)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    start = F.to_date(F.date_trunc(grain, F.col("date").cast("timestamp_ntz")))
    return daily.groupBy("ticker", start.alias("period_start")).agg(
        F.avg("close").alias("avg_close"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("n_days"),
    )


def yearly_price_stats(daily: DataFrame) -> DataFrame:
    """avg_price, total_volume and n_days per ticker and calendar year of daily prices."""
    return daily.groupBy("ticker", F.year("date").alias("year")).agg(
        F.avg("close").alias("avg_price"),
        F.sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("n_days"),
    )


def yearly_price_means(raw: DataFrame) -> DataFrame:
    """avg_close and avg_volume per ticker and year over raw rows (intraday rows each count)."""
    return raw.groupBy("ticker", F.year("time").alias("year")).agg(
        F.avg("close").alias("avg_close"),
        F.avg(F.col("volume").cast("double")).alias("avg_volume"),
    )


def average_price_by_year(daily: DataFrame, year: int = 2021) -> DataFrame:
    """Average daily close per ticker with at least one row in ``year``."""
    return (daily.where(F.year("date") == year).groupBy("ticker")
            .agg(F.avg("close").alias("avg_price")))


def ordered_series(daily: DataFrame) -> DataFrame:
    """Rows numbered from 1 in ascending date order within each ticker."""
    w = Window.partitionBy("ticker").orderBy("date")
    return daily.select("ticker", F.row_number().over(w).alias("row_num"), "date", "close", "volume")


def forecast_date(daily: DataFrame) -> DataFrame:
    """Per ticker, the last observed date and the day after it (weekends not skipped)."""
    return daily.groupBy("ticker").agg(F.max("date").alias("last_date")).select(
        "ticker", "last_date", F.date_add("last_date", 1).alias("date"))


def distinct_symbols(df: DataFrame, column: str = "ticker") -> DataFrame:
    """Distinct symbols in code-point order, numbered from 1.

    The numbering window runs over the distinct symbol list only, which is bounded
    by the number of listed symbols, not by the number of rows.
    """
    symbols = df.select(F.col(column).alias("ticker")).where(F.col("ticker").isNotNull()).distinct()
    return symbols.select(F.row_number().over(Window.orderBy("ticker")).alias("position"), "ticker")


def page(daily: DataFrame, size: int = 500, offset: int = 0) -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of the table by ticker, then date, with their position.

    Each ticker's row count says at which position it starts, so however deep a page lies, only the tickers on it
    are sorted. The counts are one row per listed symbol.
    """
    ends = F.sum("n").over(Window.orderBy("of").rowsBetween(Window.unboundedPreceding, 0))
    tickers = daily.groupBy(F.col("ticker").alias("of")).agg(F.count(F.lit(1)).alias("n")) \
        .select("of", (ends - F.col("n")).alias("start"), ends.alias("end"))
    on_page = tickers.where((F.col("end") > offset) & (F.col("start") < offset + size))
    rows = daily.join(on_page, F.col("ticker").eqNullSafe(F.col("of")))
    position = F.col("start") + F.row_number().over(Window.partitionBy("ticker").orderBy("date"))
    return rows.select(position.alias("row_num"), *daily.columns).where(
        F.col("row_num").between(offset + 1, offset + size))


def new_rows(batch: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is absent from ``existing`` (values not compared), in one anti join."""
    return batch.join(existing.select(*keys), on=keys, how="left_anti")


def daily_returns(daily: DataFrame) -> DataFrame:
    """(ticker, date, volume, r): each row's close against the ticker's latest earlier close, however old.

    The return ``r`` is missing without a close or without an earlier one above 0.
    """
    earlier = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("close", ignorenulls=True).over(earlier)
    return daily.withColumn("_previous", previous).select(
        "ticker", "date", "volume", F.when(F.col("_previous") > 0, F.col("close") / F.col("_previous") - 1).alias("r"))


def market_summary(daily: DataFrame) -> DataFrame:
    """Per date over all tickers: rises, falls, mean return, total volume, best and worst ticker.

    Returns are those of ``daily_returns``. Ties for best and worst go to the smaller ticker.
    """
    rows = daily_returns(daily)
    known = F.col("r").isNotNull()
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_symbols"),
        F.count_if(F.col("r") > 0).alias("n_up"), F.count_if(F.col("r") < 0).alias("n_down"),
        F.count_if(F.col("r") == 0).alias("n_flat"), F.avg("r").alias("mean_return"),
        F.sum("volume").alias("total_volume"),
        F.min(F.when(known, F.struct((-F.col("r")).alias("by"), "ticker")))["ticker"].alias("best_ticker"),
        F.min(F.when(known, F.struct(F.col("r").alias("by"), "ticker")))["ticker"].alias("worst_ticker"))
