"""Filing operators: newest report per year, text filters, ledger differences and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import clean_filing_text, normalize_spaces
from marketlens.sources.ingest import filing_year

FILING_KEY = ["business", "date"]


def latest_filing(sections: DataFrame) -> DataFrame:
    """Newest 10-K per (ticker, UTC filing year): latest filed_at, ties by larger link, with distinct link count.

    Amendments and quarterly reports are excluded. One aggregation: the winning
    (filed_at, link) pair is a struct maximum, so no window sort is needed.
    """
    tenk = sections.where(F.col("form_type") == "10-K").select(
        "ticker", filing_year().alias("year"), "filed_at", "link")
    best = F.max(F.struct(F.col("filed_at"), F.col("link")))
    return tenk.groupBy("ticker", "year").agg(best.alias("_best"), F.count_distinct("link").alias("n_filings")) \
        .select("ticker", "year", F.col("_best.filed_at").alias("filed_at"), F.col("_best.link").alias("link"),
                "n_filings")


def drop_empty_text(df: DataFrame, column: str = "text") -> DataFrame:
    """Drop rows whose text is null or empty; white-space-only text stays."""
    return df.where(F.length(column) > 0)


def clean_sections(sections: DataFrame) -> DataFrame:
    """Every section with text, cleaned: entities decoded, table markers removed, blank lines collapsed."""
    return sections.where(F.col("text").isNotNull()).select(
        "ticker", "link", "item", clean_filing_text("text").alias("clean_text"))


def pending_filings(staged: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct (business, date) keys staged but absent from the ledger; nulls compare equal (EXCEPT)."""
    return staged.select(*FILING_KEY).subtract(ledger.select(*FILING_KEY))


def get_filings(staged: DataFrame, requests: DataFrame) -> DataFrame:
    """Staged text of each requested key; unknown keys give no row, repeated requests one row."""
    return staged.join(requests.select(*FILING_KEY), FILING_KEY, "left_semi") \
        .select("business", "date", "finan_cond_result_op")


def with_plain_spaces(staged: DataFrame) -> DataFrame:
    """Staged filings with no-break spaces made plain spaces: (business, date, text)."""
    return staged.select("business", "date", normalize_spaces("finan_cond_result_op").alias("text"))


def chunks_per_filing(chunks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per key in the chunk store or the ledger: chunk count, largest chunk index and ledger presence."""
    per_chunk = chunks.groupBy(*FILING_KEY).agg(
        F.count(F.lit(1)).alias("n_chunks"), F.max("metadata.chunk_index").alias("max_chunk_index"))
    recorded = ledger.select(*FILING_KEY).distinct().withColumn("in_ledger", F.lit(True))
    joined = per_chunk.join(recorded, FILING_KEY, "full_outer")
    return joined.select(
        *FILING_KEY,
        F.coalesce("n_chunks", F.lit(0)).cast("bigint").alias("n_chunks"),
        F.col("max_chunk_index"),
        F.coalesce("in_ledger", F.lit(False)).alias("in_ledger"),
    )


def unledgered_chunks(chunks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keys with stored chunks but no ledger row, with their chunk count."""
    counts = chunks.groupBy(*FILING_KEY).agg(F.count(F.lit(1)).alias("n_chunks"))
    return counts.join(ledger.select(*FILING_KEY), FILING_KEY, "left_anti")


def price_reactions(filings: DataFrame, daily: DataFrame, horizons: tuple[int, ...] = (1, 5, 20)) -> DataFrame:
    """How far the price moved around each filing, next to the whole market over the same days.

    ``filings`` has one (ticker, year, filed_on) per ticker and year; ``daily`` has (ticker, date, close), of which
    closes above 0 count. A return runs from the last price before the filing day to the ``horizon``-th price from that
    day on; without both there is no row. The market's return is the unweighted mean over all tickers that have a price
    on both dates. It is worked out once for each pair of dates, not for each filing.
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    prices = daily.where((F.col("close") > 0) & F.col("date").isNotNull()).select(
        "ticker", "date", "close", F.row_number().over(by_date).alias("n"))
    first = prices.select("ticker", F.col("date").alias("base_date"), F.col("close").alias("base_close"), "n")
    last = prices.select("ticker", F.col("date").alias("end_date"), F.col("close").alias("end_close"), "n")
    before = filings.join(prices, "ticker").where(F.col("date") < F.col("filed_on")).groupBy("ticker", "year").agg(
        F.max("n").alias("n"))
    steps = F.explode(F.array(*[F.lit(h) for h in sorted(set(horizons))]))
    spans = before.join(first, ["ticker", "n"]).withColumn("horizon", steps) \
        .withColumn("n", F.col("n") + F.col("horizon")).join(last, ["ticker", "n"])
    change = F.col("end_close") / F.col("base_close") - 1
    dates = ["base_date", "end_date"]
    market = spans.select(*dates).distinct().join(first.drop("n"), "base_date").join(
        last.drop("n"), ["ticker", "end_date"]).groupBy(*dates).agg(F.avg(change).alias("market_return"))
    return spans.join(market, dates).select(
        "ticker", "year", "horizon", *dates, change.alias("stock_return"), "market_return")
