"""Headline and filing sentiment: scores, labels, daily means, price joins and slopes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import format_two_decimals, normalize_title
from marketlens.functions.sentiment import score_texts as _score_texts


def distinct_headlines(news: DataFrame) -> DataFrame:
    """One row per (ticker, news_time, title) of staged news rows."""
    return news.select("ticker", "news_time", "title").distinct()


HEADLINE_KEY = ["ticker", "news_time", "title"]


def score_headlines(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compound score of each distinct headline's title as written."""
    return _score_texts(headlines, HEADLINE_KEY, "title", lexicon)


def label_from_score(score: str | Column) -> Column:
    """'Positive' above 0.05, 'Negative' below -0.05, otherwise 'Neutral' (both bounds strict)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > 0.05, "Positive").when(s < -0.05, "Negative").otherwise("Neutral")


def label_headlines(headlines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score the lower-cased title (null as '') and label it; all-caps emphasis never applies."""
    scored = _score_texts(headlines, HEADLINE_KEY, normalize_title("title"), lexicon)
    return scored.withColumn("label", label_from_score("score"))


def normalized_titles(headlines: DataFrame) -> DataFrame:
    """Each headline with its lower-cased title (null as '')."""
    return headlines.select("ticker", "news_time", "title", normalize_title("title").alias("norm_title"))


def sentiment_counts(labelled: DataFrame, by: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Headlines per label and group, with a rank by count (descending) then label."""
    counts = labelled.groupBy(*by, "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def daily_sentiment(scored: DataFrame, digits: int | None = None) -> DataFrame:
    """Mean score and headline count per (ticker, UTC date of news_time); zeros count."""
    mean = F.avg("score")
    if digits is not None:
        mean = F.round(mean, digits)
    return scored.groupBy("ticker", F.to_date("news_time").alias("date")).agg(
        mean.alias("sentiment"), F.count(F.lit(1)).alias("n_headlines"))


def join_daily_sentiment(daily: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Same-day pairs of mean sentiment and price; news on a day without a price is dropped.

    Both sides are already one row per (ticker, date), hash-partitioned on that key,
    so the inner join reuses their partitioning.
    """
    return sentiment.select("ticker", "date", "sentiment").join(
        daily.select("ticker", "date", "close", "volume"), ["ticker", "date"], "inner")


def _slope(y: Column, x: Column) -> Column:
    """Least-squares slope with intercept of y on x over pairs where both are set.

    0.0 with fewer than two pairs or a constant x.
    """
    valid = y.isNotNull() & x.isNotNull()
    xv = F.when(valid, x)
    n = F.count(xv)
    sxx = F.regr_sxx(y, x)
    sxy = F.regr_sxy(y, x)
    constant = F.min(xv) == F.max(xv)
    return F.when((n < 2) | constant | (sxx == 0), F.lit(0.0)).otherwise(sxy / sxx)


def sentiment_impact(joined: DataFrame) -> DataFrame:
    """Per ticker: joined days, slope of close on sentiment and of volume on sentiment.

    One aggregation with map-side partial sums, so a symbol with many days never
    lands whole in one task.
    """
    x = F.col("sentiment")
    return joined.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"),
        _slope(F.col("close"), x).alias("close_slope"),
        _slope(F.col("volume").cast("double"), x).alias("volume_slope"),
    )


def impact_report(impact: DataFrame) -> DataFrame:
    """Slopes printed with exactly two decimals."""
    return impact.select(
        "ticker", "n_days",
        format_two_decimals("close_slope").alias("close_slope_text"),
        format_two_decimals("volume_slope").alias("volume_slope_text"),
    )


def score_texts(texts: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame, out: str = "score") -> DataFrame:
    """Compound score of a text column, one row per key."""
    return _score_texts(texts, keys, text_col, lexicon, out)


def next_day_changes(daily: DataFrame) -> DataFrame:
    """Daily rows with ``return`` and ``volume_change`` to the ticker's next row, however much later.

    A change is null without a next row, with a null on either side, or when the earlier value is not above 0.
    """
    following = Window.partitionBy("ticker").orderBy("date")

    def change(column: str) -> Column:
        return F.when(F.col(column) > 0, F.lead(column).over(following) / F.col(column) - 1)

    return daily.select("ticker", "date", change("close").alias("return"), change("volume").alias("volume_change"))


def sentiment_impact_on_changes(sentiment: DataFrame, changes: DataFrame) -> DataFrame:
    """Per ticker: days with news and a price, and the slopes of next-day return and volume change on sentiment."""
    joined = sentiment.select("ticker", "date", "sentiment").join(changes, ["ticker", "date"])
    x = F.col("sentiment")
    return joined.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_days"),
        _slope(F.col("return"), x).alias("return_slope"),
        _slope(F.col("volume_change"), x).alias("volume_slope"))


def yearly_changes(trends: DataFrame) -> DataFrame:
    """Change of filing sentiment and of average price from the year before; no row after a gap year."""
    by_year = Window.partitionBy("ticker").orderBy("year")
    before = {c: F.lag(c).over(by_year) for c in ("year", "sentiment", "avg_price")}
    paired = trends.select(
        "ticker", "year", before["year"].alias("_year_before"),
        (F.col("sentiment") - before["sentiment"]).alias("sentiment_change"),
        F.when(before["avg_price"] > 0, F.col("avg_price") / before["avg_price"] - 1).alias("price_change"))
    return paired.where(F.col("_year_before") == F.col("year") - 1).drop("_year_before")


def sentiment_by_publisher(scored: DataFrame) -> DataFrame:
    """Mean score and number of headlines per publisher (``source``, kept exactly) and month."""
    month = F.to_date(F.date_trunc("month", F.col("news_time")))
    return scored.groupBy(F.col("source").alias("publisher"), month.alias("month")).agg(
        F.avg("score").alias("sentiment"), F.count(F.lit(1)).alias("n_headlines"))


def join_yearly_sentiment(sentiment: DataFrame, stats: DataFrame) -> DataFrame:
    """Yearly filing sentiment next to yearly price stats where business = ticker and the years match.

    Both sides are already one row per (symbol, year), so the join moves only
    aggregated rows.
    """
    left = sentiment.select(F.col("business").alias("ticker"), "year", "sentiment")
    return left.join(stats.select("ticker", "year", "avg_price", "total_volume"), ["ticker", "year"], "inner")


def yearly_sentiment(scored_filings: DataFrame) -> DataFrame:
    """Mean filing score and count per (business, integer year)."""
    return scored_filings.groupBy("business", F.col("date").cast("int").alias("year")).agg(
        F.avg("score").alias("sentiment"), F.count(F.lit(1)).alias("n_filings"))
