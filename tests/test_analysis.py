"""Analysis jobs on small made-up prices, headlines and reports, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import prices as P
from marketlens.operators import sentiment as S
from marketlens.plans import analysis
from marketlens.sources.ingest import newest_filings
from tests.duck import same_rows

DAILY = "ticker string, date date, close double, volume bigint"


def _day(n):
    return dt.date(2024, 1, n)


@pytest.fixture(scope="module")
def daily(spark):
    return spark.createDataFrame([
        ("A", _day(2), 10.0, 100), ("A", _day(3), 11.0, 50), ("A", _day(8), None, 75), ("A", _day(9), 22.0, None),
        ("B", _day(3), 5.0, 10), ("B", _day(8), 5.0, 20), ("B", _day(9), 10.0, 20),
        ("C", _day(9), 1.0, None)], DAILY)


def test_market_summary(daily):
    rows = {r.date.day: tuple(r)[1:] for r in P.market_summary(daily).collect()}
    assert rows[2] == (1, 0, 0, 0, None, 100, None, None)
    assert rows[3] == (2, 1, 0, 0, pytest.approx(0.1), 60, "A", "A")
    assert rows[8] == (2, 0, 0, 1, 0.0, 95, "B", "B")
    # A doubles since its last known close on day 3, and ties with B: the smaller ticker is named.
    assert rows[9] == (3, 2, 0, 0, pytest.approx(1.0), 20, "A", "A")


def test_next_day_changes(daily):
    got = {(r.ticker, r.date.day): (r["return"], r.volume_change) for r in S.next_day_changes(daily).collect()}
    assert got["A", 2] == (pytest.approx(0.1), -0.5)
    assert got["A", 3] == (None, 0.5) and got["A", 8] == (None, None) and got["A", 9] == (None, None)
    assert got["B", 8] == (1.0, 0.0)


def test_impact_on_changes_ignores_price_level(spark, daily):
    sentiment = spark.createDataFrame([("B", _day(3), 0.0), ("B", _day(8), 0.5), ("B", _day(7), 0.9), ("C", _day(9), 0.1)],
                                      "ticker string, date date, sentiment double")
    for factor in (1.0, 1000.0):
        scaled = daily.withColumn("close", F.col("close") * factor)
        got = {r.ticker: tuple(r)[1:] for r in
               S.sentiment_impact_on_changes(sentiment, S.next_day_changes(scaled)).collect()}
        assert got == {"B": (2, pytest.approx(2.0), pytest.approx(-2.0)), "C": (1, 0.0, 0.0)}


def test_yearly_changes_skip_gap_years(spark):
    trends = spark.createDataFrame(
        [("A", 2019, 0.1, 10.0), ("A", 2020, 0.4, 15.0), ("A", 2022, 0.9, 30.0), ("A", 2023, 0.8, None)],
        "ticker string, year int, sentiment double, avg_price double")
    got = {r.year: (r.sentiment_change, r.price_change) for r in S.yearly_changes(trends).collect()}
    assert got == {2020: (pytest.approx(0.3), pytest.approx(0.5)), 2023: (pytest.approx(-0.1), None)}


def test_publisher_counts_add_up(spark, small):
    rows = analysis.sentiment_by_publisher(spark, small).collect()
    assert sum(r.n_headlines for r in rows) == analysis.normalize_titles(spark, small).count()
    assert len({(r.publisher, r.month) for r in rows}) == len(rows) and all(r.month.day == 1 for r in rows)


def test_one_symbol_gives_its_rows_of_the_whole(spark, small):
    for job in (analysis.news_impact, analysis.filing_trends):
        whole = [r for r in job(spark, small).collect() if r.ticker == "QVZ"]
        assert same_rows(job(spark, small, symbols=["QVZ"]).collect(), whole) and whole


def test_filing_trends_pairs_years(spark, small):
    rows = analysis.filing_trends(spark, small).collect()
    scores = {(r.business, r.year): r.sentiment for r in analysis.yearly_sentiment(spark, small).collect()}
    prices = {(r.ticker, r.year): (r.avg_price, r.total_volume) for r in analysis.yearly_price_stats(spark, small).collect()}
    assert {(r.ticker, r.year) for r in rows} == scores.keys() & prices.keys() and rows
    for r in rows:
        assert r.sentiment == pytest.approx(scores[r.ticker, r.year])
        assert (r.avg_price, r.total_volume) == (pytest.approx(prices[r.ticker, r.year][0]), prices[r.ticker, r.year][1])


def test_newest_filing_wins(spark):
    at = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
    # Made-up sections: an amendment, an older filing, two at the same time and a quarterly report.
    rows = [("A", "10-K", at, "l1", "7", "old"), ("A", "10-K", at + dt.timedelta(days=9), "l2", "7", "second"),
            ("A", "10-K", at + dt.timedelta(days=9), "l3", "7", "third"),
            ("A", "10-K/A", at + dt.timedelta(days=20), "l4", "7", "amended"),
            ("A", "10-K", at + dt.timedelta(days=20), "l5", "1A", "risks"), ("A", "10-K", at.replace(year=2010), "l6", "7", "early")]
    df = spark.createDataFrame(rows, "ticker string, form_type string, filed_at timestamp, link string, item string, text string")
    assert [(r.date, r.text) for r in newest_filings(df).collect()] == [("2021", "third")]
