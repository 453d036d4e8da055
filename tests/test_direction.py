"""Next-close direction: features know nothing later than their day, outcomes and fallbacks are as stated."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import direction as D
from marketlens.plans import forecasting
from marketlens.sources.tables import write_counted

START = dt.date(2024, 1, 1)


def _day(n):
    return START + dt.timedelta(days=n)


def _daily(spark, closes, ticker="A"):
    rows = [(ticker, _day(i), c, 100 + i) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ticker string, date date, close double, volume bigint")


def _scores(spark, rows):
    return spark.createDataFrame(rows, "ticker string, date date, score double")


def test_outcomes(spark):
    known = D.price_features(_daily(spark, [1.0, 2.0, 2.0, None, 3.0])).orderBy("date").collect()
    assert [r.up for r in known] == [True, False, None, None, None]


def test_features_do_not_depend_on_later_rows(spark):
    daily = _daily(spark, [10.0 + i * 7 % 5 for i in range(40)]).union(_daily(spark, [5.0] * 40, "B"))
    news = _scores(spark, [("A", _day(3), 0.5), ("A", _day(3), 0.1), ("A", _day(9), 0.2), ("A", _day(25), -0.9), ("C", _day(1), 1.0)])
    reports = _scores(spark, [("A", _day(5), 0.7), ("A", _day(21), -0.7)])
    until = F.col("date") <= _day(20)

    def features(*tables):
        rows = D.known_features(*tables).where(until).select("ticker", "date", *D.FEATURES).collect()
        return {(r.ticker, r.date): tuple(r)[2:] for r in rows}

    whole = features(daily, news, reports)
    assert len(whole) == 42 and whole == features(daily.where(until), news.where(until), reports.where(until))
    sentiment = [round(whole["A", _day(n)][5], 6) for n in (2, 3, 9, 10, 16)]
    assert sentiment == [0.0, 0.3, round(0.8 / 3, 6), 0.2, 0.0]
    assert [whole["A", _day(n)][7] for n in (4, 5, 20)] == [0.0, 0.7, 0.7]


@pytest.mark.parametrize("closes, share", [([1.0, 2.0, 3.0, 4.0], 4 / 5), ([1.0], 1 / 2)])
def test_one_kind_of_outcome_gives_a_constant(spark, closes, share):
    none = _scores(spark, [])
    known = D.known_features(_daily(spark, closes), none, none)
    assert {r.p for r in D.rise_probability(known, known, "logistic", "p").collect()} == {share}


def test_job_scores_every_day_from_the_cutoff(spark, small, tmp_path):
    write_counted(spark.range(3), str(tmp_path / "counted"))  # leaves a listener in the session that can't be sent to tasks
    rows = forecasting.predict_direction(spark, small, cutoff="2024-10-01", warehouse=str(tmp_path / "w")).collect()
    assert rows and len({(r.ticker, r.date) for r in rows}) == len(rows)
    assert all(r.date >= dt.date(2024, 10, 1) and 0 <= r.probability <= 1 for r in rows)
    accuracy = {r.model: r for r in spark.read.parquet(str(tmp_path / "w" / "direction_accuracy")).collect()}
    assert set(accuracy) == set(D.MODELS)
    assert accuracy["logistic"].n_rows == sum(r.up is not None for r in rows)
