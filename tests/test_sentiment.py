"""Sentiment scores against sums worked out by hand, and what holds for whole tables."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions.sentiment import score_texts
from marketlens.operators import sentiment as S
from marketlens.plans import analysis
from marketlens.plans.common import headlines, lexicon, staged_filings


# Sums of word valences worked out by hand; the score is sum / sqrt(sum^2 + 15).
WORKED = {
    "good": 1.9,
    "not good": 1.9 * -0.74,
    "very good": 1.9 + 0.293,
    "slightly good": 1.9 - 0.293,
    "very big good": 1.9 + 0.293 * 0.95,
    "very big red good": 1.9 + 0.293 * 0.9,
    "very bad": -2.5 - 0.293,
    "good!": 1.9 + 0.292,
    "good!!!!!!!": 1.9 + 4 * 0.292,
    "bad!!": -2.5 - 2 * 0.292,
    "good ?? ?": 1.9 + 3 * 0.18,
    "GOOD day": 1.9 + 0.733,
    "GOOD": 1.9,
    "bad but good": -2.5 * 0.5 + 1.9 * 1.5,
    "good bad": 1.9 - 2.5,
    "least good": 1.9 * -0.74,
    "at least good": 1.9,
    "isn't good": 1.9 * -0.74,
    "never so good": (1.9 + 0.293) * 1.25,
    "(good)": 1.9,
    "nothing known here": 0.0,
}


def _word_list(spark, words):
    return spark.createDataFrame(list(words.items()), "token string, valence double")


def _score(spark, texts, words):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    rows = score_texts(df, ["id"], "t", _word_list(spark, words)).collect()
    return {r.id: r.score for r in rows}


def test_known_examples(spark):
    got = _score(spark, ["good", "not good", "very good", "good!", None, "", "\t\n"], {"good": 1.9})
    assert [got[i] for i in range(7)] == [0.4404, -0.3412, 0.4927, 0.4926, 0.0, 0.0, 0.0]


def test_scores_worked_out_by_hand(spark):
    got = _score(spark, list(WORKED), {"good": 1.9, "bad": -2.5})
    for i, (text, total) in enumerate(WORKED.items()):
        assert got[i] == pytest.approx(total / (total * total + 15) ** 0.5, abs=1e-4), text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_titles_without_listed_words_are_neutral(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    words = {r.token for r in spark.read.parquet(f"{root}/sentiment_lexicon.parquet").collect()}
    rows = analysis.score_headlines(spark, root).collect()
    assert any(r.score for r in rows) and all(-1 <= r.score <= 1 for r in rows)
    for r in rows:
        if not any(word in (r.title or "").lower() for word in words):
            assert r.score == 0.0, r.title


def test_every_filing_is_scored_once(spark, small):
    texts = {(r.business, r.date) for r in staged_filings(spark, small).collect()}
    rows = analysis.score_filings(spark, small).collect()
    assert {(r.business, r.date) for r in rows} == texts and len(rows) == len(texts)
    assert all(-1 <= r.score <= 1 for r in rows)


def test_label_bounds_are_strict(spark):
    df = spark.createDataFrame([(0.05,), (0.0501,), (-0.05,), (-0.0501,)], "s double")
    labels = [r.l for r in df.select(S.label_from_score("s").alias("l")).collect()]
    assert labels == ["Neutral", "Positive", "Neutral", "Negative"]


def test_impact_slopes(spark):
    joined = spark.createDataFrame(
        [("A", -0.5, 9.0, 300), ("A", 0.0, 10.0, 200), ("A", 0.5, 11.0, 100), ("B", 0.3, 5.0, 1),
         ("C", 0.2, 1.0, 1), ("C", 0.2, 2.0, 5)],
        "ticker string, sentiment double, close double, volume bigint")
    got = {r.ticker: r for r in S.sentiment_impact(joined).collect()}
    assert got["A"].close_slope == pytest.approx(2.0) and got["A"].volume_slope == pytest.approx(-200.0)
    assert (got["B"].close_slope, got["B"].volume_slope) == (0.0, 0.0)
    assert (got["C"].close_slope, got["C"].volume_slope) == (0.0, 0.0)
    report = {r.ticker: r for r in S.impact_report(S.sentiment_impact(joined)).collect()}
    assert (report["A"].close_slope_text, report["A"].volume_slope_text) == ("2.00", "-200.00")
    assert report["B"].close_slope_text == "0.00"


def test_news_on_non_trading_day_is_dropped(spark):
    daily = spark.createDataFrame([("A", "2024-01-05", 1.0, 1), ("A", "2024-01-08", 2.0, 1)],
                                  "ticker string, date string, close double, volume bigint") \
        .withColumn("date", F.to_date("date"))
    sent = spark.createDataFrame([("A", "2024-01-06", 0.5, 1)], "ticker string, date string, sentiment double, n bigint") \
        .withColumn("date", F.to_date("date"))
    assert S.join_daily_sentiment(daily, sent).count() == 0


def test_scoring_adds_no_shuffle_after_headline_dedupe(spark, small):
    scored = S.score_headlines(headlines(spark, small), lexicon(spark, small))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
