"""Edge cases of the price operators."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators import prices as P
from marketlens.operators.forecast import arima_forecast, forecast_all, latest_forecast, sarima_forecast
from marketlens.sources.ingest import ingest_prices

import numpy as np


def _raw(spark, rows):
    return spark.createDataFrame(rows, "ticker string, time string, close double, volume bigint") \
        .withColumn("time", F.col("time").cast("timestamp_ntz"))


def test_first_bar_of_day(spark):
    raw = _raw(spark, [("A", "2024-01-02 00:00:00", 10.0, 1), ("A", "2024-01-02 05:00:00", 11.0, 1),
                       ("A", "2024-01-03 00:00:00", 12.0, 1), ("A", "2024-01-03 00:00:00", None, 1)])
    got = sorted(r.close for r in P.daily_prices(raw).collect())
    assert got == [10.0, 12.0]


def test_wall_time_ignores_offset_and_bad_rows(spark):
    bars = spark.createDataFrame([("A", "2024-03-01 09:30:00-05:00", 1.0, 1), ("A", "garbage", 2.0, 2), ("A", None, 3.0, 3)],
                                 "ticker string, bar_time string, close double, volume bigint")
    rows = ingest_prices(bars).collect()
    assert [r.time for r in rows] == [dt.datetime(2024, 3, 1, 9, 30)]


def test_trailing_window_has_no_upper_bound(spark):
    raw = _raw(spark, [("A", "2024-01-02 23:59:00", 1.0, 1), ("A", "2024-01-03 00:00:00", 1.0, 1),
                       ("A", "2024-01-11 00:00:00", 1.0, 1)])
    got = P.trailing_window(raw, "2024-01-10", 7, column="time").count()
    assert got == 2


def test_calendar_tail_starts_at_year(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, (dt.date(2024, 6, 14) - dt.date(2020, 1, 1)).days + 1)]
    daily = spark.createDataFrame([("A", d, 1.0, 1) for d in days], "ticker string, date date, close double, volume bigint")
    first = P.calendar_tail(daily, 2).agg(F.min("date")).first()[0]
    assert first == dt.date(2023, 1, 1)


def test_forecast_date_keeps_weekends(spark):
    daily = spark.createDataFrame([("A", dt.date(2024, 1, 5), 1.0, 1)], "ticker string, date date, close double, volume bigint")
    assert P.forecast_date(daily).first().date == dt.date(2024, 1, 6)


def test_latest_forecast_prefers_later_run(spark):
    rows = [("A", dt.date(2024, 1, 2), 1.0, 1.0, dt.datetime(2024, 1, 1, 1)),
            ("A", dt.date(2024, 1, 2), 2.0, 2.0, dt.datetime(2024, 1, 1, 2)),
            ("A", dt.date(2024, 1, 2), 3.0, 3.0, None)]
    df = spark.createDataFrame(rows, "ticker string, date date, arima_forecast double, sarima_forecast double, created_at timestamp_ntz")
    assert latest_forecast(df).first().arima_forecast == 2.0


def test_constant_series_forecasts_constant():
    y = np.full(50, 7.25)
    assert arima_forecast(y) == 7.25 and sarima_forecast(y) == 7.25


def test_arima_recovers_coefficient():
    rng = np.random.default_rng(1)
    d = np.zeros(800)
    for t in range(1, 800):
        d[t] = 0.6 * d[t - 1] + rng.normal()
    y = 100 + np.cumsum(d)
    assert abs(arima_forecast(y) - (y[-1] + 0.6 * d[-1])) < 0.2


def test_short_series_sarima_is_last_close():
    y = np.arange(14, dtype=float)
    assert sarima_forecast(y) == 13.0


def test_one_row_symbol_is_skipped(spark):
    rows = [("GOOD", dt.date(2024, 1, 1) + dt.timedelta(days=i), 10.0 + i % 3) for i in range(40)] + \
           [("ONE", dt.date(2024, 1, 1), 5.0)]
    df = spark.createDataFrame(rows, "ticker string, date date, close double")
    from marketlens.operators.forecast import model_series
    got = forecast_all(model_series(df.withColumn("volume", F.lit(1)))).collect()
    assert [r.ticker for r in got] == ["GOOD"]
    assert got[0].date == dt.date(2024, 2, 10)


def test_pages_cover_every_row_once_in_order(spark):
    rows = [(t, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i), i) for t in ("B", None, "A", "C") for i in range(7)]
    daily = spark.createDataFrame(rows, "ticker string, date date, close double, volume bigint")
    pages = [sorted(map(tuple, P.page(daily, 5, offset).collect())) for offset in range(0, 30, 5)]
    expected = sorted(rows, key=lambda r: (r[0] or "", r[1]))
    assert [len(p) for p in pages] == [5, 5, 5, 5, 5, 3]
    assert [r for p in pages for r in p] == [(n + 1, *row) for n, row in enumerate(expected)]
