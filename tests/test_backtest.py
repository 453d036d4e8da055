"""Backtested forecasts on made-up price series."""

import datetime as dt
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame

from marketlens.operators import forecast as FC


def _closes(spark, ticker, values, start=dt.date(2023, 1, 2), step=3):
    rows = [(ticker, start + dt.timedelta(days=step * i), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def test_origins_are_month_ends_with_a_later_row(spark):
    rows = FC.backtest(_closes(spark, "FLAT", [7.0] * 40)).orderBy("origin").collect()
    assert [(r.origin.month, r.target_date.month) for r in rows] == [(1, 2), (2, 3), (3, 4)]
    for r in rows:
        assert r.target_date - r.origin == dt.timedelta(days=3)
        assert (r.last_close, r.arima_forecast, r.sarima_forecast, r.actual_close) == pytest.approx((7.0,) * 4)
    errors = FC.backtest_errors(FC.backtest(_closes(spark, "FLAT", [7.0] * 40))).first()
    assert (errors.n_origins, errors.last_close_mae) == (3, 0.0)


def test_later_prices_do_not_change_a_forecast(spark):
    values = [10 + (i * 7 % 5) + i / 10 for i in range(60)]
    whole = {r.origin: r for r in FC.backtest(_closes(spark, "A", values)).collect()}
    short = FC.backtest(_closes(spark, "A", values[:35])).collect()
    assert short
    for r in short:
        assert (r.arima_forecast, r.sarima_forecast) == (whole[r.origin].arima_forecast, whole[r.origin].sarima_forecast)


def test_a_single_earlier_row_is_no_series(spark):
    rows = FC.backtest(_closes(spark, "A", [1, 2, 3], start=dt.date(2023, 1, 31), step=1)).collect()
    assert rows == []


def test_a_failed_fit_is_skipped_or_ends_the_run(spark, monkeypatch):
    """A made-up price of infinity can't be fitted."""
    rows = [(ticker, dt.date(2024, 1, 1) + dt.timedelta(days=i), price(i)) for i in range(40)
            for ticker, price in (("A", lambda i: 10.0 + i % 7), ("B", lambda i: float("inf") if i == 20 else 1.0 * i))]
    series = spark.createDataFrame(rows, "ticker string, date date, close double")
    fitted = FC.finite_forecasts(FC.forecast_all(series)).collect()
    assert [r.ticker for r in fitted] == ["A"]
    with pytest.raises(Exception, match="finite|converge"):
        FC.forecast_all(series, on_error="raise").collect()


def _slow_models(y, most):
    """Coefficients for 0 to ``most`` lags by least squares on the gathered series."""
    d = np.diff(y)
    return [np.linalg.lstsq(np.array([[d[t - k] for k in range(1, p + 1)] for t in range(p, len(d))]), d[p:], rcond=None)[0]
            if 0 < p < len(d) else np.zeros(p) for p in range(most + 1)]


def _series():
    """Made-up closes: random, constant, rising by one, too short for five lags, two points."""
    rng = np.random.default_rng(4)
    walk = 50 + np.cumsum(np.convolve(rng.normal(size=120), [1, 0.6, -0.3])[:120])
    return {"WALK": walk, "FLAT": np.full(60, 3.25), "LINE": np.arange(60.0), "FEW": walk[:8], "TWO": walk[:2]}


def test_forecasts_from_sums_equal_the_gathered_fit(spark):
    made = _series()
    closes = reduce(DataFrame.union, [_closes(spark, name, y) for name, y in made.items()])
    found = {r.ticker: r for r in FC.forecast_next(closes).collect()}
    assert {t: r.arima_forecast for t, r in found.items()} == pytest.approx({t: FC.arima_forecast(y) for t, y in made.items()})
    assert found["TWO"].date == dt.date(2023, 1, 6)


def test_tuned_lags_have_the_smallest_error_on_the_newest_days(spark):
    made = _series()
    closes = reduce(DataFrame.union, [_closes(spark, name, y) for name, y in made.items()])
    first = 45
    day = str(dt.date(2023, 1, 2) + dt.timedelta(days=3 * first))
    found = {r.ticker: r for r in FC.tuned_forecasts(closes, day).collect()}
    assert set(found) == {"WALK", "FLAT", "LINE"}
    for name, row in found.items():
        y = made[name]
        moves, models = np.diff(y), _slow_models(y[:first], 10)
        errors = [round(float(np.mean([abs(moves[t - 1] - sum(a * moves[t - 2 - k] for k, a in enumerate(m)))
                                       for t in range(first, len(y))])), 6) for m in models]
        lags = errors.index(min(errors))
        whole = _slow_models(y, 10)[lags]
        expected = y[-1] + sum(a * moves[-1 - k] for k, a in enumerate(whole))
        assert (row.lags, row.error, row.default_error, row.forecast) == pytest.approx((lags, errors[lags], errors[5], expected))


def test_a_failed_model_is_skipped_or_ends_the_run(spark):
    """A made-up price of infinity can't be fitted."""
    closes = _closes(spark, "BAD", [1.0] * 20 + [float("inf")] + [1.0] * 20).union(_closes(spark, "GOOD", [2.0] * 41))
    for job in (FC.forecast_next, lambda rows, **how: FC.tuned_forecasts(rows, "2023-04-20", **how)):
        assert [r.ticker for r in job(closes).collect()] == ["GOOD"]
        with pytest.raises(Exception, match="no finite forecast for BAD"):
            job(closes, on_error="raise").collect()


def test_seasonal_fit_reaches_the_best_of_a_fine_search():
    """Sums of squares are compared with those of many random coefficients, on made-up seasonal series."""
    rng = np.random.default_rng(8)
    for _ in range(4):
        w = np.convolve(rng.normal(size=150), np.r_[1, 0.5, np.zeros(10), -0.6])[:150]
        tried = rng.uniform(-0.99, 0.99, size=(20_000, 4))
        best = (FC._residuals(w, tried) ** 2).sum(axis=0).min()
        fitted = FC._fit_css(w)
        assert np.abs(fitted).max() <= 0.99 and (FC._residuals(w, fitted[None]) ** 2).sum() <= best


def test_residuals_follow_the_recursion():
    rng = np.random.default_rng(9)
    w, (a, A, m, M) = rng.normal(size=40), (0.4, -0.7, 0.9, -0.99)
    e = np.zeros(40)

    def at(x, k):
        return x[k] if k >= 0 else 0.0

    for k in range(1, 40):
        e[k] = (w[k] - a * at(w, k - 1) - A * at(w, k - 12) + a * A * at(w, k - 13)
                - m * at(e, k - 1) - M * at(e, k - 12) - m * M * at(e, k - 13))
    assert FC._residuals(w, np.array([[a, A, m, M]]))[:, 0] == pytest.approx(e)


def test_series_fitted_together_equal_those_fitted_alone():
    """Many made-up series of different lengths share each pass over time, which makes a long backtest affordable."""
    rng = np.random.default_rng(3)
    series = [50 + np.cumsum(rng.normal(size=n)) for n in (2, 14, 15, 30, 200, 90)] + [np.full(40, 2.5), np.r_[np.ones(20), np.inf]]
    together = FC.sarima_forecasts(series)
    assert np.isnan(together[-1]) and together[-2] == 2.5
    assert list(together[:-1]) == [FC.sarima_forecast(y) for y in series[:-1]]
