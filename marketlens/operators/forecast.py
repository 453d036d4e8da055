"""Next-close forecasts per symbol: ARIMA(5,1,0) and seasonal ARIMA(1,1,1)(1,1,1) period 12.

Series are daily closes per ticker, ordered by date and treated as equally
spaced. All symbols are fitted in one job. The seasonal model needs the series
in order, so Spark gathers each (bounded) daily series in one row and NumPy fits
many of them at once; the plain model alone is solved from sums that
Spark adds up. A failed fit yields no row for that symbol, or ends the job on request.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

AR_LAGS = 5
SEASON = 12
BOUND = 0.99
# The seasonal fit: grid levels of each coefficient, starting points kept, most steps, and the step or gain that ends it.
GRID = 3
STARTS = 4
MAX_STEPS = 20
TOLERANCE = 1e-4
SERIES_AT_ONCE = 256


def arima_forecast(y: np.ndarray, p: int = AR_LAGS) -> float:
    """One-step ARIMA(p,1,0) forecast by conditional least squares without intercept.

    The minimum-norm least-squares solution is used, so a constant series gives
    all-zero coefficients and forecasts the constant.
    """
    d = np.diff(y)
    coef = np.zeros(p)
    rows = len(d) - p
    if rows > 0:
        design = np.column_stack([d[p - k - 1:len(d) - k - 1] for k in range(p)])
        coef = np.linalg.lstsq(design, d[p:], rcond=None)[0]
    recent = np.zeros(p)
    tail = d[::-1][:p]
    recent[:len(tail)] = tail
    return float(y[-1] + coef @ recent)


def _seasonal_diff(y: np.ndarray, s: int = SEASON) -> np.ndarray:
    return y[s + 1:] - y[s:-1] - y[1:-s] + y[:-s - 1]


def _delayed(x: np.ndarray, lag: int) -> np.ndarray:
    """The rows of ``x`` moved down by ``lag``, with zeros before them."""
    out = np.zeros_like(x)
    out[lag:] = x[:-lag] if lag < len(x) else x[:0]
    return out


def _less_past(x: np.ndarray, weight: np.ndarray, lag: int) -> np.ndarray:
    """``x[k] - weight * x[k - lag]``, with zeros before the start."""
    out = x.copy()
    if lag < len(x):
        out[lag:] -= weight * x[:-lag]
    return out


def _total(x: np.ndarray) -> np.ndarray:
    """Sums over time. Rows are added in order, so zeros before a series change nothing, however many there are."""
    return x.sum(axis=0) if x.shape[1] > 1 else x.cumsum(axis=0)[-1]


def _unfiltered(x: np.ndarray, weight: np.ndarray, lag: int) -> np.ndarray:
    """The ``e`` with ``e[k] + weight * e[k - lag] = x[k]`` and zeros before the start, for all columns at once."""
    e = x.copy()
    for k in range(lag, len(e), lag):
        e[k:k + lag] -= weight * e[k - lag:k][:len(e) - k]
    return e


def _residuals(w: np.ndarray, params: np.ndarray, first: int | np.ndarray = 0, s: int = SEASON) -> np.ndarray:
    """Residuals by time (rows) for each parameter row (a, A, m, M) in a column.

    ``w`` is one series for all columns or has a series in each. A series starts in row ``first``, after zeros; its first
    residual is pre-sample, 0.
    """
    a, A, m, M = params.T
    now = np.repeat(w[:, None], len(params), axis=1) if w.ndim == 1 else w
    explained = _less_past(_less_past(now, a, 1), A, s)
    explained[first, np.arange(len(params))] = 0.0
    return _unfiltered(_unfiltered(explained, M, s), m, 1)


def _slopes(w: np.ndarray, params: np.ndarray, e: np.ndarray, s: int = SEASON) -> list[np.ndarray]:
    """Derivatives of the residuals ``e`` by each of the four parameters."""
    a, A, m, M = params.T
    smooth = _unfiltered(_unfiltered(w, M, s), m, 1)
    return [-_delayed(_less_past(smooth, A, s), 1), -_delayed(_less_past(smooth, a, 1), s),
            -_unfiltered(_delayed(e, 1), m, 1), -_unfiltered(_delayed(e, s), M, s)]


def _products(columns: list[np.ndarray]) -> np.ndarray:
    """Sums over time of the products of each two arrays: (column, array, array)."""
    out = np.empty((columns[0].shape[1], len(columns), len(columns)))
    for i, x in enumerate(columns):
        for j, y in enumerate(columns[:i + 1]):
            out[:, i, j] = out[:, j, i] = _total(x * y)
    return out


def _starts(w: np.ndarray, first: np.ndarray, s: int = SEASON) -> np.ndarray:
    """The best points of a coarse grid for each series: (series, start, parameter).

    Only m and M need a pass over time each: for given ones, the sum of squares is quadratic in 1, a, A and aA.
    """
    unexplained = np.zeros_like(w)
    unexplained[first, np.arange(w.shape[1])] = w[first, np.arange(w.shape[1])]
    levels = np.linspace(-0.9, 0.9, GRID)
    pairs = np.array(np.meshgrid(levels, levels, indexing="ij")).reshape(2, -1).T
    weights = np.column_stack([np.ones(len(pairs)), -pairs, pairs.prod(axis=1), -np.ones(len(pairs))])
    sums = []
    for m, M in pairs:
        smooth, presample = (_unfiltered(_unfiltered(x, M, s), m, 1) for x in (w, unexplained))
        products = _products([smooth, *(_delayed(smooth, lag) for lag in (1, s, s + 1)), presample])
        sums.append(((weights @ products) * weights).sum(axis=2))
    best = np.argsort(np.concatenate(sums, axis=1), axis=1, kind="stable")[:, :STARTS]
    return np.concatenate([pairs[best % len(pairs)], pairs[best // len(pairs)]], axis=2)


def _fit_all(w: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each series (a column that starts in row ``first``, after zeros) the parameters with the least sum of squares.

    Damped Gauss-Newton steps over [-0.99, 0.99]^4 from the best points of a coarse grid, for all series at once. Each point
    moves until it has settled. A parameter at its bound stays there while the sum falls towards the outside.
    """
    params = _starts(w, first).reshape(-1, 4)
    w, first = np.repeat(w, STARTS, axis=1), np.repeat(first, STARTS)
    e = _residuals(w, params, first)
    sums, damping, place = _total(e * e), np.full(len(params), 1e-3), np.arange(len(params))
    reached, least = params.copy(), sums.reshape(-1, STARTS).copy()
    for _ in range(MAX_STEPS):
        products = _products([*_slopes(w, params, e), e])
        gradient = products[:, :4, 4]
        free = ~((params <= -BOUND) & (gradient > 0) | (params >= BOUND) & (gradient < 0))
        curvature = products[:, :4, :4] * (free[:, :, None] & free[:, None, :])
        scale = np.einsum("cpp->cp", curvature)
        ridge = np.where(free, damping[:, None] * scale + 1e-12 * scale.max(axis=1, keepdims=True) + 1e-300, 1.0)
        step = np.linalg.solve(curvature + ridge[:, :, None] * np.eye(4), -(gradient * free)[:, :, None])[:, :, 0]
        moved = np.clip(params + step, -BOUND, BOUND)
        tried = _residuals(w, moved, first)
        tried_sums = _total(tried * tried)
        better = tried_sums < sums
        settled = (np.abs(moved - params).max(axis=1) < TOLERANCE) | better & (sums - tried_sums < TOLERANCE * sums)
        params, e = np.where(better[:, None], moved, params), np.where(better, tried, e)
        sums, damping = np.where(better, tried_sums, sums), np.where(better, damping / 5, damping * 5)
        reached[place], least.flat[place] = params, sums
        keep = ~settled
        if not keep.any():
            break
        if not keep.all():
            w, e, first, params, sums, damping, place = (
                w[:, keep], e[:, keep], first[keep], params[keep], sums[keep], damping[keep], place[keep])
    return reached.reshape(-1, STARTS, 4)[np.arange(len(least)), least.argmin(axis=1)]


def _fit_css(w: np.ndarray) -> np.ndarray:
    """The parameters (a, A, m, M) of one series of seasonal differences."""
    return _fit_all(w[:, None], np.zeros(1, int))[0]


def sarima_forecasts(series: list[np.ndarray], s: int = SEASON) -> np.ndarray:
    """One-step seasonal ARIMA (1,1,1)(1,1,1)_s forecast of each series by conditional sum of squares.

    ``w = (1-B)(1-B^s) y``; ``(1-aB)(1-AB^s) w = (1+mB)(1+MB^s) e`` with pre-sample
    residuals 0. Series too short for a residual forecast the last close, and those with a value that isn't finite NaN.
    """
    out, fitted = np.full(len(series), np.nan), []
    for k, y in enumerate(series):
        if len(y) < s + 3:
            out[k] = y[-1]
        elif np.isfinite(y).all():
            w = _seasonal_diff(y, s)
            out[k] = y[-1] + y[-s] - y[-s - 1]
            if np.isfinite(w).all() and not np.allclose(w, 0.0):
                fitted.append((k, w))
    if not fitted:
        return out
    # Series end in the same row, with zeros before the shorter ones, and have 1 as their largest value.
    places, moves = zip(*fitted)
    rows = max(s + 1, *map(len, moves))
    scale = np.array([np.abs(w).max() for w in moves])
    w = np.column_stack([np.concatenate([np.zeros(rows - len(m)), m]) for m in moves]) / scale
    first = np.array([rows - len(m) for m in moves])
    params = _fit_all(w, first)
    e, (a, A, m, M) = _residuals(w, params, first), params.T
    w_next = a * w[-1] + A * w[-s] - a * A * w[-s - 1] + m * e[-1] + M * e[-s] + m * M * e[-s - 1]
    out[list(places)] += w_next * scale
    return out


def sarima_forecast(y: np.ndarray) -> float:
    """The forecast of ``sarima_forecasts`` for one series."""
    return float(sarima_forecasts([y])[0])


def _checked(on_error: str) -> str:
    if on_error not in ("skip", "raise"):
        raise ValueError("on_error must be 'skip' or 'raise'")
    return on_error


@F.pandas_udf(StructType().add("arima_forecast", DoubleType()).add("sarima_forecast", DoubleType()))
def _both_forecasts(series: pd.Series) -> pd.DataFrame:
    """Both models' forecasts of each series, NaN where a fit fails."""
    def plain(y: np.ndarray) -> float:
        try:
            return arima_forecast(y)
        except np.linalg.LinAlgError:
            return np.nan

    closes = [np.asarray(y, dtype=float) for y in series]
    seasonal = [sarima_forecasts(closes[k:k + SERIES_AT_ONCE]) for k in range(0, len(closes), SERIES_AT_ONCE)]
    return pd.DataFrame({"arima_forecast": [plain(y) for y in closes],
                         "sarima_forecast": np.concatenate([np.zeros(0), *seasonal])})


# Declared non-deterministic only so that a filter on a forecast doesn't fit every series again.
both_forecasts = _both_forecasts.asNondeterministic()


def model_series(daily: DataFrame) -> DataFrame:
    """Daily closes ready to fit: non-null close, tickers with at least two points.

    The history count and the per-symbol fits share one exchange by ticker.
    """
    from marketlens.operators.prices import min_history
    closes = daily.where(F.col("close").isNotNull()).select("ticker", "date", "close")
    return min_history(closes, 2)


def _least_squares(sums: np.ndarray) -> list[np.ndarray]:
    """Minimum-norm coefficients for 0, 1, ... lags from sums of products of lagged differences.

    ``sums[n, i, j]`` covers the days with ``n`` earlier differences (the last ``n``: or more). A model with ``p`` lags
    is fitted on the days that have ``p`` earlier differences.
    """
    most = len(sums) - 1
    if not np.isfinite(sums).all():
        return [np.full(p, np.nan) for p in range(most + 1)]
    from_day = np.cumsum(sums[::-1], axis=0)[::-1]
    return [np.linalg.pinv(from_day[p, 1:p + 1, 1:p + 1], rcond=1e-13, hermitian=True) @ from_day[p, 0, 1:p + 1] if p
            else np.zeros(0) for p in range(most + 1)]


def lagged_differences(series: DataFrame, lags: int) -> DataFrame:
    """``series`` with the array ``moves``: the close's change on that day and on each of the ``lags`` days before.

    Missing changes are 0; ``n_before`` counts the earlier changes there are (null on a series' first day).
    """
    by_date = Window.partitionBy("ticker").orderBy("date")
    moved = series.withColumn("_move", F.col("close") - F.lag("close").over(by_date)) \
        .withColumn("n_before", F.when(F.col("_move").isNotNull(), F.row_number().over(by_date) - 2))
    return moved.withColumn("moves", F.array(
        *[F.coalesce(F.lag("_move", k).over(by_date) if k else F.col("_move"), F.lit(0.0)) for k in range(lags + 1)])
    ).drop("_move")


def autoregressions(moved: DataFrame, lags: int) -> DataFrame:
    """(ticker, models): ``models[p]`` are the ``p`` coefficients of ARIMA(p,1,0) without intercept, for p up to ``lags``.

    ``moved`` comes from ``lagged_differences``. Spark adds up products of the changes, at most ``lags + 1`` rows a
    ticker, and only these sums reach the solver: no series is gathered in one place.
    """
    pairs = [(i, j) for i in range(lags + 1) for j in range(i, lags + 1)]

    def solve(first: pd.Series, products: pd.Series) -> pd.Series:
        models = []
        for days, rows in zip(first, products):
            sums = np.zeros((lags + 1, lags + 1, lags + 1))
            for n, row in zip(days, rows):
                for (i, j), value in zip(pairs, row):
                    sums[n, i, j] = sums[n, j, i] = value
            models.append([list(m) for m in _least_squares(sums)])
        return pd.Series(models)

    summed = moved.withColumn("_n", F.least("n_before", F.lit(lags))).groupBy("ticker", "_n").agg(
        F.array(*[F.sum(F.when(F.col("_n").isNotNull(), F.col("moves")[i] * F.col("moves")[j])) for i, j in pairs]).alias("_sums"))
    gathered = summed.groupBy("ticker").agg(
        F.collect_list(F.when(F.col("_n").isNotNull(), F.struct("_n", "_sums"))).alias("_rows"))
    return gathered.select("ticker", F.pandas_udf(solve, "array<array<double>>")("_rows._n", "_rows._sums").alias("models"))


def next_move(model: Column, moves: Column) -> Column:
    """The change that a model expects after ``moves``, newest first."""
    pairs = F.zip_with(model, F.slice(moves, F.lit(1), F.size(model)), lambda a, d: a * d)
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)


def _finite_or_failed(df: DataFrame, columns: list[str], on_error: str) -> DataFrame:
    """Rows whose ``columns`` are finite; another row is left out, or ends the job with ``on_error='raise'``."""
    finite = reduce(and_, [F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)) for c in columns])
    if on_error == "raise":
        finite = finite | F.raise_error(F.concat(F.lit("no finite forecast for "), F.col("ticker"))).cast("boolean")
    return df.where(finite)


def forecast_next(series: DataFrame, lags: int = AR_LAGS, on_error: str = "skip") -> DataFrame:
    """(ticker, date, arima_forecast): the ARIMA(lags,1,0) forecast of ``arima_forecast``, from sums that Spark adds up."""
    _checked(on_error)
    moved = lagged_differences(series, lags)
    newest = moved.groupBy("ticker").agg(F.max_by(F.struct("date", "close", "moves"), "date").alias("_last"))
    forecast = F.col("_last.close") + next_move(F.col("models")[lags], F.col("_last.moves"))
    rows = newest.join(autoregressions(moved, lags), "ticker").select(
        "ticker", F.date_add("_last.date", 1).alias("date"), forecast.alias("arima_forecast"))
    return _finite_or_failed(rows, ["arima_forecast"], on_error)


def tuned_forecasts(series: DataFrame, first_test_day: str, max_lags: int = 10, on_error: str = "skip") -> DataFrame:
    """Per ticker the number of lags (0 to ``max_lags``) that forecasts its newest days best, and the next close with it.

    Models are fitted on the days before ``first_test_day`` and forecast each later close from all closes before it.
    ``lags`` has the smallest mean absolute error, rounded to six places, ties to fewer lags; ``default_error`` is that
    of ``AR_LAGS`` lags. ``forecast`` comes from a model with so many lags fitted on the whole series. Tickers with
    fewer than two earlier days or no later one are left out.
    """
    _checked(on_error)
    day = F.lit(first_test_day).cast("date")
    moved = lagged_differences(series, max_lags)
    known = moved.where(F.col("date") < day)
    enough = known.groupBy("ticker").count().where("count > 1").select("ticker")
    learned = autoregressions(known, max_lags).join(enough, "ticker")
    tested = moved.where(F.col("date") >= day).join(learned, "ticker")
    # The change to forecast is the first of ``moves``; those before it are the inputs.
    before = F.slice("moves", 2, max_lags)
    errors = tested.groupBy("ticker").agg(
        F.array(*[F.round(F.avg(F.abs(F.col("moves")[0] - next_move(F.col("models")[p], before))), 6)
                  for p in range(max_lags + 1)]).alias("_errors"),
        F.max_by(F.struct("close", "moves"), "date").alias("_last"))
    best = errors.withColumn("lags", (F.array_position("_errors", F.array_min("_errors")) - 1).cast("int"))
    rows = best.join(autoregressions(moved, max_lags), "ticker").select(
        "ticker", "lags", F.get("_errors", F.col("lags")).alias("error"), F.col("_errors")[AR_LAGS].alias("default_error"),
        (F.col("_last.close") + next_move(F.get("models", F.col("lags")), F.col("_last.moves"))).alias("forecast"))
    return _finite_or_failed(rows, ["error", "default_error", "forecast"], on_error)


def forecast_all(series: DataFrame, arima: bool = True, sarima: bool = True, on_error: str = "skip") -> DataFrame:
    """One row per fitted symbol: ticker, date (last date + 1 day) and the requested forecasts.

    Each symbol's daily series becomes one row, which callers bound with a trailing
    or calendar window, so even the symbol with the most intraday bars yields a
    small one. Symbols whose fit fails are skipped, or end the job with ``on_error='raise'``.
    ``forecast_next`` gives the first model alone without gathering series.
    """
    _checked(on_error)
    columns = ["arima_forecast"] * arima + ["sarima_forecast"] * sarima
    gathered = series.groupBy("ticker").agg(F.array_sort(F.collect_list(F.struct("date", "close"))).alias("_days"))
    fitted = gathered.select("ticker", F.date_add(F.element_at("_days", -1)["date"], 1).alias("date"),
                             both_forecasts("_days.close").alias("_next"))
    return _finite_or_failed(fitted.select("ticker", "date", *[f"_next.{c}" for c in columns]), columns, on_error)


def monthly_series(closes: DataFrame, days: int) -> DataFrame:
    """Each series at its last row of a calendar month that has a later row, with the closes of the ``days`` days up to it.

    (ticker, origin, target_date, last_close, actual_close, closes). Every month is gathered in one row first, so that only
    these rows are looked back over.
    """
    parts = int(closes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Fits are slow for their few bytes, so the session's number of shuffle partitions holds: Spark would merge them.
    months = closes.where("ticker IS NOT NULL").repartition(parts, "ticker").groupBy(
        "ticker", (F.year("date") * 12 + F.month("date")).alias("_month")).agg(
        F.array_sort(F.collect_list(F.struct("date", "close"))).alias("_days"))
    by_month = Window.partitionBy("ticker").orderBy("_month")
    recent = by_month.rangeBetween(-(days // 28 + 1), 0)
    seen = months.select("ticker", F.element_at("_days", -1).alias("_last"), F.lead("_days").over(by_month)[0].alias("_next"),
                         F.flatten(F.collect_list("_days").over(recent)).alias("_seen")).where("_next IS NOT NULL")
    since = F.date_sub("_last.date", days)
    return seen.select(
        "ticker", F.col("_last.date").alias("origin"), F.col("_next.date").alias("target_date"),
        F.col("_last.close").alias("last_close"), F.col("_next.close").alias("actual_close"),
        F.filter("_seen", lambda day: day["date"] >= since)["close"].alias("closes"))


def backtest(closes: DataFrame, days: int = 730, on_error: str = "skip") -> DataFrame:
    """Forecast the close after each month's last row from the ``days`` days up to it, with both models.

    ``closes`` has (ticker, date, close) without nulls. Origins with a single row are left out. With
    ``on_error='raise'`` a failed fit ends the job; otherwise its row is left out.
    """
    _checked(on_error)
    fitted = monthly_series(closes, days).where(F.size("closes") > 1).withColumn("_next", both_forecasts("closes"))
    return _finite_or_failed(fitted.select(
        "ticker", "origin", "target_date", "last_close", "_next.arima_forecast", "_next.sarima_forecast", "actual_close"),
        ["arima_forecast", "sarima_forecast"], on_error)


def backtest_errors(backtested: DataFrame) -> DataFrame:
    """Per ticker: mean absolute error of both models and of repeating the last close."""
    errors = {"arima_mae": "arima_forecast", "sarima_mae": "sarima_forecast", "last_close_mae": "last_close"}
    return backtested.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_origins"),
        *[F.avg(F.abs(F.col(column) - F.col("actual_close"))).alias(name) for name, column in errors.items()])


def latest_forecast(forecasts: DataFrame) -> DataFrame:
    """Newest forecast per ticker: latest date, then latest created_at (nulls oldest), then larger forecasts."""
    from marketlens.operators.prices import keep_first
    order = [F.col("date").desc(), F.col("created_at").desc_nulls_last(),
             F.col("arima_forecast").desc_nulls_last(), F.col("sarima_forecast").desc_nulls_last()]
    best = keep_first(forecasts, ["ticker"], order)
    return best.select("ticker", "date", F.date_format("date", "yyyy-MM-dd").alias("date_text"),
                       "arima_forecast", "sarima_forecast", "created_at")


def finite_forecasts(df: DataFrame) -> DataFrame:
    """Rows whose two forecasts are present and finite."""
    def ok(c):
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    return df.where(ok("arima_forecast") & ok("sarima_forecast"))


def forecast_accuracy(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """Per ticker: stored forecasts scored against the realised first close of their date.

    Each (ticker, date) is scored once, with its newest forecast (as served by
    ``latest_forecast``'s order); dates without a daily close are left out.
    Returns n_scored and, for both models, the mean absolute error and the mean
    absolute percentage error (percent).
    """
    from marketlens.operators.prices import keep_first
    order = [F.col("created_at").desc_nulls_last(), F.col("arima_forecast").desc_nulls_last(),
             F.col("sarima_forecast").desc_nulls_last()]
    newest = keep_first(forecasts, ["ticker", "date"], order)
    realised = daily.where(F.col("close").isNotNull()).select("ticker", "date", F.col("close").alias("actual"))
    scored = newest.join(realised, ["ticker", "date"])

    def mae(c):
        return F.avg(F.abs(F.col(c) - F.col("actual")))

    def mape(c):
        return F.avg(F.when(F.col("actual") != 0, F.abs(F.col(c) - F.col("actual")) / F.abs("actual") * 100.0))

    return scored.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_scored"),
        mae("arima_forecast").alias("arima_mae"), mae("sarima_forecast").alias("sarima_mae"),
        mape("arima_forecast").alias("arima_mape"), mape("sarima_forecast").alias("sarima_mape"))
