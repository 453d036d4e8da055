"""Price moves after filings, compared with a plain loop over made-up prices."""

import datetime as dt
import os

import numpy as np
import pytest

from marketlens.operators.filings import price_reactions
from marketlens.plans import analysis


def _slow(filings, daily, horizons):
    closes = {}
    for ticker, date, close in daily:
        if close is not None and close > 0:
            closes.setdefault(ticker, {})[date] = close
    found = {}
    for ticker, year, filed_on in filings:
        days = sorted(closes.get(ticker, {}))
        before, after = [d for d in days if d < filed_on], [d for d in days if d >= filed_on]
        for h in horizons:
            if before and len(after) >= h:
                base, end = before[-1], after[h - 1]
                market = [c[end] / c[base] - 1 for c in closes.values() if base in c and end in c]
                found[ticker, year, h] = (base, end, closes[ticker][end] / closes[ticker][base] - 1, np.mean(market))
    return found


def test_reactions_equal_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    first = dt.date(2023, 1, 1)
    daily = [(t, first + dt.timedelta(days=int(d)), float(rng.choice([0.0, 5.0, 6.5, 8.0, 9.25])))
             for t in "ABCD" for d in rng.permutation(60)[:40]] + [("A", first + dt.timedelta(days=70), None)]
    filings = [("A", 2023, first + dt.timedelta(days=20)), ("B", 2023, first + dt.timedelta(days=45)), ("B", 2022, first),
               ("C", 2023, first + dt.timedelta(days=58)), ("D", 2024, first + dt.timedelta(days=400)), ("NONE", 2023, first)]
    rows = price_reactions(spark.createDataFrame(filings, "ticker string, year int, filed_on date"),
                           spark.createDataFrame(daily, "ticker string, date date, close double"), (1, 5, 20, 5)).collect()
    expected = _slow(filings, daily, (1, 5, 20))
    got = {(r.ticker, r.year, r.horizon): (r.base_date, r.end_date, r.stock_return, r.market_return) for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys()
    for key, (base, end, stock, market) in expected.items():
        assert got[key][:2] == (base, end) and got[key][2:] == pytest.approx((stock, market))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_scored_report_has_its_own_score(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    scores = {(r.business, int(r.date)): r.score for r in analysis.score_filings(spark, root).collect()}
    rows = analysis.filing_reaction(spark, root).collect()
    assert rows and len({(r.ticker, r.year, r.horizon) for r in rows}) == len(rows)
    assert all(r.sentiment == scores[r.ticker, r.year] and r.base_date < r.end_date for r in rows)
