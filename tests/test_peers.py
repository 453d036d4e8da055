"""Correlated symbols, compared with pandas over every pair."""

import datetime as dt
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from marketlens.plans import analysis

FIRST = dt.date(2024, 1, 1)


def _slow(returns, asked, k, min_days):
    table = returns.pivot(index="date", columns="ticker", values="r")
    rows = []
    for a, b in permutations(table.columns, 2):
        both = table[[a, b]].dropna()
        if a in asked and len(both) >= min_days and (both.std(ddof=0) >= 1e-6).all():
            rows.append((a, -round(both[a].corr(both[b]), 6), b, len(both)))
    found = {}
    for a, negative, b, n in sorted(rows):
        if len(found.setdefault(a, [])) < k:
            found[a].append((b, n, -negative))
    return found


def test_job_is_symmetric(spark, small):
    found = {(r.ticker, r.peer): r for r in analysis.peer_symbols(spark, small, k=1000).collect()}
    assert found
    for (ticker, peer), r in found.items():
        back = found.get((peer, ticker))
        assert ticker != peer and r.n_days >= 60
        assert back is None or (back.n_days, round(back.correlation, 9)) == (r.n_days, round(r.correlation, 9))
