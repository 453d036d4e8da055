"""DuckDB over the landed tables, for comparing jobs with their reference SQL."""

import datetime
import math
import os

import duckdb

TABLES = ["price_bars", "news_feed", "filing_sections", "filing_ledger", "chunk_store", "forecast_log",
          "questions", "sentiment_lexicon"]


def connect(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def same_rows(spark_rows, duck_rows, tol=1e-6):
    a = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=repr)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                if abs(u - w) > tol * max(1.0, abs(w)):
                    return False
            elif u != w:
                return False
    return True
