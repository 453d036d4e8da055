"""Predictions kept current by a stream equal those of one batch run, also after a restart."""

import shutil
from pathlib import Path

import pytest

from marketlens.operators import direction
from marketlens.plans import forecasting
from marketlens.streaming import jobs


def test_stream_equals_batch_and_never_fits_again(spark, small, tmp_path, monkeypatch):
    root, cutoff = tmp_path / "tables", "2024-10-01"
    root.mkdir()
    for table in ("news_feed", "filing_sections", "sentiment_lexicon"):
        shutil.copyfile(Path(small) / f"{table}.parquet", root / f"{table}.parquet")
    spark.read.parquet(f"{small}/price_bars.parquet").repartition(3).write.parquet(f"{root}/price_bars.parquet")

    def rows(df):
        found = {(r.ticker, r.date): r.probability for r in df.collect()}
        assert len(found) == df.count()
        return found

    expected = rows(forecasting.predict_direction(spark, str(root), cutoff))
    work = str(tmp_path / "work")
    assert rows(jobs.stream_predictions(spark, str(root), cutoff, work=work, max_files_per_trigger=1)) == pytest.approx(expected, abs=1e-6)

    def refuse(*args):
        raise AssertionError("fitted again")

    monkeypatch.setattr(direction, "fit_direction", refuse)
    spark.read.parquet(f"{small}/price_bars.parquet").limit(50).write.mode("append").parquet(f"{root}/price_bars.parquet")
    assert rows(jobs.stream_predictions(spark, str(root), cutoff, work=work)) == pytest.approx(expected, abs=1e-6)
