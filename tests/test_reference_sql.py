"""Jobs whose result is stated exactly are compared with their DuckDB reference SQL."""

import os

import pytest

from marketlens.plans import analysis, forecasting, loads, tables
from marketlens.plans.sql import available, reference_sql
from tests.duck import connect, same_rows

JOBS = {
    "ingest_prices": tables.ingest_prices, "ingest_news": tables.ingest_news, "daily_prices": tables.daily_prices,
    "yearly_price_stats": analysis.yearly_price_stats, "yearly_price_means": tables.yearly_price_means,
    "backfill_window": tables.backfill_window, "combine_backfill_slices": tables.combine_backfill_slices,
    "trailing_window": tables.trailing_window, "new_rows": tables.new_rows, "page_rows": tables.page_rows,
    "for_symbols": tables.for_symbols, "calendar_filter": tables.calendar_filter,
    "calendar_parts": tables.calendar_parts, "period_rollup": tables.period_rollup,
    "average_price_by_year": tables.average_price_by_year, "distinct_symbols": tables.distinct_symbols,
    "ordered_series": tables.ordered_series, "calendar_tail": tables.calendar_tail,
    "min_history": tables.min_history, "forecast_date": tables.forecast_date,
    "latest_filing": tables.latest_filing, "drop_empty_text": tables.drop_empty_text,
    "chunks_per_filing": tables.chunks_per_filing, "unledgered_chunks": tables.unledgered_chunks,
    "append_new_prices": loads.append_new_prices, "append_new_news": loads.append_new_news,
    "backfill_prices": loads.backfill_prices, "correct_prices": loads.correct_prices,
    "latest_forecast": forecasting.latest_forecast,
    "replace_forecasts": forecasting.replace_forecasts, "forecast_accuracy": forecasting.forecast_accuracy,
}


def test_every_reference_sql_has_a_job():
    assert set(available()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    got = JOBS[name](spark, root).collect()
    expected = connect(root).execute(reference_sql(name)).fetchall()
    assert same_rows(got, expected), name


@pytest.mark.parametrize("name", ["new_rows", "append_new_prices", "append_new_news", "latest_filing", "ingest_news"])
def test_results_do_not_depend_on_session_zone(spark, small, name):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = JOBS[name](spark, small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert same_rows(got, connect(small).execute(reference_sql(name)).fetchall())
