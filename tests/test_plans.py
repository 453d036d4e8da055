"""Physical plans: filters reach the scan, the flagship stays on the JVM, windows are keyed."""

from marketlens.plans import analysis, search, tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_scan(spark, small):
    plan = _plan(tables.latest_filing(spark, small))
    assert "PushedFilters: [IsNotNull(form_type), EqualTo(form_type,10-K)]" in plan
    assert "ReadSchema: struct<ticker:string,form_type:string,filed_at:timestamp,link:string>" in plan


def test_flagship_has_no_python_step(spark, small):
    plan = _plan(analysis.news_impact(spark, small))
    assert "Python" not in plan


def test_windows_have_partition_keys(spark, small):
    for df in (tables.daily_prices(spark, small), tables.calendar_tail(spark, small), tables.ordered_series(spark, small)):
        plan = _plan(df)
        assert "Window [" in plan and "Exchange SinglePartition" not in plan


def test_slices_scan_once_and_day_bounds_reach_the_scan(spark, small):
    assert _plan(tables.combine_backfill_slices(spark, small)).count("FileScan") == 1
    assert "GreaterThanOrEqual(bar_time,2019-01-03)" in _plan(tables.backfill_window(spark, small))


def test_filing_texts_are_shuffled_once_for_chunking(spark, small):
    assert _plan(search.chunk_text(spark, small)).count("Exchange hashpartitioning") == 1
