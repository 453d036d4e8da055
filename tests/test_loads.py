"""Loads add only unseen keys, reruns add nothing, and exports read back unchanged."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import prices as P
from marketlens.plans import loads
from marketlens.plans.common import staged_filings
from marketlens.session import new_work_dir
from marketlens.sources import snapshots as SN
from marketlens.sources import tables as T


def test_daily_load_twice_adds_nothing(spark, small):
    wh = new_work_dir(spark, "test-load")
    first = {r.table_name: r.rows_added for r in loads.daily_load(spark, small, warehouse=wh).collect()}
    assert list(first) == ["raw_prices", "raw_news", "daily_prices", "raw_filings"]
    assert first["raw_prices"] > 0 and first["raw_filings"] > 0
    second = {r.table_name: r.rows_added for r in loads.daily_load(spark, small, warehouse=wh).collect()}
    assert set(second.values()) == {0}
    raw = spark.read.parquet(f"{wh}/raw_prices")
    assert raw.count() == raw.select("ticker", "time").distinct().count()


def test_append_new_keeps_stored_values(spark):
    wh = new_work_dir(spark, "test-append")
    path = T.ensure_tables(spark, wh, ["raw_prices"])["raw_prices"]
    stored = spark.createDataFrame([("K", "2024-01-02 00:00:00", 10.0, 1)], "ticker string, time string, close double, volume bigint") \
        .withColumn("time", F.col("time").cast("timestamp_ntz"))
    T.append_new(spark, stored, path, ["ticker", "time"], "raw_prices")
    batch = spark.createDataFrame(
        [("K", "2024-01-02 00:00:00", 99.0, 1, "2024-01-03 00:00:00"), ("N", "2024-01-02 00:00:00", 5.0, 1, "2024-01-03 00:00:00"),
         ("N", "2024-01-02 00:00:00", 6.0, 1, "2024-01-04 00:00:00")],
        "ticker string, time string, close double, volume bigint, landed_at string") \
        .withColumn("time", F.col("time").cast("timestamp_ntz")).withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    assert T.append_new(spark, P.raw_prices(batch), path, ["ticker", "time"], "raw_prices") == 1
    assert T.append_new(spark, P.raw_prices(batch), path, ["ticker", "time"], "raw_prices") == 0
    rows = {r.ticker: r.close for r in T.read_target(spark, path, "raw_prices").collect()}
    assert rows == {"K": 10.0, "N": 5.0}


def test_empty_set_keeps_forecast_table(spark, small):
    from marketlens.plans import forecasting
    kept = forecasting.replace_forecasts(spark, small, cutoff="2099-01-01").count()
    assert kept == spark.read.parquet(f"{small}/forecast_log.parquet").count()


def test_export_round_trip(spark, small):
    out = new_work_dir(spark, "test-export") + "/csv"
    T.export_csv(staged_filings(spark, small), out)
    back = T.read_csv_export(spark, out, "business STRING, date STRING, finan_cond_result_op STRING").collect()
    expected = staged_filings(spark, small).collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, expected))


def test_export_round_trip_odd_text(spark):
    # Made-up text with quotes, commas, line breaks and outer spaces.
    rows = [("A", "2021", ' x, "y"\n z '), ("B", "2022", ""), ("C", "2023", "\r\nline\n\n")]
    df = spark.createDataFrame(rows, "business string, date string, finan_cond_result_op string")
    out = new_work_dir(spark, "test-export-odd") + "/csv"
    T.export_csv(df, out)
    back = T.read_csv_export(spark, out, "business STRING, date STRING, finan_cond_result_op STRING").collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_backfill_rerun_changes_nothing(spark, small):
    wh = new_work_dir(spark, "test-backfill")
    first = sorted(map(tuple, loads.backfill_prices(spark, small, warehouse=wh).collect()))
    second = sorted(map(tuple, loads.backfill_prices(spark, small, warehouse=wh).collect()))
    assert first == second and first


@pytest.mark.parametrize("bounds", [(0, 7), (10, 20)])
def test_backfill_window_bounds_inclusive(spark, bounds):
    raw = spark.createDataFrame([("A", "2024-12-25 00:00:00"), ("A", "2024-12-22 00:00:00"), ("A", "2024-12-12 00:00:00")],
                                "ticker string, time string").withColumn("time", F.col("time").cast("timestamp_ntz"))
    got = P.backfill_window(raw, "2025-01-01", bounds[0], bounds[1]).count()
    assert got == (1 if bounds == (0, 7) else 2)


def test_appends_read_only_the_batch_years(spark, small):
    wh = new_work_dir(spark, "test-pruned")
    loads.daily_load(spark, small, warehouse=wh)
    path = f"{wh}/raw_prices"
    assert any(name.startswith("year=") for name in os.listdir(path))
    keys = T.stored_keys(spark, path, "raw_prices", ["ticker", "time"], [2024])
    plan = keys._jdf.queryExecution().executedPlan().toString()
    partition_filters = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert partition_filters and "2024" in partition_filters[0].split("PartitionFilters")[1]


def test_corrections_take_the_latest_values_once(spark, tmp_path):
    """Made-up bars: a revised price, a null that replaces nothing, a revision of a later bar, a first price at last."""
    bars = [("A", "2024-01-02 09:00:00", 10.0, 5, 1), ("A", "2024-01-02 09:00:00", 11.0, None, 2),
            ("A", "2024-01-02 10:00:00", 50.0, 5, 1), ("A", "2024-01-02 10:00:00", 60.0, 5, 3),
            ("B", "2024-01-02 09:00:00", 7.0, 1, 1), ("B", "2024-01-02 09:00:00", None, 1, 2),
            ("C", "2024-01-02 09:00:00", None, 1, 1), ("C", "2024-01-02 09:00:00", 3.0, 2, 2), ("C", "2024-01-02 09:00:00", 2.0, 2, 2)]
    rows = spark.createDataFrame(bars, "ticker string, bar_time string, close double, volume bigint, day int")
    rows.withColumn("landed_at", F.timestamp_seconds(F.lit(1704240000) + F.col("day") * 86400)).drop("day") \
        .write.parquet(f"{tmp_path}/price_bars.parquet")
    wh = new_work_dir(spark, "test-corrections")
    changed = [tuple(r)[0:1] + tuple(r)[2:] for r in loads.correct_prices(spark, str(tmp_path), wh).orderBy("ticker").collect()]
    assert changed == [("A", 10.0, 11.0, 5, 5), ("C", None, 2.0, 1, 2)]
    table = f"{wh}/daily_prices_corrected"
    assert {tuple(r) for r in SN.read_current(spark, table).drop("date").collect()} == {("A", 11.0, 5), ("B", 7.0, 1), ("C", 2.0, 2)}
    assert {tuple(r) for r in SN.read_first(spark, table).drop("date").collect()} == {("A", 10.0, 5), ("B", 7.0, 1), ("C", None, 1)}
    version = SN.current_path(spark, table)
    assert loads.correct_prices(spark, str(tmp_path), wh).collect() == [] and SN.current_path(spark, table) == version
