"""Load audit counts and symbol filters."""

from marketlens.plans import analysis, tables


def test_row_count_invariants(spark, small):
    rows = tables.row_counts(spark, small).collect()
    assert rows
    for r in rows:
        assert r.daily_rows <= r.raw_prices <= r.landed_bars
    assert sum(r.filings for r in rows) == tables.ingest_filings(spark, small).count()
    assert sum(r.headlines for r in rows) == analysis.normalize_titles(spark, small).count()


def test_symbol_filter_repeats_and_unknowns(spark, small):
    once = tables.for_symbols(spark, small, ["QVZ"]).count()
    assert tables.for_symbols(spark, small, ["QVZ", "QVZ", "qvz", "NOPE"]).count() == once > 0
    assert tables.for_symbols(spark, small, None).count() == tables.daily_prices(spark, small).count()


def test_symbols_from_a_table(spark, small):
    """A million made-up symbols around two that have prices."""
    listed = spark.range(1_000_000).selectExpr("concat('made up ', id) AS ticker", "id AS close").union(
        spark.createDataFrame([("QVZ", 1), ("QVZ", 2), (None, 3)], "ticker string, close long"))
    found = tables.for_symbols(spark, small, listed)
    expected = tables.for_symbols(spark, small, ["QVZ"])
    assert found.columns == expected.columns and sorted(found.collect()) == sorted(expected.collect())
