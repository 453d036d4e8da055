"""Streams equal their batch counterparts, across batch boundaries and restarts."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.plans import analysis, search
from marketlens.operators import prices as P
from marketlens.plans.common import staged_prices
from marketlens.session import new_work_dir
from marketlens.sources import snapshots
from marketlens.streaming import jobs


def _split_landing(spark, source_root, name, parts, order_col):
    """Copy one landed table into a folder of ``parts`` files, in landing order."""
    landing = new_work_dir(spark, "landing")
    df = spark.read.parquet(f"{source_root}/{name}.parquet")
    bucket = F.ntile(parts).over(Window.orderBy(order_col))
    tagged = df.withColumn("_part", bucket)
    for p in range(1, parts + 1):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            f"{landing}/{name}.parquet/part={p:03d}")
    return landing


def _move_parts(landing, name, keep):
    """Return the part folders beyond ``keep`` so they can be landed later."""
    folder = f"{landing}/{name}.parquet"
    return sorted(os.listdir(folder))[keep:]


def test_daily_prices_stream_equals_batch_after_restart(spark, small):
    landing = _split_landing(spark, small, "price_bars", 4, "landed_at")
    folder = f"{landing}/price_bars.parquet"
    later = _move_parts(landing, "price_bars", 2)
    hold = new_work_dir(spark, "held")
    os.makedirs(hold)
    for name in later:
        os.rename(f"{folder}/{name}", f"{hold}/{name}")
    work = new_work_dir(spark, "stream-daily-test")
    jobs.stream_daily_prices(spark, landing, work=work, max_files_per_trigger=1)
    for name in later:
        os.rename(f"{hold}/{name}", f"{folder}/{name}")
    streamed = jobs.stream_daily_prices(spark, landing, work=work, max_files_per_trigger=1)
    state = [name for _, _, names in os.walk(f"{work}/checkpoint/state") for name in names]
    assert any(name.endswith(".changelog") for name in state) and not any(name.endswith(".delta") for name in state)
    assert all(spark.conf.get(key, None) != value for key, value in jobs.STATE_STORE.items())
    # The stream breaks ties on time by the earliest landing before the close.
    staged = staged_prices(spark, small, keep_landed_at=True)
    batch = P.daily_prices(staged, extra_order=[F.col("landed_at").asc()])
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_news_stream_equals_batch(spark, small):
    landing = _split_landing(spark, small, "news_feed", 3, "polled_at")
    streamed = jobs.stream_news(spark, landing, max_files_per_trigger=1)
    from marketlens.sources.ingest import first_polled
    from marketlens.plans.common import staged_news
    batch = first_polled(staged_news(spark, small, keep_polled_at=True))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_sentiment_stream_equals_batch(spark, small):
    landing = _split_landing(spark, small, "news_feed", 3, "polled_at")
    for table in ("sentiment_lexicon",):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{landing}/{table}.parquet")
    streamed = {(r.ticker, r.date): (round(r.sentiment, 9), r.n_headlines)
                for r in jobs.stream_daily_sentiment(spark, landing, max_files_per_trigger=1).collect()}
    batch = {(r.ticker, r.date): (round(r.sentiment, 9), r.n_headlines)
             for r in analysis.daily_sentiment(spark, small).collect()}
    assert streamed == batch


def _index_state(spark, rows, store, ledger):
    """Returned rows, store and ledger in comparable form."""
    keep = ["id", "business", "date", "chunk_index", "chunk_text"]
    stored = store.select("id", "metadata.chunk_text", "values").collect()
    return (sorted(tuple(r[c] for c in keep) for r in rows.collect()),
            sorted((r.id, r.chunk_text, tuple(r["values"])) for r in stored), sorted(map(tuple, ledger.collect())))


def test_index_stream_survives_replays_and_newer_filings(spark, small):
    # Made-up sections: a company's second report of the year lands in a later file and is shorter than the first.
    landing = new_work_dir(spark, "landing-index")
    for table in ("chunk_store", "filing_ledger"):
        spark.read.parquet(f"{small}/{table}.parquet").write.parquet(f"{landing}/{table}.parquet")
    sections = spark.read.parquet(f"{small}/filing_sections.parquet")
    made_up = [("NEWCO", "10-K", "2023-02-01", "a", "7", "Revenue grew. " * 90), ("NEWCO", "10-K", "2023-05-01", "b", "7", "Revised."),
               ("GONE", "10-K", "2023-02-01", "c", "7", "Margins fell."), ("GONE", "10-K", "2023-05-01", "d", "7", "")]
    later = spark.createDataFrame(made_up, "ticker string, form_type string, day string, link string, item string, text string") \
        .select("ticker", "form_type", F.to_timestamp("day").alias("filed_at"), "link", "item", "text")
    folder = f"{landing}/filing_sections.parquet"
    sections.unionByName(later.where("link IN ('a', 'c')")).coalesce(1).write.parquet(f"{folder}/part=1")
    work = new_work_dir(spark, "stream-index-test")
    jobs.stream_index(spark, landing, work=work, max_files_per_trigger=1)
    # A lost commit makes the restarted stream run its last batch again.
    last = max((name for name in os.listdir(f"{work}/checkpoint/commits") if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(f"{work}/checkpoint/commits/{name}")
    later.where("link IN ('b', 'd')").coalesce(1).write.parquet(f"{folder}/part=2")
    rows = jobs.stream_index(spark, landing, work=work, max_files_per_trigger=1)
    streamed = _index_state(spark, rows, snapshots.read_current(spark, f"{work}/chunk_store"),
                            snapshots.read_current(spark, f"{work}/filing_ledger"))
    assert len(os.listdir(f"{work}/chunk_store")) - 1 == 3  # the landed version and one for each run
    wh = new_work_dir(spark, "batch-index")
    batch = search.index_filings(spark, landing, warehouse=wh)
    assert streamed == _index_state(spark, batch, snapshots.read_current(spark, f"{wh}/chunk_store"),
                                    spark.read.parquet(f"{wh}/filing_ledger"))
    assert [r[4] for r in streamed[0] if r[1] in ("NEWCO", "GONE")] == ["Revised."]
