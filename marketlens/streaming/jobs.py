"""Streaming jobs: daily prices, predictions, headlines, watermarked headlines, daily sentiment and filing indexing.

All read landed files with declared schemas, keep progress (offsets and state)
in a checkpoint folder, and write through idempotent per-batch deltas, so a
stop, restart or replayed batch never loses or repeats rows. ``run`` drives a
query with an available-now trigger, which processes what has landed and stops. State that grows with the
stream lies in RocksDB on the executors' disks, not in their heaps, and each batch adds only what
it changed to the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.sentiment import score_texts
from marketlens.operators import direction as D
from marketlens.plans import forecasting, search
from marketlens.plans.common import lexicon
from marketlens.sources import snapshots as SN
from marketlens.sources import tables as T
from marketlens.sources.ingest import ingest_news, ingest_prices, newest_filings
from marketlens.sources.landed import read_landed, stream_landed
from marketlens.streaming.deltas import latest_per_key, read_deltas, write_delta

NEWS_KEY = ["ticker", "news_time", "title"]
DAILY_SCHEMA = "ticker STRING, date DATE, close DOUBLE, volume BIGINT"
NEWS_SCHEMA = "ticker STRING, news_time TIMESTAMP_NTZ, title STRING, url STRING, source STRING"
SENTIMENT_DELTA_SCHEMA = "ticker STRING, date DATE, score_sum DOUBLE, n_headlines BIGINT"

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block only."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run(spark: SparkSession, query_builder, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Start a query with an available-now trigger and wait until it has processed everything landed.

    A query keeps the settings of its start. A checkpoint made with another state store stays with that one.
    """
    with settings(spark, STATE_STORE):
        writer = query_builder(max_files_per_trigger)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def daily_price_updates(bars: DataFrame, by_landing: bool = True) -> DataFrame:
    """Streaming: per (ticker, day), the earliest bar seen so far (then earliest landing, smaller close, volume).

    Without ``by_landing`` the time of landing doesn't count, as in ``daily_prices`` over all landed bars.

    A stateful aggregation keeps one row per symbol-day, so a bar landing weeks
    late still replaces the day's row if it is earlier.
    """
    raw = ingest_prices(bars, keep_landed_at=True).withColumn("date", F.to_date("time"))
    best = F.min(F.struct(
        F.col("time"), *([F.col("landed_at")] if by_landing else []),
        F.col("close").isNull().alias("close_null"), F.col("close"),
        F.col("volume").isNull().alias("volume_null"), F.col("volume")))
    return raw.groupBy("ticker", "date").agg(best.alias("b")).select(
        "ticker", "date", F.col("b.close").alias("close"), F.col("b.volume").alias("volume"))


def stream_daily_prices(spark: SparkSession, root: str, work: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Promote landed bars to the daily table incrementally; returns the final daily table."""
    folder = work or T.fresh_warehouse(spark, "stream-daily")
    table = f"{folder}/daily_prices"

    def builder(mfpt):
        updates = daily_price_updates(stream_landed(spark, root, "price_bars", mfpt))
        return updates.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: write_delta(df, table, batch_id))

    run(spark, builder, f"{folder}/checkpoint", max_files_per_trigger)
    return latest_per_key(read_deltas(spark, table, DAILY_SCHEMA), ["ticker", "date"])


PREDICTION_SCHEMA = "ticker STRING, date DATE, probability DOUBLE"


def stream_predictions(spark: SparkSession, root: str, cutoff: str = "2024-07-01", model: str = "logistic",
                       work: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each day's probability that the next close is higher, from ``cutoff`` on, kept current as bars land.

    The model of ``predict_direction`` is trained and saved under ``work`` at the first start; later starts load it.
    Every micro-batch stores the days that it changed, and scores these and all later days of the same symbols again,
    since their features look back. Headlines and reports are scored once at each start.
    """
    folder = work or T.fresh_warehouse(spark, "stream-predictions")
    daily, table, saved = f"{folder}/daily_prices", f"{folder}/predictions", f"{folder}/direction"
    scores = T.fresh_warehouse(spark, "direction-scores")
    forecasting.scored_headlines(spark, root, None).write.parquet(f"{scores}/news")
    forecasting.scored_reports(spark, root, None).write.parquet(f"{scores}/reports")
    if not T._exists(spark, f"{saved}/saved/_SUCCESS"):
        forecasting.save_direction_model(spark, root, spark.read.parquet(f"{scores}/news"),
                                         spark.read.parquet(f"{scores}/reports"), cutoff, model, saved)
    with_probability = D.load_direction(spark, saved)

    def score_batch(updates: DataFrame, batch_id: int) -> None:
        session = updates.sparkSession
        write_delta(updates, daily, batch_id)
        days = read_deltas(session, daily, DAILY_SCHEMA).where(F.col("batch_id") <= batch_id)
        changed = days.where(F.col("batch_id") == batch_id).groupBy("ticker").agg(F.min("date").alias("since"))
        series, news, reports = (df.join(changed, "ticker", "left_semi") for df in (
            days, session.read.parquet(f"{scores}/news"), session.read.parquet(f"{scores}/reports")))
        known = D.known_features(latest_per_key(series, ["ticker", "date"]), news, reports)
        open_days = known.join(changed, "ticker").where(F.col("date") >= F.greatest("since", F.lit(cutoff).cast("date")))
        write_delta(with_probability(open_days, "probability").select("ticker", "date", "probability"), table, batch_id)

    def builder(mfpt):
        updates = daily_price_updates(stream_landed(spark, root, "price_bars", mfpt), by_landing=False)
        return updates.writeStream.outputMode("update").foreachBatch(score_batch)

    run(spark, builder, f"{folder}/checkpoint", max_files_per_trigger)
    return latest_per_key(read_deltas(spark, table, PREDICTION_SCHEMA), ["ticker", "date"])


def first_headlines(feed: DataFrame) -> DataFrame:
    """Streaming: per headline key, the article from the earliest poll (ties by url, then source)."""
    news = ingest_news(feed, keep_polled_at=True)
    best = F.min(F.struct("polled_at", "url", "source"))
    return news.groupBy(*NEWS_KEY).agg(best.alias("b")).select(
        *NEWS_KEY, F.col("b.url").alias("url"), F.col("b.source").alias("source"))


def stream_news(spark: SparkSession, root: str, work: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each headline once across repeated polls; returns the final headline table.

    The state holds one entry per headline key for the life of the stream (no
    watermark, no age limit), as required for exact results across any delay.
    """
    folder = work or T.fresh_warehouse(spark, "stream-news")
    table = f"{folder}/raw_news"

    def builder(mfpt):
        heads = first_headlines(stream_landed(spark, root, "news_feed", mfpt))
        return heads.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: write_delta(df, table, batch_id))

    run(spark, builder, f"{folder}/checkpoint", max_files_per_trigger)
    return latest_per_key(read_deltas(spark, table, NEWS_SCHEMA), NEWS_KEY)


def stream_news_watermarked(spark: SparkSession, root: str, delay: str = "7 days", work: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Headlines deduplicated within an event-time watermark; articles later than ``delay`` are dropped.

    State is bounded by the watermark, unlike ``stream_news``; the price is that a
    repeat arriving after the watermark passes can be appended again, and a late
    first arrival is dropped.
    """
    folder = work or T.fresh_warehouse(spark, "stream-news-wm")
    table = f"{folder}/raw_news"

    def builder(mfpt):
        news = ingest_news(stream_landed(spark, root, "news_feed", mfpt))
        timed = news.withColumn("_event", F.col("news_time").cast("timestamp"))
        deduped = timed.withWatermark("_event", delay).dropDuplicatesWithinWatermark(NEWS_KEY)
        return deduped.drop("_event").writeStream.outputMode("append").foreachBatch(
            lambda df, batch_id: write_delta(df, table, batch_id))

    run(spark, builder, f"{folder}/checkpoint", max_files_per_trigger)
    return read_deltas(spark, table, NEWS_SCHEMA).drop("batch_id")


def stream_daily_sentiment(spark: SparkSession, root: str, work: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per (ticker, day) the mean headline score as polls stream in; returns the current means.

    Each distinct headline is emitted once by a stateful dedupe; every micro-batch
    scores its new headlines and writes per-day score sums and counts as its own
    delta, so replays overwrite and the mean over all deltas is exact.
    """
    folder = work or T.fresh_warehouse(spark, "stream-sentiment")
    table = f"{folder}/daily_sentiment_deltas"
    lex = lexicon(spark, root)

    def score_batch(df: DataFrame, batch_id: int) -> None:
        scored = score_texts(df.select(*NEWS_KEY), NEWS_KEY, "title", lex)
        sums = scored.groupBy("ticker", F.to_date("news_time").alias("date")).agg(
            F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("n_headlines"))
        write_delta(sums, table, batch_id)

    def builder(mfpt):
        news = ingest_news(stream_landed(spark, root, "news_feed", mfpt)).select(*NEWS_KEY)
        return news.dropDuplicates(NEWS_KEY).writeStream.outputMode("append").foreachBatch(score_batch)

    run(spark, builder, f"{folder}/checkpoint", max_files_per_trigger)
    deltas = read_deltas(spark, table, SENTIMENT_DELTA_SCHEMA)
    return deltas.groupBy("ticker", "date").agg(
        (F.sum("score_sum") / F.sum("n_headlines")).alias("sentiment"),
        F.sum("n_headlines").cast("bigint").alias("n_headlines"))


CHUNK_KEY = ["business", "date"]
FILING_DELTA_SCHEMA = "business STRING, date STRING, filed_at TIMESTAMP, link STRING"


def _current_records(spark: SparkSession, filings: str, records: str, record_schema: str) -> DataFrame:
    """Chunk records of each key's newest filing over all batches; a filing landed twice counts from its first batch."""
    order = F.struct("filed_at", "link", -F.col("batch_id"))
    newest = read_deltas(spark, filings, FILING_DELTA_SCHEMA).groupBy(*CHUNK_KEY).agg(
        F.max_by("batch_id", order).alias("batch_id"))
    return read_deltas(spark, records, record_schema).join(newest, [*CHUNK_KEY, "batch_id"], "left_semi") \
        .drop("batch_id")


def stream_index(spark: SparkSession, root: str, work: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Chunk, embed and store newly landed filing texts; returns the chunk rows as they finally stand in the store.

    The landed store and ledger are the first versions of two snapshot tables. Each micro-batch writes its newest
    filings and their chunk records under its own number, whatever earlier attempts left there. Once all batches are
    through, the store becomes the landed rows with the records of each key's newest filing put in, and the ledger the
    landed keys plus the keys of those records, written in this order: one version of each a run. So replays, restarts and newer filings in later batches give
    what one batch run over all sections gives. Keys in the landed ledger are never chunked.
    """
    folder = work or T.fresh_warehouse(spark, "stream-index")
    store, ledger = f"{folder}/chunk_store", f"{folder}/filing_ledger"
    filings, records = f"{folder}/batch_filings", f"{folder}/batch_records"
    record_schema = T.TARGET_SCHEMAS["chunks"]
    if not SN.exists(spark, store):
        SN.write_snapshot(spark, store, read_landed(spark, root, "chunk_store"))
    if not SN.exists(spark, ledger):
        SN.write_snapshot(spark, ledger, read_landed(spark, root, "filing_ledger").select(*CHUNK_KEY))

    def index_batch(sections: DataFrame, batch_id: int) -> None:
        session = sections.sparkSession
        landed_keys = SN.read_first(session, ledger)
        newest = newest_filings(sections).join(landed_keys, CHUNK_KEY, "left_anti")
        write_delta(search.filing_records(newest), records, batch_id)
        write_delta(newest.select(*CHUNK_KEY, "filed_at", "link"), filings, batch_id)

    def builder(mfpt):
        return stream_landed(spark, root, "filing_sections", mfpt).writeStream.foreachBatch(index_batch)

    run(spark, builder, f"{folder}/checkpoint", max_files_per_trigger)
    current = _current_records(spark, filings, records, record_schema)
    untouched = SN.read_first(spark, store).join(current.select("id"), "id", "left_anti")
    SN.write_snapshot(spark, store, untouched.unionByName(current))
    SN.write_snapshot(spark, ledger, SN.read_first(spark, ledger).unionByName(current.select(*CHUNK_KEY).distinct()))
    return search.flat_records(current)
