"""Declared schemas of the landed tables and a column-pruned reader.

Landed files are always read with these schemas, never inferred, so a file with
a drifted type fails loudly instead of changing a job's result types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRICE_BARS = (
    "ticker STRING, bar_time STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "volume BIGINT, dividends DOUBLE, stock_splits DOUBLE, landed_at TIMESTAMP"
)
NEWS_FEED = (
    "ticker STRING, polled_at TIMESTAMP, news ARRAY<STRUCT<provider_publish_time: BIGINT, "
    "title: STRING, link: STRING, publisher: STRING>>"
)
FILING_SECTIONS = (
    "ticker STRING, form_type STRING, filed_at TIMESTAMP, link STRING, item STRING, text STRING"
)
FILING_LEDGER = "business STRING, date STRING, finan_cond_result_op STRING"
CHUNK_STORE = (
    "id STRING, values ARRAY<FLOAT>, metadata STRUCT<published_timestamp: BIGINT, "
    "chunk_index: INT, chunk_text: STRING>, business STRING, date STRING"
)
FORECAST_LOG = (
    "ticker STRING, date DATE, arima_forecast DOUBLE, sarima_forecast DOUBLE, "
    "created_at TIMESTAMP_NTZ"
)
QUESTIONS = "query_id BIGINT, text STRING"
SENTIMENT_LEXICON = "token STRING, valence DOUBLE"

SOURCE_DOCUMENTS = (
    "doc_id BIGINT, business STRING, date STRING, title STRING, content_source STRING, content_text STRING"
)
DOCUMENT_TAGS = "doc_id BIGINT, term STRING"
DOCUMENT_TRIPLES = "doc_id BIGINT, response STRING"

SCHEMAS = {
    "price_bars": PRICE_BARS,
    "news_feed": NEWS_FEED,
    "filing_sections": FILING_SECTIONS,
    "filing_ledger": FILING_LEDGER,
    "chunk_store": CHUNK_STORE,
    "forecast_log": FORECAST_LOG,
    "questions": QUESTIONS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "source_documents": SOURCE_DOCUMENTS,
    "document_tags": DOCUMENT_TAGS,
    "document_triples": DOCUMENT_TRIPLES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one landed table with its declared schema, optionally pruned to ``columns``.

    Pruning here is only a convenience: Catalyst prunes the Parquet read schema to
    the columns a plan uses either way.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def stream_landed(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open one landed table as a file stream with its declared schema.

    A table is either a folder of landed files (each new file is picked up by the
    next micro-batch) or a single file in ``root``; a single file is streamed by
    watching ``root`` with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
