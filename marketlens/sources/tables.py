"""Target tables as Parquet folders, and the writers that keep them free of duplicate keys.

Tables are plain Parquet folders addressed by path (no metastore). Writes go
through Spark's file commit protocol, so a lost task is retried without partial
files. Appends are idempotent: new rows are the batch minus the keys already
stored (one anti join), so a rerun after a failure adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.session import new_work_dir

# Target table schemas (Spark DDL).
TARGET_SCHEMAS = {
    "raw_prices": "ticker STRING, time TIMESTAMP_NTZ, close DOUBLE, volume BIGINT",
    "raw_news": "ticker STRING, news_time TIMESTAMP_NTZ, title STRING, url STRING, source STRING",
    "raw_filings": "business STRING, date STRING, finan_cond_result_op STRING",
    "daily_prices": "ticker STRING, date DATE, close DOUBLE, volume BIGINT",
    "forecasts": "ticker STRING, date DATE, arima_forecast DOUBLE, sarima_forecast DOUBLE, created_at TIMESTAMP_NTZ",
    "indexed_filings": "business STRING, date STRING",
    "chunks": ("id STRING, values ARRAY<FLOAT>, metadata STRUCT<published_timestamp: BIGINT, chunk_index: INT, "
               "chunk_text: STRING>, business STRING, date STRING"),
}


# Tables partitioned by calendar year, and the column whose year is used. Appends
# to them read only the stored partitions of the batch's years.
YEAR_PARTITIONED = {"raw_prices": "time", "daily_prices": "date"}
PARTITION_COLUMN = "year"


def table_dir(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def ensure_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty Parquet table at ``path`` if absent; safe to repeat."""
    if not _exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def ensure_tables(spark: SparkSession, warehouse: str, names: list[str] | None = None) -> dict[str, str]:
    """Create the named target tables under ``warehouse`` if absent; returns name -> path."""
    paths = {}
    for name in names or list(TARGET_SCHEMAS):
        paths[name] = table_dir(warehouse, name)
        if name in YEAR_PARTITIONED:
            if not _exists(spark, paths[name]):
                spark.createDataFrame([], _stored_schema(name)).write.mode("ignore") \
                    .partitionBy(PARTITION_COLUMN).parquet(paths[name])
        else:
            ensure_table(spark, paths[name], TARGET_SCHEMAS[name])
    return paths


def _stored_schema(name: str) -> str:
    schema = TARGET_SCHEMAS[name]
    return f"{schema}, {PARTITION_COLUMN} INT" if name in YEAR_PARTITIONED else schema


def with_partition(df: DataFrame, name: str) -> DataFrame:
    """Add the stored partition column of table ``name`` (if it has one)."""
    if name not in YEAR_PARTITIONED:
        return df
    return df.withColumn(PARTITION_COLUMN, F.year(YEAR_PARTITIONED[name]))


def read_target(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A target table's logical columns (its partition column is dropped)."""
    df = spark.read.schema(_stored_schema(name)).parquet(path)
    return df.drop(PARTITION_COLUMN) if name in YEAR_PARTITIONED else df


def stored_keys(spark: SparkSession, path: str, name: str, keys: list[str], years: list[int]) -> DataFrame:
    """Keys (and year) stored in the given years' partitions only."""
    stored = spark.read.schema(_stored_schema(name)).parquet(path)
    return stored.where(F.col(PARTITION_COLUMN).isin(years)).select(*keys, PARTITION_COLUMN)


def write_target(df: DataFrame, path: str, name: str, mode: str = "append") -> None:
    stored = with_partition(df, name)
    writer = stored.write.mode(mode)
    if name in YEAR_PARTITIONED:
        writer = writer.partitionBy(PARTITION_COLUMN)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: str | None = None, columns: list[str] | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    df = reader.parquet(path)
    return df.select(*columns) if columns else df


def write_counted(df: DataFrame, path: str, mode: str = "append") -> int:
    """Write ``df`` and return the number of rows written (observed during the write, no second pass)."""
    obs = Observation("rows_written")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode(mode).parquet(path)
    return int(obs.get["n"])


def append_new(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], name: str | None = None,
               source: DataFrame | None = None) -> int:
    """Append batch rows whose key is not yet stored at ``path``; never updates. Returns rows added.

    The batch must already hold one row per key. Null key parts never match, as in
    SQL equality. For a year-partitioned target (``name`` in ``YEAR_PARTITIONED``)
    only the stored partitions of the batch's years are scanned for existing keys. The years are read from
    ``source``, the rows that the batch was picked from, where given: that takes one column and no shuffle of rows.
    """
    if name not in YEAR_PARTITIONED:
        existing = spark.read.parquet(path).select(*keys)
        return write_counted(batch.join(existing, keys, "left_anti"), path, "append")
    dated = with_partition(batch if source is None else source, name)
    years = [r[0] for r in dated.select(PARTITION_COLUMN).distinct().collect() if r[0] is not None]
    existing = stored_keys(spark, path, name, keys, years)
    fresh = with_partition(batch, name).join(existing, [*keys, PARTITION_COLUMN], "left_anti")
    obs = Observation("rows_written")
    fresh.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)
    return int(obs.get["n"])


def export_csv(df: DataFrame, path: str) -> None:
    """CSV files with one header line; fields with commas, quotes or line breaks are quoted, quotes doubled."""
    (df.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').option("nullValue", "")
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back with multi-line fields and all columns as strings."""
    return (spark.read.schema(schema)
            .option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "").option("nullValue", None)
            .csv(path))


def fresh_warehouse(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run's target tables, under the shared checkpoint root."""
    return new_work_dir(spark, name)
