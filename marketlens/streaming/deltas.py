"""Per-micro-batch delta folders: an idempotent sink for foreachBatch.

Each micro-batch writes its output to ``<table>/batch_id=<n>`` with overwrite,
so a batch replayed after a failure replaces its own earlier attempt instead of
adding to it. Readers combine the deltas (latest batch per key, or sums).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_delta(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id:012d}")


def read_deltas(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All deltas with their ``batch_id``; an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(schema + ", batch_id BIGINT").parquet(table)
    except Exception as err:  # a folder with no batch yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema + ", batch_id BIGINT")
        raise


def latest_per_key(deltas: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the newest batch for each key."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return deltas.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")
