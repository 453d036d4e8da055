"""Reading corpus tables and writing the intermediate tables of a job."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import new_work_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    Later steps read the files, so a lost executor never makes Spark repeat the work behind them.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def sampled(key: Column, share: Column | float) -> Column:
    """True for about ``share`` of the keys, always the same ones."""
    unit = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) / float(1 << 20)
    return unit < share


def collected(df: DataFrame) -> pd.DataFrame:
    """A result of bounded size on the driver, arrays as NumPy arrays whatever the session's settings."""
    return df.toArrow().to_pandas()
