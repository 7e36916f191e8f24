"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formline.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in floating columns into NULL, so 'missing' has one spelling."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            cols.append(F.when(~F.isnan(c), c).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, read with its explicit schema; NaN measures become NULL."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
    if name in ("match_log", "match_scores"):
        df = nan_to_null(df)
    return df
