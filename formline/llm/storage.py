"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formline.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under a fresh folder of the shared folder and return the table read back.

    This cuts the lineage, so a lost executor costs a read and no recomputation, and
    tells Spark the table's true size, by which it picks join strategies.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
