"""Results kept in the shared folder and found again by the input files they came from."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.session import path_kind, run_dir, shared_dir

ENTRY = "name string, key string, path string, saved_at timestamp, info string"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when a file below one of the tables' ``paths`` is added, removed or written anew."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    n, total = files.agg(F.count("*"), digest).first()
    return f"{n}-{total}"


class ResultIndex:
    """An append-only list of stored results, each under a name and a key; the newest entry counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = os.path.join(root, "_index")

    def add(self, name: str, key: str, path: str, info: str = "") -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(name, key, path, now, info)], ENTRY).coalesce(1).write.mode("append").parquet(self.path)

    def latest(self, name: str, key: str) -> str | None:
        if path_kind(self.spark, self.path) is None:
            return None
        entries = self.spark.read.schema(ENTRY).parquet(self.path)
        row = entries.filter((F.col("name") == name) & (F.col("key") == key)).orderBy(F.col("saved_at").desc()).first()
        return row["path"] if row else None


def derived_table(spark: SparkSession, name: str, key: str, build: Callable[[], DataFrame], partition_by: str) -> DataFrame:
    """The stored table of this name and key; built and written, by ``partition_by``, when there is none.

    An entry is made only after the table is complete, so a stopped job leaves nothing that is found.
    """
    index = ResultIndex(spark, os.path.join(shared_dir(spark), "formline", "derived"))
    path = index.latest(name, key)
    if path is None or path_kind(spark, path) is None:
        path = run_dir(spark, name)
        table = build()
        table.write.partitionBy(partition_by).parquet(path)
        index.add(name, key, path, table.schema.json())
    return spark.read.parquet(path)
