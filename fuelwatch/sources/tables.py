"""Readers for the archive listing, flattened raw contents and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fuelwatch.schemas import INPUT_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    schema = INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Named access to the tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
