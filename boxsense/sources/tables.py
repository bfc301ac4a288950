"""Readers for the fleet tables, always with their declared schemas (no inference)."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..model import ACTIVITY_SCHEMA, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One fleet table of `tables_dir`, read as Parquet with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def activity_scan(spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Exported device activity of all households as one raw table.

    Every row is kept as delivered, including repeats, NULL times and unknown
    actions. `fmt` is any Spark file source (Parquet, JSON lines, ORC, CSV with
    a header); the schema is always the declared one.
    """
    reader = spark.read.schema(ACTIVITY_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    if isinstance(paths, str):
        paths = [paths]
    return reader.load(list(paths))


class Tables:
    """Lazy access to the tables of one folder; each read is a fresh scan plan."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            if name == "activity_log":
                return activity_scan(self.spark, table_path(self.dir, name))
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
