"""Read the input tables, as tables or as streams, with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickscope.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))
