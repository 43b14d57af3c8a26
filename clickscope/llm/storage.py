"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clickscope.session import scratch_folder, share_package


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path under ``spark.checkpoint.dir`` that no other run uses."""
    share_package(spark)
    return scratch_folder(spark, "llm", f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: what is computed once stays readable when an executor
    is lost, and later steps don't repeat the work.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
