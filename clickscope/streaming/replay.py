"""Read tables as streams and run a stream over everything that is there."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickscope.schemas import TABLES
from clickscope.sources.tables import table_path


def _as_glob(path: str) -> str:
    """A single-file path as a one-file glob, which the file stream source accepts."""
    if os.path.isfile(path) and path[-1].isalnum():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream, in the files' row order."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_as_glob(table_path(folder, name)))


def run_bounded(spark: SparkSession, start: Callable[[], StreamingQuery]) -> None:
    """Run a stream over everything available.

    ``start`` starts the query with ``trigger(availableNow=True)`` from its
    checkpoint.
    """
    start().awaitTermination()
