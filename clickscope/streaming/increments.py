"""Judge late rows and carry small tables from one micro-batch to the next.

A row is late when its time is more than the tolerance behind the largest time
read in earlier increments. Jobs that work on whole micro-batches
(``foreachBatch``) keep that largest time in a table of their run, written
under each batch's id, so a replayed batch judges its rows the same way.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.streaming.sinks import batch_folder, write_batch

TOLERANCE_US = 1_000_000


class Watermark(NamedTuple):
    """Times in microseconds that no row still to count comes before.

    ``before`` holds for the rows of this increment, ``after`` for later ones;
    both are None until a row with a time has been read.
    """

    before: int | None
    after: int | None


def advance_watermark(batch: DataFrame, time_us, path: str, batch_id: int,
                      tolerance_us: int = TOLERANCE_US) -> Watermark:
    """Record the largest time read so far and return the watermarks of this increment."""
    spark = batch.sparkSession
    earlier = carried(spark, path, batch_id, "latest long").first()
    before = earlier.latest if earlier else None
    newest = batch.agg(F.max(time_us)).first()[0]
    latest = max((t for t in (before, newest) if t is not None), default=None)
    write_batch(spark.range(1).select(F.lit(latest).cast("long").alias("latest")), path, batch_id)
    return Watermark(*[None if t is None else t - tolerance_us for t in (before, latest)])


def carried(spark: SparkSession, path: str, batch_id: int, schema) -> DataFrame:
    """What the increment before ``batch_id`` wrote to ``path``; the first one finds no rows."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(path, batch_id - 1))


def on_time(rows: DataFrame, time_us, watermark: Watermark) -> DataFrame:
    """The rows that are not late; a row without a time never counts."""
    least = watermark.before
    return rows.where(time_us.isNotNull() if least is None else time_us >= least)
