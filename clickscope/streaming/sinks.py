"""Stream sinks: append tables, idempotent upsert tables and key-value stores.

Every sink is exactly-once across restarts: the file sink through its commit
log, the others by writing each micro-batch under its batch id, so a batch
replayed after a failure overwrites its own earlier attempt.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickscope.session import RECOMMENDED_CONF, folder_names, path_exists, share_package

BATCH = "batch_id"


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_IDLE_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"
_ALLOW_MULTIPLE = "spark.sql.streaming.statefulOperator.allowMultiple"


def _start(writer, spark: SparkSession, single_stateful: bool,
           idle_batches: bool = True) -> StreamingQuery:
    """Start a query; ``single_stateful`` judges late rows by the latest watermark.

    Queries that chain stateful operators judge late rows one micro-batch
    behind, so that no operator drops a row an earlier one has passed on. A
    query with a single stateful operator does not need that lag, and runs
    with the setting off. Keyed state needs the RocksDB store, whatever the
    session uses. Without ``idle_batches`` only new data starts a micro-batch: a
    query with processing-time timeouts would otherwise never reach its end.
    The query keeps the settings it started with.
    """
    share_package(spark)
    wanted = {_STATE_STORE: RECOMMENDED_CONF[_STATE_STORE]}
    if single_stateful:
        wanted[_ALLOW_MULTIPLE] = "false"
    if not idle_batches:
        wanted[_IDLE_BATCHES] = "false"
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_append(df: DataFrame, path: str, checkpoint: str,
                 available_now: bool = True, single_stateful: bool = False) -> StreamingQuery:
    """Append rows to a Parquet table at ``path`` (file sink, exactly once)."""
    writer = (df.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _start(writer, df.sparkSession, single_stateful)


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH}={batch_id}")


def last_batch(spark: SparkSession, path: str) -> int:
    """The latest micro-batch written to ``path``, -1 if there is none."""
    return max((int(name.split("=")[1]) for name in folder_names(spark, path)
                if name.startswith(f"{BATCH}=")), default=-1)


def write_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``path/batch_id=<id>``, exactly once.

    A micro-batch replayed after a failure finds its committed folder (with
    Spark's ``_SUCCESS`` marker) and writes nothing; an attempt that failed
    before committing is replaced.
    """
    target = batch_folder(path, batch_id)
    if path_exists(batch.sparkSession, os.path.join(target, "_SUCCESS")):
        return
    batch.write.mode("overwrite").parquet(target)


def start_foreach_batch(df: DataFrame, handle: Callable[[DataFrame, int], None],
                        checkpoint: str, output_mode: str = "append",
                        available_now: bool = True,
                        single_stateful: bool = False,
                        idle_batches: bool = True) -> StreamingQuery:
    """Hand every micro-batch to ``handle(batch, batch_id)``."""
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return _start(writer, df.sparkSession, single_stateful, idle_batches)


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows written by :func:`write_batch`, with their ``batch_id``."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0).cast("long"))
    return spark.read.parquet(path)


def read_upserts(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """The current content of an upsert table: the latest row written per key."""
    rows = read_batches(spark, path, schema)
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH))
    latest = rows.withColumn("__n", F.row_number().over(w)).where("__n = 1")
    return latest.select(*[f.name for f in schema])


class KeyValueClient(Protocol):
    def set(self, key: str, value: str) -> None: ...


def publish_key_values(batch: DataFrame, client_factory: Callable[[], KeyValueClient],
                       key: str, value: str) -> None:
    """Overwrite ``key -> value`` in an external store from every task.

    Each task opens one client from ``client_factory`` (for example a Redis
    connection) and sets its rows; setting a key twice is harmless, so a
    replayed batch stays correct.
    """
    def send(rows):
        client = client_factory()
        for row in rows:
            client.set(str(row[key]), str(row[value]))

    batch.select(key, value).foreachPartition(send)


def start_console(df: DataFrame, output_mode: str = "append", label: str | None = None,
                  truncate: bool = False) -> StreamingQuery:
    """Print every micro-batch (the console sink), optionally under a query name."""
    writer = df.writeStream.outputMode(output_mode).format("console").option(
        "truncate", str(truncate).lower())
    if label:
        writer = writer.queryName(label)
    return writer.start()
