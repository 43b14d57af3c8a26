"""Session settings the library relies on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew
# handling, and the RocksDB state store for the streaming operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "clickscope",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers, once per application.

    Functions that run there import it, also where it isn't installed.
    """
    context = spark.sparkContext
    if any(name.startswith("clickscope-code-") for name in context._python_includes):
        return
    root = Path(__file__).parent
    handle, path = tempfile.mkstemp(prefix="clickscope-code-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(path, "w") as archive:
        for file in sorted(root.rglob("*.*")):
            if file.suffix in (".py", ".sql"):
                archive.write(file, file.relative_to(root.parent))
    context.addPyFile(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system. Only a local-mode
    session without the setting gets a fresh private folder, which is then
    recorded in the session so every later call agrees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an HDFS or object-store path) before running jobs "
            "that checkpoint or write intermediate tables")
    root = tempfile.mkdtemp(prefix="clickscope-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove a query's shuffle files when the query ends.

    Otherwise they stay until the Java garbage collector finds them unused.
    For writes only: a data frame that runs again would look for its files.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def scratch_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the checkpoint root for a job's tables and checkpoints."""
    return os.path.join(checkpoint_root(spark), *parts)


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    files, target = _file_system(spark, path)
    return files.exists(target)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, on any file system that Spark writes."""
    files, target = _file_system(spark, path)
    files.mkdirs(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names inside a folder; none if it does not exist."""
    files, target = _file_system(spark, path)
    return [f.getPath().getName() for f in files.listStatus(target)] if files.exists(target) else []
