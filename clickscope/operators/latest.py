"""Latest value per key, and JSON path extraction over a whole column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.sources.json_messages import parse_whole


def latest_value(df: DataFrame, value: str, order_by: str,
                 keys: Sequence[str] = ()) -> DataFrame:
    """The ``value`` with the greatest ``order_by`` per key (one row without keys).

    ``max_by`` keeps one candidate per task before the shuffle, so even a
    global latest value moves one row per task.
    """
    packed = F.struct(F.col(order_by).alias(order_by), F.col(value).alias(value))
    agg = df.groupBy(*keys).agg(F.max_by(packed, F.col(order_by)).alias("__m"))
    return agg.where(F.col("__m").isNotNull()).select(*keys, f"__m.{order_by}", f"__m.{value}")


def extract_json(df: DataFrame, column: str, paths: Mapping[str, str],
                 types: Mapping[str, str] | None = None) -> DataFrame:
    """Add one column per JSON path (``{"tid": "$.device.tid"}``) read from ``column``.

    The text is parsed once; a missing path, a JSON null or text that is not
    one complete JSON object gives null.
    """
    v = parse_whole(F.col(column))
    obj = F.when(F.schema_of_variant(v).startswith("OBJECT<"), v)
    types = types or {}
    return df.select("*", *[F.try_variant_get(obj, path, types.get(name, "string")).alias(name)
                            for name, path in paths.items()])
