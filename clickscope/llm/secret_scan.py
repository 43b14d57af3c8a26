"""Scan texts for secrets, each distinct text once per rule version."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.spans import find_spans, replace_spans


class Rule(NamedTuple):
    """A kind of secret: a pattern, the group that holds it, its least length."""

    kind: str
    pattern: str
    group: int
    least: int

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: Column) -> Column:
        """Start and end of every match that is long enough."""
        found = F.filter(find_spans(text, self.pattern, self.group),
                         lambda s: F.length(s["value"]) >= self.least)
        return F.transform(found, lambda s: F.struct(s["start"], s["end"]))


# The patterns for ids and digests ask for the least length at once: a run that
# is too short at its start is too short from any later character.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)

LEDGER = "blob string, rule string, kind string, spans array<struct<start:bigint,end:bigint>>"


def blob_id(text: Column) -> Column:
    """The address of a text: the SHA-256 of its content (null: empty)."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_new_blobs(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan every text that the ledger has no entry for, and return the ledger.

    ``versions`` holds one row per version of a document, with ``text``. The
    ledger, a Parquet folder, has one row per content address and rule
    version, also where nothing was found. Copies are scanned once; a later
    call scans only new content, or all content for a changed rule. Entries
    are appended by one write, so a broken run leaves no half of them.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger)
    current = [r.version for r in rules]
    seen = (known.filter(F.col("rule").isin(current))
            .groupBy("blob").agg(F.collect_set("rule").alias("seen"))
            .filter(F.size("seen") == len(set(current))).select("blob"))
    partly = known.filter(F.col("rule").isin(current)).select("blob", "rule")
    blobs = (versions.select(blob_id(F.col("text")).alias("blob"),
                             F.coalesce("text", F.lit("")).alias("text"))
             .join(seen, "blob", "left_anti")
             .groupBy("blob").agg(F.first("text").alias("text")))
    found = blobs.select("blob", F.inline(F.array(*[
        F.struct(F.lit(r.version).alias("rule"), F.lit(r.kind).alias("kind"),
                 r.spans(F.col("text")).alias("spans")) for r in rules])))
    found.join(partly, ["blob", "rule"], "left_anti").write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger).filter(F.col("rule").isin(current))


def secrets_by_blob(ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per text with secrets: ``blob`` and its ``secrets``, an array of
    (start, rank, end, kind) in the order of start, then of the rules."""
    kinds = [r.kind for r in rules]
    rank = F.array_position(F.array(*[F.lit(k) for k in kinds]), F.col("kind"))
    return (ledger.select("blob", "kind", rank.alias("rank"), F.inline("spans"))
            .distinct()
            .groupBy("blob")
            .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("secrets")))


def find_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The secrets of every document: all columns of ``docs`` but the text, and
    ``secrets``.

    A null text counts as empty; texts without secrets get an empty array;
    repeated rows each get their own findings. A column of ``docs`` that is
    itself called ``secrets`` gives way to the findings.
    """
    found = secrets_by_blob(scan_new_blobs(docs, ledger, rules), rules)
    return (docs.withColumn("_blob", blob_id(F.col("text"))).drop("text", "secrets")
            .join(found.withColumnRenamed("blob", "_blob"), "_blob", "left").drop("_blob")
            .withColumn("secrets", F.coalesce("secrets", F.array().cast(
                "array<struct<start:bigint,rank:bigint,end:bigint,kind:string>>"))))


def redact_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES,
                   mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``."""
    found = secrets_by_blob(scan_new_blobs(docs, ledger, rules), rules)
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(
        replace_spans(F.col("text"), F.col("_secrets"), lambda _: F.lit(mark)))
    return (docs.withColumn("_blob", blob_id(F.col("text")))
            .join(found.select(F.col("blob").alias("_blob"), F.col("secrets").alias("_secrets")), "_blob", "left")
            .withColumn("text", text)
            .select(docs.columns))
