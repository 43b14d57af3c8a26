"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
it as Parquet in the shared folder and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import language_id, piece_codec, secret_scan, simhash_groups, source_mixing
from clickscope.llm.queries import table, tokenizer_file
from clickscope.llm.storage import new_folder, stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a clearly identified language; fill in ``lang`` where it is null."""
    model = language_id.train_languages(docs)
    found = language_id.identify_languages(docs, model, keep_text=True)
    if model.languages:  # without labels there is nothing to judge by
        found = found.filter((F.col("lang_pred") != language_id.UNDETERMINED) & ~F.col("ambiguous"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash_groups.simhash_groups(docs, width=3, max_bits=3)
    first = groups.filter("doc_id = component_id").select("doc_id")
    return docs.join(first.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    clean = secret_scan.redact_secrets(docs, new_folder(spark, "secret-ledger"))
    return clean.withColumn("n_chars", F.length("text").cast(clean.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    mix = source_mixing.mix_sources(docs).filter("taken > 0")
    copies = mix.groupBy("doc_id").agg(F.max(F.col("taken") / F.col("size")).cast("int").alias("_copies"))
    return (docs.join(copies, "doc_id")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return piece_codec.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
