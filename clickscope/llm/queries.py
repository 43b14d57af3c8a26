"""The operators applied to a folder of corpus tables.

Each function takes a session and the folder, reads the tables it needs and
returns one row per document (or per query and neighbour).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm import (collocations, disclosure, language_id, piece_codec, quality_rules,
                            repeated_passages, secret_scan, shingle_join, simhash_groups, source_mixing,
                            token_alignment, token_records, vector_search)
from clickscope.llm.storage import new_folder
from clickscope.session import share_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written as record files and read back."""
    out = new_folder(spark, "token-records")
    manifest = token_records.write_token_records(
        table(spark, folder, "documents"), out, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return (token_records.read_token_records(spark, out, manifest, ids=False)
            .withColumnRenamed("key", "doc_id"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents under the SentencePiece model, and whether
    decoding them gives the text back."""
    return piece_codec.encode_and_verify(table(spark, folder, "documents"),
                                         tokenizer_file("piece_bpe_32k.model"))


def held_out(doc_id) -> F.Column:
    """A fixed fifth of the documents, by id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id")))
    model = language_id.train_languages(docs.filter(~F.col("held_out")))
    return language_id.identify_languages(docs.drop("lang"), model)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2 and 3 in turn, takes of each document."""
    return source_mixing.mix_sources(table(spark, folder, "documents"))


def _joined(spans, form) -> F.Column:
    return F.array_join(F.transform(spans, form), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document by kind, with their positions."""
    found = secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text"),
                                     new_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    spans = _joined(F.col("secrets"), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return (found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                         spans.alias("spans"))
            .withColumn("base_sha256", F.sha2(F.col("spans").cast("binary"), 256)))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near-duplicates."""
    groups = simhash_groups.simhash_groups(table(spark, folder, "documents"), width=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = table(spark, folder, "documents")
    return quality_rules.judge_quality(docs, quality_rules.train_lines(docs, table(spark, folder, "labels")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document by kind, and the terms that disclose it."""
    found = disclosure.find_disclosures(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("personal", lambda p: p["kind"] == kind)).cast("long")
    base = _joined(F.col("personal"), lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"]))
    terms = _joined(F.col("terms"), lambda t: F.concat_ws(":", F.lit("term"), t["start"], t["end"]))
    return found.select("doc_id", *[count(k.name).alias(f"n_{k.name}") for k in disclosure.KINDS],
                        F.sha2(base.cast("binary"), 256).alias("base_sha256"),
                        F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(terms, F.lit(""))).alias("spans"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages that earlier ones hold."""
    return repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.shingle_groups(table(spark, folder, "documents"), width=3, percent=90)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language."""
    return collocations.mine_collocations(table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary agree in every document."""
    return token_alignment.alignment_measures(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                              tokenizer_file("piece_bpe_32k.model"))
