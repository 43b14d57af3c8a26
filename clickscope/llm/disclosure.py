"""Find personal data, and the terms that would give it away.

Removing an e-mail address is of little use if a name that always comes with
it stays. How many documents hold a term and personal data together, in the
whole corpus, tells how much the term reveals.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickscope.llm.spans import find_spans, replace_spans
from clickscope.llm.storage import stored


class Kind(NamedTuple):
    """A kind of personal data: a pattern, and what its matches must fulfil."""

    name: str
    pattern: str


# Possessive repeats keep the search linear on very long words and number
# rows; they match what plain repeats would.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    Kind("card", r"[0-9]++(?:[\x20-][0-9]++)*+"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
)

_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]|)"
TERM = r"\p{L}[\p{L}\p{M}]*+"
FOUND = "array<struct<rank:int,start:bigint,end:bigint,kind:string,value:string>>"


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right,
    doubled and its digits added, plus the others gives a multiple of ten."""
    value = lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0))
    parts = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(parts, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def personal_data(text: Column) -> Column:
    """All personal data of a text, by kind and then by position."""
    def of_kind(rank: int, kind: Kind) -> Column:
        found = F.filter(find_spans(text, kind.pattern), lambda s: _valid(kind.name, s["value"]))
        return F.transform(found, lambda s: F.struct(
            F.lit(rank).alias("rank"), s["start"].alias("start"), s["end"].alias("end"),
            F.lit(kind.name).alias("kind"), s["value"].alias("value")))

    return F.concat(*[of_kind(i, k) for i, k in enumerate(KINDS)]).cast(FOUND)


def _words(text: Column) -> Column:
    """The distinct words of a text in lower case."""
    found = F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))
    return F.array_distinct(F.transform(found, F.lower))


def _revealing_terms(private: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """Terms that reveal personal data: ``term``, and whether it is ``elsewhere``,
    in documents without personal data.

    For a term t and an entity e, P(e|t) is the share of the documents with t
    that hold e, estimated as (n + 1/2) / (n_term + 1) so that few documents
    prove less than many. The term discloses log(P(e|t) / P(e)) of the
    -log P(e) bits that e is worth.
    """
    total = max(docs.count(), 2)
    share = lambda n: (F.col(n) + 0.5) / (F.col("n_term") + 1)
    held = private.select("row", F.explode("words").alias("term"))
    counts = (docs.select(F.explode(_words(F.col("text"))).alias("term"))
              .groupBy("term").agg(F.count("*").alias("n_term")))
    # No entity is in more of a term's documents than personal data is, or rarer than one document.
    terms = stored(held.groupBy("term").agg(F.count("*").alias("n_private")).join(counts, "term")
                   .filter(share("n_private") >= total ** (threshold - 1) * (1 - 1e-9)), "term-counts")
    # Entities of the same documents reveal alike and are judged once.
    entities = private.select("row", F.explode(F.array_distinct(
        F.transform("personal", lambda p: F.lower(p["value"])))).alias("entity"))
    alike = entities.groupBy("entity").agg(F.count("*").alias("n_entity"),
                                           F.bit_xor(F.xxhash64("row")).alias("holders"))
    groups = entities.join(alike, "entity").select("row", "n_entity", "holders").distinct()
    pairs = (held.join(terms, "term").join(groups, "row")
             .groupBy("term", "n_term", "n_private", "n_entity", "holders").agg(F.count("*").alias("n_pair")))
    log_p = F.log(F.col("n_entity") / F.greatest(F.lit(total), F.col("n_entity") + 1))
    return (pairs.filter((F.log(share("n_pair")) - log_p) / -log_p >= threshold)
            .select("term", (F.col("n_term") > F.col("n_private")).alias("elsewhere")).distinct())


def find_disclosures(docs: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Personal data of every document, and the terms that disclose it.

    A term is a word of any length, in any case. If it discloses ``threshold``
    (0 to 1) of the information of some entity, it is marked wherever it
    stands, also in documents without that entity. Scripts that don't part
    words give terms between marks and blanks only.

    Returns ``doc_id``, ``blob`` (the text's address, null if nothing was
    found), ``personal`` (rank, start, end, kind, value) and ``terms`` (start,
    end; none inside personal data). A null text counts as empty; repeated
    rows are returned, and counted, each.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    address = F.sha2(F.col("text").cast("binary"), 256)
    private = stored(docs.withColumn("personal", personal_data(F.col("text"))).filter(F.size("personal") > 0)
                     .select(F.monotonically_increasing_id().alias("row"), address.alias("_blob"), "personal",
                             _words(F.col("text")).alias("words")), "personal-data")
    revealing = stored(_revealing_terms(private, docs, threshold), "revealing-terms")
    # Most terms are only in texts with personal data; the others are few enough to look for everywhere.
    elsewhere = stored(revealing.filter("elsewhere").select("term"), "terms-elsewhere")
    inside = private.select("_blob", F.explode("words").alias("term")).join(revealing.select("term"), "term")
    outside = (docs.select(address.alias("_blob"), F.explode(_words(F.col("text"))).alias("term"))
               .join(elsewhere, "term"))
    terms = inside.select("_blob", "term").union(outside.select("_blob", "term"))
    terms = terms.groupBy("_blob").agg(F.collect_set("term").alias("revealing"))
    marks = private.select("_blob", "personal").dropDuplicates(["_blob"]).join(terms, "_blob", "full")

    clear = lambda s: ~F.exists("personal", lambda p: (s["start"] < p["end"]) & (s["end"] > p["start"]))
    spans = F.filter(find_spans(F.col("text"), TERM, keep=lambda v: F.array_contains("revealing", F.lower(v))), clear)
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return (docs.withColumn("_blob", address).join(marks, "_blob", "left")
            .withColumn("personal", F.coalesce("personal", F.array().cast(FOUND)))
            .select("doc_id", F.when(F.size("personal") + F.size(F.coalesce("revealing", F.array())) > 0,
                                     F.col("_blob")).alias("blob"), "personal",
                    F.when(F.col("revealing").isNull(), none).otherwise(F.transform(spans, lambda s: F.struct(
                        s["start"].alias("start"), s["end"].alias("end")))).alias("terms")))


def sanitise(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with personal data generalised to its kind, as ``[EMAIL]``, and
    disclosing terms to ``[TERM]``. ``options`` as in :func:`find_disclosures`."""
    found = find_disclosures(docs, **options).filter("blob is not null")
    marks = F.array_sort(F.concat(
        F.transform("personal", lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"),
                                                   F.upper(p["kind"]).alias("kind"))),
        F.transform("terms", lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"),
                                                F.lit("TERM").alias("kind")))))
    marked = found.groupBy("blob").agg(F.first(marks).alias("_marks")).withColumnRenamed("blob", "_blob")
    text = F.when(F.col("_marks").isNull(), F.col("text")).otherwise(
        replace_spans(F.col("text"), F.col("_marks"), lambda m: F.concat(F.lit("["), m["kind"], F.lit("]"))))
    return (docs.withColumn("_blob", F.sha2(F.col("text").cast("binary"), 256))
            .join(marked, "_blob", "left").withColumn("text", text).select(docs.columns))
