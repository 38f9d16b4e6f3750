"""Jobs over whole document texts: finding copies and masking personal data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.similarity import similar_groups
from strata.session import cut_lineage
from strata.sources.tables import scan_table


def group_copies(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """doc_id, group_id and copy of every document (doc_id, text).

    Exact copies have equal texts, near copies share at least ``least`` of their
    three-word sequences. Copies of copies belong to one group, whose smallest
    doc_id is kept; the others are 'exact' copies of that document or 'near' ones.
    NULL texts are no copies of each other."""
    digest = F.coalesce(F.sha2("text", 256), F.concat(F.lit("document "), F.col("doc_id").cast("string")))
    texts = docs.select("doc_id", digest.alias("digest"))
    found = similar_groups(docs.select("doc_id", "text"), least).select("doc_id", F.col("component").cast("string").alias("group"))
    grouped = cut_lineage(texts.join(found, "doc_id", "left").withColumn("group", F.coalesce("group", "digest")))
    kept = cut_lineage(grouped.groupBy("group").agg(F.min(F.struct("doc_id", "digest")).alias("kept")))
    copy = (F.when(F.col("doc_id") == F.col("kept.doc_id"), "kept")
            .when(F.col("digest") == F.col("kept.digest"), "exact").otherwise("near"))
    return grouped.join(kept, "group").select("doc_id", F.col("kept.doc_id").alias("group_id"), copy.alias("copy"))


def dedupe_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact and near copies among the stored documents, and which one to keep."""
    return group_copies(scan_table(spark, base_dir, "documents"))


# Personal data --------------------------------------------------------------

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"

#: A secret's value follows its name, '=' or ':' and perhaps a quote; the first group is what stays.
SECRET = (rf'(?i)(?<![{_LETTER_OR_DIGIT}])((?:token|secret|password|api_key)\s*+[=:]\s*+"?+)[^\s"]{{8,}}')

#: An address starts with its run of allowed characters, or where the one before it ends.
EMAIL = (rf"(?:(?<![{_LETTER_OR_DIGIT}._%+\-])|\G)[{_LETTER_OR_DIGIT}._%+\-]++@"
         rf"(?:[{_LETTER_OR_DIGIT}\-]++\.)+\p{{L}}{{2,}}(?![{_LETTER_OR_DIGIT}])")

#: Eight to fifteen digits after a plus sign, or ten that start with 0, perhaps spaced out.
PHONE = (rf"(?<![{_LETTER_OR_DIGIT}])(?<![0-9]\.)(?:\+(?:[ \-()]{{0,2}}[0-9]){{8,15}}|0(?:[ \-()]{{0,2}}[0-9]){{9}})"
         rf"(?![{_LETTER_OR_DIGIT}])(?!\.[0-9])")


def masked(text: str, pattern: str, replacement: str) -> tuple[Column, Column]:
    """A text column with every match replaced, and the number of matches."""
    return (F.regexp_replace(text, F.lit(pattern), F.lit(replacement)),
            F.coalesce(F.regexp_count(F.col(text), F.lit(pattern)), F.lit(0)).cast("int"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, text, secrets, emails and phones of every document: secrets are
    masked first, then e-mail addresses, then phone numbers, so that a secret that
    looks like a number counts as a secret. NULL texts stay NULL."""
    rows = docs.select("doc_id", "text")
    for name, pattern, replacement in (("secrets", SECRET, "$1[SECRET]"), ("emails", EMAIL, "[EMAIL]"), ("phones", PHONE, "[PHONE]")):
        text, count = masked("text", pattern, replacement)
        rows = rows.withColumns({name: count, "text": text})
    return rows.select("doc_id", "text", "secrets", "emails", "phones")


def scrub_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored documents without secrets, e-mail addresses and phone numbers."""
    return mask_personal_data(scan_table(spark, base_dir, "documents"))
