"""A training corpus from raw documents: five stages, each over all that the one before kept.

Every stage is a function of (spark, documents, folder). Its result is written as Parquet under
the shared folder and read again for the next one; all but the last return the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.language import UNKNOWN, identify_languages
from bazaar.llm.mixing import mixed_documents
from bazaar.llm.near_duplicates import near_duplicate_groups
from bazaar.llm.packing import pack_documents
from bazaar.llm.queries import vocabulary
from bazaar.llm.substrings import remove_repeated_passages
from bazaar.llm.tables import read_table, stored

SURE = 0.5
TELLING = 50


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Changed texts with the columns of ``docs``, their length counted anew."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the corpus's languages, with a missing ``lang`` filled in by the prediction.

    Texts without a letter go, and so do those of ``TELLING`` characters or more for which no language has a mean
    probability of ``SURE``. Shorter texts say too little to be turned away.
    """
    rows = docs.withColumn("_row", F.struct(*docs.columns))
    sure = (F.col("score") >= SURE) | (F.length("_row.text") < TELLING)
    found = identify_languages(rows, carry=["_row"]).where((F.col("lang_pred") != UNKNOWN) & sure)
    filled = F.coalesce("_row.lang", "lang_pred").alias("lang")
    return found.select(*(filled if c == "lang" else F.col("_row")[c].alias(c) for c in docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies, and all rows without ``doc_id``.

    Rows that repeat a ``doc_id`` are copies of one document; the one with the longest text stays.
    """
    first = near_duplicate_groups(docs).where("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    longest = F.max(F.struct(F.length("text").alias("length"), F.struct(*docs.columns).alias("row")))
    kept = docs.join(first, "doc_id", "left_semi").groupBy("doc_id").agg(longest.alias("_longest")).select("_longest.row.*")
    return kept.union(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier one has; those left without a word go."""
    return _as_documents(remove_repeated_passages(docs).where("n_words > n_removed"), docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return _as_documents(mixed_documents(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 1024 tokens, as pieces of documents with their token ids."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
