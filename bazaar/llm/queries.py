"""The corpus operations applied to the tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.divergence import source_divergence
from bazaar.llm.embeddings import near_duplicate_vectors
from bazaar.llm.extraction import extract_main_text
from bazaar.llm.filter_audit import audit_filter_orders
from bazaar.llm.language import identify_languages
from bazaar.llm.mixing import mix_sources
from bazaar.llm.near_duplicates import near_duplicate_groups
from bazaar.llm.packing import pack_documents
from bazaar.llm.quality import quality_verdicts
from bazaar.llm.sharding import shard_assignments
from bazaar.llm.substrings import remove_repeated_passages
from bazaar.llm.suffixes import remove_repeated_bytes
from bazaar.llm.tables import read_table
from bazaar.llm.tokens import count_section_tokens


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document by a mix of one and a half times the corpus, weighted by source."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate")


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has, hashed as words joined by one space."""
    found = remove_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into training sequences of 1024 tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document, with shards of at most 64 MB of text."""
    return shard_assignments(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a fixed quarter of them is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return identify_languages(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in each line of each document."""
    return count_section_tokens(read_table(spark, folder, "documents"), vocabulary())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each vector to others with a cosine of 0.95 or more, and the group they make."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    return quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def vocabulary_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the vocabularies of the sources of each language, and the terms that set a source apart."""
    return source_divergence(read_table(spark, folder, "documents"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each language, for every order in which they could run."""
    return audit_filter_orders(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def repeated_byte_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has, as a hash."""
    return remove_repeated_bytes(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
