"""The corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlake.llm.language import identify_language, language_samples
from partlake.llm.line_quality import clean_lines
from partlake.llm.main_text import extract_main_text
from partlake.llm.mixing import Mix
from partlake.llm.near_duplicates import near_duplicates
from partlake.llm.packing import pack
from partlake.llm.personal_data import find_personal_data
from partlake.llm.tokens import default_folder
from partlake.llm.vector_search import top_products
from partlake.sources.tables import read_source


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every page."""
    return extract_main_text(read_source(spark, source_dir, "pages")).select(
        "page_id", "url", "text", "n_chars")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document a mix of the sources takes."""
    return Mix(read_source(spark, source_dir, "documents")).taken().select(
        "doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document as training sequences, with a checksum of each one's ids."""
    packed = pack(read_source(spark, source_dir, "documents"), default_folder())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and the verdict on every document."""
    return clean_lines(read_source(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost_share")


def document_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    documents = read_source(spark, source_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    samples = language_samples(documents.where("not held_out"))
    return identify_language(documents, samples).select("doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five largest inner products for every fiftieth vector."""
    return top_products(read_source(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by two-word shingles."""
    return near_duplicates(read_source(spark, source_dir, "documents"), shingle_words=2, percent=80)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data, with a checksum of what fixed patterns find."""
    return find_personal_data(read_source(spark, source_dir, "documents")).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("fixed_spans", 256).alias("base_sha256"), "spans")
