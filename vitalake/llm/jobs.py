"""Jobs over the landed document tables: each reads its whole table and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalake.llm import (
    exact_copies,
    language_model,
    licenses,
    main_text,
    mixing,
    near_copies,
    near_vectors,
    packing,
    phrases,
    quality,
    records,
    url_filter,
)
from vitalake.llm.staging import documents
from vitalake.sources.tables import new_work_dir, source_table


def exact_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies.copy_groups(documents(spark, source_dir))


def mixed_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in the mix of sources: ``doc_id, source, mix_block, mix_position``."""
    return mixing.mix_sources(documents(spark, source_dir).select("doc_id", "source"))


def token_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as binary token records and returns what reads back from the files."""
    folder = new_work_dir(spark, "token_records")
    index = records.write_records(documents(spark, source_dir), folder, end_id=2)
    by_file = index.repartition("file").sortWithinPartitions("file", "offset")  # the index itself is small
    return records.record_digests(records.read_records(by_file))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack_documents(documents(spark, source_dir), end_id=1).drop("ids")


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, and which one stays."""
    return near_copies.near_copy_groups(documents(spark, source_dir), words=3, percent=85)


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(documents(spark, source_dir))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether it is kept."""
    return quality.classify_quality(documents(spark, source_dir), source_table(spark, source_dir, "labels"))


def near_vector_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.93."""
    return near_vectors.near_vector_groups(source_table(spark, source_dir, "embeddings"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(source_table(spark, source_dir, "pages"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return language_model.score_documents(documents(spark, source_dir))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    return url_filter.judge_urls(source_table(spark, source_dir, "pages"))


def language_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.phrase_scores(documents(spark, source_dir))
