"""Ready-to-run jobs on a folder of tables: documents, pages, labels and benchmark. Each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import byte_bpe, dart_minhash, decontamination, html_text, importance_resampling
from touchline.llm import language_id, quality_rules, secret_scan, sharding, source_mixing, token_alignment, url_reputation

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ALIGNED_BYTES, ALIGNED_PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_vocabulary(folder: str | None = None) -> byte_bpe.BytePairCodec:
    """The multilingual vocabulary in the given folder, by default that of the variable TOKENIZER_DIR."""
    return byte_bpe.read_codec(f"{folder or os.environ['TOKENIZER_DIR']}/{VOCABULARY}")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents as byte-level BPE tokens and decode them again."""
    return byte_bpe.round_trip(_table(spark, folder, "documents"), read_vocabulary())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all documents by fixed limits and learned rules on text statistics."""
    return quality_rules.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block all pages by rules and the reputation of their hosts."""
    return url_reputation.judge_urls(_table(spark, folder, "pages"), _table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of all pages."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items inside all documents."""
    return decontamination.score_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 8 shards of equal size, copies together."""
    return sharding.shard_documents(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in all documents."""
    return secret_scan.report_secrets(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that are copies or near copies of each other."""
    return dart_minhash.near_duplicate_classes(_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weigh all documents by their likeness to good ones and draw from them."""
    return importance_resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents."""
    return language_id.identify_languages(_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a piece tokenizer over all documents."""
    files = os.environ["TOKENIZER_DIR"]
    codecs = token_alignment.read_byte_codec(f"{files}/{ALIGNED_BYTES}"), token_alignment.read_piece_codec(f"{files}/{ALIGNED_PIECES}")
    return token_alignment.measure_documents(_table(spark, folder, "documents"), *codecs)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that their sources reach target shares of the words."""
    mixed = source_mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
