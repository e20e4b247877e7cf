"""A training corpus from raw documents: languages, near duplicates, benchmark texts, secrets, tokens.

Each stage takes (spark, docs, folder) and returns the documents it keeps; its result is stored as Parquet and read
again as the next stage's input. The last stage returns the token ids of each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import byte_bpe, dart_minhash, decontamination, language_id, secret_scan
from touchline.llm.queries import read_vocabulary
from touchline.session import new_work_dir


def drop_unidentified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents without a recognisable language."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return dart_minhash.keep_first_of_class(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that repeat benchmark items; cut long repeats from the others."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.redact_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts as byte-level BPE tokens: doc_id and ids."""
    return byte_bpe.encode_documents(docs, read_vocabulary())


STAGES = [
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = f"{new_work_dir(spark, 'corpus')}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
