"""From raw documents to token ids: filter, deduplicate, mask secrets, mix and encode.

Each stage takes the session, the documents that the one before kept, and the
folder of the tables. ``run`` applies all stages to the stored documents.

A null text counts as empty everywhere, and a null source as one more source.
Rows without a doc_id take part like others. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.llm import bpe, mixing, quality, queries, secret_spans, simhash
from dwellspark.sources.storage import write_table
from dwellspark.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects; repeated rows stay or go together."""
    return quality.keep_good(docs, queries.quality_model(spark, sf_dir), queries.GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates; of repeated rows, one stays."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets that look live; character counts follow the texts, and all rows stay."""
    masked = secret_spans.mask_secrets(docs, owner="source", repository="doc_id")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that the sources are mixed more evenly; some are drawn more than once."""
    return mixing.resample(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids."""
    return bpe.encode(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("byte-pair encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir))
    return docs
