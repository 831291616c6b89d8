"""The corpus operators applied to the stored tables, each with its production settings.

Every function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dwellspark.llm import (
    bpe,
    licenses,
    mixing,
    nearest,
    quality,
    secret_spans,
    simhash,
    substrings,
    url_filter,
)
from dwellspark.sources.tables import table_path

#: Documents that score lower are rejected.
GOOD_SCORE = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words that host names of unwanted sites carry.
UNWANTED_HOST_WORDS = ("adult", "ads", "bets", "casino", "malware", "phishing", "pills", "porn", "spam", "viagra", "warez", "xxx")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _held_out(doc_id: Column) -> Column:
    """A quarter of the documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_model(spark: SparkSession, tables_dir: str) -> quality.FactorisationMachine:
    """Quality model fitted on the labels of documents that aren't held out."""
    labels = _table(spark, tables_dir, "labels").where(~_held_out(F.col("doc_id")))
    labels = labels.select("doc_id", F.col("quality").alias("label"))
    return quality.fit_quality(_table(spark, tables_dir, "documents"), labels)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    scores = quality.quality_scores(_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
    return scores.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL; the block list holds all hosts that carry an unwanted word."""
    pages = _table(spark, tables_dir, "pages")
    host = url_filter.host_and_path(F.col("url"))[0]
    unwanted = F.exists(url_filter.word_keys(host), lambda word: word.isin([f"*{w}" for w in UNWANTED_HOST_WORDS]))
    return url_filter.filter_urls(pages, URL_RULES, pages.where(unwanted).select(host.alias("key")).distinct())


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn when the sources are mixed to a more even distribution."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by inner product in steps of 1/1024."""
    vectors = _table(spark, tables_dir, "embeddings").select(
        "vec_id", nearest.whole_vectors(F.col("embedding"), 1024).alias("vector"))
    return nearest.top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document; a source counts as an owner, a document as a repository."""
    found = secret_spans.find_secrets(_table(spark, tables_dir, "documents"), owner="source", repository="doc_id")
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans", "n_live")


def tokenizer_file() -> str:
    """The tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Token counts of all texts with digests of their ids and of the decoded ids."""
    decoded = bpe.decode(bpe.encode(docs, tokenizer_file()), tokenizer_file())
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return encode_and_decode(_table(spark, tables_dir, "documents"))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def find_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence and licence notices of every document."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def remove_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document without passages that earlier documents hold, and the digest of what is left."""
    kept = substrings.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
