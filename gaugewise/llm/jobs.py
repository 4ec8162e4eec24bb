"""Corpus jobs over a folder of tables: each reads its table and returns one row per document or vector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugewise.llm.fingerprints import fingerprint_report
from gaugewise.llm.infilling import infilling_report
from gaugewise.llm.language_model import score_documents
from gaugewise.llm.licences import scan
from gaugewise.llm.mixing import mix
from gaugewise.llm.packing import pack
from gaugewise.llm.quality import quality_report
from gaugewise.llm.quality_rules import rules_report
from gaugewise.llm.sharding import balanced_shards
from gaugewise.llm.simhash import near_duplicates
from gaugewise.llm.token_counts import token_report, tokenizer_file
from gaugewise.llm.vector_links import linked_vectors


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the lower-case word tokenizer, and which exceed a context of 2,048."""
    return token_report(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 training shards of equal counts, equal texts together."""
    return balanced_shards(read(spark, folder, "documents"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    return quality_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document enter a training mix with weighted sources."""
    return mix(read(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(read(spark, folder, "documents"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return pack(read(spark, folder, "documents"))


def language_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from six sevenths of them."""
    return score_documents(read(spark, folder, "documents"))


def vector_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings of equal label."""
    return linked_vectors(read(spark, folder, "embeddings"))


def fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of every document and of a half-edited text, how alike they are, and groups of near copies."""
    return fingerprint_report(read(spark, folder, "documents"))


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return scan(read(spark, folder, "documents"))


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the base rules and the learned quality rules, with the counts behind it."""
    return rules_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def infilling_job(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged to train filling in its middle."""
    return infilling_report(read(spark, folder, "documents"))
