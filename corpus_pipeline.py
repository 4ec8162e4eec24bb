"""From raw documents to packed training sequences, one written stage after another.

Low-quality documents go, one document of each near-duplicate group stays,
sources are mixed to their target weights, and the mix is packed into
sequences.  Every stage takes (spark, docs, folder) and returns what it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugewise.llm.jobs import read
from gaugewise.llm.mixing import mixed_documents
from gaugewise.llm.packing import pack
from gaugewise.llm.quality import good_documents
from gaugewise.llm.simhash import one_per_group
from gaugewise.sources.sinks import snapshot


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs, read(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return one_per_group(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their texts, placed in sequences of 2,048 words."""
    return pack(docs, with_text=True)


STAGES = [("quality", keep_good), ("near_duplicates", drop_near_duplicates), ("source_mix", mix_sources),
          ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each is written and read again before the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = snapshot(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
