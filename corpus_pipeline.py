"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, written
from ledgerline.llm.decontamination import contained_items
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.quality import quality_verdicts
from ledgerline.llm.sharding import shard_by_bytes
from ledgerline.llm.simhash import near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject.

    Rows of one ``doc_id`` stay or go together, and stay if one of them is
    good; rows without a ``doc_id`` stay.
    """
    verdicts = quality_verdicts(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return docs.join(verdicts.where("not kept"), "doc_id", "left_anti").select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` of every group of near-duplicates; rows without a ``doc_id`` stay."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = contained_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, to reach temperature weights; every document stays."""
    return mix_sources(docs).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in eight shards of nearly equal bytes, as columns ``shard`` and ``slot``."""
    return shard_by_bytes(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_first_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage reads what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
