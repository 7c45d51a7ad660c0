"""From a raw corpus to training shards, one stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; what it
keeps is written as Parquet and read again as the next stage's input.  All but
the last return the columns of ``documents`` as they are, whatever other columns
the table has.  An empty table stays empty in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanelens.llm import decontaminate, mixing, near_dedup, quality, sharding
from lanelens.llm.store import keeping_columns, saved


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and look like their language.

    Null and very short texts go; repeated rows stay or go together.
    """
    return keeping_columns(docs, ("text", "lang"), lambda rows: quality.judge(rows).where("kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates (five-word shingles, 80 % shared), the one with the smallest id.

    Of rows equal in id and text one stays; rows without an id, and one of each text without a word, stay.
    """
    return near_dedup.keep_one(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark items; null and empty texts hold none."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at tempered weights; none is read more than twice, so a document can come twice.

    Documents without a source form one of their own.
    """
    return keeping_columns(docs, ("doc_id", "source", "text"), mixing.mix_sources)


def shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixed corpus with each document's ``shard`` and its place there, ``slot``; columns of these names are replaced.

    Rows with the same id, or without one, share a shard and have places of their own.
    """
    tree = sharding.shard_tree(4, 2, 5)
    return sharding.with_slots(sharding.descend(docs, "doc_id", tree, "shard"), "shard", ["doc_id"])


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("source mix", source_mix),
    ("shards", shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
