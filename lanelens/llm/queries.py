"""One job per operator on a folder of tables: ``documents``, ``pages``, ``benchmark``, ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelens.llm import (decontaminate, infill, line_dedup, mixing, near_dedup, quality, repeated_spans, sharding,
                          token_records, toxicity, warc, whitening)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def place_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents placed into 40 shards: 4 regions of 2 racks with 5 shards each."""
    return sharding.shard_documents(_read(spark, folder, "documents"), sharding.shard_tree(4, 2, 5))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality measures and verdict."""
    return quality.judge(_read(spark, folder, "documents"), carry=["doc_id"])


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the mixed corpus by id: no source is read more than twice, the size stays."""
    docs = _read(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "source", "epoch", "source_weight")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the ten-word windows of benchmark items that occur in it."""
    return decontaminate.contamination(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group: three-word shingles, at least 85 % of them shared."""
    return near_dedup.group_documents(_read(spark, folder, "documents"),
                                      near_dedup.NearDuplicates(shingle_words=3, percent=85))


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token records, read back; the tokenizer file is in the folder that TOKENIZER_DIR names."""
    how = token_records.TokenFiles(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return token_records.encode_and_read_back(_read(spark, folder, "documents"), how)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of three lines or sentences or more that an earlier one has."""
    return line_dedup.remove_repeated_passages(_read(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives and read back."""
    return warc.archive_and_read_back(_read(spark, folder, "pages"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score."""
    return toxicity.score_documents(_read(spark, folder, "documents"), _read(spark, folder, "labels"))


def rearrange_for_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form for infilling, with digests of the rearranged text and of the text restored from it."""
    return infill.rearrange(_read(spark, folder, "documents"), with_text=False)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the four leading components, a row for each component."""
    vectors = whitening.grid_vectors(_read(spark, folder, "embeddings"), "vec_id", "embedding")
    model = whitening.fit(vectors, 4)
    if model is None:
        return spark.createDataFrame([], f"vec_id {vectors.schema['id'].dataType.simpleString()}, component int, n long, "
                                         "deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*[F.lit(float(e)) for e in model.explained])
    return (whitening.whiten(vectors, model)
            .select(F.col("id").alias("vec_id"), F.col("deviation").cast("long"), F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def remove_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of passages of 35 words or more that stand anywhere else."""
    left = repeated_spans.remove_repeated_spans(_read(spark, folder, "documents"), repeated_spans.RepeatedSpans(words=35))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
