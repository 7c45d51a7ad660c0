"""The corpus pipeline and each of its stages on small tables (all made up for the tests)."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from lanelens.llm.quality import COMMON_WORDS

DOCS = ("doc_id long, text string, lang string, source string, n_chars long, kept string, n_words string, items string, "
        "spans string, epoch string, source_weight string, text_hash string")
EXTRA = DOCS.count(",") - 4


def _prose(seed, n=120):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(5)) if k % 3 else pick.choice(COMMON_WORDS["en"]) for k in range(n))


PASSAGE = _prose(1000, 15)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(i, _prose(i)) for i in range(40)]
    texts += [(50, _prose(3)), (51, _prose(60) + " " + PASSAGE), (52, "short"), (53, None), (54, ""), (55, "buy now " * 60)]
    texts += [(7, _prose(7)), (8, _prose(70)), (None, _prose(71))]
    rows = [(i, t, "en", f"s{(i or 0) % 3}" if i != 9 else None, len(t or ""), *(f"own {k}" for k in range(EXTRA))) for i, t in texts]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", PASSAGE), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_return_the_columns_as_they_are(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    apply = dict(corpus_pipeline.STAGES)[stage]
    got = apply(spark, docs, folder)
    assert got.columns == docs.columns or stage == "shards" and {*got.columns} == {*docs.columns, "shard", "slot"}
    assert got.select(*docs.columns).exceptAll(docs.withColumn("n", F.explode(F.array(F.lit(1), F.lit(2)))).drop("n")).count() == 0
    assert apply(spark, docs.limit(0), folder).count() == 0


def test_each_stage_removes_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def ids(stage):
        return sorted((r.doc_id for r in stage(spark, docs, folder).collect()), key=str)

    every = sorted((r.doc_id for r in docs.collect()), key=str)
    assert ids(corpus_pipeline.quality_rules) == [i for i in every if i not in (52, 53, 54, 55)]
    near = ids(corpus_pipeline.near_duplicates)
    assert near == sorted([*range(40), 8, *range(51, 56), None], key=str)
    assert ids(corpus_pipeline.benchmark_passages) == [i for i in every if i != 51]


def test_the_whole_pipeline_gives_every_document_a_place(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert not {r.doc_id for r in rows} & {50, 51, 52, 53, 54, 55} and len(rows) > 30
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) and all(r.kept == "own 0" for r in rows)
