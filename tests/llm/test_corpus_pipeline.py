"""The whole corpus pipeline: what each stage keeps, and that packing returns every token once."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from alertlake.llm import queries
from alertlake.llm.storage import stored


def plain(docs):
    return docs.select(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ").alias("plain"))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_each_stage_works_on_what_the_last_one_kept(spark, data_root, name):
    tables = os.path.join(data_root, name)
    docs = queries.read_documents(spark, tables)
    after = {}
    for stage, function in corpus_pipeline.STAGES:
        result = stored(function(spark, docs, tables), "pipeline_test")
        if stage != "packing":
            assert result.columns == docs.columns
            assert result.distinct().exceptAll(docs.distinct()).count() == 0, f"{stage} changed rows"
        after[stage] = docs = result

    verdicts = queries.compression_verdicts(spark, tables)
    assert after["quality rules"].count() == verdicts.where("kept").count() > 0
    texts = plain(after["exact dedup"])
    assert texts.count() == texts.distinct().count() == plain(after["quality rules"]).distinct().count()
    assert 0 < after["near dedup"].count() <= after["exact dedup"].count()

    pieces = after["packing"]
    mixed = after["source mixing"]
    assert pieces.where("start = 0").count() == mixed.count()
    whole = pieces.where("start = 0").agg(F.sum("doc_tokens")).first()[0]
    assert pieces.agg(F.sum("length")).first()[0] == whole
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.where("used <> end or used > 2048").count() == 0


def test_empty_corpus(spark, data_root, tmp_path):
    queries.read_documents(spark, os.path.join(data_root, "sf0.001")).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
