"""The corpus pipeline on made-up documents, stage by stage and as a whole."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.cases import prose
from tests.llm.test_quality import _junk

#: Extra columns that carry names the stages use for their own results.
CLASHING = ["score", "statistics", "quality", "labelled", "benchmark_text", "class_id", "first", "hash", "doc", "length"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHING)
STAGES = dict(corpus_pipeline.STAGES)


def _row(i, text):
    return (i, text, "en", "web", None if text is None else len(text), *range(len(CLASHING)))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """(folder of the tables, texts by id): prose from 0, junk from 300, planted cases from 400, odd rows from 500."""
    rng = random.Random(21)
    texts = {i: prose(rng, rng.randrange(60, 200)) for i in range(300)}
    texts |= {i: _junk(rng, rng.randrange(60, 200)) for i in range(300, 400)}
    passage, item = prose(rng, 70), prose(rng, 30)
    texts |= {400: f"{texts[1]} Yes.", 401: texts[2], 402: f"{prose(rng, 50)}\n{passage}", 403: f"{passage}\n{prose(rng, 50)}"}
    texts |= {404: f"{prose(rng, 40)} {item} {prose(rng, 40)}"}
    rows = [_row(i, t) for i, t in texts.items()]
    rows += [_row(500, None), _row(501, ""), _row(None, texts[3]), _row(502, texts[4]), _row(502, prose(rng, 80)), _row(5, texts[5])]
    rows += [(503, prose(rng, 20_000), *[None] * (len(CLASHING) + 3))]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(0, 400, 2)] + [(None, 1, 0), (1, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None), (None, "x")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts


def _ids(df):
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_quality_stage_drops_junk_only(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    kept = STAGES["quality classifier"](spark, docs, corpus[0])
    assert kept.schema == docs.schema
    ids = _ids(kept)
    assert len(ids & set(range(300))) >= 297 and len(ids & set(range(300, 400))) <= 3


def test_line_stage_cuts_later_passages(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id IN (402, 403, 500, 501)")
    kept = STAGES["line dedup"](spark, docs, folder)
    assert kept.columns == docs.columns
    result = {r["doc_id"]: r for r in kept.collect()}
    assert set(result) == {402, 403, 500, 501} and result[402]["text"] == texts[402]
    assert result[403]["text"].split() == texts[403].split()[70:] and result[403]["n_chars"] == len(result[403]["text"])


def test_near_duplicate_stage_keeps_one_of_each_group(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    kept = STAGES["n-gram Jaccard join"](spark, docs, corpus[0])
    assert kept.schema == docs.schema
    assert _ids(docs) - _ids(kept) == {400, 401}
    assert kept.where("doc_id = 502").count() == 2 and kept.where("doc_id IS NULL").count() == 1


def test_benchmark_stage_drops_contaminated(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    kept = STAGES["benchmark decontamination"](spark, docs, corpus[0])
    assert kept.schema == docs.schema
    assert _ids(docs) - _ids(kept) == {404} and kept.count() == docs.count() - 1


def test_whole_run_and_empty_tables(spark, corpus, tmp_path):
    packed = corpus_pipeline.run(spark, corpus[0])
    ids = _ids(packed)
    assert len(ids & set(range(300))) >= 297 and not ids & {401, 404}
    # Of a near copy only what it adds is left, once its shared passages are cut.
    assert packed.where("doc_id = 400 AND length > 10").count() == 0
    fill = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert fill.where("n != end OR n > 2048").count() == 0
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
