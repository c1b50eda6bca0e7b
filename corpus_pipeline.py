"""Training corpus pipeline: from raw documents to packed training sequences.

Each stage gets all documents its predecessor kept and returns the same columns; the last returns
the pieces of the packed sequences. Every stage's result is written and read again, so a later
failure repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm import queries
from wellspring.llm.batches import stored, unused_name
from wellspring.llm.decontamination import contaminated, find_benchmark_text
from wellspring.llm.line_dedup import remove_repeated_passages
from wellspring.llm.near_duplicates import near_duplicate_groups
from wellspring.llm.packing import pack_documents
from wellspring.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    score = unused_name(docs, "score")
    scored = queries.scored_quality(docs, read_table(spark, sf_dir, "labels"), docs.columns, score)
    return scored.where(F.col(score) >= queries.GOOD_QUALITY).select(*docs.columns)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document also has."""
    cut = remove_repeated_passages(docs)
    return cut.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates.

    Rows without an id stay. Rows that share an id go only if all of them are later copies, so a
    text that nothing else has isn't lost with them.
    """
    of_id = near_duplicate_groups(docs).groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("class_id")).alias("first"))
    return docs.join(of_id.where("NOT first").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    into = unused_name(docs, "benchmark_text")
    found = find_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"), into=into)
    return found.where(~contaminated(F.col(into)["n_hit"], F.col(into)["n_words"])).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), tokens=2048)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", remove_passages),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
