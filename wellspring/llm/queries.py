"""The operators applied to whole tables with production parameters.

Each function takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.llm import (
    decontamination,
    fill_middle,
    fingerprints,
    html_text,
    language_model,
    license_notices,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality,
    spelling,
    url_filter,
)
from wellspring.llm.batches import stored, unused_name
from wellspring.sources.tables import read_table

#: A document is rejected below this probability of good quality.
GOOD_QUALITY = 0.3
URL_RULES = ["allow org/", "block example.org/es/", "block example.org/en/1", "allow com/fr/", "block com/de/"]


def _remainder(column: str, divisor: int):
    """CRC-32 of an id as text, modulo ``divisor``: splits rows alike at every size of the table."""
    return F.crc32(F.col(column).cast("string")) % divisor


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which items."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontamination.find_benchmark_text(docs, benchmark, keep=["doc_id"])
    words, hit, items = (F.col(f"benchmark_text.{c}") for c in ("n_words", "n_hit", "items"))
    return found.select(
        "doc_id",
        words.alias("n_words"),
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        decontamination.contaminated(hit, words).alias("contaminated"),
    )


def license_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents are placed under, each with its passages."""
    return license_notices.license_passages(read_table(spark, data_dir, "documents"))


def near_duplicates_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(read_table(spark, data_dir, "documents"), path, tokens=2048)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the long passages that an earlier document has."""
    return line_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def _half_replaced(text: str, after: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + after[:half]


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of documents, and how near they are to an edited text and to the next document.

    The edited text has the last half of its characters replaced by the next document's first.
    """
    return fingerprints.compare_with_next(read_table(spark, data_dir, "documents"), _half_replaced)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 7) == 2, F.lit(False))
    counts = language_model.count_ngrams(docs.where(~held_out))
    model = language_model.fit_language_model(counts)
    scored = language_model.score_texts(docs, counts, model)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def scored_quality(docs: DataFrame, labels: DataFrame, keep: list[str], score: str = "score") -> DataFrame:
    """``keep`` and the quality score of every document, learned from four fifths of the labelled ones."""
    known = labels.select(F.col("doc_id").alias("labelled"), "quality").where("quality IS NOT NULL")
    known = known.where(_remainder("labelled", 5) != 0)
    values = unused_name(docs, "statistics")
    statistics = stored(quality.text_statistics(docs, values, keep), "text_statistics")
    examples = statistics.select("doc_id", values).join(known, F.col("doc_id") == F.col("labelled"))
    return quality.score_quality(statistics, quality.fit_quality(examples, "quality", values), values, score)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality of every document, and the decision drawn from it."""
    scored = scored_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ["doc_id"])
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training and restore them; digests of both texts."""
    pieces = fill_middle.cut_pieces(read_table(spark, data_dir, "documents"))
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    return fill_middle.digests(pieces).select(*columns)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents, with one letter left out of every 97th, and the usual spelling of each."""
    words = spelling.count_words(read_table(spark, data_dir, "documents"), noise=97)
    return spelling.spelling_forms(words)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data stands in every document, counted by kind for the spans that passed strict checks."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    sure = F.filter("spans", lambda s: s["sure"])
    count = lambda kind: F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(text(sure), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
    )
