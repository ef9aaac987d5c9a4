"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before kept, and its decisions take effect:
what it rejects is gone from its result. Results are written as Parquet between
stages, so a lost executor costs only work of the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.llm import chunks, decontamination, jaccard, packing, quality, queries
from rxmart.llm.graph import saved
from rxmart.llm.rows import without_ids
from rxmart.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(docs, queries.table(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model, score_col="stage score")
    return scored.where(F.col("stage score") >= queries.GOOD_SCORE).drop("stage score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (5-word shingles, similarity 0.8)."""
    groups = jaccard.jaccard_components(docs, words=5, percent=80)
    return without_ids(docs, saved(groups.where("component_id != doc_id").select("doc_id").distinct()), "doc_id")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    cut = chunks.remove_repeated_passages(docs)
    changed = F.col("removed_passages") > 0
    kept = cut.where(~changed | (F.trim("text") != ""))
    length = F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", length).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.contaminated_documents(docs, queries.table(spark, sf_dir, "benchmark"))
    return without_ids(docs, saved(leaks.select("doc_id").distinct()), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 2,048 tokens."""
    vocabulary = queries.vocabulary(spark, "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, vocabulary, queries.SEQUENCE_LENGTH, end_id=0, keep_ids=True)
    return packing.pack_pieces(pieces, queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
