"""The corpus operators applied to a folder of tables, each over whole tables and whole texts.

``folder`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages`` as Parquet. Vocabulary files are found through ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.llm import alignment, chunks, collocations, decontamination, embeddings, extraction, inner_products, jaccard, lengths, packing, quality, records, tokens, warc
from rxmart.llm.rows import beside
from rxmart.sources.tables import table_path
from rxmart.sources.workspace import new_job_folder

SEQUENCE_LENGTH = 2048
GOOD_SCORE = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(spark: SparkSession, name: str) -> Broadcast:
    return tokens.send_vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], name))


def held_out():
    """One document in five, by its id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    labelled = docs.select("doc_id", "text").join(beside(labels.select("doc_id", "quality")), "doc_id")
    return quality.fit_quality(labelled.where(~held_out()))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share contained."""
    return decontamination.contaminated_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"), 0.98)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without passages that an earlier document holds too."""
    return chunks.remove_repeated_passages(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pieces and their places in training sequences."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), vocabulary(spark, "word_bpe_49k.json"), SEQUENCE_LENGTH, end_id=0)
    return packing.pack_pieces(pieces, SEQUENCE_LENGTH)


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token records, read them back and report what they hold."""
    words, target = vocabulary(spark, "byte_bpe_50k.json"), new_job_folder(spark, "records")
    records.write_records(table(spark, folder, "documents"), target, words, end_id=0)
    return records.read_records(spark, target, words, tokens.ids_crc32, "ids_crc32 long").withColumnRenamed("id", "doc_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard.jaccard_components(table(spark, folder, "documents"), words=3, percent=90)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extraction.extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels of documents that aren't held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, quality_model(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives that hold each payload once, and list what the archives hold."""
    archives = warc.write_archives(table(spark, folder, "pages"), new_job_folder(spark, "warc"))
    return warc.read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that every context limit keeps."""
    return lengths.context_limits(lengths.length_histogram(table(spark, folder, "documents"), vocabulary(spark, "byte_bpe_50k.json")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level vocabulary's tokens of every document line up with those of a piece model."""
    names = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    tokenizers = alignment.send_tokenizers(spark, *names)
    aligned = alignment.aligned_documents(table(spark, folder, "documents"), tokenizers, summary=lambda groups: hashlib.sha256(groups).hexdigest())
    return alignment.rated_documents(aligned, alignment.model_size(tokenizers)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For one embedding in fifty, the five others with the largest inner products."""
    def whole(x):
        scaled = x.cast("double") * 256  # from 2**62 on, doubles are whole anyway; what isn't finite stays so
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled).cast("double")).otherwise(scaled)

    vectors = table(spark, folder, "embeddings").select("vec_id", F.transform("embedding", whole).alias("embedding"))
    return inner_products.top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of up to five words of each language."""
    return collocations.collocations(table(spark, folder, "documents"))
