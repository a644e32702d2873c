"""Corpus jobs over a folder of tables: ``job(spark, tables_path) -> DataFrame``.

Models that learn from labelled rows leave a fifth of the documents out (by a checksum
of doc_id), so that their results there show how they do on unseen texts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.exact_duplicates import exact_duplicates
from strideline.llm.language import identify_languages, learn_languages
from strideline.llm.licenses import scan_licenses
from strideline.llm.near_duplicates import near_duplicates
from strideline.llm.packing import pack
from strideline.llm.pieces import PieceModel, encode_pieces
from strideline.llm.quality import judge_texts
from strideline.llm.search import top_k_search
from strideline.llm.storage import shared_folder
from strideline.llm.toxicity import learn_toxicity, score_toxicity
from strideline.llm.warc import page_number, page_records, register


def _table(spark: SparkSession, tables_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_path.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Whether a document is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def find_near_duplicates(spark: SparkSession, tables_path: str) -> DataFrame:
    """Group the documents that share 85% of their five-word shingles."""
    return near_duplicates(_table(spark, tables_path, "documents"))


def find_exact_duplicates(spark: SparkSession, tables_path: str) -> DataFrame:
    """Find the documents whose texts are equal but for white space."""
    return exact_duplicates(_table(spark, tables_path, "documents"))


def document_toxicity(spark: SparkSession, tables_path: str) -> DataFrame:
    """Score every document's toxicity after learning from the labelled ones."""
    docs = _table(spark, tables_path, "documents").select("doc_id", "text")
    labels = _table(spark, tables_path, "labels")
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out())))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted, "evidence")


def document_languages(spark: SparkSession, tables_path: str) -> DataFrame:
    """Identify every document's language after learning from those that state it."""
    docs = _table(spark, tables_path, "documents")
    trees = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_path: str) -> DataFrame:
    """Deal all documents out to length buckets and token-budget batches."""
    return pack(_table(spark, tables_path, "documents"))


def nearest_embeddings(spark: SparkSession, tables_path: str) -> DataFrame:
    """Search all embeddings for the five nearest to every fiftieth one."""
    vectors = _table(spark, tables_path, "embeddings")
    return top_k_search(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def encoded_documents(spark: SparkSession, tables_path: str, model_path: str | None = None) -> DataFrame:
    """Encode all documents with merge dropout and check that they decode to the same text.

    ``model_path`` names a SentencePiece BPE model; by default it is
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, tables_path, "documents").select("doc_id", "text")
    return encode_pieces(docs, PieceModel.load(path)).drop("text")


def archived_pages(spark: SparkSession, tables_path: str, archive_path: str | None = None) -> DataFrame:
    """Archive all pages as WARC records and take stock of what the archives hold.

    ``archive_path`` is the URI of a new folder, by default one in the shared folder.
    """
    register(spark)
    path = archive_path or f"{shared_folder(spark)}/warc-{uuid.uuid4().hex}"
    page_records(_table(spark, tables_path, "pages")).write.format("warc").mode("append").save(path)
    responses = spark.read.format("warc").load(path).where("record_type = 'response'")
    # Only headers: the payload is another record's.
    revisits = spark.read.format("warc").load(path).where("record_type = 'revisit'")
    return responses.select(
        page_number("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        F.lit(None).cast("long").alias("refers_to"),
    ).union(
        revisits.select(
            page_number("record_id"),
            "payload_bytes",
            F.substring_index("payload_digest", ":", -1),
            "record_type",
            page_number("refers_to"),
        )
    )


def document_licenses(spark: SparkSession, tables_path: str) -> DataFrame:
    """Find the licenses that documents name or quote."""
    return scan_licenses(_table(spark, tables_path, "documents"))


def document_quality(spark: SparkSession, tables_path: str) -> DataFrame:
    """Judge every document by its own text and by the source that it comes from."""
    return judge_texts(_table(spark, tables_path, "documents"), host="source")
