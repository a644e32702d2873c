"""Turn the raw ``documents`` table into packed training batches.

Each stage works on what the stage before it kept. It takes (spark, docs, tables_path)
and returns a DataFrame, which is written and read again before the next stage. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strideline.llm.exact_duplicates import without_copies
from strideline.llm.language import UNDETERMINED, has_letter, identify_languages, learn_languages
from strideline.llm.near_duplicates import near_duplicates
from strideline.llm.packing import pack
from strideline.llm.storage import shared_folder
from strideline.llm.toxicity import learn_toxicity, score_toxicity


def _packed(docs: DataFrame) -> DataFrame:
    """The texts with the rest of each row in one column, so that no operator replaces a column of the table."""
    rest = F.struct(F.monotonically_increasing_id().alias("row"), F.struct(*[c for c in docs.columns if c != "text"]).alias("of"))
    return docs.select(rest.alias("document"), "text")


def _unpacked(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*["text" if c == "text" else F.col(f"document.of.`{c}`").alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Drop documents without a language and fill in the language where it is missing.

    Documents whose text is NULL, empty or without letters have none. If no document
    states a language, none can be learned, and all documents with letters stay.
    """
    trees = learn_languages(docs)
    found = identify_languages(_packed(docs), trees)
    kept = found.where(F.col("lang_pred") != UNDETERMINED if trees.languages else has_letter("text"))
    lang = F.coalesce("document.of.lang", F.nullif("lang_pred", F.lit(UNDETERMINED)))
    return _unpacked(kept.withColumn("document", F.col("document").withField("of.lang", lang)), docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; those without text stay unless most examples are toxic."""
    labels = spark.read.parquet(f"{tables_path.rstrip('/')}/labels.parquet")
    scored = score_toxicity(_packed(docs), learn_toxicity(docs, labels))
    return _unpacked(scored.where("score < 0.5"), docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Keep one of equal texts, that with the smallest doc_id; NULL counts as an empty text."""
    ids = _packed(docs).withColumn("doc_id", F.col("document.of.doc_id"))
    return _unpacked(without_copies(ids), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles.

    Rows are told apart by their place in the table, so repeated and NULL ids do no harm.
    Documents without words stay.
    """
    numbered = _packed(docs).select("document", "text", F.col("document.row").alias("doc_id"))
    dropped = near_duplicates(numbered, threshold_percent=80).where(~F.col("kept")).select("doc_id")
    return _unpacked(numbered.join(dropped, "doc_id", "left_anti"), docs.columns)


def batches(spark: SparkSession, docs: DataFrame, tables_path: str) -> DataFrame:
    """Deal the remaining documents out to training batches."""
    return pack(docs)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("exact_duplicates", one_of_each_text),
    ("near_duplicates", one_of_each_group),
    ("packing", batches),
]


def run(spark: SparkSession, tables_path: str) -> DataFrame:
    """Apply all stages to the documents below ``tables_path``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_path.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_path).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
