"""Turn a table of documents into token ids for training a language model.

Stages, in order: drop texts of poor quality, keep one of each group of similar
documents, drop documents that hold benchmark passages, remove secrets, and
encode the rest.  Each stage works on all rows that the one before it kept.

NULL and empty texts are documents too: the quality stage scores them like any
text, and the other stages keep them as they are.  Repeated texts are similar, so
one of them stays.  An empty table stays empty, and other columns are left alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phylloscope.llm import bpe, decontaminate, jobs, quality_model, secrets, similarity
from phylloscope.llm.components import write_table
from phylloscope.session import configure
from phylloscope.sources.tables import table_path


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if no document has a label."""
    configure(spark)
    return quality_model.keep_good(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose 5-word shingles are at least 0.8 alike."""
    configure(spark)
    groups = similarity.similar_documents(docs, width=5, rule=similarity.Signatures(num=4, den=5))
    return _without(docs, groups.where("component_id != doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    configure(spark)
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return _without(docs, decontaminate.contamination(docs, items).where("n_hit > 0"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and ``n_chars``, if there, brought up to date."""
    configure(spark)
    cleaned = secrets.redact(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every document."""
    configure(spark)
    encoded = bpe.encode(docs, bpe.read_vocabulary(jobs.vocabulary_path()))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_quality),
    ("similar", keep_one_of_similar),
    ("contaminated", drop_contaminated),
    ("secrets", remove_secrets),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the work folder and read again."""
    configure(spark)
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name)
    return docs
